"""Format pairs of conversations for preference training.

A chosen and a rejected conversation usually begin with the same turns. That common
beginning is rendered once, as the prompt. What follows on each side is rendered as a
completion, with a mask that says which of its characters a model should learn: the
assistant's words and the mark that ends them, not the other turns or the role headers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN_START, HEADER_END, TURN_END = "<|", "|>\n", "<|end|>\n"
LEARNED_ROLE = "assistant"


def _conversations(turns: DataFrame, name: str) -> DataFrame:
    turn = F.struct("turn", F.coalesce(F.lower(F.trim("role")), F.lit("unknown")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return turns.where("pair_id is not null and turn is not null").select("pair_id", turn.alias("t")).distinct().groupBy("pair_id").agg(
        F.transform(F.array_sort(F.collect_list("t")), lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias(name))


def _header(turn: Column) -> Column:
    return F.concat(F.lit(TURN_START), turn["role"], F.lit(HEADER_END))


def _rendered(turns: Column) -> Column:
    return F.array_join(F.transform(turns, lambda t: F.concat(_header(t), t["text"], F.lit(TURN_END))), "")


def _mask(turns: Column) -> Column:
    """Spans of the rendered turns that are learned from, in characters, ends exclusive."""
    def step(state: Column, t: Column) -> Column:
        start = state["at"] + F.length(_header(t))
        end = start + F.length(t["text"]) + len(TURN_END)
        span = F.array(F.struct(start.alias("start"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(t["role"] == LEARNED_ROLE, F.concat(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))
    return F.aggregate(turns, start, step, lambda state: state["spans"])


def format_preferences(chosen: DataFrame, rejected: DataFrame) -> DataFrame:
    """One row per pair that has turns on both sides.

    Both inputs hold ``pair_id, turn, role, text``. Returns ``pair_id, n_common`` (turns in the
    prompt) ``, prompt, chosen, chosen_mask, rejected, rejected_mask``. Turns go by number, then role
    and text where a number repeats; repeated rows count once. Turns without a pair or a
    number belong to no conversation and are left out. A missing role is rendered as "unknown",
    a missing text as empty. Equal conversations give two empty completions.
    """
    both = _conversations(chosen, "c").join(_conversations(rejected, "r"), "pair_id")
    shorter = F.least(F.size("c"), F.size("r"))
    same = F.transform(F.sequence(F.lit(1), shorter), lambda i: F.element_at("c", i) == F.element_at("r", i))
    differs = F.array_position(same, F.lit(False))
    both = both.withColumn("n_common", F.when(differs > 0, differs - 1).otherwise(shorter).cast("int"))
    rest = both.withColumns({side: F.slice(F.col(side), F.col("n_common") + 1, F.size(side)) for side in ("c", "r")} | {
        "prompt": _rendered(F.slice("c", F.lit(1), F.col("n_common")))})
    return rest.select("pair_id", "n_common", "prompt", _rendered(F.col("c")).alias("chosen"), _mask(F.col("c")).alias("chosen_mask"),
                       _rendered(F.col("r")).alias("rejected"), _mask(F.col("r")).alias("rejected_mask"))
