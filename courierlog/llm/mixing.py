"""Mix sources to target weights: how many words of each document a training mix takes.

Every document has a fixed place between 0 and 1, so to speak, by its hash. A source that
is to give 1.3 times its words gives every document once, and again those whose place lies
below the threshold at which the running sum of words reaches 0.3 of the source. Thresholds
come from histograms of words by source and place, refined only where the budget runs out;
nothing is sorted. A larger budget keeps all that a smaller one takes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courierlog.context import small_side, stored
from courierlog.llm.cuts import running_totals, weighted_cuts

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)
SHARE = 1.5
MAX_REPEATS = 2


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE,
                   max_repeats: int = MAX_REPEATS) -> DataFrame:
    """``sizes`` (source, source_size) with ``target``, the words that each source gives.

    Sources in code point order, null last, take the weights in turn and divide ``share`` of all
    words by them. No source gives more than ``max_repeats`` times its size; what it can't give
    goes to the others by weight. ``share`` may not exceed ``max_repeats``.
    """
    if share > max_repeats:
        raise ValueError("share may not exceed max_repeats")
    placed = running_totals(sizes.withColumn("one", F.lit(1)), [F.col("source").asc_nulls_last()], {"place": "one"})
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("place") % len(weights) + 1).cast("int"))
    placed = placed.select("source", "source_size", weight.cast("double").alias("weight"),
                           (F.col("source_size") * float(max_repeats)).alias("most"))
    # The level that all sources below their limit share: target = level * weight.
    ordered = running_totals(placed.withColumn("full_at", F.col("most") / F.col("weight")), [F.col("full_at")],
                             {"given": "most", "weighed": "weight"})
    total = placed.agg(F.sum("source_size").alias("n"), F.sum("weight").alias("w")).first()
    level = (F.lit(share * (total["n"] or 0)) - F.col("given")) / (F.lit(total["w"] or 1.0) - F.col("weighed"))
    # Of several that are full at one level, the first: the others' figures already count it as full.
    first = ordered.withColumn("level", level).where("level < full_at").agg(F.min_by("level", F.struct("full_at", "given")).alias("level")).first()
    target = F.col("most") if first["level"] is None else F.least(F.col("most"), F.lit(first["level"]) * F.col("weight"))
    return placed.select("source", "source_size", target.alias("target"))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text, source): ``doc_id, position, source, size, source_size, target, taken``.

    ``size`` counts words, 0 for a null text. ``taken`` counts the words the mix takes, repeats
    included: whole copies, but for the rows at a source's threshold, which give what is left of
    its budget. That is one document, or all rows alike in id and text. ``position`` names a
    document's place and follows from its id and text.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = stored(docs.select("doc_id", F.col("source").cast("string").alias("source"), document_position().alias("position"),
                              F.regexp_count(text, F.lit(WORD)).cast("bigint").alias("size")))
    sizes = stored(rows.groupBy("source").agg(F.sum("size").alias("source_size")))
    targets = stored(source_targets(sizes, weights, share, max_repeats).withColumn(
        "copies", F.coalesce(F.floor(F.try_divide("target", F.col("source_size"))), F.lit(0))))
    budgets = targets.select(F.col("source").alias("group"), (F.col("target") - F.col("copies") * F.col("source_size")).alias("budget"))
    cuts = weighted_cuts(rows.select(F.col("source").alias("group"), "position", F.col("size").alias("weight")), budgets)
    plan = targets.join(cuts.join(budgets.withColumnRenamed("group", "g"), F.col("group").eqNullSafe(F.col("g"))),
                        F.col("source").eqNullSafe(F.col("group")), "left").withColumnRenamed("source", "s").drop("group", "g")
    extra = F.when(F.col("position") < F.col("cut"), F.col("size")).when(
        F.col("position") == F.col("cut"), F.floor(F.col("size") * (F.col("budget") - F.col("before")) / F.col("here"))).otherwise(0)
    return rows.join(small_side(plan), F.col("source").eqNullSafe(F.col("s"))).select(
        "doc_id", "position", "source", "size", "source_size", "target", (F.col("copies") * F.col("size") + extra).cast("bigint").alias("taken"))


def document_position():
    """A document's place among all others, from its id and text."""
    return F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 2)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mix over the ``documents`` table."""
    mixed = mix_sources(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source")
