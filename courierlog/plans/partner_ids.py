"""Partner ids that are misspellings of others, and pseudonyms for all ids of the log."""

from __future__ import annotations

import hmac
import secrets
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courierlog.context import stored
from courierlog.functions.columns import is_blank
from courierlog.schema import EVENT_COLUMNS, EVENTS

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _halves(text: str) -> Column:
    """Keys of which two texts share at least one if a single edit turns one into the other.

    Such texts agree before and after the edit, so in the first or in the last half of what lies outside it.
    Each text takes part as the longer and as the shorter one.
    """
    keys = []
    for longer in (0, 1):
        half = F.floor((F.length(text) + longer - 1) / 2).cast("int")
        size = F.length(text) + longer
        keys += [F.xxhash64(size, F.lit("first"), F.left(F.col(text), half)), F.xxhash64(size, F.lit("last"), F.right(F.col(text), half))]
    return F.array_distinct(F.array(*keys))


def _edits(a: str, b: str) -> Column:
    """0 or 1 edits between two texts, or NULL. Swapping two neighbouring characters is one edit."""
    changed = F.levenshtein(F.col(a), F.col(b), 2)
    swapped = F.exists(F.sequence(F.lit(1), F.greatest(F.length(a) - 1, F.lit(1))), lambda i: F.concat(
        F.substring(a, F.lit(1), i - 1), F.substring(a, i + 1, F.lit(1)), F.substring(a, i, F.lit(1)), F.substring(a, i + 2, F.length(a))) == F.col(b))
    return F.when(changed.between(0, 1), changed).when((changed == 2) & (F.length(a) == F.length(b)) & swapped, 1)


def partner_id_typos(events: DataFrame) -> DataFrame:
    """Partner ids that only occur beside a more frequent id at most one edit away, and that id.

    One order of each partner bears witness: a likely id must stand there too. So only ids that meet in these
    few orders are compared, and of those only pairs that agree in half of their characters.
    """
    rows = events.where(F.col("order_id").isNotNull() & ~is_blank("partner_id")).select(*EVENT_COLUMNS).distinct()
    worked = stored(rows.groupBy("order_id", "partner_id").agg(F.count("*").alias("n")))
    partners = stored(worked.groupBy("partner_id").agg(F.sum("n").alias("n_rows"), F.count("*").alias("n_orders"), F.min("order_id").alias("witness")))
    witnesses = partners.select(F.col("witness").alias("order_id")).distinct()
    beside = worked.join(witnesses, "order_id", "left_semi").select("order_id", "partner_id")
    beside = beside.withColumn("folded", F.translate("partner_id", _UPPER, _LOWER)).withColumn("half", F.explode(_halves("folded")))
    mine = partners.select(F.col("witness").alias("order_id"), F.col("partner_id").alias("x"), F.translate("partner_id", _UPPER, _LOWER).alias("x_folded"),
                           F.col("n_rows").alias("x_rows"), F.col("n_orders").alias("x_orders")).withColumn("half", F.explode(_halves("x_folded")))
    met = mine.join(beside, ["order_id", "half"]).where("x <> partner_id").select("x", "x_rows", "x_orders", "partner_id", _edits("x_folded", "folded").alias("edits"))
    likely = stored(met.where("edits is not null").distinct().join(partners.select("partner_id", "n_rows"), "partner_id").where("n_rows > x_rows"))
    # Every order of X must name Y as well.
    orders = likely.select("x", F.col("partner_id").alias("y")).join(worked.select("order_id", F.col("partner_id").alias("x")), "x")
    shared = orders.join(worked.select("order_id", F.col("partner_id").alias("y")), ["order_id", "y"], "left_semi").groupBy("x", "y").agg(F.count("*").alias("shared"))
    always = likely.withColumnRenamed("partner_id", "y").join(shared, ["x", "y"]).where("shared = x_orders")
    best = always.groupBy("x", "x_rows", "x_orders").agg(F.min(F.struct("edits", (-F.col("n_rows")).alias("less"), "y")).alias("best"))
    return best.select(F.col("x").alias("partner_id"), F.col("best.y").alias("likely_id"), F.col("best.edits").cast("int").alias("edits"),
                       F.col("x_rows").alias("n_rows"), F.col("x_orders").alias("n_orders"))


ID_COLUMNS = ("requestor_id", "order_id", "partner_id")


def pseudonymised_events(events: DataFrame, secret: str | None = None) -> DataFrame:
    """``events`` with a pseudonym for each customer, order and partner id; blank ids stay as they are.

    A pseudonym is a keyed hash (HMAC-SHA-256, its first 128 bits) of the column's name and the id. Without ``secret``, a new one is
    drawn. It travels in the function and not as part of the plan, whose text Spark writes to its event log.
    """
    key = (secrets.token_hex(32) if secret is None else secret).encode()

    def replace(column: str, values: pa.Array) -> pa.Array:
        coded = values.dictionary_encode()
        names = [v if not v.strip(" ") else hmac.digest(key, f"{column}:{v}".encode(), "sha256").hex()[:32] for v in coded.dictionary.to_pylist()]
        return pa.array(names, pa.string()).take(coded.indices)

    def batches_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield reduce(lambda b, c: b.set_column(b.schema.get_field_index(c), c, replace(c, b.column(c))), ID_COLUMNS, batch)

    return events.select(*EVENT_COLUMNS).mapInArrow(batches_of, EVENTS)
