"""Data-quality jobs over the staging log: vocabulary drift, unknown areas, defects, repeats, repairs."""

from __future__ import annotations

import datetime as dt
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courierlog.context import small_side, stored
from courierlog.functions.columns import is_blank, wall_time
from courierlog.operators.vocabulary import Vocabulary
from courierlog.schema import EVENT_COLUMNS


def dedupe_events(events: DataFrame) -> DataFrame:
    """One row per distinct combination of the six columns (NULL equal to NULL, bytes compared).

    Equal rows meet before they are compared, so a task holds one partition of the log and not all that it reads.
    """
    return events.select(*EVENT_COLUMNS).repartition(*EVENT_COLUMNS).distinct()


def preview_rows(events: DataFrame, n: int = 1) -> DataFrame:
    """A quick look at ``n`` rows of the log; the limit is the feature."""
    return events.select(*EVENT_COLUMNS).limit(n)


def unknown_status_events(events: DataFrame, vocab: Vocabulary) -> DataFrame:
    canon = vocab.canonical("status")
    reason = F.when(F.col("status").isNull(), "null_status").when(canon.isNull(), "unknown_status")
    return events.select(*EVENT_COLUMNS, reason.alias("reason")).where(F.col("reason").isNotNull())


def _listed_pins(areas: DataFrame) -> DataFrame:
    return areas.select(F.col("pin_code").alias("_pin")).where(F.col("_pin").isNotNull()).distinct()


def unknown_pin_events(events: DataFrame, areas: DataFrame) -> DataFrame:
    """Rows whose PIN is NULL or not a listed area.

    The area list is a fixed reference table; Spark broadcasts it for the
    left-anti style lookup whenever it is under the broadcast threshold.
    """
    listed = _listed_pins(areas).withColumn("_listed", F.lit(True))
    j = events.join(listed, events.pin_code == listed._pin, "left")
    reason = F.when(F.col("pin_code").isNull(), "null_pin").when(F.col("_listed").isNull(), "unlisted_pin")
    return j.select(*EVENT_COLUMNS, reason.alias("reason")).where(F.col("reason").isNotNull())


def event_quality_report(events: DataFrame, vocab: Vocabulary, areas: DataFrame) -> DataFrame:
    """Per month of ``ts``: counts of each kind of defect.

    Repeats are counted from one aggregation by all six columns: a group of ``k``
    identical rows adds ``k - 1``. Every other count is a conditional sum over the
    same grouped rows, so the report is two aggregations and a broadcast lookup.
    """
    listed = _listed_pins(areas).withColumn("_listed", F.lit(True))
    per_row = events.groupBy(*EVENT_COLUMNS).agg(F.count(F.lit(1)).alias("k"))
    j = per_row.join(listed, per_row.pin_code == listed._pin, "left")
    canon = vocab.canonical("status")
    k = F.col("k")

    def count_if(cond):
        return F.sum(F.when(cond, k).otherwise(0))

    r, p, s = F.col("requestor_id"), F.col("partner_id"), F.col("status")
    g = j.groupBy(F.year("ts").alias("year"), F.month("ts").alias("month")).agg(
        F.sum(k).alias("n_rows"),
        count_if(F.col("order_id").isNull()).alias("null_order_id"),
        count_if(r.isNull()).alias("null_requestor"),
        count_if(r.isNotNull() & (F.trim(r) == "")).alias("blank_requestor"),
        count_if(p.isNull()).alias("null_partner"),
        count_if(p == "").alias("empty_partner"),
        count_if((p != "") & (F.trim(p) == "")).alias("space_partner"),
        count_if(F.col("pin_code").isNull()).alias("null_pin"),
        count_if(F.col("pin_code").isNotNull() & F.col("_listed").isNull()).alias("unlisted_pin"),
        count_if(s.isNull()).alias("null_status"),
        count_if(s.isNotNull() & canon.isNull()).alias("unknown_status"),
        count_if(canon.isNotNull() & (canon != s)).alias("noncanonical_status"),
        F.sum(k - 1).alias("repeated"),
    )
    cols = ["n_rows", "null_order_id", "null_requestor", "blank_requestor", "null_partner", "empty_partner",
            "space_partner", "null_pin", "unlisted_pin", "null_status", "unknown_status", "noncanonical_status",
            "repeated"]
    return g.select("year", "month", *[F.col(c).cast("bigint") for c in cols])


RESET_CLOCK = dt.datetime(1970, 1, 1)


def _partner_spellings(events: DataFrame) -> DataFrame:
    """``partner_id`` and ``spelling`` of the partners that are written in another case more often."""
    counts = events.where("partner_id is not null").groupBy("partner_id").agg(F.count(F.lit(1)).alias("n"))
    counts = counts.withColumn("folded", F.translate("partner_id", ascii_uppercase, ascii_lowercase))
    usual = F.min(F.struct((-F.col("n")).alias("minus_n"), "partner_id")).over(Window.partitionBy("folded"))
    return counts.select("partner_id", usual["partner_id"].alias("spelling")).where("partner_id != spelling")


def repaired_events(events: DataFrame, vocab: Vocabulary) -> DataFrame:
    """The log with one spelling per status and partner, gaps filled from the same order, and no repeats.

    Times of a reset clock become NULL. A missing customer or PIN code takes the order's only other
    value; where the order has none or several, it stays missing. Rows without an order keep theirs.
    """
    spellings = small_side(stored(_partner_spellings(events)))
    ev = events.join(spellings, "partner_id", "left").select(
        "requestor_id", "order_id", F.coalesce("spelling", "partner_id").alias("partner_id"), "pin_code",
        F.coalesce(vocab.canonical("status"), "status").alias("status"),
        F.when(F.col("ts") != wall_time(RESET_CLOCK), F.col("ts")).alias("ts"))
    # Rows without an order are spread by their content, which also brings repeats together.
    ev = ev.withColumn("spread", F.when(F.col("order_id").isNull(), F.xxhash64(*EVENT_COLUMNS)))
    order = Window.partitionBy("order_id", "spread")

    def filled(name: str, missing: Column) -> Column:
        known = F.when(~missing, F.col(name))
        low, high = F.min(known).over(order), F.max(known).over(order)
        return F.when(missing & F.col("order_id").isNotNull() & (low == high), low).otherwise(F.col(name)).alias(name)

    return ev.select(filled("requestor_id", is_blank("requestor_id")), "order_id", "partner_id",
                     filled("pin_code", F.col("pin_code").isNull()), "status", "ts", "spread").distinct().drop("spread")


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table with its row count, computed as one union of global counts."""
    parts = [df.select(F.lit(name).alias("table_name"), F.count(F.lit(1)).cast("bigint").alias("n_rows"))
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
