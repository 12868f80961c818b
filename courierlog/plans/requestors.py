"""Customer (requestor) summaries built from one fact row per requestor and order.

``order_facts`` collapses the log to one row per requestor and order with a single
aggregation. The monthly summary aggregates those facts per requestor, month and
year; the usual PIN and usual partner are computed as aggregations too (counts per
value, then ``min(struct(-count, value))``). Facts meet by value first, so the
corporate customer that places a tenth of all orders never lands whole in one task. Means and rates are rounded exactly (half away from zero)
from integral sums.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courierlog.context import parts_of
from courierlog.functions.columns import elapsed_minutes, is_blank, ratio_half_up
from courierlog.operators.funnel import order_windows
from courierlog.operators.modes import group_mode
from courierlog.schema import CANCELLED, DELIVERED, FAILED, PENDING, REQUESTOR_STATS_COLUMNS

FACT_COLUMNS = [
    "requestor_id", "order_id", "month", "year", "pin_code", "is_delivered", "is_cancelled",
    "is_failed", "delivering_partner_id", "minutes_to_deliver",
]

KEYS = ["requestor_id", "month", "year"]


def _flag(status: str):
    return F.max(F.when(F.col("canon") == F.lit(status), F.lit(1)).otherwise(F.lit(0))).alias(
        {DELIVERED: "is_delivered", CANCELLED: "is_cancelled", FAILED: "is_failed"}[status]
    )


def _fact_aggregates() -> list:
    delivered = F.col("canon") == F.lit(DELIVERED)
    return [
        F.min("ts").alias("first_ts"),
        F.min("pin_code").alias("pin_code"),
        _flag(DELIVERED), _flag(CANCELLED), _flag(FAILED),
        F.max(F.when(delivered & ~is_blank("partner_id"), F.col("partner_id"))).alias("delivering_partner_id"),
        F.min(F.when(F.col("canon") == F.lit(PENDING), F.col("ts"))).alias("first_pending_ts"),
        F.max(F.when(delivered, F.col("ts"))).alias("last_delivered_ts"),
    ]


def order_facts(events: DataFrame, *more: str, parts: int | None = None) -> DataFrame:
    """One row per requestor and order (all NULL-order rows of a requestor form one fact).

    month/year: of the earliest time of any status; pin_code: the smallest; three
    outcome flags; the greatest non-blank partner on a Delivered row; minutes from
    the first pending to the last delivered event (signed, 4 places). ``more`` names
    further aggregates to keep, such as ``first_ts``.

    Rows meet by order before they are aggregated, and one task aggregates an order in full, so a task
    sorts one partition of them and not all that it reads. Those without an order are spread by their
    content and meet by requestor once they are few. ``parts`` is the number of partitions, by default
    as many as the number of ``events`` asks for.
    """
    named, parts = events.where(~is_blank("requestor_id")), parts or parts_of(events)
    ordered = named.where(F.col("order_id").isNotNull()).repartition(parts, "order_id")
    loose = named.where(F.col("order_id").isNull()).repartition(parts, F.xxhash64("requestor_id", "partner_id", "ts"))
    g = ordered.groupBy("requestor_id", "order_id").agg(*_fact_aggregates()).unionByName(
        loose.groupBy("requestor_id").agg(*_fact_aggregates()), allowMissingColumns=True)
    return g.select(
        "requestor_id", "order_id",
        F.month("first_ts").alias("month"), F.year("first_ts").alias("year"),
        "pin_code", "is_delivered", "is_cancelled", "is_failed", "delivering_partner_id",
        elapsed_minutes("first_pending_ts", "last_delivered_ts", 4, 14).alias("minutes_to_deliver"), *more,
    )


def documented_order_facts(events: DataFrame, parts: int | None = None) -> DataFrame:
    """Order facts with month/year from the order's anchor and time to its delivered milestone.

    The anchor is found over all rows of the order, whatever their requestor, on
    the ``order_id`` partitioning of the funnel; grouping by (requestor, order)
    then reuses that partitioning.
    """
    windowed = order_windows(events).where(~is_blank("requestor_id"))
    has_anchor = F.col("anchor").isNotNull()
    g = windowed.groupBy("requestor_id", "order_id").agg(
        *_fact_aggregates(),
        F.max(F.when(has_anchor, F.col("anchor.ts"))).alias("anchor_ts"),
        F.max(F.col("delivered.ts")).alias("delivered_ts"),
    )
    month_ts = F.coalesce(F.col("anchor_ts"), F.col("first_ts"))
    anchored = g.select(
        "requestor_id", "order_id", F.month(month_ts).alias("month"), F.year(month_ts).alias("year"),
        "pin_code", "is_delivered", "is_cancelled", "is_failed", "delivering_partner_id",
        elapsed_minutes("anchor_ts", "delivered_ts", 4, 14).alias("minutes_to_deliver"),
    )
    loose = order_facts(events.where(F.col("order_id").isNull()), parts=parts or parts_of(events)).withColumn(
        "minutes_to_deliver", F.lit(None).cast("decimal(14,4)")
    )
    return anchored.unionByName(loose)


def _dealt(rows: DataFrame, parts: int | None, *keys: str) -> DataFrame:
    return rows.repartition(parts, *keys) if parts else rows


def requestor_statistics_all(facts: DataFrame, parts: int | None = None) -> DataFrame:
    """The monthly summary for every requestor, month, year group, NULL keys included.

    Every fact votes for its PIN and, if it has one, for its delivering partner. Votes are counted per
    group and value; a second aggregation per group sums the totals from the PIN votes and picks both
    modes as ``min(struct(-count, ...))``. The facts are scanned once and no join is needed. ``parts``
    is the number of partitions that both steps deal their rows out to; without it, Spark chooses.
    """
    totals = ["placed", "delivered", "cancelled", "failed", "minutes_sum", "minutes_n"]
    kinds = facts.select(
        *KEYS, "order_id", "is_delivered", "is_cancelled", "is_failed", "minutes_to_deliver", "pin_code", "delivering_partner_id",
        F.explode(F.when(F.col("delivering_partner_id").isNull(), F.array(F.lit(True))).otherwise(F.array(F.lit(True), F.lit(False)))).alias("by_pin"))

    def if_pin(c: str):
        return F.when(F.col("by_pin"), F.col(c)).alias(c)

    votes = kinds.select(
        *KEYS, "by_pin", *[if_pin(c) for c in ["order_id", "is_delivered", "is_cancelled", "is_failed", "minutes_to_deliver", "pin_code"]],
        F.when(~F.col("by_pin"), F.col("delivering_partner_id")).alias("partner"))
    value = [*KEYS, "by_pin", "pin_code", "partner"]
    g = _dealt(votes.withColumn("placed", F.col("order_id").isNotNull().cast("int")).drop("order_id"), parts, *value).groupBy(*value).agg(
        F.count(F.lit(1)).alias("n_facts"),
        F.sum("placed").alias("placed"),
        F.sum("is_delivered").alias("delivered"),
        F.sum("is_cancelled").alias("cancelled"),
        F.sum("is_failed").alias("failed"),
        F.sum("minutes_to_deliver").alias("minutes_sum"),
        F.count("minutes_to_deliver").alias("minutes_n"),
    )
    # A group has one row per PIN and partner here, however many orders a customer places.
    joined = _dealt(g, parts, *KEYS).groupBy(*KEYS).agg(
        *[F.sum(c).alias(c) for c in totals],
        F.min(F.when(F.col("by_pin"), F.struct((-F.col("n_facts")).alias("neg"), F.col("pin_code").isNull().alias("is_null"),
                                               F.col("pin_code").alias("v")))).alias("pin_mode"),
        F.min(F.when(~F.col("by_pin"), F.struct((-F.col("n_facts")).alias("neg"), F.col("partner").alias("v")))).alias("partner_mode"),
    )
    placed = F.col("placed")
    return joined.select(
        "requestor_id", "month", "year",
        placed.cast("bigint").alias("total_orders_placed"),
        F.col("delivered").cast("bigint").alias("total_delivered"),
        F.col("cancelled").cast("bigint").alias("total_cancelled"),
        F.col("failed").cast("bigint").alias("total_delivery_failed"),
        ratio_half_up(F.col("cancelled") * 100, placed, 2, 5).alias("cancellation_rate"),
        ratio_half_up(F.col("failed") * 100, placed, 2, 5).alias("failure_rate"),
        ratio_half_up(F.col("minutes_sum"), F.col("minutes_n"), 2, 10, num_scale=4).alias("avg_time_to_deliver"),
        F.col("pin_mode.v").alias("most_used_pin"),
        F.col("partner_mode.v").alias("most_frequent_partner_id"),
    )


def null_key():
    return F.col("requestor_id").isNull() | F.col("month").isNull() | F.col("year").isNull()


def all_groups(events: DataFrame, semantics: str = "script") -> DataFrame:
    """Every requestor group, those without a complete key included."""
    parts = parts_of(events)
    facts = order_facts(events, parts=parts) if semantics == "script" else documented_order_facts(events, parts)
    return requestor_statistics_all(facts, parts)


def requestor_monthly_stats(events: DataFrame, semantics: str = "script") -> DataFrame:
    """Rows of the requestor summary whose key is complete."""
    return all_groups(events, semantics).where(~null_key()).select(*REQUESTOR_STATS_COLUMNS)


def top_requestors(stats: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` requestor-months with the most orders; a top-k report, so the limit is the feature."""
    cols = [c for c in REQUESTOR_STATS_COLUMNS if c != "total_delivery_failed"]
    return stats.orderBy(
        F.col("total_orders_placed").desc(), F.col("requestor_id").asc(), F.col("year").asc(), F.col("month").asc()
    ).limit(k).select(*cols)


def most_used_pin(facts: DataFrame) -> DataFrame:
    return group_mode(facts, KEYS, "pin_code", "most_used_pin")


def most_frequent_partner(facts: DataFrame) -> DataFrame:
    return group_mode(facts, KEYS, "delivering_partner_id", "most_frequent_partner_id", skip_nulls=True)


def key_violations(rows: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Keys with a NULL part ('null_key') or carried by several rows ('duplicate_key')."""
    keys = keys or KEYS
    any_null = None
    for k in keys:
        any_null = F.col(k).isNull() if any_null is None else any_null | F.col(k).isNull()
    g = rows.groupBy(*keys).agg(F.count(F.lit(1)).cast("bigint").alias("n_rows"))
    reason = F.when(any_null, F.lit("null_key")).when(F.col("n_rows") > 1, F.lit("duplicate_key"))
    return g.select(*keys, "n_rows", reason.alias("reason")).where(F.col("reason").isNotNull())
