"""Customer reports over order facts: lifetime totals, cohorts, month over month, affinity."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courierlog.context import parts_of
from courierlog.functions.columns import months_between_keys, ratio_half_up
from courierlog.plans.requestors import order_facts


def requestor_lifetime_stats(facts: DataFrame) -> DataFrame:
    g = facts.groupBy("requestor_id").agg(
        F.count("order_id").alias("total_orders"),
        F.sum("is_delivered").alias("total_delivered"),
        F.sum("is_cancelled").alias("total_cancelled"),
        F.sum("is_failed").alias("total_delivery_failed"),
        F.sum("minutes_to_deliver").alias("m_sum"), F.count("minutes_to_deliver").alias("m_n"),
        F.count_distinct(F.when(F.col("month").isNotNull() & F.col("year").isNotNull(),
                                F.struct("year", "month"))).alias("active_months"),
    )
    return g.select(
        "requestor_id", *[F.col(c).cast("bigint") for c in
                          ["total_orders", "total_delivered", "total_cancelled", "total_delivery_failed"]],
        ratio_half_up(F.col("m_sum"), F.col("m_n"), 2, 10, num_scale=4).alias("avg_time_to_deliver"),
        F.col("active_months").cast("bigint"),
    )


def requestor_first_month_cohorts(facts: DataFrame) -> DataFrame:
    """Retention: cohort = first (year, month) of a requestor's facts; active members per later month.

    Requestor-months are first reduced to distinct pairs; the cohort of each
    requestor is an aggregate joined back on ``requestor_id`` (both sides keyed by
    requestor, so the join is co-partitioned).
    """
    active = facts.where(F.col("month").isNotNull() & F.col("year").isNotNull()).select(
        "requestor_id", "year", "month").distinct()
    first = active.groupBy("requestor_id").agg(F.min(F.struct("year", "month")).alias("c"))
    j = active.join(first, "requestor_id")
    sizes = first.groupBy(F.col("c.year").alias("cohort_year"), F.col("c.month").alias("cohort_month")).agg(
        F.count(F.lit(1)).alias("cohort_size"))
    g = j.groupBy(F.col("c.year").alias("cohort_year"), F.col("c.month").alias("cohort_month"), "year", "month").agg(
        F.count(F.lit(1)).alias("n_active"))
    out = g.join(sizes, ["cohort_year", "cohort_month"])
    return out.select(
        F.col("cohort_year").cast("int"), F.col("cohort_month").cast("int"), F.col("year").cast("int"),
        F.col("month").cast("int"),
        months_between_keys("cohort_year", "cohort_month", "year", "month").cast("int").alias("months_since"),
        F.col("n_active").cast("bigint"), F.col("cohort_size").cast("bigint"),
    )


def requestor_month_over_month(stats: DataFrame, parts: int | None = None) -> DataFrame:
    """Each requestor-month against the requestor's previous active month.

    The window is keyed by requestor and holds one row per active month, so its
    partitions are bounded by the calendar, not by order volume. ``parts`` is the number of
    partitions that requestors are dealt out to; without it, Spark chooses.
    """
    if parts:
        stats = stats.repartition(parts, "requestor_id")
    w = Window.partitionBy("requestor_id").orderBy("year", "month")
    prev = F.lag(F.struct("year", "month", "total_orders_placed")).over(w)
    df = stats.select("requestor_id", "year", "month", "total_orders_placed", prev.alias("p"))
    return df.select(
        "requestor_id", "year", "month", "total_orders_placed",
        F.col("p.year").alias("prev_year"), F.col("p.month").alias("prev_month"),
        F.col("p.total_orders_placed").alias("prev_orders"),
        (F.col("total_orders_placed") - F.col("p.total_orders_placed")).alias("change"),
        months_between_keys("p.year", "p.month", "year", "month").cast("int").alias("gap_months"),
    )


def requestor_partner_affinity(facts: DataFrame) -> DataFrame:
    f = facts.where(F.col("delivering_partner_id").isNotNull())
    pairs = f.groupBy("requestor_id", F.col("delivering_partner_id").alias("partner_id")).agg(
        F.count(F.lit(1)).alias("n_orders"))
    # The window holds one row per (requestor, delivering partner): bounded by partners, not orders.
    per_req = Window.partitionBy("requestor_id")
    ranked = Window.partitionBy("requestor_id").orderBy(F.col("n_orders").desc(), F.col("partner_id").asc())
    return pairs.select(
        "requestor_id", "partner_id", F.col("n_orders").cast("bigint"),
        (F.col("n_orders") / F.sum("n_orders").over(per_req)).cast("double").alias("share"),
        F.row_number().over(ranked).cast("int").alias("rank"),
    )


def requestor_churn(events: DataFrame) -> DataFrame:
    """Customers who ordered in three calendar months running and then in neither of the next two.

    ``year`` and ``month`` are the last active month. The month of the newest event is unfinished, so
    both silent months must lie before it. ``last_pin`` and ``last_partner_id`` come from the
    customer's latest order up to then that has one. Orders are reduced to one row per customer and
    month first, a busy customer's in several tasks, so the windows hold months, never orders.
    """
    newest = events.agg(F.max(F.year("ts") * 12 + F.month("ts"))).first()[0]
    parts = parts_of(events)
    facts = order_facts(events, "first_ts", parts=parts).where("order_id is not null and month is not null")

    def latest(value: str):
        return F.max(F.when(F.col(value).isNotNull(), F.struct("first_ts", "order_id", value)))

    keys = ["requestor_id", "year", "month"]
    some = [*keys, "share"]
    shares = facts.withColumn("share", F.pmod(F.xxhash64("order_id"), F.lit(64))).repartition(parts, *some).groupBy(*some).agg(
        latest("pin_code").alias("pin"), latest("delivering_partner_id").alias("partner"))
    months = shares.repartition(parts, "requestor_id").groupBy(*keys).agg(F.max("pin").alias("pin"), F.max("partner").alias("partner")).withColumn(
        "index", F.col("year") * 12 + F.col("month"))
    by_month = Window.partitionBy("requestor_id").orderBy("index")
    so_far = by_month.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    left = months.select(
        "requestor_id", "year", "month", "index", F.max("pin").over(so_far).alias("pin"), F.max("partner").over(so_far).alias("partner"),
        F.lag("index", 2).over(by_month).alias("two_before"), F.lead("index").over(by_month).alias("next"))
    return left.where((F.col("two_before") == F.col("index") - 2) & (F.col("next").isNull() | (F.col("next") > F.col("index") + 2))
                      & (F.col("index") + 2 < F.lit(newest))).select(
        "requestor_id", "year", "month", F.col("pin.pin_code").alias("last_pin"),
        F.col("partner.delivering_partner_id").alias("last_partner_id"))
