"""Declared schemas, and the documented partner summary built a second way: from plain pivots over the six-order fixture."""

from decimal import Decimal as D

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courierlog.functions.columns import is_assigned, is_blank, ratio_half_up
from courierlog.operators import funnel, relational
from courierlog.plans import partners
from courierlog.schema import EVENTS, PARTNER_STATS_COLUMNS, STAGE_MEAN_COLUMNS, STATUS_COUNT_COLUMNS
from courierlog.sources.staging import row_count
from tests.fixtures import golden_events


def distinct_orders(df: DataFrame, keys: list[str], out: str = "n_orders") -> DataFrame:
    """Exact number of distinct non-null order ids per group."""
    return df.groupBy(*keys).agg(F.count_distinct("order_id").cast("bigint").alias(out))


def status_count_pivot(events: DataFrame, keys: list[str], status: str = "canon") -> DataFrame:
    """One row count per listed status per group; NULL where every raw status of the group is NULL."""
    def count(s: str) -> Column:
        v = F.when(F.col("status").isNull(), F.lit(None).cast("int")).otherwise(
            F.when(F.col(status) == F.lit(s), 1).otherwise(0))
        return F.sum(v).cast("bigint")
    return events.groupBy(*keys).agg(*[count(s).alias(c) for s, c in STATUS_COUNT_COLUMNS])


def stage_mean_pivot(stages: DataFrame, keys: list[str]) -> DataFrame:
    """Mean minutes per stage per group, rounded half away from zero to 2 places; NULL without such stage."""
    aggs = []
    for s, c in STAGE_MEAN_COLUMNS:
        hit = F.col("stage") == F.lit(s)
        aggs += [F.sum(F.when(hit, F.col("minutes"))).alias(f"_s_{c}"), F.count(F.when(hit, 1)).alias(f"_n_{c}")]
    g = stages.groupBy(*keys).agg(*aggs)
    return g.select(*keys, *[ratio_half_up(F.col(f"_s_{c}"), F.col(f"_n_{c}"), 2, 10, num_scale=2).alias(c)
                             for _, c in STAGE_MEAN_COLUMNS])


def month_year_bucket(ts: Column | str) -> list[Column]:
    """Month and year of a time, the grouping keys of every monthly summary."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return [F.month(c).alias("month"), F.year(c).alias("year")]


def test_filters_and_counts(spark):
    ev = golden_events(spark)
    assigned = ev.where(is_assigned("partner_id"))
    assert assigned.count() == 32 - 8
    assert ev.where(~is_blank("requestor_id")).count() == 32
    assert row_count(ev, "log").collect()[0]["n_rows"] == 32
    got = {r["partner_id"]: r["n_orders"] for r in distinct_orders(assigned, ["partner_id"]).collect()}
    assert got == {"P1": 2, "P2": 1, "P3": 2, "P4": 2}


def test_conform_fills_missing_columns(spark):
    df = spark.createDataFrame([("R1", "7")], "requestor_id string, pin_code string")
    out = relational.conform_to_schema(df, EVENTS, {"status": "Unknown"})
    assert [(f.name, f.dataType) for f in out.schema] == [(f.name, f.dataType) for f in EVENTS]
    assert tuple(out.first()) == ("R1", None, None, 7, "Unknown", None)


def test_documented_summary_is_the_pivots_of_bucketed_events(spark):
    ev = golden_events(spark)
    w = funnel.order_windows(ev).where(F.col("partner_id") != "")
    bucketed = w.select("order_id", "partner_id", "status", "canon", F.col("anchor.pin_code").alias("pin_code"),
                        *month_year_bucket(F.coalesce("anchor.ts", "first_timed.ts")))
    keys = ["pin_code", "partner_id", "month", "year"]
    counts = status_count_pivot(bucketed, keys)
    means = stage_mean_pivot(funnel.stage_durations(funnel.order_windows(ev)), keys)
    orders = distinct_orders(bucketed, keys, "total_orders")
    built = orders.join(counts, keys).join(means, keys, "left").select(*PARTNER_STATS_COLUMNS)
    want = partners.partner_monthly_stats(ev, "documented")
    assert sorted(map(tuple, built.collect())) == sorted(map(tuple, want.collect()))
    p1 = [r for r in built.collect() if r["partner_id"] == "P1"][0]
    assert p1["time_to_accept"] == D("3.50") and p1["total_accepted"] == 2
