"""Partner activity reports: active days, PIN coverage, leaderboards, roll-ups, outliers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courierlog.functions.columns import elapsed_minutes, elapsed_seconds, is_assigned, is_named_partner, ratio_half_up
from courierlog.operators.funnel import order_windows
from courierlog.schema import DELIVERED


def partner_active_days(events: DataFrame) -> DataFrame:
    ev = events.where(F.col("ts").isNotNull() & is_named_partner("partner_id"))
    g = ev.groupBy("partner_id", F.year("ts").alias("year"), F.month("ts").alias("month")).agg(
        F.count_distinct(F.to_date("ts")).alias("active_days"), F.count(F.lit(1)).alias("n_events"),
        F.count_distinct("order_id").alias("n_orders"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
    )
    return g.select("partner_id", "year", "month", *[F.col(c).cast("bigint") for c in
                                                     ["active_days", "n_events", "n_orders"]], "first_ts", "last_ts")


def partner_pin_coverage(events: DataFrame) -> DataFrame:
    ev = events.where(F.col("ts").isNotNull() & F.col("pin_code").isNotNull() & is_named_partner("partner_id"))
    keys = ["partner_id", "year", "month"]
    ev = ev.select("partner_id", F.year("ts").alias("year"), F.month("ts").alias("month"), "pin_code", "order_id")
    per_pin = ev.groupBy(*keys, "pin_code").agg(F.count_distinct("order_id").alias("n"))
    g = per_pin.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_pins"),
        F.min(F.struct((-F.col("n")).alias("neg"), F.col("pin_code").alias("pin"))).alias("best"),
    )
    return g.select(*keys, F.col("n_pins").cast("bigint"), F.col("best.pin").alias("top_pin"),
                    (-F.col("best.neg")).cast("bigint").alias("top_pin_orders"))


def partner_monthly_leaderboard(stages: DataFrame, top: int = 3) -> DataFrame:
    """Top partners per PIN and month by credited deliveries (a top-k report).

    Ranking runs on one row per (PIN, month, partner), so each window partition is
    bounded by the partners of an area, not by its deliveries.
    """
    d = stages.where((F.col("stage") == "DELIVER") & ~(F.col("partner_id").isNotNull() & (F.trim("partner_id") == "")))
    g = d.groupBy("pin_code", "month", "year", "partner_id").agg(
        F.count(F.lit(1)).alias("n_delivered"), F.sum("minutes").alias("m_sum"))
    g = g.withColumn("mean_deliver_minutes", ratio_half_up(F.col("m_sum"), F.col("n_delivered"), 2, 10, num_scale=2))
    w = Window.partitionBy("pin_code", "month", "year").orderBy(
        F.col("n_delivered").desc(), F.col("mean_deliver_minutes").asc(), F.col("partner_id").asc())
    r = g.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
    return r.select("pin_code", "month", "year", F.col("rank").cast("int"), "partner_id",
                    F.col("n_delivered").cast("bigint"), "mean_deliver_minutes")


def delivery_time_threshold_breaches(stages: DataFrame, threshold_minutes: float = 45) -> DataFrame:
    d = stages.where(F.col("stage") == "DELIVER")
    thr = F.lit(threshold_minutes).cast("decimal(12,2)")
    g = d.groupBy("pin_code", "month", "year").agg(
        F.count(F.lit(1)).alias("n_delivered"),
        F.sum(F.when(F.col("minutes") > thr, 1).otherwise(0)).alias("n_breaches"),
        F.max("minutes").alias("max_minutes"),
    )
    return g.select("pin_code", "month", "year", F.col("n_delivered").cast("bigint"), F.col("n_breaches").cast("bigint"),
                    ratio_half_up(F.col("n_breaches") * 100, F.col("n_delivered"), 2, 5).alias("breach_rate"),
                    F.col("max_minutes").cast("decimal(10,2)"))


def stage_duration_outliers(stages: DataFrame, min_rows: int = 10, z: float = 3.0) -> DataFrame:
    """Stage rows above mean + 3 standard deviations of their PIN and stage.

    Group moments are aggregated (partial aggregation copes with busy PINs) and
    joined back on the group key; the join side is one row per (PIN, stage).
    """
    m = F.col("minutes").cast("double")
    groups = stages.groupBy("pin_code", "stage").agg(
        F.count(F.lit(1)).alias("n"), F.avg(m).alias("group_mean"), F.stddev_pop(m).alias("group_std"))
    groups = groups.where((F.col("n") >= min_rows) & (F.col("group_std") > 0)).select(
        F.col("pin_code").alias("g_pin"), F.col("stage").alias("g_stage"), "group_mean", "group_std")
    j = stages.join(groups, F.col("pin_code").eqNullSafe(F.col("g_pin")) & (F.col("stage") == F.col("g_stage")))
    j = j.select("order_id", "stage", "partner_id", "pin_code", "month", "year", "minutes", "group_mean", "group_std")
    j = j.withColumn("z", (F.col("minutes").cast("double") - F.col("group_mean")) / F.col("group_std"))
    return j.where(F.col("minutes").cast("double") > F.col("group_mean") + F.lit(z) * F.col("group_std"))


def partner_stats_rollup(events: DataFrame) -> DataFrame:
    """Assigned events (documented buckets) rolled up three ways in one ``GROUPING SETS`` pass."""
    w = order_windows(events).where(is_assigned("partner_id"))
    has_anchor = F.col("anchor").isNotNull()
    bts = F.when(has_anchor, F.col("anchor.ts")).otherwise(F.col("first_timed.ts"))
    bpin = F.when(has_anchor, F.col("anchor.pin_code")).otherwise(F.col("first_timed.pin_code"))
    cols = ["order_id", "partner_id", "canon"]
    ordered = w.select(*cols, bpin.alias("pin_code"), F.year(bts).alias("year"), F.month(bts).alias("month"))
    loose = events.where(F.col("order_id").isNull() & is_assigned("partner_id")).select(
        *cols, "pin_code", F.year("ts").alias("year"), F.month("ts").alias("month"))
    ev = ordered.unionByName(loose)
    sets = [["pin_code", "partner_id", "year", "month"], ["partner_id", "year", "month"], ["year", "month"]]
    rolled = ev.groupingSets(sets, "pin_code", "partner_id", "year", "month").agg(
        F.grouping_id("pin_code", "partner_id", "year", "month").alias("gid"),
        F.count(F.lit(1)).alias("n_events"), F.count_distinct("order_id").alias("n_orders"),
        F.sum(F.when(F.col("canon") == F.lit(DELIVERED), 1).otherwise(0)).alias("n_delivered"),
    )
    level = F.when(F.col("gid") == 0, "pin_partner").when(F.col("gid") == 8, "partner").when(F.col("gid") == 12, "month")
    return rolled.select(level.alias("level"), "pin_code", "partner_id", "year", "month",
                         *[F.col(c).cast("bigint") for c in ["n_events", "n_orders", "n_delivered"]]).where(
        F.col("level").isNotNull())


def _shifts_and_orders(events: DataFrame, gap_minutes: int) -> tuple[DataFrame, DataFrame]:
    """Working shifts per partner: a new shift starts after an idle gap longer than ``gap_minutes``.

    Shift bounds come from Spark's ``session_window``, which extends a session while
    the next row falls at or before the last row's time plus the gap (so rows exactly
    ``gap_minutes`` apart stay in one shift). Its input is first reduced to one row
    per partner and second, so what is shuffled by partner is bounded by the
    calendar, not by how many rows a busy partner logs.

    Distinct orders per shift need each row's shift. Rows are matched to shifts by a
    range join bucketed on (partner, calendar date) - each shift is listed once per
    date it spans - and the distinct count is a two-level aggregation keyed by
    (partner, shift, order), which spreads a busy partner over many tasks.

    Returns the shifts, and the orders in them as one row per order, second and shift.
    """
    ev = events.where(F.col("ts").isNotNull() & is_named_partner("partner_id")).select("partner_id", "ts", "order_id")
    # Rows of a partner and second meet first, so a task holds one partition of them and not all that it reads.
    ev = ev.repartition("partner_id", "ts")
    per_second = ev.groupBy("partner_id", "ts").agg(F.count(F.lit(1)).alias("k"))
    shifts = per_second.groupBy("partner_id", F.session_window("ts", f"{gap_minutes * 60} seconds")).agg(
        F.min("ts").alias("shift_start"), F.max("ts").alias("shift_end"), F.sum("k").alias("n_events"))
    by_day = shifts.select(
        F.col("partner_id").alias("s_partner"), "shift_start", "shift_end",
        F.explode(F.sequence(F.to_date("shift_start"), F.to_date("shift_end"))).alias("s_day"))
    rows = ev.where(F.col("order_id").isNotNull()).distinct()
    matched = rows.join(
        by_day,
        (F.col("partner_id") == F.col("s_partner")) & (F.to_date("ts") == F.col("s_day"))
        & (F.col("ts") >= F.col("shift_start")) & (F.col("ts") <= F.col("shift_end")),
    )
    return shifts, matched


def partner_shift_sessions(events: DataFrame, gap_minutes: int = 60) -> DataFrame:
    """Working shifts per partner with their rows, distinct orders and length."""
    shifts, matched = _shifts_and_orders(events, gap_minutes)
    orders = matched.groupBy("partner_id", "shift_start").agg(F.count_distinct("order_id").alias("n_orders"))
    out = shifts.join(orders, ["partner_id", "shift_start"], "left")
    return out.select("partner_id", "shift_start", "shift_end", F.col("n_events").cast("bigint"),
                      F.coalesce("n_orders", F.lit(0)).cast("bigint").alias("n_orders"),
                      elapsed_minutes("shift_start", "shift_end").alias("minutes"))


def partner_daily_shift_totals(events: DataFrame, gap_minutes: int = 60) -> DataFrame:
    """Shifts, hours worked and distinct orders per partner and day, to size fleets by day of week.

    A shift counts on the day it starts, also when it runs past midnight.
    """
    shifts, matched = _shifts_and_orders(events, gap_minutes)
    day = F.to_date("shift_start").alias("shift_date")
    totals = shifts.groupBy("partner_id", day).agg(
        F.count(F.lit(1)).alias("n_shifts"), F.sum(elapsed_seconds("shift_start", "shift_end")).alias("seconds"))
    orders = matched.groupBy("partner_id", day).agg(F.count_distinct("order_id").alias("n_orders"))
    return totals.join(orders, ["partner_id", "shift_date"], "left").select(
        "partner_id", "shift_date", (F.weekday("shift_date") + 1).alias("day_of_week"), "n_shifts",
        ratio_half_up("seconds", F.lit(3600)).alias("hours"), F.coalesce("n_orders", F.lit(0)).cast("bigint").alias("n_orders"))
