"""Partner statistics per PIN code, partner and month.

Two semantics are offered:

``"script"``
    The summary as its established SQL definition computes it. Each assigned event is
    left-joined to the stage rows of its order with the same partner, PIN and the
    event's own month and year, so an event that matches ``m`` stage rows counts
    ``max(1, m)`` times in its status column and weighs every stage mean by its
    partner's number of matching events. Counts are therefore inflated (a plain
    delivery counts 4 times); use ``"documented"`` for plain counts.

``"documented"``
    Each assigned event counts once, every event of an order takes the PIN, month
    and year of the order's anchor, and stage means are plain means of stage rows.

Plan shape: the one-to-many join never materialises. The log is hash partitioned
by ``order_id`` once (for the funnel windows); each event already carries its
order's milestones, so the join reduces to per-stage match flags: a
status count is weighted by the number of matches and each matched stage adds its
minutes, all in generated code. A first aggregation by order and group key runs on that same
partitioning with no exchange (it makes ``total_orders`` a plain count); as all events of such
a group match the same stages, matches and minutes are worked out once for all of them. One
exchange with map-side partial aggregation produces the summary. Rows without an
``order_id`` skip the funnel entirely, so they can never become a hot partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courierlog.functions.columns import elapsed_minutes_unscaled, is_assigned, ratio_half_up, unscaled_to_decimal
from courierlog.operators.funnel import MILESTONES, STAGES, order_windows, stage_array
from courierlog.schema import PARTNER_STATS_COLUMNS, STAGE_MEAN_COLUMNS, STATUS_COUNT_COLUMNS

SEMANTICS = ("script", "documented")


def _status_count_value(status: str) -> Column:
    # NULL raw status contributes NULL, so a group whose statuses are all NULL has a NULL count.
    return F.when(F.col("status").isNull(), F.lit(None).cast("int")).otherwise(
        F.when(F.col("canon") == F.lit(status), F.lit(1)).otherwise(F.lit(0))
    )


def _bucket_columns(bucket: str, ts: Column, pin: Column) -> list[Column]:
    if bucket == "month":
        return [pin.alias("pin_code"), F.month(ts).alias("month"), F.year(ts).alias("year")]
    if bucket == "day":
        return [pin.alias("pin_code"), F.to_date(ts).alias("order_date")]
    raise ValueError(f"unknown bucket {bucket!r}")


def _bucket_names(bucket: str) -> list[str]:
    return ["pin_code", "month", "year"] if bucket == "month" else ["pin_code", "order_date"]


def _stage_cents(end: str, start: str) -> Column:
    return elapsed_minutes_unscaled(F.col(f"{start}.ts"), F.col(f"{end}.ts"), 2)


def _stage_exists(end: str) -> Column:
    return F.col(end).isNotNull() & F.col(f"{end}.partner_id").isNotNull()


def _status_indicators() -> list[Column]:
    return [_status_count_value(s).alias(f"c_{i}") for i, (s, _) in enumerate(STATUS_COUNT_COLUMNS)]


def _measures(matched: list[Column]) -> list[Column]:
    """Per-row summary measures: status indicators, matched stage minutes and counts."""
    cols = _status_indicators()
    for i, ((_, end, start), hit) in enumerate(zip(STAGES, matched)):
        cols.append(F.when(hit, _stage_cents(end, start)).alias(f"m_{i}"))
        cols.append(F.when(hit, F.lit(1)).otherwise(F.lit(0)).alias(f"n_{i}"))
    return cols


def _sum_columns(prefix_names: list[str]) -> list[Column]:
    return [F.sum(c).alias(c) for c in prefix_names]


def _measure_names() -> list[str]:
    names = [f"c_{i}" for i in range(len(STATUS_COUNT_COLUMNS))]
    for i in range(len(STAGE_MEAN_COLUMNS)):
        names += [f"m_{i}", f"n_{i}"]
    return names


def event_contributions(events: DataFrame, semantics: str = "script", bucket: str = "month"):
    """Assigned events as summary measures, one row per order and group.

    ``events`` carries ``canon`` and ``rank``. Returns two DataFrames with the group
    keys, ``order_id`` and the measures ``c_*`` (status counts), ``m_*`` (stage
    minutes in hundredths) and ``n_*`` (stage counts): the orders' rows, and one row
    for each event without an ``order_id``.

    In ``"script"`` semantics an event matches a stage row of its order when the
    stage's partner is the event's and the event's PIN, month and year are the
    anchor's; that definition's join repeats the event once per match, which is
    the same as weighting its status count by ``max(1, matches)`` and adding each
    matched stage's minutes once. Events of one order and group match alike, so this is
    plain arithmetic on their counts: no join, no array, no extra rows.
    """
    if semantics not in SEMANTICS:
        raise ValueError(f"semantics must be one of {SEMANTICS}")
    windowed = order_windows(events).where(is_assigned("partner_id"))
    anchor = F.col("anchor")
    keys = ["order_id", "partner_id", *_bucket_names(bucket)]
    if semantics == "script":
        if bucket != "month":
            raise ValueError("script semantics bucket by the event's own month only")
        own = windowed.select(
            "order_id", "partner_id", *_bucket_columns(bucket, F.col("ts"), F.col("pin_code")), *_status_indicators(),
            anchor.pin_code.alias("anchor_pin"), *[F.col(f"{m}.ts").alias(f"{m}_ts") for m in MILESTONES],
            *[(F.col(f"{end}.partner_id") == F.col("partner_id")).alias(f"own_{end}") for _, end, _ in STAGES])
        # The values other than the counts are the same in all rows of a group.
        same = ["anchor_pin", *[f"{m}_ts" for m in MILESTONES], *[f"own_{end}" for _, end, _ in STAGES]]
        counts = [f"c_{i}" for i in range(len(STATUS_COUNT_COLUMNS))]
        groups = own.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_events"), *_sum_columns(counts), *[F.max(c).alias(c) for c in same])
        same_bucket = (F.col("pin_code") == F.col("anchor_pin")) & (F.col("month") == F.month("anchor_ts")) & (
            F.col("year") == F.year("anchor_ts"))
        matched = [F.coalesce(F.col(f"own_{end}") & same_bucket, F.lit(False)) for _, end, _ in STAGES]
        weight = F.greatest(sum(m.cast("int") for m in matched), F.lit(1))
        stages = []
        for i, ((_, end, start), hit) in enumerate(zip(STAGES, matched)):
            cents = elapsed_minutes_unscaled(f"{start}_ts", f"{end}_ts", 2)
            stages += [F.when(hit, cents * F.col("n_events")).alias(f"m_{i}"), F.when(hit, F.col("n_events")).otherwise(F.lit(0)).alias(f"n_{i}")]
        ordered = groups.select(*keys, *[(F.col(c) * weight).alias(c) for c in counts], *stages)
    else:
        has_anchor = anchor.isNotNull()
        bts = F.when(has_anchor, anchor.ts).otherwise(F.col("first_timed.ts"))
        bpin = F.when(has_anchor, anchor.pin_code).otherwise(F.col("first_timed.pin_code"))
        matched = [F.coalesce(_stage_exists(end) & (F.col(f"{end}.step") == F.col("step")), F.lit(False))
                   for _, end, _ in STAGES]
        rows = windowed.select("order_id", "partner_id", *_bucket_columns(bucket, bts, bpin), *_measures(matched))
        ordered = rows.groupBy(*keys).agg(*_sum_columns(_measure_names()))
    # Rows without an order id have no order to join or bucket by: their own time and PIN.
    no_stage = []
    for i in range(len(STAGES)):
        no_stage += [F.lit(None).cast("long").alias(f"m_{i}"), F.lit(0).alias(f"n_{i}")]
    loose = events.where(F.col("order_id").isNull() & is_assigned("partner_id")).select(
        "order_id", "partner_id", *_bucket_columns(bucket, F.col("ts"), F.col("pin_code")),
        *_status_indicators(), *no_stage,
    ).select(*keys, *_measure_names())
    return ordered, loose


def partner_statistics(events: DataFrame, semantics: str = "script", bucket: str = "month") -> DataFrame:
    """The partner summary: 4 keys (3 for daily), order count, 14 status counts, 4 means."""
    ordered, loose = event_contributions(events, semantics, bucket)
    keys = ["partner_id", *_bucket_names(bucket)]
    measures = _measure_names()
    summary = ordered.unionByName(loose).groupBy(*keys).agg(
        F.count("order_id").cast("bigint").alias("total_orders"), *_sum_columns(measures)
    )
    out = [F.col("pin_code"), F.col("partner_id")]
    out += [F.col("month"), F.col("year")] if bucket == "month" else [F.col("order_date")]
    out.append(F.col("total_orders"))
    out += [F.col(f"c_{i}").cast("bigint").alias(name) for i, (_, name) in enumerate(STATUS_COUNT_COLUMNS)]
    out += [
        ratio_half_up(F.col(f"m_{i}"), F.col(f"n_{i}") * 100, 2, 10).alias(name)
        for i, (_, name) in enumerate(STAGE_MEAN_COLUMNS)
    ]
    return summary.select(*out)


def partner_monthly_stats(events: DataFrame, semantics: str = "script") -> DataFrame:
    return partner_statistics(events, semantics, "month").select(*PARTNER_STATS_COLUMNS)


def daily_partner_stats(events: DataFrame) -> DataFrame:
    """Documented partner statistics per PIN, partner and calendar day of the anchor."""
    return partner_statistics(events, "documented", "day")


def event_stage_fanout(events: DataFrame) -> DataFrame:
    """Audit of the one-to-many event/stage join: one row per event and matched stage."""
    windowed = order_windows(events).where(is_assigned("partner_id"))
    anchor = F.col("anchor")
    same_bucket = (F.col("pin_code") == anchor.pin_code) & (F.month("ts") == F.month(anchor.ts)) & (
        F.year("ts") == F.year(anchor.ts)
    )
    matches = F.filter(stage_array(), lambda s: (s.partner_id == F.col("partner_id")) & same_bucket)
    base = ["requestor_id", "order_id", "partner_id", "pin_code", "status", "ts"]
    ordered = windowed.withColumn("_matches", matches).select(*base, F.explode_outer("_matches").alias("s")).select(
        *base, F.month("ts").alias("event_month"), F.year("ts").alias("event_year"),
        F.col("s.stage").alias("stage"), unscaled_to_decimal("s.cents", 2, 10).alias("minutes"),
    )
    loose = events.where(F.col("order_id").isNull() & is_assigned("partner_id")).select(
        *base, F.month("ts").alias("event_month"), F.year("ts").alias("event_year"),
        F.lit(None).cast("string").alias("stage"), F.lit(None).cast("decimal(10,2)").alias("minutes"),
    )
    return ordered.unionByName(loose)


def script_vs_documented_diff(script: DataFrame, documented: DataFrame) -> DataFrame:
    """Full outer match of both summaries on their key, NULL equal to NULL."""
    keys = ["pin_code", "partner_id", "month", "year"]
    s = script.select(*keys, F.lit(True).alias("in_s"), F.col("total_delivered").alias("d_s"),
                      F.col("time_to_deliver").alias("t_s"))
    d = documented.select(*[F.col(k).alias(f"{k}_d") for k in keys], F.lit(True).alias("in_d"),
                          F.col("total_delivered").alias("d_d"), F.col("time_to_deliver").alias("t_d"))
    cond = [F.col(k).eqNullSafe(F.col(f"{k}_d")) for k in keys]
    j = s.join(d, cond, "full_outer")
    return j.select(
        *[F.coalesce(F.col(k), F.col(f"{k}_d")).alias(k) for k in keys],
        F.coalesce(F.col("in_s"), F.lit(False)).alias("in_script"),
        F.coalesce(F.col("in_d"), F.lit(False)).alias("in_documented"),
        F.col("d_s").alias("delivered_script"), F.col("d_d").alias("delivered_documented"),
        F.col("t_s").alias("deliver_time_script"), F.col("t_d").alias("deliver_time_documented"),
    )
