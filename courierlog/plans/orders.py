"""Order-level reports built on the funnel's ``order_id`` partitioning.

Every report here starts from ``order_windows`` (one exchange on ``order_id``, one
sort) and finishes with aggregations keyed by ``order_id`` that reuse that
partitioning, so none adds a shuffle of the raw log. Reports over PIN codes or
months then aggregate one row per order, with map-side partial aggregation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courierlog.context import stored
from courierlog.functions.columns import elapsed_minutes, elapsed_seconds, is_named_partner, ratio_half_up, wall_time
from courierlog.operators.funnel import after_anchor, anchors, event_order, milestones, order_level, order_windows, whole_order
from courierlog.operators.vocabulary import Vocabulary
from courierlog.schema import CANCELLED, DELIVERED, DROPPED, FAILED, PENDING, RETURNED


def status_label() -> Column:
    """The canonical status, else the raw value (NULL kept)."""
    return F.coalesce(F.col("canon"), F.col("status"))


def _timed(windowed: DataFrame) -> DataFrame:
    return windowed.where(F.col("ts").isNotNull())


def _first_after_anchor(status: str) -> Column:
    cond = (F.col("canon") == F.lit(status)) & F.col("ts").isNotNull() & after_anchor()
    return F.min(F.when(cond, F.struct("step", "ts", "partner_id")))


def cancellation_wait_times(events: DataFrame) -> DataFrame:
    w = order_windows(events)
    g = w.where(F.col("anchor").isNotNull()).groupBy("order_id").agg(
        F.max("anchor").alias("anchor"), F.max("accepted").alias("accepted"),
        _first_after_anchor(CANCELLED).alias("cancel"),
    ).where(F.col("cancel").isNotNull())
    return g.select(
        "order_id", F.col("anchor.pin_code").alias("pin_code"), F.month("anchor.ts").alias("month"),
        F.year("anchor.ts").alias("year"),
        elapsed_minutes("anchor.ts", "cancel.ts").alias("wait_minutes"),
        F.coalesce(F.col("accepted.step") < F.col("cancel.step"), F.lit(False)).alias("was_accepted"),
        F.col("cancel.partner_id").alias("cancel_partner"),
    )


def failed_delivery_outcomes(events: DataFrame) -> DataFrame:
    w = order_windows(events).where(F.col("anchor").isNotNull())
    fail_cond = (F.col("canon") == F.lit(FAILED)) & F.col("ts").isNotNull() & after_anchor()
    w = w.withColumn("failure", F.min(F.when(fail_cond, F.struct("step", "ts", "partner_id"))).over(whole_order()))
    ret_cond = (F.col("canon") == F.lit(RETURNED)) & F.col("ts").isNotNull() & (F.col("step") > F.col("failure.step"))
    g = w.where(F.col("failure").isNotNull()).groupBy("order_id").agg(
        F.max("anchor").alias("anchor"), F.max("failure").alias("failure"),
        F.min(F.when(ret_cond, F.struct("step", "ts"))).alias("ret"),
    )
    return g.select(
        "order_id", F.col("anchor.pin_code").alias("pin_code"), F.month("anchor.ts").alias("month"),
        F.year("anchor.ts").alias("year"), F.col("failure.ts").alias("failed_ts"),
        F.col("failure.partner_id").alias("failed_partner"), F.col("ret.ts").alias("returned_ts"),
        elapsed_minutes("failure.ts", "ret.ts").alias("minutes_to_return"),
    )


def order_status_paths(events: DataFrame) -> DataFrame:
    """Each order's statuses in event order. The path is the report: one array per order."""
    t = _timed(order_windows(events))
    g = t.groupBy("order_id").agg(
        F.array_sort(F.collect_list(F.struct("step", status_label().alias("label")))).alias("items"),
        F.min("ts").alias("first_ts"), F.max(F.struct("step", "ts")).alias("last"),
    )
    return g.select(
        "order_id", F.transform("items", lambda x: x.label).alias("path"),
        F.size("items").cast("bigint").alias("n_events"), "first_ts", F.col("last.ts").alias("last_ts"),
    )


def common_status_paths(paths: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most common paths (a top-k report) with their share of all orders."""
    counts = stored(paths.groupBy("path").agg(F.count(F.lit(1)).alias("n_orders")))
    total = counts.select(F.sum("n_orders")).scalar()
    tie = F.array_join(F.transform("path", lambda x: F.coalesce(x, F.lit(""))), ">")
    top = counts.orderBy(F.col("n_orders").desc(), tie.asc()).limit(k)
    ranked = top.withColumn("_tie", tie).withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("n_orders").desc(), F.col("_tie").asc()))
    )
    return ranked.select(
        F.col("rank").cast("int"), "path", F.col("n_orders").cast("bigint"),
        (F.col("n_orders") / total).cast("double").alias("share"),
    )


def status_transition_times(events: DataFrame) -> DataFrame:
    """How often each status directly follows another within an order, and the median minutes between them.

    Steps are counted per pair and elapsed second before the median, so a frequent pair never sends
    its single steps to one task.
    """
    timed = events.where("order_id is not null and ts is not null").repartition("order_id").distinct()
    ordered = Window.partitionBy("order_id").orderBy(*event_order())
    pair = Window.partitionBy("order_id", "from_status", "to_status").orderBy("seconds")
    steps = timed.select(
        "order_id", status_label().alias("from_status"), F.lead(F.struct("ts", status_label().alias("label"))).over(ordered).alias("next"),
        "ts").where("next is not null").select(
        "order_id", "from_status", F.col("next.label").alias("to_status"), elapsed_seconds("ts", "next.ts").alias("seconds"))
    # The first step of an order from one status to the other stands for the order.
    steps = steps.withColumn("first", (F.row_number().over(pair) == 1).cast("long"))
    by_second = steps.groupBy("from_status", "to_status", "seconds").agg(
        F.count(F.lit(1)).alias("n"), F.sum("first").alias("orders"))
    g = by_second.groupBy("from_status", "to_status").agg(
        F.sum("n").alias("n_transitions"), F.sum("orders").alias("n_orders"), F.percentile("seconds", 0.5, F.col("n")).alias("median"))
    twice = (F.col("median") * 2).cast("long")
    return g.select("from_status", "to_status", "n_transitions", "n_orders",
                    ratio_half_up(twice, F.lit(120), 2, 14).alias("median_minutes"))


def peak_open_orders(events: DataFrame, vocab: Vocabulary, max_hours: int = 24) -> DataFrame:
    """Per PIN code and day, the most orders open at once and when that was first so.

    An order is open from its anchor to its first terminal status after it, or else to its last row.
    Orders open for more than ``max_hours`` come from faulty clocks and are left out. Openings and
    closings are summed per second first, which bounds the running count of a busy area and day.
    """
    ended = F.when(vocab.is_terminal("canon") & after_anchor(), F.col("ts"))
    spans = _timed(order_windows(events)).where("anchor is not null").groupBy("order_id").agg(
        F.max("anchor").alias("anchor"), F.coalesce(F.min(ended), F.max("ts")).alias("end"))
    spans = spans.select(F.col("anchor.pin_code").alias("pin_code"), F.col("anchor.ts").alias("start"), "end").where(
        F.col("end") <= F.col("start") + F.make_dt_interval(hours=F.lit(max_hours)))
    # An order that is still open at midnight opens anew on the next day.
    days = spans.select("*", F.explode(F.sequence(F.to_date("start"), F.to_date("end"))).alias("order_date"))
    started = F.to_date("start") == F.col("order_date")
    opening = F.struct(F.greatest("start", F.col("order_date").cast("timestamp_ntz")).alias("at"), F.lit(1).alias("change"),
                       started.cast("int").alias("starts"), (F.col("start") == F.col("end")).cast("int").alias("momentary"))
    closing = F.when(F.to_date("end") == F.col("order_date"), F.struct(
        F.col("end").alias("at"), F.lit(-1).alias("change"), F.lit(0).alias("starts"), F.lit(0).alias("momentary")))
    changes = days.select("pin_code", "order_date", F.inline(F.array_compact(F.array(opening, closing))))
    moments = changes.groupBy("pin_code", "order_date", "at").agg(
        *[F.sum(c).alias(c) for c in ("change", "starts", "momentary")])
    so_far = Window.partitionBy("pin_code", "order_date").orderBy("at")
    # Orders that end as they start are open at that moment only.
    moments = moments.withColumn("open", F.sum("change").over(so_far) + F.col("momentary"))
    g = moments.where("starts > 0").groupBy("pin_code", "order_date").agg(
        F.sum("starts").alias("n_orders"), F.min(F.struct((-F.col("open")).alias("minus_open"), "at")).alias("peak"))
    return g.select("pin_code", "order_date", "n_orders", (-F.col("peak.minus_open")).alias("peak_orders"), F.col("peak.at").alias("peak_at"))


def _last_row(cond: Column | None = None) -> Column:
    payload = F.struct("step", status_label().alias("label"), "canon", "ts", "partner_id", "pin_code", "requestor_id")
    return F.max(payload if cond is None else F.when(cond, payload))


def stalled_orders(events: DataFrame, vocab: Vocabulary, log_end_source: DataFrame) -> DataFrame:
    """Orders whose last row (event order) is not terminal, with minutes since it."""
    log_end = log_end_source.select(F.max("ts")).scalar()
    g = _timed(order_windows(events)).groupBy("order_id").agg(_last_row().alias("last"))
    g = g.where(~vocab.is_terminal(F.col("last.canon")))
    return g.select(
        "order_id", F.col("last.label").alias("last_status"), F.col("last.ts").alias("last_ts"),
        F.col("last.partner_id").alias("last_partner"),
        elapsed_minutes(F.col("last.ts"), log_end, 2, 14).alias("idle_minutes"),
    )


DEFAULT_AS_OF = dt.datetime(2025, 7, 1, 0, 0, 0)


def open_orders_as_of(events: DataFrame, vocab: Vocabulary, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Latest status at ``as_of`` of every order still open then."""
    cut = wall_time(as_of)
    early = events.where(F.col("ts") <= cut)
    g = _timed(order_windows(early)).groupBy("order_id").agg(_last_row().alias("last"))
    g = g.where(~vocab.is_terminal(F.col("last.canon")))
    return g.select(
        "order_id", F.col("last.label").alias("status"), F.col("last.ts").alias("status_ts"),
        F.col("last.partner_id").alias("partner_id"), F.col("last.pin_code").alias("pin_code"),
    )


def _reassignments(events: DataFrame) -> DataFrame:
    """Per order with two or more assigned partners: partners in order of first appearance."""
    t = _timed(order_windows(events))
    assigned = is_named_partner("partner_id")
    per_partner = t.groupBy("order_id", "partner_id").agg(
        F.min("step").alias("first_step"), F.max("step").alias("last_step"),
        F.sum(F.when(F.col("canon") == F.lit(DROPPED), 1).otherwise(0)).alias("drops"),
        F.max("anchor").alias("anchor"),
    )
    g = per_partner.groupBy("order_id").agg(
        F.array_sort(F.collect_list(F.when(assigned, F.struct("first_step", "partner_id")))).alias("firsts"),
        F.sum("drops").alias("n_drops"),
        F.max(F.when(assigned, F.struct("last_step", "partner_id"))).alias("final"),
        F.max("anchor").alias("anchor"),
    )
    g = g.where(F.size("firsts") >= 2)
    return g.select(
        "order_id", F.size("firsts").cast("bigint").alias("n_partners"),
        F.transform("firsts", lambda x: x.partner_id).alias("partners"),
        F.col("n_drops").cast("bigint"), F.col("final.partner_id").alias("final_partner"),
        F.month("anchor.ts").alias("month"), F.year("anchor.ts").alias("year"),
    )


def reassigned_orders(events: DataFrame) -> DataFrame:
    return _reassignments(events).select("order_id", "n_partners", "partners", "n_drops", "final_partner")


def partner_handoffs(events: DataFrame) -> DataFrame:
    r = _reassignments(events)
    n = F.size("partners")
    pairs = F.arrays_zip(F.slice("partners", 1, n - 1).alias("f"), F.slice("partners", 2, n - 1).alias("t"))
    h = r.select("order_id", "year", "month", F.explode(pairs).alias("h"))
    return h.groupBy("year", "month", F.col("h.f").alias("from_partner"), F.col("h.t").alias("to_partner")).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_handoffs"),
        F.count_distinct("order_id").cast("bigint").alias("n_orders"),
    )


def order_status_funnel(events: DataFrame) -> DataFrame:
    w = order_windows(events).where(F.col("anchor").isNotNull())
    per_order = w.groupBy("order_id").agg(
        F.max("anchor").alias("anchor"), F.max("accepted").alias("accepted"), F.max("picked").alias("picked"),
        F.max("doorstep").alias("doorstep"), F.max("delivered").alias("delivered"),
        _first_after_anchor(CANCELLED).alias("cancel"),
    )
    g = per_order.groupBy(
        F.col("anchor.pin_code").alias("pin_code"), F.month("anchor.ts").alias("month"), F.year("anchor.ts").alias("year")
    ).agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.count("accepted").alias("n_accepted"), F.count("picked").alias("n_picked_up"),
        F.count("doorstep").alias("n_at_doorstep"), F.count("delivered").alias("n_delivered"),
        F.count("cancel").alias("n_cancelled"),
    )
    return g.select(
        "pin_code", "month", "year", *[F.col(c).cast("bigint") for c in
                                       ["n_orders", "n_accepted", "n_picked_up", "n_at_doorstep", "n_delivered", "n_cancelled"]],
        (F.col("n_delivered") / F.col("n_orders")).cast("double").alias("delivered_share"),
    )


def city_monthly_summary(events: DataFrame, areas: DataFrame) -> DataFrame:
    """Per city of the anchor's PIN and anchor month: orders, outcomes, rate and mean time.

    ``pin_areas`` is a fixed reference table; it joins one row per anchored order
    (a many-to-one equi-join that Spark may broadcast when it is small).
    """
    w = order_windows(events).where(F.col("anchor").isNotNull())
    per_order = w.groupBy("order_id").agg(
        F.max("anchor").alias("anchor"), F.max("delivered").alias("delivered"),
        F.max(F.when(F.col("canon") == F.lit(CANCELLED), 1).otherwise(0)).alias("cancelled"),
    ).select(
        F.col("anchor.pin_code").alias("pin_code"), F.month("anchor.ts").alias("month"),
        F.year("anchor.ts").alias("year"), F.col("delivered").isNotNull().alias("is_delivered"), "cancelled",
        F.when(F.col("delivered").isNotNull(), elapsed_seconds("anchor.ts", "delivered.ts")).alias("secs"),
    )
    cities = areas.select("pin_code", "city").where(F.col("pin_code").isNotNull()).dropDuplicates(["pin_code"])
    j = per_order.join(cities, "pin_code", "left")
    g = j.groupBy("city", "month", "year").agg(
        F.count(F.lit(1)).alias("n_orders"), F.sum(F.col("is_delivered").cast("int")).alias("n_delivered"),
        F.sum("cancelled").alias("n_cancelled"), F.sum("secs").alias("secs_sum"), F.count("secs").alias("secs_n"),
    )
    return g.select(
        "city", "month", "year", F.col("n_orders").cast("bigint"), F.col("n_delivered").cast("bigint"),
        F.col("n_cancelled").cast("bigint"),
        ratio_half_up(F.col("n_cancelled") * 100, F.col("n_orders"), 2, 5).alias("cancel_rate"),
        ratio_half_up(F.col("secs_sum"), F.col("secs_n") * 60, 2, 10).alias("mean_deliver_minutes"),
    )


def hourly_demand_profile(events: DataFrame) -> DataFrame:
    a = anchors(order_windows(events))
    g = a.groupBy(
        "pin_code", ((F.dayofweek("pending_ts") + 5) % 7 + 1).alias("day_of_week"), F.hour("pending_ts").alias("hour")
    ).agg(F.count(F.lit(1)).alias("n_orders"))
    per_pin = Window.partitionBy("pin_code")
    return g.select(
        "pin_code", F.col("day_of_week").cast("int"), F.col("hour").cast("int"), F.col("n_orders").cast("bigint"),
        (F.col("n_orders") / F.sum("n_orders").over(per_pin)).cast("double").alias("share"),
    )


def pin_monthly_demand(events: DataFrame, areas: DataFrame) -> DataFrame:
    a = anchors(order_windows(events))
    g = a.groupBy("pin_code", "month", "year").agg(F.count(F.lit(1)).alias("n_orders"))
    names = areas.select("pin_code", "locality", "city").where(F.col("pin_code").isNotNull()).dropDuplicates(["pin_code"])
    j = g.join(names, "pin_code", "left")
    per_month = Window.partitionBy("year", "month")
    return j.select(
        "pin_code", "month", "year", "locality", "city", F.col("n_orders").cast("bigint"),
        (F.col("n_orders") / F.sum("n_orders").over(per_month)).cast("double").alias("share_of_month"),
    )


def orders_without_anchor(events: DataFrame) -> DataFrame:
    """Orders with no timed PendingAssignment row. One aggregation keyed by order."""
    ev = events.where(F.col("order_id").isNotNull())
    g = ev.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.max(F.when((F.col("canon") == F.lit(PENDING)) & F.col("ts").isNotNull(), 1).otherwise(0)).alias("anch"),
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
        F.count_distinct(F.when(is_named_partner("partner_id"), F.col("partner_id"))).alias("n_partners"),
    )
    return g.where(F.col("anch") == 0).select(
        "order_id", F.col("n_events").cast("bigint"), "first_ts", "last_ts", F.col("n_partners").cast("bigint")
    )


def out_of_order_deliveries(events: DataFrame) -> DataFrame:
    ev = events.where(F.col("order_id").isNotNull() & F.col("ts").isNotNull())
    g = ev.groupBy("order_id").agg(
        F.min(F.when(F.col("canon") == F.lit(PENDING), F.col("ts"))).alias("first_pending_ts"),
        F.max(F.when(F.col("canon") == F.lit(DELIVERED), F.col("ts"))).alias("last_delivered_ts"),
    )
    return g.where(F.col("last_delivered_ts") < F.col("first_pending_ts")).select(
        "order_id", "first_pending_ts", "last_delivered_ts",
        elapsed_minutes("first_pending_ts", "last_delivered_ts", 2, 14).alias("minutes"),
    )


def timestamp_tie_orders(events: DataFrame) -> DataFrame:
    ev = events.where(F.col("order_id").isNotNull() & F.col("ts").isNotNull()).select(
        "requestor_id", "order_id", "partner_id", "pin_code", "status", "ts"
    ).distinct()
    per_second = ev.groupBy("order_id", "ts").agg(F.count(F.lit(1)).alias("n"))
    g = per_second.where(F.col("n") >= 2).groupBy("order_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("tie_seconds"), F.max("n").cast("bigint").alias("max_rows_in_second")
    )
    return g


def multi_pin_orders(events: DataFrame) -> DataFrame:
    w = order_windows(events)
    g = w.groupBy("order_id").agg(
        F.array_sort(F.collect_set("pin_code")).alias("pins"), F.max("anchor").alias("anchor")
    ).where(F.size("pins") >= 2)
    return g.select("order_id", F.size("pins").cast("bigint").alias("n_pins"), "pins",
                    F.col("anchor.pin_code").alias("anchor_pin"))


def orders_under_several_requestors(events: DataFrame) -> DataFrame:
    ev = events.where(F.col("order_id").isNotNull())
    per = ev.groupBy("order_id", "requestor_id").agg(F.count(F.lit(1)).alias("n"))
    g = per.groupBy("order_id").agg(
        F.array_sort(F.collect_list("requestor_id")).alias("requestors"),
        F.max(F.col("requestor_id").isNull()).alias("has_null"),
    ).where(F.size("requestors") >= 2)
    return g.select("order_id", F.size("requestors").cast("bigint").alias("n_requestors"), "requestors", "has_null")
