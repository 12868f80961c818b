"""The per-order funnel: event order, anchor, gated milestones and stage rows.

An order's life is the set of log rows sharing its ``order_id``. All operators here
work on one hash partitioning by ``order_id`` and one sort inside it: the event
order is a ``row_number`` over that sort, and every milestone is the first row of
the order that meets its condition, chained so that each milestone only sees rows
after its gate. Spark plans the chain as one exchange, one sort and three window
passes; no row leaves the JVM.

Event order inside an order: ``ts`` ascending (rows without a time go last and
take part in no milestone), then the status rank, partner, PIN, requestor and the
stored status, all ascending with NULLs first. Rows tied on every key are equal,
so the numbering is fully determined.

Milestones (each set once, by the first qualifying row):

* anchor    - first ``PendingAssignment`` row;
* accepted  - first ``Accepted`` row after the anchor;
* picked up - first ``PickedUp`` row after the accepted row;
* doorstep  - first ``ArrivedatDoorStep`` row after the picked-up row;
* delivered - first ``Delivered`` row after the anchor.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courierlog.functions.columns import elapsed_minutes_unscaled, unscaled_to_decimal
from courierlog.schema import ACCEPTED, DELIVERED, DOORSTEP, PENDING, PICKED_UP


def whole_order() -> Window:
    """Window over all rows of an order (no frame order)."""
    return Window.partitionBy("order_id")


def event_order() -> list[Column]:
    return [
        F.col("ts").asc_nulls_last(),
        F.col("rank").asc_nulls_first(),
        F.col("partner_id").asc_nulls_first(),
        F.col("pin_code").asc_nulls_first(),
        F.col("requestor_id").asc_nulls_first(),
        F.col("status").asc_nulls_first(),
    ]

MILESTONES = ["anchor", "accepted", "picked", "doorstep", "delivered"]


def after_anchor() -> Column:
    """True for timed rows that come after their order's anchor in event order."""
    return F.col("anchored")


def _timed(status: str) -> Column:
    return (F.col("canon") == F.lit(status)) & F.col("ts").isNotNull()


def order_windows(events: DataFrame) -> DataFrame:
    """Rows with a non-null ``order_id``, each carrying its order's milestones.

    ``events`` must have ``canon`` and ``rank`` (see ``with_canonical_status``).
    Adds ``step`` (1, 2, ... in event order; rows without a time come last),
    ``anchored`` (see ``after_anchor``) and the struct columns ``anchor``,
    ``first_timed``, ``accepted``, ``picked``, ``doorstep`` and ``delivered``, or
    NULL when the milestone does not exist. ``anchor`` and ``first_timed`` hold
    their row's ``ts``, ``pin_code``, ``requestor_id`` and ``partner_id``; the others
    hold ``step``, ``ts`` and ``partner_id``.
    """
    ordered = Window.partitionBy("order_id").orderBy(*event_order())
    # Same partitioning and order as the numbering: every pass reuses its sort.
    whole = ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    earlier = ordered.rowsBetween(Window.unboundedPreceding, -1)
    timed = F.col("ts").isNotNull()

    def first(cond: Column, *payload: str) -> Column:
        return F.first(F.when(cond, F.struct(*payload)), ignorenulls=True).over(whole)

    order_row = ["ts", "pin_code", "requestor_id", "partner_id"]
    end_row = ["step", "ts", "partner_id"]
    df = events.where(F.col("order_id").isNotNull()).select(
        "*",
        F.row_number().over(ordered).alias("step"),
        first(_timed(PENDING), *order_row).alias("anchor"),
        first(timed, *order_row).alias("first_timed"),
        (timed & (F.count(F.when(_timed(PENDING), True)).over(earlier) > 0)).alias("anchored"),
    )
    # Milestones with the same gate share one window pass.
    df = df.select(
        "*",
        first(_timed(ACCEPTED) & after_anchor(), *end_row).alias("accepted"),
        first(_timed(DELIVERED) & after_anchor(), *end_row).alias("delivered"),
        F.last(F.when(_timed(PICKED_UP), F.col("step")), ignorenulls=True).over(earlier).alias("_pickup"),
    )
    # A row comes after the picked-up milestone if the last pickup before it comes after the accepted one.
    gate = F.col("accepted.step")
    return df.select(
        "*",
        first(_timed(PICKED_UP) & (F.col("step") > gate), *end_row).alias("picked"),
        first(_timed(DOORSTEP) & (F.col("_pickup") > gate), *end_row).alias("doorstep"),
    ).drop("_pickup")


def order_level(windowed: DataFrame) -> DataFrame:
    """One row per order: the row at step 1 carries every order-level value."""
    return windowed.where(F.col("step") == 1)


def event_sequence(windowed: DataFrame) -> DataFrame:
    """Timed rows of each order numbered in event order."""
    return windowed.where(F.col("ts").isNotNull()).select(
        "order_id", F.col("step").cast("int").alias("step"),
        "requestor_id", "partner_id", "pin_code", "status", "ts",
    )


def anchors(windowed: DataFrame) -> DataFrame:
    """Each order's first PendingAssignment row: start time, PIN, month and year."""
    a = F.col("anchor")
    return order_level(windowed).where(a.isNotNull()).select(
        "order_id",
        a.ts.alias("pending_ts"),
        a.pin_code.alias("pin_code"),
        F.month(a.ts).alias("month"),
        F.year(a.ts).alias("year"),
        a.requestor_id.alias("requestor_id"),
        a.partner_id.alias("partner_id"),
    )


def milestones(windowed: DataFrame) -> DataFrame:
    """Per anchored order, the time and partner of each gated milestone."""
    return order_level(windowed).where(F.col("anchor").isNotNull()).select(
        "order_id",
        F.col("anchor.ts").alias("pending_ts"),
        F.col("accepted.ts").alias("accepted_ts"),
        F.col("accepted.partner_id").alias("accepted_partner"),
        F.col("picked.ts").alias("picked_up_ts"),
        F.col("picked.partner_id").alias("picked_up_partner"),
        F.col("doorstep.ts").alias("doorstep_ts"),
        F.col("doorstep.partner_id").alias("doorstep_partner"),
        F.col("delivered.ts").alias("delivered_ts"),
        F.col("delivered.partner_id").alias("delivered_partner"),
    )


# Stage, the milestone that ends it, the milestone it is timed from.
STAGES = [
    ("ACCEPT", "accepted", "anchor"),
    ("PICKUP", "picked", "accepted"),
    ("DOORSTEP", "doorstep", "picked"),
    ("DELIVER", "delivered", "anchor"),
]


def stage_array() -> Column:
    """The order's stage rows as ``array<struct<stage, partner_id, cents, step>>``.

    A stage exists when its end milestone exists and names a partner (NULL
    suppresses the stage; '' and ' ' do not). ``cents`` is the duration in hundredths
    of a minute (rounded half away from zero); ``step`` is the end milestone's.
    """
    items = []
    for stage, end, start in STAGES:
        e, s = F.col(end), F.col(start)
        items.append(
            F.when(
                e.isNotNull() & e.partner_id.isNotNull(),
                F.struct(
                    F.lit(stage).alias("stage"),
                    e.partner_id.alias("partner_id"),
                    elapsed_minutes_unscaled(s.ts, e.ts, 2).alias("cents"),
                    e.step.alias("step"),
                ),
            )
        )
    return F.filter(F.array(*items), lambda x: x.isNotNull())


def stage_durations(windowed: DataFrame) -> DataFrame:
    """Up to four timed stages per anchored order, credited to the ending partner.

    ``pin_code``, ``month`` and ``year`` are the anchor's for every stage.
    """
    lvl = order_level(windowed).where(F.col("anchor").isNotNull())
    lvl = lvl.select(
        "order_id",
        F.col("anchor.pin_code").alias("pin_code"),
        F.month("anchor.ts").alias("month"),
        F.year("anchor.ts").alias("year"),
        F.explode(stage_array()).alias("s"),
    )
    return lvl.select(
        "order_id", "pin_code", F.col("s.partner_id").alias("partner_id"), "month", "year",
        F.col("s.stage").alias("stage"), unscaled_to_decimal("s.cents", 2, 10).alias("minutes"),
    )
