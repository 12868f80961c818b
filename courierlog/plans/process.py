"""The order process seen as a whole: chances of delivery, departures from the expected path, patience, shifts of stage times.

All of these first reduce the log to one row per order, or to the few distinct steps, paths or days
that orders share, on the funnel's ``order_id`` partitioning. What follows is small and does not grow with the log.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courierlog.functions.columns import elapsed_seconds
from courierlog.operators.funnel import after_anchor, event_order, order_level, order_windows, stage_array
from courierlog.operators.vocabulary import Vocabulary
from courierlog.schema import CANCELLED, DELIVERED, EVENT_COLUMNS, PENDING


def _known_rows(events: DataFrame) -> DataFrame:
    """Timed rows of orders with a canonical status, equal rows of an order once."""
    rows = events.where("order_id is not null and ts is not null and canon is not null")
    return rows.select(*EVENT_COLUMNS, "canon", "rank").repartition("order_id").distinct()


def delivery_odds_by_status(events: DataFrame, vocab: Vocabulary) -> DataFrame:
    """Chance that an order in a status is still delivered, from how often each status follows each other one.

    The statuses form an absorbing Markov chain: terminal ones end an order, and every other one passes on
    the chances of those that follow it. Only the counts per pair of statuses reach the driver, at most the
    square of the vocabulary's size.
    """
    ordered = Window.partitionBy("order_id").orderBy(*event_order())
    steps = _known_rows(events).select(F.col("canon").alias("here"), F.lead("canon").over(ordered).alias("next"))
    counts = {(r["here"], r["next"]): r["n"] for r in steps.groupBy("here", "next").agg(F.count("*").alias("n")).collect()}
    ends = {name for name, terminal in zip(vocab.names, vocab.terminal, strict=True) if terminal}
    statuses = sorted({here for here, _ in counts})
    onward = {s: {b: n for (a, b), n in counts.items() if a == s and b is not None} if s not in ends else {} for s in statuses}
    hopeful, grown = {DELIVERED}, True
    while grown:  # statuses from which some chain of steps leads to a delivery
        more = {s for s in statuses if hopeful & onward[s].keys()} - hopeful
        grown, hopeful = bool(more), hopeful | more
    open_ = [s for s in statuses if s in hopeful and s not in ends]
    shares = np.array([[onward[a].get(b, 0) for b in [*open_, DELIVERED]] for a in open_], dtype=float).reshape(len(open_), len(open_) + 1)
    shares /= np.array([sum(onward[a].values()) for a in open_], dtype=float)[:, None]
    odds = dict(zip(open_, np.linalg.solve(np.eye(len(open_)) - shares[:, :-1], shares[:, -1]).tolist(), strict=True)) if open_ else {}
    if DELIVERED in ends:
        odds[DELIVERED] = 1.0
    rows = [(s, sum(onward[s].values()), min(1.0, odds.get(s, 0.0))) for s in statuses]
    return events.sparkSession.createDataFrame(rows, "status string, n_steps long, p_delivered double")


def expected_path(vocab: Vocabulary) -> list[str]:
    """The listed statuses from the first pending one to the delivery."""
    return list(vocab.names[vocab.names.index(PENDING):vocab.names.index(DELIVERED) + 1])


def path_conformance(events: DataFrame, vocab: Vocabulary, expected: list[str] | None = None) -> DataFrame:
    """Per distinct path, the orders that took it, the ``expected`` statuses it skipped and the steps it added.

    As many steps as possible are kept in the expected order; of several choices, the one that stands
    earliest in it. Paths are counted first, and each is matched once: a fold over its steps that remembers the best
    choice ending at each expected status.
    """
    expected = expected_path(vocab) if expected is None else expected
    if len(set(expected)) < len(expected):
        raise ValueError("expected statuses must differ")
    step = F.struct("ts", "rank", "partner_id", "pin_code", "requestor_id", "status", "canon")
    paths = _known_rows(events).groupBy("order_id").agg(F.array_sort(F.collect_list(step)).alias("steps"))
    counts = paths.groupBy(F.col("steps.canon").alias("path")).agg(F.count("*").alias("n_orders"))
    names = F.array(*map(F.lit, expected)).cast("array<string>")
    nothing = F.array().cast("array<int>")

    def best(choices):
        """The longest choice; of several, the first in the order of the expected statuses."""
        return F.array_min(F.transform(choices, lambda c: F.struct((-F.size(c)).alias("less"), c.alias("kept"))))["kept"]

    def take(ending, status):
        place = F.array_position(names, status).cast("int")
        before = F.concat(F.array(nothing), F.slice(ending, 1, F.greatest(place - 1, F.lit(0))))
        longer = F.concat(best(before), F.array(place))
        return F.transform(ending, lambda c, i: F.when(i + 1 == place, best(F.array(c, longer))).otherwise(c))

    kept = best(F.concat(F.array(nothing), F.aggregate("path", F.array_repeat(nothing, len(expected)), take)))
    found = counts.withColumn("kept", F.transform(kept, lambda k: F.element_at(names, k)))

    def added(status: str):
        return F.array_repeat(F.lit(status), F.size(F.filter("path", lambda x: x == status)) - F.array_contains("kept", status).cast("int"))

    return found.select("path", "n_orders", F.array_except(names, "kept").alias("skipped"), F.concat(*map(added, vocab.names)).alias("added"))


def cancellation_survival(events: DataFrame, areas: DataFrame, max_hours: int = 24) -> DataFrame:
    """Share of a city's customers still waiting after each minute at which one gave up (a product-limit estimate).

    A wait runs from an order's first pending event to the next status of another kind, or to the order's last
    event. Customers who were served or still wait count as waiting until then. Longer waits than ``max_hours`` are left out.
    """
    moved = F.col("canon").isNotNull() & (F.col("canon") != PENDING) & F.col("ts").isNotNull() & after_anchor()
    waits = order_windows(events).where("anchor is not null").groupBy("order_id").agg(
        F.max("anchor").alias("anchor"), F.min(F.when(moved, F.struct("step", "ts", "canon"))).alias("end"), F.max("ts").alias("last_ts"))
    waits = waits.select(
        F.col("anchor.pin_code").alias("pin_code"), F.coalesce(F.col("end.canon") == CANCELLED, F.lit(False)).alias("gave_up"),
        F.floor(elapsed_seconds("anchor.ts", F.coalesce("end.ts", "last_ts")) / 60).alias("minute")).where(F.col("minute") <= 60 * max_hours)
    per_pin = waits.groupBy("pin_code", "minute").agg(F.count("*").alias("n"), F.count_if("gave_up").alias("n_gave_up"))
    cities = areas.where("pin_code is not null").select("pin_code", "city").dropDuplicates(["pin_code"])
    per_city = per_pin.join(cities, "pin_code", "left").groupBy("city", "minute").agg(F.sum("n").alias("n"), F.sum("n_gave_up").alias("n_gave_up"))
    longest_first = Window.partitionBy("city").orderBy(F.col("minute").desc())
    rows = per_city.withColumn("n_waiting", F.sum("n").over(longest_first)).where("n_gave_up > 0")
    upto = Window.partitionBy("city").orderBy("minute")
    left = F.exp(F.sum(F.log(1 - F.col("n_gave_up") / F.col("n_waiting"))).over(upto))
    return rows.select("city", "minute", "n_waiting", "n_gave_up",
                       F.when(F.col("n_gave_up") == F.col("n_waiting"), 0.0).otherwise(left).alias("share_waiting"))


def stage_time_shifts(events: DataFrame, min_rows: int = 30, max_hours: int = 24) -> DataFrame:
    """Per PIN code and stage, the date that best splits its stage times into two levels.

    Stage rows are summed per day first. A split's squared differences are those around the overall mean less
    ``(n2 s1 - n1 s2)² / (n1 n2 n)``, so running sums over the days suffice. Days on either side hold ``min_rows`` rows.
    """
    first = order_level(order_windows(events)).where("anchor is not null")
    rows = first.select(F.col("anchor.pin_code").alias("pin_code"), F.to_date("anchor.ts").alias("day"), F.explode(stage_array()).alias("s"))
    cents = F.col("s.cents").cast("decimal(38, 0)")
    days = rows.where(F.col("s.cents") <= max_hours * 6000).groupBy("pin_code", F.col("s.stage").alias("stage"), "day").agg(
        F.count("*").alias("n"), F.sum(F.col("s.cents")).cast("decimal(38, 0)").alias("total"), F.sum(cents * cents).cast("decimal(38, 0)").alias("squares"))
    group = Window.partitionBy("pin_code", "stage")
    before = group.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    splits = days.select(
        "pin_code", "stage", "day", F.sum("n").over(before).alias("n1"), F.sum("total").over(before).cast("decimal(38, 0)").alias("s1"),
        *[F.sum(c).over(group).cast(t).alias(f"all_{c}") for c, t in (("n", "bigint"), ("total", "decimal(38, 0)"), ("squares", "decimal(38, 0)"))])
    splits = splits.withColumns({"n2": F.expr("all_n - n1"), "s2": F.expr("all_total - s1")}).where(f"n1 >= {min_rows} and n2 >= {min_rows}")
    apart = F.expr("cast(n2 * s1 - n1 * s2 as double)")
    between = (apart * apart / (F.col("n1").cast("double") * F.col("n2"))).alias("between")
    best = splits.groupBy("pin_code", "stage").agg(F.min(F.struct(
        (-between).alias("less"), "day", "n1", "n2", "s1", "s2", F.expr("cast(all_n * all_squares - all_total * all_total as double)").alias("around"))).alias("b"))
    mean = {k: F.col(f"b.s{k}").cast("double") / (100 * F.col(f"b.n{k}")) for k in (1, 2)}
    explained = F.when(F.col("b.around") > 0, F.least(F.lit(1.0), -F.col("b.less") / F.col("b.around"))).otherwise(0.0)
    return best.select("pin_code", "stage", F.col("b.day").alias("shift_date"), F.col("b.n1").alias("n_before"), F.col("b.n2").alias("n_after"),
                       mean[1].alias("mean_before"), mean[2].alias("mean_after"), explained.alias("explained"))
