"""Repaired logs, status steps and open orders on hand-written rows. All rows are made up for the tests."""

import datetime as dt
from decimal import Decimal as D

from courierlog.plans import orders, quality
from courierlog.schema import EVENT_COLUMNS
from tests.fixtures import canonical_events, events_df, vocab


def _at(text):
    return dt.datetime.fromisoformat(f"2025-03-{text}")


def test_repairs_fill_gaps_within_an_order_only(spark):
    reset = dt.datetime(1970, 1, 1)
    rows = [
        ("R1", "A", "DP1", 500001, "accepted", _at("01 10:00:00")),
        (" ", "A", "dp1", None, "Accepted", _at("01 10:00:00")),
        ("R1", "A", "DP1", 500001, "Delivered ", reset),
        ("R1", "B", "", 500001, None, _at("01 11:00:00")),
        ("R2", "B", None, 500002, None, _at("01 11:00:00")),
        (None, "B", None, None, None, _at("01 11:00:00")),
        (None, None, "DP1", None, "Lost", None),
        (None, None, "DP1", None, "Lost", None),
        ("R9", None, "DP1", 500009, "Lost", None),
    ]
    once = quality.repaired_events(events_df(spark, rows), vocab(spark))
    assert {tuple(r) for r in once.collect()} == {
        ("R1", "A", "DP1", 500001, "Accepted", _at("01 10:00:00")),
        ("R1", "A", "DP1", 500001, "Delivered ", None),
        *rows[3:7], rows[8],
    }
    assert once.count() == 7 and once.columns == EVENT_COLUMNS
    again = quality.repaired_events(once, vocab(spark))
    assert {tuple(r) for r in again.collect()} == {tuple(r) for r in once.collect()} and again.count() == 7


def test_status_steps_have_exact_medians_and_ignore_repeats(spark):
    rows = [("R", o, "P", 1, s, _at(f"01 10:00:{t:02}")) for o, s, t in [
        ("A", "PendingAssignment", 0), ("A", "accepted", 10), ("A", "Accepted", 12),
        ("B", "PendingAssignment", 0), ("B", "Accepted", 13)]]
    ev = canonical_events(spark, rows + rows[:2])
    got = {tuple(r) for r in orders.status_transition_times(ev).collect()}
    # 11.5 seconds are 0.1916 minutes.
    assert got == {("PendingAssignment", "Accepted", 2, 2, D("0.19")), ("Accepted", "Accepted", 1, 1, D("0.03"))}


def test_open_orders_peak_across_midnight(spark):
    spans = [("A", "01 23:50:00", "02 00:10:00"), ("B", "02 00:05:00", "02 00:06:00"), ("C", "02 00:06:00", "02 00:20:00"),
             ("D", "02 00:10:00", "02 00:10:00"), ("E", "02 00:00:00", "05 00:00:00")]
    rows = [("R", o, "P", None, s, _at(t)) for o, start, end in spans for s, t in [("PendingAssignment", start), ("Delivered", end)]]
    got = [tuple(r) for r in orders.peak_open_orders(canonical_events(spark, rows), vocab(spark)).orderBy("order_date").collect()]
    assert got == [(None, dt.date(2025, 3, 1), 1, 1, _at("01 23:50:00")), (None, dt.date(2025, 3, 2), 3, 2, _at("02 00:05:00"))]
    longer = orders.peak_open_orders(canonical_events(spark, rows), vocab(spark), max_hours=72).where("order_date = '2025-03-02'")
    assert tuple(longer.first())[2:] == (4, 3, _at("02 00:05:00"))
