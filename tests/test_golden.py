"""The six-order fixture, with every expected value worked out by hand."""

from decimal import Decimal as D

from courierlog.operators import funnel
from courierlog.plans import partners, requestors
from tests.fixtures import golden_events


def _rows(df, *order):
    return [tuple(r) for r in df.orderBy(*order).collect()]


def test_stage_durations(spark):
    got = _rows(funnel.stage_durations(funnel.order_windows(golden_events(spark))), "order_id", "stage")
    want = [
        ("A", 500001, "P1", 1, 2025, "ACCEPT", D("2.00")),
        ("A", 500001, "P1", 1, 2025, "DELIVER", D("30.00")),
        ("A", 500001, "P1", 1, 2025, "DOORSTEP", D("15.00")),
        ("A", 500001, "P1", 1, 2025, "PICKUP", D("10.00")),
        ("B", 500001, "P1", 1, 2025, "ACCEPT", D("5.00")),
        ("B", 500001, "P2", 1, 2025, "DELIVER", D("36.67")),
        ("B", 500001, "P2", 1, 2025, "DOORSTEP", D("15.00")),
        ("B", 500001, "P2", 1, 2025, "PICKUP", D("15.00")),
        ("D", 500002, "P3", 1, 2025, "ACCEPT", D("3.00")),
        ("D", 500002, "P3", 1, 2025, "PICKUP", D("10.00")),
        ("E", 500003, "P3", 1, 2025, "ACCEPT", D("1.00")),
        ("E", 500003, "P3", 1, 2025, "DELIVER", D("25.00")),
    ]
    assert got == want


def _counts(s):
    return tuple(int(x) for x in s.split())


def _d(x):
    return None if x is None else D(x)


SCRIPT = [
    (500001, "P1", 1, 2, "0 5 4 4 4 4 4 4 1 0 0 0 0 0", "2.67", "10.00", "15.00", "30.00"),
    (500001, "P2", 1, 1, "0 3 0 0 3 0 3 3 0 0 0 0 0 0", None, "15.00", "15.00", "36.67"),
    (500002, "P3", 2, 1, "0 1 0 0 1 0 0 0 0 0 1 1 1 0", None, None, None, None),
    (500003, "P3", 1, 1, "0 2 0 0 0 0 2 2 0 2 0 0 0 0", "1.00", None, None, "25.00"),
    (500003, "P4", 1, 2, "0 0 0 0 0 0 0 2 0 0 0 0 0 0", None, None, None, None),
]
DOCUMENTED = [
    (500001, "P1", 1, 2, "0 2 1 1 1 1 1 1 1 0 0 0 0 0", "3.50", "10.00", "15.00", "30.00"),
    (500001, "P2", 1, 1, "0 1 0 0 1 0 1 1 0 0 0 0 0 0", None, "15.00", "15.00", "36.67"),
    (500002, "P3", 1, 1, "0 1 0 0 1 0 0 0 0 0 1 1 1 0", "3.00", "10.00", None, None),
    (500003, "P3", 1, 1, "0 1 0 0 0 0 1 1 0 1 0 0 0 0", "1.00", None, None, "25.00"),
    (500003, "P4", 1, 1, "0 0 0 0 0 0 0 1 0 0 0 0 0 0", None, None, None, None),
    (500003, "P4", 2, 1, "0 0 0 0 0 0 0 1 0 0 0 0 0 0", None, None, None, None),
]


def _expected(rows):
    out = []
    for pin, p, m, n, counts, a, b, c, d in rows:
        out.append((pin, p, m, 2025, n, *_counts(counts), _d(a), _d(b), _d(c), _d(d)))
    return out


def test_partner_stats_script(spark):
    got = _rows(partners.partner_monthly_stats(golden_events(spark), "script"), "pin_code", "partner_id", "month")
    assert got == _expected(SCRIPT)


def test_partner_stats_documented(spark):
    got = _rows(partners.partner_monthly_stats(golden_events(spark), "documented"), "pin_code", "partner_id", "month")
    assert got == _expected(DOCUMENTED)


REQ_SCRIPT = [
    ("R1", 1, 2025, 3, 2, 1, 0, D("33.33"), D("0.00"), D("33.33"), 500001, "P1"),
    ("R2", 1, 2025, 2, 1, 0, 1, D("0.00"), D("50.00"), D("45.00"), 500002, "P4"),
    ("R3", 1, 2025, 1, 1, 0, 0, D("0.00"), D("0.00"), D("-10.00"), 500003, "P4"),
]
REQ_DOCUMENTED = [
    ("R1", 1, 2025, 3, 2, 1, 0, D("33.33"), D("0.00"), D("33.33"), 500001, "P1"),
    ("R2", 1, 2025, 2, 1, 0, 1, D("0.00"), D("50.00"), D("25.00"), 500002, "P4"),
    ("R3", 2, 2025, 1, 1, 0, 0, D("0.00"), D("0.00"), None, 500003, "P4"),
]


def test_requestor_stats_script(spark):
    got = _rows(requestors.requestor_monthly_stats(golden_events(spark), "script"), "requestor_id", "month")
    assert got == REQ_SCRIPT


def test_requestor_stats_documented(spark):
    got = _rows(requestors.requestor_monthly_stats(golden_events(spark), "documented"), "requestor_id", "month")
    assert got == REQ_DOCUMENTED
