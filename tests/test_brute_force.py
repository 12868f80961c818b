"""Jobs without reference SQL, checked against plain-Python versions on small made-up rows."""

import datetime as dt
from collections import defaultdict

from courierlog.plans import partner_reports
from tests.fixtures import events_df

T0 = dt.datetime(2025, 3, 1, 8, 0, 0)


def _t(minutes, seconds=0):
    return T0 + dt.timedelta(minutes=minutes, seconds=seconds)


# Made-up rows: exact 60-minute gaps, equal times, repeats, blank and NULL partners, a NULL order.
SHIFT_ROWS = [
    ("R1", "O1", "P1", 1, "Accepted", _t(0)),
    ("R1", "O1", "P1", 1, "Accepted", _t(0)),
    ("R1", "O2", "P1", 1, "PickedUp", _t(60)),
    ("R1", "O3", "P1", 1, "PickedUp", _t(120, 1)),
    ("R1", None, "P1", 1, "PickedUp", _t(120, 1)),
    ("R1", "O3", "P1", 1, "Delivered", _t(300)),
    ("R1", "O4", " ", 1, "Delivered", _t(5)),
    ("R1", "O4", None, 1, "Delivered", _t(5)),
    ("R1", "O4", "p1", 1, "Delivered", _t(7)),
    ("R1", "O4", "p1", 1, "Delivered", None),
]


def _brute_shifts(rows, gap=60):
    by_partner = defaultdict(list)
    for r in rows:
        if r[5] is not None and r[2] is not None and r[2].strip(" ") != "":
            by_partner[r[2]].append(r)
    out = set()
    for p, rs in by_partner.items():
        rs.sort(key=lambda r: r[5])
        shift = [rs[0]]
        for r in rs[1:]:
            if (r[5] - shift[-1][5]).total_seconds() > gap * 60:
                out.add(_close(p, shift))
                shift = []
            shift.append(r)
        out.add(_close(p, shift))
    return out


def _close(p, shift):
    start, end = shift[0][5], shift[-1][5]
    orders = {r[1] for r in shift if r[1] is not None}
    secs = (end - start).total_seconds()
    return (p, start, end, len(shift), len(orders), round(secs / 60 + 1e-9, 2))


def test_partner_shift_sessions_match_brute_force(spark):
    got = {(r[0], r[1], r[2], r[3], r[4], float(r[5])) for r in
           partner_reports.partner_shift_sessions(events_df(spark, SHIFT_ROWS)).collect()}
    assert got == _brute_shifts(SHIFT_ROWS)


# Made-up crews: P1-P2 via O1, P2-P3 via O2 (a chain), P4 alone, P5-P6 via O4, blanks ignored.
CREW_ROWS = [
    ("R", "O1", "P1", 1, "Accepted", T0), ("R", "O1", "P2", 1, "Accepted", T0),
    ("R", "O2", "P3", 1, "Accepted", T0), ("R", "O2", "P2", 1, "Dropped", T0),
    ("R", "O3", "P4", 1, "Accepted", T0), ("R", "O3", "", 1, "PendingAssignment", T0),
    ("R", "O4", "P6", 1, "Accepted", T0), ("R", "O4", "P5", 1, "Accepted", None),
    ("R", None, "P1", 1, "Accepted", T0), ("R", None, "P4", 1, "Accepted", T0),
]


def _brute_components(rows):
    parent = {}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    by_order = defaultdict(set)
    for r in rows:
        if r[1] is not None and r[2] is not None and r[2].strip(" ") != "":
            parent.setdefault(r[2], r[2])
            by_order[r[1]].add(r[2])
    for ps in by_order.values():
        ps = sorted(ps)
        for q in ps[1:]:
            a, b = find(ps[0]), find(q)
            parent[max(a, b)] = min(a, b)
    comp = {p: find(p) for p in parent}
    size = defaultdict(int)
    for c in comp.values():
        size[c] += 1
    return {(p, c, size[c]) for p, c in comp.items()}
