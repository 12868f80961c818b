"""The order process against brute force. All rows are made up for the tests."""

import datetime as dt
import itertools
import random
from collections import Counter

import pytest

from courierlog.plans import process
from tests.fixtures import CODES, canonical_events, vocab

NAMES = [c[0] for c in CODES]
TERMINAL = {c[0] for c in CODES if c[3]}
START = dt.datetime(2025, 3, 1)


def _orders(seed, n, names=NAMES, size=9):
    """Random paths, with unknown statuses and repeated rows that change nothing."""
    rng = random.Random(seed)
    paths = [rng.choices(names, k=rng.randint(1, size)) for _ in range(n)]
    rows = [("R", f"O{i}", "P", 1, s, START + dt.timedelta(minutes=k)) for i, path in enumerate(paths) for k, s in enumerate(path)]
    noise = [("R", f"O{i}", "P", 1, rng.choice(["Lost", None]), START + dt.timedelta(seconds=30)) for i in range(n)]
    return paths, rows + noise + rng.sample(rows, len(rows) // 3) + [("R", None, "P", 1, "Accepted", START), ("R", "O0", "P", 1, "Accepted", None)]


def test_odds_are_the_mean_of_those_that_follow(spark):
    paths, rows = _orders(1, 80, [n for n in NAMES if n != "Returned"])
    rows += [("R", "loop", "P", 1, s, START + dt.timedelta(minutes=k)) for k, s in enumerate(["Returned", "Accepted"])]
    paths.append(["Returned", "Accepted"])
    got = {r["status"]: (r["n_steps"], r["p_delivered"]) for r in process.delivery_odds_by_status(canonical_events(spark, rows), vocab(spark)).collect()}
    steps = Counter(pair for path in paths for pair in itertools.pairwise(path))
    assert set(got) == {s for path in paths for s in path}
    for status, (n, odds) in got.items():
        onward = {b: k for (a, b), k in steps.items() if a == status}
        if status in TERMINAL:
            assert (n, odds) == (0, float(status == "Delivered"))
        else:
            assert n == sum(onward.values())
            assert odds == pytest.approx(sum(k * got[b][1] for b, k in onward.items()) / n if n else 0)


def test_odds_without_a_way_to_deliver(spark):
    rows = [("R", "A", "P", 1, s, START + dt.timedelta(minutes=k)) for k, s in enumerate(["PendingAssignment", "Accepted", "PendingAssignment"])]
    got = {tuple(r) for r in process.delivery_odds_by_status(canonical_events(spark, rows), vocab(spark)).collect()}
    assert got == {("PendingAssignment", 1, 0.0), ("Accepted", 1, 0.0)}
    assert process.delivery_odds_by_status(canonical_events(spark, []), vocab(spark)).isEmpty()


def _match(path, expected):
    """Longest common subsequence, then the earliest places in ``expected``, by trying all choices."""
    for size in range(min(len(path), len(expected)), -1, -1):
        for places in itertools.combinations(range(len(expected)), size):
            steps = iter(path)
            if all(expected[p] in steps for p in places):
                kept = [expected[p] for p in places]
                added = Counter(path) - Counter(kept)
                return [s for s in expected if s not in kept], [s for s in NAMES for _ in range(added[s])]


@pytest.mark.parametrize("expected", [None, ["Delivered", "Accepted", "Dropped"], []])
def test_paths_are_matched_to_the_expected_one(spark, expected):
    paths, rows = _orders(2, 150, NAMES[:9])
    found = process.path_conformance(canonical_events(spark, rows), vocab(spark), expected).collect()
    want = {tuple(p): (n, *_match(p, NAMES[:8] if expected is None else expected)) for p, n in Counter(map(tuple, paths)).items()}
    assert {tuple(r["path"]): (r["n_orders"], r["skipped"], r["added"]) for r in found} == want and len(found) == len(want)


def test_a_plain_shift_is_found(spark):
    rows = []
    for i in range(80):
        at = dt.datetime(2025, 3, 1) + dt.timedelta(days=i // 2)
        rows += [("R", f"O{i}", "", 5, "PendingAssignment", at), ("R", f"O{i}", "P", 5, "Accepted", at + dt.timedelta(minutes=2 if i < 40 else 6))]
    got = process.stage_time_shifts(canonical_events(spark, rows)).collect()
    assert [tuple(r) for r in got] == [(5, "ACCEPT", dt.date(2025, 3, 21), 40, 40, 2.0, 6.0, 1.0)]
    level = [(*r[:5], r[5] if r[4] == "PendingAssignment" else r[5].replace(minute=2)) for r in rows]
    assert tuple(process.stage_time_shifts(canonical_events(spark, level)).first())[2:] == (dt.date(2025, 3, 16), 30, 50, 2.0, 2.0, 0.0)
