"""Checked loads, previews, pseudonyms and alerts. All rows, ids and secrets are made up for the tests."""

import datetime as dt
import glob
import os
from collections import Counter

import pytest

from courierlog import jobs
from courierlog.context import Context, shared_work_dir
from courierlog.operators.relational import conform_to_schema
from courierlog.plans import orders, partner_ids, refresh, requestors, uploads
from courierlog.schema import EVENTS, REQUESTOR_DEFAULTS, REQUESTOR_STATS
from courierlog.sources import csv_lines
from tests.fixtures import canonical_events, events_df, vocab
from tests.oracle_compare import diff, rows_of_spark


def _at(minute, day=1):
    return dt.datetime(2025, 3, day, 10, minute)


@pytest.fixture(scope="module")
def upload_tables(spark):
    """Uploads 1 and 2 are equal but 1 was cut short; 3 repeats 2; 4 isn't listed; 5 has no lines; 6 holds a bad line."""
    line = "R1,O{},P1,500001,accepted,2025-03-01 10:00:00"
    bodies = {1: ["header", line.format(1)], 2: ["header", line.format(1)], 3: ["header", line.format(1)], 4: ["header", line.format(4)],
              6: ["header", line.format(6), "junk", line.format(6)]}
    lines = [(u, n, text) for u, body in bodies.items() for n, text in enumerate(body, 1)]
    files = [(u, f"{u}.csv", _at(u), declared, None) for u, declared in [(1, 3), (2, 2), (3, None), (5, 0), (6, 2)]]
    return (spark.createDataFrame(lines, "upload_id long, line_no int, line string"),
            spark.createDataFrame(files, "upload_id long, file_name string, received_at timestamp_ntz, declared_lines int, source string"))


def test_one_copy_of_every_text_is_loaded(spark, upload_tables):
    lines, files = upload_tables
    base = events_df(spark, [("R9", "O9", "P9", 9, "Delivered", _at(0))])
    r = refresh.Refresher(spark, shared_work_dir(spark), base, vocab(spark))
    want = {(1, "short", 2, 0, 0), (2, "loaded", 2, 1, 0), (3, "duplicate", 2, 0, 0), (4, "unlisted", 2, 0, 0), (5, "loaded", 0, 0, 0), (6, "loaded", 4, 2, 1)}
    for _ in range(2):  # a repeated load doubles nothing
        assert {tuple(row) for row in r.checked_load(lines, files).collect()} == want
        log = Counter(row["order_id"] for row in r.staging_log().collect())
        assert log == {"O9": 1, "O1": 1, "O6": 2}
    stored = rows_of_spark(r.read("requestor_statistics", REQUESTOR_STATS.names))
    assert stored == rows_of_spark(requestors.requestor_monthly_stats(r.canonical(r.staging_log())))


def test_streamed_uploads_join_the_staging_log_once(spark, sf0001):
    work = shared_work_dir(spark)
    streamed = jobs.streaming_upload_ingest(spark, sf0001, work)
    ctx, r = jobs._refresher(spark, sf0001, work)
    total = ctx.table("status_events").count() + streamed.count()
    assert r.staging_log().count() == total
    assert jobs.staging_append(spark, sf0001, work).count() == total


def test_preview_lists_the_differences_of_both_summaries(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    ctx = Context(spark, data_dir)
    before = ctx.table("status_events")
    new = csv_lines.csv_event_ingest(ctx.table("upload_lines"), ctx.vocab).select(*before.columns)
    new = new.unionByName(before.where("requestor_id is not null").limit(5).withColumn("ts", before["ts"] - dt.timedelta(days=40)))
    old, after = ({tuple(r)[:3]: tuple(r)[3:] for r in requestors.requestor_monthly_stats(ctx.canonical(rows)).collect()} for rows in (before, before.unionByName(new)))
    want = {}
    for key in old.keys() | after.keys():
        a, b = old.get(key), after.get(key)
        if a != b:
            kind = "added" if a is None else "removed" if b is None else "changed"
            names = [n for n, x, y in zip(REQUESTOR_STATS.names[3:], a, b, strict=True) if x != y] if a and b else []
            want[key] = (kind, names, *[side[i] if side else None for i in range(3) for side in (a, b)])
    got = refresh.summary_changes(before, new, ctx.vocab).collect()
    assert {tuple(r)[:3]: tuple(r)[3:] for r in got} == want and len(got) == len(want) > 0


def test_pseudonyms_group_as_the_ids_did(spark, tmp_path):
    rows = [("R1", "O1", "R1", 1, "Accepted", _at(0)), ("R1", "O1", "r1", None, None, None), (" ", "", None, 1, "x", _at(1)), ("R1", "O2", "R1 ", 1, "x", _at(1))]
    log = events_df(spark, rows * 2)
    one, again, other = (partner_ids.pseudonymised_events(log, s).collect() for s in ("made-up", "made-up", "another"))
    assert one == again
    for column in range(3):
        ids, names = [r[column] for r in rows * 2], [r[column] for r in one]
        assert all((a == b) == (x == y) for a, x in zip(ids, names, strict=True) for b, y in zip(ids, names, strict=True))
        assert all(x == a if a is None or not a.strip(" ") else x.strip() and x != a for a, x in zip(ids, names, strict=True))
    assert one[0][0] != one[0][2] and one[0][0] != other[0][0]
    assert [tuple(r)[3:] for r in one] == [r[3:] for r in rows * 2]
    plan = partner_ids.pseudonymised_events(log, "made-up")
    assert "made-up" not in plan._jdf.queryExecution().toString()
    plan.write.parquet(str(tmp_path / "out"))
    assert not any(b"made-up" in open(f, "rb").read() for f in glob.glob(str(tmp_path / "out" / "*")))


def test_typos_are_edits_of_an_id_always_beside_them(spark):
    def order(name, *partners):
        return [("R", name, p, 1, "Accepted", _at(k)) for k, p in enumerate(partners)]

    rows = (order("A", "DP12", "DP12", "DP21", "dp12", "DP1", "DP123", "DP13 ") + order("B", "DP12", "DP12", "DP9", "DP999") + order("C", "DP9", "DP12", "DP12"))
    got = {(r["partner_id"], r["likely_id"], r["edits"]) for r in partner_ids.partner_id_typos(events_df(spark, rows * 2)).collect()}
    assert got == {("DP21", "DP12", 1), ("dp12", "DP12", 0), ("DP1", "DP12", 1), ("DP123", "DP12", 1)}


def test_missing_columns_take_their_default(spark):
    rows = spark.createDataFrame([("R1", "3", 2025)], "requestor_id string, month string, year int")
    assert tuple(conform_to_schema(rows, REQUESTOR_STATS, REQUESTOR_DEFAULTS).first()) == ("R1", 3, 2025, 0, 0, 0, 0, 0, 0, None, None, None)
    r = refresh.Refresher(spark, shared_work_dir(spark), spark.createDataFrame([], EVENTS), vocab(spark))
    assert r._replace_summary("some_statistics", rows, REQUESTOR_STATS, REQUESTOR_DEFAULTS).first()["total_delivered"] == 0


def test_times_do_not_depend_on_the_session_time_zone(spark):
    rows = [("R", "A", "P", 1, "Accepted", dt.datetime(2025, 7, 1)), ("R", "B", "P", 1, "Accepted", dt.datetime(2025, 7, 1, 0, 1))]
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("Asia/Tokyo", "America/Lima"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            assert [r["order_id"] for r in orders.open_orders_as_of(canonical_events(spark, rows), vocab(spark)).collect()] == ["A"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_uploads_of_no_table_have_no_outcome(spark, upload_tables):
    lines, files = (t.where("upload_id < 0") for t in upload_tables)
    assert uploads.upload_outcomes(files, lines).isEmpty()
