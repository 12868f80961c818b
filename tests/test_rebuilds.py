"""Refreshes after late rows, streams over tables of several files, and results on hand-written orders."""

import datetime as dt
import os
import tempfile

from courierlog import jobs
from courierlog.context import Context, shared_work_dir
from courierlog.operators.components import connected_components
from courierlog.plans import orders, refresh
from courierlog.schema import EVENTS
from tests.fixtures import vocab
from tests.oracle_compare import diff, rows_of_spark


def _log(spark, rows):
    return spark.createDataFrame([(r, o, p, pin, s, dt.datetime.fromisoformat(t) if t else None) for r, o, p, pin, s, t in rows], EVENTS)


def test_late_rows_that_empty_a_month_leave_what_a_full_rebuild_gives(spark):
    base = _log(spark, [("R1", "O1", "", 1, "PendingAssignment", "2025-05-02 10:00:00"), ("R1", "O1", "P1", 1, "Delivered", "2025-05-02 10:30:00"),
                        ("R2", "O2", "P1", 1, "Delivered", None)])
    late = _log(spark, [("R1", "O1", "P1", 1, "Accepted", "2025-04-30 10:00:00"), ("R2", "O2", "P1", 1, "Accepted", "2025-04-01 10:00:00"),
                        ("R3", "O3", "P1", 1, "Delivered", None)])
    both = base.unionByName(late)
    r = refresh.Refresher(spark, shared_work_dir(spark), base, vocab(spark))
    r.full_requestor(base)
    r.full_partner(base)
    r.staging_log = lambda: both
    full = refresh.Refresher(spark, shared_work_dir(spark), both, vocab(spark))
    got, want = rows_of_spark(r.incremental_requestor(late)), rows_of_spark(full.full_requestor(both))
    assert got == want, diff(got, want)
    got, want = rows_of_spark(r.incremental_partner(late)), rows_of_spark(full.full_partner(both))
    assert got == want, diff(got, want)
    quarantine = [rows_of_spark(spark.read.parquet(x.path("requestor_statistics_quarantine"))) for x in (r, full)]
    assert quarantine[0] == quarantine[1] and len(quarantine[0]) == 1


def test_streams_read_tables_of_part_files_and_go_on_in_the_same_folder(spark, data_root):
    source = os.path.join(data_root, "sf0.001")
    folder, ctx = tempfile.mkdtemp(prefix="parts-", dir="/tmp"), Context(spark, source)
    for name in ("status_events", "upload_lines", "status_codes", "upload_files", "pin_areas"):
        ctx.table(name).repartition(3).write.parquet(f"{folder}/{name}.parquet")
    for job in (jobs.streaming_upload_ingest, jobs.streaming_order_status_upsert, jobs.streaming_status_window_counts,
                jobs.streaming_partner_stats, jobs.streaming_requestor_stats):
        work = shared_work_dir(spark)
        want, first = rows_of_spark(job(spark, source)), rows_of_spark(job(spark, folder, work))
        assert first == want, (job.__name__, diff(first, want))
        assert rows_of_spark(job(spark, folder, work)) == want, job.__name__


def test_long_chain_is_one_component(spark):
    chain = spark.createDataFrame([(i, i + 1) for i in range(300)] + [(1000, 1001), (5, 5)], "a long, b long")
    got = {r["node"]: r["component"] for r in connected_components(chain).collect()}
    assert got == {i: 0 for i in range(301)} | {1000: 1000, 1001: 1000}


def test_city_mean_is_rounded_once(spark):
    rows = [(f"R{i}", f"O{i}", p, 1, s, t) for i, end in enumerate(("10:00:40", "10:01:00"))
            for p, s, t in (("", "PendingAssignment", "2025-05-02 10:00:00"), ("P", "Delivered", f"2025-05-02 {end}"))]
    ctx = Context(spark, "")
    ctx._vocab = vocab(spark)
    areas = spark.createDataFrame([(1, "Town")], "pin_code int, city string")
    assert [str(r["mean_deliver_minutes"]) for r in orders.city_monthly_summary(ctx.canonical(_log(spark, rows)), areas).collect()] == ["0.83"]
