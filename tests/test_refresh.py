"""Staging appends are idempotent and incremental refreshes equal a full rebuild."""

import datetime as dt
import os
import re

import pytest

from courierlog import jobs
from courierlog.context import Context, shared_work_dir
from courierlog.operators.vocabulary import Vocabulary, with_canonical_status
from courierlog.plans import partners, refresh, requestors
from courierlog.schema import EVENTS, PARTNER_STATS_COLUMNS, REQUESTOR_STATS_COLUMNS, STATUS_CODES, UPLOAD_FILES, UPLOAD_LINES
from courierlog.sources import staging
from tests.oracle_compare import diff, rows_of_spark


def _full_over_staging(spark, data_dir):
    ctx = Context(spark, data_dir)
    r = refresh.Refresher(spark, shared_work_dir(spark), ctx.table("status_events"), ctx.vocab)
    good, _ = r.parse_uploads(ctx.table("upload_lines"))
    r.append(good)
    r.append(good)  # a second append of the same uploads must not add rows
    return ctx, r, r.canonical(r.staging_log())


def test_staging_append_counts_each_upload_once(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    ctx, r, log = _full_over_staging(spark, data_dir)
    good, _ = r.parse_uploads(ctx.table("upload_lines"))
    assert log.count() == ctx.table("status_events").count() + good.count()


def test_incremental_partner_refresh_equals_full_rebuild(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    _, _, log = _full_over_staging(spark, data_dir)
    want = rows_of_spark(partners.partner_monthly_stats(log).select(*PARTNER_STATS_COLUMNS))
    got = rows_of_spark(jobs.incremental_partner_refresh(spark, data_dir))
    assert got == want, diff(got, want)


def test_incremental_requestor_refresh_equals_full_rebuild(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    _, _, log = _full_over_staging(spark, data_dir)
    want = rows_of_spark(requestors.requestor_monthly_stats(log).select(*REQUESTOR_STATS_COLUMNS))
    got = rows_of_spark(jobs.incremental_requestor_refresh(spark, data_dir))
    assert got == want, diff(got, want)


def test_refresh_row_counts_is_stable_on_rerun(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    first = {r["table_name"]: r["n_rows"] for r in jobs.refresh_row_counts(spark, data_dir).collect()}
    second = {r["table_name"]: r["n_rows"] for r in jobs.refresh_row_counts(spark, data_dir).collect()}
    assert first == second
    assert set(first) == {"staging", "partner_statistics", "requestor_statistics", "quarantine"}


def test_current_status_merge_equals_one_pass(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    ctx = Context(spark, data_dir)
    ev = ctx.events()
    half_a, half_b = ev.randomSplit([0.5, 0.5], seed=7)
    orders = refresh.OrderStatusTable(spark, shared_work_dir(spark))
    orders.start(half_a)
    orders.upsert(half_b, 0)
    got = rows_of_spark(orders.read())
    want = rows_of_spark(refresh.current_status_columns(refresh.order_current_status(ev)))
    assert got == want, diff(got, want)


def test_held_back_uploads_are_not_staged(spark, data_root):
    from courierlog.plans import uploads

    data_dir = os.path.join(data_root, "sf0.01")
    ctx = Context(spark, data_dir)
    files, lines = ctx.table("upload_files"), ctx.table("upload_lines")
    outcomes = {r["upload_id"]: r["outcome"] for r in uploads.upload_outcomes(files, lines).collect()}
    held = {u for u, outcome in outcomes.items() if outcome != "loaded"}
    dups = {r["upload_id"] for r in uploads.duplicate_upload_files(files, lines).collect()}
    short = {r["upload_id"] for r in uploads.upload_completeness_check(files, lines).where("status = 'short'").collect()}
    assert held == dups | short and short == {u for u, outcome in outcomes.items() if outcome == "short"}
    r = refresh.Refresher(spark, shared_work_dir(spark), ctx.table("status_events"), ctx.vocab)
    good, _ = r.parse_uploads(lines, files)
    staged = {row["upload_id"] for row in good.select("upload_id").distinct().collect()}
    assert staged and not staged & held


@pytest.mark.parametrize("recompute", [refresh.recompute_partner_months, refresh.recompute_requestor_months])
def test_few_months_pick_their_orders_and_most_read_the_log_once(spark, recompute):
    vocab = Vocabulary(("PendingAssignment", "Delivered"), (1, 2), (False, True))
    log = with_canonical_status(spark.createDataFrame([
        (f"r{m % 2}", order, f"p{m % 3}", m, status, dt.datetime(2025, m, 28 if order else 3, 10, m))
        for m in range(1, 7) for order, status in ((f"o{m}", "PendingAssignment"), (f"o{m - 1}", "Delivered"), (None, "Delivered"))], EVENTS), vocab)
    rows = {}
    for last, joins in ((2, True), (6, False)):
        months = spark.createDataFrame([(2025, m) for m in range(1, last + 1)], "year int, month int")
        found = recompute(log, months)
        assert ("order_id" in "".join(re.findall("Join.*", found._jdf.queryExecution().executedPlan().toString()))) == joins
        rows[last] = sorted(map(str, found.where("month <= 2").collect()))
    assert rows[2] == rows[6] and rows[2]


def test_a_load_opens_the_staging_log_once(spark, tmp_path, monkeypatch):
    """Each time lists a folder for every upload."""
    opened = []
    read = staging.appended_rows
    monkeypatch.setattr(staging, "appended_rows", lambda *args: opened.append(args) or read(*args))
    for name, rows, schema in [
            ("status_events", [("r1", "o1", "p1", 1, "Accepted", dt.datetime(2025, 1, 1))], EVENTS),
            ("status_codes", [("Accepted", 1, "open", False)], STATUS_CODES),
            ("upload_files", [(1, "a.csv", dt.datetime(2025, 1, 2), 2, "app")], UPLOAD_FILES),
            ("upload_lines", [(1, 1, "header"), (1, 2, "r1,o2,p1,1,Accepted,2025-01-01 10:00:00")], UPLOAD_LINES)]:
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    counts = {r["table_name"]: r["n_rows"] for r in jobs.refresh_row_counts(spark, str(tmp_path)).collect()}
    assert counts == {"staging": 2, "partner_statistics": 1, "requestor_statistics": 1, "quarantine": 0} and len(opened) == 1
    assert [tuple(r) for r in jobs.checked_upload_load(spark, str(tmp_path)).collect()] == [(1, "loaded", 2, 1, 0)] and len(opened) == 2
