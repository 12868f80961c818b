"""Jobs that keep tables leave them in the work folder; CSV files, churn, shift totals and reconciliation on hand-written rows.

All rows are made up for the tests.
"""

import datetime as dt
from decimal import Decimal as D

from courierlog import jobs
from courierlog.context import shared_work_dir
from courierlog.plans import partner_reports, refresh, uploads
from courierlog.plans.customers import requestor_churn
from courierlog.plans.partners import partner_monthly_stats, script_vs_documented_diff
from courierlog.schema import EVENTS
from courierlog.sources.csv_files import read_body_lines
from tests.fixtures import canonical_events, events_df, golden_events, vocab
from tests.oracle_compare import rows_of_spark


def _at(text):
    return dt.datetime.fromisoformat(text)


def test_summaries_are_stored_counted_and_reported_from(spark, sf0001):
    work = shared_work_dir(spark)
    partner = jobs.partner_monthly_stats(spark, sf0001, work)
    requestor = jobs.requestor_monthly_stats(spark, sf0001, work)
    _, r = jobs._refresher(spark, sf0001, work)
    counts = {row["table_name"]: row["n_rows"] for row in r.row_counts().collect()}
    assert counts == {"partner_statistics": partner.count(), "requestor_statistics": requestor.count()}
    quarantine = spark.read.parquet(r.path("requestor_statistics_quarantine"))
    assert quarantine.where("month is not null and year is not null").isEmpty()
    assert rows_of_spark(jobs.top_requestors(spark, sf0001, work)) == rows_of_spark(jobs.top_requestors(spark, sf0001))
    before = rows_of_spark(partner)
    assert rows_of_spark(jobs.partner_monthly_stats(spark, sf0001, work)) == before


def test_summaries_of_an_empty_log_are_empty(spark):
    empty = spark.createDataFrame([], EVENTS)
    r = refresh.Refresher(spark, shared_work_dir(spark), empty, vocab(spark))
    assert r.full_partner(empty).isEmpty() and r.full_requestor(empty).isEmpty()


def test_csv_files_lose_only_their_first_line(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(b'\nR1,O1,"P\r1",1,Accepted,\r\n\nx,y\r\r\n')
    (tmp_path / "b.csv").write_bytes("header\nR2,Ö2,P2,2,delivered,2025-01-10 10:00:00".encode())
    (tmp_path / "c.csv").write_bytes(b"only a header\n")
    (tmp_path / "d.csv").write_bytes(b"")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16")
    try:
        lines = sorted(map(tuple, read_body_lines(spark, str(tmp_path)).collect()))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert lines == [("a.csv", ""), ("a.csv", 'R1,O1,"P\r1",1,Accepted,\r'), ("a.csv", "x,y\r\r"),
                     ("b.csv", "R2,Ö2,P2,2,delivered,2025-01-10 10:00:00")]
    r = refresh.Refresher(spark, shared_work_dir(spark), spark.createDataFrame([], EVENTS), vocab(spark))
    good = sorted(map(tuple, r.load_csv_files(str(tmp_path)).collect()))
    assert good == [("a.csv", "R1", "O1", "P\r1", 1, "Accepted", None),
                    ("b.csv", "R2", "Ö2", "P2", 2, "Delivered", _at("2025-01-10 10:00:00"))]
    bad = {(row["source_file"], row["reason"]) for row in spark.read.parquet(r.path("file_quarantine")).collect()}
    assert bad == {("a.csv", "blank_line"), ("a.csv", "wrong_field_count")}


def test_churn_needs_three_active_and_two_finished_silent_months(spark):
    rows = [("R1", f"A{m}", "P1" if m == 1 else "", 10 + m if m < 3 else None, "Delivered", _at(f"2025-0{m}-05 10:00:00")) for m in (1, 2, 3)]
    rows += [("R2", f"B{m}", "P1", 1, "Delivered", _at(f"2025-0{m}-05 10:00:00")) for m in (2, 3, 5)]
    rows += [("R3", f"C{m}", "P1", 1, "Delivered", _at(f"2025-0{m}-05 10:00:00")) for m in (2, 3, 4)]
    rows += [("R4", "D", "P1", 1, "Delivered", _at("2025-06-05 10:00:00"))]
    assert list(map(tuple, requestor_churn(canonical_events(spark, rows)).collect())) == [("R1", 2025, 3, 12, "P1")]


def test_shift_totals_belong_to_the_day_a_shift_starts(spark):
    times = ["2025-01-06 08:00:00", "2025-01-06 08:50:00", "2025-01-06 23:30:00", "2025-01-07 00:10:00", "2025-01-08 09:00:00"]
    rows = [("R1", o, "P1", 1, "Accepted", _at(t)) for o, t in zip(["O1", "O2", "O1", "O3", None], times)]
    got = sorted(map(tuple, partner_reports.partner_daily_shift_totals(events_df(spark, rows + rows)).collect()))
    assert got == [("P1", dt.date(2025, 1, 6), 1, 2, D("1.50"), 3), ("P1", dt.date(2025, 1, 8), 3, 1, D("0.00"), 0)]


def test_reconciliation_splits_every_row_of_an_upload(spark):
    t = _at("2025-01-06 08:00:00")
    log = canonical_events(spark, [("R1", "O1", None, 1, "delivered", t)] * 2 + [("R1", "O2", "", 1, "Odd", t)])
    good = [("R1", "O1", None, 1, "Delivered", t)] * 3 + [("R1", "O2", None, 1, "Odd", t), ("R1", "O9", "", 1, "Odd", t), ("R1", None, "", 1, "Odd", t)]
    frame = events_df(spark, good).selectExpr("7L upload_id", "*")
    assert list(map(tuple, uploads.upload_reconciliation(frame, log).collect())) == [(7, 6, 3, 1, 2)]


def test_outliers_lie_three_deviations_above_their_area(spark):
    rows = [(f"O{i}", "DELIVER", "P1", 1, 1, 2025, D("5.00") if i else D("90.00")) for i in range(20)]
    rows += [(f"S{i}", "DELIVER", "P1", 2, 1, 2025, D("5.00") if i else D("90.00")) for i in range(9)]
    stages = spark.createDataFrame(rows, "order_id string, stage string, partner_id string, pin_code int, month int, year int, minutes decimal(10,2)")
    assert [r["order_id"] for r in partner_reports.stage_duration_outliers(stages).collect()] == ["O0"]


def test_the_two_summaries_differ_where_an_event_meets_several_stages(spark):
    ev = golden_events(spark)
    rows = script_vs_documented_diff(partner_monthly_stats(ev, "script"), partner_monthly_stats(ev, "documented"))
    assert rows.count() > 0
    same = partner_monthly_stats(ev, "script")
    assert rows.columns == script_vs_documented_diff(same, same).columns
