"""Runnable jobs: each takes ``(spark, data_dir)`` and returns its result DataFrame.

``data_dir`` is a folder holding the service's tables as ``<name>.parquet``
(``status_events``, ``upload_files``, ``upload_lines``, ``status_codes``,
``pin_areas``). The functions are thin: they load inputs and call the operators
and plans, which take DataFrames and can be reused on any source.

Jobs that keep tables or stream positions take a ``work_dir``. Given the same folder
again, they go on where they stopped; without one, each call starts afresh in a folder
of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courierlog.context import Context, parts_of, shared_work_dir, stored
from courierlog.operators import funnel
from courierlog.operators.vocabulary import status_normalization as _status_normalization
from courierlog.plans import (approx, customers, graph, models, orders, partner_ids, partner_reports, partners, process, quality,
                              refresh, requestors, uploads)
from courierlog.schema import REQUESTOR_STATS_COLUMNS
from courierlog.sources import csv_lines, staging
from courierlog.streaming import jobs as streaming


# ---- the funnel ---------------------------------------------------------------------------

def order_event_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    return funnel.event_sequence(funnel.order_windows(Context(spark, data_dir).events()))


def order_anchor(spark: SparkSession, data_dir: str) -> DataFrame:
    return funnel.anchors(funnel.order_windows(Context(spark, data_dir).events()))


def order_milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    return funnel.milestones(funnel.order_windows(Context(spark, data_dir).events()))


def stage_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    return funnel.stage_durations(funnel.order_windows(Context(spark, data_dir).events()))


# ---- partner summaries --------------------------------------------------------------------

def partner_monthly_stats(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Overwrite the partner statistics table, record its number of rows and return it."""
    ctx, r = _refresher(spark, data_dir, work_dir)
    return r.full_partner(ctx.table("status_events"))


def partner_monthly_stats_documented(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """As ``partner_monthly_stats``, under the documented rules and in a table of its own."""
    ctx, r = _refresher(spark, data_dir, work_dir)
    return r.full_partner(ctx.table("status_events"), "partner_statistics_documented", "documented")


def daily_partner_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return partners.daily_partner_stats(Context(spark, data_dir).events())


def event_stage_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    return partners.event_stage_fanout(Context(spark, data_dir).events())


def script_vs_documented_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    ev = Context(spark, data_dir).events()
    return partners.script_vs_documented_diff(
        partners.partner_monthly_stats(ev, "script"), partners.partner_monthly_stats(ev, "documented")
    )


# ---- requestor summaries ------------------------------------------------------------------

def order_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return requestors.order_facts(Context(spark, data_dir).events())


def requestor_monthly_stats(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Overwrite the requestor statistics table, quarantine groups without a month, record the number of rows."""
    ctx, r = _refresher(spark, data_dir, work_dir)
    return r.full_requestor(ctx.table("status_events"))


def requestor_monthly_stats_documented(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """As ``requestor_monthly_stats``, under the documented rules and in a table of its own."""
    ctx, r = _refresher(spark, data_dir, work_dir)
    return r.full_requestor(ctx.table("status_events"), "requestor_statistics_documented", "documented")


def top_requestors(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """The busiest requestor-months, read from the table that ``requestor_monthly_stats`` keeps in ``work_dir``.

    Without a ``work_dir`` there is no such table yet, so it is built first.
    """
    if work_dir is None:
        return requestors.top_requestors(requestor_monthly_stats(spark, data_dir))
    _, r = _refresher(spark, data_dir, work_dir)
    return requestors.top_requestors(r.read("requestor_statistics", REQUESTOR_STATS_COLUMNS))


def most_used_pin(spark: SparkSession, data_dir: str) -> DataFrame:
    return requestors.most_used_pin(requestors.order_facts(Context(spark, data_dir).events()))


def most_frequent_partner(spark: SparkSession, data_dir: str) -> DataFrame:
    return requestors.most_frequent_partner(requestors.order_facts(Context(spark, data_dir).events()))


def key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return requestors.key_violations(requestors.all_groups(Context(spark, data_dir).events()))


# ---- vocabulary ---------------------------------------------------------------------------

def status_normalization(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = Context(spark, data_dir)
    return _status_normalization(ctx.table("status_events"), ctx.vocab)


# ---- order reports ------------------------------------------------------------------------



def cancellation_wait_times(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.cancellation_wait_times(Context(spark, data_dir).events())


def failed_delivery_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.failed_delivery_outcomes(Context(spark, data_dir).events())


def order_status_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.order_status_paths(Context(spark, data_dir).events())


def delivery_odds_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = Context(spark, data_dir)
    return process.delivery_odds_by_status(ctx.events(), ctx.vocab)


def path_conformance(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = Context(spark, data_dir)
    return process.path_conformance(ctx.events(), ctx.vocab)


def cancellation_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = Context(spark, data_dir)
    return process.cancellation_survival(ctx.events(), ctx.table("pin_areas"))


def stage_time_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    return process.stage_time_shifts(Context(spark, data_dir).events())


def partner_id_typos(spark: SparkSession, data_dir: str) -> DataFrame:
    return partner_ids.partner_id_typos(Context(spark, data_dir).table("status_events"))


def common_status_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.common_status_paths(orders.order_status_paths(Context(spark, data_dir).events()))


def status_transition_times(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.status_transition_times(Context(spark, data_dir).events())


def peak_open_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = Context(spark, data_dir)
    return orders.peak_open_orders(ctx.events(), ctx.vocab)


def stalled_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = Context(spark, data_dir)
    return orders.stalled_orders(ctx.events(), ctx.vocab, ctx.table("status_events"))


def open_orders_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = Context(spark, data_dir)
    return orders.open_orders_as_of(ctx.events(), ctx.vocab)


def reassigned_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.reassigned_orders(Context(spark, data_dir).events())


def partner_handoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.partner_handoffs(Context(spark, data_dir).events())


def order_status_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.order_status_funnel(Context(spark, data_dir).events())


def city_monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = Context(spark, data_dir)
    return orders.city_monthly_summary(ctx.events(), ctx.table("pin_areas"))


def hourly_demand_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.hourly_demand_profile(Context(spark, data_dir).events())


def pin_monthly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = Context(spark, data_dir)
    return orders.pin_monthly_demand(ctx.events(), ctx.table("pin_areas"))


def orders_without_anchor(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.orders_without_anchor(Context(spark, data_dir).events())


def out_of_order_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.out_of_order_deliveries(Context(spark, data_dir).events())


def timestamp_tie_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.timestamp_tie_orders(Context(spark, data_dir).table("status_events"))


def multi_pin_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.multi_pin_orders(Context(spark, data_dir).events())


def orders_under_several_requestors(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.orders_under_several_requestors(Context(spark, data_dir).table("status_events"))


# ---- customer reports ---------------------------------------------------------------------

def requestor_lifetime_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.requestor_lifetime_stats(requestors.order_facts(Context(spark, data_dir).events()))


def requestor_first_month_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.requestor_first_month_cohorts(requestors.order_facts(Context(spark, data_dir).events()))


def requestor_month_over_month(spark: SparkSession, data_dir: str) -> DataFrame:
    events = Context(spark, data_dir).events()
    return customers.requestor_month_over_month(requestors.requestor_monthly_stats(events), parts_of(events))


def requestor_partner_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.requestor_partner_affinity(requestors.order_facts(Context(spark, data_dir).events()))


def requestor_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.requestor_churn(Context(spark, data_dir).events())


# ---- partner reports ----------------------------------------------------------------------

def partner_active_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return partner_reports.partner_active_days(Context(spark, data_dir).table("status_events"))


def partner_pin_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return partner_reports.partner_pin_coverage(Context(spark, data_dir).table("status_events"))


def _stages(spark: SparkSession, data_dir: str) -> DataFrame:
    return funnel.stage_durations(funnel.order_windows(Context(spark, data_dir).events()))


def partner_monthly_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    return partner_reports.partner_monthly_leaderboard(_stages(spark, data_dir))


def delivery_time_threshold_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    return partner_reports.delivery_time_threshold_breaches(_stages(spark, data_dir))


def stage_duration_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return partner_reports.stage_duration_outliers(_stages(spark, data_dir))


def partner_stats_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return partner_reports.partner_stats_rollup(Context(spark, data_dir).events())


# ---- data quality -------------------------------------------------------------------------

def dedupe_staging_events(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Write the log without repeated rows."""
    _, r = _refresher(spark, data_dir, work_dir)
    return r.replace("deduplicated_events", quality.dedupe_events(Context(spark, data_dir).table("status_events")))


def repaired_event_log(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Write the log with one spelling per status and partner, gaps filled from the same order, and no repeats."""
    ctx, r = _refresher(spark, data_dir, work_dir)
    return r.replace("repaired_events", quality.repaired_events(ctx.table("status_events"), ctx.vocab))


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.preview_rows(Context(spark, data_dir).table("status_events"))


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = Context(spark, data_dir)
    names = ["status_events", "upload_files", "upload_lines", "status_codes", "pin_areas"]
    return quality.table_row_counts({n: ctx.table(n) for n in names})


def event_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = Context(spark, data_dir)
    return quality.event_quality_report(ctx.table("status_events"), ctx.vocab, ctx.table("pin_areas"))


def unknown_status_events(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Write the rows whose status is missing or not in the vocabulary."""
    ctx, r = _refresher(spark, data_dir, work_dir)
    return r.replace("unknown_status_events", quality.unknown_status_events(ctx.table("status_events"), ctx.vocab))


def unknown_pin_events(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = Context(spark, data_dir)
    return quality.unknown_pin_events(ctx.table("status_events"), ctx.table("pin_areas"))


# ---- approximate aggregates ---------------------------------------------------------------

def approx_distinct_requestors_by_pin(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_distinct_requestors_by_pin(Context(spark, data_dir).table("status_events"))


def approx_distinct_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_distinct_orders(Context(spark, data_dir).table("status_events"))


def approx_stage_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_stage_time_quantiles(_stages(spark, data_dir))


def approx_top_requestors(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_top_requestors(requestors.order_facts(Context(spark, data_dir).events()))


# ---- uploads ------------------------------------------------------------------------------

def csv_event_ingest(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Write the uploads' typed events and quarantine unreadable lines."""
    ctx, r = _refresher(spark, data_dir, work_dir)
    good, _ = r.parse_uploads(ctx.table("upload_lines"))
    return r.replace("upload_events", good)


def csv_file_ingest(spark: SparkSession, data_dir: str, csv_dir: str | None = None, work_dir: str | None = None) -> DataFrame:
    """Load the CSV files of ``csv_dir`` (by default ``csv_exports`` in ``data_dir``) into staging, one row per good line."""
    _, r = _refresher(spark, data_dir, work_dir)
    return r.load_csv_files(csv_dir or f"{data_dir}/csv_exports")


def full_run_from_csv(spark: SparkSession, data_dir: str, csv_dir: str | None = None, work_dir: str | None = None) -> DataFrame:
    """Load CSV files, rebuild both stored summaries from them and report the busiest requestor-months."""
    _, r = _refresher(spark, data_dir, work_dir)
    log = r.load_csv_files(csv_dir or f"{data_dir}/csv_exports")
    r.full_partner(log)
    return requestors.top_requestors(r.full_requestor(log))


def upload_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = Context(spark, data_dir)
    return uploads.upload_reconciliation(csv_lines.csv_event_ingest(ctx.table("upload_lines"), ctx.vocab), ctx.events())


def upload_completeness_check(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = Context(spark, data_dir)
    return uploads.upload_completeness_check(ctx.table("upload_files"), ctx.table("upload_lines"))


def duplicate_upload_files(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = Context(spark, data_dir)
    return uploads.duplicate_upload_files(ctx.table("upload_files"), ctx.table("upload_lines"))


def late_upload_months(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = Context(spark, data_dir)
    good = csv_lines.csv_event_ingest(ctx.table("upload_lines"), ctx.vocab)
    return uploads.late_upload_months(good, ctx.table("upload_files"))


# ---- staging and refresh ------------------------------------------------------------------



def _refresher(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> tuple[Context, refresh.Refresher]:
    ctx = Context(spark, data_dir)
    return ctx, refresh.Refresher(spark, (work_dir or shared_work_dir(spark)), ctx.table("status_events"), ctx.vocab)


def staging_append(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """The staging log after appending every upload's good rows once."""
    ctx, r = _refresher(spark, data_dir, work_dir)
    good, _ = r.parse_uploads(ctx.table("upload_lines"))
    return r.append(good)


def checked_upload_load(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Load the uploads that are complete and new, rebuild both summaries and report what became of each upload."""
    ctx, r = _refresher(spark, data_dir, work_dir)
    return r.checked_load(ctx.table("upload_lines"), ctx.table("upload_files"))


def summary_changes_by_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the requestor summary that loading the uploads would add, change or remove. Nothing is loaded."""
    ctx = Context(spark, data_dir)
    return refresh.summary_changes(ctx.table("status_events"), csv_lines.csv_event_ingest(ctx.table("upload_lines"), ctx.vocab), ctx.vocab)


def pseudonymised_event_log(spark: SparkSession, data_dir: str, work_dir: str | None = None, secret: str | None = None) -> DataFrame:
    """Write a copy of the log under pseudonyms and return it. Copies made with the same ``secret`` join."""
    ctx, r = _refresher(spark, data_dir, work_dir)
    return r.replace("pseudonymised_events", partner_ids.pseudonymised_events(ctx.table("status_events"), secret))


def refresh_row_counts(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Ingest, append, rebuild both summaries in full and report each table's rows."""
    ctx, r = _refresher(spark, data_dir, work_dir)
    good, bad = r.parse_uploads(ctx.table("upload_lines"))
    log = r.append(good)
    p = r.full_partner(log)
    q = r.full_requestor(log)
    return (staging.row_count(log, "staging").unionByName(staging.row_count(p, "partner_statistics"))
            .unionByName(staging.row_count(q, "requestor_statistics")).unionByName(staging.row_count(bad, "quarantine")))


def incremental_partner_refresh(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Build partner statistics over the loaded log, then merge the uploads month by month."""
    ctx, r = _refresher(spark, data_dir, work_dir)
    r.full_partner(ctx.table("status_events"))
    good, _ = r.parse_uploads(ctx.table("upload_lines"))
    r.append(good)
    return r.incremental_partner(r.staged_rows())


def incremental_requestor_refresh(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Build requestor statistics over the loaded log, then merge the uploads month by month."""
    ctx, r = _refresher(spark, data_dir, work_dir)
    r.full_requestor(ctx.table("status_events"))
    good, _ = r.parse_uploads(ctx.table("upload_lines"))
    r.append(good)
    return r.incremental_requestor(r.staged_rows())


def order_current_status(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Latest status per order: a table started from the loaded log and upserted with the uploads."""
    ctx = Context(spark, data_dir)
    orders = refresh.OrderStatusTable(spark, (work_dir or shared_work_dir(spark)) + "/order_current_status")
    orders.start(ctx.events())
    uploaded = stored(csv_lines.csv_event_ingest(ctx.table("upload_lines"), ctx.vocab).select(*staging.EVENT_COLUMNS))
    orders.upsert(ctx.canonical(uploaded), 0)
    return orders.read()


# ---- streaming ----------------------------------------------------------------------------



def streaming_status_window_counts(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Window counts of the status log read as a stream of its Parquet files."""
    ctx, root = Context(spark, data_dir), (work_dir or shared_work_dir(spark))
    return streaming.run_status_window_counts(spark, data_dir, "status_events.parquet", ctx.vocab,
                                              f"{root}/window_counts", f"{root}/checkpoint")


def streaming_upload_ingest(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Parse uploads as they arrive and add their rows to the staging log of ``work_dir``."""
    ctx, r = _refresher(spark, data_dir, work_dir)
    good, _ = streaming.run_upload_ingest(spark, data_dir, "upload_lines.parquet", ctx.vocab,
                                          r.path(refresh.STREAMED_UPLOADS).rpartition("/")[0], r.path("upload_stream_checkpoint"))
    return good


def pickup_alerts(spark: SparkSession, data_dir: str, work_dir: str | None = None, max_minutes: int = 30) -> DataFrame:
    """Accepted orders not picked up in time, from the status log read as a stream."""
    ctx, root = Context(spark, data_dir), (work_dir or shared_work_dir(spark))
    return streaming.run_pickup_alerts(spark, data_dir, "status_events.parquet", ctx.vocab, f"{root}/pickup_waits",
                                       f"{root}/pickup_checkpoint", max_minutes)


def streaming_order_status_upsert(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    ctx, root = Context(spark, data_dir), (work_dir or shared_work_dir(spark))
    return streaming.run_order_status_upsert(spark, ctx.table("status_events"), data_dir, "upload_lines.parquet",
                                             ctx.vocab, f"{root}/current_status", f"{root}/checkpoint")


def streaming_partner_stats(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    ctx, root = Context(spark, data_dir), (work_dir or shared_work_dir(spark))
    return streaming.run_summary_stream(spark, data_dir, "status_events.parquet", ctx.vocab, root,
                                        f"{root}/checkpoint", "partner")


def streaming_requestor_stats(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    ctx, root = Context(spark, data_dir), (work_dir or shared_work_dir(spark))
    return streaming.run_summary_stream(spark, data_dir, "status_events.parquet", ctx.vocab, root,
                                        f"{root}/checkpoint", "requestor")


# ---- shifts, crews, models ----------------------------------------------------------------



def partner_shift_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return partner_reports.partner_shift_sessions(Context(spark, data_dir).table("status_events"))


def partner_daily_shift_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return partner_reports.partner_daily_shift_totals(Context(spark, data_dir).table("status_events"))


def partner_handoff_components(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.partner_handoff_components(Context(spark, data_dir).table("status_events"))


def cancellation_risk_model(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Score the held-out orders and write the area under their ROC curve to ``cancellation_risk_measures``."""
    ctx, r = _refresher(spark, data_dir, work_dir)
    scores = models.cancellation_risk_scores(ctx.events())
    r.replace("cancellation_risk_measures", spark.range(1).select(F.lit(models.held_out_auc(scores)).alias("held_out_auc")))
    return scores.select("order_id", "p_cancel")


def delivery_minutes_model(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Predict the held-out orders and write their errors to ``delivery_minutes_measures``."""
    ctx, r = _refresher(spark, data_dir, work_dir)
    predictions = models.delivery_minutes_predictions(ctx.events())
    r.replace("delivery_minutes_measures", models.mean_absolute_errors(predictions))
    return predictions.select("order_id", "predicted_minutes")


def pin_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = Context(spark, data_dir)
    return models.pin_demand_forecast(ctx.events(), ctx.table("pin_areas"))


def partner_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.partner_profile_clusters(Context(spark, data_dir).events())
