"""Jobs over the whole log bring rows together before they aggregate them.

A task that aggregates while it reads holds as many groups as a file split has, which grows with the files.
"""

import datetime as dt
import re

import pytest

from courierlog import context
from courierlog.operators.vocabulary import Vocabulary, with_canonical_status
from courierlog.plans import customers, partner_reports, quality, refresh, requestors
from courierlog.schema import EVENTS

VOCAB = Vocabulary(("PendingAssignment", "Delivered"), (1, 2), (False, True))


def _log(spark, rows):
    return with_canonical_status(spark.createDataFrame(rows, EVENTS), VOCAB)


def _at(minute, day=1):
    return dt.datetime(2025, 3, day, 10, minute)


def _aggregates_while_reading(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    reading = [part.partition("Scan")[0] for part in re.split("Exchange", plan)[1:] if "Scan" in part]
    assert reading, plan
    return any("Aggregate" in part for part in reading)


@pytest.mark.parametrize("job", [
    partner_reports.partner_shift_sessions, quality.dedupe_events, refresh.order_current_status, requestors.order_facts])
def test_no_aggregation_before_rows_have_met(spark, job):
    assert not _aggregates_while_reading(job(_log(spark, [("r", "o", "p", 1, "Delivered", _at(0))])))


def _partitions_by_order(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [int(n) for n in re.findall(r"hashpartitioning\(order_id#[^\n]*?, (\d+)\), REPARTITION_BY_NUM", plan)]


@pytest.mark.parametrize("job", [requestors.order_facts, refresh.order_current_status])
def test_partitions_grow_with_the_log(spark, monkeypatch, job):
    monkeypatch.setattr(context, "TASK_ROWS", 10)
    log = _log(spark, [("r", f"o{i}", "p", 1, "Delivered", _at(0)) for i in range(245)])
    assert _partitions_by_order(job(log)) == [25]


def _dealing(df):
    """Keys, number of partitions and origin of every exchange by hash."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return re.findall(r"hashpartitioning\((.*), (\d+)\), (\w+)", plan)


def test_an_order_is_aggregated_where_its_rows_met(spark):
    facts = requestors.order_facts(_log(spark, [("r", "o", "p", 1, "Delivered", _at(0))]))
    assert [keys for keys, _, origin in _dealing(facts) if "order_id" in keys and origin != "REPARTITION_BY_NUM"] == []


@pytest.mark.parametrize("job", [requestors.all_groups, customers.requestor_churn])
def test_partitions_of_summaries_grow_with_the_log(spark, monkeypatch, job):
    monkeypatch.setattr(context, "TASK_ROWS", 10)
    log = _log(spark, [("r", f"o{i}", "p", 1, "Delivered", _at(0)) for i in range(245)])
    by_month = [(n, origin) for keys, n, origin in _dealing(job(log)) if re.match(r"requestor_id#\d+(, |$)", keys)]
    # Rows without an order meet by requestor once they are few.
    assert [found for found in by_month if found[1] != "ENSURE_REQUIREMENTS"] == [("25", "REPARTITION_BY_NUM")] * 2
    assert len(by_month) <= 3


def test_partitions_of_month_over_month_are_given(spark):
    stats = requestors.requestor_monthly_stats(_log(spark, [("r", "o", "p", 1, "Delivered", _at(0))]))
    dealt = [(n, origin) for keys, n, origin in _dealing(customers.requestor_month_over_month(stats, 25)) if re.fullmatch(r"requestor_id#\d+", keys)]
    assert ("25", "REPARTITION_BY_NUM") in dealt


def test_order_less_rows_of_a_requestor_form_one_fact(spark):
    rows = [("r", None, f"p{i}", 9 - i, "Delivered" if i else "PendingAssignment", _at(i)) for i in range(8)]
    (fact,) = requestors.order_facts(_log(spark, rows)).collect()
    assert (fact["pin_code"], fact["delivering_partner_id"], float(fact["minutes_to_deliver"])) == (2, "p7", 7.0)


def test_quarantine_holds_orders_without_any_time(spark):
    rows = [("r", "timed", "p", 1, "Delivered", None), ("r", "timed", "p", 1, "Delivered", _at(1)), ("r", "never", "p", 1, "Delivered", None),
            ("s", None, "p", 1, "Delivered", None), ("s", None, "p", 1, "Delivered", _at(2)), ("t", None, "p", 1, "Delivered", None)]
    groups = refresh.quarantined_groups(_log(spark, rows))
    got = {(r["requestor_id"], r["month"], r["total_orders_placed"]) for r in groups.collect()}
    assert got == {("r", None, 1), ("t", None, 0)}
