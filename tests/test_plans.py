"""Plan shape and input-order invariance of the core summaries."""

import os

from pyspark.sql import functions as F

from courierlog import jobs
from courierlog.context import Context
from courierlog.plans import partners, requestors
from tests.oracle_compare import rows_of_spark

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "Exchange SinglePartition"]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_partner_summary_shuffles_twice_and_stays_in_the_jvm(spark, data_root):
    for semantics in ["script", "documented"]:
        plan = _plan(partners.partner_monthly_stats(Context(spark, os.path.join(data_root, "sf0.01")).events(), semantics))
        assert plan.count("Exchange hashpartitioning") == 2, plan
        assert "Exchange hashpartitioning(order_id" in plan
        assert not any(f in plan for f in FORBIDDEN), plan


def test_partner_summary_passes_over_each_order_three_times(spark, data_root):
    """Once to number its events and find the anchor, and once for each two of the other milestones."""
    plan = _plan(partners.partner_monthly_stats(Context(spark, os.path.join(data_root, "sf0.01")).events()))
    tree = plan.partition("== Initial Plan ==")[2] or plan
    assert tree.count("Window [") == 3, plan
    # Stage minutes are worked out once per order and group, after its events were counted.
    assert "timestampdiff" in tree and "timestampdiff" not in tree[tree.index("Window ["):], plan


def test_requestor_summary_has_no_python_or_cartesian_nodes(spark, data_root):
    plan = _plan(requestors.requestor_monthly_stats(Context(spark, os.path.join(data_root, "sf0.01")).events()))
    assert not any(f in plan for f in FORBIDDEN), plan


def test_summaries_ignore_input_order(spark, data_root):
    ctx = Context(spark, os.path.join(data_root, "odd"))
    ev = ctx.events()
    shuffled = ev.repartition(7, F.rand(seed=3)).sortWithinPartitions(F.rand(seed=5))
    for f in [lambda e: partners.partner_monthly_stats(e, "script"),
              lambda e: partners.partner_monthly_stats(e, "documented"),
              lambda e: requestors.requestor_monthly_stats(e, "script")]:
        assert rows_of_spark(f(ev)) == rows_of_spark(f(shuffled))


def test_documented_counts_sum_to_assigned_known_events(spark, data_root):
    ctx = Context(spark, os.path.join(data_root, "odd"))
    ev = ctx.events()
    stats = partners.partner_monthly_stats(ev, "documented")
    per_row = sum(F.coalesce(F.col(c), F.lit(0)) for c in stats.columns if c.startswith("total_") and c != "total_orders")
    total = stats.select(F.sum(per_row)).first()[0]
    want = ev.where(F.col("partner_id").isNotNull() & (F.col("partner_id") != "") & F.col("canon").isNotNull()).count()
    assert total == want


def test_stage_minutes_never_negative_and_keys_unique(spark, data_root):
    d = os.path.join(data_root, "odd")
    assert jobs.stage_durations(spark, d).where("minutes < 0").count() == 0
    for name, keys in [("partner_monthly_stats", ["pin_code", "partner_id", "month", "year"]),
                       ("requestor_monthly_stats", ["requestor_id", "month", "year"])]:
        df = getattr(jobs, name)(spark, d)
        assert df.count() == df.select(*keys).distinct().count()
