"""Approximate aggregates stay within their stated error bounds of the exact values."""

import math
import os

from pyspark.sql import functions as F

from courierlog import jobs
from courierlog.context import Context
from courierlog.functions.columns import is_assigned, is_blank
from courierlog.plans import requestors


def test_distinct_requestors_within_five_percent(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    ev = Context(spark, d).table("status_events").where(
        F.col("ts").isNotNull() & F.col("pin_code").isNotNull() & ~is_blank("requestor_id"))
    exact = ev.groupBy("pin_code", F.year("ts").alias("year"), F.month("ts").alias("month")).agg(
        F.count_distinct("requestor_id").alias("x"), F.count(F.lit(1)).alias("n"))
    j = jobs.approx_distinct_requestors_by_pin(spark, d).join(exact, ["pin_code", "year", "month"], "full_outer")
    assert j.where(F.col("x").isNull() | F.col("approx_requestors").isNull() | (F.col("n") != F.col("n_rows"))).count() == 0
    assert j.where(F.abs(F.col("approx_requestors") - F.col("x")) > 0.05 * F.col("x")).count() == 0


def test_distinct_orders_within_five_percent(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    ev = Context(spark, d).table("status_events").where(is_assigned("partner_id"))
    keys = ["pin_code", "partner_id", "month", "year"]
    exact = ev.groupBy("pin_code", "partner_id", F.month("ts").alias("month"), F.year("ts").alias("year")).agg(
        F.count_distinct("order_id").alias("x"))
    cond = [exact[k].eqNullSafe(F.col("a_" + k)) for k in keys]
    a = jobs.approx_distinct_orders(spark, d).select(*[F.col(k).alias("a_" + k) for k in keys], "approx_orders")
    j = exact.join(a, cond, "full_outer")
    assert j.where(F.col("x").isNull() | F.col("approx_orders").isNull()).count() == 0
    assert j.where(F.abs(F.col("approx_orders") - F.col("x")) > 0.05 * F.col("x")).count() == 0


def test_quantiles_are_values_near_their_rank(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    stages = jobs.stage_durations(spark, d)
    got = {(r["pin_code"], r["stage"], r["month"], r["year"]): r for r in jobs.approx_stage_time_quantiles(spark, d).collect()}
    groups = {}
    for r in stages.select("pin_code", "stage", "month", "year", "minutes").collect():
        groups.setdefault((r[0], r[1], r[2], r[3]), []).append(r[4])
    assert set(groups) == set(got)
    for k, vals in groups.items():
        vals.sort()
        n = len(vals)
        assert got[k]["n_rows"] == n
        for q, col in [(0.5, "p50"), (0.9, "p90")]:
            pos = math.ceil(q * n)
            slack = 0 if n < 100 else int(0.01 * n)
            window = vals[max(0, pos - 1 - slack): pos + slack]
            assert got[k][col] in window


def test_top_requestors_heavy_hitters(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    facts = requestors.order_facts(Context(spark, d).events())
    counts = {r[0]: r[1] for r in facts.groupBy("requestor_id").count().collect()}
    n = sum(counts.values())
    kth = sorted(counts.values(), reverse=True)[9]
    top = jobs.approx_top_requestors(spark, d).collect()
    assert [r["rank"] for r in top] == list(range(1, 11))
    for r in top:
        assert abs(r["approx_orders"] - counts[r["requestor_id"]]) <= 0.001 * n
        assert counts[r["requestor_id"]] >= kth - 0.002 * n
