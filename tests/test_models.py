"""Held-out quality of the learned jobs."""

import datetime as dt
import os
import tempfile

from courierlog import jobs
from courierlog.plans import quality
from courierlog.schema import EVENT_COLUMNS
from tests.fixtures import golden_events


def test_cancellation_risk_ranks_held_out_orders(spark, data_root):
    work = tempfile.mkdtemp(prefix="models-", dir="/tmp")
    scores = jobs.cancellation_risk_model(spark, os.path.join(data_root, "sf0.01"), work)
    p = [r["p_cancel"] for r in scores.collect()]
    assert p and all(0.0 <= x <= 1.0 for x in p)
    measured = spark.read.parquet(f"{work}/cancellation_risk_measures").first()["held_out_auc"]
    print("ROC area", measured)
    assert measured >= 0.58


def test_delivery_minutes_beat_the_median(spark, data_root):
    work = tempfile.mkdtemp(prefix="models-", dir="/tmp")
    predicted = jobs.delivery_minutes_model(spark, os.path.join(data_root, "sf0.01"), work)
    assert predicted.where("predicted_minutes < 0 or predicted_minutes is null").count() == 0 < predicted.count()
    measured = spark.read.parquet(f"{work}/delivery_minutes_measures").first()
    print("errors", measured)
    assert measured["held_out_error"] <= 0.95 * measured["median_error"]


def test_preview_returns_rows_of_the_log(spark):
    ev = golden_events(spark)
    rows = quality.preview_rows(ev, 3)
    assert rows.columns == EVENT_COLUMNS and rows.count() == 3
    assert rows.exceptAll(ev.select(*EVENT_COLUMNS)).isEmpty()
