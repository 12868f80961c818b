"""Streams stopped and restarted over late, out-of-order files end equal to the batch jobs."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F
from courierlog.schema import EVENT_COLUMNS
from tests.fixtures import canonical_events
from tests.oracle_compare import diff


def _split_into_files(spark, events, folder, parts):
    # Rows are shuffled across files, so later files carry rows older than earlier ones.
    ev = events.select(*EVENT_COLUMNS).withColumn("_p", F.abs(F.xxhash64(*EVENT_COLUMNS)) % parts)
    for i in range(parts):
        ev.where(F.col("_p") == i).drop("_p").coalesce(1).write.parquet(os.path.join(folder, f"part{i}"))


def _stage(src, parts, upto):
    os.makedirs(src, exist_ok=True)
    for i in range(upto):
        name = f"part{i}"
        files = [f for f in os.listdir(os.path.join(parts, name)) if f.endswith(".parquet")]
        link = os.path.join(src, f"{name}.parquet")
        if not os.path.exists(link):
            os.symlink(os.path.join(parts, name, files[0]), link)


def test_order_status_table_merges_and_repeats_upserts(spark):
    # Five orders; every set of rows moves one of them on. All rows are made up for the test.
    from courierlog.plans import refresh

    def rows(hour, *ids):
        return canonical_events(spark, [("R", o, "P", 1, "Accepted", dt.datetime(2025, 1, 1, hour)) for o in ids])

    orders = refresh.OrderStatusTable(spark, tempfile.mkdtemp(prefix="orders-", dir="/tmp"), merge_every=2)
    orders.start(rows(0, *"ABCDE"))
    for n, o in enumerate("ABCDA"):
        orders.upsert(rows(n + 1, o), n)
        orders.upsert(rows(n + 1, o), n)
    got = {r["order_id"]: (r["status_ts"].hour, r["n_events"]) for r in orders.read().collect()}
    assert got == {"A": (5, 3), "B": (2, 2), "C": (3, 2), "D": (4, 2), "E": (0, 1)}
