"""Weighted cuts and running totals over tables of any size, without a global sort."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courierlog.context import small_side, stored

BUCKETS = 4096
KEY_BITS = 62


def weighted_cuts(rows: DataFrame, budgets: DataFrame) -> DataFrame:
    """Where the running weight of each group, in the order of ``position``, passes its budget.

    ``rows``: ``group, position`` (0 to 2**62 - 1) ``, weight``; ``budgets``: ``group, budget``, one
    row per group. Returns ``group, cut, before, here`` for groups whose weight exceeds the
    budget: ``before`` is the weight of all rows ahead of position ``cut``, ``here`` that of the
    rows on it, and ``before <= budget < before + here``.

    Each round sums weights into buckets of positions and goes on with the one bucket per group
    in which the budget runs out, until that holds a single position. Groups match null with null.
    """
    span = F.lit((1 << KEY_BITS) - 1)
    open_ = budgets.select("group", F.lit(0).cast("bigint").alias("low"), span.alias("high"), F.lit(0).cast("bigint").alias("before"), "budget")
    done = None
    while True:
        edge = small_side(open_.withColumnRenamed("group", "g"))  # groups are few, and one may hold most rows
        step = F.expr("(high - low) div {0} + 1".format(BUCKETS))
        inside = rows.join(edge, rows["group"].eqNullSafe(edge["g"]) & F.col("position").between(F.col("low"), F.col("high")))
        histogram = inside.withColumn("bucket", F.floor((F.col("position") - F.col("low")) / step)).groupBy(
            "group", "before", "budget", "bucket").agg(
            F.sum("weight").alias("here"), F.min("position").alias("low"), F.max("position").alias("high"))
        upto = F.sum("here").over(Window.partitionBy("group").orderBy("low").rowsBetween(Window.unboundedPreceding, 0))
        passed = histogram.withColumn("after", F.col("before") + upto).where(
            (F.col("after") > F.col("budget")) & (F.col("after") - F.col("here") <= F.col("budget")))
        found = stored(passed.select("group", "low", "high", (F.col("after") - F.col("here")).alias("before"), "here", "budget"))
        single = found.where("low = high").select("group", F.col("low").alias("cut"), "before", "here")
        done = single if done is None else done.unionByName(single)
        open_ = found.where("low < high").drop("here")
        if open_.isEmpty():
            return done


def running_totals(df: DataFrame, order: list, totals: dict[str, str]) -> DataFrame:
    """``df`` with, for each ``name: column`` of ``totals``, the column's sum over all rows ahead in ``order``.

    Rows are dealt out by ranges of the order. Each range is summed on its own and then moved
    up by the sums of those ahead of it, of which there are as many as partitions.
    """
    ranged = stored(df.repartitionByRange(*order).sortWithinPartitions(*order).withColumns(
        {"_part": F.spark_partition_id(), "_row": F.monotonically_increasing_id()}))
    ahead = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = ranged.groupBy("_part").agg(*[F.sum(c).alias(n) for n, c in totals.items()])
    parts = parts.select("_part", *[F.coalesce(F.sum(n).over(ahead), F.lit(0)).alias(f"_{n}") for n in totals])
    within = Window.partitionBy("_part").orderBy("_row").rowsBetween(Window.unboundedPreceding, -1)
    out = ranged.join(F.broadcast(parts), "_part")
    return out.withColumns({n: F.coalesce(F.sum(c).over(within), F.lit(0)) + F.col(f"_{n}") for n, c in totals.items()}).drop(
        "_part", "_row", *[f"_{n}" for n in totals])
