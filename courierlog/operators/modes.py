"""Most frequent value per group ("mode") with a fixed tie rule, as aggregations.

The winner per group is the value with the highest count; ties go to the lowest
value, with NULL after every value. Instead of ranking with a window, the choice
is a ``min`` over ``struct(-count, value_is_null, value)``: it is an ordinary
aggregate, so Spark combines it map-side and a hot group never collects its
candidates into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def group_mode(df: DataFrame, keys: list[str], value: str, out: str, count_out: str = "n_orders",
               skip_nulls: bool = False) -> DataFrame:
    """One row per ``keys`` group: ``out`` is the most frequent ``value``, ``count_out`` its count."""
    src = df.where(F.col(value).isNotNull()) if skip_nulls else df
    counts = src.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_n"))
    best = counts.groupBy(*keys).agg(
        F.min(F.struct((-F.col("_n")).alias("neg"), F.col(value).isNull().alias("is_null"),
                       F.col(value).alias("v"))).alias("_best")
    )
    return best.select(*keys, F.col("_best.v").alias(out), (-F.col("_best.neg")).cast("bigint").alias(count_out))
