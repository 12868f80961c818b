"""The staging log: the loaded status table plus uploads appended once each.

Uploads are stored as a Parquet dataset partitioned by ``upload_id`` and written
with dynamic partition overwrite, so appending an upload again (a rerun after a
stop, at any point) replaces its own partition instead of duplicating it. The
staging log is the union of the base table and that dataset; the base table is
never copied.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courierlog.schema import EVENT_COLUMNS, EVENTS


def append_uploads(good: DataFrame, uploads_path: str) -> None:
    """Write the parsed good rows of some uploads, each ``upload_id`` at most once.

    Rows meet by upload and million lines, so that an upload has few files and a large one several writers.
    """
    (good.select("upload_id", "line_no", *EVENT_COLUMNS)
     .repartition("upload_id", F.floor(F.col("line_no") / 1_000_000))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("upload_id").parquet(uploads_path))


def appended_rows(spark: SparkSession, uploads_path: str) -> DataFrame:
    schema = T.StructType(EVENTS.fields + [T.StructField("line_no", T.IntegerType()), T.StructField("upload_id", T.LongType())])
    return spark.read.schema(schema).parquet(uploads_path)


def overwrite_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Replace a summary table in full, so a rerun never adds to it."""
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def overwrite_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Replace only the partitions present in ``df`` (the months a refresh recomputed)."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by).parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark._jsc.hadoopConfiguration()).exists(p))


def row_count(df: DataFrame, name: str) -> DataFrame:
    return df.select(F.lit(name).alias("table_name"), F.count(F.lit(1)).cast("bigint").alias("n_rows"))
