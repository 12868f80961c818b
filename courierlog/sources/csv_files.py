"""Read a folder of CSV exports as lines, ready for the parser in ``csv_lines``.

Only a line feed ends a line, even within quotes, so large files are split over tasks.
The first line of each file is a header, whatever it holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courierlog.context import small_side, stored


def read_body_lines(spark: SparkSession, folder: str) -> DataFrame:
    """``source_file`` (name without folder) and ``line`` of every line but the first of each ``*.csv`` file in ``folder``.

    The lines are written once with their positions. A file's first line is the one with the lowest
    position in the file's first block, which one task reads in order.
    """
    lines = stored(
        spark.read.option("lineSep", "\n").option("pathGlobFilter", "*.csv").text(folder).select(
            F.col("_metadata.file_name").alias("source_file"), F.col("_metadata.file_block_start").alias("block_start"),
            F.monotonically_increasing_id().alias("position"), F.col("value").alias("line")))
    headers = lines.where("block_start = 0").groupBy("source_file").agg(F.min("position").alias("position"))
    return lines.join(small_side(headers.select("position")), "position", "left_anti").select("source_file", "line")
