"""Arrow batches small enough for long texts."""

from __future__ import annotations

from pyspark.sql import DataFrame

BATCH_BYTES = 8 << 20
_LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"


def map_batches(df: DataFrame, function, schema) -> DataFrame:
    """``df.mapInArrow`` with batches of about ``BATCH_BYTES``, unless the session sets its own limit.

    Spark's default allows 64 MB, of which both Spark and the Python worker hold several copies per task.
    """
    conf = df.sparkSession.conf
    if _LIMIT not in conf.getAll:
        conf.set(_LIMIT, BATCH_BYTES)
    return df.mapInArrow(function, schema)
