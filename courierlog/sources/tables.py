"""Load the service's tables from a folder of Parquet files.

Each table lives at ``<data_dir>/<name>.parquet``. Columns are selected and cast to
the declared schema, and missing ones are NULL, so that downstream plans see stable types; the select also
lets Parquet prune columns a job does not use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from courierlog.operators.relational import conform_to_schema
from courierlog.schema import TABLE_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    df = spark.read.parquet(table_path(data_dir, name))
    schema = TABLE_SCHEMAS.get(name)
    if schema is None:
        return df
    return conform_to_schema(df, schema)
