"""Rows brought to the declared columns of a table, on the way in and on the way out."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def conform_to_schema(df: DataFrame, schema: T.StructType, defaults: dict | None = None) -> DataFrame:
    """Cast columns to a table's declared types; absent columns take their default (else NULL)."""
    defaults = defaults or {}
    have = set(df.columns)
    cols = []
    for f in schema.fields:
        src = F.col(f.name) if f.name in have else F.lit(defaults.get(f.name))
        cols.append(src.cast(f.dataType).alias(f.name))
    return df.select(*cols)
