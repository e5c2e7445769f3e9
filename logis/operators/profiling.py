"""Table shapes and per-file profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def table_shape(df: DataFrame, name: str | None = None) -> DataFrame:
    """One row: the row count and the column count of a table."""
    out = df.agg(F.count(F.lit(1)).alias("row_count")).withColumn(
        "column_count", F.lit(len(df.columns)).cast("int")
    )
    if name is not None:
        out = out.select(F.lit(name).alias("table_name"), "row_count", "column_count")
    return out
