"""Writing job outputs under the lake root and reading them back.

A job writes its table with one Spark action and hands back a fresh scan of what it wrote, so
later steps start from the stored table instead of recomputing the whole lineage (and survive
the loss of the executors that computed it).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from logis.config import lake_path


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None,
                  dynamic: bool = False) -> None:
    """Overwrite a parquet table; with ``dynamic`` only the partitions present are replaced."""
    writer = df.write.mode("overwrite")
    if dynamic:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_counted(df: DataFrame, path: str, partition_by: list[str] | None = None) -> int:
    """Overwrite a parquet table and return its row count, observed during the write."""
    obs = Observation(f"rows_{uuid.uuid4().hex}")
    write_parquet(df.observe(obs, F.count(F.lit(1)).alias("rows")), path, partition_by)
    return int(obs.get["rows"])


def write_report(spark: SparkSession, rows: list[dict], schema: str, *parts: str) -> None:
    """Store a small report (a handful of rows built on the driver) as JSON lines."""
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").json(lake_path(spark, *parts))


def store_table(spark: SparkSession, df: DataFrame, *parts: str,
                partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` below the lake root and return a scan of the stored table."""
    path = lake_path(spark, *parts)
    write_parquet(df, path, partition_by)
    return spark.read.parquet(path)
