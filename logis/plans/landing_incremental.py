"""Incremental landing of sales files against the store's own record of landed files.

The record (``<store>/_landed_files``) holds one row per landed file path with its landing
time and line count. A run lands the files missing from it, then appends their rows; a run
stopped between the two steps lands the same files again on restart, replacing them, so each
file ends up landed exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logis.operators.partitioning import spread
from logis.plans import landing as lnd
from logis.sources.files import exists

RECORD_SCHEMA = "file_path string, landed_at timestamp, line_count bigint"


def land_new_sales_files(spark: SparkSession, lines: DataFrame, landing_files: DataFrame,
                         store: str) -> DataFrame:
    record_path = f"{store}/_landed_files"
    data_path = f"{store}/dvf"
    candidates = (landing_files.where(F.col("dataset") == "dvf").select("file_path")
                  .unionByName(lines.select(F.col("source_file").alias("file_path")).distinct())
                  .distinct())
    if exists(spark, record_path):
        candidates = candidates.join(spark.read.parquet(record_path), "file_path", "left_anti")
    # the list of files (not their lines) is small and fixes what this run lands
    new_files = sorted(r[0] for r in candidates.collect())
    if not new_files:
        return spark.createDataFrame([], ", ".join(f"`{c}` string" for c in lnd.SALES_RAW_COLUMNS) + ", annee int")
    new_lines = lines.where(F.col("source_file").isin(new_files))
    lnd.check_sales_file_names(new_lines)
    if not new_lines.isEmpty():
        lnd.write_sales_bronze(lnd.sales_bronze_rows(spread(new_lines)), data_path)
    counts = new_lines.groupBy(F.col("source_file").alias("file_path")).agg(F.count(F.lit(1)).alias("line_count"))
    files = spark.createDataFrame([(f,) for f in new_files], "file_path string")
    record = files.join(counts, "file_path", "left").select(
        "file_path", F.current_timestamp().alias("landed_at"),
        F.coalesce("line_count", F.lit(0)).cast("bigint").alias("line_count"))
    record.write.mode("append").parquet(record_path)
    if not exists(spark, data_path):
        return spark.createDataFrame([], ", ".join(f"`{c}` string" for c in lnd.SALES_RAW_COLUMNS) + ", annee int")
    landed = lnd.read_sales_bronze(spark, data_path)
    return landed.where(F.col("landed_file").isin(new_files)).select(*lnd.BRONZE_SALES_COLUMNS)
