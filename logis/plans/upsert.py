"""Current sales table maintained by merging landed files.

For each sale, the lines of the file landed last (ties: greatest path) replace the sale's
lines from every other file. The table is stored by the year in ``id_mutation``, then in hash buckets
of it; a merge rewrites only the buckets holding sales of the incoming files, combining their current
rows with the incoming lines, so a yearly file leaves other years alone. The same rule applied file by file or all at once gives the same
table, and applying a file again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logis.config import ensure_checkpoint_dir
from logis.schemas import SALES_LINE_COLUMNS
from logis.sources.files import exists

BUCKETS = 64
OUTPUT_COLUMNS = [*SALES_LINE_COLUMNS, "landed_at"]


PLACE = ["sale_year", "bucket"]


def _placed(rows: DataFrame) -> DataFrame:
    """Rows with their place in the table; ids that start with no year belong to year 0."""
    year = F.regexp_extract("id_mutation", r"^(\d{4})-", 1).try_cast("int")
    return rows.select(*OUTPUT_COLUMNS, F.coalesce(year, F.lit(0)).alias("sale_year"),
                       F.pmod(F.xxhash64("id_mutation"), F.lit(BUCKETS)).cast("int").alias("bucket"))


def latest_file_lines(rows: DataFrame) -> DataFrame:
    """Keep, per sale, the lines of its latest-landed file (ties: greatest file path)."""
    winner = rows.groupBy("id_mutation").agg(F.max(F.struct("landed_at", "source_file")).alias("_w"))
    return rows.join(winner, "id_mutation").where(
        F.col("landed_at").eqNullSafe(F.col("_w.landed_at")) & (F.col("source_file") == F.col("_w.source_file"))
    ).drop("_w")


def merge_sales(spark: SparkSession, lines: DataFrame, landing_files: DataFrame, table: str) -> DataFrame:
    landed = landing_files.select(F.col("file_path").alias("source_file"), "landed_at")
    incoming = _placed(lines.join(landed, "source_file", "left"))
    existing = exists(spark, table)
    if existing:
        current = spark.read.parquet(table)
        touched = incoming.select(*PLACE).distinct()
        files = incoming.select("source_file").distinct()
        kept = (current.join(touched, PLACE, "left_semi")
                .join(files, "source_file", "left_anti")
                .select(*OUTPUT_COLUMNS, *PLACE))
        combined = kept.unionByName(incoming)
    else:
        combined = incoming
    merged = latest_file_lines(combined)
    if existing:
        # materialise the merge so that the buckets can be rewritten while they are being read
        ensure_checkpoint_dir(spark)
        merged = merged.checkpoint()
    # rebalance by bucket: about one file per bucket, and adaptive execution splits a bucket
    # that holds a hot sale over several tasks
    (merged.hint("rebalance", *PLACE).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*PLACE).parquet(table))
    return spark.read.parquet(table).select(*OUTPUT_COLUMNS)
