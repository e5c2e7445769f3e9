"""What republished sales files change: every file that holds a sale is compared with the one before it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logis.functions import to_number_comma
from logis.schemas import SALES_RAW_COLUMNS


def republication_changes(lines: DataFrame, landing_files: DataFrame) -> DataFrame:
    """One row per sale and file after the first that holds it: lines added and removed against the previous
    file, and the highest price in both.

    Files are ordered by landing time (unlisted ones first), then by path. Lines are compared by a digest
    of all columns; repeats within a file count once.
    """
    landed = landing_files.groupBy(F.col("file_path").alias("source_file")).agg(F.max("landed_at").alias("landed_at"))
    distinct = lines.select(
        "id_mutation", "source_file", to_number_comma("valeur_fonciere").alias("price"),
        # null columns are left out of the JSON text, so they differ from empty ones
        F.md5(F.to_json(F.struct(*SALES_RAW_COLUMNS)).cast("binary")).alias("line"),
    ).groupBy("id_mutation", "source_file", "line").agg(F.max("price").alias("price"))
    files = distinct.groupBy("id_mutation", "source_file").agg(
        F.count(F.lit(1)).alias("lines"), F.max("price").alias("price")).join(landed, "source_file", "left")
    order = Window.partitionBy("id_mutation").orderBy("landed_at", "source_file")
    steps = files.select(
        "id_mutation", "source_file", "lines", "price", F.row_number().over(order).alias("version"),
        F.lag("source_file").over(order).alias("previous_file"), F.lag("lines").over(order).alias("previous_lines"),
        F.lag("price").over(order).alias("previous_price"), F.count("*").over(Window.partitionBy("id_mutation")).alias("files")
    ).where("files > 1")
    same_line = Window.partitionBy("id_mutation", "line").orderBy("version")
    kept = distinct.select("id_mutation", "source_file", "line").join(
        steps.select("id_mutation", "source_file", "version"), ["id_mutation", "source_file"]
    ).withColumn("stays", F.col("version") - F.lag("version").over(same_line) == 1).groupBy("id_mutation", "source_file").agg(
        F.count_if("stays").alias("kept"))
    return steps.where("version > 1").join(kept, ["id_mutation", "source_file"]).select(
        "id_mutation", "source_file", "previous_file", (F.col("lines") - F.col("kept")).alias("lines_added"),
        (F.col("previous_lines") - F.col("kept")).alias("lines_removed"), "previous_price", "price")
