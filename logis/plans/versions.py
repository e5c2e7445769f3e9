"""The silver sales table as a series of versions, one per landed file.

A file replaces every line of the sales it holds. Its clean lines are written once and never moved: they carry
the version that brought them, and a later version hides them by naming the same sale. So a new file costs what
it holds, whatever the size of the table, and earlier versions stay readable. A version exists once its pointer
is published; a run that stopped goes on with the first file that has none.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logis.plans.sales import SILVER_SALES_COLUMNS, clean_sales
from logis.sources.files import current_pointer, publish_pointer


def _batches(spark: SparkSession, table: str) -> list[tuple[str, int]]:
    """Folders written so far, each with the last of its versions that was published."""
    return [tuple(b) for b in json.loads(current_pointer(spark, table) or "[]")]


def _read(spark: SparkSession, table: str, part: str) -> DataFrame:
    """``files``, ``sales`` or ``lines`` of all published versions."""
    found = None
    for folder, last in _batches(spark, table):
        rows = spark.read.parquet(f"{folder}/{part}").where(F.col("version") <= last)
        found = rows if found is None else found.unionByName(rows)
    if found is None:
        raise ValueError(f"no version of {table} is published")
    return found


def stage_files(spark: SparkSession, lines: DataFrame, landing_files: DataFrame, table: str) -> tuple[str, list[int]]:
    """Write the clean lines of all files not yet applied, in one pass; the folder and its versions.

    Files are numbered by landing time (unlisted ones first), then by path. A landed file never changes, and a
    file that arrives after others were applied comes after them.
    """
    batches = _batches(spark, table)
    last = batches[-1][1] if batches else 0
    landed = landing_files.groupBy(F.col("file_path").alias("source_file")).agg(F.max("landed_at").alias("landed_at"))
    waiting = lines.select("source_file").distinct()
    if batches:
        waiting = waiting.join(_read(spark, table, "files"), "source_file", "left_anti")
    # one row per file: a single ordered partition is fine
    order = Window.orderBy(F.asc_nulls_first("landed_at"), "source_file")
    folder = f"{table}/{uuid.uuid4().hex}"
    waiting.join(landed, "source_file", "left").select(
        "source_file", (F.row_number().over(order) + last).alias("version")).write.parquet(f"{folder}/files")
    files = spark.read.parquet(f"{folder}/files")
    count = files.count()
    if count:
        new = lines.join(files, "source_file")
        new.select("id_mutation", "version").distinct().write.parquet(f"{folder}/sales")
        clean_sales(new, carry=["version"]).hint("rebalance", "version").write.partitionBy("version").parquet(f"{folder}/lines")
    return folder, list(range(last + 1, last + count + 1))


def publish_version(spark: SparkSession, table: str, folder: str, version: int) -> None:
    """Make a staged version the current one; readers see the one before it until then."""
    earlier = [b for b in _batches(spark, table) if b[0] != folder]
    publish_pointer(spark, table, json.dumps([*earlier, (folder, version)]), name=f"{version:015d}")


def apply_files(spark: SparkSession, lines: DataFrame, landing_files: DataFrame, table: str) -> None:
    """Apply every file not yet applied, and publish a version after each."""
    folder, versions = stage_files(spark, lines, landing_files, table)
    for version in versions:
        publish_version(spark, table, folder, version)


def read_version(spark: SparkSession, table: str, version: int | None = None) -> DataFrame:
    """The silver sales table as of a version; the current one by default."""
    sales, lines = _read(spark, table, "sales"), _read(spark, table, "lines")
    if version is not None:
        sales = sales.where(F.col("version") <= version)
    newest = sales.groupBy("id_mutation").agg(F.max("version").alias("version"))
    return lines.join(newest, ["id_mutation", "version"]).select(*SILVER_SALES_COLUMNS)


def version_changes(spark: SparkSession, table: str) -> DataFrame:
    """One row per published version: its file, its size, and the rows added and removed against the one before.

    Only sales that a file holds can change. Each of their lines counts once when it comes and once, negatively,
    when the next file with the same sale replaces it; equal lines that go and come together cancel out.
    """
    sales = _read(spark, table, "sales").withColumn(
        "replaced", F.lead("version").over(Window.partitionBy("id_mutation").orderBy("version")))
    # null columns are left out of the JSON text, so they differ from empty ones
    copies = _read(spark, table, "lines").groupBy(
        "id_mutation", "version", F.md5(F.to_json(F.struct(*SILVER_SALES_COLUMNS)).cast("binary")).alias("line")
    ).agg(F.count(F.lit(1)).alias("n"))
    steps = copies.join(sales, ["id_mutation", "version"]).select("line", F.explode(F.array(
        F.struct("version", "n"), F.struct(F.col("replaced").alias("version"), (-F.col("n")).alias("n")))).alias("step"))
    net = steps.where("step.version is not null").groupBy("line", "step.version").agg(F.sum("step.n").alias("n"))
    changes = net.groupBy("version").agg(F.sum(F.greatest("n", F.lit(0))).alias("added"),
                                         F.sum(F.greatest(-F.col("n"), F.lit(0))).alias("removed"))
    added, removed = (F.coalesce(c, F.lit(0)).cast("bigint") for c in ("added", "removed"))
    return _read(spark, table, "files").join(changes, "version", "left").select(
        "source_file", "version", F.sum(added - removed).over(Window.orderBy("version")).alias("silver_rows"),
        added.alias("rows_added"), removed.alias("rows_removed"))
