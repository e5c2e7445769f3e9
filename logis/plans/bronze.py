"""Silver tables built from landed files alone: every export is written as a file first, and the cleaning
reads nothing but those files."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logis.plans import boundaries, income, landing, population, rent, sales, social
from logis.schemas import SALES_RAW_COLUMNS
from logis.sources.csv import null_tokens, scan_csv, sink_csv
from logis.sources.geojson import explode_features, read_documents, sink_text


def land_sales_by_layout(lines: DataFrame, landing_files: DataFrame, path: str) -> list[str]:
    """Write every sales file as one gzip CSV with the columns of its own header; return the folders, one per
    header. Files without a known header get all columns."""
    landing.check_sales_file_names(lines)
    headers = landing_files.where(F.col("header").isNotNull()).groupBy(F.col("file_path").alias("source_file")).agg(
        F.first("header").alias("header"))
    known = lines.join(headers, "source_file", "left")
    # a handful of layouts, however many files there are
    layouts = [r[0] for r in known.select("header").distinct().collect()]
    folders = []
    for number, header in enumerate(layouts):
        columns = [c for c in header or SALES_RAW_COLUMNS if c in SALES_RAW_COLUMNS]
        if columns:
            folders.append(f"{path}/layout={number}")
            rows = known.where(F.col("header").eqNullSafe(F.lit(header))) if header else known.where("header is null")
            sink_csv(rows.select(*columns, F.col("source_file").alias("landed_file")).repartition("landed_file"),
                     folders[-1], compression="gzip", partition_by=["landed_file"])
    return folders


def read_landed_sales(spark: SparkSession, folders: list[str]) -> DataFrame:
    """The lines of landed sales files, columns matched by name; a column that no file has is absent."""
    frames = [scan_csv(spark, folder).withColumn("source_file", F.col("landed_file").cast("string")).drop("landed_file")
              for folder in folders]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def land_csv(spark: SparkSession, raw: DataFrame, path: str, sep: str = ",") -> DataFrame:
    """Write a table as CSV text and read the file back, missing-value tokens as nulls."""
    sink_csv(raw, path, sep=sep)
    schema = ", ".join(f"`{c}` string" for c in raw.columns)
    return null_tokens(scan_csv(spark, path, sep=sep, schema=schema))


def land_district_document(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    """Write the latest valid district document as a GeoJSON file and read its features from there."""
    sink_text(boundaries.latest_layer_doc(docs).select("body"), path)
    return explode_features(read_documents(spark, path))


def clean_district_features(features: DataFrame) -> DataFrame:
    return boundaries.reduce_features(features).select(*boundaries.CLEAN_BOUNDARY_COLUMNS[1:])


#: Silver table -> (raw table, separator of its landed file, cleaning).
CSV_EXPORTS: dict[str, tuple[str, str, Callable[[DataFrame], DataFrame]]] = {
    "rent": ("rent_caps", ",", lambda raw: rent.clean_rent(raw, sort=False)),
    "social": ("social_programmes", ",", lambda raw: social.clean_social(raw, sort=False)),
    "population": ("commune_population", ",", lambda raw: population.clean_population(raw, sort=False)),
    "income": ("iris_income", ";", income.clean_income),
}


def null_cells(table: DataFrame) -> DataFrame:
    """One row: rows and null cells of a table."""
    nulls = [F.count_if(F.col(f"`{c}`").isNull()) for c in table.columns]
    return table.agg(F.count(F.lit(1)).alias("silver_rows"), reduce(lambda a, b: a + b, nulls).alias("null_cells"))


def clean_sales_from_folders(spark: SparkSession, folders: list[str]) -> DataFrame:
    return sales.clean_landed_sales(read_landed_sales(spark, folders))
