"""Reading the raw tables of a source folder (one parquet table per dataset)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logis.sources.files import exists

RAW_TABLES = (
    "mutation_lines", "landing_files", "rent_caps", "social_programmes", "commune_population",
    "iris_income", "boundary_docs",
)


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """A raw table of ``source_dir`` as a lazily scanned DataFrame."""
    return spark.read.parquet(table_path(source_dir, name))


def read_text_table(spark: SparkSession, source_dir: str, name: str, columns: list[str]) -> DataFrame:
    """A raw table of text columns; a missing table or an empty folder has no rows."""
    schema = ", ".join(f"`{c}` string" for c in columns)
    path = table_path(source_dir, name)
    return spark.read.schema(schema).parquet(path) if exists(spark, path) else spark.createDataFrame([], schema)
