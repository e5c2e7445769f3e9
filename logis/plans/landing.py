"""Landing raw exports into the bronze layer, content unchanged.

Sales lines are stored as gzip CSV files with a header, one folder per year and one file per
landed source file, so landing a file again replaces only that file. The other exports are
stored as comma CSV with every value as text. Boundary documents are checked to be JSON and
stored one file per document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logis.functions.text import file_name
from logis.schemas import SALES_RAW_COLUMNS
from logis.sources.csv import scan_csv, scan_csv_semicolon, sink_csv
from logis.sources.geojson import is_json

BRONZE_SALES_COLUMNS = [*SALES_RAW_COLUMNS, "annee"]


def landed_year(path) -> F.Column:
    """Integer of the digits between the last underscore of the file name and ``.csv.gz``."""
    digits = F.regexp_extract(file_name(path), r"_(\d+)\.csv\.gz$", 1)
    return F.when(digits != "", digits.try_cast("int"))


def check_sales_file_names(lines: DataFrame) -> None:
    """Fail, naming the files, when a sales file name carries no year."""
    bad = (lines.where(landed_year("source_file").isNull()).select("source_file").distinct()
           .limit(10).collect())
    if bad:
        names = ", ".join(str(r[0]) for r in bad)
        raise ValueError(f"sales file names without a year: {names}")


def sales_bronze_rows(lines: DataFrame) -> DataFrame:
    """Raw lines with ``annee`` from their file name and the landed file path."""
    return lines.select(*SALES_RAW_COLUMNS, landed_year("source_file").alias("annee"),
                        F.col("source_file").alias("landed_file"))


def write_sales_bronze(rows: DataFrame, path: str) -> None:
    """Gzip CSV parts with a header under ``annee=<year>/landed_file=<path>``; only the files
    being landed are replaced.

    Rows are rebalanced by year and file: a file normally ends up as one part, and adaptive
    execution splits a very large file over several tasks instead of funnelling it into one.
    """
    (rows.hint("rebalance", "annee", "landed_file").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .option("header", "true").option("quote", '"').option("escape", '"')
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
     .option("compression", "gzip").partitionBy("annee", "landed_file").csv(path))


def read_sales_bronze(spark: SparkSession, path: str) -> DataFrame:
    """The landed sales lines back from bronze, every raw column as text, ``annee`` as int."""
    schema = ", ".join(f"`{c}` string" for c in SALES_RAW_COLUMNS) + ", annee int, landed_file string"
    return scan_csv(spark, path, schema=schema)


def land_text_export(spark: SparkSession, raw: DataFrame, path: str) -> DataFrame:
    """Store an export as comma CSV, all columns as text in input order; return the stored rows."""
    cols = raw.columns
    text = raw.select(*[F.col(f"`{c}`").cast("string").alias(c) for c in cols])
    sink_csv(text, path)
    schema = ", ".join(f"`{c}` string" for c in cols)
    return scan_csv(spark, path, schema=schema)


def split_documents(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid, rejected) boundary documents: valid ones parse as one JSON value."""
    ok = is_json("body")
    valid = docs.where(ok).select("doc_id", "layer", "fetched_at", F.col("body").alias("document"))
    rejected = docs.where(~ok).select("doc_id", "layer", "fetched_at", F.lit("not_json").alias("reason"))
    return valid, rejected


def write_documents(valid: DataFrame, path: str) -> None:
    """Each valid document as one UTF-8 JSON file, in a folder per ``doc_id``."""
    (valid.select("doc_id", "document").repartition("doc_id").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("doc_id").text(path))


def land_csv_file(spark: SparkSession, src: str, out: str, sep: str = ";") -> DataFrame:
    """Convert a raw export file (any separator, optional UTF-8 byte-order mark) to a comma CSV
    with every row and column kept as text; return the stored rows."""
    raw = scan_csv(spark, src, sep=sep)
    return land_text_export(spark, raw, out)


def land_typed_export(spark: SparkSession, raw: DataFrame, types: dict[str, str], out: str) -> DataFrame:
    """Land an export as a ``;`` file below ``out``, read it with the given column types and store it as a comma CSV
    in which numbers are written as numbers. Returns the cells of the file as text."""
    sink_csv(raw, f"{out}/export", sep=";")
    schema = ", ".join(f"`{c}` string" for c in raw.columns)
    cells = scan_csv_semicolon(spark, f"{out}/export", schema=schema)
    sink_csv(cells.select(*[F.col(f"`{c}`").try_cast(types[c]).alias(c) for c in raw.columns]), f"{out}/typed")
    return cells
