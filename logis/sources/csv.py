"""CSV scans and sinks that keep every value as text.

Spark's CSV defaults break on doubled quotes and embedded line breaks and trim values on
write, so every scan and sink here states its dialect. ``multi_line=True`` is needed for
fields holding line breaks; plain large files can pass ``multi_line=False`` to be split.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logis.functions.text import NULL_TOKENS

_READ = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "inferSchema": "false",
    "mode": "PERMISSIVE",
    "encoding": "UTF-8",
}

_WRITE = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


# Read as null only an unquoted empty field; a quoted empty field ("") stays an empty string,
# which is how ``sink_csv`` writes empty strings. No real cell holds this control character.
_NULL_SENTINEL = "\u0000"


def scan_csv(spark: SparkSession, path, sep: str = ",", multi_line: bool = True,
             schema: str | None = None) -> DataFrame:
    """Read a CSV with a header, every column as text (a UTF-8 byte-order mark is skipped).

    An unquoted empty field is null and a quoted empty field an empty string, so files
    written by ``sink_csv`` read back with nulls and empty strings apart.
    """
    reader = (spark.read.options(**_READ).option("sep", sep).option("multiLine", multi_line)
              .option("nullValue", _NULL_SENTINEL).option("emptyValue", ""))
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


def scan_csv_semicolon(spark: SparkSession, path: str, multi_line: bool = True, schema: str | None = None) -> DataFrame:
    return scan_csv(spark, path, sep=";", multi_line=multi_line, schema=schema)


def null_tokens(df: DataFrame, tokens=tuple(NULL_TOKENS), keep: Sequence[str] = ()) -> DataFrame:
    """Turn null-like text tokens (``NA``, ``null``, empty...) into real nulls in every text column but ``keep``."""
    toks = list(tokens)
    return df.select(*[
        F.when(~F.col(f"`{f.name}`").isin(toks), F.col(f"`{f.name}`")).alias(f.name)
        if f.dataType.simpleString() == "string" and f.name not in keep else F.col(f"`{f.name}`")
        for f in df.schema.fields
    ])


def sink_csv(df: DataFrame, path: str, single_file: bool = False, compression: str | None = None,
             partition_by: list[str] | None = None, sep: str = ",") -> None:
    """Overwrite a UTF-8 CSV folder: header, null as empty, values written verbatim.

    ``single_file`` writes one part file (for small exports meant to be downloaded whole).
    """
    out = df.coalesce(1) if single_file else df
    writer = out.write.mode("overwrite").options(**_WRITE).option("sep", sep)
    if compression:
        writer = writer.option("compression", compression)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)


def sink_csv_by_year(df: DataFrame, path: str, year_col: str = "annee") -> None:
    """One gzip CSV folder per year; only the years present are replaced. Rows are rebalanced
    by year, so a year holding most rows is split over several tasks by adaptive execution."""
    (df.hint("rebalance", year_col).write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic").options(**_WRITE)
       .option("compression", "gzip").partitionBy(year_col).csv(path))


def list_files(spark: SparkSession, folder: str, pattern: str = "dvf_paris_*.csv.gz") -> list[str]:
    """Paths of the files below ``folder`` matching ``pattern``; a missing folder lists nothing.

    Only file metadata is read (the content column is pruned).
    """
    from logis.sources.files import exists

    if not exists(spark, folder):
        return []
    listing = (spark.read.format("binaryFile").option("pathGlobFilter", pattern)
               .option("recursiveFileLookup", "true").load(folder).select("path"))
    return sorted(r[0] for r in listing.collect())


def file_header(spark: SparkSession, path: str, sep: str = ",") -> list[str]:
    """Column names of one CSV file, from its first line."""
    return scan_csv(spark, path, sep=sep).columns


def scan_files_by_header(spark: SparkSession, files: list[tuple[str, list[str]]], sep: str = ",",
                         year_pattern: str = r"_(\d+)\.csv\.gz$") -> DataFrame | None:
    """Read CSV files whose headers differ, aligning columns by name.

    One Spark read over files with different headers would assign columns by position, so
    files are grouped by header, each group is read with its own text schema, and the groups
    are unioned by name (absent columns become null). ``annee`` comes from each file's name
    and ``source_file`` is the file path. None when there are no files.
    """
    groups: dict[tuple[str, ...], list[str]] = {}
    for path, header in files:
        groups.setdefault(tuple(header), []).append(path)
    frames = []
    for header, paths in groups.items():
        schema = ", ".join(f"`{c}` string" for c in header)
        df = scan_csv(spark, paths, sep=sep, schema=schema)
        name = F.col("_metadata.file_name")
        digits = F.regexp_extract(name, year_pattern, 1)
        frames.append(df.select(*header, F.col("_metadata.file_path").alias("source_file"),
                                F.when(digits != "", digits.try_cast("int")).alias("annee")))
    if not frames:
        return None
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out
