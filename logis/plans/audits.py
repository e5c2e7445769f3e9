"""Audits of the raw tables: file profiles, header drift, null-like tokens, number parsing and
type inference. Each audit reads every row once; cell audits unpivot the cells and group them
by column name in one aggregation.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logis.functions import file_name, is_blank, is_null_token, to_number, to_number_comma
from logis.operators.partitioning import spread
from logis.schemas import SALES_RAW_COLUMNS

INT_TEXT = r"^[+-]?\d+$"
DECIMAL_TEXT = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


def _melt(df: DataFrame, table: str, columns: Sequence[str], flags: Mapping[str, bool] | None = None) -> DataFrame:
    """One row per (row, column): ``table_name``, ``column_name``, the cell as text ``v`` and,
    when ``flags`` is given, a per-column boolean ``flag``. Spread over every core first."""
    flags = flags or {}
    cells = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").cast("string").alias("v"),
                 F.lit(bool(flags.get(c, False))).alias("flag"))
        for c in columns
    ])
    return spread(df).select(F.explode(cells).alias("_c")).select(
        F.lit(table).alias("table_name"), "_c.column_name", "_c.v", "_c.flag")


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def profile_sales_files(landing_files: DataFrame, lines: DataFrame) -> DataFrame:
    """Each landed sales file's header in file order and its number of lines (0 when none)."""
    files = landing_files.where(F.col("dataset") == "dvf").select(
        "file_path", file_name("file_path").alias("file_name"), F.col("header").alias("columns"))
    counts = lines.groupBy(F.col("source_file").alias("file_path")).agg(F.count(F.lit(1)).alias("line_count"))
    return files.join(counts, "file_path", "left").select(
        "file_path", "file_name", "columns", F.coalesce("line_count", F.lit(0)).cast("bigint").alias("line_count"))


def schema_drift(landing_files: DataFrame, expected: Sequence[str] = SALES_RAW_COLUMNS) -> DataFrame:
    """Missing, extra and reordered columns of each landed sales file against ``expected``."""
    exp = F.array(*[F.lit(c) for c in expected])
    h = F.col("header")
    missing = F.filter(exp, lambda x: ~F.array_contains(h, x))
    extra = F.filter(h, lambda x: ~F.array_contains(exp, x))
    common_h = F.filter(h, lambda x: F.array_contains(exp, x))
    common_e = F.filter(exp, lambda x: F.array_contains(h, x))
    return landing_files.where(F.col("dataset") == "dvf").select(
        "file_path",
        F.when(h.isNotNull(), missing).alias("missing_columns"),
        F.when(h.isNotNull(), extra).alias("extra_columns"),
        F.when(h.isNotNull(), common_h == common_e).alias("same_order"),
    )


def null_token_census(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per text column: rows, true nulls, null-like tokens and white-space-only cells.

    Cells are unpivoted and grouped by column name, a partial aggregation with at most one
    partial row per column and task."""
    cells = _union([
        _melt(df, name, [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"])
        for name, df in tables.items()
    ])
    v = F.col("v")
    return cells.groupBy("table_name", "column_name").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(v.isNull()).alias("null_count"),
        F.count_if(is_null_token(v)).alias("token_count"),
        F.count_if(is_blank(v)).alias("blank_count"),
    )


# Columns the cleaning jobs parse as numbers, with the rule each uses (comma repair or not).
PARSED_COLUMNS: dict[str, list[tuple[str, bool]]] = {
    "mutation_lines": [(c, True) for c in ("valeur_fonciere", "surface_reelle_bati",
                                           "nombre_pieces_principales", "surface_terrain",
                                           "longitude", "latitude")],
    "rent_caps": [(c, True) for c in ("annee", "id_zone", "id_quartier", "piece", "ref", "max",
                                      "min", "code_grand_quartier")],
    "social_programmes": [(c, False) for c in ("annee", "nb_logmt_total", "nb_plai", "nb_plus",
                                               "nb_pluscd", "nb_pls")],
    "commune_population": [(c, False) for c in ("com_arm_pop_mun", "geo_year")],
    "iris_income": [(c, True) for c in ("DEC_MED21", "DEC_TP6021")],
}


def number_parse_audit(tables: Mapping[str, DataFrame],
                       columns: Mapping[str, list[tuple[str, bool]]] = PARSED_COLUMNS) -> DataFrame:
    """Per parsed column: non-null cells, cells that parse and cells that do not."""
    cells = _union([_melt(tables[name], name, [c for c, _ in cols], dict(cols))
                    for name, cols in columns.items()])
    parsed = F.when(F.col("flag"), to_number_comma("v")).otherwise(to_number("v"))
    return cells.groupBy("table_name", "column_name").agg(
        F.count("v").alias("non_null"), F.count(parsed).alias("parsed"),
    ).withColumn("unparseable", F.col("non_null") - F.col("parsed"))


def infer_types(tables: Mapping[str, DataFrame]) -> DataFrame:
    """A column type per text column from its values taken as written.

    bigint: no missing cell and every value an integer; double: every present value a plain
    decimal number (or no value present at all); string otherwise. Empty cells are missing.
    """
    cells = _union([_melt(df, name, df.columns) for name, df in tables.items()])
    v = F.col("v")
    present = v.isNotNull() & (v != "")
    counts = cells.groupBy("table_name", "column_name").agg(
        F.count_if(~present | v.isNull()).alias("missing"),
        F.count_if(present).alias("present"),
        F.count_if(present & ~v.rlike(INT_TEXT)).alias("bad_int"),
        F.count_if(present & ~v.rlike(DECIMAL_TEXT)).alias("bad_dec"),
    )
    inferred = (F.when(F.col("present") == 0, "double")
                .when((F.col("missing") == 0) & (F.col("bad_int") == 0), "bigint")
                .when(F.col("bad_dec") == 0, "double")
                .otherwise("string"))
    return counts.select("table_name", "column_name", inferred.alias("inferred_type"),
                         F.col("missing").alias("missing_count"))


def typing_effects(tables: Mapping[str, DataFrame], types: DataFrame) -> DataFrame:
    """What typing does to each column: its type, filled cells, range as numbers, and cells whose leading zeros
    a number type loses. ``types`` is the result of ``infer_types``."""
    cells = _union([_melt(df, name, df.columns) for name, df in tables.items()])
    v = F.when(F.col("v") != "", F.col("v"))
    seen = cells.groupBy("table_name", "column_name").agg(
        F.count(v).alias("filled_cells"), F.min(v.try_cast("double")).alias("low"), F.max(v.try_cast("double")).alias("high"),
        F.count_if(v.rlike(r"^[+-]?0\d")).alias("padded"))
    number = F.col("inferred_type") != "string"
    return types.join(seen, ["table_name", "column_name"]).select(
        "table_name", "column_name", F.col("inferred_type").alias("column_type"), "filled_cells",
        F.when(number, F.col("low")).alias("min_value"), F.when(number, F.col("high")).alias("max_value"),
        F.when(number, F.col("padded")).otherwise(F.lit(0)).alias("zero_padded_cells"))
