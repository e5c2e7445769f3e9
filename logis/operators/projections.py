"""Column selection, renaming and derivation."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def select_columns(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Keep the listed columns in order; a missing column is an error that names it."""
    cols = list(cols)
    missing = [c for c in cols if c not in df.columns]
    if missing:
        raise ValueError(f"missing required columns: {', '.join(missing)}")
    return df.select(*cols)


def select_existing(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Keep those of the listed columns that exist, in list order."""
    present = set(df.columns)
    return df.select(*[c for c in cols if c in present])


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns by mapping; names not in the frame are ignored."""
    return df.withColumnsRenamed({k: v for k, v in mapping.items() if k in df.columns})


def drop_columns(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    return df.drop(*cols)


def with_constant(df: DataFrame, name: str, value, type_name: str | None = None) -> DataFrame:
    """Add a constant column, optionally cast to a given type."""
    c = F.lit(value)
    return df.withColumn(name, c.cast(type_name) if type_name else c)


def copy_column(df: DataFrame, src: str, dst: str) -> DataFrame:
    return df.withColumn(dst, F.col(src))


def ensure_columns(df: DataFrame, cols: Iterable[str], type_name: str = "string") -> DataFrame:
    """Add absent columns as typed nulls so that later steps can name them."""
    present = set(df.columns)
    extra = {c: F.lit(None).cast(type_name) for c in cols if c not in present}
    return df.withColumns(extra) if extra else df
