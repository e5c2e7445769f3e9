"""Row filters. A missing value fails every predicate, as in SQL ``WHERE``."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def filter_prefix(df: DataFrame, col: str, prefix: str) -> DataFrame:
    """Keep rows whose text starts with ``prefix`` (pushed to the scan as StringStartsWith)."""
    return df.where(F.col(col).startswith(prefix))


def filter_equals(df: DataFrame, col: str, value) -> DataFrame:
    """Exact, case-sensitive match."""
    return df.where(F.col(col) == F.lit(value))


def filter_equals_nocase(df: DataFrame, col: str, value: str) -> DataFrame:
    """Lower-case, then match; no trimming, so padded values do not match."""
    return df.where(F.lower(F.col(col)) == value.lower())


def filter_in(df: DataFrame, col: str, values: Iterable) -> DataFrame:
    return df.where(F.col(col).isin(list(values)))


def drop_missing(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Drop a row when any listed column is null."""
    return df.dropna(subset=list(cols))


def filter_positive(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    cond = F.lit(True)
    for c in cols:
        cond = cond & (F.col(c) > 0)
    return df.where(cond)


def open_range(c: Column, lo: float, hi: float) -> Column:
    """lo < c < hi, bounds excluded."""
    return (c > lo) & (c < hi)


def closed_range(c: Column, lo: float, hi: float) -> Column:
    """lo <= c <= hi, bounds included."""
    return c.between(lo, hi)


def filter_open_range(df: DataFrame, col: str, lo: float, hi: float) -> DataFrame:
    return df.where(open_range(F.col(col), lo, hi))


def filter_closed_range(df: DataFrame, col: str, lo: float, hi: float) -> DataFrame:
    return df.where(closed_range(F.col(col), lo, hi))


def apply_if_present(
    df: DataFrame, col: str, step: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Run a step only when its column exists (decided while the plan is built)."""
    return df.transform(step) if col in df.columns else df


def filter_has_geometry(df: DataFrame, col: str = "geometry") -> DataFrame:
    """Keep features whose geometry JSON text is present and not JSON null; ``{}`` is kept."""
    return df.where(F.col(col).isNotNull())
