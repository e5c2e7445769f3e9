"""Sorting and previews."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sort_rows(df: DataFrame, keys: Iterable[str]) -> DataFrame:
    """Ascending multi-key sort with missing values last (a range-partitioned global sort)."""
    return df.orderBy(*[F.asc_nulls_last(k) for k in keys])


def preview(df: DataFrame, n: int = 5, order: Iterable[str] | None = None) -> DataFrame:
    """First ``n`` rows, after a total order when one is given."""
    return (sort_rows(df, order) if order else df).limit(n)
