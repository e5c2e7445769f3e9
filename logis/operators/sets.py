"""Set operations."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame | None:
    """Append frames by column name, filling absent columns with nulls and keeping duplicates.

    Returns None for an empty input, so that callers can write nothing.
    """
    dfs = list(dfs)
    if not dfs:
        return None
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)
