"""Spreading under-partitioned inputs over the available cores."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

# Rows of a part that one task reads again and again, as model training does.
ROWS_PER_PART = 250_000


def spread(df: DataFrame) -> DataFrame:
    """Round-robin ``df`` over the session's default parallelism when its scan yields fewer
    partitions than that (a single large file or row group), so CPU-heavy steps such as
    parsing or compressing run on every core. Round-robin does not depend on any key, so no
    task gets more than its share. Inputs already split finer are returned unchanged, without
    a shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores)


def divide(df: DataFrame, rows_per_part: int | None = None) -> DataFrame:
    """Deal ``df`` out so that a part holds about ``rows_per_part`` rows, however many rows there are. The rows are
    counted first; an input that already has enough parts is returned unchanged."""
    parts = math.ceil(df.count() / (rows_per_part or ROWS_PER_PART))
    return df if df.rdd.getNumPartitions() >= parts else df.repartition(parts)
