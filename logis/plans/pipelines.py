"""Running several jobs in turn and reporting each outcome; a failing job does not stop the
others."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from logis.plans.bronze import null_cells

log = logging.getLogger(__name__)


def run_landings(spark: SparkSession, source_dir: str, steps, rejected_of=None) -> DataFrame:
    """Run ``(dataset, job)`` landings; one row per dataset with rows landed, rejects and ok."""
    rejected_of = rejected_of or {}
    rows = []
    for dataset, job in steps:
        try:
            landed = job(spark, source_dir).count()
            rejected = rejected_of[dataset]() if dataset in rejected_of else 0
            rows.append((dataset, landed, rejected, True))
        except Exception as exc:  # reported in the outcome row, the next landing still runs
            log.warning("landing %s failed: %s", dataset, exc)
            rows.append((dataset, None, None, False))
    return spark.createDataFrame(rows, "dataset string, landed_rows bigint, rejected bigint, ok boolean")


def run_cleanings(spark: SparkSession, source_dir: str, steps) -> DataFrame:
    """Run ``(table, job, column_count)`` cleanings; one row per silver table with its shape.

    ``column_count`` overrides the number of output columns (a GeoJSON layer counts its
    geometry and three properties). A failing job gives null counts.
    """
    rows = []
    for table, job, columns in steps:
        try:
            out = job(spark, source_dir)
            rows.append((table, out.count(), columns if columns is not None else len(out.columns)))
        except Exception as exc:  # reported in the outcome row, the next job still runs
            log.warning("cleaning %s failed: %s", table, exc)
            rows.append((table, None, None))
    return spark.createDataFrame(rows, "silver_table string, row_count bigint, column_count int")


def run_rebuild(spark: SparkSession, steps) -> DataFrame:
    """Run every ``table -> step``; a step returns the rows it landed and the silver table it stored. One row per
    table with both counts and the null cells of the silver table; a failing step gives nulls."""
    rows = []
    for table, step in steps.items():
        try:
            landed, silver = step()
            rows.append((table, landed, *null_cells(silver).first()))
        except Exception as exc:  # reported in the outcome row, the next dataset still runs
            log.warning("rebuilding %s failed: %s", table, exc)
            rows.append((table, None, None, None))
    return spark.createDataFrame(rows, "silver_table string, landed_rows bigint, silver_rows bigint, null_cells bigint")
