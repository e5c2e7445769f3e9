"""Locations jobs read from and write to.

Jobs read the raw tables from a folder passed as an argument and write their outputs under a
*lake root*: the session setting ``spark.logis.lake.root`` when present, otherwise a ``logis-lake``
folder inside the session's checkpoint directory (``spark.checkpoint.dir``), which on a cluster
is a shared folder every executor can reach.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

LAKE_ROOT_CONF = "spark.logis.lake.root"


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The session's checkpoint folder, or None when the session names none."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value.rstrip("/")
    value = spark.sparkContext.getCheckpointDir()
    return value.rstrip("/") if value else None


def lake_root(spark: SparkSession) -> str:
    """Root folder of the bronze, silver and gold outputs."""
    value = spark.conf.get(LAKE_ROOT_CONF, None)
    if value:
        return value.rstrip("/")
    ckpt = checkpoint_dir(spark)
    if ckpt:
        return ckpt + "/logis-lake"
    raise RuntimeError(
        f"no output folder: set {LAKE_ROOT_CONF} or spark.checkpoint.dir to a shared folder"
    )


def lake_path(spark: SparkSession, *parts: str) -> str:
    """A path below the lake root, e.g. ``lake_path(spark, "silver", "sales")``."""
    return "/".join([lake_root(spark), *parts])


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` usable: reuse the session's folder, else one in the lake."""
    ckpt = spark.sparkContext.getCheckpointDir()
    if ckpt:
        return ckpt
    folder = lake_path(spark, "_checkpoints")
    spark.sparkContext.setCheckpointDir(folder)
    return folder
