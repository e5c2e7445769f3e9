"""Intermediate tables of the corpus operators, kept in the shared checkpoint folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from logis.config import lake_path


def stored(df: DataFrame) -> DataFrame:
    """``df`` written once to a new folder of the lake and read back.

    Later steps start from the files, so a lost executor costs the tasks it ran and no more.
    """
    path = lake_path(df.sparkSession, "llm", uuid.uuid4().hex)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
