"""A catalogue of tables: type, gaps, distinct values and range of every column."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def describe_columns(spark: SparkSession, tables: Mapping[str, DataFrame], json_columns: Collection[str] = ()) -> DataFrame:
    """One row per table and column, also for tables without rows.

    Text is compared exactly and ordered by code point; ``json_columns`` hold JSON texts, which are compared as
    values and have no range. Equal cells are counted together first, so that a column with one very common
    value needs no more memory than any other.
    """
    known, cells = [], []
    for table, rows in tables.items():
        values = []
        for position, field in enumerate(rows.schema.fields, 1):
            kind, cell = field.dataType.simpleString(), F.col(f"`{field.name}`")
            known.append((table, field.name, position, kind))
            is_text = kind == "string"
            text = F.to_json(F.parse_json(cell)) if field.name in json_columns else cell
            values.append(F.struct(F.lit(position).alias("position"), (text if is_text else F.lit(None).cast("string")).alias("text"),
                                   (F.lit(None) if is_text else cell).cast("double").alias("number")))
        cells.append(rows.select(F.lit(table).alias("silver_table"), F.inline(F.array(*values))))
    distinct = reduce(DataFrame.unionAll, cells).groupBy("silver_table", "position", "text", "number").agg(
        F.count(F.lit(1)).alias("cells"))
    missing = F.col("text").isNull() & F.col("number").isNull()
    found = distinct.groupBy("silver_table", "position").agg(
        F.sum(F.when(missing, F.col("cells"))).alias("nulls"), F.count_if(~missing).alias("distinct_values"),
        F.min("number").alias("min_number"), F.max("number").alias("max_number"),
        F.min("text").alias("min_text"), F.max("text").alias("max_text"))
    ranged = ~F.col("column_name").isin(list(json_columns))
    columns = spark.createDataFrame(known, "silver_table string, column_name string, position int, data_type string")
    return columns.join(found, ["silver_table", "position"], "left").select(
        "silver_table", "column_name", "position", "data_type",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("nulls", "distinct_values")], "min_number", "max_number",
        *[F.when(ranged, F.col(c)).alias(c) for c in ("min_text", "max_text")])
