"""Analyses of social housing programmes: units per district and year, running totals and
department totals over the whole export."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logis.functions import to_int


def _sum0(c: str, name: str):
    return F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(name)


def units_by_district_year(clean_distinct: DataFrame) -> DataFrame:
    """Programmes and dwellings by funding kind per (district code, year)."""
    return clean_distinct.groupBy("code_arrondissement", "annee").agg(
        F.count(F.lit(1)).alias("programmes"),
        _sum0("nb_logements_total", "total"),
        _sum0("nb_logements_plai", "plai"),
        _sum0("nb_logements_plus", "plus"),
        _sum0("nb_logements_pluscd", "pluscd"),
        _sum0("nb_logements_pls", "pls"),
    )


def units_cumulative(clean_distinct: DataFrame) -> DataFrame:
    """Dwellings per (district code, year) and their running total over the years."""
    yearly = clean_distinct.groupBy("code_arrondissement", "annee").agg(_sum0("nb_logements_total", "units"))
    w = (Window.partitionBy("code_arrondissement").orderBy("annee")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return yearly.withColumn("cumulative_units", F.sum("units").over(w).cast("bigint"))


def units_by_department(raw: DataFrame) -> DataFrame:
    """Programmes, dwellings and missing totals per (department, funding year), all rows of
    the export with exact repeats counted once."""
    distinct = raw.distinct()
    dep = F.when(F.col("code_postal").rlike(r"^\d{2}"), F.substring("code_postal", 1, 2))
    keyed = distinct.select(dep.alias("department"), to_int("annee").alias("year"),
                            to_int("nb_logmt_total").alias("total"))
    return keyed.groupBy("department", "year").agg(
        F.count(F.lit(1)).alias("programmes"),
        _sum0("total", "units"),
        F.count_if(F.col("total").isNull()).alias("missing_totals"),
    )
