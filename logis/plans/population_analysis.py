"""Analyses of legal population: yearly change, share of the city and department totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logis.functions import to_int, to_long
from logis.plans.population import population_by_code_year


def year_change(clean: DataFrame) -> DataFrame:
    """Population change of each district against its previous year."""
    cur = population_by_code_year(clean)
    prev = cur.select("code_arrondissement", (F.col("annee") + 1).alias("annee"),
                      F.col("population").alias("population_previous"))
    j = cur.join(prev, ["code_arrondissement", "annee"])
    return j.select(
        "code_arrondissement", "annee", "population_previous", "population",
        (F.col("population") - F.col("population_previous")).alias("change"),
        (F.try_divide(F.col("population"), F.col("population_previous")) - 1).alias("change_ratio"),
    )


def share_of_city(clean: DataFrame) -> DataFrame:
    """Each district's share of the summed district population of its year."""
    cur = population_by_code_year(clean)
    w = Window.partitionBy("annee")
    return cur.withColumn("city_population", F.sum("population").over(w).cast("bigint")).withColumn(
        "share", F.try_divide(F.col("population"), F.col("city_population")))


def by_department(raw: DataFrame, district_prefix: str = "751") -> DataFrame:
    """Communes and summed population per (department, year), without the district rows
    that the whole-city row already counts."""
    distinct = raw.distinct()
    code = F.col("com_arm_code")
    keyed = distinct.where(code.isNotNull() & ~code.startswith(district_prefix)).select(
        F.col("dep_code").alias("department"), to_int("geo_year").alias("year"),
        "com_arm_code", to_long("com_arm_pop_mun").alias("population"))
    keyed = keyed.where(F.col("population").isNotNull() & F.col("year").isNotNull())
    return keyed.groupBy("department", "year").agg(
        F.count_distinct("com_arm_code").alias("communes"),
        F.sum("population").cast("bigint").alias("population"),
    )
