"""Legal population: cleaning of district rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logis.functions import to_int, to_long
from logis.operators.ordering import sort_rows

DISTRICT_PREFIX = "751"


def clean_population(raw: DataFrame, prefix: str = DISTRICT_PREFIX, sort: bool = True) -> DataFrame:
    """District population per year; numbers must be integral and have no decimal comma."""
    out = raw.where(F.col("com_arm_code").startswith(prefix)).select(
        F.col("com_arm_code").alias("code_arrondissement"),
        F.col("com_arm_name").alias("nom_arrondissement"),
        to_long("com_arm_pop_mun").alias("population"),
        to_int("geo_year").alias("annee"),
    ).where(F.col("population").isNotNull() & F.col("annee").isNotNull())
    return sort_rows(out, ["annee", "code_arrondissement"]) if sort else out


def population_by_code_year(clean: DataFrame) -> DataFrame:
    """One population per (code_arrondissement, annee): the greatest of its rows."""
    return clean.groupBy("code_arrondissement", "annee").agg(F.max("population").alias("population"))
