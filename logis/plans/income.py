"""Income per census zone (IRIS): cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logis.functions import code_prefix, to_number_comma

ZONE_PREFIX = "751"
INCOME_YEAR = 2021


def clean_income(raw: DataFrame, prefix: str = ZONE_PREFIX, year: int = INCOME_YEAR) -> DataFrame:
    """Median income and poverty rate of the city's zones, with district code and year."""
    return raw.where(F.col("IRIS").startswith(prefix)).select(
        F.col("IRIS").alias("code_iris"),
        to_number_comma("DEC_MED21").alias("revenu_median"),
        to_number_comma("DEC_TP6021").alias("taux_pauvrete"),
        code_prefix("IRIS", 5).alias("code_arrondissement"),
        F.lit(year).cast("int").alias("annee"),
    ).where(F.col("revenu_median").isNotNull())
