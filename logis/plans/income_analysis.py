"""Analyses of income per census zone: district summaries and zone ranks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logis.operators.quantiles import grouped_median


def by_district(clean: DataFrame) -> DataFrame:
    """Zones, exact median of zone medians, mean/min/max income and poverty per district."""
    return grouped_median(
        clean, ["code_arrondissement"], "revenu_median", name="median_of_medians", count_name="zones",
        extra=[F.avg("revenu_median").alias("mean_income"), F.min("revenu_median").alias("min_income"),
               F.max("revenu_median").alias("max_income"), F.avg("taux_pauvrete").alias("mean_poverty"),
               F.count("taux_pauvrete").alias("zones_with_poverty")],
    ).select("code_arrondissement", "zones", "median_of_medians", "mean_income", "min_income",
             "max_income", "mean_poverty", "zones_with_poverty")


def zone_rank_in_district(clean: DataFrame) -> DataFrame:
    """Rank of each zone by median income within its district (ties by zone code)."""
    order = Window.partitionBy("code_arrondissement").orderBy(F.desc("revenu_median"), F.asc("code_iris"))
    whole = Window.partitionBy("code_arrondissement")
    return clean.select(
        "code_iris", "code_arrondissement", "revenu_median",
        F.row_number().over(order).cast("int").alias("rank"),
        F.count(F.lit(1)).over(whole).alias("zones_in_district"),
        F.try_divide(F.col("revenu_median"), F.max("revenu_median").over(whole)).alias("income_share_of_top"),
    )
