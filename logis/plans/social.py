"""Social housing programmes: cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logis.functions import code_prefix, split_lat_lon, to_int
from logis.operators.ordering import sort_rows

POSTAL_PREFIX = "75"

SILVER_SOCIAL_COLUMNS = [
    "id_programme", "adresse", "code_postal", "ville", "annee", "nb_logements_total",
    "nb_logements_plai", "nb_logements_plus", "nb_logements_pluscd", "nb_logements_pls",
    "mode_realisation", "arrondissement", "nature_programme", "code_arrondissement",
    "latitude", "longitude",
]


def clean_social(raw: DataFrame, postal_prefix: str = POSTAL_PREFIX, sort: bool = True) -> DataFrame:
    """Programmes of the city with district code, integral counts (no comma repair) and point."""
    lat, lon = split_lat_lon("geo_point_2d")
    out = raw.where(F.col("code_postal").startswith(postal_prefix)).select(
        F.col("id_livraison").alias("id_programme"),
        F.col("adresse_programme").alias("adresse"),
        "code_postal",
        "ville",
        to_int("annee").alias("annee"),
        to_int("nb_logmt_total").alias("nb_logements_total"),
        to_int("nb_plai").alias("nb_logements_plai"),
        to_int("nb_plus").alias("nb_logements_plus"),
        to_int("nb_pluscd").alias("nb_logements_pluscd"),
        to_int("nb_pls").alias("nb_logements_pls"),
        F.col("mode_real").alias("mode_realisation"),
        F.col("arrdt").alias("arrondissement"),
        "nature_programme",
        code_prefix("code_postal", 5).alias("code_arrondissement"),
        lat.alias("latitude"),
        lon.alias("longitude"),
    ).where(F.col("annee").isNotNull() & F.col("nb_logements_total").isNotNull())
    return sort_rows(out, ["annee", "code_arrondissement"]) if sort else out
