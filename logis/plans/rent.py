"""Rent caps: cleaning and the rejected rows of the cleaning."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logis.functions import split_lat_lon, to_int, to_long, to_number_comma
from logis.operators.ordering import sort_rows
from logis.schemas import RENT_RAW_COLUMNS

CITY = "paris"
REF_MIN, REF_MAX = 0.0, 100.0

SILVER_RENT_COLUMNS = [
    "annee", "id_zone", "id_quartier", "nom_quartier", "nombre_pieces", "epoque",
    "type_location", "loyer_reference_m2", "loyer_max_m2", "loyer_min_m2", "ville",
    "code_quartier", "latitude", "longitude",
]


def typed_rent(raw: DataFrame) -> DataFrame:
    """Raw rent rows with the numbers and the point parsed (all rows, any city)."""
    lat, lon = split_lat_lon("geo_point_2d")
    return raw.select(
        to_int("annee", comma=True).alias("annee"),
        to_int("id_zone", comma=True).alias("id_zone"),
        to_int("id_quartier", comma=True).alias("id_quartier"),
        "nom_quartier",
        to_int("piece", comma=True).alias("nombre_pieces"),
        "epoque",
        F.col("meuble_txt").alias("type_location"),
        to_number_comma("ref").alias("loyer_reference_m2"),
        to_number_comma("max").alias("loyer_max_m2"),
        to_number_comma("min").alias("loyer_min_m2"),
        "ville",
        to_long("code_grand_quartier", comma=True).alias("code_quartier"),
        lat.alias("latitude"),
        lon.alias("longitude"),
    )


def clean_rent(raw: DataFrame, city: str = CITY, sort: bool = True) -> DataFrame:
    """Rent caps of one city with parsed numbers and point, sorted by year, zone, quarter."""
    kept = raw.where(F.lower(F.col("ville")) == city.lower())
    out = typed_rent(kept).where(
        F.col("annee").isNotNull()
        & F.col("loyer_reference_m2").isNotNull()
        & F.col("loyer_max_m2").isNotNull()
        & F.col("loyer_min_m2").isNotNull()
        & (F.col("loyer_reference_m2") > REF_MIN)
        & (F.col("loyer_reference_m2") < REF_MAX)
    ).select(*SILVER_RENT_COLUMNS)
    return sort_rows(out, ["annee", "id_zone", "id_quartier"]) if sort else out


def rent_rejection_reason(city: str = CITY) -> Column:
    ref = to_number_comma("ref")
    return (
        F.when(~F.coalesce(F.lower(F.col("ville")) == city.lower(), F.lit(False)), "not_city")
        .when(to_int("annee", comma=True).isNull() | ref.isNull()
              | to_number_comma("max").isNull() | to_number_comma("min").isNull(),
              "missing_value")
        .when((ref <= REF_MIN) | (ref >= REF_MAX), "ref_out_of_range")
    )


def rejected_rent(raw: DataFrame, city: str = CITY) -> DataFrame:
    """Every raw rent row the cleaning drops, unchanged, with the first rule it failed."""
    return (raw.select(*RENT_RAW_COLUMNS, rent_rejection_reason(city).alias("reason"))
            .where(F.col("reason").isNotNull()))
