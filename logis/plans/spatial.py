"""Spatial analyses: district of each sale point, point/district agreement, and sales near
social housing programmes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logis.functions import official_district_code, to_int
from logis.operators.geometry import with_holders
from logis.operators.joins import join_small
from logis.operators.spatial import median_within_distance


def assign_district_by_point(clean_sales: DataFrame, clean_boundaries: DataFrame) -> DataFrame:
    """Each sale line with coordinates and the code of the district polygon holding its
    point (smallest code when several do, null when none)."""
    sales = clean_sales.where(F.col("longitude").isNotNull() & F.col("latitude").isNotNull()).select(
        "id_mutation", "code_arrondissement", "longitude", "latitude")
    placed = with_holders(sales, clean_boundaries.select("pos", "code_arrondissement", "geometry"),
                          ["pos", "code_arrondissement"])
    return placed.select(*sales.columns, F.array_min("holders.code_arrondissement").alias("point_district"))


def district_point_check(assigned: DataFrame) -> DataFrame:
    """Per postal district: lines whose point lies in their own district, another, or none."""
    own = official_district_code("code_arrondissement")
    pd_ = F.col("point_district")
    return assigned.groupBy("code_arrondissement").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(pd_.isNotNull() & (pd_ == own)).alias("inside_own"),
        F.count_if(pd_.isNotNull() & ~pd_.eqNullSafe(own)).alias("inside_other"),
        F.count_if(pd_.isNull()).alias("outside_all"),
    )


def sales_near_programmes(clean_social_distinct: DataFrame, clean_sales: DataFrame,
                          radius_m: float = 300.0) -> DataFrame:
    """Per programme with a point: clean sale lines within ``radius_m`` and their exact
    median price per m2 (null when none)."""
    progs = clean_social_distinct.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    pts = clean_sales.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    return median_within_distance(progs, pts, radius_m, "id_programme", "prix_m2", name="median_prix_m2_300m",
                                  count_name="sales_lines_300m")


def legal_rent_range(clean_sales: DataFrame, clean_caps: DataFrame, quarters: DataFrame) -> DataFrame:
    """Each clean sale line with the neighbourhood that holds its point and the lowest and highest legal
    monthly rent of the home in the year of sale.

    ``quarters`` are features with ``code_quartier`` and geometry; of several that hold a point, the smallest
    code counts. Caps for four rooms serve homes of four or more.
    """
    sales = clean_sales.select("id_mutation", "annee", "nombre_pieces_principales", "surface_reelle_bati",
                               "longitude", "latitude")
    caps = clean_caps.groupBy("code_quartier", "annee", F.col("nombre_pieces").alias("rooms")).agg(
        F.min("loyer_max_m2").alias("low"), F.max("loyer_max_m2").alias("high"))
    placed = with_holders(sales, quarters.select("pos", "code_quartier", "geometry"), ["pos", "code_quartier"]).withColumn(
        "code_quartier", F.array_min("holders.code_quartier")).withColumn(
        "rooms", F.least("nombre_pieces_principales", F.when(F.col("nombre_pieces_principales").isNotNull(), 4)))
    return join_small(placed, caps, ["code_quartier", "annee", "rooms"], "left").select(
        "id_mutation", "annee", "nombre_pieces_principales", "surface_reelle_bati", "code_quartier",
        (F.col("low") * F.col("surface_reelle_bati")).alias("lowest_max_rent"),
        (F.col("high") * F.col("surface_reelle_bati")).alias("highest_max_rent"))


def programmes_by_boundary(clean_social_distinct: DataFrame, clean_boundaries: DataFrame) -> DataFrame:
    """Each programme with the district its point lies in, against the district number it states.

    Of several districts that hold a point, the smallest code counts, then the first feature. Programmes without
    a point, or outside every district, stay with a null district.
    """
    keys = ["code_arrondissement", "pos", "numero_arrondissement"]
    placed = with_holders(clean_social_distinct, clean_boundaries.select(*keys, "geometry"), keys).withColumn(
        "district", F.array_min("holders"))
    stated, found = to_int("arrondissement"), F.col("district.numero_arrondissement")
    return placed.select(
        "id_programme", "latitude", "longitude", stated.alias("stated_number"),
        F.col("district.code_arrondissement").alias("point_district"), found.alias("point_number"), (stated == found).alias("agrees"))
