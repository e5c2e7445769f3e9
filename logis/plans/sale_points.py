"""Points for home sales that lack coordinates, taken from other lines of the same parcel or street."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logis.functions import to_number_comma
from logis.operators.quantiles import grouped_median
from logis.plans.sales import clean_sales

STREET = ["code_commune", "adresse_code_voie"]


def _middle_points(lenders: DataFrame, wanted: DataFrame, keys: list[str], name: str) -> DataFrame:
    """Median longitude and latitude of the distinct points of each wanted key, as struct ``name``."""
    points = lenders.join(wanted.select(*keys).distinct(), keys, "left_semi").select(
        *keys, "id_mutation", "longitude", "latitude").distinct()
    axes = points.select(*keys, F.explode(F.create_map(F.lit("x"), F.col("longitude"), F.lit("y"), F.col("latitude"))).alias("axis", "value"))
    middle = F.col("middle")
    return grouped_median(axes, [*keys, "axis"], "value", name="middle").groupBy(*keys).agg(
        F.max(F.when(F.col("axis") == "x", middle)).alias("x"), F.max(F.when(F.col("axis") == "y", middle)).alias("y")
    ).select(*keys, F.struct("x", "y").alias(name))


def complete_points(lines: DataFrame) -> DataFrame:
    """Every clean home sale line with a point and where it comes from: own, parcel, street or null.

    Any raw line with a point lends it, whatever was sold. A repeated line lends its point once.
    """
    lenders = lines.select("id_mutation", "id_parcelle", *STREET, to_number_comma("longitude").alias("longitude"),
                           to_number_comma("latitude").alias("latitude")).dropna(subset=["longitude", "latitude"])
    homes = clean_sales(lines, carry=["id_parcelle", "adresse_code_voie"])
    own = F.col("longitude").isNotNull() & F.col("latitude").isNotNull()
    lacking = homes.where(~own)
    parcels = _middle_points(lenders, lacking, ["id_parcelle"], "parcel")
    streets = _middle_points(lenders, lacking, STREET, "street")
    source = F.when(own, "own").when(F.col("parcel").isNotNull(), "parcel").when(F.col("street").isNotNull(), "street")
    point = F.when(own, F.struct(F.col("longitude").alias("x"), F.col("latitude").alias("y"))).otherwise(F.coalesce("parcel", "street"))
    return homes.join(parcels, "id_parcelle", "left").join(streets, STREET, "left").select(
        "id_mutation", "id_parcelle", point["x"].alias("longitude"), point["y"].alias("latitude"), source.alias("point_source"))
