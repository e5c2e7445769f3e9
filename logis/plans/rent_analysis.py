"""Analyses of rent caps: zone and city summaries, latest caps, yearly changes, furnished
premium, inconsistent caps and conflicting natural keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logis.functions import strip_text, to_int, to_number_comma
from logis.schemas import RENT_RAW_COLUMNS

GROUP_KEYS = ["id_quartier", "nombre_pieces", "epoque", "type_location"]


def by_zone_summary(clean: DataFrame) -> DataFrame:
    """Rows, distinct quarters and reference-rent mean, min, max per (year, zone)."""
    return clean.groupBy("annee", "id_zone").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("id_quartier").alias("quartiers"),
        F.avg("loyer_reference_m2").alias("mean_ref"),
        F.min("loyer_reference_m2").alias("min_ref"),
        F.max("loyer_reference_m2").alias("max_ref"),
    )


def by_city_summary(raw: DataFrame, lo: float = 0.0, hi: float = 100.0) -> DataFrame:
    """Per town (trimmed, lower-cased) and year: rows, quarters and valid reference rents."""
    ref = to_number_comma("ref")
    valid = (ref > lo) & (ref < hi)
    keyed = raw.select(
        F.lower(strip_text("ville")).alias("city"),
        to_int("annee", comma=True).alias("year"),
        "id_quartier",
        F.when(valid, ref).alias("ref"),
    )
    return keyed.groupBy("city", "year").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("id_quartier").alias("quartiers"),
        F.count("ref").alias("valid_refs"),
        F.avg("ref").alias("mean_ref"),
        F.min("ref").alias("min_ref"),
        F.max("ref").alias("max_ref"),
    )


def latest_caps(clean: DataFrame) -> DataFrame:
    """Caps of the latest year per (quarter, rooms, period, furnishing); ties broken by the
    greatest reference, then maximum, then minimum cap. One partial aggregation."""
    best = F.max(F.struct("annee", "loyer_reference_m2", "loyer_max_m2", "loyer_min_m2")).alias("b")
    return clean.groupBy(*GROUP_KEYS).agg(best).select(
        *GROUP_KEYS, "b.annee", "b.loyer_reference_m2", "b.loyer_max_m2", "b.loyer_min_m2")


def year_over_year_change(clean: DataFrame) -> DataFrame:
    """Mean reference rent per group and year against the same group's previous year."""
    yearly = clean.groupBy(*GROUP_KEYS, "annee").agg(F.avg("loyer_reference_m2").alias("ref"))
    prev = yearly.select(*[F.col(k).alias("p_" + k) for k in GROUP_KEYS],
                         (F.col("annee") + 1).alias("p_annee"), F.col("ref").alias("ref_previous"))
    cond = None
    for k in GROUP_KEYS:
        c = F.col(k).eqNullSafe(F.col("p_" + k))
        cond = c if cond is None else cond & c
    joined = yearly.join(prev, cond & (F.col("annee") == F.col("p_annee")))
    return joined.select(*GROUP_KEYS, "annee", "ref_previous", "ref",
                         (F.try_divide("ref", "ref_previous") - 1).alias("change"))


def furnished_premium(clean: DataFrame, furnished: str = "meublé",
                      unfurnished: str = "non meublé") -> DataFrame:
    """Mean furnished over mean unfurnished reference rent, minus one, per year, quarter,
    rooms and period having both kinds."""
    t = F.col("type_location")
    out = clean.groupBy("annee", "id_quartier", "nombre_pieces", "epoque").agg(
        F.avg(F.when(t == furnished, F.col("loyer_reference_m2"))).alias("ref_furnished"),
        F.avg(F.when(t == unfurnished, F.col("loyer_reference_m2"))).alias("ref_unfurnished"),
    ).where(F.col("ref_furnished").isNotNull() & F.col("ref_unfurnished").isNotNull())
    return out.withColumn("premium", F.try_divide("ref_furnished", "ref_unfurnished") - 1)


def cap_consistency(raw: DataFrame) -> DataFrame:
    """Raw rows whose parsed minimum, reference and maximum caps are out of order."""
    lo, ref, hi = to_number_comma("min"), to_number_comma("ref"), to_number_comma("max")
    out = raw.select(*RENT_RAW_COLUMNS, lo.alias("lo"), ref.alias("ref_value"), hi.alias("hi"))
    ok = (F.col("lo") <= F.col("ref_value")) & (F.col("ref_value") <= F.col("hi"))
    return out.where(F.col("lo").isNotNull() & F.col("ref_value").isNotNull()
                     & F.col("hi").isNotNull() & ~ok)


NATURAL_KEY = ["annee", "id_quartier", "piece", "epoque", "meuble_txt"]


def duplicate_keys(raw: DataFrame) -> DataFrame:
    """Natural keys held by two or more raw rows, with the number of distinct rows among them."""
    per_row = raw.groupBy(*RENT_RAW_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    per_key = per_row.groupBy(*NATURAL_KEY).agg(F.sum("n").alias("rows"),
                                                F.count(F.lit(1)).alias("distinct_rows"))
    return per_key.where(F.col("rows") >= 2)
