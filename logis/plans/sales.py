"""Sales register: cleaning, rejected lines and the analyses built on clean sales.

A raw line is one row of a yearly sales file. The cleaning keeps sales (``nature_mutation`` is
exactly ``Vente``) of flats and houses with a positive price and built area, computes the price
per square metre of each line and keeps 1000 <= price/m2 <= 50000. Repeated lines stay repeated
and each line's price is divided by its own area, even when a sale spans several lines.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logis.functions import (
    to_int,
    to_number_comma,
    year_from_file_name,
)
from logis.operators.projections import ensure_columns
from logis.schemas import SALES_KEPT_COLUMNS, SALES_LINE_COLUMNS
from logis.sources.csv import file_header, list_files, null_tokens, scan_files_by_header

HOME_TYPES = ("Appartement", "Maison")
SALE_NATURE = "Vente"
PRICE_M2_MIN = 1000.0
PRICE_M2_MAX = 50000.0

SILVER_SALES_COLUMNS = [
    "id_mutation", "date_mutation", "nature_mutation", "valeur_fonciere", "adresse_numero",
    "adresse_nom_voie", "code_postal", "code_commune", "nom_commune", "type_local",
    "surface_reelle_bati", "nombre_pieces_principales", "surface_terrain", "longitude",
    "latitude", "annee", "prix_m2", "code_arrondissement",
]


def _price() -> Column:
    return to_number_comma("valeur_fonciere")


def _area() -> Column:
    return to_number_comma("surface_reelle_bati")


def rejection_reason(nature: str = SALE_NATURE, home_types=HOME_TYPES,
                     lo: float = PRICE_M2_MIN, hi: float = PRICE_M2_MAX) -> Column:
    """The first cleaning rule a raw line fails, or null when the line is kept."""
    v, a = _price(), _area()
    return (
        F.when(~F.coalesce(F.col("nature_mutation") == nature, F.lit(False)), "not_sale")
        .when(~F.coalesce(F.col("type_local").isin(list(home_types)), F.lit(False)), "not_home")
        .when(v.isNull() | a.isNull(), "missing_value")
        .when((v <= 0) | (a <= 0), "not_positive")
        .when(~F.try_divide(v, a).between(lo, hi), "price_m2_out_of_range")
    )


def clean_sales(lines: DataFrame, nature: str | None = SALE_NATURE, home_types: Sequence[str] | None = HOME_TYPES,
                lo: float = PRICE_M2_MIN, hi: float = PRICE_M2_MAX,
                carry: Sequence[str] = ()) -> DataFrame:
    """Typed home sales with ``prix_m2``, one row per kept raw line.

    Columns absent from the input (a yearly file without them) are treated as null.
    The sale-kind and home-type tests reach the scan as pushed filters; None leaves one out. ``carry`` names raw
    columns to keep, as text, after the silver columns.
    """
    carry = list(carry)
    lines = ensure_columns(lines, ["source_file", *SALES_KEPT_COLUMNS, *carry])
    kept = lines if nature is None else lines.where(F.col("nature_mutation") == nature)
    kept = kept if home_types is None else kept.where(F.col("type_local").isin(list(home_types)))
    v, a = _price(), _area()
    typed = kept.select(
        "id_mutation", "date_mutation", "nature_mutation",
        v.alias("valeur_fonciere"),
        "adresse_numero", "adresse_nom_voie", "code_postal", "code_commune", "nom_commune",
        "type_local",
        a.alias("surface_reelle_bati"),
        to_int("nombre_pieces_principales", comma=True).alias("nombre_pieces_principales"),
        to_number_comma("surface_terrain").alias("surface_terrain"),
        to_number_comma("longitude").alias("longitude"),
        to_number_comma("latitude").alias("latitude"),
        year_from_file_name("source_file").alias("annee"),
        *carry,
    )
    priced = typed.where((F.col("valeur_fonciere") > 0) & (F.col("surface_reelle_bati") > 0)) \
        .withColumn("prix_m2", F.try_divide("valeur_fonciere", "surface_reelle_bati"))
    return (priced.where(F.col("prix_m2").between(lo, hi))
            .withColumn("code_arrondissement", F.col("code_postal"))
            .select(*SILVER_SALES_COLUMNS, *carry))


def rejected_sales(lines: DataFrame) -> DataFrame:
    """Every raw line the cleaning drops, unchanged, with the first rule that rejected it."""
    lines = ensure_columns(lines, SALES_LINE_COLUMNS)
    return (lines.select(*SALES_LINE_COLUMNS, rejection_reason().alias("reason"))
            .where(F.col("reason").isNotNull()))


def clean_landed_sales(lines: DataFrame) -> DataFrame:
    """Clean lines read back from landed files, whose columns are those that at least one file has.

    Missing-value tokens become null. A filter on the kind of sale or of home applies only if some file
    has the column (lines of the other files are then dropped); price, area and postal code must exist.
    """
    absent = [c for c in ("valeur_fonciere", "surface_reelle_bati", "code_postal") if c not in lines.columns]
    if absent:
        raise ValueError("no sales file has the column " + ", ".join(absent))
    cells = null_tokens(lines, keep=["source_file"])
    return clean_sales(cells, SALE_NATURE if "nature_mutation" in lines.columns else None,
                       HOME_TYPES if "type_local" in lines.columns else None)


def clean_sales_files(spark, folder: str, pattern: str = "dvf_paris_*.csv.gz") -> DataFrame | None:
    """Clean the yearly sales files of ``folder`` (gzip CSV, headers that may differ per file).

    Files are listed by ``pattern``; each file's header is read from its first line, files are
    read per header and unioned by name, and the year comes from each file name. Returns None
    (nothing to write) when no file matches or the folder is missing.
    """
    files = list_files(spark, folder, pattern)
    lines = scan_files_by_header(spark, [(p, file_header(spark, p)) for p in files])
    if lines is None:
        return None
    bad = lines.where(F.col("annee").isNull()).select("source_file").distinct().limit(10).collect()
    if bad:
        raise ValueError("sales file names without a year: " + ", ".join(r[0] for r in bad))
    return clean_landed_sales(lines)
