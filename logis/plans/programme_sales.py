"""Property sales at the addresses of social housing programmes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logis.functions import official_district_code, to_number_comma
from logis.plans.sales import SALE_NATURE
from logis.plans.sales_analysis import mutation_summary, street_key

#: House number or range of numbers, then white space or commas, then the street up to a slash.
ADDRESS = r"(?U)^([0-9]+)(?:-([0-9]+))?[\s,]+([^/]*)"


def programme_sales(clean_social_distinct: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per programme and sale with a line at its address: date, price and price per dwelling.

    Streets are compared without case, accents and extra spacing, within one district. Distinct addresses are
    matched first, so a street with many sales meets each programme only once per house number.
    """
    part = lambda k: F.regexp_extract("adresse", ADDRESS, k)
    low = part(1).try_cast("double")
    programmes = clean_social_distinct.select(
        "id_programme", "annee", "nb_logements_total", official_district_code("code_arrondissement").alias("district"),
        street_key(part(3)).alias("street"), low.alias("low"), F.coalesce(part(2).try_cast("double"), low).alias("high"),
    ).where("street != '' and low is not null")
    sold = lines.where(F.col("nature_mutation") == SALE_NATURE)
    address = ["adresse_nom_voie", "adresse_numero", "code_postal"]
    places = sold.select(*address).dropna().distinct().select(
        *address, street_key("adresse_nom_voie").alias("street"), to_number_comma("adresse_numero").alias("number"),
        official_district_code("code_postal").alias("district"))
    at = programmes.join(places, ["street", "district"]).where("number between low and high").select("id_programme", *address)
    pairs = sold.select("id_mutation", *address).join(at.distinct(), address).select("id_programme", "id_mutation").distinct()
    sales = mutation_summary(lines.join(pairs.select("id_mutation").distinct(), "id_mutation", "left_semi"))
    facts = programmes.select("id_programme", "annee", "nb_logements_total").distinct()
    return pairs.join(sales, "id_mutation").join(facts, "id_programme").select(
        "id_programme", "id_mutation", "annee", "date_mutation", "price",
        F.when(F.col("nb_logements_total") > 0, F.try_divide("price", "nb_logements_total")).alias("price_per_dwelling"))
