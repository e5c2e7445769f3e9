"""Analyses joining datasets by district.

Sales and social housing carry postal-style district codes (``75001``), population and income
official codes (``75101``). Joins first map postal-style codes to official ones
(``functions.official_district_code``). The district-level sides are aggregated before any
join, so joins meet one row per district and year.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logis.functions import official_district_code
from logis.operators.quantiles import grouped_median
from logis.plans.population import population_by_code_year


def _mapped(df: DataFrame) -> DataFrame:
    return df.withColumn("code_arrondissement", official_district_code("code_arrondissement")).where(
        F.col("code_arrondissement").isNotNull())


def social_units_per_1000(clean_population: DataFrame, clean_social_distinct: DataFrame) -> DataFrame:
    """Social dwellings funded per 1000 residents, for every district and year with population."""
    pop = population_by_code_year(clean_population)
    units = _mapped(clean_social_distinct).groupBy("code_arrondissement", "annee").agg(
        F.sum("nb_logements_total").alias("units"))
    out = pop.join(units, ["code_arrondissement", "annee"], "left").withColumn(
        "units", F.coalesce("units", F.lit(0)).cast("bigint"))
    return out.select("code_arrondissement", "annee", "population", "units",
                      F.try_divide(F.col("units") * 1000.0, F.col("population")).alias("per_1000"))


def price_to_income(clean_sales: DataFrame, clean_income: DataFrame, year: int = 2021) -> DataFrame:
    """Median price per m2 of a year's sales against the median zone income, per district."""
    sales = grouped_median(_mapped(clean_sales.where(F.col("annee") == year)), ["code_arrondissement"],
                           "prix_m2", name="median_prix_m2", count_name="sales_lines")
    income = grouped_median(clean_income, ["code_arrondissement"], "revenu_median",
                            name="median_income", count_name="zones")
    j = sales.join(income, "code_arrondissement")
    return j.select("code_arrondissement", "sales_lines", "median_prix_m2", "zones", "median_income",
                    F.try_divide(F.col("median_prix_m2"), F.col("median_income")).alias("ratio"))


def district_profile(clean_sales: DataFrame, clean_population: DataFrame,
                     clean_social_distinct: DataFrame, clean_income: DataFrame) -> DataFrame:
    """One row per (official district code, sale year) with sales, population, social
    dwellings funded that year and the district's median zone income."""
    sales = grouped_median(_mapped(clean_sales), ["code_arrondissement", "annee"], "prix_m2",
                           name="median_prix_m2", count_name="sales_lines")
    pop = population_by_code_year(clean_population)
    social = _mapped(clean_social_distinct).groupBy("code_arrondissement", "annee").agg(
        F.sum("nb_logements_total").alias("social_units"))
    income = grouped_median(clean_income, ["code_arrondissement"], "revenu_median", name="median_income")
    out = (sales.join(pop, ["code_arrondissement", "annee"], "left")
           .join(social, ["code_arrondissement", "annee"], "left")
           .join(income, ["code_arrondissement"], "left"))
    return out.select("code_arrondissement", "annee", "sales_lines", "median_prix_m2", "population",
                      F.coalesce("social_units", F.lit(0)).cast("bigint").alias("social_units"),
                      "median_income")


def rent_yield(clean_rent: DataFrame, clean_sales: DataFrame) -> DataFrame:
    """Gross rental yield per official district and year: twelve months of the mean reference
    rent cap per m2 over the exact median sale price per m2.

    Rent caps reach a district through their neighbourhood code (``751dd`` followed by the
    neighbourhood number); codes of other towns are skipped.
    """
    code_text = F.col("code_quartier").cast("string")
    district = F.when(code_text.rlike(r"^751(0[1-9]|1[0-9]|20)\d{2}$"), F.substring(code_text, 1, 5))
    rent = (clean_rent.withColumn("code_arrondissement", district).where(F.col("code_arrondissement").isNotNull())
            .groupBy("code_arrondissement", "annee").agg(
                F.count(F.lit(1)).alias("rent_rows"), F.avg("loyer_reference_m2").alias("mean_ref_rent_m2")))
    sales = grouped_median(_mapped(clean_sales), ["code_arrondissement", "annee"], "prix_m2",
                           name="median_prix_m2", count_name="sales_lines")
    j = rent.join(sales, ["code_arrondissement", "annee"])
    return j.select("code_arrondissement", "annee", "rent_rows", "mean_ref_rent_m2", "sales_lines",
                    "median_prix_m2",
                    F.try_divide(F.col("mean_ref_rent_m2") * 12.0, F.col("median_prix_m2")).alias("gross_yield"))


def district_map(clean_boundaries: DataFrame, profile: DataFrame) -> DataFrame:
    """Every district feature with its newest known figures of a ``district_profile``.

    Price, population and income may stem from different years; social dwellings are summed over all years.
    Features that share a code each get its figures, and a district without figures keeps nulls.
    """
    newest = lambda value, figure: F.max_by(value, F.when(F.col(figure).isNotNull(), F.col("annee")))
    figures = profile.groupBy("code_arrondissement").agg(
        *[newest(c, c).alias(c) for c in ("median_prix_m2", "population", "median_income")],
        newest("annee", "population").alias("population_year"), F.sum("social_units").alias("social_units"))
    return clean_boundaries.join(figures, "code_arrondissement", "left").select(
        "pos", "geometry", "code_arrondissement", "nom_arrondissement", "median_prix_m2", "population", "population_year",
        "social_units", "median_income")
