"""Analyses of the sales register: price statistics, volumes, per-sale summaries, repeat sales,
street rankings, rolling indices, duplicates, late-dated lines and approximate summaries.

Inputs are either the raw lines or the clean sales (``plans.sales.clean_sales``). Grouped
statistics are partial aggregations (map-side combine), so a hot district or street never
sends its raw rows to one task; exact medians use ``operators.quantiles.grouped_median``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logis.config import ensure_checkpoint_dir
from logis.functions import month_of_date, to_number_comma, year_from_file_name, year_of_date
from logis.operators.joins import join_small
from logis.operators.quantiles import grouped_median
from logis.plans.sales import HOME_TYPES, SALE_NATURE
from logis.schemas import SALES_LINE_COLUMNS, SALES_RAW_COLUMNS


def price_m2_by_district_year(clean: DataFrame) -> DataFrame:
    """Lines and exact median, mean, min and max price per m2 per (district code, year)."""
    return grouped_median(
        clean, ["code_arrondissement", "annee"], "prix_m2", name="median_prix_m2",
        count_name="lines",
        extra=[F.avg("prix_m2").alias("mean_prix_m2"), F.min("prix_m2").alias("min_prix_m2"),
               F.max("prix_m2").alias("max_prix_m2")],
    ).select("code_arrondissement", "annee", "lines", "median_prix_m2", "mean_prix_m2",
             "min_prix_m2", "max_prix_m2")


def monthly_volume(clean: DataFrame) -> DataFrame:
    """Lines, distinct sales and total value (largest price of each sale) per month of date."""
    per_sale = clean.groupBy(month_of_date("date_mutation").alias("month"), "id_mutation").agg(
        F.count(F.lit(1)).alias("lines"), F.max("valeur_fonciere").alias("value"))
    return per_sale.groupBy("month").agg(
        F.sum("lines").alias("lines"),
        F.count(F.lit(1)).alias("sales"),
        F.sum("value").alias("total_value"),
    )


def mutation_summary(lines: DataFrame, nature: str = SALE_NATURE, home_types=HOME_TYPES) -> DataFrame:
    """One row per sale: earliest date and postal code, distinct lines, home lines, price, home
    area and a per-sale price per m2. Lines repeated across files count once."""
    distinct_lines = lines.where(F.col("nature_mutation") == nature).select(*SALES_RAW_COLUMNS).distinct()
    home = F.col("type_local").isin(list(home_types))
    area = to_number_comma("surface_reelle_bati")
    out = distinct_lines.groupBy("id_mutation").agg(
        F.min("date_mutation").alias("date_mutation"),
        F.min("code_postal").alias("code_postal"),
        F.count(F.lit(1)).alias("lines"),
        F.count_if(home).alias("home_lines"),
        F.max(to_number_comma("valeur_fonciere")).alias("price"),
        F.sum(F.when(home, area)).alias("home_area"),
    )
    price_m2 = F.when((F.col("price") > 0) & (F.col("home_area") > 0),
                      F.try_divide("price", "home_area"))
    return out.withColumn("price_m2", price_m2)


def repeat_parcel_sales(kept_lines: DataFrame) -> DataFrame:
    """Consecutive sales of each land parcel with the price change between them.

    ``kept_lines`` are clean sales lines that still carry ``id_parcelle``. A sale event is one
    (parcel, sale): earliest date, largest price. Events are ordered by date text, then id.
    """
    events = kept_lines.where(F.col("id_parcelle").isNotNull()).groupBy("id_parcelle", "id_mutation").agg(
        F.min("date_mutation").alias("date"), F.max("valeur_fonciere").alias("price"))
    w = Window.partitionBy("id_parcelle").orderBy("date", "id_mutation")
    prev = events.select(
        "id_parcelle",
        F.lag("id_mutation").over(w).alias("previous_mutation"),
        F.col("id_mutation").alias("next_mutation"),
        F.lag("date").over(w).alias("previous_date"),
        F.col("date").alias("next_date"),
        F.lag("price").over(w).alias("previous_price"),
        F.col("price").alias("next_price"),
    ).where(F.col("previous_mutation").isNotNull())
    return prev.withColumn("price_change", F.try_divide("next_price", "previous_price") - 1)


def top_streets_price_m2(clean: DataFrame, min_lines: int = 5, top: int = 10) -> DataFrame:
    """Per district, the ``top`` streets by exact median price per m2 among streets with at
    least ``min_lines`` lines; ties by street name in code point order."""
    base = clean.where(F.col("code_arrondissement").isNotNull() & F.col("adresse_nom_voie").isNotNull())
    streets = grouped_median(base, ["code_arrondissement", "adresse_nom_voie"], "prix_m2",
                             name="median_prix_m2", count_name="lines")
    streets = streets.where(F.col("lines") >= min_lines)
    w = Window.partitionBy("code_arrondissement").orderBy(F.desc("median_prix_m2"), F.asc("adresse_nom_voie"))
    ranked = streets.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= top).select(
        "code_arrondissement", "rank", "adresse_nom_voie", "lines", "median_prix_m2")


def rolling_price_index(clean: DataFrame, months: int = 12) -> DataFrame:
    """Trailing ``months``-month exact median price per m2 per district, for each month with
    sales. Each line is counted in the windows ending in its month and the following
    ``months - 1`` months; only windows ending in a month with sales are kept."""
    base = clean.where(F.col("code_arrondissement").isNotNull()).select(
        "code_arrondissement", month_of_date("date_mutation").alias("month"), "prix_m2"
    ).where(F.col("month").isNotNull())
    # months are numbered, so a date that no calendar has (month 13) still has its place
    number = F.substring("month", 1, 4).cast("int") * 12 + F.substring("month", 6, 2).cast("int")
    spread = base.select(
        "code_arrondissement", F.explode(F.sequence(number, number + (months - 1))).alias("number"), "prix_m2")
    present = base.select("code_arrondissement", "month", number.alias("number")).distinct()
    med = grouped_median(spread.join(present, ["code_arrondissement", "number"]),
                         ["code_arrondissement", "month"], "prix_m2",
                         name="median_prix_m2_12m", count_name="lines_12m")
    return med.select("code_arrondissement", "month", "lines_12m", "median_prix_m2_12m")


def price_band_histogram(clean: DataFrame, width: int = 1000) -> DataFrame:
    """Lines per price-per-m2 band of ``width`` per (district code, year)."""
    band = (F.floor(F.col("prix_m2") / width) * width).cast("int")
    return clean.groupBy("code_arrondissement", "annee", band.alias("band_start")).agg(
        F.count(F.lit(1)).alias("lines"))


def rooms_mix_by_district(clean: DataFrame, home_type: str = "Appartement") -> DataFrame:
    """Share of flat lines by number of main rooms within each (district code, year)."""
    counts = clean.where(F.col("type_local") == home_type).groupBy(
        "code_arrondissement", "annee", "nombre_pieces_principales").agg(F.count(F.lit(1)).alias("lines"))
    w = Window.partitionBy("code_arrondissement", "annee")
    return counts.withColumn("share", F.col("lines") / F.sum("lines").over(w))


def district_code_crosswalk(lines: DataFrame) -> DataFrame:
    """Observed (postal code, commune code) pairs with line counts and share of the postal code."""
    pairs = lines.where(F.col("code_postal").isNotNull() & F.col("code_commune").isNotNull()).groupBy(
        "code_postal", "code_commune").agg(F.count(F.lit(1)).alias("lines"))
    w = Window.partitionBy("code_postal")
    return pairs.withColumn("share_of_postal", F.col("lines") / F.sum("lines").over(w))


def late_dated_lines(lines: DataFrame) -> DataFrame:
    """Lines whose sale date is in another year than the yearly file carrying them."""
    tagged = lines.select("source_file", "id_mutation", "date_mutation",
                          year_from_file_name("source_file").alias("file_year"),
                          year_of_date("date_mutation").alias("date_year"))
    late = tagged.where(F.col("date_year").isNotNull()
                        & ~F.col("date_year").eqNullSafe(F.col("file_year")))
    return late.groupBy("source_file", "id_mutation", "date_mutation").agg(
        F.first("file_year").alias("file_year"), F.first("date_year").alias("date_year"),
        F.count(F.lit(1)).alias("lines"))


def exact_duplicates(lines: DataFrame) -> DataFrame:
    """Groups of lines identical in every column (null equal to null) with their size.

    Lines are first counted by a short digest, so that whole lines are only gathered where their digest repeats.
    """
    lines = lines.withColumn("_digest", F.xxhash64(*SALES_LINE_COLUMNS))
    repeated = lines.groupBy("_digest").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("_digest")
    ensure_checkpoint_dir(lines.sparkSession)
    return (join_small(lines, repeated.checkpoint(), "_digest", "left_semi").groupBy(*SALES_LINE_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


@F.pandas_udf(T.StringType())
def street_key(names):
    """Street names without case, accents and extra spacing."""
    import re
    import unicodedata

    space = re.compile(r"\s+")

    def key(s):
        if s is None:
            return None
        for _ in range(2):  # a second pass keeps the key stable under re-application
            s = "".join(ch for ch in unicodedata.normalize("NFKD", s) if not unicodedata.combining(ch))
            s = s.upper()
        return space.sub(" ", s).strip()

    return names.map(key)


def street_name_keys(lines: DataFrame) -> DataFrame:
    """Every distinct raw street name with a matching key (no case, accents or extra spacing)
    and its line count. The key is computed once per distinct name, after aggregation."""
    names = lines.where(F.col("adresse_nom_voie").isNotNull()).groupBy("adresse_nom_voie").agg(
        F.count(F.lit(1)).alias("line_count"))
    return names.select("adresse_nom_voie", street_key("adresse_nom_voie").alias("street_key"), "line_count")


def distinct_mutations_approx(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact lines and HyperLogLog++ estimate of distinct sales per (postal code, file year)."""
    return lines.groupBy("code_postal", year_from_file_name("source_file").alias("year")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.approx_count_distinct("id_mutation", rsd).cast("double").alias("distinct_sales_estimate"),
    )


def price_m2_quantiles_approx(clean: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Sketch-based quartiles and 90th percentile of price per m2 per (district, year)."""
    q = F.percentile_approx("prix_m2", [0.25, 0.5, 0.75, 0.9], accuracy)
    out = clean.groupBy("code_arrondissement", "annee").agg(F.count(F.lit(1)).alias("lines"), q.alias("q"))
    return out.select("code_arrondissement", "annee", "lines",
                      *[F.col("q")[i].alias(n) for i, n in enumerate(["q25", "q50", "q75", "q90"])])


def sample_per_district(clean: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Bernoulli sample: each clean sale line is kept independently with ``fraction``.

    A hash of the seed, the line's content and its copy number decides, so the sample does not
    depend on how the input is partitioned.
    """
    content = F.xxhash64(*clean.columns)
    copy = F.row_number().over(Window.partitionBy("_content").orderBy("_content"))
    draw = F.pmod(F.xxhash64("_content", "_copy", F.lit(seed)), F.lit(1_000_000))
    return (clean.withColumn("_content", content).withColumn("_copy", copy)
            .where(draw < round(fraction * 1_000_000)).drop("_content", "_copy"))


def heavy_hitter_streets(clean: DataFrame, top: int = 100) -> DataFrame:
    """The ``top`` streets with the most clean sale lines and their line counts.

    Counts are exact partial aggregates, so they meet any approximation bound; a hot street
    is combined map-side and never sends its lines to one task.
    """
    counts = clean.where(F.col("adresse_nom_voie").isNotNull()).groupBy("adresse_nom_voie").agg(
        F.count(F.lit(1)).cast("double").alias("estimated_lines"))
    return counts.orderBy(F.desc("estimated_lines"), F.asc("adresse_nom_voie")).limit(top)
