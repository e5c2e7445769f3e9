"""Entry points: one function per job, each taking a Spark session and the folder of raw tables.

Every job reads the raw tables it needs from ``source_dir`` (one parquet table per dataset),
runs on Spark, writes its outputs below the lake root (see ``logis.config``) when it has any,
and returns its result as a DataFrame.
"""

from __future__ import annotations

import uuid
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logis.config import ensure_checkpoint_dir, lake_path
from logis.operators.graph import bipartite_components
from logis.operators.ordering import preview
from logis.operators.partitioning import spread
from logis.plans import audits as aud
from logis.plans import boundaries as bnd
from logis.plans import bronze
from logis.plans import catalogue
from logis.plans import comparables
from logis.plans import districts as dst
from logis.plans import income as inc
from logis.plans import income_analysis as inca
from logis.plans import landing as lnd
from logis.plans import landing_incremental as lnd_inc
from logis.plans import model as mdl
from logis.plans import pipelines
from logis.plans import population as pop
from logis.plans import population_analysis as popa
from logis.plans import price_grid
from logis.plans import price_index
from logis.plans import programme_sales
from logis.plans import rent as rnt
from logis.plans import rent_analysis as ra
from logis.plans import republication
from logis.plans import restart
from logis.plans import sale_points
from logis.plans import sales as sls
from logis.plans import sales_analysis as sa
from logis.plans import social as soc
from logis.plans import social_analysis as soa
from logis.plans import spatial as spa
from logis.plans import upsert
from logis.plans import versions
from logis.plans.audits import profile_sales_files as profile_sales_files_plan
from logis.schemas import SALES_LINE_COLUMNS, SILVER_SALES_SCHEMA
from logis.sources.files import current_pointer, fingerprint, publish_pointer
from logis.sources.geojson import collect_feature_collection, feature_json, sink_text
from logis.sources.lake import store_table, write_counted, write_parquet, write_report
from logis.sources.tables import read_table, read_text_table, table_path
from logis.streaming import sales_stream as stream


def _raw_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """The raw sales lines; a source without sales has none."""
    return read_text_table(spark, source_dir, "mutation_lines", SALES_LINE_COLUMNS)


def _lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """The sales lines, spread over every core when the table has fewer splits than cores."""
    return spread(_raw_lines(spark, source_dir))


# ---------------------------------------------------------------------------------------------
# Cleaning (raw -> silver)
# ---------------------------------------------------------------------------------------------

def clean_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean the sales register into ``silver/sales`` and report file profiles and shape.

    No raw line means nothing is written and an empty result.
    """
    raw = _raw_lines(spark, source_dir)
    if raw.isEmpty():
        return spark.createDataFrame([], SILVER_SALES_SCHEMA)
    path = lake_path(spark, "silver", "sales")
    rows = write_counted(sls.clean_sales(spread(raw)), path)
    profile = profile_sales_files_plan(read_table(spark, source_dir, "landing_files"), raw)
    write_parquet(profile, lake_path(spark, "reports", "clean_sales", "files"))
    write_report(spark, [{"table": "sales", "rows": rows, "columns": len(sls.SILVER_SALES_COLUMNS)}],
                 "table string, rows long, columns int", "reports", "clean_sales", "shape")
    return spark.read.parquet(path)


def clean_rent(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean rent caps of the city into ``silver/rent``, sorted by year, zone and quarter."""
    out = store_table(spark, _clean_rent(spark, source_dir), "silver", "rent")
    return out.orderBy(*[F.asc_nulls_last(k) for k in ("annee", "id_zone", "id_quartier")])


def clean_social(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean social housing programmes of the city into ``silver/social``."""
    out = store_table(spark, soc.clean_social(read_table(spark, source_dir, "social_programmes"), sort=False),
                      "silver", "social")
    return out.orderBy(*[F.asc_nulls_last(k) for k in ("annee", "code_arrondissement")])


def clean_population(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean district population per year into ``silver/population``."""
    out = store_table(spark, _clean_population(spark, source_dir), "silver", "population")
    return out.orderBy(*[F.asc_nulls_last(k) for k in ("annee", "code_arrondissement")])


def clean_income(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean 2021 income per census zone of the city into ``silver/income``."""
    return store_table(spark, inc.clean_income(read_table(spark, source_dir, "iris_income")),
                       "silver", "income")


def clean_boundaries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean the latest district layer: ``silver/boundaries`` (features) and a GeoJSON file."""
    clean = bnd.clean_boundaries(read_table(spark, source_dir, "boundary_docs"))
    stored = store_table(spark, clean, "silver", "boundaries")
    sink_text(bnd.feature_collection(stored), lake_path(spark, "silver", "boundaries_geojson"))
    n = stored.count()
    write_report(spark, [{"table": "boundaries", "rows": n, "columns": 4}],
                 "table string, rows long, columns int", "reports", "clean_boundaries", "shape")
    return stored


# ---------------------------------------------------------------------------------------------
# Clean inputs shared by the analyses (computed from the raw tables, not read from silver, so
# every analysis stands on its own)
# ---------------------------------------------------------------------------------------------

def _clean_sales(spark, source_dir, **kw) -> DataFrame:
    return sls.clean_sales(_lines(spark, source_dir), **kw)


def _clean_rent(spark, source_dir) -> DataFrame:
    return rnt.clean_rent(read_table(spark, source_dir, "rent_caps"), sort=False)


def _clean_social_distinct(spark, source_dir) -> DataFrame:
    return soc.clean_social(read_table(spark, source_dir, "social_programmes"), sort=False).distinct()


def _clean_population(spark, source_dir) -> DataFrame:
    return pop.clean_population(read_table(spark, source_dir, "commune_population"), sort=False)


def _clean_income(spark, source_dir) -> DataFrame:
    return inc.clean_income(read_table(spark, source_dir, "iris_income"))


def _clean_boundaries(spark, source_dir) -> DataFrame:
    return bnd.clean_boundaries(read_table(spark, source_dir, "boundary_docs"))


# ---------------------------------------------------------------------------------------------
# Sales analyses
# ---------------------------------------------------------------------------------------------

def sales_price_m2_by_district_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact median, mean, min and max price per m2 of clean sales per district and year."""
    return sa.price_m2_by_district_year(_clean_sales(spark, source_dir))


def sales_monthly_volume(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean sale lines, distinct sales and total sale value per month of the sale date."""
    return sa.monthly_volume(_clean_sales(spark, source_dir))


def sales_mutation_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per sale with its home area and a per-sale price per m2."""
    return sa.mutation_summary(_lines(spark, source_dir))


def sales_repeat_parcel_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Consecutive clean sales of the same land parcel and their price change."""
    return sa.repeat_parcel_sales(_clean_sales(spark, source_dir, carry=["id_parcelle"]))


def sales_top_streets_price_m2(spark: SparkSession, source_dir: str) -> DataFrame:
    """Top ten streets per district by exact median price per m2 (streets with >= 5 lines)."""
    return sa.top_streets_price_m2(_clean_sales(spark, source_dir))


def sales_rolling_price_index(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trailing twelve-month exact median price per m2 per district and month."""
    return sa.rolling_price_index(_clean_sales(spark, source_dir))


def sales_price_band_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean sale lines per 1000-wide price-per-m2 band, district and year."""
    return sa.price_band_histogram(_clean_sales(spark, source_dir))


def sales_rooms_mix_by_district(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of flat sale lines by number of main rooms per district and year."""
    return sa.rooms_mix_by_district(_clean_sales(spark, source_dir))


def district_code_crosswalk(spark: SparkSession, source_dir: str) -> DataFrame:
    """Postal code to official commune code pairs observed in the sales register."""
    return sa.district_code_crosswalk(_raw_lines(spark, source_dir))


def sales_late_dated_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw sale lines dated in another year than their yearly file."""
    return sa.late_dated_lines(_raw_lines(spark, source_dir))


def sales_exact_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw sale lines repeated verbatim, with the number of copies."""
    return sa.exact_duplicates(_raw_lines(spark, source_dir))


def street_name_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct raw street names with a case-, accent- and spacing-blind matching key."""
    return sa.street_name_keys(_lines(spark, source_dir))


def sales_distinct_mutations_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines and estimated distinct sales per postal code and file year."""
    return sa.distinct_mutations_approx(_raw_lines(spark, source_dir))


def sales_price_m2_quantiles_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sketch quartiles and 90th percentile of price per m2 per district and year."""
    return sa.price_m2_quantiles_approx(_clean_sales(spark, source_dir))


def sales_sample_per_district(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reproducible one-percent Bernoulli sample of clean sale lines."""
    return sa.sample_per_district(_clean_sales(spark, source_dir))


def sales_heavy_hitter_streets_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """The hundred streets with the most clean sale lines."""
    return sa.heavy_hitter_streets(_clean_sales(spark, source_dir))


def sale_comparables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each sold home valued from the five nearest similar homes sold in the year before it."""
    return comparables.sale_comparables(_clean_sales(spark, source_dir))


def hedonic_price_index(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quarterly price index corrected for the mix of districts, types and sizes sold."""
    return price_index.hedonic_index(_clean_sales(spark, source_dir))


def sales_republication_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """What each republished sales file changed in the sales that an earlier file already held."""
    return republication.republication_changes(_lines(spark, source_dir), read_table(spark, source_dir, "landing_files"))


def quarantine_rejected_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw sale lines the cleaning drops, with the rule that dropped them, in ``silver/sales_rejected``."""
    return store_table(spark, sls.rejected_sales(_lines(spark, source_dir)), "silver", "sales_rejected")


# ---------------------------------------------------------------------------------------------
# Rent, social housing, population and income analyses
# ---------------------------------------------------------------------------------------------

def quarantine_rejected_rent(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw rent rows the cleaning drops, with the rule that dropped them, in ``silver/rent_rejected``."""
    return store_table(spark, rnt.rejected_rent(read_table(spark, source_dir, "rent_caps")),
                       "silver", "rent_rejected")


def rent_by_zone_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reference rent statistics per rent zone and year."""
    return ra.by_zone_summary(_clean_rent(spark, source_dir))


def rent_caps_by_city_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rent cap statistics for every town of the export, per year."""
    return ra.by_city_summary(read_table(spark, source_dir, "rent_caps"))


def rent_latest_caps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Caps of the latest year per quarter, room count, build period and furnishing."""
    return ra.latest_caps(_clean_rent(spark, source_dir))


def rent_year_over_year_change(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly change of the mean reference rent per quarter, rooms, period and furnishing."""
    return ra.year_over_year_change(_clean_rent(spark, source_dir))


def rent_furnished_premium(spark: SparkSession, source_dir: str) -> DataFrame:
    """Premium of furnished over unfurnished reference rents."""
    return ra.furnished_premium(_clean_rent(spark, source_dir))


def rent_cap_consistency_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw rent rows whose minimum, reference and maximum caps are out of order."""
    return ra.cap_consistency(read_table(spark, source_dir, "rent_caps"))


def rent_duplicate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rent natural keys found on several raw rows, and whether those rows disagree."""
    return ra.duplicate_keys(read_table(spark, source_dir, "rent_caps"))


def social_units_by_district_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Programmes and dwellings by funding kind per district and year."""
    return soa.units_by_district_year(_clean_social_distinct(spark, source_dir))


def social_units_cumulative(spark: SparkSession, source_dir: str) -> DataFrame:
    """Running total of funded social dwellings per district over the years."""
    return soa.units_cumulative(_clean_social_distinct(spark, source_dir))


def social_units_by_department(spark: SparkSession, source_dir: str) -> DataFrame:
    """Funded social dwellings per department and year across the whole export."""
    return soa.units_by_department(read_table(spark, source_dir, "social_programmes"))


def population_year_change(spark: SparkSession, source_dir: str) -> DataFrame:
    """Population change per district from one year to the next."""
    return popa.year_change(_clean_population(spark, source_dir))


def population_share_of_city(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each district's share of the summed district population per year."""
    return popa.share_of_city(_clean_population(spark, source_dir))


def population_by_department(spark: SparkSession, source_dir: str) -> DataFrame:
    """Communes and legal population per department and year."""
    return popa.by_department(read_table(spark, source_dir, "commune_population"))


def income_by_district(spark: SparkSession, source_dir: str) -> DataFrame:
    """Zone income and poverty summaries per district."""
    return inca.by_district(_clean_income(spark, source_dir))


def income_zone_rank_in_district(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank of each census zone by median income within its district."""
    return inca.zone_rank_in_district(_clean_income(spark, source_dir))


# ---------------------------------------------------------------------------------------------
# Analyses across datasets
# ---------------------------------------------------------------------------------------------

def social_units_per_1000_residents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Funded social dwellings per 1000 residents by district and year."""
    return dst.social_units_per_1000(_clean_population(spark, source_dir),
                                     _clean_social_distinct(spark, source_dir))


def price_to_income_ratio(spark: SparkSession, source_dir: str) -> DataFrame:
    """2021 median price per m2 against median zone income per district."""
    return dst.price_to_income(_clean_sales(spark, source_dir), _clean_income(spark, source_dir))


def district_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales, population, social housing and income per district and sale year."""
    return dst.district_profile(_clean_sales(spark, source_dir), _clean_population(spark, source_dir),
                                _clean_social_distinct(spark, source_dir), _clean_income(spark, source_dir))


def rent_yield_by_district(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gross rental yield (a year of reference rent over the median sale price) per district and year."""
    return dst.rent_yield(_clean_rent(spark, source_dir), _clean_sales(spark, source_dir))


def sales_assign_district_by_point(spark: SparkSession, source_dir: str) -> DataFrame:
    """District polygon holding each clean sale point."""
    return spa.assign_district_by_point(_clean_sales(spark, source_dir), _clean_boundaries(spark, source_dir))


def sales_district_point_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per postal district: sale points inside their own district, another one, or none."""
    return spa.district_point_check(sales_assign_district_by_point(spark, source_dir))


def sales_near_social_programmes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean sale lines within 300 m of each social housing programme and their median price."""
    return spa.sales_near_programmes(_clean_social_distinct(spark, source_dir), _clean_sales(spark, source_dir))


def complete_sale_points(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean home sales with their point, or one taken from other lines of the same parcel or street."""
    return sale_points.complete_points(_lines(spark, source_dir))


def social_programmes_by_boundary(spark: SparkSession, source_dir: str) -> DataFrame:
    """District polygon holding each social housing programme, against the district number it states."""
    return spa.programmes_by_boundary(_clean_social_distinct(spark, source_dir), _clean_boundaries(spark, source_dir))


def social_programme_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Property sales at the address of each social housing programme, with the price per dwelling."""
    return programme_sales.programme_sales(_clean_social_distinct(spark, source_dir), _lines(spark, source_dir))


def export_price_grid(spark: SparkSession, source_dir: str) -> DataFrame:
    """Price map of cells that get smaller where more homes are sold; one GeoJSON feature per line in ``gold/price_grid``."""
    grid = store_table(spark, price_grid.price_grid(_clean_sales(spark, source_dir)), "gold", "price_grid_table")
    sink_text(price_grid.grid_features(grid), lake_path(spark, "gold", "price_grid"), single_file=False)
    return grid


def export_district_map(spark: SparkSession, source_dir: str) -> DataFrame:
    """District shapes with their newest price, population, social housing and income figures, also as one GeoJSON
    collection in ``gold/district_map``."""
    shapes = dst.district_map(_clean_boundaries(spark, source_dir), district_profile(spark, source_dir))
    stored = store_table(spark, shapes, "gold", "district_map_table")
    figures = F.struct(*[c for c in stored.columns if c not in ("pos", "geometry")])
    features = stored.select("pos", feature_json(F.col("geometry"), figures).alias("feature"))
    sink_text(collect_feature_collection(features), lake_path(spark, "gold", "district_map"))
    return stored


def sales_legal_rent_range(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each sold home with its neighbourhood and the range of legal maximum monthly rents in the year of sale."""
    caps = rnt.clean_rent(read_table(spark, source_dir, "city_rent_caps"), sort=False)
    quarters = bnd.quarter_features(read_table(spark, source_dir, "boundary_docs"))
    return spa.legal_rent_range(_clean_sales(spark, source_dir), caps, quarters)


def rent_caps_by_boundary(spark: SparkSession, source_dir: str) -> DataFrame:
    """The district that each rent-cap neighbourhood lies in, against the one its code states; shapes that cannot
    be read are listed in ``reports/rent_caps_by_boundary``."""
    rows = [read_table(spark, source_dir, t).select("code_grand_quartier", "geo_shape") for t in ("rent_caps", "city_rent_caps")]
    found, unreadable = bnd.shapes_by_district(rows[0].union(rows[1]), _clean_boundaries(spark, source_dir))
    write_parquet(unreadable, lake_path(spark, "reports", "rent_caps_by_boundary"))
    return found


def boundary_geometry_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parts, rings, vertices, bounding box and planar area of each district feature."""
    return bnd.geometry_statistics(_clean_boundaries(spark, source_dir))


def boundary_adjacency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs of district features sharing a stretch of border."""
    return bnd.adjacency(_clean_boundaries(spark, source_dir))


def boundary_fetch_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Districts added, removed or changed between consecutive valid boundary fetches."""
    return bnd.fetch_changes(read_table(spark, source_dir, "boundary_docs"))


def export_boundary_feature_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned district features as one GeoJSON feature per line, in ``gold/boundary_features``."""
    lines = bnd.feature_lines(_clean_boundaries(spark, source_dir))
    stored = store_table(spark, lines, "gold", "boundary_features_table")
    sink_text(stored.orderBy("pos").select("feature"), lake_path(spark, "gold", "boundary_features"),
              single_file=False)
    return stored


def parcel_resale_chains(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales grouped into chains linked through shared land parcels."""
    lines = _lines(spark, source_dir)
    nodes = lines.select("id_mutation")
    links = lines.select("id_mutation", "id_parcelle")
    labels = bipartite_components(links, nodes, node="id_mutation", key="id_parcelle", label="chain_id")
    sizes = labels.groupBy("chain_id").agg(F.count(F.lit(1)).alias("chain_sales"))
    parcels = (links.where(F.col("id_parcelle").isNotNull()).join(labels, "id_mutation")
               .select("chain_id", "id_parcelle").distinct()
               .groupBy("chain_id").agg(F.count(F.lit(1)).alias("chain_parcels")))
    return (labels.join(sizes, "chain_id").join(parcels, "chain_id", "left")
            .select("id_mutation", "chain_id", "chain_sales",
                    F.coalesce("chain_parcels", F.lit(0)).cast("bigint").alias("chain_parcels")))


# ---------------------------------------------------------------------------------------------
# Audits of the raw tables
# ---------------------------------------------------------------------------------------------

def _raw_tables(spark, source_dir, names):
    return {n: read_table(spark, source_dir, n) for n in names}


def profile_sales_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each landed sales file's header and number of lines."""
    return profile_sales_files_plan(read_table(spark, source_dir, "landing_files"), _raw_lines(spark, source_dir))


def schema_drift_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Missing, extra and reordered columns of each landed sales file."""
    return aud.schema_drift(read_table(spark, source_dir, "landing_files"))


def null_token_census(spark: SparkSession, source_dir: str) -> DataFrame:
    """True nulls, null-like tokens and blank cells per text column of the raw tables."""
    return aud.null_token_census(_raw_tables(spark, source_dir, [
        "mutation_lines", "rent_caps", "social_programmes", "commune_population", "iris_income"]))


def number_parse_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parsed and unparseable cells of every column the cleaning jobs read as numbers."""
    return aud.number_parse_audit(_raw_tables(spark, source_dir, list(aud.PARSED_COLUMNS)))


def infer_csv_types(spark: SparkSession, source_dir: str) -> DataFrame:
    """Column types inferred from the text values of the rent and social housing exports."""
    return aud.infer_types(_raw_tables(spark, source_dir, ["rent_caps", "social_programmes"]))


# ---------------------------------------------------------------------------------------------
# Landing (raw -> bronze)
# ---------------------------------------------------------------------------------------------

def land_sales_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land every raw sales file as gzip CSV in ``bronze/dvf/annee=<year>/``."""
    lines = _raw_lines(spark, source_dir)
    lnd.check_sales_file_names(lines)
    path = lake_path(spark, "bronze", "dvf")
    if lines.isEmpty():
        return spark.createDataFrame([], ", ".join(f"`{c}` string" for c in lnd.SALES_RAW_COLUMNS) + ", annee int")
    lnd.write_sales_bronze(lnd.sales_bronze_rows(spread(lines)), path)
    # the store may hold other files landed earlier; return the files of this landing
    landed_now = lines.select(F.col("source_file").alias("landed_file")).distinct()
    return (lnd.read_sales_bronze(spark, path).join(landed_now, "landed_file", "left_semi")
            .select(*lnd.BRONZE_SALES_COLUMNS))


def land_sales_new_files(spark: SparkSession, source_dir: str, store: str | None = None) -> DataFrame:
    """Land only the sales files not yet recorded in ``store``'s record of landed files.

    Returns the lines landed by this run, none when every file is known. Without ``store`` each
    source folder has a store of its own in the lake.
    """
    store = store or lake_path(spark, "bronze_stores", restart.run_key(source_dir))
    return lnd_inc.land_new_sales_files(spark, _raw_lines(spark, source_dir),
                                        read_table(spark, source_dir, "landing_files"), store)


def land_rent_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land the rent-cap export as text CSV in ``bronze/loyers``."""
    return lnd.land_text_export(spark, read_table(spark, source_dir, "rent_caps"),
                                lake_path(spark, "bronze", "loyers"))


def land_social_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land the social housing export as text CSV in ``bronze/logements_sociaux``."""
    return lnd.land_text_export(spark, read_table(spark, source_dir, "social_programmes"),
                                lake_path(spark, "bronze", "logements_sociaux"))


def land_population_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land the population export as text CSV in ``bronze/population`` and report its shape."""
    out = lnd.land_text_export(spark, read_table(spark, source_dir, "commune_population"),
                               lake_path(spark, "bronze", "population"))
    write_report(spark, [{"table": "population", "rows": out.count(), "columns": len(out.columns)}],
                 "table string, rows long, columns int", "reports", "land_population", "shape")
    return out


def land_exports_typed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land the rent and social housing exports with inferred column types in ``bronze/typed``; one row per
    column with what its type does to it."""
    tables = _raw_tables(spark, source_dir, ["rent_caps", "social_programmes"])
    types = store_table(spark, aud.infer_types(tables), "reports", "land_exports_typed")
    known = {(r.table_name, r.column_name): r.inferred_type for r in types.collect()}
    landed = {name: lnd.land_typed_export(spark, raw, {c: known[name, c] for c in raw.columns},
                                          lake_path(spark, "bronze", "typed", name)) for name, raw in tables.items()}
    return aud.typing_effects(landed, types)


def land_boundary_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store each fetched boundary document that is JSON in ``bronze/arrondissements``; list
    the others in ``bronze/arrondissements_rejected``."""
    valid, rejected = lnd.split_documents(read_table(spark, source_dir, "boundary_docs"))
    lnd.write_documents(valid, lake_path(spark, "bronze", "arrondissements"))
    write_parquet(rejected, lake_path(spark, "bronze", "arrondissements_rejected"))
    return valid


def land_all_datasets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run every landing in turn, carrying on after a failure; one outcome row per dataset."""
    return pipelines.run_landings(spark, source_dir, [
        ("dvf", land_sales_files), ("loyers", land_rent_export),
        ("logements_sociaux", land_social_export), ("population", land_population_export),
        ("arrondissements", land_boundary_documents),
    ], rejected_of={"arrondissements": lambda: spark.read.parquet(
        lake_path(spark, "bronze", "arrondissements_rejected")).count()})


def clean_sales_from_bronze(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land the sales register as one file per source file, then clean ``silver/sales`` from those files alone.

    No raw line means nothing is written and an empty result.
    """
    lines = _lines(spark, source_dir)
    if lines.isEmpty():
        return spark.createDataFrame([], SILVER_SALES_SCHEMA)
    folders = bronze.land_sales_by_layout(lines, read_table(spark, source_dir, "landing_files"),
                                          lake_path(spark, "bronze", "sales_files", uuid.uuid4().hex))
    return store_table(spark, bronze.clean_sales_from_folders(spark, folders), "silver", "sales")


def rebuild_lake(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land every dataset as files, then build all silver tables from those files alone; one row per silver
    table. A dataset that fails has null counts, and the others still run."""
    def from_sales() -> tuple[int, DataFrame]:
        return _raw_lines(spark, source_dir).count(), clean_sales_from_bronze(spark, source_dir)

    def from_export(name: str) -> tuple[int, DataFrame]:
        table, sep, clean = bronze.CSV_EXPORTS[name]
        landed = bronze.land_csv(spark, read_table(spark, source_dir, table), lake_path(spark, "bronze", "exports", table), sep)
        return landed.count(), store_table(spark, clean(landed), "silver", name)

    def from_document() -> tuple[int, DataFrame]:
        features = bronze.land_district_document(spark, read_table(spark, source_dir, "boundary_docs"),
                                                 lake_path(spark, "bronze", "district_document"))
        return features.count(), store_table(spark, bronze.clean_district_features(features), "silver", "boundaries")

    return pipelines.run_rebuild(spark, {"sales": from_sales, **{name: partial(from_export, name) for name in bronze.CSV_EXPORTS},
                                         "boundaries": from_document})


def clean_all_datasets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the six cleaning jobs, carrying on after a failure; one shape row per silver table."""
    return pipelines.run_cleanings(spark, source_dir, [
        ("sales", clean_sales, None), ("rent", clean_rent, None), ("social", clean_social, None),
        ("population", clean_population, None), ("income", clean_income, None),
        ("boundaries", clean_boundaries, 4),
    ])


def catalogue_silver_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the six silver tables and publish a catalogue of their columns in ``gold/catalogue``, with the first
    five rows of each table as JSON lines."""
    tables = {"sales": clean_sales, "rent": clean_rent, "social": clean_social, "population": clean_population,
              "income": clean_income, "boundaries": clean_boundaries}
    silver = {name: clean(spark, source_dir).drop("pos") for name, clean in tables.items()}
    for name, rows in silver.items():
        preview(rows).write.mode("overwrite").option("ignoreNullFields", False).json(lake_path(spark, "gold", "catalogue", "previews", name))
    return store_table(spark, catalogue.describe_columns(spark, silver, json_columns=["geometry"]), "gold", "catalogue", "columns")


# ---------------------------------------------------------------------------------------------
# Restartable, incremental and exported sales tables
# ---------------------------------------------------------------------------------------------

def resume_clean_sales_after_stop(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean sales file batch by file batch, resuming from the batches already committed,
    then publish the complete table; readers only ever see a complete run."""
    # a run belongs to one version of the input: new or changed files start a new run
    version = fingerprint(spark, [table_path(source_dir, "mutation_lines")])
    run = lake_path(spark, "runs", "clean_sales", restart.run_key(source_dir), version)
    return restart.resumable_clean_sales(spark, _raw_lines(spark, source_dir), run)


def silver_sales_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply each landed sales file in turn to a silver table that publishes a complete version after every file;
    one row per version with what it changed. A later run applies new files only."""
    lines = _lines(spark, source_dir)
    if lines.isEmpty():
        return spark.createDataFrame([], "source_file string, version int, silver_rows long, rows_added long, rows_removed long")
    table = lake_path(spark, "current", "sales_versions", restart.run_key(source_dir))
    versions.apply_files(spark, lines, read_table(spark, source_dir, "landing_files"), table)
    return versions.version_changes(spark, table)


def upsert_sales_by_mutation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge the landed sales files into the current sales table (a later file replaces all
    lines of the sales it holds)."""
    return upsert.merge_sales(spark, _lines(spark, source_dir), read_table(spark, source_dir, "landing_files"),
                              lake_path(spark, "current", "sales_by_mutation", restart.run_key(source_dir)))


def export_silver_sales_parquet(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean sales as parquet partitioned by year below ``gold/sales_by_year``.

    Every run writes a folder of its own and publishes it when complete, so readers that follow
    the published pointer never see a mixture of two runs.
    """
    table = lake_path(spark, "gold", "sales_by_year")
    path = f"{table}/{uuid.uuid4().hex}"
    write_parquet(_clean_sales(spark, source_dir), path, partition_by=["annee"])
    publish_pointer(spark, table, path)
    return spark.read.schema(SILVER_SALES_SCHEMA).parquet(path).select(*sls.SILVER_SALES_COLUMNS)


# ---------------------------------------------------------------------------------------------
# Streaming
# ---------------------------------------------------------------------------------------------

def _stream_dirs(spark: SparkSession, source_dir: str, name: str) -> tuple[str, str]:
    base = lake_path(spark, "streams", name, restart.run_key(source_dir))
    return base + "/data", base + "/_checkpoint"


def _lines_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    path = table_path(source_dir, "mutation_lines")
    # a glob lets the file source watch a single-file table as well as a folder of files
    return stream.read_lines_stream(spark, path + "*", spark.read.parquet(path).schema)


def clean_sales_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean sales lines as a stream into ``streams/clean_sales``; a rerun only adds new files."""
    out, ckpt = _stream_dirs(spark, source_dir, "clean_sales")
    return stream.clean_sales_stream(spark, _lines_stream(spark, source_dir), out, ckpt)


def sales_daily_counts_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-day line and sale counts per district, kept current while sales lines stream in."""
    out, ckpt = _stream_dirs(spark, source_dir, "daily_counts")
    return stream.daily_counts_stream(spark, _lines_stream(spark, source_dir), out, ckpt)


def sales_dedup_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct raw sales line once, from the line stream."""
    out, ckpt = _stream_dirs(spark, source_dir, "dedup")
    return stream.dedup_stream(spark, _lines_stream(spark, source_dir), out, ckpt)


# ---------------------------------------------------------------------------------------------
# Models
# ---------------------------------------------------------------------------------------------

def _price_model(spark: SparkSession, source_dir: str, train: DataFrame | None = None):
    """The price model of the present sales lines: the published one, else newly trained. Rows to
    ``train`` on force a new training. A model is published only after it was saved whole."""
    version = fingerprint(spark, [table_path(source_dir, "mutation_lines")])
    folder = lake_path(spark, "models", "price_m2", restart.run_key(source_dir), version)
    saved = current_pointer(spark, folder) if train is None else None
    if saved:
        return PipelineModel.load(saved)
    model = mdl.train_model(train if train is not None else mdl.split(_clean_sales(spark, source_dir))[0])
    path = f"{folder}/{uuid.uuid4().hex}"
    model.write().save(path)
    publish_pointer(spark, folder, path)
    return model


def price_m2_model_train(spark: SparkSession, source_dir: str) -> DataFrame:
    """Train the price-per-m2 model on 2021-2023 sales, save it, and report its error on 2024
    against a district-median baseline."""
    ensure_checkpoint_dir(spark)
    train, test = mdl.split(_clean_sales(spark, source_dir).checkpoint())
    return mdl.evaluate(_price_model(spark, source_dir, train), train, test)


def price_m2_model_score(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score 2024 clean sales with the saved price-per-m2 model (trained first if absent)."""
    _, test = mdl.split(_clean_sales(spark, source_dir))
    model = _price_model(spark, source_dir)
    return mdl.predict(model, test).select("id_mutation", "code_arrondissement", "prix_m2", "predicted_prix_m2")


def sales_anomaly_flags(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean sales flagged when their price per m2 is far from the model's expectation for
    their district, size and type."""
    return mdl.anomaly_flags(_price_model(spark, source_dir), _clean_sales(spark, source_dir))


def sale_location_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Spatial clusters of clean sale points as local sub-markets."""
    return mdl.location_clusters(_clean_sales(spark, source_dir))
