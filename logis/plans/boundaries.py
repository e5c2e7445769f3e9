"""District boundaries: choosing the fetched layer, cleaning features and comparing fetches."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logis.functions import strip_text, to_int, to_long
from logis.operators import geometry as geo
from logis.sources.geojson import (
    collect_feature_collection,
    explode_features,
    feature_json,
    is_json,
    parse_feature_collection,
    property_or_default,
)

DISTRICT_LAYER = "arrondissements"

CLEAN_BOUNDARY_COLUMNS = ["pos", "geometry", "code_arrondissement", "nom_arrondissement",
                          "numero_arrondissement"]


def valid_layer_docs(docs: DataFrame, layer: str = DISTRICT_LAYER) -> DataFrame:
    """Fetched documents of a layer whose body is JSON with a features array."""
    return (docs.where(F.col("layer") == layer)
            .where(parse_feature_collection("body")["features"].isNotNull()))


def latest_layer_doc(docs: DataFrame, layer: str = DISTRICT_LAYER) -> DataFrame:
    """The most recently fetched valid document of a layer (ties: greatest doc_id)."""
    valid = valid_layer_docs(docs, layer)
    latest = valid.agg(F.max_by(F.col("doc_id"), F.struct("fetched_at", "doc_id")).alias("doc_id"))
    return valid.join(latest, "doc_id", "left_semi")


def reduce_features(features: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Keep features with geometry and reduce properties to code, name and number.

    Code: ``c_arinsee`` stripped (absent gives '', JSON null gives 'None'); name: ``l_ar``
    (absent gives ''); number: ``c_ar`` as integer (absent or null gives null).
    """
    keep = keep or []
    props = F.col("properties")
    code = F.when(
        F.map_contains_key(props, "c_arinsee"),
        F.coalesce(strip_text(props["c_arinsee"]), F.lit("None")),
    ).otherwise(F.lit(""))
    return features.where(F.col("geometry").isNotNull()).select(
        *keep,
        "pos",
        "geometry",
        code.alias("code_arrondissement"),
        property_or_default(props, "l_ar", "").alias("nom_arrondissement"),
        to_int(props["c_ar"]).alias("numero_arrondissement"),
    )


def clean_boundaries(docs: DataFrame, layer: str = DISTRICT_LAYER) -> DataFrame:
    """Features of the latest valid district layer with geometry plus code, name and number."""
    feats = explode_features(latest_layer_doc(docs, layer))
    return reduce_features(feats).select(*CLEAN_BOUNDARY_COLUMNS)


def quarter_features(docs: DataFrame, layer: str = "quartiers") -> DataFrame:
    """Neighbourhoods of the latest valid layer: pos, code_quartier and geometry."""
    return explode_features(latest_layer_doc(docs, layer)).where("geometry is not null").select(
        "pos", to_long(F.col("properties")["c_quinsee"]).alias("code_quartier"), "geometry")


def feature_lines(clean: DataFrame) -> DataFrame:
    """One GeoJSON Feature per kept feature: type, unchanged geometry and the three properties."""
    props = F.struct("code_arrondissement", "nom_arrondissement", "numero_arrondissement")
    return clean.select("pos", feature_json(F.col("geometry"), props).alias("feature"))


def feature_collection(clean: DataFrame) -> DataFrame:
    """The kept features as one FeatureCollection text, in input order."""
    return collect_feature_collection(feature_lines(clean))


def geometry_statistics(clean: DataFrame) -> DataFrame:
    stats = geo.geometry_stats(clean)
    return stats.select("pos", "code_arrondissement", "polygons", "rings", "vertices",
                        "min_lon", "min_lat", "max_lon", "max_lat", "area_deg2")


def adjacency(clean: DataFrame) -> DataFrame:
    """Pairs of features sharing a stretch of border, listed once with pos_a < pos_b."""
    pairs = geo.shared_borders(clean.select("pos", "geometry"), key="pos")
    codes = clean.select("pos", "code_arrondissement")
    a = codes.select(F.col("pos").alias("pos_a"), F.col("code_arrondissement").alias("code_a"))
    b = codes.select(F.col("pos").alias("pos_b"), F.col("code_arrondissement").alias("code_b"))
    return pairs.join(a, "pos_a").join(b, "pos_b").select("pos_a", "pos_b", "code_a", "code_b")


def fetch_changes(docs: DataFrame, layer: str = DISTRICT_LAYER) -> DataFrame:
    """Added, removed and changed districts between consecutive valid fetches of a layer.

    Each fetch is reduced like the cleaning and keyed by code (lowest ``pos`` for a repeated
    code). Geometry is compared as a JSON value; identical fetches give no rows.
    """
    valid = valid_layer_docs(docs, layer)
    # one row per fetch: the fetch table is small, a single ordered partition is fine
    seq = valid.select("doc_id", F.row_number().over(Window.orderBy("fetched_at", "doc_id")).alias("seq"))
    feats = reduce_features(explode_features(valid, keep=["doc_id"]), keep=["doc_id"])
    first = Window.partitionBy("doc_id", "code_arrondissement").orderBy("pos")
    keyed = (feats.withColumn("_rn", F.row_number().over(first)).where("_rn = 1")
             .join(seq, "doc_id")
             .select("seq", "code_arrondissement",
                     F.to_json(F.parse_json("geometry")).alias("g"),
                     F.col("nom_arrondissement").alias("nom"),
                     F.col("numero_arrondissement").alias("num")))
    steps = seq.alias("later").join(
        seq.select(F.col("seq").alias("prev_seq"), F.col("doc_id").alias("previous_doc_id")),
        F.col("prev_seq") == F.col("later.seq") - 1,
    ).select(F.col("later.seq").alias("seq"), F.col("later.doc_id").alias("doc_id"),
             "prev_seq", "previous_doc_id")
    later = steps.join(keyed, "seq").select("doc_id", "previous_doc_id", "code_arrondissement",
                                           "g", "nom", "num")
    earlier = steps.join(keyed.withColumnRenamed("seq", "prev_seq"), "prev_seq").select(
        "doc_id", "previous_doc_id", "code_arrondissement",
        F.col("g").alias("g_prev"), F.col("nom").alias("nom_prev"), F.col("num").alias("num_prev"))
    both = later.join(earlier, ["doc_id", "previous_doc_id", "code_arrondissement"], "full")
    change = (
        F.when(F.col("g_prev").isNull() & F.col("g").isNotNull(), "added")
        .when(F.col("g").isNull() & F.col("g_prev").isNotNull(), "removed")
        .when((F.col("g") != F.col("g_prev"))
              | ~F.col("nom").eqNullSafe(F.col("nom_prev"))
              | ~F.col("num").eqNullSafe(F.col("num_prev")), "changed")
    )
    return (both.select("doc_id", "previous_doc_id", "code_arrondissement", change.alias("change"))
            .where(F.col("change").isNotNull()))


def shapes_by_district(rows: DataFrame, clean: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Which district each neighbourhood shape lies in, and the shapes that cannot be read.

    ``rows`` hold code_grand_quartier and geo_shape. The first result has one row per distinct pair whose shape is
    a polygon with an area: the district its code states, with the share of the shape inside it, and the
    district with the greatest share (the smallest code of several).
    """
    named = rows.select("code_grand_quartier", "geo_shape", F.md5(F.col("geo_shape").cast("binary")).alias("shape")).distinct()
    shapes = geo.geometry_stats(named.where("shape is not null").select("shape", "geo_shape").dropDuplicates(["shape"]).select(
        "shape", F.when(is_json("geo_shape"), F.col("geo_shape")).alias("geometry")))
    readable = F.coalesce(F.col("area_deg2") > 0, F.lit(False))
    good = shapes.where(readable).select("shape", "geometry", "area_deg2")
    share = F.round(F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.col("overlap") / F.col("area_deg2"))), 4)
    shares = (geo.overlap_areas(good, clean.select("pos", "geometry"), "shape", "pos").join(clean.select("pos", "code_arrondissement"), "pos")
              .join(good.select("shape", "area_deg2"), "shape").select("shape", "code_arrondissement", share.alias("share"))
              .groupBy("shape", "code_arrondissement").agg(F.max("share").alias("share")))  # a code may name several features
    best = shares.where("share > 0").groupBy("shape").agg(
        F.min_by(F.struct("code_arrondissement", "share"), F.struct(-F.col("share"), "code_arrondissement")).alias("main"),
        F.map_from_entries(F.collect_list(F.struct("code_arrondissement", "share"))).alias("shares"))
    stated = F.substring("code_grand_quartier", 1, 5)
    found = named.join(good.select("shape"), "shape").join(best, "shape", "left").select(
        "code_grand_quartier", "geo_shape", stated.alias("stated_district"),
        F.coalesce(F.try_element_at("shares", stated), F.lit(0.0)).alias("stated_share"),
        F.col("main.code_arrondissement").alias("main_district"), F.coalesce("main.share", F.lit(0.0)).alias("main_share"))
    unreadable = named.join(shapes.where(~readable).select("shape"), "shape").select("code_grand_quartier", "geo_shape")
    return found, unreadable
