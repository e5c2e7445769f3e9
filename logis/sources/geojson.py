"""GeoJSON documents: parsing fetched bodies, exploding features and writing collections.

Schemas are never inferred: mixing Polygon and MultiPolygon would turn coordinates into
strings. Geometry is read as JSON text (so JSON null becomes SQL null and ``{}`` stays
``{}``), and properties as a text map, so absent and null keys stay distinct.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEATURE_COLLECTION_SCHEMA = (
    "struct<features: array<struct<geometry: string, properties: map<string, string>>>>"
)


def is_json(body) -> Column:
    """True when the whole text is one JSON value.

    Spark's parsers ignore what follows the first value. So the text is parsed as the first item of an
    array whose second item is its own digest: that item is only found where the value ends the text.
    """
    body = F.col(body) if isinstance(body, str) else body
    digest = F.md5(body.cast("binary"))
    both = F.try_parse_json(F.concat(F.lit("["), body, F.lit(',"'), digest, F.lit('"]')))
    return F.when(body.isNotNull(), F.coalesce(F.try_variant_get(both, "$[1]", "string") == digest, F.lit(False)))


def parse_feature_collection(body) -> Column:
    """Parse a FeatureCollection body; null when the text is not JSON or has no features."""
    body = F.col(body) if isinstance(body, str) else body
    return F.when(is_json(body), F.from_json(body, FEATURE_COLLECTION_SCHEMA, {"mode": "PERMISSIVE"}))


def explode_features(docs: DataFrame, body: str = "body", keep: list[str] | None = None) -> DataFrame:
    """One row per feature of each valid collection: ``pos`` (0-based), geometry, properties."""
    keep = keep or []
    parsed = docs.select(*keep, parse_feature_collection(body).alias("_fc"))
    parsed = parsed.where(F.col("_fc.features").isNotNull())
    return parsed.select(*keep, F.posexplode("_fc.features").alias("pos", "_f")).select(
        *keep,
        F.col("pos").cast("int").alias("pos"),
        F.col("_f.geometry").alias("geometry"),
        F.coalesce(F.col("_f.properties"), F.create_map().cast("map<string,string>")).alias("properties"),
    )


def property_or_default(props, key: str, default) -> Column:
    """Map lookup where the default applies only when the key is absent (not when null)."""
    props = F.col(props) if isinstance(props, str) else props
    return F.when(F.map_contains_key(props, key), props[key]).otherwise(F.lit(default))


def feature_json(geometry: Column, properties: Column) -> Column:
    """JSON text of a Feature with the geometry unchanged; null properties are written."""
    feature = F.struct(
        F.lit("Feature").alias("type"),
        F.parse_json(geometry).alias("geometry"),
        properties.alias("properties"),
    )
    return F.to_json(feature, {"ignoreNullFields": "false"})


def collect_feature_collection(features: DataFrame, pos: str = "pos", feature: str = "feature") -> DataFrame:
    """Gather feature JSON texts into one FeatureCollection text, in ``pos`` order.

    The result is a single row: meant for bounded layers such as district boundaries. Large
    layers should be exported one feature per line instead.
    """
    gathered = features.agg(
        F.array_sort(F.collect_list(F.struct(F.col(pos).alias("p"), F.col(feature).alias("f")))).alias("fs")
    )
    return gathered.select(
        F.concat(
            F.lit('{"type":"FeatureCollection","features":['),
            F.coalesce(F.array_join(F.transform("fs", lambda x: x["f"]), ","), F.lit("")),
            F.lit("]}"),
        ).alias("value")
    )


def sink_text(df: DataFrame, path: str, single_file: bool = True) -> None:
    """Overwrite a UTF-8 text folder from a single string column."""
    (df.coalesce(1) if single_file else df).write.mode("overwrite").text(path)


def read_documents(spark, path: str) -> DataFrame:
    """GeoJSON files as rows (path, body): each file whole, however it is indented."""
    return spark.read.text(path, wholetext=True).select(
        F.col("_metadata.file_path").alias("path"), F.col("value").alias("body"))
