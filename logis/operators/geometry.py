"""Planar geometry on GeoJSON Polygon and MultiPolygon features, in plain Spark expressions.

Coordinates are longitude/latitude pairs treated as planar x/y. A geometry is normalised to a
list of polygons, each a list of rings (first the outer ring, then holes), each a list of
positions. Per-feature statistics use higher-order array functions; relations between many
points or many edges (point in polygon, shared borders) are equi-joins on grid keys followed by
exact tests, so no pair is formed that cannot match.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logis.operators.joins import join_small

_POLY = "struct<coordinates: array<array<array<double>>>>"
_MULTI = "struct<coordinates: array<array<array<array<double>>>>>"
_EMPTY = "array<array<array<array<double>>>>"

# Height in degrees of the horizontal bands used to pair points with polygon edges.
BAND_HEIGHT = 0.0005
# Size in degrees of the grid cells used to pair edges of different features.
EDGE_CELL = 0.005
# Collinearity tolerance in degrees (well below a metre) and the least shared border length.
COLLINEAR_TOL = 1e-7
MIN_SHARED_LENGTH = 1e-7


def polygons(geometry) -> Column:
    """Geometry JSON text as array<polygon<ring<position>>>; empty for other or no geometry."""
    g = F.col(geometry) if isinstance(geometry, str) else geometry
    gtype = F.get_json_object(g, "$.type")
    poly = F.from_json(g, _POLY)["coordinates"]
    multi = F.from_json(g, _MULTI)["coordinates"]
    empty = F.array().cast(_EMPTY)
    return (F.when(gtype == "Polygon", F.when(poly.isNotNull(), F.array(poly)).otherwise(empty))
            .when(gtype == "MultiPolygon", F.coalesce(multi, empty))
            .otherwise(empty))


def _ring_area(ring: Column) -> Column:
    """Absolute shoelace area of a ring (closed or not)."""
    n = F.size(ring)
    idx = F.sequence(F.lit(0), n - 1)
    terms = F.transform(
        idx,
        lambda i: ring[i][0] * ring[(i + 1) % n][1] - ring[(i + 1) % n][0] * ring[i][1],
    )
    return F.when(n >= 3, F.abs(F.aggregate(terms, F.lit(0.0), lambda a, t: a + t)) / 2).otherwise(0.0)


def _polygon_area(poly: Column) -> Column:
    areas = F.transform(poly, _ring_area)
    holes = F.aggregate(F.slice(areas, 2, 1_000_000_000), F.lit(0.0), lambda a, t: a + t)
    return F.when(F.size(poly) >= 1, areas[0] - holes).otherwise(0.0)


def geometry_stats(df: DataFrame, geometry: str = "geometry") -> DataFrame:
    """Add polygons, rings, vertices, bounding box and planar area (squared degrees)."""
    polys = polygons(geometry)
    withp = df.withColumn("_polys", polys)
    positions = F.flatten(F.flatten(F.col("_polys")))
    xs = F.transform(positions, lambda p: p[0])
    ys = F.transform(positions, lambda p: p[1])
    return withp.withColumns({
        "polygons": F.size("_polys").cast("int"),
        "rings": F.aggregate(F.col("_polys"), F.lit(0), lambda a, p: a + F.size(p)).cast("int"),
        "vertices": F.size(positions).cast("int"),
        "min_lon": F.array_min(xs),
        "min_lat": F.array_min(ys),
        "max_lon": F.array_max(xs),
        "max_lat": F.array_max(ys),
        "area_deg2": F.aggregate(F.transform(F.col("_polys"), _polygon_area), F.lit(0.0),
                                 lambda a, t: a + t),
    }).drop("_polys")


def feature_edges(features: DataFrame, geometry: str = "geometry", keep: list[str] | None = None) -> DataFrame:
    """One row per ring edge: ``keep`` columns, polygon and ring index, (x1, y1) -> (x2, y2)."""
    keep = keep or []
    polys = features.select(*keep, F.posexplode(polygons(geometry)).alias("poly", "_p"))
    rings = polys.select(*keep, "poly", F.posexplode("_p").alias("ring", "_r"))
    edges = rings.where(F.size("_r") >= 2).select(
        *keep, "poly", "ring",
        F.explode(F.arrays_zip(F.slice("_r", 1, F.size("_r") - 1).alias("a"),
                               F.slice("_r", 2, F.size("_r")).alias("b"))).alias("_e"),
    )
    return edges.select(
        *keep, "poly", "ring",
        F.col("_e.a")[0].alias("x1"), F.col("_e.a")[1].alias("y1"),
        F.col("_e.b")[0].alias("x2"), F.col("_e.b")[1].alias("y2"),
    )


def _rings_by_band(features: DataFrame, keys: list[str], geometry: str, band: float) -> DataFrame:
    """One row per horizontal band: the polygons that cross it, with the edges of each ring inside the band."""
    edges = feature_edges(features, geometry, keep=keys).withColumn(
        "band",
        F.explode(F.sequence(F.floor(F.least("y1", "y2") / band), F.floor(F.greatest("y1", "y2") / band))),
    )
    edge = F.struct("x1", "y1", "x2", "y2", F.least("y1", "y2").alias("low"), F.greatest("y1", "y2").alias("high"),
                    F.greatest("x1", "x2").alias("right"))
    rings = edges.groupBy("band", *keys, "poly", "ring").agg(F.collect_list(edge).alias("edges"))
    polys = rings.groupBy("band", *keys, "poly").agg(F.collect_list(F.struct("ring", "edges")).alias("rings"))
    return polys.groupBy("band").agg(F.collect_list(F.struct(F.struct(*keys).alias("keys"), "rings")).alias("_polys"),
                                     F.sum(F.aggregate("rings", F.lit(0), lambda n, r: n + F.size(r["edges"]))).alias("_edges"))


def with_holders(points: DataFrame, features: DataFrame, feature_keys: list[str], name: str = "holders",
                 x: str = "longitude", y: str = "latitude", geometry: str = "geometry", band: float = BAND_HEIGHT) -> DataFrame:
    """``points`` with an array of the ``feature_keys`` of all features that hold the point: inside or on the boundary
    of one of their polygons (outer ring minus holes). Null or empty when none does.

    Each point is tested by itself against the edges of its own horizontal band (a broadcast join when the edge
    table is small), so the rows are neither shuffled nor gathered, however many there are.
    """
    bands = _rings_by_band(features, feature_keys, geometry, band)
    px, py = F.col(x), F.col(y)

    def ahead(edges: Column) -> Column:  # only edges at the height of the point and not left of it can matter
        return F.filter(edges, lambda e: (e["high"] >= py) & (e["low"] <= py) & (e["right"] >= px))

    def on_edge(e: Column) -> Column:
        cross = (e["x2"] - e["x1"]) * (py - e["y1"]) - (e["y2"] - e["y1"]) * (px - e["x1"])
        return (F.abs(cross) <= 1e-12) & (px >= F.least(e["x1"], e["x2"]))

    def crossed(e: Column) -> Column:
        return ((e["y1"] > py) != (e["y2"] > py)) & (
            px < e["x1"] + F.try_divide((py - e["y1"]) * (e["x2"] - e["x1"]), e["y2"] - e["y1"]))

    def holds(rings: Column) -> Column:
        odd = lambda r: F.size(F.filter(r["edges"], crossed)) % 2 == 1
        return F.exists(rings, lambda r: F.exists(r["edges"], on_edge)) | (
            F.exists(rings, lambda r: (r["ring"] == 0) & odd(r)) & ~F.exists(rings, lambda r: (r["ring"] > 0) & odd(r)))

    near = F.transform("_polys", lambda p: F.struct(p["keys"].alias("keys"), F.transform(
        p["rings"], lambda r: F.struct(r["ring"].alias("ring"), ahead(r["edges"]).alias("edges"))).alias("rings")))
    held = F.filter(near, lambda p: holds(p["rings"]))
    placed = join_small(points.withColumn("band", F.floor(py / band)), bands, on="band", how="left", size=F.sum("_edges"))
    return placed.select(*points.columns, F.array_distinct(F.transform(held, lambda p: p["keys"])).alias(name))


def shared_borders(features: DataFrame, key: str = "pos", geometry: str = "geometry",
                   cell: float = EDGE_CELL) -> DataFrame:
    """Pairs (key_a < key_b) of features whose boundaries overlap along a positive length.

    Edges meet only edges of other features in a common grid cell; a pair counts when the
    edges are collinear (within ``COLLINEAR_TOL``) and their overlap is longer than
    ``MIN_SHARED_LENGTH``. Vertices need not coincide along the shared stretch.
    """
    edges = feature_edges(features, geometry, keep=[key]).where(
        (F.col("x1") != F.col("x2")) | (F.col("y1") != F.col("y2")))
    cells = edges.withColumn("cx", F.explode(F.sequence(
        F.floor(F.least("x1", "x2") / cell), F.floor(F.greatest("x1", "x2") / cell)))
    ).withColumn("cy", F.explode(F.sequence(
        F.floor(F.least("y1", "y2") / cell), F.floor(F.greatest("y1", "y2") / cell))))
    a = cells.select(*[F.col(c).alias(c + "_a") for c in [key, "x1", "y1", "x2", "y2"]], "cx", "cy")
    b = cells.select(*[F.col(c).alias(c + "_b") for c in [key, "x1", "y1", "x2", "y2"]], "cx", "cy")
    pairs = a.join(b, ["cx", "cy"]).where(F.col(key + "_a") < F.col(key + "_b"))
    ax1, ay1, ax2, ay2 = (F.col(c + "_a") for c in ["x1", "y1", "x2", "y2"])
    bx1, by1, bx2, by2 = (F.col(c + "_b") for c in ["x1", "y1", "x2", "y2"])
    dx, dy = ax2 - ax1, ay2 - ay1
    length = F.sqrt(dx * dx + dy * dy)
    # perpendicular distances of b's endpoints from the line through a
    d1 = F.try_divide(F.abs(dx * (by1 - ay1) - dy * (bx1 - ax1)), length)
    d2 = F.try_divide(F.abs(dx * (by2 - ay2) - dy * (bx2 - ax2)), length)
    # positions of b's endpoints along a, as distances from a's start
    t1 = F.try_divide(dx * (bx1 - ax1) + dy * (by1 - ay1), length)
    t2 = F.try_divide(dx * (bx2 - ax1) + dy * (by2 - ay1), length)
    overlap = F.least(length, F.greatest(t1, t2)) - F.greatest(F.lit(0.0), F.least(t1, t2))
    shared = pairs.where((d1 <= COLLINEAR_TOL) & (d2 <= COLLINEAR_TOL) & (overlap > MIN_SHARED_LENGTH))
    return shared.select(F.col(key + "_a").alias(key + "_a"), F.col(key + "_b").alias(key + "_b")).distinct()


def _slabs(features: DataFrame, key: str, width: float) -> DataFrame:
    """Edges from left to right, once per vertical strip they cross, with the sign of the area below them.

    Added up with these signs, the areas below the edges of a polygon leave just the polygon.
    """
    edges = feature_edges(features, keep=[key]).withColumn("turn", F.sum(F.expr("x1 * y2 - x2 * y1")).over(
        Window.partitionBy(key, "poly", "ring")))
    sign = F.signum("turn") * F.signum(F.col("x1") - F.col("x2")) * F.when(F.col("ring") == 0, 1).otherwise(-1)
    ahead = F.col("x1") < F.col("x2")
    return edges.where("x1 != x2").select(
        key, sign.alias("sign"), F.least("x1", "x2").alias("lo"), F.greatest("x1", "x2").alias("hi"),
        F.when(ahead, F.col("y1")).otherwise(F.col("y2")).alias("y_lo"),
        F.when(ahead, F.col("y2")).otherwise(F.col("y1")).alias("y_hi"),
    ).withColumn("strip", F.explode(F.sequence(F.floor(F.col("lo") / width), F.floor(F.col("hi") / width))))


def overlap_areas(a: DataFrame, b: DataFrame, a_key: str, b_key: str, width: float = EDGE_CELL) -> DataFrame:
    """Area that features of ``a`` and ``b`` share: a_key, b_key and overlap, for all that share any.

    Polygons may be concave and have holes. The area common to two polygons is the signed sum, over pairs
    of their edges, of the area below both edges. Edges only meet within a vertical strip.
    """
    box = lambda df, key: geometry_stats(df.select(key, "geometry")).select(
        F.col(key).alias("box_of"), F.col("min_lat").alias("bottom"), F.col("max_lat").alias("top"))
    side = lambda df, key, p: _slabs(df, key, width).join(box(df, key), F.col(key) == F.col("box_of")).select(
        key, "strip", *[F.col(c).alias(p + c) for c in ("sign", "lo", "hi", "y_lo", "y_hi", "bottom", "top")])
    lo, hi = F.greatest("a_lo", "b_lo", F.col("strip") * width), F.least("a_hi", "b_hi", (F.col("strip") + 1) * width)
    pairs = side(a, a_key, "a_").join(side(b, b_key, "b_"), "strip").where(
        "a_bottom < b_top and b_bottom < a_top").withColumns({"x0": lo, "x1": hi}).where("x0 < x1")

    def height(p: str, x: str) -> Column:  # of an edge above the bottom of the feature of a
        slope = (F.col(p + "y_hi") - F.col(p + "y_lo")) / (F.col(p + "hi") - F.col(p + "lo"))
        return F.col(p + "y_lo") - F.col("a_bottom") + (F.col(x) - F.col(p + "lo")) * slope

    pairs = pairs.withColumns({"a0": height("a_", "x0"), "a1": height("a_", "x1"), "b0": height("b_", "x0"), "b1": height("b_", "x1")})
    d0, d1 = F.col("a0") - F.col("b0"), F.col("a1") - F.col("b1")
    apart = F.when(d0 * d1 >= 0, F.abs(d0 + d1) / 2).otherwise((d0 * d0 + d1 * d1) / (F.abs(d0) + F.abs(d1)) / 2)
    below_both = (F.expr("(a0 + a1 + b0 + b1) / 4") - apart / 2) * (F.col("x1") - F.col("x0"))
    return pairs.groupBy(a_key, b_key).agg(F.sum(F.col("a_sign") * F.col("b_sign") * below_both).alias("overlap"))
