"""A price map of square cells that get smaller where more homes are sold."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logis.operators.quantiles import grouped_median
from logis.sources.geojson import feature_json

MAX_SALES = 100
DEEPEST = 12


def _with_ancestors(cells: DataFrame, deepest: int) -> DataFrame:
    """Each cell of the deepest level once per level, as ``level``, ``cx`` and ``cy`` of the cell around it."""
    around = [F.struct(F.lit(level).alias("level"), F.shiftright("x", deepest - level).alias("cx"),
                       F.shiftright("y", deepest - level).alias("cy")) for level in range(deepest + 1)]
    return cells.select("*", F.inline(F.array(*around)))


def _sales_per_cell(points: DataFrame, deepest: int) -> DataFrame:
    """Distinct sales in every cell of every level.

    Nearly all sales lie in one of the smallest cells; those are added up per cell before the levels are
    formed. Only sales spread over several cells are counted one by one.
    """
    reach = points.groupBy("id_mutation").agg(F.min(F.struct("x", "y")).alias("low"), F.max(F.struct("x", "y")).alias("high"))
    single = reach.where("low = high").groupBy("low.x", "low.y").agg(F.count(F.lit(1)).alias("n"))
    spread = points.join(reach.where("low != high"), "id_mutation", "left_semi").select("id_mutation", "x", "y").distinct()
    several = _with_ancestors(spread, deepest).select("id_mutation", "level", "cx", "cy").distinct()
    return _with_ancestors(single, deepest).select("level", "cx", "cy", "n").unionAll(
        several.groupBy("level", "cx", "cy").agg(F.count(F.lit(1)).alias("n"))
    ).groupBy("level", "cx", "cy").agg(F.sum("n").alias("sales"))


def price_grid(clean_sales: DataFrame, max_sales: int = MAX_SALES, deepest: int = DEEPEST) -> DataFrame:
    """Cells with sales: level, x, y, lines, sales and exact median price per m2.

    A cell of a level spans 1 / 2^level degrees. One with more than ``max_sales`` distinct sales is replaced by
    its four quarters, down to level ``deepest``. Lines without a valid point are left out.
    """
    cell = lambda c: F.floor(F.col(c) * 2 ** deepest).cast("int")
    points = clean_sales.where(F.col("longitude").between(-180, 180) & F.col("latitude").between(-90, 90)).select(
        "id_mutation", "prix_m2", cell("longitude").alias("x"), cell("latitude").alias("y"))
    counts = _sales_per_cell(points, deepest)
    # a cell never has more sales than the one around it, so the first level that is small enough holds
    whole = _with_ancestors(points.select("x", "y").distinct(), deepest).join(counts, ["level", "cx", "cy"]).where(
        (F.col("sales") <= max_sales) | (F.col("level") == deepest)).groupBy("x", "y").agg(
        F.min_by(F.struct("level", "cx", "cy", "sales"), "level").alias("cell"))
    placed = points.join(whole, ["x", "y"]).select("cell.*", "prix_m2")
    return grouped_median(placed, ["level", "cx", "cy", "sales"], "prix_m2", name="median_prix_m2", count_name="lines").select(
        "level", F.col("cx").alias("x"), F.col("cy").alias("y"), "lines", "sales", "median_prix_m2")


def _corner(dx: int, dy: int) -> Column:
    side = F.pow(F.lit(2.0), -F.col("level"))
    return F.array((F.col("x") + dx) * side, (F.col("y") + dy) * side)


def grid_features(grid: DataFrame) -> DataFrame:
    """Each cell as one GeoJSON feature: its square, and its figures as properties."""
    ring = F.array(*[_corner(dx, dy) for dx, dy in ((0, 0), (1, 0), (1, 1), (0, 1), (0, 0))])
    square = F.to_json(F.struct(F.lit("Polygon").alias("type"), F.array(ring).alias("coordinates")))
    return grid.select(feature_json(square, F.struct(*grid.columns)).alias("feature"))
