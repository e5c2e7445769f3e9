"""Catalogue, district map, price grid and programmes located in districts."""

from __future__ import annotations

import json

from logis import jobs
from logis.config import lake_path
from logis.plans import catalogue, districts, spatial


def square(x: float, y: float = 0, side: float = 2) -> str:
    return json.dumps({"type": "Polygon", "coordinates": [[[x, y], [x + side, y], [x + side, y + side], [x, y + side], [x, y]]]})


def test_catalogue_describes_every_column(spark):
    rows = spark.createDataFrame([("é", 2, 1.5, '{"a":1,"b":2}'), ("z", 2, None, '{"b":2, "a":1}'), (None, 3, -1.0, None), ("", 3, -1.0, "{}")],
                                 "name string, n int, x double, shape string")
    found = catalogue.describe_columns(spark, {"full": rows, "empty": rows.limit(0)}, json_columns=["shape"]).collect()
    assert {tuple(r) for r in found} == {
        ("full", "name", 1, "string", 1, 3, None, None, "", "é"), ("full", "n", 2, "int", 0, 2, 2.0, 3.0, None, None),
        ("full", "x", 3, "double", 1, 2, -1.0, 1.5, None, None), ("full", "shape", 4, "string", 1, 2, None, None, None, None),
        *[("empty", c, i, k, 0, 0, None, None, None, None) for i, (c, k) in enumerate(rows.dtypes, 1)]}


def test_catalogue_of_the_silver_tables_comes_with_previews(spark, small_dir):
    found = jobs.catalogue_silver_tables(spark, small_dir).collect()
    assert len(found) == 61
    for name in {r.silver_table for r in found}:
        preview = spark.read.json(lake_path(spark, "gold", "catalogue", "previews", name))
        assert preview.count() == 5 and set(preview.columns) == {r.column_name for r in found if r.silver_table == name}


def test_district_map_takes_the_newest_known_figures(spark):
    shapes = spark.createDataFrame([(0, square(0), "1", "one", 1), (1, square(2), "1", "again", 1), (2, "{}", "2", "two", 2)],
                                   "pos int, geometry string, code_arrondissement string, nom_arrondissement string, numero_arrondissement int")
    profile = spark.createDataFrame([("1", 2020, 5.0, 100, 7, None), ("1", 2021, 6.0, None, 8, 30.0), ("9", 2021, 1.0, 1, 1, 1.0)],
                                    "code_arrondissement string, annee int, median_prix_m2 double, population long, social_units long, median_income double")
    found = {r.pos: tuple(r)[3:] for r in districts.district_map(shapes, profile).collect()}
    known = (6.0, 100, 2020, 15, 30.0)
    assert found == {0: ("one", *known), 1: ("again", *known), 2: ("two", None, None, None, None, None)}


def test_exported_map_holds_each_shape_and_its_figures(spark, small_dir):
    rows = jobs.export_district_map(spark, small_dir).orderBy("pos").collect()
    text = spark.read.text(lake_path(spark, "gold", "district_map")).collect()
    features = json.loads(text[0][0])["features"]
    assert len(text) == 1 and len(features) == len(rows) > 0
    for row, feature in zip(rows, features):
        assert feature["geometry"] == json.loads(row.geometry)
        assert feature["properties"] == {k: v for k, v in row.asDict().items() if k not in ("pos", "geometry")}


def test_exported_grid_holds_one_square_per_cell(spark, small_dir):
    cells = {(r.level, r.x, r.y): r for r in jobs.export_price_grid(spark, small_dir).collect()}
    assert sum(r.lines for r in cells.values()) == jobs._clean_sales(spark, small_dir).where(
        "longitude between -180 and 180 and latitude between -90 and 90").count()
    assert all(r.sales <= 100 or r.level == 12 for r in cells.values())
    assert not any((up, x >> level - up, y >> level - up) in cells for level, x, y in cells for up in range(level))
    features = [json.loads(r[0]) for r in spark.read.text(lake_path(spark, "gold", "price_grid")).collect()]
    assert len(features) == len(cells)
    for feature in features:
        level, x, y = (feature["properties"][k] for k in ("level", "x", "y"))
        side = 2.0 ** -level
        assert feature["properties"] == cells[level, x, y].asDict()
        assert feature["geometry"]["coordinates"][0][::2] == [[x * side, y * side], [(x + 1) * side, (y + 1) * side], [x * side, y * side]]


def test_programmes_on_borders_take_the_smallest_district(spark):
    shapes = spark.createDataFrame([(0, square(0), "2", 2), (1, square(2), "1", 1), (2, square(2), "1", 7), (3, "{}", "0", 0)],
                                   "pos int, geometry string, code_arrondissement string, numero_arrondissement int")
    programmes = spark.createDataFrame([("in", "02", 1.0, 1.0), ("border", "2.0", 1.0, 2.0), ("out", "1", 1.0, 9.0), ("none", "x", None, 1.0), ("unknown", None, 1.0, 3.0)],
                                       "id_programme string, arrondissement string, latitude double, longitude double")
    found = {r[0]: tuple(r)[3:] for r in spatial.programmes_by_boundary(programmes, shapes).collect()}
    assert found == {"in": (2, "2", 2, True), "border": (2, "1", 1, False), "out": (1, None, None, None),
                     "none": (None, None, None, None), "unknown": (None, "1", 1, None)}
