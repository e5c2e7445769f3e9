"""Areas shared by polygons, against hand-worked cases and a fine raster. The shapes are made up."""

from __future__ import annotations

import json
import math
import random

import pytest

from logis import jobs
from logis.operators.geometry import overlap_areas
from logis.plans.boundaries import shapes_by_district
from tests.brute import polygon_holds

box = lambda x0, y0, x1, y1: [[x0, y0], [x1, y0], [x1, y1], [x0, y1], [x0, y0]]
polygon = lambda *rings: json.dumps({"type": "Polygon", "coordinates": rings})
U_SHAPE = [[0, 0], [3, 0], [3, 3], [2, 3], [2, 1], [1, 1], [1, 3], [0, 3], [0, 0]]

CASES = [  # shape, district, shared area
    (polygon(box(0, 0, 2, 2)), polygon(box(1, 1, 3, 3)), 1.0),
    (polygon(box(0, 0, 2, 2)), polygon(box(1, 1, 3, 3)[::-1]), 1.0),  # drawn clockwise
    (polygon(box(0, 0, 4, 4), box(1, 1, 3, 3)), polygon(box(2, 2, 5, 5)), 3.0),
    (polygon(box(0, 0, 4, 4), box(1, 1, 3, 3)), polygon(box(1.5, 1.5, 2.5, 2.5)), 0.0),
    (polygon(U_SHAPE), polygon(box(0, 2, 3, 3)), 2.0),
    (polygon([[0, 0], [4, 0], [0, 4], [0, 0]]), polygon([[0, 0], [4, 4], [0, 4], [0, 0]]), 4.0),
    (json.dumps({"type": "MultiPolygon", "coordinates": [[box(0, 0, 1, 1)], [box(5, 0, 6, 1)]]}), polygon(box(0.5, 0, 5.5, 1)), 1.0),
    (polygon(box(0, 0, 1, 1)), polygon(box(1, 0, 2, 1)), 0.0),
]


@pytest.mark.parametrize("width", [0.3, 10.0])
def test_hand_worked_overlaps(spark, width):
    a = spark.createDataFrame([(i, c[0]) for i, c in enumerate(CASES)], "a int, geometry string")
    b = spark.createDataFrame([(i, c[1]) for i, c in enumerate(CASES)], "b int, geometry string")
    found = {(r.a, r.b): r.overlap for r in overlap_areas(a, b, "a", "b", width).collect()}
    assert [found.get((i, i), 0.0) for i in range(len(CASES))] == pytest.approx([c[2] for c in CASES], abs=1e-9)


def test_overlaps_equal_a_raster(spark):
    rng = random.Random(3)

    def star(x: float, y: float) -> list:
        points = [[x + r * math.cos(i * math.pi / 8), y + r * math.sin(i * math.pi / 8)] for i in range(16) if (r := rng.uniform(0.3, 1.2))]
        return points + points[:1]

    stars = [star(rng.uniform(0, 1), rng.uniform(0, 1)) for _ in range(4)]
    df = lambda key: spark.createDataFrame([(i, polygon(s)) for i, s in enumerate(stars)], f"{key} int, geometry string")
    found = {(r.a, r.b): r.overlap for r in overlap_areas(df("a"), df("b"), "a", "b", 0.25).collect()}
    step, grid = 0.02, [-1.3 + 0.02 * i for i in range(185)]
    inside = [{(x, y) for x in grid for y in grid if polygon_holds(x, y, [s])} for s in stars]
    for i in range(4):
        for j in range(4):
            assert found.get((i, j), 0.0) == pytest.approx(len(inside[i] & inside[j]) * step * step, abs=0.04)


def test_districts_of_shapes(spark):
    clean = spark.createDataFrame([(0, polygon(box(0, 0, 2, 2)), "75101"), (1, polygon(box(2, 0, 4, 2)), "75102"), (2, "{}", "75103")],
                                  "pos int, geometry string, code_arrondissement string")
    half, inside, far = polygon(box(1, 0, 3, 1)), polygon(box(2, 0, 3, 1)), polygon(box(8, 8, 9, 9))
    rows = [("7510201", half), ("7510201", half), (None, half), ("7510101", inside), ("7510101", far), ("7510101", half[:-9]),
            ("7510101", None), ("7510101", '{"type": "Point", "coordinates": [1, 1]}')]
    found, unreadable = shapes_by_district(spark.createDataFrame(rows, "code_grand_quartier string, geo_shape string"), clean)
    assert sorted(map(repr, map(tuple, found.collect()))) == sorted(map(repr, [
        ("7510201", half, "75102", 0.5, "75101", 0.5), (None, half, None, 0.0, "75101", 0.5),
        ("7510101", inside, "75101", 0.0, "75102", 1.0), ("7510101", far, "75101", 0.0, None, 0.0)]))
    assert unreadable.count() == 2


def test_neighbourhoods_of_the_tables(spark, small_dir):
    rows = jobs.rent_caps_by_boundary(spark, small_dir).collect()
    assert len(rows) > 80 and all(0 <= r.stated_share <= r.main_share <= 1 for r in rows)
    assert sum(r.main_district == r.stated_district for r in rows) > len(rows) * 0.8
