"""Comparables, price index and legal rents against plain versions. Small inputs are made up for the tests."""

from __future__ import annotations

import datetime
import json
import math
import random
import statistics

import numpy as np
import pytest

from logis import jobs
from logis.plans import price_index, spatial
from logis.schemas import SILVER_SALES_SCHEMA

FIELDS = [f.split()[0] for f in SILVER_SALES_SCHEMA.split(", ")]


def silver(spark, rows: list[dict]):
    return spark.createDataFrame([tuple(r.get(f) for f in FIELDS) for r in rows], SILVER_SALES_SCHEMA)


def metres(a, b) -> float:
    lat1, lon1, lat2, lon2 = map(math.radians, (a["latitude"], a["longitude"], b["latitude"], b["longitude"]))
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return 2 * 6371008.8 * math.asin(math.sqrt(h))


def day(text):
    try:
        return datetime.date.fromisoformat(text) if text and len(text) == 10 else None
    except ValueError:
        return None


def compare_all(rows: list[dict]) -> dict:
    distinct = {tuple(r.get(f) for f in FIELDS): r for r in rows}.values()
    count: dict = {}
    for r in distinct:
        count[r["id_mutation"]] = count.get(r["id_mutation"], 0) + 1
    homes = [r for r in distinct if count[r["id_mutation"]] == 1 and r.get("longitude") is not None
             and r.get("latitude") is not None and day(r["date_mutation"])]
    result = {}
    for h in homes:
        near = sorted((metres(h, c), c["prix_m2"]) for c in homes if c is not h and c["type_local"] == h["type_local"]
                      and h["surface_reelle_bati"] * 0.8 <= c["surface_reelle_bati"] <= h["surface_reelle_bati"] * 1.2
                      and 1 <= (day(h["date_mutation"]) - day(c["date_mutation"])).days <= 365)[:5]
        result[h["id_mutation"]] = (h["prix_m2"], len(near), near[-1][0] if near else None,
                                    statistics.median(p for _, p in near) if near else None)
    return result


def made_up_sales() -> list[dict]:
    rng = random.Random(1)
    rows = []
    for i in range(500):
        town = rng.choice([(48.85, 2.35, 0.03), (48.85, 2.35, 0.001), (43.3, 5.4, 0.5), (-21.1, 179.99, 0.02)])
        lat, lon = town[0] + rng.uniform(-1, 1) * town[2], town[1] + rng.uniform(-1, 1) * town[2]
        rows.append({"id_mutation": str(i), "type_local": rng.choice(["Appartement", "Appartement", "Maison"]),
                     "surface_reelle_bati": float(rng.choice([20, 24, 25, 30, 80, 100, 120, 900])),
                     "prix_m2": float(rng.randint(1000, 1100)), "latitude": lat, "longitude": (lon + 180) % 360 - 180,
                     "date_mutation": str(datetime.date(2021, 1, 1) + datetime.timedelta(rng.randint(0, 1000)))})
    rows += [dict(rows[i], id_mutation=f"twin {i}") for i in range(40)]  # ties in distance
    rows += [dict(rows[5]), dict(rows[6], prix_m2=5000.0), dict(rows[7], id_mutation="x", date_mutation="2021-02-30"),
             dict(rows[8], id_mutation="y", latitude=None), dict(rows[9], id_mutation="z", date_mutation=None)]
    return rows


def same(found, expected) -> bool:
    return all(a == b if a is None or b is None else a == pytest.approx(b, rel=1e-9, abs=1e-6) for a, b in zip(found, expected))


def test_index_equals_a_dense_fit(spark, small_dir):
    sales = jobs._clean_sales(spark, small_dir)
    rows = [r for r in sales.collect() if day(r.date_mutation)]
    quarter = lambda r: f"{r.date_mutation[:4]}-Q{(int(r.date_mutation[5:7]) + 2) // 3}"
    names = sorted({quarter(r) for r in rows})
    others = sorted({("d", r.code_arrondissement) for r in rows} | {("t", r.type_local) for r in rows}, key=str)
    x = np.zeros((len(rows), len(names) + len(others) + 1))
    for i, r in enumerate(rows):
        for column in (names.index(quarter(r)), len(names) + others.index(("d", r.code_arrondissement)),
                       len(names) + others.index(("t", r.type_local))):
            x[i, column] = 1
        x[i, -1] = math.log(r.surface_reelle_bati)
    fit = np.linalg.lstsq(x, np.log([r.prix_m2 for r in rows]), rcond=None)[0]
    found = {r.quarter: r for r in price_index.hedonic_index(sales).collect()}
    assert sorted(found) == names and sum(r.lines for r in found.values()) == len(rows)
    for i, name in enumerate(names):
        assert found[name].price_index == pytest.approx(100 * math.exp(fit[i] - fit[0]), rel=1e-6)


def test_index_of_quarters_without_a_link_is_null(spark):
    home = lambda date, district, area, price: {"id_mutation": "1", "date_mutation": date, "code_arrondissement": district,
                                                "type_local": "Maison", "surface_reelle_bati": area, "prix_m2": price}
    rows = [home("2021-01-05", "1", 50.0, 2000.0), home("2021-02-05", "1", 90.0, 2500.0), home("2021-05-05", "1", 60.0, 4000.0),
            home("2021-08-05", None, 60.0, 4000.0), home("2021-11-05", None, 70.0, 3000.0), home("2021-11-31", "1", 70.0, 1.0)]
    found = {r.quarter: (r.lines, r.price_index) for r in price_index.hedonic_index(silver(spark, rows)).collect()}
    assert found["2021-Q1"] == (2, pytest.approx(100))
    assert found["2021-Q2"][1] is not None
    assert [found[q] for q in ("2021-Q3", "2021-Q4")] == [(1, None), (1, None)]
    assert price_index.hedonic_index(silver(spark, [])).count() == 0


def test_legal_rents_of_hand_made_quarters(spark):
    square = lambda x, hole=None: json.dumps({"type": "Polygon", "coordinates": [
        [[x, 0], [x + 2, 0], [x + 2, 2], [x, 2], [x, 0]], *([hole] if hole else [])]})
    hole = [[0.5, 0.5], [1.5, 0.5], [1.5, 1.5], [0.5, 1.5], [0.5, 0.5]]
    quarters = spark.createDataFrame([(0, 20, square(0, hole)), (1, 10, square(2))], "pos int, code_quartier long, geometry string")
    caps = spark.createDataFrame([(20, 2022, 4, 30.0), (20, 2022, 4, 25.0), (10, 2022, 1, 40.0)],
                                 "code_quartier long, annee int, nombre_pieces int, loyer_max_m2 double")
    home = lambda i, x, y, rooms, year=2022: {"id_mutation": i, "longitude": x, "latitude": y, "annee": year,
                                              "nombre_pieces_principales": rooms, "surface_reelle_bati": 10.0}
    rows = [home("many rooms", 0.2, 0.2, 7), home("in the hole", 1.0, 1.0, 4), home("on the border", 2.0, 1.0, 1),
            home("other year", 0.2, 0.2, 4, 2020), home("no rooms", 0.2, 0.2, None), home("no place", None, 1.0, 4), home("many rooms", 0.2, 0.2, 7)]
    found = sorted((r.id_mutation, r.code_quartier, r.lowest_max_rent, r.highest_max_rent)
                   for r in spatial.legal_rent_range(silver(spark, rows), caps, quarters).collect())
    assert found == sorted([("many rooms", 20, 250.0, 300.0), ("many rooms", 20, 250.0, 300.0), ("in the hole", None, None, None),
                            ("on the border", 10, 400.0, 400.0), ("other year", 20, None, None), ("no rooms", 20, None, None),
                            ("no place", None, None, None)])
