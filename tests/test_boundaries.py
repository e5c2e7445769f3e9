"""District boundary jobs against plain-Python computations over the same documents."""

from __future__ import annotations

import json
import math

import pandas as pd

from logis import jobs
from tests import brute


def _latest_features(folder):
    docs = pd.read_parquet(f"{folder}/boundary_docs.parquet")
    valid = []
    for r in docs.itertuples():
        if r.layer != "arrondissements":
            continue
        try:
            d = json.loads(r.body)
        except ValueError:
            continue
        if isinstance(d, dict) and isinstance(d.get("features"), list):
            valid.append((r.fetched_at, r.doc_id, d))
    return sorted(valid, key=lambda t: (t[0], t[1]))


def _reduce(features):
    out = {}
    for pos, f in enumerate(features):
        if "geometry" not in f or f["geometry"] is None:
            continue
        props = f.get("properties") or {}
        code = props["c_arinsee"] if "c_arinsee" in props else ""
        code = "None" if code is None else str(code).strip()
        name = props.get("l_ar", "") if "l_ar" in props else ""
        num = props.get("c_ar")
        out[pos] = (f["geometry"], code, name, None if num is None else int(num))
    return out


def test_clean_boundaries_matches_python(spark, mid_dir):
    expected = _reduce(_latest_features(mid_dir)[-1][2]["features"])
    got = {r.pos: r for r in jobs.clean_boundaries(spark, mid_dir).collect()}
    assert set(got) == set(expected)
    for pos, (geom, code, name, num) in expected.items():
        r = got[pos]
        assert json.loads(r.geometry) == geom
        assert (r.code_arrondissement, r.nom_arrondissement, r.numero_arrondissement) == (code, name, num)


def test_geometry_stats_match_python(spark, mid_dir):
    got = {r.pos: r for r in jobs.boundary_geometry_stats(spark, mid_dir).collect()}
    for pos, (geom, _, _, _) in _reduce(_latest_features(mid_dir)[-1][2]["features"]).items():
        polys = brute.polygons_of(json.dumps(geom))
        r = got[pos]
        assert r.polygons == len(polys)
        assert r.rings == sum(len(p) for p in polys)
        assert r.vertices == sum(len(ring) for p in polys for ring in p)
        area = sum(brute.ring_area(p[0]) - sum(brute.ring_area(h) for h in p[1:]) for p in polys)
        assert math.isclose(r.area_deg2, area, rel_tol=1e-9, abs_tol=1e-15)
        if polys:
            xs = [pt[0] for p in polys for ring in p for pt in ring]
            assert (r.min_lon, r.max_lon) == (min(xs), max(xs))
        else:
            assert r.min_lon is None


def test_point_assignment_matches_brute_force(spark, small_dir):
    feats = _reduce(_latest_features(small_dir)[-1][2]["features"])
    assigned = jobs.sales_assign_district_by_point(spark, small_dir).collect()
    assert assigned
    for r in assigned:
        holders = [code for (geom, code, _, _) in feats.values()
                   if any(brute.polygon_holds(r.longitude, r.latitude, p)
                          for p in brute.polygons_of(json.dumps(geom)))]
        assert r.point_district == (min(holders) if holders else None)


def test_point_check_counts_add_up(spark, small_dir):
    for r in jobs.sales_district_point_check(spark, small_dir).collect():
        assert r.inside_own + r.inside_other + r.outside_all == r.lines


def _shares_border(pa, pb, tol=1e-7):
    for ra in pa:
        for rb in pb:
            for i in range(len(ra) - 1):
                ax1, ay1, ax2, ay2 = ra[i][0], ra[i][1], ra[i + 1][0], ra[i + 1][1]
                length = math.hypot(ax2 - ax1, ay2 - ay1)
                if length == 0:
                    continue
                for j in range(len(rb) - 1):
                    bx1, by1, bx2, by2 = rb[j][0], rb[j][1], rb[j + 1][0], rb[j + 1][1]
                    dx, dy = ax2 - ax1, ay2 - ay1
                    d1 = abs(dx * (by1 - ay1) - dy * (bx1 - ax1)) / length
                    d2 = abs(dx * (by2 - ay2) - dy * (bx2 - ax2)) / length
                    if d1 > tol or d2 > tol:
                        continue
                    t1 = (dx * (bx1 - ax1) + dy * (by1 - ay1)) / length
                    t2 = (dx * (bx2 - ax1) + dy * (by2 - ay1)) / length
                    if min(length, max(t1, t2)) - max(0.0, min(t1, t2)) > tol:
                        return True
    return False


def test_adjacency_matches_brute_force(spark, small_dir):
    feats = _reduce(_latest_features(small_dir)[-1][2]["features"])
    polys = {pos: [ring for p in brute.polygons_of(json.dumps(g)) for ring in p] for pos, (g, *_r) in feats.items()}
    expected = {(a, b) for a in polys for b in polys if a < b and _shares_border(polys[a], polys[b])}
    got = {(r.pos_a, r.pos_b) for r in jobs.boundary_adjacency(spark, small_dir).collect()}
    assert got == expected
    assert expected  # the district layer has neighbours


def test_fetch_changes(spark, mid_dir):
    fetches = _latest_features(mid_dir)
    expected = set()
    for (_, prev_id, prev), (_, doc_id, cur) in zip(fetches, fetches[1:]):
        def keyed(d):
            out = {}
            for pos, v in sorted(_reduce(d["features"]).items()):
                out.setdefault(v[1], v)
            return out
        a, b = keyed(prev), keyed(cur)
        for code in set(a) | set(b):
            if code not in a:
                expected.add((doc_id, prev_id, code, "added"))
            elif code not in b:
                expected.add((doc_id, prev_id, code, "removed"))
            elif a[code][0] != b[code][0] or a[code][2:] != b[code][2:]:
                expected.add((doc_id, prev_id, code, "changed"))
    got = {tuple(r) for r in jobs.boundary_fetch_changes(spark, mid_dir).collect()}
    assert got == expected


def test_feature_lines_and_collection(spark, small_dir):
    lines = jobs.export_boundary_feature_lines(spark, small_dir).collect()
    clean = {r.pos: r for r in jobs.clean_boundaries(spark, small_dir).collect()}
    assert {r.pos for r in lines} == set(clean)
    for r in lines:
        f = json.loads(r.feature)
        assert f["type"] == "Feature"
        assert f["geometry"] == json.loads(clean[r.pos].geometry)
        assert set(f["properties"]) == {"code_arrondissement", "nom_arrondissement", "numero_arrondissement"}
    from logis.config import lake_path
    text = "".join(r.value for r in spark.read.text(lake_path(spark, "silver", "boundaries_geojson"),
                                                     wholetext=True).collect())
    doc = json.loads(text)
    assert doc["type"] == "FeatureCollection"
    assert len(doc["features"]) == len(clean)
