"""Graph, distance and approximate jobs against brute-force computations and their bounds."""

from __future__ import annotations

import math

import pandas as pd

from logis import jobs
from tests import brute
from tests.compare import duckdb_rows
from logis.plans import reference_sql


def test_parcel_chains_match_union_find(spark, mid_dir):
    lines = pd.read_parquet(f"{mid_dir}/mutation_lines.parquet", columns=["id_mutation", "id_parcelle"])
    nodes = set(lines.id_mutation)
    labels = brute.components(zip(lines.id_mutation, lines.id_parcelle), nodes)
    got = {r.id_mutation: r for r in jobs.parcel_resale_chains(spark, mid_dir).collect()}
    assert set(got) == nodes
    sizes = pd.Series(labels).value_counts()
    for node, label in labels.items():
        assert got[node].chain_id == label
        assert got[node].chain_sales == sizes[label]


def test_sales_near_programmes_brute_force(spark, small_dir):
    got = {r.id_programme: r for r in jobs.sales_near_social_programmes(spark, small_dir).collect()}
    progs = {r.id_programme: r for r in jobs._clean_social_distinct(spark, small_dir).collect()
             if r.latitude is not None and r.longitude is not None}
    sales = [r for r in jobs._clean_sales(spark, small_dir).collect()
             if r.latitude is not None and r.longitude is not None]
    assert set(got) == set(progs)
    for pid, p in progs.items():
        near = sorted(s.prix_m2 for s in sales
                      if brute.haversine(p.latitude, p.longitude, s.latitude, s.longitude) <= 300)
        assert got[pid].sales_lines_300m == len(near)
        if near:
            n = len(near)
            med = near[n // 2] if n % 2 else (near[n // 2 - 1] + near[n // 2]) / 2
            assert math.isclose(got[pid].median_prix_m2_300m, med, rel_tol=1e-12)
        else:
            assert got[pid].median_prix_m2_300m is None


def test_distinct_mutations_estimate_within_five_percent(spark, mid_dir):
    lines = pd.read_parquet(f"{mid_dir}/mutation_lines.parquet", columns=["code_postal", "source_file", "id_mutation"])
    lines["year"] = lines.source_file.str.extract(r"_(\d+)[^_/]*$")[0].astype(int)
    exact = lines.groupby(["code_postal", "year"], dropna=False).id_mutation.nunique()
    for r in jobs.sales_distinct_mutations_approx(spark, mid_dir).collect():
        key = (r.code_postal if r.code_postal is not None else float("nan"), r.year)
        true = exact.loc[key] if r.code_postal is not None else exact[exact.index.get_level_values(0).isna()].loc[(slice(None), r.year)].iloc[0]
        assert abs(r.distinct_sales_estimate - true) <= 0.05 * true


def test_quantiles_within_rank_bound(spark, mid_dir):
    clean = jobs._clean_sales(spark, mid_dir).select("code_arrondissement", "annee", "prix_m2").toPandas()
    clean["code_arrondissement"] = clean.code_arrondissement.fillna("<null>")
    groups = {k: sorted(g.prix_m2) for k, g in clean.groupby(["code_arrondissement", "annee"])}
    for r in jobs.sales_price_m2_quantiles_approx(spark, mid_dir).collect():
        vals = groups[(r.code_arrondissement or "<null>", r.annee)]
        n = len(vals)
        assert r.lines == n
        for p, q in [(0.25, r.q25), (0.5, r.q50), (0.75, r.q75), (0.9, r.q90)]:
            ranks = [i + 1 for i, v in enumerate(vals) if v == q]
            assert ranks and min(abs(k - p * n) for k in ranks) <= 0.01 * n + 1


def test_heavy_hitters_cover_frequent_streets(spark, mid_dir):
    _, rows = duckdb_rows(mid_dir, f"SELECT adresse_nom_voie, count(*) FROM ({reference_sql.CLEAN_SALES_SQL}) "
                                   "WHERE adresse_nom_voie IS NOT NULL GROUP BY 1")
    exact = dict(rows)
    n = sum(exact.values())
    got = {r.adresse_nom_voie: r.estimated_lines for r in jobs.sales_heavy_hitter_streets_approx(spark, mid_dir).collect()}
    assert len(got) <= 100
    for street, c in exact.items():
        if c > 0.01 * n:
            assert street in got
    for street, est in got.items():
        assert abs(est - exact[street]) <= 0.001 * n


def test_sample_is_reproducible_and_bounded(spark, mid_dir):
    a = jobs.sales_sample_per_district(spark, mid_dir)
    b = jobs.sales_sample_per_district(spark, mid_dir)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    clean = jobs._clean_sales(spark, mid_dir)
    totals = {r[0]: r[1] for r in clean.groupBy("code_arrondissement").count().collect()}
    taken = {r[0]: r[1] for r in a.groupBy("code_arrondissement").count().collect()}
    for code, n in totals.items():
        k = taken.get(code, 0)
        assert abs(k - 0.01 * n) <= 4 * math.sqrt(0.0099 * n) + 1
    assert a.columns == clean.columns


def _key(name):
    import re
    import unicodedata

    s = unicodedata.normalize("NFKD", name)
    s = "".join(ch for ch in s if not unicodedata.combining(ch)).upper()
    return re.sub(r"\s+", " ", s).strip()


def test_street_name_keys(spark, odd_dir):
    lines = pd.read_parquet(f"{odd_dir}/mutation_lines.parquet", columns=["adresse_nom_voie"])
    counts = lines.adresse_nom_voie.dropna().value_counts()
    got = {r.adresse_nom_voie: r for r in jobs.street_name_keys(spark, odd_dir).collect()}
    assert set(got) == set(counts.index)
    for name, r in got.items():
        assert r.line_count == counts[name]
        assert r.street_key == _key(name)
        assert _key(r.street_key) == r.street_key
    # names differing in case, accents or spacing share a key
    assert _key("  Rue de l'Église ") == _key("RUE DE L'EGLISE")


def test_components_follow_long_chains(spark):
    from logis.operators.graph import bipartite_components

    # an invented chain of 200 sales, each sharing a parcel with the next
    n = 200
    links = [(f"s{i:04d}", f"p{i}") for i in range(n)] + [(f"s{i + 1:04d}", f"p{i}") for i in range(n - 1)]
    links_df = spark.createDataFrame(links, "m string, p string")
    nodes = spark.createDataFrame([(f"s{i:04d}",) for i in range(n)] + [("lonely",)], "m string")
    got = {r.m: r.c for r in bipartite_components(links_df, nodes, "m", "p", label="c").collect()}
    assert set(got.values()) == {"s0000", "lonely"}
    assert sum(1 for v in got.values() if v == "s0000") == n
