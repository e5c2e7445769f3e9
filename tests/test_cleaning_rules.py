"""Cleaning rules on small invented rows (made up for the tests), including awkward ones."""

from __future__ import annotations

from logis.plans import income, population, rent, sales, social
from logis.schemas import RENT_RAW_COLUMNS, SALES_LINE_COLUMNS, SOCIAL_RAW_COLUMNS


def _sales_rows(spark, rows):
    full = [{c: r.get(c) for c in SALES_LINE_COLUMNS} for r in rows]
    return spark.createDataFrame(full, ", ".join(f"{c} string" for c in SALES_LINE_COLUMNS))


def _sale(v, a, nature="Vente", kind="Appartement", src="b/dvf/lot_0/dvf_paris_2021.csv.gz", **kw):
    return {"source_file": src, "id_mutation": "2021-1", "date_mutation": "2020-12-31",
            "nature_mutation": nature, "valeur_fonciere": v, "surface_reelle_bati": a,
            "type_local": kind, "code_postal": "75001", **kw}


def test_sales_price_bounds_and_kinds(spark):
    rows = [_sale("10000", "10"), _sale("500000", "10"), _sale("9999", "10"), _sale("500001", "10"),
            _sale("10000", "0"), _sale("0", "10"), _sale("-20000", "-10"), _sale("10000", "10", nature="vente"),
            _sale("10000", "10", nature="Vente terrain à bâtir"), _sale("10000", "10", nature=None),
            _sale("10000", "10", kind="Dépendance"), _sale("10000", "10", kind=None),
            _sale("10000,0", "10"), _sale("10000", "10")]
    df = _sales_rows(spark, rows)
    kept = sales.clean_sales(df).collect()
    assert sorted(r.prix_m2 for r in kept) == [1000.0, 1000.0, 1000.0, 50000.0]
    assert {r.annee for r in kept} == {2021}  # from the file name, not the 2020 date
    assert all(r.code_arrondissement == "75001" for r in kept)
    rejected = sales.rejected_sales(df).collect()
    assert len(rejected) + len(kept) == len(rows)
    reasons = sorted(r.reason for r in rejected)
    assert reasons == sorted(["price_m2_out_of_range"] * 2 + ["not_positive"] * 3 + ["not_sale"] * 3
                             + ["not_home"] * 2 + ["missing_value"] * 0)


def test_sales_missing_column_is_null(spark):
    df = _sales_rows(spark, [_sale("10000", "10")]).drop("surface_terrain", "longitude")
    out = sales.clean_sales(df)
    assert out.columns == sales.SILVER_SALES_COLUMNS
    assert out.first().longitude is None


def _rent(**kw):
    base = {c: None for c in RENT_RAW_COLUMNS}
    base.update({"annee": "2024", "id_zone": "1", "id_quartier": "2", "nom_quartier": "Q", "piece": "1",
                 "epoque": "Avant 1946", "meuble_txt": "meublé", "ref": "25,5", "max": "30", "min": "18",
                 "ville": "PARIS", "code_grand_quartier": "7510102", "geo_point_2d": "48.85, 2.35"})
    base.update(kw)
    return base


def test_rent_city_range_and_order(spark):
    rows = [_rent(ville="Paris "), _rent(ville=None), _rent(ville="paris", ref="0"), _rent(ref="100"),
            _rent(ref="0.1", id_zone=None), _rent(ref="99.9", id_zone="3"), _rent(annee="nd"),
            _rent(max=None), _rent(geo_point_2d="x, 2.35")]
    df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in RENT_RAW_COLUMNS))
    kept = rent.clean_rent(df).collect()
    assert [r.loyer_reference_m2 for r in kept] == [25.5, 99.9, 0.1]  # null zone sorts last
    assert kept[0].latitude is None and kept[0].longitude == 2.35
    assert len(rent.rejected_rent(df).collect()) + len(kept) == len(rows)


def test_social_codes_and_counts(spark):
    def row(**kw):
        base = {c: None for c in SOCIAL_RAW_COLUMNS}
        base.update({"id_livraison": "P1", "ville": "Paris", "annee": "2020", "nb_logmt_total": "12",
                     "code_postal": "75013"})
        base.update(kw)
        return base
    rows = [row(code_postal="75013 CEDEX"), row(code_postal="75001.0"), row(code_postal="92100"),
            row(nb_logmt_total="12,0"), row(nb_logmt_total="12.0"), row(geo_point_2d="48.85")]
    df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in SOCIAL_RAW_COLUMNS))
    got = social.clean_social(df).collect()
    assert sorted(r.code_arrondissement for r in got) == ["75001", "75013", "75013", "75013"]
    assert all(r.nb_logements_total == 12 for r in got)
    assert [(r.latitude, r.longitude) for r in got if r.latitude is None] == [(None, None)] * 4


def test_population_and_income_parsing(spark):
    pop = spark.createDataFrame(
        [("2020", "75101", "Paris 1er", "16,5"), ("2020", "75101", "Paris 1er", " 16545 "),
         ("2020", "75056", "Paris", "2000000"), (None, "75102", "Paris 2e", "20000")],
        "geo_year string, com_arm_code string, com_arm_name string, com_arm_pop_mun string")
    assert [tuple(r) for r in population.clean_population(pop).collect()] == [("75101", "Paris 1er", 16545, 2020)]
    inc = spark.createDataFrame([("751010101", "33800", "ns"), ("751010102", "ns", "12,5"), ("920010101", "1", "1")],
                                "IRIS string, DEC_MED21 string, DEC_TP6021 string")
    assert [tuple(r) for r in income.clean_income(inc).collect()] == [("751010101", 33800.0, None, "75101", 2021)]
