"""File round trips: bronze CSV landing, header drift across yearly files and GeoJSON text."""

from __future__ import annotations

import gzip
import os
import tempfile

from pyspark.sql import functions as F

from logis.plans import landing
from logis.plans.sales import clean_sales
from logis.sources.csv import list_files, scan_csv, scan_files_by_header, sink_csv


def test_text_csv_round_trip_keeps_awkward_values(spark):
    rows = [("a,b", 'say "hi"', "two\nlines"), ("", None, "  padded  "), ("NA", "nd", "1,5")]
    df = spark.createDataFrame(rows, "x string, y string, z string")
    out = os.path.join(tempfile.mkdtemp(prefix="csv-"), "t")
    back = landing.land_text_export(spark, df, out)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(rows, key=repr)


def _write_gz(folder, name, header, rows):
    path = os.path.join(folder, name)
    with gzip.open(path, "wt", encoding="utf-8") as fh:
        fh.write(",".join(header) + "\n")
        for r in rows:
            fh.write(",".join(r) + "\n")
    return path


def test_header_drift_aligned_by_name(spark):
    folder = tempfile.mkdtemp(prefix="dvf-")
    cols = ["id_mutation", "date_mutation", "nature_mutation", "valeur_fonciere", "code_postal",
            "type_local", "surface_reelle_bati"]
    a = _write_gz(folder, "dvf_paris_2021.csv.gz", cols,
                  [["2021-1", "2020-12-31", "Vente", "\"100000,5\"", "75001", "Appartement", "50"]])
    reordered = list(reversed(cols))
    b = _write_gz(folder, "dvf_paris_2022.csv.gz", reordered,
                  [["40", "Maison", "75002", "200000", "Vente", "2022-01-02", "2022-1"]])
    missing = [c for c in cols if c != "type_local"]
    c = _write_gz(folder, "dvf_paris_2023.csv.gz", missing,
                  [["2023-1", "2023-03-03", "Vente", "300000", "75003", "60"]])
    files = list_files(spark, folder)
    assert [os.path.basename(p) for p in files] == ["dvf_paris_2021.csv.gz", "dvf_paris_2022.csv.gz",
                                                    "dvf_paris_2023.csv.gz"]
    headers = [(p, scan_csv(spark, p).columns) for p in files]
    lines = scan_files_by_header(spark, headers)
    got = {r.id_mutation: r for r in lines.collect()}
    assert got["2022-1"].code_postal == "75002" and got["2022-1"].surface_reelle_bati == "40"
    assert got["2023-1"].type_local is None
    assert {r.id_mutation: r.annee for r in got.values()} == {"2021-1": 2021, "2022-1": 2022, "2023-1": 2023}
    kept = clean_sales(lines).collect()
    assert sorted(r.id_mutation for r in kept) == ["2021-1", "2022-1"]  # the file without type_local drops
    assert a and b and c


def test_missing_folder_lists_nothing(spark):
    assert list_files(spark, os.path.join(tempfile.mkdtemp(), "absent")) == []
    assert scan_files_by_header(spark, []) is None


def test_sales_bronze_round_trip(spark, small_dir):
    lines = spark.read.parquet(f"{small_dir}/mutation_lines.parquet")
    out = os.path.join(tempfile.mkdtemp(prefix="bronze-"), "dvf")
    landing.write_sales_bronze(landing.sales_bronze_rows(lines), out)
    back = landing.read_sales_bronze(spark, out).drop("landed_file")
    expected = landing.sales_bronze_rows(lines).drop("landed_file")
    assert back.exceptAll(expected).isEmpty() and expected.exceptAll(back).isEmpty()
    years = sorted(d for d in os.listdir(out) if d.startswith("annee="))
    assert years == ["annee=2021", "annee=2022", "annee=2023", "annee=2024"]


def test_bad_file_name_fails_naming_it(spark):
    df = spark.createDataFrame([("bronze/dvf/dvf_paris.csv.gz",)], "source_file string")
    try:
        landing.check_sales_file_names(df)
    except ValueError as exc:
        assert "dvf_paris.csv.gz" in str(exc)
    else:
        raise AssertionError("expected a failure")


def test_plain_csv_sink_writes_header(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="sink-"), "t")
    sink_csv(spark.range(3).select(F.col("id").cast("string").alias("v")), out)
    assert sorted(r.v for r in scan_csv(spark, out).collect()) == ["0", "1", "2"]


def test_semicolon_export_with_bom_lands_as_comma_csv(spark):
    folder = tempfile.mkdtemp(prefix="export-")
    src = os.path.join(folder, "export.csv")
    # invented rows: a quoted field holding the separator, a doubled quote and a line break
    with open(src, "w", encoding="utf-8-sig") as fh:
        fh.write('geo_year;com_arm_code;com_arm_name\n')
        fh.write('2020;75101;"Paris; 1er ""centre""\nArdt"\n')
        fh.write('2021;75102;NA\n')
    back = landing.land_csv_file(spark, src, os.path.join(folder, "out"))
    assert back.columns == ["geo_year", "com_arm_code", "com_arm_name"]
    rows = sorted(map(tuple, back.collect()))
    assert rows == [("2020", "75101", 'Paris; 1er "centre"\nArdt'), ("2021", "75102", "NA")]
    from logis.sources.csv import null_tokens
    assert null_tokens(back).where("com_arm_name IS NULL").count() == 1


def test_geojson_files_are_read_whole(spark, small_dir):
    import pandas as pd

    from logis.plans.boundaries import reduce_features
    from logis.sources.geojson import explode_features, read_documents

    folder = tempfile.mkdtemp(prefix="geo-")
    body = pd.read_parquet(f"{small_dir}/boundary_docs.parquet").query("doc_id == 3").body.iloc[0]
    with open(os.path.join(folder, "arrondissements.geojson"), "w", encoding="utf-8") as fh:
        fh.write(body)
    feats = reduce_features(explode_features(read_documents(spark, folder)))
    assert feats.count() == 21


def test_clean_sales_from_yearly_files(spark):
    from logis.plans.sales import clean_sales_files

    folder = tempfile.mkdtemp(prefix="dvf-files-")
    cols = ["id_mutation", "date_mutation", "nature_mutation", "valeur_fonciere", "code_postal",
            "type_local", "surface_reelle_bati"]
    _write_gz(folder, "dvf_paris_2021.csv.gz", cols, [["2021-1", "2020-12-31", "Vente", "100000", "75001", "Maison", "50"]])
    _write_gz(folder, "dvf_paris_2022.csv.gz", list(reversed(cols)), [["40", "Appartement", "75002", "200000", "Vente", "2022-01-02", "2022-1"]])
    got = {r.id_mutation: (r.annee, r.prix_m2, r.code_arrondissement) for r in clean_sales_files(spark, folder).collect()}
    assert got == {"2021-1": (2021, 2000.0, "75001"), "2022-1": (2022, 5000.0, "75002")}
    assert clean_sales_files(spark, os.path.join(folder, "absent")) is None
