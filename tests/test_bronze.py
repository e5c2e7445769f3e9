"""Silver tables from landed files, typed exports and republished files. Odd cells are made up for the tests."""

from __future__ import annotations

import os
import tempfile
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from logis import jobs
from logis.functions.text import NULL_TOKENS
from logis.plans import audits, bronze, landing, republication
from logis.plans.sales import clean_sales
from logis.schemas import SALES_LINE_COLUMNS, SALES_RAW_COLUMNS
from logis.sources.tables import read_table

ODD_CELLS = [" outer ", 'say "hi"', "two\nlines", "cr\r\nlf", "a;b,c", "\\", '\\"', "'", "#x", "0x", "é ", "na", " NA", "NA", "", None, '""', "end\\"]
HOME = {"source_file": "b/dvf_2023.csv.gz", "nature_mutation": "Vente", "type_local": "Maison", "valeur_fonciere": "200000",
        "surface_reelle_bati": "50", "code_postal": "75001"}


def lines_of(spark, rows: list[dict]):
    return spark.createDataFrame([tuple(r.get(c) for c in SALES_LINE_COLUMNS) for r in rows], ", ".join(f"{c} string" for c in SALES_LINE_COLUMNS))


def files_of(spark, headers: dict):
    return spark.createDataFrame(list(headers.items()), "file_path string, header array<string>")


def from_bronze(spark, lines, files):
    folders = bronze.land_sales_by_layout(lines, files, tempfile.mkdtemp(prefix="bronze-"))
    return bronze.clean_sales_from_folders(spark, folders)


def rows_of(df) -> list[str]:
    return sorted(map(repr, map(tuple, df.collect())))


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_landed_sales_equal_raw_ones_without_what_the_files_lack(spark, request, folder):
    source = request.getfixturevalue(folder)
    lines, files = read_table(spark, source, "mutation_lines"), read_table(spark, source, "landing_files")
    headers = files.groupBy(F.col("file_path").alias("source_file")).agg(F.first("header").alias("header"))
    present = lambda c: F.col("header").isNull() | F.array_contains("header", c)
    masked = lines.join(headers, "source_file", "left").select("source_file", *[
        F.when(present(c) & ~F.col(c).isin(NULL_TOKENS), F.col(c)).alias(c) for c in SALES_RAW_COLUMNS])
    found = jobs.clean_sales_from_bronze(spark, source)
    assert rows_of(found) == rows_of(clean_sales(masked)) != []


def test_cells_survive_landing(spark):
    rows = [HOME | {"id_mutation": str(i), "adresse_nom_voie": cell} for i, cell in enumerate(ODD_CELLS)]
    found = {int(r.id_mutation): r.adresse_nom_voie for r in from_bronze(spark, lines_of(spark, rows), files_of(spark, {"x": None})).collect()}
    assert found == {i: None if cell in NULL_TOKENS else cell for i, cell in enumerate(ODD_CELLS)}


def test_filters_depend_on_which_files_have_the_column(spark):
    other = HOME | {"source_file": "b/dvf_2022.csv.gz", "nature_mutation": "Echange", "type_local": None}
    lines = lines_of(spark, [HOME, other])
    without = lambda *gone: [c for c in reversed(SALES_RAW_COLUMNS) if c not in gone]
    years = lambda headers: sorted(r.annee for r in from_bronze(spark, lines, files_of(spark, headers)).collect())
    both = [HOME["source_file"], other["source_file"]]
    assert years({both[0]: None, both[1]: without("nature_mutation", "type_local")}) == [2023]
    assert years(dict.fromkeys(both, without("nature_mutation", "type_local"))) == [2022, 2023]
    with pytest.raises(ValueError, match="code_postal"):
        years(dict.fromkeys(both, without("code_postal")))


def test_rebuilding_twice_gives_the_same_and_survives_a_broken_dataset(spark, small_dir):
    first = rows_of(jobs.rebuild_lake(spark, small_dir))
    assert len(first) == 6 and "None" not in "".join(first)
    partial = tempfile.mkdtemp(prefix="source-")
    for name in os.listdir(small_dir):
        if not name.startswith("rent_caps"):
            os.symlink(os.path.join(small_dir, name), os.path.join(partial, name))
    second = rows_of(jobs.rebuild_lake(spark, partial))
    assert set(first) - set(second) == {r for r in first if r.startswith("('rent'")}
    assert "('rent', None, None, None)" in second


def test_typed_exports_keep_text_and_report_lost_zeros(spark):
    raw = spark.createDataFrame([(cell, "0%d" % i if i % 5 else "7", "1.5" if i else None) for i, cell in enumerate(ODD_CELLS)],
                                "name string, code string, value string")
    types = audits.infer_types({"t": raw})
    known = {r.column_name: r.inferred_type for r in types.collect()}
    out = tempfile.mkdtemp(prefix="typed-")
    cells = landing.land_typed_export(spark, raw, known, out)
    assert rows_of(cells) == rows_of(raw)
    report = {r.column_name: r for r in audits.typing_effects({"t": cells}, types).collect()}
    assert (report["code"].column_type, report["code"].min_value, report["code"].max_value) == ("bigint", 1.0, 17.0)
    assert report["code"].zero_padded_cells == sum(i % 5 > 0 for i in range(len(ODD_CELLS)))
    assert (report["name"].column_type, report["name"].filled_cells, report["name"].min_value) == ("string", len(ODD_CELLS) - 2, None)
    typed = landing.scan_csv(spark, f"{out}/typed")
    assert {r.code for r in typed.collect()} == {str(i) if i % 5 else "7" for i in range(len(ODD_CELLS))}


def test_republication_changes_equal_a_plain_comparison(spark, odd_dir):
    lines, files = read_table(spark, odd_dir, "mutation_lines"), read_table(spark, odd_dir, "landing_files")
    # a third version from an unlisted file, and one landed at the same time as another
    more = lines.limit(60).withColumn("source_file", F.lit("a/dvf_2020.csv.gz")).withColumn("valeur_fonciere", F.lit("12,5"))
    lines = lines.union(more).union(more.withColumn("source_file", F.lit("b/dvf_2020.csv.gz")))
    landed = {r.file_path: r.landed_at for r in files.collect()}
    held: dict = defaultdict(lambda: defaultdict(set))
    for r in lines.collect():
        held[r.id_mutation][r.source_file].add(tuple(r[c] for c in SALES_RAW_COLUMNS))
    price = lambda rows: max((p for p in (to_price(r[SALES_RAW_COLUMNS.index("valeur_fonciere")]) for r in rows) if p is not None), default=None)
    expected = []
    for sale, versions in held.items():
        order = sorted(versions, key=lambda f: (landed.get(f) is not None, landed.get(f) or 0, f))
        for before, after in zip(order, order[1:]):
            a, b = versions[before], versions[after]
            expected.append((sale, after, before, len(b - a), len(a - b), price(a), price(b)))
    assert rows_of(republication.republication_changes(lines, files)) == sorted(map(repr, expected))
    assert any(row[3:5] == (0, 0) for row in expected) and any(row[3] for row in expected)


def to_price(text: str | None) -> float | None:
    try:
        return float(text.replace(",", "."))
    except (AttributeError, ValueError):
        return None
