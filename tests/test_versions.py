"""Versions of the silver sales table: stops, restarts, new files and readers in between."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from logis.plans import versions
from logis.plans.sales import clean_sales


def same(a, b) -> bool:
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def register(spark, folder):
    return [spark.read.parquet(f"{folder}/{name}.parquet") for name in ("mutation_lines", "landing_files")]


def changes(spark, table) -> list[tuple]:
    return sorted(tuple(r) for r in versions.version_changes(spark, table).collect())


def test_a_stopped_run_goes_on_with_the_next_file(spark, small_dir):
    lines, landed = register(spark, small_dir)
    whole, stopped = (tempfile.mkdtemp(prefix="versions-") for _ in range(2))
    versions.apply_files(spark, lines, landed, whole)
    folder, staged = versions.stage_files(spark, lines, landed, stopped)
    for version in staged[:2]:
        versions.publish_version(spark, stopped, folder, version)
    # readers see the second version as a whole, though lines of later files are already written
    assert same(versions.read_version(spark, stopped), versions.read_version(spark, whole, 2))
    assert changes(spark, stopped) == [r for r in changes(spark, whole) if r[1] <= 2]
    _, rest = versions.stage_files(spark, lines, landed, stopped)
    assert rest == staged[2:]
    versions.apply_files(spark, lines, landed, stopped)
    assert changes(spark, stopped) == changes(spark, whole)
    assert same(versions.read_version(spark, stopped), versions.read_version(spark, whole))
    versions.apply_files(spark, lines, landed, stopped)  # nothing is left to apply
    assert changes(spark, stopped) == changes(spark, whole)


def test_versions_hold_the_clean_lines_of_each_sales_last_file(spark, small_dir):
    lines, landed = register(spark, small_dir)
    table = tempfile.mkdtemp(prefix="versions-")
    versions.apply_files(spark, lines, landed, table)
    order = [r[0] for r in sorted(changes(spark, table), key=lambda r: r[1])]
    for count in (1, len(order)):
        known = lines.where(F.col("source_file").isin(order[:count])).withColumn(
            "place", F.array_position(F.array(*map(F.lit, order)), F.col("source_file")))
        last = known.groupBy("id_mutation").agg(F.max("place").alias("place"))
        assert same(versions.read_version(spark, table, count), clean_sales(known.join(last, ["id_mutation", "place"])))


def test_republished_sales_count_only_what_changed(spark):
    # made-up sales lines
    home = lambda file, sale, price: (file, sale, "Vente", "Maison", str(price), "100")
    rows = [home("a_2024.csv", "1", 200000), home("a_2024.csv", "1", 200000), home("a_2024.csv", "2", 300000), home("a_2024.csv", "3", 400000),
            home("b_2024.csv", "1", 200000), home("b_2024.csv", "2", 310000), home("b_2024.csv", "3", 1), home("c_2024.csv", "2", 310000)]
    lines = spark.createDataFrame(rows, "source_file string, id_mutation string, nature_mutation string, type_local string, "
                                        "valeur_fonciere string, surface_reelle_bati string")
    landed = spark.createDataFrame([("b_2024.csv", 2), ("c_2024.csv", 3)], "file_path string, at int").select(
        "file_path", F.timestamp_seconds("at").alias("landed_at"))
    table = tempfile.mkdtemp(prefix="versions-")
    versions.apply_files(spark, lines, landed, table)
    assert changes(spark, table) == [("a_2024.csv", 1, 4, 4, 0), ("b_2024.csv", 2, 2, 1, 3), ("c_2024.csv", 3, 2, 0, 0)]
