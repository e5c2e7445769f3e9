"""Restartable, incremental and streaming jobs: stops, restarts and repeated runs."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from logis.plans import landing, landing_incremental, upsert
from logis.plans.sales import clean_sales
from logis.streaming import sales_stream


def _same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_upsert_file_by_file_equals_all_at_once(spark, small_dir):
    lines = spark.read.parquet(f"{small_dir}/mutation_lines.parquet")
    manifest = spark.read.parquet(f"{small_dir}/landing_files.parquet")
    order = [r.file_path for r in manifest.where("dataset = 'dvf'").orderBy("landed_at").collect()]
    one_by_one = tempfile.mkdtemp(prefix="upsert-") + "/t"
    for path in order:
        upsert.merge_sales(spark, lines.where(F.col("source_file") == path), manifest, one_by_one)
    together = tempfile.mkdtemp(prefix="upsert-") + "/t"
    all_at_once = upsert.merge_sales(spark, lines, manifest, together)
    expected = sorted(map(tuple, all_at_once.collect()), key=repr)
    step_rows = spark.read.parquet(one_by_one).select(*upsert.OUTPUT_COLUMNS).collect()
    assert sorted(map(tuple, step_rows), key=repr) == expected
    # each sale's lines come from one file only
    per_sale = all_at_once.groupBy("id_mutation").agg(F.countDistinct("source_file").alias("n"))
    assert per_sale.where("n > 1").isEmpty()
    again = upsert.merge_sales(spark, lines, manifest, together)
    assert sorted(map(tuple, again.collect()), key=repr) == expected


def test_merging_a_yearly_file_leaves_other_years_alone(spark, small_dir):
    lines = spark.read.parquet(f"{small_dir}/mutation_lines.parquet")
    manifest = spark.read.parquet(f"{small_dir}/landing_files.parquet")
    table = tempfile.mkdtemp(prefix="upsert-") + "/t"
    upsert.merge_sales(spark, lines, manifest, table)

    def files_by_year():
        years = [d for d in os.listdir(table) if d.startswith("sale_year=")]
        return {y: {os.path.join(at, f) for at, _, names in os.walk(f"{table}/{y}") for f in names} for y in years}

    before = files_by_year()
    upsert.merge_sales(spark, lines.where("source_file like '%2024%' and id_mutation like '2024-%'"), manifest, table)
    after = files_by_year()
    assert len(before) > 1 and {y for y in before if before[y] != after[y]} == {"sale_year=2024"}


def test_new_files_land_once(spark, small_dir):
    lines = spark.read.parquet(f"{small_dir}/mutation_lines.parquet")
    manifest = spark.read.parquet(f"{small_dir}/landing_files.parquet")
    store = tempfile.mkdtemp(prefix="store-")
    first = landing_incremental.land_new_sales_files(spark, lines, manifest, store)
    expected = landing.sales_bronze_rows(lines).drop("landed_file")
    assert _same(first, expected)
    second = landing_incremental.land_new_sales_files(spark, lines, manifest, store)
    assert second.isEmpty()
    record = spark.read.parquet(f"{store}/_landed_files")
    assert record.count() == manifest.where("dataset = 'dvf'").count()
    assert _same(landing.read_sales_bronze(spark, f"{store}/dvf").drop("landed_file"), expected)


def test_streams_survive_restart_without_repeats(spark, small_dir):
    lines = spark.read.parquet(f"{small_dir}/mutation_lines.parquet")
    src = tempfile.mkdtemp(prefix="stream-src-")
    files = sorted(r[0] for r in lines.select("source_file").distinct().collect())
    lines.where(F.col("source_file").isin(files[:2])).write.mode("append").parquet(src)
    base = tempfile.mkdtemp(prefix="stream-out-")
    schema = lines.schema

    def run():
        stream = sales_stream.read_lines_stream(spark, src, schema)
        a = sales_stream.clean_sales_stream(spark, stream, f"{base}/clean", f"{base}/clean_ckpt")
        stream = sales_stream.read_lines_stream(spark, src, schema)
        b = sales_stream.dedup_stream(spark, stream, f"{base}/dedup", f"{base}/dedup_ckpt")
        stream = sales_stream.read_lines_stream(spark, src, schema)
        c = sales_stream.daily_counts_stream(spark, stream, f"{base}/days", f"{base}/days_ckpt")
        return a, b, c

    run()
    lines.where(~F.col("source_file").isin(files[:2])).write.mode("append").parquet(src)
    a, b, c = run()
    assert _same(a, clean_sales(lines))
    assert _same(b, lines.distinct())
    expected_days = clean_sales(lines).groupBy("code_arrondissement", "date_mutation").agg(
        F.count(F.lit(1)).alias("lines"), F.countDistinct("id_mutation").alias("sales"))
    assert _same(c, expected_days)
