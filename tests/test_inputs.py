"""Missing, changed and impossible inputs of the sales jobs."""

from __future__ import annotations

from pyspark.sql import functions as F

from logis import jobs
from logis.plans.sales_analysis import rolling_price_index


def _copy(df, folder):
    df.write.parquet(f"{folder}/mutation_lines.parquet")
    return str(folder)


def test_a_source_without_sales_is_empty(spark, tmp_path):
    (tmp_path / "empty" / "mutation_lines.parquet").mkdir(parents=True)
    for folder in (tmp_path, tmp_path / "empty"):
        assert jobs.clean_sales(spark, str(folder)).isEmpty()
        assert jobs.land_sales_files(spark, str(folder)).isEmpty()
        assert jobs.export_silver_sales_parquet(spark, str(folder)).isEmpty()


def test_the_second_landing_finds_nothing_new(spark, small_dir, tmp_path):
    lines = spark.read.parquet(f"{small_dir}/mutation_lines.parquet")
    folder = _copy(lines, tmp_path)
    spark.read.parquet(f"{small_dir}/landing_files.parquet").write.parquet(f"{folder}/landing_files.parquet")
    assert jobs.land_sales_new_files(spark, folder).count() == lines.count()
    assert jobs.land_sales_new_files(spark, folder).isEmpty()


def test_a_year_without_kept_lines_leaves_the_export(spark, small_dir, tmp_path):
    lines = spark.read.parquet(f"{small_dir}/mutation_lines.parquet")
    before = jobs.export_silver_sales_parquet(spark, _copy(lines, tmp_path / "all"))
    of_2022 = F.col("source_file").contains("2022")
    spoilt = lines.withColumn("nature_mutation", F.when(~of_2022, F.col("nature_mutation")))
    after = jobs.export_silver_sales_parquet(spark, _copy(spoilt, tmp_path / "spoilt"))
    kept = before.where("annee != 2022").count()
    assert after.count() == kept < before.count()


def test_impossible_months_have_their_place(spark):
    rows = [("75101", "2021-01-05", 10.0), ("75101", "2021-12-05", 20.0), ("75101", "2021-13-05", 60.0), ("75101", "2020-01-31", 5.0)]
    clean = spark.createDataFrame(rows, "code_arrondissement string, date_mutation string, prix_m2 double")
    found = {r.month: (r.lines_12m, r.median_prix_m2_12m) for r in rolling_price_index(clean).collect()}
    assert found == {"2020-01": (1, 5.0), "2021-01": (1, 10.0), "2021-12": (2, 15.0), "2021-13": (2, 40.0)}


def test_the_model_follows_its_training_prices(spark, small_dir, tmp_path):
    lines = spark.read.parquet(f"{small_dir}/mutation_lines.parquet")
    mean = lambda folder: jobs.price_m2_model_score(spark, folder).agg(F.avg("predicted_prix_m2")).first()[0]
    first = mean(_copy(lines, tmp_path))
    dearer = F.when(F.col("source_file").contains("2024"), F.col("valeur_fonciere")).otherwise(
        (F.regexp_replace("valeur_fonciere", ",", ".").try_cast("double") * 2).cast("string"))
    lines.withColumn("valeur_fonciere", dearer).write.mode("overwrite").parquet(f"{tmp_path}/mutation_lines.parquet")
    assert mean(str(tmp_path)) > 1.5 * first
