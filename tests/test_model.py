"""The price model beats the district-median baseline on the held-out latest year."""

from __future__ import annotations

from logis import jobs


def test_model_beats_baseline(spark, mid_dir):
    r = jobs.price_m2_model_train(spark, mid_dir).first()
    assert r.train_rows > 0 and r.test_rows > 0
    assert r.mae <= r.baseline_mae


def test_scores_are_positive_and_complete(spark, mid_dir):
    scored = jobs.price_m2_model_score(spark, mid_dir)
    latest = jobs._clean_sales(spark, mid_dir).where("annee = 2024")
    assert scored.count() == latest.count()
    assert scored.where("predicted_prix_m2 IS NULL OR predicted_prix_m2 <= 0").isEmpty()


def test_anomaly_flags_cover_every_sale(spark, small_dir):
    flags = jobs.sales_anomaly_flags(spark, small_dir)
    assert flags.count() == jobs._clean_sales(spark, small_dir).count()
    assert flags.where("is_anomaly").count() < flags.count() * 0.2


def test_location_clusters_partition_the_points(spark, small_dir):
    clusters = jobs.sale_location_clusters(spark, small_dir).collect()
    points = jobs._clean_sales(spark, small_dir).where("latitude IS NOT NULL AND longitude IS NOT NULL").count()
    assert sum(r.lines for r in clusters) == points
