"""Running every landing or cleaning job in turn, carrying on after a failure."""

from __future__ import annotations

import os
import shutil
import tempfile

from logis import jobs


def _folder_without(src: str, missing: str) -> str:
    dst = tempfile.mkdtemp(prefix="tables-")
    for name in os.listdir(src):
        if name != f"{missing}.parquet":
            shutil.copy(os.path.join(src, name), os.path.join(dst, name))
    return dst


def test_clean_all_datasets_reports_every_table(spark, small_dir):
    got = {r.silver_table: r for r in jobs.clean_all_datasets(spark, small_dir).collect()}
    assert set(got) == {"sales", "rent", "social", "population", "income", "boundaries"}
    assert got["sales"].row_count == jobs.clean_sales(spark, small_dir).count()
    assert got["rent"].row_count == jobs.clean_rent(spark, small_dir).count()
    assert got["boundaries"].row_count == jobs.clean_boundaries(spark, small_dir).count()
    assert [got[t].column_count for t in ("sales", "rent", "social", "population", "income", "boundaries")] == \
        [18, 14, 16, 4, 5, 4]


def test_a_failing_cleaning_does_not_stop_the_others(spark, small_dir):
    folder = _folder_without(small_dir, "iris_income")
    got = {r.silver_table: r for r in jobs.clean_all_datasets(spark, folder).collect()}
    assert got["income"].row_count is None and got["income"].column_count is None
    assert got["sales"].row_count > 0 and got["boundaries"].row_count > 0


def test_land_all_datasets(spark, small_dir):
    got = {r.dataset: r for r in jobs.land_all_datasets(spark, small_dir).collect()}
    assert set(got) == {"dvf", "loyers", "logements_sociaux", "population", "arrondissements"}
    assert all(r.ok for r in got.values())
    assert got["arrondissements"].landed_rows == 4 and got["arrondissements"].rejected == 2
    folder = _folder_without(small_dir, "rent_caps")
    failed = {r.dataset: r for r in jobs.land_all_datasets(spark, folder).collect()}
    assert not failed["loyers"].ok and failed["loyers"].landed_rows is None
    assert failed["dvf"].ok and failed["population"].ok
