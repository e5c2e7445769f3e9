"""Small DataFrame operators on invented rows."""

from __future__ import annotations

import pytest

from logis.operators import filters, ordering, profiling, projections, sets


@pytest.fixture()
def df(spark):
    return spark.createDataFrame(
        [("75001", "Vente", 5.0), ("75116", "vente", 0.0), (None, "Vente", 100.0), ("92100", None, 50.0)],
        "code string, nature string, x double")


def test_projections(df):
    with pytest.raises(ValueError, match="absent"):
        projections.select_columns(df, ["code", "absent"])
    assert projections.select_existing(df, ["x", "absent", "code"]).columns == ["x", "code"]
    assert projections.rename_columns(df, {"code": "c", "nope": "n"}).columns == ["c", "nature", "x"]
    out = projections.copy_column(projections.with_constant(df, "annee", 2021, "int"), "code", "c2")
    assert out.columns[-2:] == ["annee", "c2"] and out.first().annee == 2021
    assert projections.ensure_columns(df, ["code", "y"]).columns == ["code", "nature", "x", "y"]


def test_filters(df):
    assert filters.filter_prefix(df, "code", "75").count() == 2
    assert filters.filter_equals(df, "nature", "Vente").count() == 2
    assert filters.filter_equals_nocase(df, "nature", "VENTE").count() == 3
    assert filters.filter_in(df, "code", ["75001", "92100"]).count() == 2
    assert filters.drop_missing(df, ["code", "nature"]).count() == 2
    assert filters.filter_positive(df, ["x"]).count() == 3
    assert filters.filter_open_range(df, "x", 0, 100).count() == 2
    assert filters.filter_closed_range(df, "x", 0, 100).count() == 4
    assert filters.apply_if_present(df, "absent", lambda d: d.limit(0)).count() == 4


def test_ordering_union_and_shape(spark, df):
    rows = ordering.sort_rows(df, ["code"]).collect()
    assert [r.code for r in rows] == ["75001", "75116", "92100", None]
    assert ordering.preview(df, 2, order=["x"]).count() == 2
    other = spark.createDataFrame([("75002", 1.0)], "code string, x double")
    u = sets.union_by_name([df, other])
    assert u.count() == 5 and u.where("code = '75002'").first().nature is None
    assert sets.union_by_name([]) is None
    shape = profiling.table_shape(df, "t").first()
    assert (shape.table_name, shape.row_count, shape.column_count) == ("t", 4, 3)
