"""Edge cases of the column functions and filters, on small invented values."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from logis.functions import (
    official_district_code,
    split_lat_lon,
    strip_text,
    to_int,
    to_long,
    to_number,
    to_number_comma,
    year_from_file_name,
)


def _one(spark, expr, values, type_name="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {type_name}")
    return [r[0] for r in df.select(expr(F.col("x")).alias("y")).collect()]


def test_decimal_comma_numbers(spark):
    got = _one(spark, to_number_comma, ["12,5", " 12.5 ", "1e3", "1,234", "1,234.5", "1 234", "nd", "1d", None,
                                        "nan", "0x1p3", "inf", "+5", "-.5"])
    assert got == [12.5, 12.5, 1000.0, 1.234, None, None, None, None, None, None, None, None, 5.0, -0.5]


def test_plain_numbers_do_not_repair_commas(spark):
    assert _one(spark, to_number, ["16,5", " 42 ", "7."]) == [None, 42.0, 7.0]


def test_integral_numbers(spark):
    assert _one(spark, to_int, ["2021.0", "2.5", "12,0", "nd", " 7 ", "1e10"]) == [2021, None, None, None, 7, None]
    assert _one(spark, lambda c: to_int(c, comma=True), ["12,0"]) == [12]
    assert _one(spark, to_long, ["1e10"]) == [10_000_000_000]


@pytest.mark.parametrize("text,expected", [
    ("48.8, 2.3", (48.8, 2.3)), ("48.8,", (48.8, None)), ("x,2.3", (None, 2.3)),
    ("48.8", (None, None)), ("48,8,2,3", (None, None)), (None, (None, None)),
    (" 48.8 ,\t2.3 ", (48.8, 2.3)),
])
def test_split_lat_lon(spark, text, expected):
    df = spark.createDataFrame([(text,)], "p string")
    lat, lon = split_lat_lon("p")
    assert tuple(df.select(lat, lon).first()) == expected


def test_official_district_code(spark):
    got = _one(spark, official_district_code, ["75001", "75020", "75116", "75021", "75000", "92100", None, "750011"])
    assert got == ["75101", "75120", "75116", None, None, None, None, None]


def test_year_from_file_name(spark):
    got = _one(spark, year_from_file_name, ["bronze/dvf/lot_007/dvf_paris_2023.csv.gz",
                                            "x/republication/dvf_paris_2024.csv.gz", "lot_1/dvf.csv.gz"])
    assert got == [2023, 2024, None]


def test_strip_text_unicode_space(spark):
    assert _one(spark, strip_text, ["  75101 \t", " a b "]) == ["75101", "a b"]
