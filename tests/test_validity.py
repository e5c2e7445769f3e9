"""Checks that do not depend on the partitioning of the input, and bodies that are no JSON."""

from __future__ import annotations

from logis.plans.sales_analysis import sample_per_district
from logis.sources.geojson import is_json, parse_feature_collection


def test_the_sample_does_not_depend_on_partitions(spark):
    rows = spark.range(20_000).selectExpr("id % 9000 as id", "cast(id % 7 as string) as district")
    samples = [sorted(map(tuple, sample_per_district(rows.repartition(n), 0.05).collect())) for n in (1, 2, 8)]
    assert samples[0] == samples[1] == samples[2] and 800 < len(samples[0]) < 1200


def test_text_after_the_document_makes_it_invalid(spark):
    bodies = ['{"features": []}', ' {"features": []}\n', '{"features": []} trailing', "502 Bad Gateway", "502", '"a b"', None,
              '{"features": []} {"x": 1}', '{"features": []} oops }', '1],[2', "", "null", '{"features": []}, 1', '[1, {"a": null}]']
    df = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "i int, body string")
    found = df.select("i", is_json("body").alias("json"), parse_feature_collection("body")["features"].alias("features")).orderBy("i").collect()
    assert [bool(r.json) for r in found] == [True, True, False, False, True, True, False,
                                            False, False, False, False, True, False, True]
    assert [r.features is not None for r in found] == [True, True] + [False] * 12
