"""Every job that has reference SQL returns the same rows as that SQL run by DuckDB."""

from __future__ import annotations

import pytest

from logis import jobs
from logis.plans import reference_sql
from tests.compare import duckdb_rows, same_rows, spark_rows

CASES = sorted(name[: -len("_SQL")].lower() for name in dir(reference_sql) if name.endswith("_SQL"))


@pytest.mark.parametrize("name", CASES)
@pytest.mark.parametrize("scale", ["mid_dir", "odd_dir"])
def test_job_matches_reference_sql(spark, request, name, scale):
    folder = request.getfixturevalue(scale)
    df = getattr(jobs, name)(spark, folder)
    cols, expected = duckdb_rows(folder, getattr(reference_sql, name.upper() + "_SQL"))
    assert df.columns == cols
    diff = same_rows(spark_rows(df), expected)
    assert diff is None, diff
