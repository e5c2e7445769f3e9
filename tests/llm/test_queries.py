"""The corpus queries over whole small tables."""

from __future__ import annotations

import pytest

from logis.llm import queries


def test_counts_and_spans_agree(spark, mid_dir):
    rows = queries.personal_data(spark, mid_dir).collect()
    assert sum(r.n_email for r in rows) == sum(r.spans.count("email:") for r in rows) > 0
    assert sum(r.n_phone for r in rows) == sum(r.spans.count("phone:") for r in rows) > 0
