"""Sorted cleaning outputs come back in key order, missing values last."""

from __future__ import annotations

import pytest

from logis import jobs


def _key(values):
    return tuple((v is None, v) for v in values)


@pytest.mark.parametrize("name,keys", [
    ("clean_rent", ["annee", "id_zone", "id_quartier"]),
    ("clean_social", ["annee", "code_arrondissement"]),
    ("clean_population", ["annee", "code_arrondissement"]),
])
def test_sorted_outputs(spark, odd_dir, name, keys):
    rows = getattr(jobs, name)(spark, odd_dir).collect()
    assert rows
    seq = [_key([r[k] for k in keys]) for r in rows]
    assert seq == sorted(seq)
