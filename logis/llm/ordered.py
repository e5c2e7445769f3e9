"""Digests of rows in order, and of conversation turns."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def turn_digest(role: Column, text: Column) -> Column:
    """Digest of 16 bytes that tells turns apart by role and text, neither of them null."""
    return F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary")))


def joined_sha256(rows: DataFrame, key: str, order: str, value: str, separator: str) -> DataFrame:
    """SHA-256 (lowercase hex) of the ``value`` texts of every ``key``, joined in the order of ``order``.

    Rows are streamed in sorted order, so a key of any size needs no more memory than another. The
    digest of a long series can only be taken from its start to its end: one task reads it.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, running = None, None
        for batch in batches:
            done: list[tuple] = []
            for k, v in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if running is None or k != current:
                    if running is not None:
                        done.append((current, running.hexdigest()))
                    current, running = k, hashlib.sha256()
                else:
                    v = separator + v
                running.update(v.encode())
            yield _batch(done, batch.schema.field(0).type)
        if running is not None:
            yield _batch([(current, running.hexdigest())], batch.schema.field(0).type)

    kind = rows.schema[key].dataType.simpleString()
    return (rows.select(key, order, value).repartition(key).sortWithinPartitions(key, order).select(key, value)
            .mapInArrow(digest, f"{key} {kind}, sha256 string"))


def _batch(rows: list[tuple], key_type: pa.DataType) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], key_type), pa.array([r[1] for r in rows], pa.string())],
                                      ["key", "sha256"])
