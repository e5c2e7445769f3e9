"""Weighted word shingles: hashed runs of five words with counts and rarity weights."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logis.llm.hashing import blocks, hash_words, ngrams, window_starts

SIZE = 5
#: Shingles are counted in this many hashed buckets (a power of two), so the table of document
#: frequencies has the same size for any corpus.
BUCKET_BITS = 18


@dataclass
class Shingles:
    """Distinct shingles of several texts: text number (ascending), hash (ascending) and count."""

    text: np.ndarray
    hashes: np.ndarray
    count: np.ndarray

    def buckets(self) -> np.ndarray:
        return (self.hashes >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)


def shingles_of(column: pa.Array, size: int = SIZE) -> Shingles:
    """Shingles of every text; a text of fewer than ``size`` words has one, made of all of them."""
    words = hash_words(column)
    at = window_starts(words.bounds, size)
    text, hashes = words.text_of_word()[at], ngrams(words.hashes, size)[at] if len(at) else np.zeros(0, np.uint64)
    lengths = np.diff(words.bounds)
    short = np.flatnonzero((lengths > 0) & (lengths < size))
    if len(short):
        whole = [ngrams(words.hashes[words.bounds[i]:words.bounds[i + 1]], int(lengths[i]))[0] for i in short]
        text, hashes = np.concatenate([text, short]), np.concatenate([hashes, np.array(whole, np.uint64)])
    order = np.lexsort((hashes, text))
    text, hashes = text[order], hashes[order]
    first = np.flatnonzero(np.r_[True, (text[1:] != text[:-1]) | (hashes[1:] != hashes[:-1])][:len(text)])
    return Shingles(text[first], hashes[first], np.diff(np.r_[first, len(text)]))


def rarity(docs: DataFrame) -> np.ndarray:
    """log((documents + 1) / document frequency) per shingle bucket, over all of ``docs``.

    Tasks add up their own documents; the driver receives one number per bucket.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, texts = np.zeros(1 << BUCKET_BITS, np.int64), 0
        for batch in blocks(batches):
            found += np.bincount(shingles_of(batch.column("text")).buckets(), minlength=len(found))
            texts += len(batch)
        used = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(np.r_[used, -1]), pa.array(np.r_[found[used], texts])], ["bucket", "n"])

    counts = (docs.select("text").mapInArrow(count, "bucket long, n long")
              .groupBy("bucket").agg(F.sum("n").alias("n")).toArrow())
    bucket, n = counts["bucket"].to_numpy(), counts["n"].to_numpy()
    frequency = np.ones(1 << BUCKET_BITS)
    frequency[bucket[bucket >= 0]] = n[bucket >= 0]
    total = n[bucket < 0].sum() + 1
    return np.log(np.maximum(total / frequency, 1.05)).astype(np.float32)


def jaccard(a: Shingles, b: Shingles, weight_a: np.ndarray, weight_b: np.ndarray, texts: int) -> np.ndarray:
    """Weighted Jaccard similarity of text i of ``a`` with text i of ``b``: the sum of the lower
    weights over the sum of the higher ones; 0 where both are empty."""
    text, hashes = np.r_[a.text, b.text], np.r_[a.hashes, b.hashes]
    weight = np.r_[weight_a, weight_b].astype(float)
    order = np.lexsort((hashes, text))
    text, hashes, weight = text[order], hashes[order], weight[order]
    same = np.flatnonzero((text[1:] == text[:-1]) & (hashes[1:] == hashes[:-1]))
    shared = np.bincount(text[same], np.minimum(weight[same], weight[same + 1]), minlength=texts)
    either = np.bincount(text, weight, minlength=texts) - shared
    return np.divide(shared, either, out=np.zeros(texts), where=either > 0)
