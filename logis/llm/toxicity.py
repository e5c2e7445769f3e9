"""Toxic text: a factorization machine over hashed terms.

A text is the set of its hashed terms: words, and the first letters of longer words, which stand
for a word's inflected forms. The machine adds up a weight per term and, for every pair of terms
present, the product of their factors, so two terms can mean more (or less) together than each
alone. It is fitted on a bounded sample of labelled documents and scores every document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logis.llm.hashing import blocks, hash_words

TERM_BITS = 18
#: Labelled documents the machine is fitted on, at most.
TRAINING_SAMPLE = 12_000
FACTORS = 4
EPOCHS = 60
PENALTY = 1e-5
THRESHOLD = 0.3
#: Letters that stand for a longer word's family.
STEM = 4


@dataclass
class Terms:
    """Distinct terms of several texts: text number (ascending) and term number."""

    text: np.ndarray
    term: np.ndarray


def terms_of(column: pa.Array) -> Terms:
    """Hashed terms of every text, upper and lower case alike; signs around words do not count."""
    plain = pc.replace_substring_regex(pc.utf8_lower(column.cast(pa.large_string()).fill_null("")), r"[^\pL\pN]+", " ")
    stems = pc.replace_substring_regex(plain, rf"([^ ]{{{STEM}}})[^ ]+", r"\1")
    text, term = [], []
    for kind, texts in enumerate((plain, stems)):
        words = hash_words(texts)
        text.append(words.text_of_word())
        term.append((words.hashes + np.uint64(kind) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - TERM_BITS))
    both = np.unique(np.concatenate(text).astype(np.int64) << TERM_BITS | np.concatenate(term).astype(np.int64))
    return Terms(both >> TERM_BITS, both & ((1 << TERM_BITS) - 1))


@dataclass
class FactorizationMachine:
    bias: float
    weight: np.ndarray
    factors: np.ndarray

    def score(self, terms: Terms, texts: int) -> np.ndarray:
        """Probability that each text is toxic."""
        total = self.bias + np.bincount(terms.text, self.weight[terms.term], minlength=texts)
        for v in self.factors:
            x = v[terms.term]
            total += 0.5 * (np.bincount(terms.text, x, minlength=texts) ** 2 - np.bincount(terms.text, x * x, minlength=texts))
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def _ratio(seen: np.ndarray, bad: np.ndarray, share: float) -> np.ndarray:
    """Log-likelihood ratio of ``bad`` toxic ones among ``seen`` documents, where ``share`` is usual."""
    part = lambda n, expected: n * np.log(np.where(n > 0, n, 1) / np.maximum(expected, 1e-12))
    return 2 * (part(bad, seen * share) + part(seen - bad, seen * (1 - share)))


def _telling(terms: Terms, toxic: np.ndarray) -> np.ndarray:
    """Terms whose toxic and other documents are shared out in a way that chance would hardly give
    any of all the terms (log-likelihood ratio test), and terms that are as telling among the
    documents of such a term, though neutral alone. The rest would only be learnt by heart."""
    size = 1 << TERM_BITS
    seen = np.bincount(terms.term, minlength=size).astype(float)
    bad = np.bincount(terms.term, toxic[terms.text], minlength=size)
    tests = max(2, (seen > 1).sum())
    alone = np.flatnonzero(_ratio(seen, bad, toxic.mean()) >= 2 * np.log(tests))
    chosen = np.zeros(size, bool)
    chosen[alone] = True
    by_term = np.argsort(terms.term, kind="stable")
    ends = np.r_[0, np.cumsum(seen).astype(np.int64)]
    bounds = np.searchsorted(terms.text, np.arange(len(toxic) + 1))
    for term in alone:
        texts = terms.text[by_term[ends[term]:ends[term + 1]]]
        share = toxic[texts].mean()
        if 0 < share < 1:
            length = bounds[texts + 1] - bounds[texts]
            at = np.repeat(bounds[texts] - np.cumsum(length) + length, length) + np.arange(length.sum())
            other, place = np.unique(terms.term[at], return_inverse=True)
            ratio = _ratio(np.bincount(place).astype(float), np.bincount(place, np.repeat(toxic[texts], length)), share)
            chosen[other[ratio >= 2 * np.log(tests * len(alone))]] = True
    return np.flatnonzero(chosen)


def fit(terms: Terms, toxic: np.ndarray, epochs: int = EPOCHS, factors: int = FACTORS) -> FactorizationMachine:
    """Fit by gradient descent with step sizes of their own per weight (Adam), pulling unneeded
    weights to zero. Only telling terms carry weights. Without documents, or with one label only, every text gets the share of
    toxic ones (smoothed)."""
    n, size = len(toxic), 1 << TERM_BITS
    share = (toxic.sum() + 0.5) / (n + 1)
    rng = np.random.default_rng(5)
    machine = FactorizationMachine(float(np.log(share / (1 - share))), np.zeros(size), np.zeros((factors, size)))
    if not 0 < toxic.sum() < n or not len(used := _telling(terms, toxic)):
        return machine
    place = np.full(size, -1)
    place[used] = np.arange(len(used))
    column = place[terms.term]
    text, column = terms.text[column >= 0], column[column >= 0]
    # rows: the linear weight, then the factors
    value = np.vstack([np.zeros(len(used)), rng.normal(0, 0.01, (factors, len(used)))])
    first, second = np.zeros_like(value), np.zeros_like(value)
    for epoch in range(1, epochs + 1):
        sums = [np.bincount(text, v[column], minlength=n) for v in value]
        squares = [np.bincount(text, v[column] ** 2, minlength=n) for v in value[1:]]
        total = machine.bias + sums[0] + sum(0.5 * (s * s - q) for s, q in zip(sums[1:], squares))
        error = (1 / (1 + np.exp(-np.clip(total, -30, 30))) - toxic) / n
        slope = np.bincount(column, error[text], minlength=len(used))
        gradient = np.vstack([slope, *[np.bincount(column, (error * s)[text], minlength=len(used)) - v * slope
                                       for s, v in zip(sums[1:], value[1:])]])
        gradient += PENALTY * value
        first, second = 0.9 * first + 0.1 * gradient, 0.99 * second + 0.01 * gradient ** 2
        step = np.array([0.3] + [0.02] * factors)[:, None]
        value -= step * (first / (1 - 0.9 ** epoch)) / (np.sqrt(second / (1 - 0.99 ** epoch)) + 1e-4)
        machine.bias -= 0.5 * error.sum()
    machine.weight[used], machine.factors[:, used] = value[0], value[1:]
    return machine


def train(docs: DataFrame, labels: DataFrame, sample: int = TRAINING_SAMPLE) -> FactorizationMachine:
    """Fit on the labelled documents (``labels``: doc_id, toxic), at most ``sample`` of them,
    picked by a hash of the id. Labels without a document, or null, do not count."""
    picked = (labels.where(F.col("toxic").isNotNull()).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            terms = terms_of(batch.column("text"))
            ends = np.searchsorted(terms.text, np.arange(len(batch) + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("toxic"), pa.ListArray.from_arrays(pa.array(ends), pa.array(terms.term.astype(np.int32)))],
                ["toxic", "terms"])

    found = (docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("text", F.col("toxic").cast("int"))
             .mapInArrow(find, "toxic int, terms array<int>").toArrow().combine_chunks())
    if not len(found):
        return fit(Terms(np.zeros(0, np.int64), np.zeros(0, np.int64)), np.zeros(0))
    lists = found["terms"].combine_chunks()
    text = np.repeat(np.arange(len(found)), np.asarray(pc.list_value_length(lists)))
    return fit(Terms(text, lists.flatten().to_numpy()), found["toxic"].to_numpy().astype(float))


def score_toxicity(docs: DataFrame, machine: FactorizationMachine, threshold: float = THRESHOLD) -> DataFrame:
    """One row per document: doc_id, score (0 to 1) and predicted (1 from ``threshold`` on). A null
    text counts as empty and gets the score of a text without terms."""
    shared = docs.sparkSession.sparkContext.broadcast(machine)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            found = shared.value.score(terms_of(batch.column("text")), len(batch))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found), pa.array((found >= threshold).astype(np.int32))],
                                             ["doc_id", "score", "predicted"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, "doc_id long, score double, predicted int")
