"""Removal of passages that occur more than once in the corpus.

A passage counts when a run of ``WINDOW`` words also starts elsewhere, in another document or the
same one. The suffixes of all texts are grouped by prefixes of growing length, as the branches of
a suffix tree would group them, and a group of one is dropped at once:

1. A short prefix is looked at for selected suffixes only: in every window the word run with the
   lowest hash. Equal windows select equal runs, so a run found once rules out its windows.
2. For the rest the prefix is the whole window. A prefix shared by two suffixes is an inner node
   of the tree deep enough to be a repeat.

Groups are counts, never lists, so a passage that a third of all documents share costs no more
than any other.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logis.llm.hashing import blocks, hash_words, ngrams, window_starts
from logis.llm.storage import stored

WINDOW = 35
#: Words of the short prefix.
PREFIX = 15

_WORD = re.compile(r"[^\x20\x09-\x0D]+")
_PLACE = np.uint64((1 << 28) - 1)


def _lowest_in(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest value among each run of ``width`` neighbours."""
    done = 1
    while done * 2 <= width:
        values = np.minimum(values[:-done], values[done:])
        done *= 2
    return np.minimum(values[:len(values) - (width - done)], values[width - done:]) if width > done else values


def _selected(column: pa.Array, window: int, prefix: int) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring windows with the same selected suffix: text number, first word of the
    first window, number of windows, and hash of the selected suffix's prefix."""
    words = hash_words(column)
    at = window_starts(words.bounds, window)
    if not len(at):
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),)
    grams = ngrams(words.hashes, prefix)
    # the leftmost of the lowest: its place fills the low bits
    ranked = grams & ~_PLACE | np.arange(len(grams), dtype=np.uint64)
    place = (_lowest_in(ranked, window - prefix + 1)[at] & _PLACE).astype(np.int64)
    text = words.text_of_word()[at]
    first = np.flatnonzero(np.r_[True, (place[1:] != place[:-1]) | (text[1:] != text[:-1])])
    return text[first], at[first] - words.bounds[text[first]], np.diff(np.r_[first, len(at)]), grams[place[first]]


def suspects(docs: DataFrame, window: int = WINDOW, prefix: int = PREFIX) -> DataFrame:
    """Windows whose selected suffix shares its short prefix with another one: doc_id and arrays
    of first words and numbers of windows."""
    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            text, start, count, group = _selected(batch.column("text"), window, prefix)
            yield pa.RecordBatch.from_arrays(
                [pa.array(group.view(np.int64)), batch.column("doc_id").take(pa.array(text)),
                 pa.array(start.astype(np.int32)), pa.array(count.astype(np.int32))], ["prefix", "doc_id", "start", "n"])

    rows = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(select, "prefix long, doc_id long, start int, n int")
    shared = rows.groupBy("prefix").agg(F.count("*").alias("found")).where("found > 1").select("prefix")
    return rows.join(shared, "prefix").groupBy("doc_id").agg(F.collect_list(F.struct("start", "n")).alias("runs"))


def repeated_windows(docs: DataFrame, window: int = WINDOW, prefix: int = PREFIX) -> DataFrame:
    """First words of all windows that occur more than once: doc_id and an array of positions."""
    def full_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            words = hash_words(batch.column("text"))
            hashes = ngrams(words.hashes, window)
            runs = batch.column("runs")
            flat, length = runs.flatten(), np.diff(runs.offsets.to_numpy())
            start, n = flat.field("start").to_numpy().astype(np.int64), flat.field("n").to_numpy().astype(np.int64)
            text = np.repeat(np.repeat(np.arange(len(batch)), length), n)
            place = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(start, n)
            ends = np.searchsorted(text, np.arange(len(batch) + 1)).astype(np.int32)
            lists = [pa.ListArray.from_arrays(pa.array(ends), pa.array(v)) for v in
                     (place.astype(np.int32), hashes[place + words.bounds[text]].view(np.int64))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *lists], ["doc_id", "place", "window"])

    texts = docs.select(F.col("doc_id").cast("long"), "text").join(suspects(docs, window, prefix), "doc_id")
    found = stored(texts.mapInArrow(full_prefixes, "doc_id long, place array<int>, window array<long>"))
    twice = (found.select(F.explode("window").alias("window")).groupBy("window").agg(F.count("*").alias("n"))
             .where("n > 1").select("window"))
    each = found.select("doc_id", F.explode(F.arrays_zip("place", "window")).alias("w")).select("doc_id", "w.place", "w.window")
    return each.join(twice, "window").groupBy("doc_id").agg(F.collect_list("place").alias("places"))


def remove_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """One row per document: doc_id, n_words, n_removed and kept, the words left, joined by spaces.

    A word goes when any window over it occurs more than once in the input; every copy of a
    passage goes, the first too. Null texts have no words. doc_id tells documents apart.
    """
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text, places in zip(batch["text"], batch["places"]):
                words = _WORD.findall(text or "")
                total = len(words)
                if places is not None:
                    places = np.asarray(places)
                    change = np.bincount(places, minlength=total + 1) - np.bincount(places + window, minlength=total + 1)
                    words = [words[i] for i in np.flatnonzero(np.cumsum(change)[:total] == 0)]
                rows.append((total, total - len(words), " ".join(words)))
            yield pd.DataFrame(rows, columns=["n_words", "n_removed", "kept"]).assign(doc_id=batch["doc_id"].to_numpy())[
                ["doc_id", "n_words", "n_removed", "kept"]]

    found = stored(repeated_windows(docs, window))
    return docs.select(F.col("doc_id").cast("long"), "text").join(found, "doc_id", "left").mapInPandas(
        cut, "doc_id long, n_words long, n_removed long, kept string")
