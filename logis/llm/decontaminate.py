"""Passages of benchmark items in documents: SimHash windows, then exact weighted similarity.

Windows of a document have the length of an item. Windows without any shingle of an item cannot
be similar to it and are skipped. The others get a SimHash fingerprint. An index over blocks of
the fingerprint bits finds every item of that length whose fingerprint lies within the radius:
with more blocks than differing bits, one block is equal. Candidates are verified by the exact
weighted Jaccard similarity of their shingles.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logis.llm.hashing import blocks, hash_words, mix, ngrams
from logis.llm.shingles import SIZE

SIMILARITY = 0.8
#: Fingerprint bits that may differ. Fingerprints have 128 bits in 32 blocks of 4.
RADIUS, BLOCKS, BLOCK_BITS = 31, 32, 4
#: Items that one pass over the documents looks for; more items take more passes.
ITEMS_PER_PASS = 20_000
#: Windows handled at once.
CHUNK = 1 << 16


@dataclass
class Items:
    """Benchmark items by length in words, with what the search needs."""

    ids: np.ndarray
    lengths: np.ndarray
    shingles: list[np.ndarray]
    prints: np.ndarray
    known: np.ndarray
    weight: np.ndarray
    rare: float

    def weigh(self, shingles: np.ndarray) -> np.ndarray:
        """Weights of any shingles; one that no item holds counts as the rarest."""
        place = np.minimum(np.searchsorted(self.known, shingles), len(self.known) - 1)
        return np.where(self.known[place] == shingles, self.weight[place], self.rare)

    def of_length(self) -> dict[int, np.ndarray]:
        """Shingles of the items of each length."""
        return {int(n): np.unique(np.concatenate([self.shingles[k] for k in np.flatnonzero(self.lengths == n)]))
                for n in np.unique(self.lengths)}


def _signs(shingles: np.ndarray) -> np.ndarray:
    """128 signs per shingle."""
    halves = np.stack([mix(shingles + np.uint64(1)), mix(shingles + np.uint64(2))], 1)
    return np.unpackbits(halves.view(np.uint8), axis=1).astype(np.float32) * 2 - 1


def _shingles(hashes: np.ndarray) -> np.ndarray:
    return ngrams(hashes, min(SIZE, len(hashes)))


def build_items(ids: list[int], texts: list[str | None]) -> Items:
    """Index items; a shingle weighs more the fewer items hold it. Items without words drop out."""
    words = hash_words(pa.array(texts, pa.string()))
    lengths = np.diff(words.bounds)
    used = np.flatnonzero(lengths)
    shingles = [_shingles(words.hashes[words.bounds[i]:words.bounds[i + 1]]) for i in used]
    known, holders = (np.unique(np.concatenate([np.unique(s) for s in shingles]), return_counts=True)
                      if shingles else (np.zeros(0, np.uint64), np.zeros(0)))
    rare = float(np.log(len(used) + 1) + 1)
    weight = (rare - np.log(holders)).astype(np.float32)
    prints = [np.packbits(weight[np.searchsorted(known, s)] @ _signs(s) > 0) for s in shingles]
    return Items(np.array(ids, np.int64)[used], lengths[used], shingles,
                 np.array(prints, np.uint8).reshape(len(used), 16), known, weight, rare)


def _nibbles(prints: np.ndarray) -> np.ndarray:
    return np.stack([prints >> 4, prints & 15], 2).reshape(len(prints), BLOCKS)


def _within_radius(windows: np.ndarray, items: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of window and item whose fingerprints differ in at most ``RADIUS`` bits."""
    pairs = []
    own, theirs = _nibbles(windows), _nibbles(items)
    for k in range(BLOCKS):
        order = np.argsort(theirs[:, k], kind="stable")
        low = np.searchsorted(theirs[order, k], own[:, k], "left")
        n = np.searchsorted(theirs[order, k], own[:, k], "right") - low
        window = np.repeat(np.arange(len(own)), n)
        item = order[np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(low, n)]
        near = np.bitwise_count(windows[window] ^ items[item]).sum(1) <= RADIUS
        pairs.append(window[near] * len(items) + item[near])
    found = np.unique(np.concatenate(pairs))
    return found // len(items), found % len(items)


def _similarity(a: np.ndarray, b: np.ndarray, items: Items) -> float:
    a, count_a = np.unique(a, return_counts=True)
    b, count_b = np.unique(b, return_counts=True)
    both, at_a, at_b = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    shared = (items.weigh(both) * np.minimum(count_a[at_a], count_b[at_b])).sum()
    return float(shared / ((items.weigh(a) * count_a).sum() + (items.weigh(b) * count_b).sum() - shared))


def find_in_text(hashes: np.ndarray, places: np.ndarray, grams: np.ndarray, of_length: dict[int, np.ndarray],
                 items: Items, similarity: float) -> dict[int, tuple[float, int]]:
    """Items found in one text: position in ``items`` -> (best similarity, first word of it).

    ``places`` are the word positions where a shingle of some item starts, ``grams`` its hash.
    """
    found: dict[int, tuple[float, int]] = {}
    for n, shingles in of_length.items():
        size = min(SIZE, n)
        hits = places[np.isin(grams, shingles)]
        if len(hashes) < n or not len(hits):
            continue
        # windows that hold a hit: starts from hit - (n - size) to hit
        edges = np.zeros(len(hashes) + 1, np.int64)
        np.add.at(edges, np.maximum(hits - (n - size), 0), 1)
        np.add.at(edges, hits + 1, -1)
        starts = np.flatnonzero(np.cumsum(edges)[:len(hashes) - n + 1])
        same = np.flatnonzero(items.lengths == n)
        for at in range(0, len(starts), CHUNK):
            part = starts[at:at + CHUNK]
            base = int(part[0])
            local = ngrams(hashes[base:int(part[-1]) + n], size)
            weight = items.weigh(local)
            sums = np.zeros((len(local) + 1, 128))
            np.cumsum(_signs(local) * weight[:, None], 0, out=sums[1:], dtype=float)
            prints = np.packbits(sums[part - base + n - size + 1] - sums[part - base] > 1e-6, axis=1)
            for window, item in zip(*_within_radius(prints, items.prints[same])):
                k, start = int(same[item]), int(part[window])
                alike = _similarity(local[start - base:start - base + n - size + 1], items.shingles[k], items)
                if alike >= similarity and alike > found.get(k, (0.0, 0))[0]:
                    found[k] = alike, start
    return found


def _search(docs: DataFrame, items: Items, similarity: float) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(items)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = shared.value
        maybe = np.zeros(1 << 22, bool)
        maybe[(items.known >> np.uint64(42)).astype(np.int64)] = True
        sizes = sorted({min(SIZE, int(n)) for n in items.lengths})
        of_length = items.of_length()
        for batch in blocks(batches):
            words = hash_words(batch.column("text"))
            places, found = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
            for size in sizes:
                grams = ngrams(words.hashes, size)
                at = np.flatnonzero(maybe[(grams >> np.uint64(42)).astype(np.int64)])
                at = at[np.isin(grams[at], items.known)]
                places.append(at)
                found.append(grams[at])
            hits, grams = np.concatenate(places), np.concatenate(found)
            text = np.searchsorted(words.bounds, hits, "right") - 1
            rows = []
            for i in np.unique(text):
                low, high = words.bounds[i], words.bounds[i + 1]
                own = text == i
                passages = find_in_text(words.hashes[low:high], hits[own] - low, grams[own], of_length, items, similarity)
                for k, (alike, start) in passages.items():
                    rows.append((batch.column("doc_id")[int(i)].as_py(), int(items.ids[k]), start, int(items.lengths[k]), alike))
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[c] for r in rows], kind) for c, kind in enumerate([pa.int64()] * 4 + [pa.float64()])],
                ["doc_id", "item_id", "first_word", "n_words", "similarity"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        search, "doc_id long, item_id long, first_word long, n_words long, similarity double")


def contaminated_passages(docs: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY,
                          items_per_pass: int = ITEMS_PER_PASS) -> DataFrame:
    """One row per document and benchmark item found in it: doc_id, item_id, first_word, n_words
    and similarity of the best matching window.

    ``benchmark`` has item_id and text. Documents without such a passage give no row; null and
    empty texts never match. Items are searched in passes of bounded size.
    """
    items = benchmark.where(F.col("item_id").isNotNull()).select(F.col("item_id").cast("long"), "text")
    passes = max(1, -(-items.count() // (items_per_pass // 2)))
    found = None
    for k in range(passes):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == k).collect()
        part = _search(docs, build_items([r["item_id"] for r in rows], [r["text"] for r in rows]), similarity)
        found = part if found is None else found.union(part)
    return found


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``docs`` without the documents that hold a passage of ``benchmark``."""
    return docs.join(contaminated_passages(docs, benchmark, similarity).select("doc_id").distinct(), "doc_id", "left_anti")
