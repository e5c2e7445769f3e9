"""Near-duplicate documents: consistent weighted sampling over TF-IDF shingles.

Every distinct text gets samples of its shingles, drawn so that two texts draw the same sample
with a probability equal to their weighted Jaccard similarity (improved consistent weighted
sampling). Bands of samples are bucket keys. In a bucket every text is compared with the first
one, which ties a large group of copies together with one comparison per text. Where a bucket
still holds different groups after that, its texts are joined by their rarest shingles: two similar
texts must share one of these, with enough weight after it. This finds every similar pair among
them, and leaves out those that merely share common passages. Sketches of the texts rule out most pairs
before any text is moved; the others are verified on their exact weights and joined into classes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logis.llm.hashing import blocks, mix
from logis.llm.shingles import Shingles, jaccard, rarity, shingles_of
from logis.llm.storage import stored
from logis.operators.graph import bipartite_components

SIMILARITY = 0.8
#: A pair of similarity s shares a bucket with probability 1 - (1 - s**ROWS)**BANDS: 0.9998 at 0.8.
BANDS, ROWS = 12, 3

_TABLE_BITS = 16
#: Share by which sums of weights may differ from exact ones.
_ROUNDING = 1e-6
#: The same for sums taken from sketches.
_SKETCH_ROUNDING = 0.01


def _draws() -> list[tuple[np.ndarray, ...]]:
    """Random numbers of every sample: two gamma(2, 1) variables and an offset per table entry."""
    rng = np.random.default_rng(11)
    n = 1 << _TABLE_BITS
    return [(rng.gamma(2, 1, n).astype(np.float32), np.log(rng.gamma(2, 1, n)).astype(np.float32),
             rng.random(n).astype(np.float32)) for _ in range(BANDS * ROWS)]


def _samples(found: Shingles, weight: np.ndarray, draws: list) -> tuple[np.ndarray, np.ndarray]:
    """Texts that have shingles, and their bucket keys: one row per text, one column per band."""
    first = np.flatnonzero(np.r_[True, found.text[1:] != found.text[:-1]][:len(found.text)])
    length = np.diff(np.r_[first, len(found.text)])
    log_weight = np.log(weight)
    keys = np.zeros((len(first), BANDS), np.uint64)
    for k, (r, log_c, beta) in enumerate(draws):
        entry = (found.hashes * np.uint64(2 * k + 0x9E3779B97F4A7C15) >> np.uint64(64 - _TABLE_BITS)).astype(np.int32)
        r_k, beta_k = r[entry], beta[entry]
        step = np.floor(log_weight / r_k + beta_k)
        value = log_c[entry] - r_k * (step - beta_k + 1)
        lowest = np.flatnonzero(value == np.repeat(np.minimum.reduceat(value, first), length))
        at = lowest[np.searchsorted(lowest, first)]
        drawn = mix(found.hashes[at] ^ (step[at].astype(np.int64).astype(np.uint64) << np.uint64(1)))
        keys[:, k // ROWS] = mix(keys[:, k // ROWS] + drawn + np.uint64(k + 1))
    return found.text[first], keys


def sample_bands(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """doc_id, text_key (digest of the text) and bands of every document; a text without words has
    no bands."""
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        draws = _draws()
        for batch in blocks(batches):
            found = shingles_of(batch.column("text"))
            weight = shared.value[found.buckets()] * found.count
            bands: list = [[]] * len(batch)
            if len(found.text):
                for i, keys in zip(*_samples(found, weight, draws)):
                    bands[i] = keys.view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_key"), pa.array(bands, pa.list_(pa.int64()))],
                ["doc_id", "text_key", "bands"])

    text = F.coalesce(F.col("text"), F.lit(""))
    return docs.select(F.col("doc_id").cast("long"), F.md5(text.cast("binary")).alias("text_key"), text.alias("text")).mapInArrow(
        sample, "doc_id long, text_key string, bands array<long>")


def sketches(texts: DataFrame, weights: np.ndarray) -> DataFrame:
    """doc_id and bins of every text: the weights of its shingles summed up in about half as many hashed bins
    (a power of two), kept as square roots in half precision. They take about a sixth of the text."""
    shared = texts.sparkSession.sparkContext.broadcast(weights)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            found = shingles_of(batch.column("text"))
            weight = shared.value[found.buckets()] * found.count
            ends = np.searchsorted(found.text, np.arange(len(batch) + 1))
            bins = []
            for a, b in zip(ends[:-1], ends[1:]):
                bits = max(int(b - a - 1).bit_length() - 1, 3)
                place = (found.hashes[a:b] >> np.uint64(64 - bits)).astype(np.int64)
                bins.append(np.sqrt(np.bincount(place, weight[a:b], 1 << bits)).astype(np.float16).tobytes())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(bins, pa.binary())], ["doc_id", "bins"])

    return texts.select("doc_id", "text").mapInArrow(sketch, "doc_id long, bins binary")


def most_alike(a: bytes, b: bytes) -> float:
    """The highest weighted Jaccard similarity that texts with these sketches can have: in no bin can
    they share more than the lower of its two sums."""
    x, y = (np.frombuffer(bins, np.float16).astype(float) ** 2 for bins in (a, b))
    size = min(len(x), len(y))
    x, y = x.reshape(size, -1).sum(axis=1), y.reshape(size, -1).sum(axis=1)
    return np.minimum(x, y).sum() / max(np.maximum(x, y).sum(), 1e-9)


def promising(pairs: DataFrame, bins: DataFrame, similarity: float) -> DataFrame:
    """The pairs (a, b) whose sketches leave the given similarity possible."""
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            alike = [most_alike(a, b) >= similarity * (1 - _SKETCH_ROUNDING)
                     for a, b in zip(batch.column("bins_a").to_pylist(), batch.column("bins_b").to_pylist())]
            yield batch.select(["a", "b"]).filter(pa.array(alike, pa.bool_()))

    side = lambda k: bins.select(F.col("doc_id").alias(k), F.col("bins").alias(f"bins_{k}"))
    return pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "bins_a", "bins_b").mapInArrow(
        check, "a long, b long")


def verified(pairs: DataFrame, texts: DataFrame, weights: np.ndarray, similarity: float) -> DataFrame:
    """The pairs (a, b) whose texts have at least the given weighted Jaccard similarity."""
    shared = pairs.sparkSession.sparkContext.broadcast(weights)

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "text_a"):
            for part in blocks(iter([batch]), "text_b"):
                a, b = shingles_of(part.column("text_a")), shingles_of(part.column("text_b"))
                alike = jaccard(a, b, shared.value[a.buckets()] * a.count, shared.value[b.buckets()] * b.count, len(part))
                yield part.select(["a", "b"]).filter(pa.array(alike >= similarity))

    side = lambda k: texts.select(F.col("doc_id").alias(k), F.col("text").alias(f"text_{k}"))
    return pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "text_a", "text_b").mapInArrow(
        check, "a long, b long")


def rare_shingles(texts: DataFrame, weights: np.ndarray, similarity: float) -> DataFrame:
    """The shingles by which a text can first meet a similar one, in an order from rare to common:
    a, class_id, weight (of the whole text), shingle and reach.

    Texts that first agree in a shingle share at most the weight from there on. ``reach`` is the
    weight of the heaviest text that can still be similar then; shingles in reach of none are left out.
    """
    shared = texts.sparkSession.sparkContext.broadcast(weights)
    overlap = similarity / (1 + similarity)  # of the weights of two similar texts together

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            found = shingles_of(batch.column("text"))
            rare = shared.value[found.buckets()].astype(float)
            order = np.lexsort((found.hashes, -rare, found.text))
            text, weight = found.text[order], (rare * found.count)[order]
            total = np.bincount(text, weight, minlength=len(batch))
            before = np.cumsum(weight) - weight
            first = np.searchsorted(text, text)
            left = total[text] - (before - before[first])
            reach = left / overlap * (1 + _ROUNDING) - total[text]
            near = np.flatnonzero(reach >= similarity * total[text] * (1 - _ROUNDING))
            of = pa.array(text[near])
            yield pa.RecordBatch.from_arrays(
                [batch.column("a").take(of), batch.column("class_id").take(of), pa.array(total[text[near]]),
                 pa.array(found.hashes[order][near].view(np.int64)), pa.array(reach[near])],
                ["a", "class_id", "weight", "shingle", "reach"])

    return texts.select("a", "class_id", "text").mapInArrow(
        find, "a long, class_id long, weight double, shingle long, reach double")


def possible_pairs(rare: DataFrame) -> DataFrame:
    """All pairs (a, b) of different classes that can be similar by their ``rare_shingles``.

    The largest class of a shingle is only paired with the others there, not with itself.
    """
    sizes = rare.groupBy("shingle", "class_id").agg(F.count("*").alias("n"))
    split = sizes.groupBy("shingle").agg(F.max(F.struct("n", "class_id"))["class_id"].alias("main"),
                                         F.count("*").alias("classes")).where("classes > 1").drop("classes")
    met = stored(rare.join(split, "shingle").withColumn("main", F.col("class_id") == F.col("main")))
    light = met.where("reach >= weight").alias("l")
    heavy = met.withColumn("with_main", F.explode(
        F.when(F.col("main"), F.array(F.lit(False))).otherwise(F.array(F.lit(False), F.lit(True))))).alias("h")
    return light.join(heavy, F.expr(
        "l.shingle = h.shingle and l.main = h.with_main and l.class_id != h.class_id and l.reach >= h.weight"
        " and h.reach >= l.weight and (l.weight < h.weight or l.weight = h.weight and l.a < h.a)")).select(
            F.least("l.a", "h.a").alias("a"), F.greatest("l.a", "h.a").alias("b")).distinct()


def near_duplicate_classes(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """One row per document: doc_id and class_id, the lowest doc_id of its near-duplicate class.

    Documents are linked when their weighted Jaccard similarity is at least ``similarity`` or
    their texts are equal (null counts as empty); classes follow links transitively. A document
    without links is its own class. Only the columns doc_id and text are used.
    """
    weights = rarity(docs)
    sampled = stored(sample_bands(docs, weights))
    distinct = stored(sampled.groupBy("text_key").agg(
        F.min("doc_id").alias("a"), F.first("bands").alias("bands")))
    members = distinct.select("a", F.explode("bands").alias("bucket"))
    leaders = (members.groupBy("bucket").agg(F.min("a").alias("b"), F.count("*").alias("n"))
               .where("n > 1").drop("n"))
    buckets = stored(members.join(leaders, "bucket"))
    # stored, so that Spark knows its size: where it can be broadcast, the texts stay in place
    nodes = stored(buckets.select(F.col("a").alias("doc_id")).distinct())
    texts = stored(docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
                   .join(nodes, "doc_id"))
    bins = stored(sketches(texts, weights))
    alike = lambda pairs: stored(verified(stored(promising(pairs, bins, similarity)), texts, weights, similarity))
    links = alike(buckets.where("a != b").select("a", "b").distinct())
    ends = lambda pairs: pairs.select("a", "b").union(pairs.select(F.col("b").alias("a"), "b"))
    groups = bipartite_components(ends(links), nodes.withColumnRenamed("doc_id", "a"), "a", "b", "class_id")

    # texts that share a bucket but not yet a class may be similar to any other such text
    open_ = buckets.select("bucket", "a").join(groups, "a")
    split = open_.groupBy("bucket").agg(F.min("class_id").alias("low"), F.max("class_id").alias("high")).where("low < high")
    unsettled = stored(open_.join(split.select("bucket"), "bucket").select("a", "class_id").distinct())
    rare = stored(rare_shingles(texts.withColumnRenamed("doc_id", "a").join(unsettled, "a"), weights, similarity))
    more = alike(possible_pairs(rare))
    if more.limit(1).count():
        groups = bipartite_components(ends(links).union(ends(more)), nodes.withColumnRenamed("doc_id", "a"), "a", "b", "class_id")
    classes = distinct.select("text_key", "a").join(groups, "a", "left").select(
        "text_key", F.coalesce("class_id", "a").alias("class_id"))
    return sampled.select("doc_id", "text_key").join(classes, "text_key").select("doc_id", "class_id")


def drop_near_duplicates(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``docs`` with one document of every near-duplicate class: the one of lowest doc_id."""
    first = near_duplicate_classes(docs, similarity).where("doc_id = class_id").select("doc_id")
    return docs.join(first, "doc_id", "left_semi")
