"""Near duplicates against all pairs, on texts made up for these tests."""

from __future__ import annotations

import random

import pyarrow as pa

from logis.llm import near_dedup, shingles

SCHEMA = "doc_id long, text string"


def templates(seed: int) -> list[str]:
    """Groups of texts on one template that differ in more or fewer words."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdefghijkl") for _ in range(5))
    texts = []
    for _ in range(6):
        base = [word() for _ in range(rng.choice([12, 80, 400]))]
        for _ in range(25):
            own, at = list(base), rng.randrange(len(base))
            changed = int(len(base) * rng.choice([0.02, 0.05, 0.1, 0.2, 0.4]))
            own[at:at + changed] = [word() for _ in own[at:at + changed]]
            texts.append(" ".join(own))
    return texts


def test_every_similar_pair_is_in_one_class(spark):
    texts = templates(1)
    docs = spark.createDataFrame(list(enumerate(texts)), SCHEMA)
    weights = shingles.rarity(docs)
    found = [shingles.shingles_of(pa.array([t])) for t in texts]
    weight = [weights[f.buckets()] * f.count for f in found]
    alike = lambda i, j: shingles.jaccard(found[i], found[j], weight[i], weight[j], 1)[0]
    parent = list(range(len(texts)))

    def root(i: int) -> int:
        while parent[i] != i:
            i = parent[i]
        return i

    bins = {r.doc_id: bytes(r.bins) for r in near_dedup.sketches(docs, weights).collect()}
    ruled_out = 0
    for i in range(len(texts)):
        for j in range(i):
            similarity = alike(i, j)
            bound = near_dedup.most_alike(bins[i], bins[j])
            assert bound >= similarity * 0.99
            ruled_out += bound < 0.79
            if similarity >= near_dedup.SIMILARITY:
                a, b = sorted((root(i), root(j)))
                parent[b] = a
    assert ruled_out > len(texts) ** 2 / 3
    classes = {r.doc_id: r.class_id for r in near_dedup.near_duplicate_classes(docs).collect()}
    assert classes == {i: root(i) for i in range(len(texts))}
    assert len(set(classes.values())) > 12
