"""Packing of documents, on texts made up for these tests."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from logis.llm import bpe, packing, token_ids

SCHEMA = "doc_id long, text string, length string, task string"


def texts() -> list:
    rng = random.Random(1)
    word = lambda: "".join(rng.choice("abcdeéßΣ😀'1. \n ́") for _ in range(rng.randint(1, 9)))
    return [None, "", " ", "a  b", "x" * 9_000, "<|endoftext|> it's", "word " * 30_000,
            *(" ".join(word() for _ in range(rng.choice([3, 30, 300, 3000]))) for _ in range(150))]


def test_pieces_hold_the_ids_and_sequences_their_limits(spark):
    definition = bpe.read_definition()
    tokenizer = Tokenizer.from_str(definition)
    given = texts()
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(given)], SCHEMA).repartition(5)
    for capacity in (packing.Capacity(), packing.Capacity(500, 7, 90_000)):
        rows = packing.pack_documents(docs, definition, capacity).collect()
        pieces, sequences = defaultdict(list), defaultdict(list)
        for r in rows:
            pieces[r.doc_id].append(r)
            sequences[r.sequence_id].append(r)
        for i, text in enumerate(given):
            own = sorted(pieces[i], key=lambda r: r.piece)
            ids = np.frombuffer(b"".join(bytes(r.ids) for r in own), "<u4").tolist()
            assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, packing.END]
            assert [r.length for r in own[:-1]] == [capacity.longest()] * (len(own) - 1)
            assert [r.start for r in own] == [k * capacity.longest() for k in range(len(own))]
        for held in sequences.values():
            held.sort(key=lambda r: r.offset)
            ends = np.cumsum([r.length for r in held])
            assert [r.offset for r in held] == [0, *ends[:-1]]
            assert ends[-1] <= capacity.tokens and len(held) <= capacity.documents
            assert sum(r.length ** 2 for r in held) <= capacity.attention


def test_words_are_encoded_once_for_all_texts(monkeypatch):
    definition = bpe.read_definition()
    encoder, library = token_ids.TokenIds(definition), Tokenizer.from_str(definition)
    merged, merge = [], encoder._merge_parts
    monkeypatch.setattr(token_ids, "MERGED_AT_ONCE", 7)
    monkeypatch.setattr(token_ids, "REMEMBERED", 5)
    monkeypatch.setattr(encoder, "_merge_parts", lambda joined, n: merged.extend(joined.split(" ")) or merge(joined, n))
    given = ["", *(f"frequent rare{i}  it's<|endoftext|> ſéß\n日本{i % 9} {'x' * (i + 50)} " for i in range(40)), "日本"]
    for text, ids in zip(given, encoder.encode(given), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids
    assert len(merged) == len(set(merged)) and {"", "frequent", "rare7"} < set(merged)
    assert encoder.encode(["", ""]) == [b"", b""] and encoder.encode([]) == []
    assert np.frombuffer(encoder.encode(["日本"])[0], "<u4").tolist() == library.encode("日本", add_special_tokens=False).ids


def test_plan_equals_best_fit_piece_by_piece():
    """With one capacity that matters, the plan is best fit decreasing."""
    rng = random.Random(2)
    counts = {length: rng.randint(1, 5) for length in rng.sample(range(1, 101), 60)}
    plan = packing.plan_sequences(counts, packing.Capacity(100, 100, 10_000), (1.0, 0.0, 0.0))
    room: list[int] = []
    for length in sorted(counts, reverse=True):
        for _ in range(counts[length]):
            fitting = [i for i, left in enumerate(room) if left >= length]
            if fitting:
                room[min(fitting, key=lambda i: room[i])] -= length
            else:
                room.append(100 - length)
    used = defaultdict(int)
    for fill in plan.itertuples():
        for nth in range(fill.pieces):
            used[fill.sequence + nth // fill.each] += fill.length
    assert sorted(100 - u for u in used.values()) == sorted(room)


def test_no_documents(spark):
    assert packing.pack_documents(spark.createDataFrame([], SCHEMA), bpe.read_definition()).count() == 0
