"""Encoding takes little memory: idle Python workers keep theirs while the next job runs."""

from __future__ import annotations

import tracemalloc

from logis.llm import bpe


def test_ids_and_decoded_text_take_one_encoding(spark):
    definition = bpe.read_definition()
    docs = spark.createDataFrame([(1, "Plain words, 12 of them"), (2, None), (3, "")], "doc_id long, text string")
    both = bpe.decode_tokens(bpe.encode_texts(docs, definition), definition)
    plan = both._jdf.queryExecution().executedPlan().toString()
    assert "pythonUDF0" in plan and "pythonUDF1" not in plan
    library = bpe.WordBpe(definition)
    assert {r.doc_id: (r.token_ids, r.decoded) for r in both.collect()} == {
        i: (library.encode(t), library.decode(library.encode(t))) for i, t in ((1, "Plain words, 12 of them"), (2, ""), (3, ""))}


def test_long_batches_are_encoded_in_blocks_and_keep_their_order(spark, monkeypatch):
    monkeypatch.setattr(bpe, "BLOCK_CHARS", 50)
    definition = bpe.read_definition()
    texts = [None if i % 7 == 0 else "word " * (i % 40) + str(i) for i in range(500)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    own = bpe.WordBpe(definition)
    found = {r.doc_id: r.token_ids for r in bpe.encode_texts(docs, definition).collect()}
    assert found == {i: own.encode(t or "") for i, t in enumerate(texts)}


def test_a_remembered_word_takes_little_memory():
    own, words = bpe.WordBpe(bpe.read_definition()), 20_000
    letters = "abcdefghijklmnopqrstuvwxyz"
    text = " ".join(letters[i % 26] + letters[i // 26 % 26] + letters[i // 676 % 26] + letters[i // 17576] + "q" for i in range(words))
    tracemalloc.start()
    try:
        own.encode(text)
        taken = tracemalloc.get_traced_memory()[0]
    finally:
        tracemalloc.stop()
    assert taken < 300 * words
