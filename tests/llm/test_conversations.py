"""Repair and prefix trie of conversations against plain versions. All turns are made up for these tests."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from logis.llm import prefix_trie as trie
from logis.llm import turn_repair
from logis.llm.ordered import joined_sha256
from tests.llm import plain

SCHEMA = "conv_id long, turn long, role string, text string, span string, node int, cost long"


def turns_of(spark, conversations: dict):
    rows = [(c, n, r, t, "x", 1, None) for c, turns in conversations.items() for n, r, t in turns]
    return spark.createDataFrame(rows, SCHEMA)


def made_up(seed: int, count: int, length: int) -> dict:
    rng = random.Random(seed)
    texts = ["Yes.", "No!", "Why?", "and then", "", " \t", "é 😀.", None, "Fine. "]
    roles = ["user", "assistant", "user", "assistant", "system", "tool", "", None]
    return {c: [(rng.choice([None, *range(length)]) if rng.random() < 0.2 else n, rng.choice(roles), rng.choice(texts))
                for n in range(rng.randint(1, length))] for c in range(count)}


@pytest.mark.parametrize("span", [2, 256])
def test_repairs_equal_a_plain_search(spark, monkeypatch, span):
    monkeypatch.setattr(turn_repair, "SPAN", span)
    conversations = made_up(3, 120, 9) | {500: [(6 * i, "user", f"again {i % 7}.") for i in range(60)]}
    turns = turns_of(spark, conversations)
    repairs = turn_repair.conversation_repairs(turns)
    lines = turn_repair.repaired_turns(turns, repairs).select("conv_id", "place", F.concat_ws(":", "role", "text").alias("line"))
    digests = {r.conv_id: r.sha256 for r in joined_sha256(lines, "conv_id", "place", "line", "\n").collect()}
    found = {r.conv_id: r.asDict() for r in repairs.collect()}
    assert set(found) == set(conversations)
    for conv_id, given in conversations.items():
        expected = plain.repair(given)
        assert digests.get(conv_id, plain.sha("")) == expected.pop("repaired_sha256"), given
        assert {k: found[conv_id][k] for k in expected} == expected, given


def test_repair_of_a_hand_worked_conversation(spark):
    given = {1: [(0, "system", "Be kind."), (1, "user", "Hello."), (3, "user", "Anybody"), (4, "assistant", "Hello.")]}
    row = turn_repair.conversation_repairs(turns_of(spark, given)).first()
    # the second user turn breaks off: giving it to the assistant costs 3 and then a user turn is missing; deleting costs 3
    assert (row.gaps, row.truncated, row.illegal, row.cost, row.audit) == (1, 1, 1, 3, "KKDK")


def test_conversations_without_rows_or_numbers(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert turn_repair.conversation_repairs(none).count() == 0
    assert turn_repair.repaired_turns(none, turn_repair.conversation_repairs(none)).count() == 0
    assert trie.prefix_trie(none).count() == 0
    unnamed = turns_of(spark, {None: [(0, "user", "Hi."), (1, "assistant", "Hi."), (1, "assistant", "Hi.")]})
    row = turn_repair.conversation_repairs(unnamed).first()
    assert (row.duplicate, row.audit) == (1, "KKD")
    assert sorted((r.depth, r.n_convs) for r in trie.prefix_trie(unnamed).collect()) == [(0, 1), (1, 1), (2, 1), (3, 1)]


@pytest.mark.parametrize("shards, queue", [(1024, 200_000), (4, 3), (1, 1)])
def test_trie_equals_a_plain_one(spark, monkeypatch, shards, queue):
    monkeypatch.setattr(trie, "SHARDS", shards)
    monkeypatch.setattr(trie.SpillingQueue.__init__, "__defaults__", (queue,))
    rng = random.Random(4)
    said = [("user", "Yes."), ("assistant", "é😀"), ("user", None), (None, "")]
    conversations = {c: [(n, *rng.choice(said[:1 + n % 4])) for n in range(rng.randint(1, 7))] for c in range(150)}
    conversations |= {c: [(n, "user", "same") for n in range(40)] for c in range(200, 260)}
    alone = spark.createDataFrame([(7,), (999,)], "conv_id long")
    found = trie.prefix_trie(turns_of(spark, conversations), alone).collect()
    assert {tuple(r[:2]): tuple(r[2:]) for r in found} == plain.trie(conversations | {999: []})
    assert len(found) == len({tuple(r[:2]) for r in found})


def test_queue_gives_back_everything_in_order():
    rng, queue = random.Random(5), trie.SpillingQueue(4)
    waiting, taken = [], []
    for i in range(500):
        item = rng.randint(0, 99), i
        queue.push(item)
        waiting.append(item)
        if i % 3 == 0:
            assert queue.lowest() == min(waiting)
            taken.append(queue.pop())
            waiting.remove(taken[-1])
    rest = []
    while queue.lowest():
        rest.append(queue.pop())
    assert rest == sorted(waiting)
