"""Prefix trie of conversations: which openings conversations share, and what sharing saves.

A node is a distinct series of first turns. Totals of subtrees are found by time-forward
processing: nodes are read from the deepest level up, and every node sends its totals to its parent
through a priority queue that spills to disk, so a trie needs no random access and no more memory
than its queue. Shards are the subtrees below the openings that many conversations share; they are
processed side by side. Few nodes lie above them, and these are processed last, from the summed
totals of the shard roots.
"""

from __future__ import annotations

import hashlib
import heapq
import pickle
import tempfile
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logis.llm.ordered import joined_sha256, turn_digest
from logis.llm.storage import stored

#: A shard holds at most this share of all conversations. The nodes above the shards number at most
#: ``SHARDS`` times the mean length of a conversation, whatever the size of the corpus.
SHARDS = 1024
#: Messages that a task keeps in memory before it spills them.
QUEUE_LENGTH = 200_000

#: Columns of nodes as ``_pass_totals`` reads and returns them.
_SENT = ["node", "depth", "conv_id", "parent", "n_convs", "last_bytes", "n_children", "n_leaves", "saved_tokens"]
_PASSED = pa.schema([("node", pa.binary()), ("depth", pa.int64()), ("conv_id", pa.int64()), ("n_convs", pa.int64()),
                     ("n_children", pa.int64()), ("n_leaves", pa.int64()), ("saved_tokens", pa.int64()),
                     ("parent", pa.binary()), ("parent_conv_id", pa.int64())])


class SpillingQueue:
    """A priority queue of tuples that keeps at most ``length`` of them in memory and the rest in
    sorted runs on disk, which vanish with the queue."""

    def __init__(self, length: int = QUEUE_LENGTH):
        self.length, self.heap, self.runs = length, [], []

    def push(self, item: tuple) -> None:
        if len(self.heap) >= self.length:
            file = tempfile.TemporaryFile()
            for entry in sorted(self.heap):
                pickle.dump(entry, file)
            file.seek(0)
            self.heap = []
            self._advance(file)
        heapq.heappush(self.heap, item)

    def _advance(self, file) -> None:
        """Put the next entry of a run among the heads of all runs."""
        try:
            heapq.heappush(self.runs, (pickle.load(file), id(file), file))
        except EOFError:
            file.close()

    def lowest(self) -> tuple | None:
        heads = [part[0] for part in (self.heap, [r[0] for r in self.runs[:1]]) if part]
        return min(heads) if heads else None

    def pop(self) -> tuple:
        if self.runs and (not self.heap or self.runs[0][0] < self.heap[0]):
            item, _, file = heapq.heappop(self.runs)
            self._advance(file)
            return item
        return heapq.heappop(self.heap)


def conversation_prefixes(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every opening of every conversation: conv_id, depth, node (a digest), parent and last_bytes (of
    its last text). Depth 0 is the empty opening, which all conversations share."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    rows = turns.select("conv_id", F.lit(True).alias("is_turn"), "turn", turn_digest(role, text).alias("digest"),
                        F.octet_length(text).cast("long").alias("last_bytes"))
    listed = turns.select("conv_id") if conversations is None else turns.select("conv_id").union(
        conversations.select("conv_id"))
    heads = listed.distinct().select("conv_id", F.lit(False), F.lit(None), F.lit(None), F.lit(0))

    def chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, depth = b"", 0
        for batch in batches:
            nodes, parents, depths = [], [], []
            for digest in batch.column("digest").to_pylist():
                if digest is None:  # a conversation begins
                    parent, node, depth = None, b"", 0
                else:
                    parent, node, depth = node, hashlib.md5(node + digest).digest(), depth + 1
                nodes.append(node)
                parents.append(parent)
                depths.append(depth)
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id"), pa.array(depths, pa.int64()), pa.array(nodes, pa.binary()),
                 pa.array(parents, pa.binary()), batch.column("last_bytes")],
                ["conv_id", "depth", "node", "parent", "last_bytes"])

    return (rows.union(heads).repartition("conv_id").sortWithinPartitions("conv_id", "is_turn", "turn", "digest")
            .select("conv_id", "digest", "last_bytes")
            .mapInArrow(chain, "conv_id long, depth long, node binary, parent binary, last_bytes long"))


def _pass_totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Time-forward processing of nodes that arrive from the deepest level up.

    A node takes the totals its children sent, adds its own and sends them on. The row of a node is
    complete when its parent reads the message, which adds the parent's conversation. Rows whose
    parent is not among the nodes keep the digest of the parent instead.
    """
    queue = SpillingQueue()

    def table(rows: list[tuple]) -> pa.RecordBatch:
        values = zip(*rows) if rows else [[]] * len(_PASSED)
        return pa.RecordBatch.from_arrays([pa.array(v, kind) for v, kind in zip(values, _PASSED.types)], schema=_PASSED)

    for batch in batches:
        rows = []
        for node, depth, conv_id, parent, n_convs, last_bytes, children, leaves, saved in zip(
                *(column.to_pylist() for column in batch.columns)):
            here = (-depth, node)
            while (message := queue.lowest()) and message[:2] <= here:
                *row, sender = queue.pop()[2:]
                if message[:2] == here:
                    children, leaves, saved = children + 1, leaves + row[5], saved + row[6]
                    rows.append((*row, None, conv_id))
                else:
                    rows.append((*row, sender, None))
            saved += (n_convs - 1) * last_bytes
            queue.push((1 - depth, parent or b"", node, depth, conv_id, n_convs, children, leaves or 1, saved, parent))
        yield table(rows)
    while queue.lowest():
        rows = []
        while queue.lowest() and len(rows) < 10_000:
            rows.append((*queue.pop()[2:], None))
        yield table(rows)


def _with_totals(nodes: DataFrame) -> DataFrame:
    schema = ", ".join(f"{f.name} {'binary' if f.type == pa.binary() else 'long'}" for f in _PASSED)
    return nodes.sortWithinPartitions(F.desc("depth"), "node").select(*_SENT).mapInArrow(_pass_totals, schema)


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The trie of all conversations, one row per node.

    ``turns`` holds conv_id, turn, role and text. Turns are ordered by ``turn`` (null first, then by a
    digest of role and text); a null role or text counts as empty, and rows without conv_id form one
    conversation. ``conversations`` may list further conv_ids, which have no turns. Other columns
    are ignored. Returns, as long unless stated: conv_id, the lowest of the conversations that begin
    with the node (its members); depth; parent_conv_id, that of the parent (null for the root);
    n_convs, its members; n_children; n_leaves, childless nodes in its subtree, itself included;
    saved_tokens, what storing every shared turn once saves in its subtree, in UTF-8 bytes of text;
    ends_sha256 (text), digest of the conv_ids that end there, ascending and joined by commas. No
    conversations, no rows.
    """
    prefixes = stored(conversation_prefixes(turns, conversations))
    nodes = stored(prefixes.groupBy("node").agg(
        F.first("depth").alias("depth"), F.min("conv_id").alias("conv_id"), F.first("parent").alias("parent"),
        F.count("*").alias("n_convs"), F.first("last_bytes").alias("last_bytes")))
    total = nodes.agg(F.max("n_convs")).first()[0] or 0
    shared = F.col("n_convs") * SHARDS > total
    nothing = [F.lit(0).cast("long").alias(name) for name in _SENT[-3:]]

    # a shard is the subtree below the first node of a conversation that few others share
    top = stored(nodes.where(shared))
    shards = (prefixes.join(top.select("node"), "node", "left_anti")
              .groupBy(F.col("conv_id").alias("member")).agg(F.min_by("node", "depth").alias("shard")))
    low = nodes.where(~shared).join(shards, F.col("conv_id").eqNullSafe(F.col("member")))
    below = stored(_with_totals(low.select("*", *nothing).repartition("shard")))

    roots = below.where("parent is not null")
    sums = roots.groupBy(F.col("parent").alias("node")).agg(
        F.count("*").alias("n_children"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"))
    above = stored(_with_totals(top.join(sums, "node", "left").fillna(0, _SENT[-3:]).repartition(1)))
    parents = above.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    trie = (below.where("parent is null").unionByName(above)
            .unionByName(roots.drop("parent_conv_id").join(parents, "parent")))

    last = prefixes.groupBy("conv_id").agg(F.max_by("node", "depth").alias("node")).withColumn(
        "name", F.coalesce(F.col("conv_id").cast("string"), F.lit("")))
    ends = joined_sha256(last, "node", "conv_id", "name", ",").withColumnRenamed("sha256", "ends_sha256")
    return trie.join(ends, "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"))
