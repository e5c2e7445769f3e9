"""Packing tokenised documents into training sequences: vector best fit.

A sequence has three capacities: tokens, documents, and attention cost (the sum of the squared
lengths of what it holds). What a piece of a document takes of each depends on its length alone, so
the packing is planned for lengths instead of pieces: the driver receives one count per length,
fills sequences with whole groups of pieces of one length, and the tasks then look up the place of
every piece by its number among those of its length. The plan sees all pieces at once, yet neither
it nor any task grows with the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import isqrt

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logis.llm import token_ids
from logis.llm.hashing import blocks
from logis.llm.storage import stored

#: Id of the token that ends every document.
END = 0
#: Text bytes encoded at once: the more, the fewer words are encoded again.
ENCODED_BYTES = 8 << 20


@dataclass(frozen=True)
class Capacity:
    """What one sequence may hold. By default only the tokens limit it; the others then merely
    steer the choice of sequences."""

    tokens: int = 2048
    documents: int = 2048
    attention: int = 2048 ** 2

    def longest(self) -> int:
        """Length of the longest piece that fits into an empty sequence."""
        return min(self.tokens, isqrt(self.attention))

    def limits(self) -> np.ndarray:
        return np.array([self.tokens, self.documents, self.attention])


#: How much the room left in tokens, documents and attention cost counts in the choice.
WEIGHTS = (1.0, 0.01, 0.01)


def token_pieces(docs: DataFrame, definition: str, longest: int) -> DataFrame:
    """Every document as token ids and an end token, cut only where it exceeds ``longest`` tokens.

    Returns doc_id, piece (from 0), start (tokens before it), length and ids (little-endian 32-bit
    numbers). ``task`` and ``nth`` number the pieces of one length within the task that made them.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    end = np.array([END], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task = token_ids.load(shared.value), TaskContext.get().partitionId()
        seen = [0] * (longest + 1)
        for batch in blocks(batches, size=ENCODED_BYTES):
            rows = []
            texts = [text or "" for text in batch.column("text").to_pylist()]
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encoder.encode(texts)):
                ids += end
                for piece, at in enumerate(range(0, len(ids), 4 * longest)):
                    part = ids[at:at + 4 * longest]
                    length = len(part) // 4
                    rows.append((doc_id, piece, at // 4, length, part, task, seen[length]))
                    seen[length] += 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(values, kind) for values, kind in zip(zip(*rows), _PIECE_TYPES)], _PIECE_COLUMNS)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids binary, task int, nth long")


_PIECE_COLUMNS = ["doc_id", "piece", "start", "length", "ids", "task", "nth"]
_PIECE_TYPES = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int32(), pa.int64()]


def plan_sequences(counts: dict[int, int], capacity: Capacity = Capacity(),
                   weights: tuple[float, float, float] = WEIGHTS) -> pd.DataFrame:
    """Places for ``counts[length]`` pieces of every length, longest first.

    Pieces go where they leave the least room, measured by the weighted norm of the share left of
    each capacity, among the sequences with room for them under every capacity; a new sequence is
    opened only when there is none. Sequences that hold the same are treated as one group. A row of
    the result places ``pieces`` pieces of ``length``, from number ``first`` on: ``each`` side by side
    from ``offset`` on in every sequence from ``sequence`` on.
    """
    limits, fills, opened = capacity.limits(), [], 0
    groups = np.zeros((0, 5), np.int64)  # first sequence, sequences, room for tokens, documents, attention
    for length in sorted(counts, reverse=True):
        left, need = counts[length], np.array([length, 1, length * length])
        while left:
            fitting = np.flatnonzero((groups[:, 2:] >= need).all(axis=1))
            if len(fitting):
                room = (groups[fitting, 2:] - need) / limits
                at = fitting[np.argmin((np.array(weights) * room ** 2).sum(axis=1))]
                first, size, *before = groups[at]
                groups = np.delete(groups, at, axis=0)
            else:
                first, size, before = opened, -(-left // int((limits // need).min())), limits
                opened += size
            each = int((before // need).min())
            full = min(size, left // each)
            rest = left - full * each if full < size else 0  # for one more sequence
            placed = full * each + rest
            fills.append((length, counts[length] - left, placed, each, first, limits[0] - before[0]))
            used = full + (rest > 0)
            parts = np.array([(first, full, *(before - each * need)),
                              (first + full, used - full, *(before - rest * need)),
                              (first + used, size - used, *before)])
            groups = np.vstack([groups, parts[(parts[:, 1] > 0) & (parts[:, 2] > 0)]])
            left -= placed
    return pd.DataFrame(fills, columns=["length", "first", "pieces", "each", "sequence", "offset"], dtype="int64")


def place_pieces(pieces: DataFrame, capacity: Capacity = Capacity()) -> DataFrame:
    """``pieces`` (see ``token_pieces``; a stored table) with ``sequence_id`` and ``offset``.

    Numbers per length continue from task to task, so no length is ever sorted as a whole.
    """
    made = pieces.groupBy("length", "task").agg((F.max("nth") + 1).alias("made"))
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = stored(made.withColumn("before", F.coalesce(F.sum("made").over(earlier), F.lit(0))))
    counts = {r["length"]: r["n"] for r in before.groupBy("length").agg(F.sum("made").alias("n")).collect()}
    plan = plan_sequences(counts, capacity).sort_values(["length", "first"], ignore_index=True)
    shared = pieces.sparkSession.sparkContext.broadcast(plan)

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        fills = shared.value
        key = lambda of, n: of.to_numpy() * (1 << 48) + n.to_numpy()
        fill = fills.iloc[np.searchsorted(key(fills["length"], fills["first"]), key(length, number), "right") - 1]
        nth, each = number.to_numpy() - fill["first"].to_numpy(), fill["each"].to_numpy()
        return pd.DataFrame({"sequence_id": fill["sequence"].to_numpy() + nth // each,
                             "offset": fill["offset"].to_numpy() + nth % each * length.to_numpy()})

    placed = pieces.join(before.drop("made"), ["length", "task"]).withColumn(
        "_place", place("length", F.col("before") + F.col("nth")))
    return placed.select("doc_id", "piece", "start", "length", "ids", "_place.sequence_id", "_place.offset")


def pack_documents(docs: DataFrame, definition: str, capacity: Capacity = Capacity()) -> DataFrame:
    """All documents packed into sequences, one row per piece: doc_id, piece, start, length, ids,
    sequence_id and offset.

    ``definition`` is the text of a tokenizer file whose tokens never cross a space. A null or empty
    text is an end token alone; repeated rows are packed each; other columns are ignored. Pieces of
    a sequence follow each other without gaps from offset 0.
    """
    return place_pieces(stored(token_pieces(docs, definition, capacity.longest())), capacity)
