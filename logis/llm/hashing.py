"""Word hashes of whole texts, computed on Arrow batches with numpy.

Tasks that compare word sequences work on 64-bit word hashes. They are taken straight from the
UTF-8 buffer of a batch, so no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Text bytes handled at once; bounds the temporary arrays of a task (one text may exceed it).
BLOCK_BYTES = 1 << 20

_STEP = np.uint64(0x9E3779B97F4A7C15)
_BYTE = np.random.default_rng(7).integers(0, 2**64, 256, dtype=np.uint64)
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True


@dataclass
class Words:
    """The words of several texts in order; text ``i`` owns ``bounds[i]:bounds[i + 1]``."""

    hashes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts and the offsets between them; null counts as empty."""
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def hash_words(column: pa.Array) -> Words:
    """Split every text at white space and hash its words."""
    data, offsets = text_bytes(column)
    if not len(data):
        none = np.zeros(0, np.int64)
        return Words(np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64), none, none)
    space = _SPACE[data]
    after, before = np.ones(len(data), bool), np.ones(len(data), bool)
    after[1:], before[:-1] = space[:-1], space[1:]
    after[offsets[:-1][offsets[:-1] < len(data)]] = True
    before[offsets[1:][offsets[1:] > 0] - 1] = True
    starts, ends = np.flatnonzero(~space & after), np.flatnonzero(~space & before) + 1
    bounds = np.searchsorted(starts, offsets)
    if not len(starts):
        return Words(np.zeros(0, np.uint64), bounds, starts, ends)
    lengths = ends - starts
    powers = np.full(lengths.max(), _STEP)
    powers[0] = 1
    powers = np.multiply.accumulate(powers)
    first = np.cumsum(lengths) - lengths
    place = np.arange(lengths.sum()) - np.repeat(first, lengths)
    return Words(mix(np.add.reduceat(_BYTE[data[~space]] * powers[place], first)), bounds, starts, ends)


def ngrams(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of every run of ``n`` neighbouring word hashes, ignoring borders between texts."""
    if len(hashes) < n:
        return np.zeros(0, np.uint64)
    total, done, power, width = None, 0, hashes, 1
    with np.errstate(over="ignore"):
        while True:
            if n & width:
                part = power[done:]
                scale = np.uint64(pow(int(_STEP), done, 2**64))
                total = part * scale if total is None else total[:len(part)] + part[:len(total)] * scale
                done += width
            if width * 2 > n:
                return mix(total[:len(hashes) - n + 1])
            power = power[:-width] + power[width:] * np.uint64(pow(int(_STEP), width, 2**64))
            width *= 2


def window_starts(bounds: np.ndarray, n: int) -> np.ndarray:
    """Positions where a run of ``n`` words lies inside one text."""
    last = np.repeat(bounds[1:], np.diff(bounds))
    at = np.arange(bounds[-1])
    return at[at + n <= last]


def blocks(batches: Iterator[pa.RecordBatch], text: str = "text", size: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slice batches so that each holds about ``size`` bytes of text, and one row at least."""
    for batch in batches:
        column = batch.column(text)
        _, offsets = text_bytes(column)
        at = 0
        while at < len(batch):
            to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + size, "right")) - 1)
            yield batch.slice(at, to - at)
            at = to
