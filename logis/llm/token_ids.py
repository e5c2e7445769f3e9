"""Token ids of many texts at once, equal to those of the ``tokenizers`` library.

Texts are split at spaces, which no token crosses, and each distinct part is encoded once for all texts
at hand. Parts are merged together with numpy: every step merges, in each word, the leftmost pair of
lowest rank. Parts with special tokens or with letters beyond the Latin ones, and very long ones, are
left to the library itself.
"""

from __future__ import annotations

import json
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer

from logis.llm.bpe import byte_letters
from logis.llm.hashing import text_bytes

#: Parts that a worker remembers of those left to the library.
REMEMBERED = 100_000
#: Parts merged together; bounds the temporary arrays.
MERGED_AT_ONCE = 50_000
#: Bytes of the longest part that is merged here.
LONGEST_PART = 64
#: First byte of the last Latin letters in UTF-8 (up to U+017F); only characters beyond have greater bytes.
_LAST_LATIN_LEAD = 0xC5

_SPACE, _LETTER, _NUMBER, _OTHER = range(4)
_CONTRACTIONS = ("s", "t", "m", "d", "re", "ve", "ll")
_NONE = np.int64(2**62)
_NO_TOKEN = 2**20 - 1


def _kinds() -> np.ndarray:
    """The kind of every character that takes at most two bytes."""
    kinds = np.full(0x800, _OTHER, np.int8)
    for kind, pattern in ((_SPACE, r"\p{White_Space}"), (_LETTER, r"\p{L}"), (_NUMBER, r"\p{N}")):
        kinds[[i for i in range(len(kinds)) if regex.match(pattern, chr(i))]] = kind
    return kinds


class TokenIds:
    """Encoder for one vocabulary, given as the text of its JSON file."""

    def __init__(self, definition: str):
        self.library = Tokenizer.from_str(definition)
        self.library.no_truncation()
        self.library.no_padding()
        spec = json.loads(definition)
        vocab, merges = spec["model"]["vocab"], spec["model"]["merges"]
        letters, end = byte_letters(), spec["model"]["end_of_word_suffix"]
        self.special = [t["content"] for t in spec["added_tokens"]]
        #: ids of single bytes: inside a word, then at its end
        self.byte_ids = np.array([vocab[c] for c in letters] + [vocab[c + end] for c in letters])
        pairs = np.array([vocab[a] << 20 | vocab[b] for a, b in merges])
        self.pairs, self.ranks = np.unique(pairs, return_index=True)
        self.merged = np.array([vocab[a + b] for a, b in merges])
        #: rank of every byte before every other one, -1 where they do not merge
        keys = self._keys(np.repeat(self.byte_ids[:256], 512), np.tile(self.byte_ids, 256), 0)
        self.byte_ranks = np.where(keys == _NONE, -1, keys >> 32)
        self.kinds = _kinds()
        self.known: dict[str, np.ndarray] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of every text as little-endian 32-bit numbers."""
        split = pc.split_pattern(pa.array(texts, pa.large_string()), " ")
        parts = split.flatten().dictionary_encode()
        ids, starts, lengths = self._part_ids(parts.dictionary)
        part = parts.indices.to_numpy()
        count = lengths[part]
        ends = np.cumsum(count)
        at = np.repeat(starts[part] - ends + count, count)
        at += np.arange(len(at))
        ids = ids[at]
        bounds = np.r_[0, ends][split.offsets.to_numpy()].tolist()
        return [ids[a:b].tobytes() for a, b in zip(bounds, bounds[1:])]

    def _part_ids(self, parts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of different parts one after the other, with the place and the number of those of each part."""
        data, offsets = text_bytes(parts)
        beyond = np.searchsorted(np.flatnonzero(data > _LAST_LATIN_LEAD), offsets)
        plain = (np.diff(beyond) == 0) & (np.diff(offsets) <= LONGEST_PART)
        for special in self.special:
            plain &= ~pc.match_substring(parts, special).to_numpy(zero_copy_only=False)
        lengths = np.zeros(len(parts), np.int64)
        order, found = np.r_[np.flatnonzero(plain), np.flatnonzero(~plain)], []
        words = parts.take(pa.array(order)).to_numpy(zero_copy_only=False).tolist()
        for at in range(0, plain.sum(), MERGED_AT_ONCE):
            some = words[at:min(at + MERGED_AT_ONCE, plain.sum())]
            ids, lengths[order[at:at + len(some)]] = self._merge_parts(" ".join(some), len(some))
            found.append(ids)
        for i in range(plain.sum(), len(words)):
            ids = self._library_ids(words[i])
            lengths[order[i]] = len(ids)
            found.append(ids)
        starts = np.zeros(len(parts), np.int64)
        starts[order] = np.cumsum(lengths[order]) - lengths[order]
        return np.concatenate([np.zeros(0, "<u4"), *found]), starts, lengths

    def _library_ids(self, part: str) -> np.ndarray:
        ids = self.known.get(part)
        if ids is None:
            if len(self.known) >= REMEMBERED:
                self.known.clear()
            ids = self.known[part] = np.array(self.library.encode(part, add_special_tokens=False).ids, "<u4")
        return ids

    def _merge_parts(self, joined: str, parts: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of a text of parts joined by spaces, and how many each part has."""
        code = np.frombuffer((joined.lower() + " " * 4).encode("utf-32-le"), np.uint32).astype(np.int64)
        kind = self.kinds[code]
        starts = np.r_[True, kind[1:] != kind[:-1]] | (kind == _NUMBER)
        quote = np.flatnonzero(starts & (code == ord("'")))
        for letters in _CONTRACTIONS:
            found = quote[np.all([code[quote + 1 + i] == ord(c) for i, c in enumerate(letters)], axis=0)]
            starts[found + 1] = False
            starts[found + 1 + len(letters)] = True
        inside = kind != _SPACE
        word, part = np.cumsum(starts)[inside], np.cumsum(code == 0x20)[inside]
        code = code[inside]
        wide = code >= 0x80  # two bytes
        character = np.repeat(np.arange(len(code)), 1 + wide)
        data, word, part = code[character], word[character], part[character]
        second = np.flatnonzero(np.r_[False, character[1:] == character[:-1]][:len(data)])
        data[second - 1], data[second] = 0xC0 | data[second] >> 6, 0x80 | data[second] & 0x3F
        at, ids = self._merge(data, word)
        return ids.astype("<u4"), np.bincount(part[at], minlength=parts)[:parts]

    def _keys(self, left: np.ndarray, right: np.ndarray, place: np.ndarray) -> np.ndarray:
        """Order in which pairs of tokens merge, by rank and then by place."""
        pair = left << 20 | right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pair, self.ranks[at] << 32 | place, _NONE)

    def _merge(self, data: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge the bytes of all words, where ``word`` tells the word of every byte. Returns the places at which
        tokens begin, and their ids."""
        n = len(data)
        if not n:
            return data, data
        ends = np.r_[word[1:] != word[:-1], True]
        first = np.flatnonzero(np.r_[True, ends[:-1]])
        symbol, place = data + 256 * ends, np.arange(n)
        # neighbours within the word; place n stands for none
        after, before = np.where(ends, n, place + 1), place - 1
        before[first] = n
        after, before, ids = np.r_[after, n], np.r_[before, n], np.r_[self.byte_ids[symbol], _NO_TOKEN]
        rank = self.byte_ranks[data * 512 + np.r_[symbol[1:], 0]]
        key = np.r_[np.where(ends | (rank < 0), _NONE, rank << 32 | place), _NONE]
        while True:
            best = np.minimum.reduceat(key[:n], first)
            unfinished = best != _NONE
            best, first = best[unfinished], first[unfinished]  # finished words add nothing to the one before
            if not len(best):
                break
            at = best & 0xFFFFFFFF
            gone, left = after[at], before[at]
            right = after[gone]
            ids[at], ids[gone], key[gone] = self.merged[best >> 32], -1, _NONE
            after[at], before[right] = right, at
            key[at] = self._keys(ids[at], ids[right], at)
            key[left] = self._keys(ids[left], ids[at], left)
        begins = np.flatnonzero(ids[:n] >= 0)
        return begins, ids[begins]


@lru_cache(maxsize=1)
def load(definition: str) -> TokenIds:
    return TokenIds(definition)
