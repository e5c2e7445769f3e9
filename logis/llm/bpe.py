"""Byte-pair encoding with word ends, and decoding, of whole texts.

The vocabulary file is a public tokenizer in the JSON format of the ``tokenizers`` library; it is
read once on the driver and shipped to the executors. A word is merged with a segment tree over
the ranks of its neighbouring pairs: the root holds the leftmost pair of lowest rank, and a merge
updates three leaves, each in logarithmic time, so a word of a million letters stays affordable.
Encoded words are remembered per Python worker in a memory of bounded size.
"""

from __future__ import annotations

import hashlib
import json
import os
import unicodedata
from collections.abc import Callable, Iterator
from functools import lru_cache

import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

TOKENIZER_FILE = "word_bpe_49k.json"
#: Words of earlier texts whose encoding a worker keeps, at most twice this number.
REMEMBERED_WORDS = 200_000
#: Characters of text whose token ids a worker holds at once (one text may exceed it).
BLOCK_CHARS = 1 << 20

_WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+")
#: Characters beyond the common blocks of Latin, Greek, Cyrillic, punctuation, Chinese, Japanese and Korean.
_RARE = regex.compile(r"[^\x00-\u0482\u048A-\u0527\u1E00-\u1EFF\u2000-\u2064\u20A0-\u20BA\u2190-\u23F3"
                      r"\u2500-\u26FF\u3000-\u3029\u3030-\u30FF\u3400-\u4DB5\u4E00-\u9FCC\uAC00-\uD7A3\uFF01-\uFF60]")
_NONE = 1 << 62
_POSITION = (1 << 40) - 1


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte in the vocabulary: printable bytes stand
    for themselves, the others take the code points from 256 on, in order."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    other = iter(range(256, 512))
    return [chr(b if b in plain else next(other)) for b in range(256)]


def _vocabulary(spec: dict) -> dict[int, str]:
    """The token of every id, special tokens included."""
    return {i: t for t, i in spec["model"]["vocab"].items()} | {t["id"]: t["content"] for t in spec["added_tokens"]}


class WordBpe:
    """Encoder and decoder for one vocabulary, given as the text of its JSON file."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        self.library = Tokenizer.from_str(definition)
        model = spec["model"]
        vocab = model["vocab"]
        end = model["end_of_word_suffix"]
        letters = byte_letters()
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = _vocabulary(spec)
        self._inner = [vocab[c] for c in letters]
        self._last = [vocab[c + end] for c in letters]
        self._merged = [vocab[a + b] for a, b in model["merges"]]
        self._rank = {vocab[a] << 20 | vocab[b]: r << 40 for r, (a, b) in reversed(list(enumerate(model["merges"])))}
        self._cut = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self._ids = _Known(self.encode_piece)
        self._spelled = _Known(self._spell)

    def encode_word(self, word: str) -> list[int]:
        """Token ids of one word: merge the leftmost pair of lowest rank until none is left."""
        data = word.encode()
        ids = [self._inner[b] for b in data]
        ids[-1] = self._last[data[-1]]
        n = len(ids)
        if n == 1:
            return ids
        rank = self._rank.get
        leaves = 1 << (n - 1).bit_length()
        tree = [_NONE] * (2 * leaves)
        for i in range(n - 1):
            found = rank(ids[i] << 20 | ids[i + 1])
            if found is not None:
                tree[leaves + i] = found + i
        for i in range(leaves - 1, 0, -1):
            a, b = tree[2 * i], tree[2 * i + 1]
            tree[i] = a if a < b else b
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        best = tree[1]
        while best != _NONE:
            at = best & _POSITION
            gone = after[at]
            ids[at], ids[gone] = self._merged[best >> 40], -1
            after[at] = right = after[gone]
            # the pairs that begin left of the merge, at it, and at the swallowed symbol change
            x = y = leaves + at
            z = leaves + gone
            tree[y] = tree[z] = _NONE
            if right < n:
                before[right] = at
                found = rank(ids[at] << 20 | ids[right])
                if found is not None:
                    tree[y] = found + at
            left = before[at]
            if left >= 0:
                x = leaves + left
                found = rank(ids[left] << 20 | ids[at])
                tree[x] = _NONE if found is None else found + left
            while y > 1:
                x, y, z = x >> 1, y >> 1, z >> 1
                a, b = tree[2 * y], tree[2 * y + 1]
                tree[y] = a if a < b else b
                if x != y:
                    a, b = tree[2 * x], tree[2 * x + 1]
                    tree[x] = a if a < b else b
                if z != y:
                    a, b = tree[2 * z], tree[2 * z + 1]
                    tree[z] = a if a < b else b
            best = tree[1]
        return [i for i in ids if i >= 0]

    def _pieces(self, text: str) -> list[str]:
        """Words of the text in order; special tokens written out in it stay whole."""
        pieces = []
        for k, part in enumerate(self._cut.split(text) if self._cut else [text]):
            if k % 2:
                pieces.append(part)
            elif _RARE.search(part):
                # versions of Unicode disagree on letters and marks added lately; the library's own decides
                plain = self.library.normalizer.normalize_str(part)
                pieces += [plain[a:b] for _, (a, b) in self.library.pre_tokenizer.pre_tokenize_str(plain)]
            else:
                # letter by letter, a capital sigma has one small form
                pieces += _WORD.findall(unicodedata.normalize("NFC", part).replace("Σ", "σ").lower())
        return pieces

    def encode(self, text: str) -> list[int]:
        known = self._ids
        ids = [i for piece in self._pieces(text) for i in known[piece]]
        known.forget()
        return ids

    def encode_piece(self, piece: str) -> list[int]:
        # a word never mixes signs and letters, so no word looks like a special token
        special = self.special.get(piece)
        return self.encode_word(piece) if special is None else [special]

    def _spell(self, piece: str) -> tuple[str, str]:
        """Ids and decoded text of one word, both joined by spaces."""
        ids = self.encode_piece(piece)
        return " ".join(map(str, ids)), self.decode(ids)

    def decode(self, ids: list[int]) -> str:
        """The vocabulary defines no decoder: tokens are joined by spaces, word ends included."""
        return " ".join([self.tokens[i] for i in ids])

    def digest(self, text: str) -> tuple[int, str, str]:
        """Number of tokens, SHA-256 of the ids joined by spaces, SHA-256 of the decoded text."""
        known = self._spelled
        pieces = [known[piece] for piece in self._pieces(text)]
        ids = " ".join([p[0] for p in pieces])
        decoded = " ".join([p[1] for p in pieces])
        known.forget()
        return (ids.count(" ") + 1 if ids else 0, hashlib.sha256(ids.encode()).hexdigest(),
                hashlib.sha256(decoded.encode()).hexdigest())


class _Known(dict):
    """What ``make`` returned for words seen lately."""

    def __init__(self, make: Callable[[str], list[int] | tuple[str, str]]):
        self.make, self.older = make, {}

    def __missing__(self, piece: str) -> list[int] | tuple[str, str]:
        found = self.older.get(piece)
        if found is None:
            found = self.make(piece)
        self[piece] = found
        return found

    def forget(self) -> None:
        if len(self) > REMEMBERED_WORDS:
            self.older = dict(self)
            self.clear()


@lru_cache(maxsize=2)
def load(definition: str) -> WordBpe:
    return WordBpe(definition)


def read_definition(folder: str | None = None) -> str:
    """Text of the vocabulary file in ``folder``, by default the folder TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        return file.read()


def encode_texts(docs: DataFrame, definition: str) -> DataFrame:
    """``docs`` with a column ``token_ids`` (array of int); a null or empty text has none."""
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    @F.pandas_udf("array<int>")
    def ids(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encode = load(shared.value).encode
        for batch in batches:
            texts = batch.fillna("")
            for _, block in texts.groupby(texts.str.len().cumsum() // BLOCK_CHARS):
                yield block.map(encode)

    return docs.withColumn("token_ids", ids("text"))


def decode_tokens(encoded: DataFrame, definition: str) -> DataFrame:
    """``encoded`` with a column ``decoded``, the text that its ``token_ids`` stand for.

    Tokens are looked up by Spark itself: a second Python function over the ids would have Spark encode
    every text once for each of the two columns.
    """
    tokens = _vocabulary(json.loads(definition))
    listed = F.split(F.lit("\0".join(tokens.get(i, "") for i in range(max(tokens) + 1))), "\0")
    decoded = F.array_join(F.transform("token_ids", lambda i: F.element_at(listed, i + 1)), " ")
    return encoded.withColumn("decoded", F.coalesce(decoded, F.lit("")))


def token_digests(docs: DataFrame, definition: str) -> DataFrame:
    """One row per document: doc_id, n_tokens, ids_sha256 and decoded_sha256.

    Digests are those of the whole text; a null or empty text has no tokens and the digests of
    the empty string. Other columns of ``docs`` are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bpe = load(shared.value)
        for batch in batches:
            found = pd.DataFrame([bpe.digest(t or "") for t in batch["text"]],
                                 columns=["n_tokens", "ids_sha256", "decoded_sha256"])
            yield found.assign(doc_id=batch["doc_id"].to_numpy())[["doc_id", *found.columns]]

    return docs.select("doc_id", "text").mapInPandas(
        rows, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
