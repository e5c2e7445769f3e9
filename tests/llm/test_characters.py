"""Token ids of characters that versions of Unicode disagree about."""

from __future__ import annotations

import random

from tokenizers import Tokenizer

from logis.llm import bpe


def test_ids_equal_the_library_for_any_character():
    definition = bpe.read_definition()
    own, library = bpe.WordBpe(definition), Tokenizer.from_str(definition)
    library.no_truncation()
    library.no_padding()
    rng = random.Random(5)
    recent = [chr(c) for c in (0x1C89, 0xA7CB, 0x105C0, 0x2EBF0, 0x323B0, 0x1E4EC, 0x10EFD, 0x0CF3, 0x1DFA, 0x16D40, 0x1FAE9)]
    every = [chr(c) for c in range(0x110000) if not 0xD800 <= c <= 0xDFFF]
    for _ in range(4000):
        text = "".join(rng.choice(rng.choice([recent, every, "aé1 'sΣỊ̇́\n"])) for _ in range(12))
        assert own.encode(text) == library.encode(text, add_special_tokens=False).ids, ascii(text)
