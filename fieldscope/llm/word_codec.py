"""Byte-level BPE through a table of distinct words.

A text is cut into words before every space that a visible character follows, and around single line breaks: the
tokenizer always starts a new piece there, so the ids of a text are the ids of its words in order.  Each distinct word is encoded once and
looked up by position afterwards; ids are decoded through a table from id to piece.
"""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache
from itertools import chain

import numpy as np

# Memory for the words that a task keeps, by estimate, before it starts a new table.
TABLE_BYTES = 100_000_000
# What a word takes beside its characters and ids: two objects and its place in the table.
_ENTRY_BYTES = 170
# Longer words are rare and unlikely to come back; they are encoded but not kept.
KEPT_WORD_CHARS = 64

_CUT = re.compile(r"(?= \S)")
_WIDE_SPACE = re.compile(r"\s\s")


def tokenizer_file(name: str = "byte_bpe_50k.json", folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one the environment variable TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def split_words(text: str) -> list[str]:
    """Cut a text where the tokenizer always starts a new piece; joined, the words give the text again."""
    if not text or text[0].isspace() or text[-1].isspace() or "\0" in text or _WIDE_SPACE.search(text):
        return [word for word in _CUT.split(text) if word]
    # The character zero, which the text lacks, marks the cuts: this is much faster than joining each word with its space.
    return text.replace("\n", "\0\n\0").replace(" ", "\0 ").split("\0")


def _byte_of_char() -> dict[str, int]:
    """Byte-level BPE writes each byte as a printable character: itself, or one from U+0100 on in byte order."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    moved = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + k): b for k, b in enumerate(moved)}


def load_pieces(path: str) -> list[bytes]:
    """The bytes of every id of a byte-level BPE file."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    byte_of = _byte_of_char()
    special = {t["id"]: t["content"].encode() for t in spec["added_tokens"]}
    pieces = [b""] * (1 + max([*spec["model"]["vocab"].values(), *special]))
    for piece, number in spec["model"]["vocab"].items():
        pieces[number] = special.get(number) or bytes(byte_of[c] for c in piece)
    for number, content in special.items():
        pieces[number] = content
    return pieces


@lru_cache(maxsize=2)
def _tokenizer(path: str) -> tuple:
    """The tokenizer of a file and the number of bytes of each of its ids."""
    # Spark already runs a task on every core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer, np.array([len(piece) for piece in load_pieces(path)])


class WordTable:
    """Distinct words with their ids as little-endian unsigned 32-bit integers, filled as new words turn up.

    A table belongs to one task and goes with it, so that workers used again by later stages start without it.
    """

    def __init__(self, path: str):
        self._tokenizer, self._piece_bytes = _tokenizer(path)
        self._ids: dict[str, bytes] = {}
        self._size = 0
        self._long_words: list[str] = []

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text (null: none); every word that the table lacks is encoded once."""
        if self._size > TABLE_BYTES:
            self._ids.clear()
            self._size = 0
        split = [split_words(text or "") for text in texts]
        known = self._ids
        self._add(set(chain.from_iterable(split)).difference(known))
        encoded = [b"".join(map(known.__getitem__, words)) for words in split]
        for word in self._long_words:
            del known[word]
        return encoded

    def _add(self, unknown: set[str]) -> None:
        known = self._ids
        # A comma or full stop after a letter is a piece of its own, so such words share the entry of the bare word.
        ended = [word for word in unknown if word[-1] in ",." and word[-2:-1].isalpha()]
        bare = {word[:-1] for word in ended}
        wanted = (unknown.difference(ended) | bare | {",", "."}).difference(known)
        # Words that start with a space can be encoded as one text: the tokenizer cuts before each of them anyway.
        joined = [word for word in wanted if word[0] == " " and not word[1:2].isspace()]
        known.update(zip(joined, self._encode_joined(joined)))
        alone = list(wanted.difference(joined))
        for word, found in zip(alone, self._tokenizer.encode_batch_fast(alone, add_special_tokens=False)):
            known[word] = np.array(found.ids, "<u4").tobytes()
        for word in ended:
            known[word] = known[word[:-1]] + known[word[-1]]
        added = wanted.union(ended)
        self._size += _ENTRY_BYTES * len(added) + sum(map(len, added)) + sum(map(len, map(known.__getitem__, added)))
        self._long_words = [word for word in added if len(word) > KEPT_WORD_CHARS]

    def _encode_joined(self, words: list[str]) -> list[bytes]:
        made: list[bytes] = []
        for start in range(0, len(words), 1000):
            part = words[start:start + 1000]
            text = "".join(part)
            ids = np.array(self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")
            # The ids of a word end where its bytes end.
            ends = np.cumsum(list(map(len, map(str.encode, part))))
            cuts = 4 * (np.searchsorted(np.cumsum(self._piece_bytes[ids]), ends) + 1)
            raw = ids.tobytes()
            made += [raw[a:b] for a, b in zip([0, *cuts[:-1].tolist()], cuts.tolist())]
        return made
