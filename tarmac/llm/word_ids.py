"""Token ids of texts from a vocabulary of the tokenizers library, a unit at a time.

A unit is a word with what surrounds it, cut where the vocabulary's split rule never
joins characters.  A corpus repeats most of its units, so their ids are remembered and
only new ones are encoded.

Most new units are plain words: Latin letters, perhaps with a line break or blank before
and punctuation behind them.  The library's normalizer and split rule change these letter by
letter, which is looked up once for every letter; then only its merges are left to do.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np

#: Memory, in bytes, that remembered units may take in one worker process.
ROOM = 280_000_000
LETTERS = [c for c in map(chr, range(0x250)) if c.isalpha()]
#: Punctuation of ASCII without the apostrophe, which may belong to a word.
MARKS = r"!-&(-/:-@\[-`{-~"


def spaced_words(text: str) -> list[str]:
    """Words between blanks and line breaks, for vocabularies that drop white space."""
    return text.replace("\n", " ").split(" ")


class UnitCoder(dict):
    """The ids of units, which are encoded when they are first asked for."""

    def __init__(self, path: str, split: Callable[[str], list[str]]):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer
        self.tokenizer, self.split = Tokenizer.from_file(path), split
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.letter = "H" if self.tokenizer.get_vocab_size() <= 1 << 16 else "I"
        self.kind = np.dtype(f"<u{array(self.letter).itemsize}")
        self.room = ROOM
        self.merge = self.tokenizer.model.tokenize
        self.forms = self._forms()
        letters = "".join(map(chr, self.forms)).strip()
        self.plain = re.compile(f"(\\n?)( ?[{letters}]+)([{MARKS}]*)" if letters else "(?!)").fullmatch

    def _pieces(self, text: str) -> list[str]:
        """What the merges get to see of a text."""
        normalizer, splitter = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        text = normalizer.normalize_str(text) if normalizer else text
        return [piece for piece, _ in splitter.pre_tokenize_str(text)] if splitter else [text]

    def _forms(self) -> dict[int, str]:
        """By letter, and for a blank before a word: what the merges get to see of it.

        Empty if the vocabulary's rules do not treat each letter by itself.
        """
        found = {c: pieces[0] for c in LETTERS if len(pieces := self._pieces(c)) == 1}
        word, form = "".join(found), "".join(found.values())
        behind = self._pieces(" " + word)
        if self._pieces(word) != [form] or len(behind) != 1 or not behind[0].endswith(form):
            return {}
        return {ord(c): f for c, f in found.items()} | {ord(" "): behind[0].removesuffix(form)}

    def __missing__(self, unit: str) -> bytes:
        if self.room < 0:
            self.clear()
            self.room = ROOM
        if plain := self.plain(unit):
            above, word, marks = plain.groups()
            ids = array(self.letter, [t.id for t in self.merge(word.translate(self.forms))]).tobytes()
            ids = (self[above] if above else b"") + ids + (self[marks] if marks else b"")
        else:
            ids = array(self.letter, self.tokenizer.encode_batch_fast([unit], add_special_tokens=False)[0].ids).tobytes()
        self.room -= 2 * len(unit) + 200
        self[unit] = ids
        return ids

    def encode(self, texts: list[str | None]) -> Iterator[bytes]:
        """The ids of each text as little-endian integers of ``kind``."""
        for text in texts:
            yield b"".join(map(self.__getitem__, self.split(text or "")))


@lru_cache(maxsize=2)
def unit_coder(path: str, split: Callable[[str], list[str]]) -> UnitCoder:
    """One coder per worker process and vocabulary."""
    return UnitCoder(path, split)
