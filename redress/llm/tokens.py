"""Token ids of whole texts from a tokenizer file, with a word cache in every Python worker.

The tokenizer splits at white space before anything else, so the ids of a text
are those of its words in a row. Natural text repeats its words, and looking
one up costs a hundredth of encoding it.
"""

from __future__ import annotations

import re

import numpy as np
from tokenizers import Tokenizer

CACHED_WORDS = 600_000
_LETTERS_THEN_MARKS = re.compile(rb"(.*[A-Za-z])([!-/:-@\[-`{-~]+)", re.DOTALL)
_encoders: dict[str, WordEncoder] = {}


class WordEncoder(dict):
    """Maps a word's UTF-8 bytes to its ids as little-endian unsigned 32-bit numbers."""

    def __init__(self, path: str) -> None:
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= CACHED_WORDS:
            self.clear()
        if b"<|" in word:
            ids = self._encode(word)
        elif word.isalpha() and word.islower():
            # One run of plain letters needs no normalising or splitting.
            ids = np.array([t.id for t in self.tokenizer.model.tokenize(word.decode())], "<u4").tobytes()
        elif word.isalpha():
            ids = self[word.lower()]
        elif parts := _LETTERS_THEN_MARKS.fullmatch(word):
            # The tokenizer always cuts between a letter and a run of marks.
            ids = self[parts[1]] + self[parts[2]]
        else:
            ids = self._encode(word)
        self[word] = ids
        return ids

    def _encode(self, word: bytes) -> bytes:
        return np.array(self.tokenizer.encode(word.decode("utf-8", "replace"), add_special_tokens=False).ids, "<u4").tobytes()

    def encode(self, text: bytes | None) -> bytes:
        """Ids of a whole text; empty for null."""
        return b"".join(map(self.__getitem__, (text or b"").split()))


def encoder(path: str) -> WordEncoder:
    """This process's encoder for the tokenizer file at ``path``."""
    if path not in _encoders:
        _encoders[path] = WordEncoder(path)
    return _encoders[path]
