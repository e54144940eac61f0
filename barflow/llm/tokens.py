"""Encoding whole texts as token ids with a ready-made tokenizer file."""

from __future__ import annotations

import os
from functools import lru_cache
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

#: Words whose ids one Python worker remembers (about 100 MB); later ones are encoded each time.
REMEMBERED_WORDS = 500_000

_PUNCTUATION = ".,;:!?"

# Byte-level vocabularies write each byte as one character: itself where it is
# printable, else the next character from 256 on.
_PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
_BYTE_CHARACTERS = {byte: chr(byte) for byte in _PRINTABLE} | {
    byte: chr(256 + i) for i, byte in enumerate(b for b in range(256) if b not in _PRINTABLE)}


def default_tokenizer() -> str:
    """The vocabulary file used when a caller names none, in the folder ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


class TextEncoder:
    """Encodes texts as little-endian ``uint32`` ids, without special tokens.

    Vocabularies that drop white space give each word the same ids in any
    text, so a word is encoded once and then looked up. Others encode each
    text as a whole. Which kind a file holds is tried out when it is opened.
    """

    def __init__(self, path: str) -> None:
        self._tokenizer = Tokenizer.from_file(path)
        self._known: dict[bytes, bytes] = {}
        ids = self._encode
        self._by_word = ids("ab c1\n\td") == ids("ab") + ids("c1") + ids("d")
        self._folds_case = ids("AbC") == ids("abc")
        self._cuts_punctuation = ids("ab,") == ids("ab") + ids(",")
        self._model = self._tokenizer.model
        self._keeps_letters = all(ids(word) == self._letters(word.encode()) for word in ("abc", "\u00e9t\u00e9\u00df"))

    def _encode(self, text: str) -> bytes:
        ids = self._tokenizer.encode(text, add_special_tokens=False).ids
        return np.array(ids, "<u4").tobytes()

    def _letters(self, word: bytes) -> bytes:
        """The ids of a word of lower-case letters, which needs no preparation."""
        found = self._model.tokenize("".join([_BYTE_CHARACTERS[byte] for byte in word]))
        return np.array([token.id for token in found], "<u4").tobytes()

    def _learn(self, word: bytes) -> bytes:
        text = word.decode()
        if (self._cuts_punctuation and len(text) > 1 and text[-1] in _PUNCTUATION
                and text[-2].isalpha()):
            ids = (self._known.get(word[:-1]) or self._learn(word[:-1])) + self._encode(text[-1])
        elif self._keeps_letters and text.isalpha() and text == text.lower() and is_normalized("NFC", text):
            ids = self._letters(word)
        else:
            ids = self._encode(text)
        if len(self._known) < REMEMBERED_WORDS:
            self._known[word] = ids
        return ids

    def encode(self, text: bytes) -> bytes:
        """The ids of one UTF-8 text, four bytes each; an empty text has none."""
        if not self._by_word:
            return self._encode(text.decode())
        # Special tokens are matched before letters are folded.
        if self._folds_case and b"<|" not in text:
            text = text.lower()
        known, learn = self._known.get, self._learn
        return b"".join([known(word) or learn(word) for word in text.split()])


@lru_cache(maxsize=2)
def text_encoder(path: str) -> TextEncoder:
    """One encoder per vocabulary file and Python worker, kept between tasks."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return TextEncoder(path)


def forget_encoders() -> None:
    """Frees this Python worker's encoders, for tasks that encode nothing: Spark gives them the same workers."""
    text_encoder.cache_clear()


def text_bytes(column: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of a text column; a null is an empty text."""
    return [text or b"" for text in column.cast(pa.binary()).to_pylist()]
