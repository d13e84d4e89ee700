"""Token ids of texts, by a tokenizer file of the tokenizers library.

Encoding is exact but reuses work: a byte-level tokenizer never joins a space
to what stands before it, nor a letter to the punctuation after it, so a text can
be cut there and each distinct piece encoded once per worker.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache
from itertools import chain

import numpy as np
from tokenizers import Tokenizer

#: Pieces remembered per worker before the memory is emptied and built anew.
MEMORY_PIECES = 1_500_000
#: A space with white space on both sides belongs to one token with some of it.
INNER_SPACE = re.compile(r"\s \s")
#: Without this, every line feed ends a token and can end a piece too.
DOUBLE_SPACE = re.compile(r"\s\s")
#: Sentence marks after a Latin letter or a digit; no special token holds one.
MARK = re.compile(r"(?<=[0-9A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f])([.,;:!?])")


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class Numbers(dict):
    """Numbers pieces in the order in which they are first asked for."""

    def __init__(self):
        self.new: list[str] = []

    def __missing__(self, piece: str) -> int:
        self.new.append(piece)
        number = self[piece] = len(self)
        return number


class Encoder:
    """Encodes texts with a byte-level tokenizer file, without special tokens."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_file(path)
        self._forget()

    def _forget(self) -> None:
        self._number = Numbers()
        self._ids = np.zeros(1 << 16, np.uint32)
        self._starts = np.zeros(1 << 14, np.int64)  # piece i: ids[starts[i]:starts[i + 1]]

    def _learn(self) -> None:
        """Encode the pieces numbered since the last call."""
        pieces, self._number.new = self._number.new, []
        encoded = [e.ids for e in self._tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]
        first = len(self._number) - len(pieces)
        used = self._starts[first]
        ends = used + np.cumsum([len(ids) for ids in encoded])
        if ends[-1] > len(self._ids):
            self._ids = np.concatenate([self._ids, np.zeros(max(len(self._ids), ends[-1]), np.uint32)])
        if first + len(pieces) + 1 > len(self._starts):
            self._starts = np.concatenate([self._starts, np.zeros(len(self._starts) + len(pieces), np.int64)])
        self._ids[used : ends[-1]] = np.fromiter(chain.from_iterable(encoded), np.uint32, ends[-1] - used)
        self._starts[first + 1 : first + len(pieces) + 1] = ends

    def encode(self, text: str | None, end_id: int) -> np.ndarray:
        """Ids of ``text`` followed by ``end_id``; a null text is empty."""
        if not text:
            return np.array([end_id], np.uint32)
        if INNER_SPACE.search(text):
            ids = self._tokenizer.encode(text, add_special_tokens=False).ids
            return np.array([*ids, end_id], np.uint32)
        if len(self._number) > MEMORY_PIECES:
            self._forget()
        if "\0" in text or DOUBLE_SPACE.search(text) or text[-1].isspace():
            first, *rest = text.split(" ")
            pieces = [first, *[" " + piece for piece in rest]]
        else:
            pieces = MARK.sub("\0\\1", text).replace(" ", "\0 ").replace("\n", "\n\0").split("\0")
        at = np.fromiter(map(self._number.__getitem__, pieces), np.int64, len(pieces))
        if self._number.new:
            self._learn()
        starts = self._starts[at]
        lengths = self._starts[at + 1] - starts
        ends = np.cumsum(lengths)
        where = np.arange(ends[-1]) + np.repeat(starts - ends + lengths, lengths)
        ids = np.empty(ends[-1] + 1, np.uint32)
        ids[:-1] = self._ids[where]
        ids[-1] = end_id
        return ids


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """This worker's encoder for a tokenizer file; kept between tasks."""
    return Encoder(path)
