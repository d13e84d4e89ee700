"""Sets of word shingles and their one-permutation MinHash signatures.

Words are runs without ASCII white space, A-Z in lower case.  One hash per
shingle serves everything: its upper bits pick one of the signature's bins, and
the least hash in a bin is the bin's value.  Empty bins borrow the value of a
full one that a shared random sequence names for them (optimal densification),
so even a one-shingle set has a complete signature.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

BINS = 256
#: Odd, so that it has an inverse modulo 2 ** 64.
BASE = 0x9E3779B97F4A7C15
_random = np.random.default_rng(12)
BYTE_VALUES = _random.integers(1, 1 << 63, 256, np.uint64)
DONORS = _random.integers(0, BINS, (512, BINS))
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    powers = np.full(n, base, np.uint64)
    powers[:1] = 1
    return np.cumprod(powers, dtype=np.uint64)


class Shingler:
    """Hashes the shingles of texts; powers are kept for the longest one seen."""

    def __init__(self, n_words: int):
        self.n_words = n_words
        self._up = self._down = np.ones(0, np.uint64)

    def sets(self, texts: list[str | None]) -> Iterator[np.ndarray]:
        """Sorted distinct shingle hashes of each text.

        A text with fewer words than a shingle is one shingle as a whole; one
        without words has an empty set.
        """
        for text in texts:
            yield self._set((text or "").encode("utf-8", "surrogatepass").lower())

    def _set(self, data: bytes) -> np.ndarray:
        codes = np.frombuffer(data, np.uint8)
        edges = np.flatnonzero(np.diff(IS_SPACE[codes], prepend=True, append=True))
        starts, ends = edges[::2], edges[1::2]
        if not len(starts):
            return np.zeros(0, np.uint64)
        if len(codes) > len(self._up):
            n = max(2 * len(self._up), len(codes), 1 << 16)
            self._up, self._down = _powers(BASE, n), _powers(pow(BASE, -1, 1 << 64), n)
        sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(BYTE_VALUES[codes] * self._up[: len(codes)], out=sums[1:])
        words = mixed((sums[ends] - sums[starts]) * self._down[starts])
        n = min(self.n_words, len(words))
        hashes = np.full(len(words) - n + 1, n, np.uint64)
        for at in range(n):
            hashes = hashes * np.uint64(BASE) + words[at : len(words) - n + 1 + at]
        return np.unique(mixed(hashes))


def signature(shingles: np.ndarray) -> np.ndarray:
    """One value per bin; all zero for an empty set."""
    values = np.zeros(BINS, np.uint64)
    if not len(shingles):
        return values
    bins = (shingles >> np.uint64(56)).astype(np.int64)
    first = np.flatnonzero(np.diff(bins, prepend=-1))
    full = np.zeros(BINS, bool)
    full[bins[first]] = True
    values[bins[first]] = shingles[first]
    empty = np.flatnonzero(~full)
    shift = 0
    while len(empty):
        donors = (DONORS[:, empty] + shift) % BINS
        usable = full[donors]
        found = usable.any(axis=0)
        at = usable.argmax(axis=0)[found]
        values[empty[found]] = values[donors[at, np.flatnonzero(found)]]
        empty, shift = empty[~found], shift + 1
    return values


def band_keys(values: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One key per band of ``rows`` bins; equal bands of two sets have equal keys."""
    keys = np.arange(1, bands + 1, dtype=np.uint64)
    table = values[: bands * rows].reshape(bands, rows)
    for row in range(rows):
        keys = mixed(keys * np.uint64(BASE) + table[:, row])
    return keys
