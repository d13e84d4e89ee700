"""Prefix-free parsing of texts at rolling-hash triggers.

A position is a trigger if the rolling hash of the bytes that start there is
the least in some window of the length that matters.  Triggers depend on the
text around them alone, so a string that occurs twice is cut alike both times,
and every string of that length holds at least one trigger.  A phrase is the
text around a trigger that such strings can reach.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

#: Bytes under a trigger's rolling hash.
TRIGGER = 16
#: Bytes of text parsed at a time, whole texts at least; fits a core's cache.
PIECE_BYTES = 1 << 17
_random = np.random.default_rng(5)
BYTE_VALUES = _random.integers(1, 1 << 32, 256, np.uint32)


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return (values ^ (values >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)


def _slide(values: np.ndarray, length: int, combine) -> np.ndarray:
    """``combine`` over every window of ``length`` values, by doubling."""
    done = 1
    while 2 * done <= length:
        values = combine(values[:-done], values[done:])
        done *= 2
    return combine(values[: len(values) - (length - done)], values[length - done :]) if done < length else values


def triggers(data: np.ndarray, ends: np.ndarray, length: int) -> np.ndarray:
    """Trigger positions in joined texts that end at ``ends``.

    Every window of ``length`` bytes within one text holds a whole trigger.
    """
    if len(data) < length:
        return np.zeros(0, np.int64)
    rolling = BYTE_VALUES[data]
    done = 1
    while done < TRIGGER:
        rolling = rolling[:-done] * np.uint32(0x9E3779B1) + rolling[done:]
        rolling ^= rolling >> np.uint32(15)
        done *= 2
    rolling |= np.uint32(1)
    reach = length - TRIGGER + 1
    least = _slide(rolling, reach, np.minimum)
    for start, end in zip(np.concatenate([[0], ends[:-1]]).tolist(), ends.tolist(), strict=True):
        least[max(start, end - length + 1) : end] = 0  # windows that leave their text
    padded = np.concatenate([np.zeros(reach - 1, np.uint32), least, np.zeros(reach - 1, np.uint32)])
    return np.flatnonzero(_slide(padded, reach, np.maximum) == rolling)


@dataclass
class Phrases:
    """Phrases of some texts; ``text`` is the text's number, ``start`` the phrase's first byte in it.

    ``content`` holds one phrase per row; bytes beyond the text are 0.  The
    strings of the given length that a phrase covers start at ``low`` to
    ``high`` in it.  ``key`` is a hash of the trigger.
    """

    text: np.ndarray
    start: np.ndarray
    content: np.ndarray
    low: np.ndarray
    high: np.ndarray
    key: np.ndarray


def pieces(texts: list[bytes]) -> Iterator[tuple[int, list[bytes]]]:
    """Texts in runs of about PIECE_BYTES, each with its first text's number."""
    first, size = 0, 0
    for number, text in enumerate(texts):
        size += len(text)
        if size >= PIECE_BYTES:
            yield first, texts[first : number + 1]
            first, size = number + 1, 0
    if first < len(texts):
        yield first, texts[first:]


def trigger_keys(texts: list[bytes], length: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Keys of all triggers and the numbers of their texts, piece by piece."""
    for first, piece in pieces(texts):
        data, ends, at = _parsed(piece, length)
        yield _keys(data, at), first + np.searchsorted(ends, at, "right")


def phrases(texts: list[bytes], length: int, wanted) -> Iterator[Phrases]:
    """Phrases whose trigger key passes ``wanted``, piece by piece."""
    before = length - TRIGGER
    for first, piece in pieces(texts):
        data, ends, at = _parsed(piece, length)
        keys = _keys(data, at)
        chosen = wanted(keys)
        at, keys = at[chosen], keys[chosen]
        text = np.searchsorted(ends, at, "right")
        begin, end = (ends - [len(t) for t in piece])[text], ends[text]
        start = at - before
        low = np.maximum(0, begin - start)
        high = np.minimum(before, end - length - start)
        columns = np.arange(before + length)
        padded = np.concatenate([np.zeros(before, np.uint8), data, np.zeros(length, np.uint8)])
        content = padded[at[:, None] + columns]
        content[(columns < low[:, None]) | (columns >= (high + length)[:, None])] = 0
        yield Phrases(first + text, start - begin, content, low, high, keys)


def _parsed(piece: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    data = np.frombuffer(b"".join(piece), np.uint8)
    ends = np.cumsum([len(text) for text in piece])
    return data, ends, triggers(data, ends, length)


def _keys(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    words = np.ascontiguousarray(data[at[:, None] + np.arange(TRIGGER)]).view("<u8")
    return _mixed(_mixed(words[:, 0]) + words[:, 1])


def content_keys(found: Phrases) -> np.ndarray:
    """A 64-bit hash of each phrase and of the strings it covers."""
    padding = np.zeros((len(found.content), -found.content.shape[1] % 8), np.uint8)
    words = np.ascontiguousarray(np.concatenate([found.content, padding], axis=1)).view("<u8")
    keys = (found.low * 256 + found.high).astype(np.uint64)
    for column in words.T:
        keys = _mixed(keys + column)
    return keys


def string_keys(content: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of every string of ``length`` bytes in each phrase."""
    wide = _mixed(content.astype(np.uint64) + np.uint64(1))
    done, keys = 1, wide
    while 2 * done <= length:
        keys = _mixed(keys[:, :-done] + np.uint64(done)) + keys[:, done:]
        done *= 2
    if done < length:
        shift = length - done
        keys = _mixed(keys[:, : keys.shape[1] - shift] + np.uint64(length)) + keys[:, shift:]
    return _mixed(keys)
