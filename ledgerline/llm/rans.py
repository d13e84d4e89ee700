"""Range asymmetric numeral system (rANS) coding of token ids.

One static frequency table serves many independent blocks.  A block keeps many
coder states that take tokens in turn, so that numpy handles one token of every
state at a time.  Blocks start at recorded checkpoints and carry a checksum:
any of them can be decoded alone, and all of them in parallel.

Layout of a coded run of ids, little-endian: magic; number of ids, blocks and
symbols, and the packed table's length; the packed table (symbol gaps and
frequencies); per block a checkpoint (first byte, ids, states, CRC-32 of the
ids); then the blocks (states, then 32-bit words in decoding order).
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

MAGIC = b"RANS"
HEADER = struct.Struct("<4sQIII")
CHECKPOINT = np.dtype([("byte", "<u8"), ("n_ids", "<u4"), ("n_states", "<u4"), ("crc32", "<u4")])
BLOCK_IDS = 1 << 18
MOST_STATES = 1024
#: Frequencies sum to 2 ** SCALE; states stay within [2 ** 31, 2 ** 63).
SCALE = 18
LOWEST = np.uint64(1 << 31)
WORD = np.uint64(32)
BITS = np.uint64(SCALE)
MASK = np.uint64((1 << SCALE) - 1)


def frequency_table(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The symbols that occur, ascending, and their scaled frequencies (1 at least)."""
    symbols, counts = np.unique(ids, return_counts=True)
    if len(symbols) > 1 << SCALE:
        raise ValueError(f"more than {1 << SCALE} different ids")
    spare = (1 << SCALE) - len(symbols)
    scaled = 1 + counts * spare // max(1, counts.sum())
    if len(scaled):
        scaled[counts.argmax()] += (1 << SCALE) - scaled.sum()
    return symbols.astype(np.uint32), scaled.astype(np.uint64)


def encode(ids: np.ndarray) -> bytes:
    """Code an array of ids below 2 ** 32; an empty one has no blocks."""
    ids = np.asarray(ids, np.uint32)
    symbols, frequencies = frequency_table(ids)
    first_slots = np.cumsum(frequencies) - frequencies
    gaps = np.diff(symbols, prepend=np.uint32(0)).astype("<u4")
    packed = zlib.compress(gaps.tobytes() + frequencies.astype("<u4").tobytes())
    coded = np.searchsorted(symbols, ids)
    checkpoints, blocks, at = [], [], 0
    for start in range(0, len(ids), BLOCK_IDS):
        block = ids[start : start + BLOCK_IDS]
        n_states = min(MOST_STATES, max(1, len(block) // 128))
        data = _encode_block(coded[start : start + BLOCK_IDS], frequencies, first_slots, n_states)
        checkpoints.append((at, len(block), n_states, zlib.crc32(block.astype("<u4").tobytes())))
        blocks.append(data)
        at += len(data)
    header = HEADER.pack(MAGIC, len(ids), len(blocks), len(symbols), len(packed))
    return b"".join([header, packed, np.array(checkpoints, CHECKPOINT).tobytes(), *blocks])


def _encode_block(coded: np.ndarray, frequencies: np.ndarray, first_slots: np.ndarray, n_states: int) -> bytes:
    rows = -(-len(coded) // n_states)
    filled = np.full(rows * n_states, frequencies.argmax())
    filled[: len(coded)] = coded
    f = frequencies[filled].reshape(rows, n_states)
    slots = first_slots[filled].reshape(rows, n_states)
    limit = f << np.uint64(63 - SCALE)
    state = np.full(n_states, LOWEST)
    words = []
    for row in range(rows - 1, -1, -1):
        full = state >= limit[row]
        words.append(state[full].astype("<u4"))
        state = np.where(full, state >> WORD, state)
        quotient = state // f[row]
        state = (quotient << BITS) + (state - quotient * f[row]) + slots[row]
    return state.astype("<u8").tobytes() + np.concatenate(words[::-1]).tobytes()


def decode(data: bytes) -> np.ndarray:
    """The ids of ``encode``'s result; raises ValueError where a checksum fails."""
    magic, n_ids, n_blocks, n_symbols, n_packed = HEADER.unpack_from(data)
    if magic != MAGIC:
        raise ValueError("not a coded run of ids")
    at = HEADER.size + n_packed
    table = np.frombuffer(zlib.decompress(data[HEADER.size : at]), "<u4")
    symbols = np.cumsum(table[:n_symbols], dtype=np.uint32)
    frequencies = table[n_symbols:].astype(np.uint64)
    first_slots = np.cumsum(frequencies) - frequencies
    symbol_of_slot = np.repeat(np.arange(n_symbols), frequencies.astype(np.int64))
    checkpoints = np.frombuffer(data, CHECKPOINT, n_blocks, at)
    at += checkpoints.nbytes
    ids = np.empty(n_ids, np.uint32)
    done = 0
    for checkpoint in checkpoints:
        n = int(checkpoint["n_ids"])
        start = at + int(checkpoint["byte"])
        coded = _decode_block(
            data, start, n, int(checkpoint["n_states"]), frequencies, first_slots, symbol_of_slot
        )
        block = symbols[coded]
        if zlib.crc32(block.astype("<u4").tobytes()) != checkpoint["crc32"]:
            raise ValueError(f"the block at id {done} is damaged")
        ids[done : done + n] = block
        done += n
    return ids


def _decode_block(
    data: bytes,
    start: int,
    n_ids: int,
    n_states: int,
    frequencies: np.ndarray,
    first_slots: np.ndarray,
    symbol_of_slot: np.ndarray,
) -> np.ndarray:
    state = np.frombuffer(data, "<u8", n_states, start).astype(np.uint64)
    start += 8 * n_states
    words = np.frombuffer(data, "<u4", (len(data) - start) // 4, start)
    rows = -(-n_ids // n_states)
    coded = np.empty((rows, n_states), np.int64)
    at = 0
    for row in range(rows):
        slot = state & MASK
        symbol = symbol_of_slot[slot]
        coded[row] = symbol
        state = frequencies[symbol] * (state >> BITS) + slot - first_slots[symbol]
        low = np.flatnonzero(state < LOWEST)
        state[low] = (state[low] << WORD) | words[at : at + len(low)]
        at += len(low)
    return coded.ravel()[:n_ids]
