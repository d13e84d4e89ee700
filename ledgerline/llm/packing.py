"""Pack documents into training sequences of equal attention cost.

A document of n tokens costs about a * n + b * n ** 2 to train on: the linear
part is the feed-forward work, the quadratic part attention within the
document.  Pieces are taken in descending order of length, each into the
cheapest sequence that has room for it, which evens out both the cost and the
fill of sequences.  What no sequence has room for is cut, so that all but one
sequence per task are full.

Each task packs the documents of its own partition in blocks of bounded size:
nothing is shuffled, and neither a long document nor a large source gathers
anywhere.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from ledgerline.llm.storage import table
from ledgerline.llm.tokens import encoder, tokenizer_file

SEQUENCE_TOKENS = 2048
END_ID = 1
#: Relative cost of a token's feed-forward work and of a pair of tokens'
#: attention; equal at a document length of 4096.
LINEAR_COST = 4096.0
QUADRATIC_COST = 1.0
#: Tokens packed together; bounds a task's memory and evens costs well.
BLOCK_TOKENS = 1 << 20
#: Most rows returned at once, and most tokens in them: as Arrow data is made from
#: Python numbers, a token takes about 40 bytes there.
BATCH_ROWS = 10_000
BATCH_TOKENS = 1 << 19

COLUMNS = (
    "doc_id {id_type}, start long, length long, ids_crc32 long, doc_tokens long,"
    " sequence_id long, offset long, sequence_cost double"
)
TOKEN_COLUMN = ", tokens array<int>"



def assign(lengths: np.ndarray, n_sequences: int, capacity: int) -> list[tuple[int, int, int, int]]:
    """Deal pieces to sequences: (piece, start in it, length, sequence) each.

    Descending lengths go to the cheapest sequence with room for the whole
    piece; if there is none, the piece fills the cheapest sequence that has
    any room, and the rest of it goes on.  Pieces that no sequence can take
    any more are returned with sequence -1.
    """
    room = np.full(n_sequences, capacity, np.int64)
    cost = np.zeros(n_sequences)
    placed = []
    for piece in np.argsort(-lengths, kind="stable").tolist():
        start, left = 0, int(lengths[piece])
        while left:
            fits = np.where(room >= left, cost, np.inf)
            target = int(fits.argmin()) if n_sequences else -1
            if target < 0 or fits[target] == np.inf:
                some = np.where(room > 0, cost, np.inf)
                target = int(some.argmin()) if n_sequences else -1
                if target < 0 or some[target] == np.inf:
                    placed.append((piece, start, left, -1))
                    break
            take = min(left, int(room[target]))
            placed.append((piece, start, take, target))
            room[target] -= take
            cost[target] += LINEAR_COST * take + QUADRATIC_COST * take * take
            start, left = start + take, left - take
    return placed


class _Packer:
    """Packs one task's documents; a piece is (doc_id, start, ids, document's tokens)."""

    def __init__(self, capacity: int, first_sequence: int, with_tokens: bool):
        self.capacity = capacity
        self.with_tokens = with_tokens
        self.next_sequence = first_sequence
        self.rows: list[tuple] = []
        self.waiting: list[tuple] = []
        self.waiting_tokens = 0

    def add(self, doc_id, ids: np.ndarray) -> None:
        whole = len(ids) // self.capacity * self.capacity
        for start in range(0, whole, self.capacity):
            self._emit([(doc_id, start, ids[start : start + self.capacity], len(ids))])
        if whole < len(ids):
            self.waiting.append((doc_id, whole, ids[whole:].copy(), len(ids)))
            self.waiting_tokens += len(ids) - whole

    def pack(self, last: bool) -> None:
        """Pack what waits into full sequences; the rest waits on, or is the last sequence."""
        lengths = np.array([len(piece[2]) for piece in self.waiting], np.int64)
        sequences: dict[int, list] = {}
        for piece, start, length, target in assign(lengths, self.waiting_tokens // self.capacity, self.capacity):
            doc_id, first, ids, n_tokens = self.waiting[piece]
            part = (doc_id, first + start, ids[start : start + length], n_tokens)
            sequences.setdefault(target, []).append(part)
        self.waiting = sequences.pop(-1, [])
        self.waiting_tokens = sum(len(piece[2]) for piece in self.waiting)
        for pieces in sequences.values():
            self._emit(pieces)
        if last and self.waiting:
            self._emit(self.waiting)

    def _emit(self, pieces: list[tuple]) -> None:
        cost = sum(LINEAR_COST * len(p[2]) + QUADRATIC_COST * len(p[2]) ** 2 for p in pieces)
        offset = 0
        for doc_id, start, ids, n_tokens in pieces:
            crc = zlib.crc32(ids.astype("<u4").tobytes())
            tokens = (ids.astype(np.int32),) if self.with_tokens else ()
            self.rows.append((doc_id, start, len(ids), crc, n_tokens, self.next_sequence, offset, cost, *tokens))
            offset += len(ids)
        self.next_sequence += 1


def pack_documents(
    docs: DataFrame,
    tokenizer: str | None = None,
    sequence_tokens: int = SEQUENCE_TOKENS,
    end_id: int = END_ID,
    with_tokens: bool = False,
) -> DataFrame:
    """Pack every document into sequences of at most ``sequence_tokens`` tokens.

    A document's tokens are its text's ids and ``end_id``.  Returns a row per
    piece: ``doc_id``, ``start`` (its first token in the document), ``length``,
    ``ids_crc32`` (of its ids as little-endian 32-bit integers), ``doc_tokens``,
    ``sequence_id``, ``offset`` (in the sequence) and ``sequence_cost``;
    ``with_tokens`` adds ``tokens``, the piece's ids, to train on.

    A null or empty text is a document of one token.  Repeated rows are packed
    each; a null ``doc_id`` is kept; an empty table gives no rows; other columns
    are ignored.  Sequence ids are unique, not dense.
    """
    path = tokenizer or tokenizer_file()
    id_type = docs.schema["doc_id"].dataType.simpleString()
    columns = COLUMNS.format(id_type=id_type) + (TOKEN_COLUMN if with_tokens else "")
    pack = _pack_partition(path, sequence_tokens, end_id, with_tokens)
    return docs.select("doc_id", "text").mapInPandas(pack, columns)


def _pack_partition(path: str, capacity: int, end_id: int, with_tokens: bool) -> Callable:
    names = [column.split()[0] for column in (COLUMNS + TOKEN_COLUMN).split(", ")][: None if with_tokens else -1]
    batch_rows = max(1, min(BATCH_ROWS, BATCH_TOKENS // capacity)) if with_tokens else BATCH_ROWS

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = encoder(path).encode
        packer = _Packer(capacity, TaskContext.get().partitionId() << 36, with_tokens)

        def taken() -> Iterator[pd.DataFrame]:
            rows, packer.rows = packer.rows, []
            for at in range(0, len(rows), batch_rows):
                columns = map(list, zip(*rows[at : at + batch_rows], strict=True))
                yield pd.DataFrame(dict(zip(names, columns, strict=True)))

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].astype(object), batch["text"], strict=True):
                packer.add(None if pd.isna(doc_id) else doc_id, encode(text, end_id))
                if packer.waiting_tokens >= BLOCK_TOKENS:
                    packer.pack(last=False)
                if len(packer.rows) >= batch_rows:
                    yield from taken()
        packer.pack(last=True)
        yield from taken()

    return pack


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents of the folder packed into sequences."""
    return pack_documents(table(spark, folder, "documents"))
