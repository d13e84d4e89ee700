"""Exact top-k search by inner product over a bit-sliced index.

The index keeps, for a block of vectors, one bitmap per attribute and bit.  A
query's scores for the whole block are sums of these bitmaps, shifted by the
bits of its own components, which full adders made of AND, OR and XOR add up.
The result is again bit-sliced: going down from the most significant slice
separates the k highest rows from the rest, and the rows tied at the boundary
are resolved by id.  Python's unbounded integers serve as bitmaps.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.storage import stored, table

SCALE = 256
BLOCK_ROWS = 1 << 14
QUERY_BLOCK = 256

INDEX = "part int, vec_ids array<long>, lows array<long>, widths array<int>, slices binary"


def usable(vector: Column) -> Column:
    """Whether a vector is neither null nor empty and has finite components only."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce((F.size(vector) > 0) & finite, F.lit(False))


def index_block(ids: np.ndarray, vectors: np.ndarray) -> dict:
    """Bit slices of integer vectors (rows x attributes), in ascending id order."""
    order = np.argsort(ids, kind="stable")
    ids, vectors = ids[order], vectors[order]
    lows = vectors.min(axis=0)
    above = vectors - lows
    widths = [int(high).bit_length() for high in above.max(axis=0)]
    slices = [
        np.packbits((above[:, j] >> bit).astype(np.uint8) & 1, bitorder="little").tobytes()
        for j, width in enumerate(widths)
        for bit in range(width)
    ]
    return {"vec_ids": ids.tolist(), "lows": lows.tolist(), "widths": widths, "slices": b"".join(slices)}


class BlockIndex:
    """A block's slices, ready for queries."""

    def __init__(self, vec_ids: np.ndarray, lows: np.ndarray, widths: np.ndarray, slices: bytes):
        self.vec_ids = vec_ids
        self.position = {vec_id: i for i, vec_id in enumerate(vec_ids.tolist())}
        self.lows = lows.tolist()
        self.everything = (1 << len(vec_ids)) - 1
        size = (len(vec_ids) + 7) // 8
        bitmaps = iter([int.from_bytes(slices[at : at + size], "little") for at in range(0, len(slices), size)])
        self.slices = [[next(bitmaps) for _ in range(width)] for width in widths]

    def scores(self, query: list[int]) -> tuple[list[int], int]:
        """Slices of all rows' scores above a common floor, and that floor.

        A negative component multiplies the complement of its attribute.
        """
        weights: list[list[int]] = [[] for _ in range(80)]
        floor = 0
        for value, low, attribute in zip(query, self.lows, self.slices, strict=True):
            floor += value * low
            if value < 0:
                floor += value * ((1 << len(attribute)) - 1)
                attribute = [self.everything ^ bitmap for bitmap in attribute]
            factor = abs(value)
            for shift in range(factor.bit_length()):
                if factor >> shift & 1:
                    for bit, bitmap in enumerate(attribute):
                        weights[shift + bit].append(bitmap)
        total = []
        for weight, bitmaps in enumerate(weights):
            while len(bitmaps) > 1:
                a, b = bitmaps.pop(), bitmaps.pop()
                c = bitmaps.pop() if bitmaps else 0
                either = a ^ b
                bitmaps.insert(0, either ^ c) if c else bitmaps.append(either)
                if carry := a & b | either & c:
                    weights[weight + 1].append(carry)
            total.append(bitmaps[0] if bitmaps else 0)
        return total, floor

    def top(self, query_id: int, query: list[int], k: int) -> list[tuple[int, int]]:
        """(vec_id, score) of the k highest rows but the query's own, ties to smaller ids."""
        slices, floor = self.scores(query)
        open_rows, chosen = self.everything, 0
        if query_id in self.position:
            open_rows ^= 1 << self.position[query_id]
        for bitmap in reversed(slices):
            high = open_rows & bitmap
            n = (chosen | high).bit_count()
            if n > k:
                open_rows = high
            else:
                chosen |= high
                open_rows &= ~bitmap
        rows = list(_bits(chosen, k))
        rows += _bits(open_rows, k - len(rows))
        return [
            (int(self.vec_ids[row]), floor + sum((bitmap >> row & 1) << bit for bit, bitmap in enumerate(slices)))
            for row in rows
        ]


def _bits(bitmap: int, most: int) -> Iterator[int]:
    """Positions of the lowest set bits, ``most`` at most."""
    while bitmap and most > 0:
        lowest = bitmap & -bitmap
        yield lowest.bit_length() - 1
        bitmap ^= lowest
        most -= 1


def _build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Index a partition's vectors in blocks of equal dimension and bounded size."""
    waiting: dict[int, list[tuple[int, np.ndarray]]] = {}
    part = None

    def block(rows: list[tuple[int, np.ndarray]]) -> pd.DataFrame:
        ids, vectors = zip(*rows, strict=True)
        return pd.DataFrame([{"part": part} | index_block(np.array(ids, np.int64), np.stack(vectors))])

    for batch in batches:
        for part, vec_id, vector in zip(batch["part"], batch["vec_id"], batch["embedding"], strict=True):
            rows = waiting.setdefault(len(vector), [])
            rows.append((vec_id, np.asarray(vector, np.int64)))
            if len(rows) == BLOCK_ROWS:
                yield block(rows)
                rows.clear()
    for rows in waiting.values():
        if rows:
            yield block(rows)


def _search(k: int) -> Callable:
    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                index = BlockIndex(row.vec_ids, row.lows, row.widths, row.slices)
                found = [
                    (query["vec_id"], vec_id, score)
                    for query in row.queries
                    if len(query["embedding"]) == len(index.lows)
                    for vec_id, score in index.top(query["vec_id"], list(map(int, query["embedding"])), k)
                ]
                yield pd.DataFrame(found, columns=["query_id", "vec_id", "score"])

    return search


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The k vectors with the highest integer inner product for each query.

    Both tables have ``vec_id`` and ``embedding``; components are compared as
    floor(256 * x).  Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and
    ``score``; equal scores rank by smaller id, and a query never finds its own
    id.  A query with fewer candidates gets fewer rows.  Null or empty vectors,
    ones with null or non-finite components and ones without id take no part;
    vectors of different dimension do not meet.  Scores must fit 64 bits.

    Each block of queries meets each part of the index once; a part yields k
    rows per query at most.
    """

    def quantised(rows: DataFrame) -> DataFrame:
        integers = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE))
        return rows.where(usable(F.col("embedding")) & F.col("vec_id").isNotNull()).select(
            F.col("vec_id").cast("long").alias("vec_id"), integers.alias("embedding")
        )

    index = quantised(vectors).select(F.spark_partition_id().alias("part"), "vec_id", "embedding")
    index = stored(index.mapInPandas(_build, INDEX), "bit-index")
    asked = stored(quantised(queries), "queries")
    n_parts = (index.agg(F.max("part")).first()[0] or 0) + 1
    n_blocks = max(1, asked.count() // QUERY_BLOCK)
    blocks = asked.groupBy(F.pmod(F.xxhash64("vec_id"), F.lit(n_blocks)).alias("block")).agg(
        F.collect_list(F.struct("vec_id", "embedding")).alias("queries")
    )
    sent = blocks.select("queries", F.explode(F.sequence(F.lit(0), F.lit(n_parts - 1))).alias("part"))
    found = sent.join(index, "part").select("vec_ids", "lows", "widths", "slices", "queries")
    best = found.mapInPandas(_search(k), "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every fiftieth vector of the folder."""
    vectors = table(spark, folder, "embeddings")
    return top_k(vectors, vectors.where(F.col("vec_id") % 50 == 0))
