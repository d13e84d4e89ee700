"""Mine hard negatives: rows of another label that score close to an anchor's positives.

Scores are exact integer inner products.  Vectors are laid out in tiles, and every
tile of anchors meets every tile of candidates in one Strassen multiplication.
What a tile adds to an anchor's answer is a heap of bounded size, and heaps of
different tiles merge, so neither a task nor a shuffle holds more than a few rows
per anchor and part.

Two passes are made: the first finds the positives, whose scores open a window
for each, and the second fills the windows with rows of other labels.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.bit_index import SCALE, usable
from ledgerline.llm.storage import stored

CANDIDATE_ROWS = 2048
ANCHOR_ROWS = 256
#: Sides up to this length are multiplied directly.
SMALLEST_SIDE = 32
#: Heap entries a task keeps before it hands them on.
MOST_ENTRIES = 2_000_000
#: No score is as low as this.
NONE = np.iinfo(np.int64).min

TILE = "part int, dimension int, vec_ids array<long>, labels array<long>, numbers binary, positives array<array<long>>"
FOUND = "anchor_id long, place int, vec_id long, score long"


def multiply(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The product of two integer matrices by Strassen's recursion.

    Odd sides get a row or column of zeros.  Sums may wrap around on the way; the
    result is exact if its own values fit.
    """
    if min(*a.shape, b.shape[1]) <= SMALLEST_SIDE:
        return a @ b
    rows, columns = a.shape[0], b.shape[1]
    a = np.pad(a, [(0, side % 2) for side in a.shape])
    b = np.pad(b, [(0, side % 2) for side in b.shape])
    i, k, j = a.shape[0] // 2, a.shape[1] // 2, b.shape[1] // 2
    a11, a12, a21, a22 = a[:i, :k], a[:i, k:], a[i:, :k], a[i:, k:]
    b11, b12, b21, b22 = b[:k, :j], b[:k, j:], b[k:, :j], b[k:, j:]
    p1 = multiply(a11 + a22, b11 + b22)
    p2 = multiply(a21 + a22, b11)
    p3 = multiply(a11, b12 - b22)
    p4 = multiply(a22, b21 - b11)
    p5 = multiply(a11 + a12, b22)
    p6 = multiply(a21 - a11, b11 + b12)
    p7 = multiply(a12 - a22, b21 + b22)
    product = np.empty((2 * i, 2 * j), np.int64)
    product[:i, :j] = p1 + p4 - p5 + p7
    product[:i, j:] = p3 + p5
    product[i:, :j] = p2 + p4
    product[i:, j:] = p1 - p2 + p3 + p6
    return product[:rows, :columns]


class Heaps:
    """The k highest scores of many heaps, equal scores by smaller id.

    A heap is named by anchor and place; entries are columns of anchor, place,
    vec_id and score.
    """

    def __init__(self, k: int):
        self.k = k
        self.entries = np.zeros((4, 0), np.int64)
        self.pending: list[np.ndarray] = []
        self.n_pending = 0

    def push(self, anchors: np.ndarray, place: int, vec_ids: np.ndarray, scores: np.ndarray) -> None:
        """Offer one row of scores per anchor; those equal to NONE are no candidates."""
        if scores.shape[1] > self.k:
            limit = np.partition(scores, -self.k, axis=1)[:, [-self.k]]
            row, column = np.nonzero((scores >= limit) & (scores != NONE))
        else:
            row, column = np.nonzero(scores != NONE)
        self.pending.append(np.stack([anchors[row], np.full(len(row), place), vec_ids[column], scores[row, column]]))
        self.n_pending += len(row)
        if self.n_pending > max(self.entries.shape[1], 1 << 16):
            self.merge()

    def merge(self) -> np.ndarray:
        """Cut every heap to its k highest entries."""
        found = np.concatenate([self.entries, *self.pending], axis=1)
        found = found[:, np.lexsort((found[2], ~found[3], found[1], found[0]))]
        is_first = np.ones(found.shape[1], bool)
        is_first[1:] = (found[:2, 1:] != found[:2, :-1]).any(axis=0)
        first = np.flatnonzero(is_first)
        rank = np.arange(found.shape[1]) - np.repeat(first, np.diff(first, append=found.shape[1]))
        self.entries, self.pending, self.n_pending = found[:, rank < self.k], [], 0
        return self.entries

    def drain(self) -> pd.DataFrame:
        """All entries, which are then forgotten."""
        anchor, place, vec_id, score = self.merge()
        self.entries = self.entries[:, :0]
        return pd.DataFrame({"anchor_id": anchor, "place": place, "vec_id": vec_id, "score": score})


def _tiles(most_rows: int) -> Callable:
    """Lay a partition's vectors out in tiles of one dimension."""

    def tiles(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting: dict[int, list] = {}

        def tile(dimension: int, rows: list) -> pd.DataFrame:
            parts, ids, labels, vectors, positives = zip(*rows, strict=True)
            numbers = np.stack(vectors).astype(np.int64).tobytes()
            columns = [parts[0], dimension, list(ids), list(labels), numbers, [list(row) for row in positives]]
            return pd.DataFrame([columns], columns=[name.split()[0] for name in TILE.split(", ")])

        for batch in batches:
            for row in batch[["part", "vec_id", "label", "embedding", "positives"]].itertuples(index=False, name=None):
                rows = waiting.setdefault(len(row[3]), [])
                rows.append(row)
                if len(rows) == most_rows:
                    yield tile(len(row[3]), rows)
                    rows.clear()
        for dimension, rows in waiting.items():
            if rows:
                yield tile(dimension, rows)

    return tiles


def _scan(k: int, fill: Callable) -> Callable:
    """Multiply pairs of tiles and let ``fill`` offer their scores to the task's heaps."""

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        heaps = Heaps(k)
        for batch in batches:
            for row in batch.itertuples(index=False):
                anchors = np.frombuffer(row.numbers, np.int64).reshape(len(row.vec_ids), -1)
                others = np.frombuffer(row.other_numbers, np.int64).reshape(len(row.other_ids), -1)
                fill(heaps, row, multiply(anchors, others.T))
            if heaps.entries.shape[1] > MOST_ENTRIES:
                yield heaps.drain()
        yield heaps.drain()

    return scan


def _offer_positives(heaps: Heaps, row, scores: np.ndarray) -> None:
    same = row.labels[:, None] == row.other_labels[None, :]
    other_row = row.vec_ids[:, None] != row.other_ids[None, :]
    heaps.push(row.vec_ids, 0, row.other_ids, np.where(same & other_row, scores, NONE))


def _offer_negatives(low: int, high: int) -> Callable:
    """Rows of other labels from ``low`` to ``high`` per cent of a positive's score."""

    def per_cent(score: np.ndarray, share: int) -> tuple[np.ndarray, np.ndarray]:
        return score // 100 * share, score % 100 * share  # their sum, over 100, without overflow

    def offer(heaps: Heaps, row, scores: np.ndarray) -> None:
        differs = (row.labels[:, None] != row.other_labels[None, :]) & (row.vec_ids[:, None] != row.other_ids[None, :])
        for place in range(max(map(len, row.positives), default=0)):
            has_place = np.array([len(found) > place for found in row.positives])
            positive = np.array([found[place] for found in row.positives if len(found) > place], np.int64)
            whole, rest = per_cent(positive, low)
            least = whole - (-rest // 100)
            whole, rest = per_cent(positive, high)
            most = whole + rest // 100
            of_place = scores[has_place]
            fits = differs[has_place] & (of_place >= least[:, None]) & (of_place <= most[:, None])
            heaps.push(row.vec_ids[has_place], place, row.other_ids, np.where(fits, of_place, NONE))

    return offer


def _meet(anchors: DataFrame, tiles: DataFrame, n_parts: int, k: int, fill: Callable) -> DataFrame:
    """The k highest entries of each anchor and place over all candidate tiles, ranked from 1."""
    laid_out = stored(anchors.mapInPandas(_tiles(ANCHOR_ROWS), TILE).drop("part"), "anchor-tiles")
    sent = laid_out.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(n_parts - 1))))
    others = tiles.select(
        "part", "dimension", F.col("vec_ids").alias("other_ids"), F.col("labels").alias("other_labels"),
        F.col("numbers").alias("other_numbers"),
    )
    found = sent.join(others, ["part", "dimension"]).mapInPandas(_scan(k, fill), FOUND)
    rank = F.row_number().over(Window.partitionBy("anchor_id", "place").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k)


def hard_negatives(
    vectors: DataFrame,
    anchors: DataFrame,
    n_positives: int = 5,
    n_negatives: int = 10,
    low: int = 30,
    high: int = 90,
) -> DataFrame:
    """The hardest negatives of each anchor and positive.

    Both tables have ``vec_id``, ``embedding`` and an integer ``label``; components
    are compared as floor(256 * x).  An anchor's positives are the ``n_positives``
    rows of its label with the highest inner products.  Its negatives for a
    positive are the ``n_negatives`` highest rows of other labels that score from
    ``low`` to ``high`` per cent of what the positive scores.  Equal scores go by
    smaller id.  Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1),
    ``negative_id``, ``positive_score`` and ``negative_score``.

    Rows without id, label or vector and ones with null or non-finite components
    take no part; vectors of different dimension do not meet.  With fewer rows
    than asked for, all are returned; a positive of negative score has an empty
    window.  Rows that repeat an id never meet each other, but each counts as a
    candidate; of repeated anchors the least row counts.  Empty tables give no
    rows and other columns are ignored.  Scores must fit 64 bits.
    """

    def quantised(rows: DataFrame) -> DataFrame:
        numbers = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE).cast("long"))
        named = F.col("vec_id").isNotNull() & F.col("label").isNotNull()
        return rows.where(named & usable(F.col("embedding"))).select(
            F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), numbers.alias("embedding")
        )

    none = F.array().cast("array<long>")
    part = F.spark_partition_id().alias("part")
    laid_out = quantised(vectors).select(part, "*", none.alias("positives"))
    tiles = stored(laid_out.mapInPandas(_tiles(CANDIDATE_ROWS), TILE), "candidate-tiles")
    n_parts = (tiles.agg(F.max("part")).first()[0] or 0) + 1
    asked = quantised(anchors).groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("row"))
    asked = stored(asked.select("vec_id", "row.*"), "anchors")

    positives = stored(
        _meet(asked.select(part, "*", none.alias("positives")), tiles, n_parts, n_positives, _offer_positives), "positives"
    )
    of_anchor = positives.groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct("rank", "score"))).alias("found"))
    with_positives = asked.join(of_anchor, F.col("anchor_id") == F.col("vec_id")).select(
        part, "vec_id", "label", "embedding", F.col("found.score").alias("positives")
    )
    negatives = _meet(with_positives, tiles, n_parts, n_negatives, _offer_negatives(low, high))
    return negatives.withColumnsRenamed({"vec_id": "negative_id", "score": "negative_score"}).join(
        positives.select(
            "anchor_id", (F.col("rank") - 1).alias("place"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")
        ),
        ["anchor_id", "place"],
    ).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
