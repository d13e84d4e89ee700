"""Link near-duplicate vectors with one-bit codes and exact recomputation.

A shared random rotation turns each unit vector o into one sign bit per
dimension; the code c (signs over the root of the dimension) is stored with
f = <c, o>.  For another unit vector q, <c, q> / f estimates their cosine
without bias.  The part of q across o can move the estimate by no more than
sqrt(1 - cos ** 2) * sqrt(1 - f ** 2) / f, so an estimate below the threshold
by more than that rules a pair out for certain, and only the other pairs are
computed in full.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.bit_index import usable
from ledgerline.llm.components import components
from ledgerline.llm.storage import stored, table

THRESHOLD = 0.98
#: Vectors compared with each other at a time; bounds a task's memory.
BLOCK_ROWS = 1024
#: Covers rounding of the estimate.
SLACK = 1e-6


def rotation(dimension: int) -> np.ndarray:
    """A random orthogonal matrix, the same in every process."""
    return np.linalg.qr(np.random.default_rng(dimension).standard_normal((dimension, dimension)))[0]


def codes(units: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rotated unit vectors, their sign codes and the codes' correction factors."""
    rotated = units @ rotation(units.shape[1])
    signs = np.where(rotated >= 0, 1.0, -1.0)
    return rotated, signs, np.abs(rotated).sum(axis=1) / np.sqrt(units.shape[1])


def linked_pairs(left: np.ndarray, right: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs of non-zero vectors with a cosine of ``threshold`` or more."""
    norms = np.linalg.norm(left, axis=1), np.linalg.norm(right, axis=1)
    _, signs, factors = codes(left / norms[0][:, None])
    rotated, _, _ = codes(right / norms[1][:, None])
    estimates = signs @ rotated.T / np.sqrt(left.shape[1]) / factors[:, None]
    spread = np.sqrt((1 - threshold**2) * np.maximum(0, 1 - factors**2)) / factors
    i, j = np.nonzero(estimates >= (threshold - spread - SLACK)[:, None])
    cosines = np.empty(len(i))
    for at in range(0, len(i), 1 << 16):
        part = slice(at, at + (1 << 16))
        products = np.einsum("nd,nd->n", left[i[part]], right[j[part]])
        cosines[part] = products / (norms[0][i[part]] * norms[1][j[part]])
    close = cosines >= threshold
    return i[close], j[close]


def _compare(threshold: float) -> Callable:
    """Per vector with links in a pair of blocks: how many, and its group's smallest id."""

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                ids, copies, vectors = _unpacked(row.left)
                if row.i == row.j:
                    i, j = linked_pairs(vectors, vectors, threshold)
                    i, j = i[i != j], j[i != j]
                else:
                    other_ids, other_copies, others = _unpacked(row.right)
                    i, j = linked_pairs(vectors, others, threshold)
                    i, j = np.concatenate([i, j + len(ids)]), np.concatenate([j + len(ids), i])
                    ids, copies = np.concatenate([ids, other_ids]), np.concatenate([copies, other_copies])
                links = np.bincount(i, copies[j], len(ids)).astype(np.int64)
                group = ids.copy()
                while True:
                    known = group.copy()
                    np.minimum.at(group, i, group[j])
                    if (known == group).all():
                        break
                linked = links > 0
                yield pd.DataFrame({"node": ids[linked], "links": links[linked], "other": group[linked]})

    return compare


def _unpacked(rows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return (
        np.array([row["vec_id"] for row in rows], np.int64),
        np.array([row["copies"] for row in rows], np.int64),
        np.stack([np.asarray(row["embedding"], np.float64) for row in rows]),
    )


def link_vectors(vectors: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Links and components among vectors with the same label.

    ``vectors`` has ``vec_id`` (unique), ``embedding`` and ``label``.  Returns
    ``vec_id``, ``n_links`` (other vectors with a cosine of at least
    ``threshold``), ``component_id`` (smallest id reachable by links) and
    ``kept`` (whether that is the vector itself).  Null, empty and zero
    vectors, ones with null or non-finite components and ones without label
    link with nothing and are kept; so do vectors of different dimension.

    Equal vectors are compared once and counted as often as they occur.  The
    different ones of a label are dealt to blocks, and every pair of blocks is
    compared in one step, so a label of any size spreads over many tasks; what
    leaves a step is one row per linked vector, not one per pair.
    """
    not_zero = F.exists("embedding", lambda x: x != 0)
    key = F.struct(F.xxhash64("embedding"), F.xxhash64("embedding", F.lit(1)))
    rows = vectors.select(
        "vec_id", "label", "embedding",
        F.when(usable(F.col("embedding")) & not_zero & F.col("label").isNotNull(), key).alias("content"),
    )
    distinct = stored(
        rows.where(F.col("content").isNotNull())
        .groupBy("label", "content")
        .agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"), F.first("embedding").alias("embedding")),
        "distinct-vectors",
    )
    shape = ["label", F.size("embedding").alias("dimension")]
    sizes = distinct.groupBy(*shape).agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("n_blocks"))
    dealt = distinct.select("*", shape[1]).join(sizes, ["label", "dimension"])
    block = F.pmod(F.xxhash64("vec_id"), "n_blocks").cast("int").alias("block")
    blocks = stored(
        dealt.groupBy("label", "dimension", "n_blocks", block).agg(
            F.collect_list(F.struct("vec_id", "copies", "embedding")).alias("rows")
        ),
        "vector-blocks",
    )
    left = blocks.select(
        "label", "dimension", F.col("block").alias("i"), F.col("rows").alias("left"),
        F.explode(F.sequence(F.col("block"), F.col("n_blocks") - 1)).alias("j"),
    )
    right = blocks.select(
        "label", "dimension", F.col("block").alias("j"), F.col("rows").alias("right"),
        F.explode(F.sequence(F.lit(0), F.col("block"))).alias("i"),
    )
    pairs = left.join(right, ["label", "dimension", "i", "j"]).select("i", "j", "left", "right")
    found = stored(pairs.mapInPandas(_compare(threshold), "node long, links long, other long"), "vector-links")

    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    groups = components(found.select(F.col("node").alias("a"), F.col("other").alias("b")))
    described = stored(
        distinct.select("label", "content", "vec_id", "copies")
        .join(links, F.col("vec_id") == links.node, "left")
        .drop("node")
        .join(groups, F.col("vec_id") == groups.node, "left")
        .select(
            "label", "content",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "vec_id").alias("component_id"),
        ),
        "vector-components",
    )
    component = F.coalesce("component_id", "vec_id")
    return rows.join(described, ["label", "content"], "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        (F.col("vec_id") == component).alias("kept"),
    )


def vector_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups among the folder's embeddings."""
    return link_vectors(table(spark, folder, "embeddings"))
