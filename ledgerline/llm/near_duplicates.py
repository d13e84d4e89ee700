"""Link near-duplicate documents by MinHash bands and exact set comparison.

Documents with equal shingle sets are joined first and compared as one.  The
others meet in buckets of equal signature bands.  In every bucket, all members
are compared with the one of smallest id only (a star), which bounds the pairs
by the bucket's size.  Where that leaves a bucket in several components, the
links that a star cannot see are looked for between components, among all partners
whose signatures do not rule a link out.  The full shingle sets are compared right
there, and of the links found only those stay that join components, at most one
per member.  Only full shingle sets confirm links.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.components import components
from ledgerline.llm.shingles import BINS, Shingler, band_keys, mixed, signature
from ledgerline.llm.storage import stored, table

SHINGLE_WORDS = 5
#: Least similarity in per cent: shared shingles of all shingles of two sets.
THRESHOLD = 80
#: A pair at the threshold shares no band with a chance of 3 in a million.
BANDS, ROWS = 32, 5
#: Signature agreement below the threshold by four standard errors rules a
#: link out between components.
LEAST_AGREEMENT = 0.70
#: Members of a bucket compared with each other at a time, and most of their shingles.
BLOCK_ROWS = 1024
BLOCK_SHINGLES = 1 << 20


def _describe(n_words: int) -> Callable:
    """Per document: set size, a 128-bit name of the set, band keys, short signature."""

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shingler = Shingler(n_words)
        for batch in batches:
            rows = []
            for shingles in shingler.sets(batch["text"]):
                values = signature(shingles)
                names = np.array([mixed(shingles).sum(), np.bitwise_xor.reduce(mixed(~shingles))], np.uint64)
                bands = band_keys(values, BANDS, ROWS) if len(shingles) else np.zeros(0, np.uint64)
                rows.append((len(shingles), *names.view(np.int64), bands.view(np.int64), (values & np.uint64(255)).astype(np.uint8).tobytes()))
            columns = ["n_shingles", "name", "second_name", "bands", "signature"]
            described = pd.DataFrame(rows, columns=columns)
            described.insert(0, "doc_id", batch["doc_id"].to_numpy())
            yield described

    return describe


def _sets(n_words: int) -> Callable:
    def sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shingler = Shingler(n_words)
        for batch in batches:
            shingles = [found.view(np.int64) for found in shingler.sets(batch["text"])]
            yield pd.DataFrame({"id": batch["doc_id"], "shingles": shingles})

    return sets


def _confirmed(pairs: DataFrame, sets: DataFrame, threshold: int) -> DataFrame:
    """The pairs (``a``, ``b``) whose full sets are similar enough."""
    first = sets.select(F.col("id").alias("a"), F.col("shingles").alias("of_a"))
    second = sets.select(F.col("id").alias("b"), F.col("shingles").alias("of_b"))
    shared = F.size(F.array_intersect("of_a", "of_b"))
    union = F.size("of_a") + F.size("of_b") - F.col("shared")
    compared = pairs.join(first, "a").join(second, "b").withColumn("shared", shared)
    return compared.where(F.col("shared") * 100 >= union * threshold).select("a", "b")


def _agreement(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Share of equal bins for every pair of two sides' signatures."""
    equal = left[:, None, :] == right[None, :, :]
    # Eight bins are summed at a time: a byte holds at most BINS / 8 of them.
    eighths = equal.view(np.uint64).sum(axis=2)
    return eighths[:, :, None].view(np.uint8).sum(axis=2) / BINS


class Joined:
    """Which components have been joined so far."""

    def __init__(self):
        self.above: dict[int, int] = {}

    def top(self, component: int) -> int:
        while (above := self.above.get(component, component)) != component:
            self.above[component] = self.above.get(above, above)
            component = above
        return component

    def join(self, a: int, b: int) -> None:
        self.above[self.top(a)] = self.top(b)


def _apart(row, left: tuple, right: tuple, threshold: int, joined: Joined) -> Iterator[tuple[int, int]]:
    """Links between two sides' rows that join components.

    A pair is left to the bucket of the first band it shares; those with the
    bucket's hub have been compared.
    """
    for at in range(0, len(left[0]), 128):
        ids, groups, sizes, signatures, bands, sets = (column[at : at + 128] for column in left)
        agree = _agreement(signatures, right[3])
        small = np.minimum(sizes[:, None], right[2][None, :]) * 100
        large = np.maximum(sizes[:, None], right[2][None, :]) * threshold
        agree[(agree < LEAST_AGREEMENT) | (groups[:, None] == right[1][None, :]) | (small < large)] = 0
        i, j = np.nonzero(agree)
        shared = bands[i] == right[4][j]
        is_first = bands[i, shared.argmax(axis=1)] == row.bucket
        is_new = np.flatnonzero(is_first & (ids[i] != row.hub) & (right[0][j] != row.hub))
        # The likeliest links come first, so that few pairs are left to compare.
        for pair in is_new[np.argsort(-agree[i[is_new], j[is_new]], kind="stable")].tolist():
            a, b = i[pair], j[pair]
            if joined.top(int(groups[a])) == joined.top(int(right[1][b])):
                continue
            both = len(np.intersect1d(sets[a], right[5][b], assume_unique=True))
            if both * 100 >= (len(sets[a]) + len(right[5][b]) - both) * threshold:
                joined.join(int(groups[a]), int(right[1][b]))
                yield int(ids[a]), int(right[0][b])


def _across(threshold: int) -> Callable:
    """Links within one pair of blocks that join components.

    Nothing has to be found within the largest component, so its rows are only
    compared with those of the others.
    """

    def across(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found: list[tuple[int, int]] = []
            for row in batch.itertuples(index=False):
                joined = Joined()
                left = _unpacked(row.left)
                right = left if row.i == row.j else _unpacked(row.right)
                groups, counts = np.unique(np.concatenate([left[1], right[1]]), return_counts=True)
                largest = groups[counts.argmax()]
                others = [tuple(column[side[1] != largest] for column in side) for side in (left, right)]
                found += _apart(row, others[0], right, threshold, joined)
                if row.i != row.j:
                    rest = tuple(column[left[1] == largest] for column in left)
                    found += _apart(row, others[1], rest, threshold, joined)
            yield pd.DataFrame(found, columns=["a", "b"], dtype=np.int64)

    return across


def _unpacked(rows) -> tuple[np.ndarray, ...]:
    sets = np.empty(len(rows), object)
    for at, row in enumerate(rows):
        sets[at] = row["shingles"]
    return (
        np.array([row["id"] for row in rows], np.int64),
        np.array([row["group"] for row in rows], np.int64),
        np.array([row["n_shingles"] for row in rows], np.int64),
        np.frombuffer(b"".join(row["signature"] for row in rows), np.uint8).reshape(-1, BINS),
        np.array([row["bands"] for row in rows], np.int64).reshape(-1, BANDS),
        sets,
    )


def _links_across(members: DataFrame, distinct: DataFrame, sets: DataFrame, groups: DataFrame, threshold: int) -> DataFrame:
    """Links between the components of each bucket, as few as join them."""
    grouped = members.join(groups, members.id == groups.node, "left").select(
        "bucket", "hub", "id", "n_shingles", F.coalesce("component", "id").alias("group")
    )
    split = grouped.groupBy("bucket").agg(
        F.min("group").alias("first"), F.max("group").alias("last"),
        F.ceil(F.greatest(F.count("*") / BLOCK_ROWS, F.sum("n_shingles") / BLOCK_SHINGLES)).cast("int").alias("n_blocks"),
    )
    grouped = grouped.join(split.where("first <> last").select("bucket", "n_blocks"), "bucket")
    signed = grouped.join(distinct.select("id", "signature", "bands"), "id").join(sets, "id")
    block = F.pmod(F.xxhash64("id"), "n_blocks").cast("int").alias("block")
    blocks = stored(
        signed.groupBy("bucket", "hub", "n_blocks", block).agg(
            F.collect_list(F.struct("id", "group", "n_shingles", "signature", "bands", "shingles")).alias("rows")
        ),
        "bucket-blocks",
    )
    whole = blocks.where("n_blocks = 1").select(
        "bucket", "hub", F.lit(0).alias("i"), F.lit(0).alias("j"), F.col("rows").alias("left"), F.lit(None).cast(blocks.schema["rows"].dataType).alias("right")
    )
    parts = blocks.where("n_blocks > 1")
    left = parts.select(
        "bucket", "hub", F.col("block").alias("i"), F.col("rows").alias("left"),
        F.explode(F.sequence(F.col("block"), F.col("n_blocks") - 1)).alias("j"),
    )
    right = parts.select(
        "bucket", F.col("block").alias("j"), F.col("rows").alias("right"),
        F.explode(F.sequence(F.lit(0), F.col("block"))).alias("i"),
    )
    pairs = whole.unionByName(left.join(right, ["bucket", "i", "j"]).select("bucket", "hub", "i", "j", "left", "right"))
    return pairs.mapInPandas(_across(threshold), "a long, b long")


def _nearest_hubs(links: DataFrame) -> DataFrame:
    """``node`` and ``component``: parts of components, in two steps along the stars.

    Rows of one part are linked for certain; a component can still have several.
    """
    least = stored(links.groupBy(F.col("b").alias("node")).agg(F.min("a").alias("component")), "hubs")
    above = least.select(F.col("node").alias("component"), F.col("component").alias("above"))
    return least.join(above, "component", "left").select("node", F.coalesce("above", "component").alias("component"))


def link_documents(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, threshold: int = THRESHOLD) -> DataFrame:
    """Near-duplicate groups of documents.

    Returns per row of ``docs``: ``doc_id``, ``n_shingles``, ``component_id``
    (the smallest id reachable by links, its own included) and ``kept``
    (whether that is its own).  Two documents are linked if they share at least
    ``threshold`` per cent of all their different shingles.  Null, empty and
    blank texts have no shingles and link with nothing; a row without id links
    with nothing and is kept; repeated rows each get the same result; other
    columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    described = stored(
        texts.mapInPandas(
            _describe(shingle_words),
            "doc_id long, n_shingles long, name long, second_name long, bands array<long>, signature binary",
        ),
        "shingles",
    )
    linkable = described.where(F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0))
    first = F.min_by(F.struct("doc_id", "n_shingles", "bands", "signature"), "doc_id").alias("first")
    distinct = stored(
        linkable.groupBy("name", "second_name").agg(first).select(
            "name", "second_name", F.col("first.doc_id").alias("id"), "first.n_shingles", "first.bands", "first.signature"
        ),
        "different-documents",
    )

    members = distinct.select("id", "n_shingles", F.explode("bands").alias("bucket"))
    buckets = members.groupBy("bucket").agg(F.min("id").alias("hub"), F.count("*").alias("size")).where("size > 1")
    members = stored(members.join(buckets, "bucket"), "buckets")
    candidates = members.select("id").distinct()
    sets = stored(
        texts.join(candidates, texts.doc_id == candidates.id, "left_semi")
        .mapInPandas(_sets(shingle_words), "id long, shingles array<long>")
        .dropDuplicates(["id"]),
        "candidate-sets",
    )
    stars = members.where("id <> hub").select(F.col("hub").alias("a"), F.col("id").alias("b")).distinct()
    links = stored(_confirmed(stars, sets, threshold), "confirmed")
    groups = _nearest_hubs(links)
    more = stored(_links_across(members.where("size > 2"), distinct, sets, groups, threshold), "links-across")
    groups = components(links.unionByName(more))

    named = stored(
        distinct.join(groups, distinct.id == groups.node, "left").select(
            "name", "second_name", F.coalesce("component", "id").alias("component_id")
        ),
        "document-components",
    )
    rows = described.select("doc_id", "n_shingles", "name", "second_name")
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    component = F.when(F.col("doc_id").isNotNull(), component)
    return rows.join(named, ["name", "second_name"], "left").select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"),
    )


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the folder's documents by pairs of words."""
    return link_documents(table(spark, folder, "documents"), shingle_words=2)


def one_of_each_group(docs: DataFrame, **options) -> DataFrame:
    """``docs`` without near duplicates: the row with the smallest id of each group stays."""
    kept = link_documents(docs, **options).where("kept").select(F.col("doc_id").alias("kept_id")).distinct()
    return docs.join(kept, docs.doc_id.eqNullSafe(kept.kept_id), "left_semi")
