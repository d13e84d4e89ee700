"""Connected components of a link table, by alternating star contraction.

Large star: every node tells its larger neighbours the smallest id it knows.
Small star: every node tells its smaller neighbours the same.  Both keep the
graph connected and never add links; after a logarithmic number of turns every
component is a star around its smallest id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.storage import stored


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (smallest id reachable) for nodes with links.

    ``links`` has the columns ``a`` and ``b`` in any order and number; links of
    a node with itself and null ends count for nothing.  The smallest
    neighbours of each turn are stored, so that a node with very many links is
    a skewed join that adaptive execution splits, not one long task.
    """
    stars = stored(_pairs(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))), "links")
    while not _are_stars(stars):
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = both.join(_least(both), "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        large = stored(_pairs(large), "links")
        least = _least(large)
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        roots = least.select("a", F.col("least").alias("b"))
        stars = stored(_pairs(small.unionByName(roots)), "links")
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )


def _pairs(links: DataFrame) -> DataFrame:
    return links.where("a <> b").distinct()


def _least(links: DataFrame) -> DataFrame:
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    return stored(least.select("a", F.least("a", "least").alias("least")), "least")


def _are_stars(links: DataFrame) -> bool:
    """Whether every node either has one smaller neighbour or is one."""
    ends = links.select(F.col("a").alias("node"), F.lit(1).alias("below")).unionByName(
        links.select(F.col("b").alias("node"), F.lit(0).alias("below"))
    )
    nodes = ends.groupBy("node").agg(F.sum("below").alias("below"), F.min("below").alias("least"))
    return nodes.where("below > 1 or below > least").isEmpty()
