"""Declared-constraint checks run before a write.

Parquet stores neither NOT NULL nor PRIMARY KEY constraints, so a load
checks its batch explicitly and refuses the write when a check fails.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class ConstraintError(ValueError):
    """A batch breaks a declared constraint; nothing was written."""


def null_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """One row per column: (column_name, null_count), from one aggregation."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    pairs = ", ".join(f"'{c}', `{c}`" for c in columns)
    return counts.selectExpr(f"stack({len(columns)}, {pairs}) AS (column_name, null_count)").select(
        "column_name", F.col("null_count").cast("bigint").alias("null_count")
    )


def key_violations(batch: DataFrame, key: list[str], stored: DataFrame | None = None) -> DataFrame:
    """Key values that occur in two or more batch rows, or in one batch row
    and the stored keys: ``key``, ``batch_rows`` and ``stored``."""
    counts = batch.groupBy(*key).agg(F.count(F.lit(1)).alias("batch_rows"))
    if stored is None:
        out = counts.withColumn("stored", F.lit(False))
    else:
        held = stored.select(*key).distinct().withColumn("stored", F.lit(True))
        out = counts.join(held, key, "left").withColumn("stored", F.coalesce(F.col("stored"), F.lit(False)))
    return out.where((F.col("batch_rows") >= 2) | F.col("stored"))


def require_not_null(df: DataFrame, columns: list[str], what: str) -> None:
    """Raise when any of ``columns`` holds a null."""
    row = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns]).first()
    bad = {c: row[c] for c in columns if row[c]}
    if bad:
        raise ConstraintError(f"{what}: nulls in required columns {bad}")


def require_new_keys(batch: DataFrame, key: list[str], stored: DataFrame | None, what: str) -> None:
    """Raise when the batch repeats a key or holds a key already stored."""
    bad = key_violations(batch, key, stored).limit(5).collect()
    if bad:
        raise ConstraintError(f"{what}: repeated or stored keys {[tuple(r) for r in bad]}")
