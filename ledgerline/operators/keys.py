"""Surrogate keys that stay unique across successive loads.

Ids are ``base + 1 + n`` where ``base`` is the largest id already stored and
``n`` numbers the load's rows densely, ordered by a load-unit column (the
day): every id of a later day is greater than every id of an earlier day,
so loading days one by one or as one set obeys the same laws.

Numbering is distributed.  Rows are sorted by day within their partition
and tagged with (partition, position); the tagged rows are checkpointed to
the session's shared checkpoint folder, so the counting pass and the
numbering pass read the very same blocks even when the input came through a
shuffle or columns were pruned differently.  One small aggregation counts
rows per (day, partition), a running sum over those counts gives each block
its offset, and each row adds its position inside its block.  No global
sort, no single task.  The block counts (days x partitions rows: metadata,
not data) are brought to the driver to compute the offsets, as a
zip-with-index does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def assign_ids(df: DataFrame, base: int, order_column: str = "p_date", id_column: str = "id") -> DataFrame:
    """``df`` with a new positive, unique ``id_column`` greater than ``base``."""
    blocks = (
        df.sortWithinPartitions(F.asc_nulls_first(order_column))
        .withColumn("_block", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    counts = (
        blocks.groupBy(order_column, "_block")
        .agg(F.count(F.lit(1)).alias("n"), F.min("_pos").alias("first"))
        .collect()
    )
    counts.sort(key=lambda r: (r[order_column] is not None, r[order_column] or 0, r["_block"]))
    offsets, running = [], 0
    for r in counts:
        offsets.append((r[order_column], r["_block"], r["first"], running))
        running += r["n"]
    schema = T.StructType(
        [
            T.StructField("_unit", df.schema[order_column].dataType),
            T.StructField("_b", T.IntegerType()),
            T.StructField("_first", T.LongType()),
            T.StructField("_offset", T.LongType()),
        ]
    )
    table = F.broadcast(df.sparkSession.createDataFrame(offsets, schema))
    joined = blocks.join(
        table, (F.col(order_column).eqNullSafe(F.col("_unit"))) & (F.col("_block") == F.col("_b"))
    )
    new_id = F.lit(base) + 1 + F.col("_offset") + (F.col("_pos") - F.col("_first"))
    return joined.select(*[blocks[c] for c in df.columns], new_id.cast("bigint").alias(id_column))
