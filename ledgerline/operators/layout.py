"""Physical layouts of stored tables: day partitions, hash buckets sorted
within files, and age-tiered archives."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.time import age_tier

# Operation ids are random hexadecimal text, which this codec halves and Spark's default does not.
COMPRESSION = "zstd"

# Marks rows that need not be moved again before they are stored by day.
PLACED = "_placed"
# Rows that one task sorts and stores, about 40 MB of operations.
TASK_ROWS = 500_000
# Copies of one key that a single task may receive.
KEY_COPIES = 2_000_000

_UUID = r"^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}\z"


def pack_ids(df: DataFrame) -> DataFrame:
    """``df`` with its operation ids as 16 bytes, for a shuffle: their text is
    half of a row.  Ids of any other form stay as they are."""
    if "operation_id" not in df.columns:
        return df
    text = F.col("operation_id")
    is_uuid = text.rlike(_UUID)
    packed = F.when(is_uuid, F.unhex(F.replace(text, F.lit("-"), F.lit(""))))
    return df.withColumns({"_id": packed, "operation_id": F.when(is_uuid, F.lit(None)).otherwise(text)})


def unpack_ids(df: DataFrame) -> DataFrame:
    """``df`` as it was before ``pack_ids``."""
    if "_id" not in df.columns:
        return df
    parts = [F.substring("_digits", at, n) for at, n in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    text = F.concat(*[piece for part in parts for piece in (F.lit("-"), part)][1:])
    digits = df.withColumn("_digits", F.lower(F.hex("_id")))
    return digits.withColumn("operation_id", F.coalesce("operation_id", text)).drop("_id", "_digits")


def by_day(df: DataFrame, day_column: str = "p_date") -> DataFrame:
    """``df`` with the rows of a day together, in tasks sized by adaptive
    execution: small days are merged and a very large one is split."""
    return unpack_ids(pack_ids(df).hint("rebalance", day_column))


def by_time(df: DataFrame, time_column: str, key: list[str]) -> DataFrame | None:
    """``df`` spread by ranges of time, then of the other ``key`` columns.

    Copies of a key meet in one task and a task holds few days, so rows can be
    deduplicated and stored by day without another shuffle.  None if a key has
    so many copies that they have to be combined before they are moved.
    """
    found = df.agg(
        F.count(F.lit(1)).alias("n"), F.expr(f"approx_top_k(xxhash64({', '.join(key)}), 1, 10000)").alias("top")
    ).first()
    if found.top and found.top[0]["count"] > KEY_COPIES:
        return None
    tasks = max(df.sparkSession.sparkContext.defaultParallelism, 1 + found.n // TASK_ROWS)
    return df.repartitionByRange(tasks, time_column, *[c for c in key if c != time_column])


def write_days(df: DataFrame, path: str, day_column: str = "p_date", mode: str = "append") -> None:
    """Write ``df`` with one storage partition per day.

    ``mode='overwrite'`` replaces only the days present in ``df`` (dynamic
    partition overwrite); other days are untouched.  Rows are rebalanced by
    day so adaptive execution sizes the write tasks (large days split).
    """
    writer = by_day(df, day_column).write.option("compression", COMPRESSION).partitionBy(day_column)
    if mode == "overwrite":
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    else:
        writer = writer.mode(mode)
    writer.parquet(path)


def write_clustered(
    df: DataFrame,
    table_name: str,
    path: str,
    hash_columns: list[str],
    sort_columns: list[str],
    buckets: int,
    partition_columns: list[str] | None = None,
) -> None:
    """Store ``df`` as a bucketed table: rows spread by a hash of
    ``hash_columns`` into ``buckets`` buckets, each file sorted by
    ``sort_columns``; ``partition_columns`` split it into folders first.

    Rows are first spread by their bucket, so each write task holds exactly one bucket and writes one sorted file; the
    table is registered in the session catalog at ``path``, and later joins
    or aggregations on the hash columns read it without a shuffle.
    """
    # The hash by which Spark assigns a row to its bucket.
    numbered = df.withColumn("_bucket", F.pmod(F.hash(*hash_columns), F.lit(buckets)))
    spread = unpack_ids(pack_ids(numbered).repartitionById(buckets, F.col("_bucket"))).select(*df.columns)
    writer = spread.write.mode("overwrite").option("compression", COMPRESSION)
    (
        writer.partitionBy(*partition_columns or [])
        .bucketBy(buckets, *hash_columns)
        .sortBy(*sort_columns)
        .option("path", path)
        .saveAsTable(table_name)
    )


def with_tier(df: DataFrame, as_of, day_column: str = "p_date") -> DataFrame:
    """``df`` with the storage tier of its day: ``tier_start`` and ``grain``."""
    tier, grain = age_tier(F.col(day_column), as_of)
    return df.withColumn("tier_start", tier).withColumn("grain", grain)


def write_tiers(df: DataFrame, path: str, as_of, day_column: str = "p_date", sort_columns: list[str] | None = None) -> None:
    """Write an archive copy partitioned by age tier (day, month or year
    start), keeping each row's own day as a stored column and rows sorted by
    day within each tier's files."""
    tiered = with_tier(df, as_of, day_column)
    order = [day_column] + list(sort_columns or [])
    (
        tiered.hint("rebalance", "tier_start")
        .sortWithinPartitions("tier_start", *order)
        .write.mode("overwrite")
        .partitionBy("tier_start")
        .parquet(path)
    )
