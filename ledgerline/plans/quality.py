"""Data-quality profiles and pre-write checks of the source tables.

Profiles read the source unvalidated, every day, repeats included.  Checks
report what would make a write fail (missing required values, repeated keys)
so a load can refuse the write before touching storage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline import schemas
from ledgerline.operators.conform import check_types as conform_rows
from ledgerline.operators.conform import stage_transactions, transaction_reason
from ledgerline.functions.time import cut_to_millis
from ledgerline.operators.constraints import key_violations, null_counts
from ledgerline.sources.tables import read_source


def _flag(cond: Column) -> Column:
    return F.when(cond, 1).otherwise(0)


def dq_rate_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows of the source rates and distinct publication instants (not days)."""
    rates = read_source(spark, source_dir, "src_currencies")
    return rates.agg(F.count(F.lit(1)).alias("row_count"), F.count_distinct("date_update").alias("days"))


def dq_negative_senders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows of the source operations, those with a negative sender, and their
    percentage; null count and share on empty input."""
    tx = read_source(spark, source_dir, "src_transactions")
    agg = tx.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.sum(_flag(F.col("account_number_from") < 0)).cast("bigint").alias("test_count"),
    )
    share = F.when(F.col("row_count") > 0, F.lit(100.0) * F.col("test_count") / F.col("row_count"))
    return agg.select("row_count", "test_count", share.cast("double").alias("share_"))


def dq_type_frequency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows per exact transaction type (null its own group), most frequent first."""
    tx = read_source(spark, source_dir, "src_transactions")
    counts = tx.groupBy("transaction_type").agg(F.count(F.lit(1)).alias("row_count"))
    return counts.orderBy(F.desc("row_count"), F.asc_nulls_last("transaction_type"))


def check_types(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every source operation row with the reason it cannot be staged, or null."""
    return conform_rows(read_source(spark, source_dir, "src_transactions"))


def _staged(spark: SparkSession, source_dir: str) -> DataFrame:
    return stage_transactions(read_source(spark, source_dir, "src_transactions"))


def check_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """Missing values per required detail column in the staged operations
    batch; the batch may be written only when every count is 0."""
    return null_counts(_staged(spark, source_dir), schemas.TRANSACTION_COLUMNS)


def check_primary_key(spark: SparkSession, source_dir: str, stored: DataFrame | None = None) -> DataFrame:
    """Keys (operation_id, transaction_dt) of the staged batch that repeat or
    are already stored; the batch may be written only when there are none."""
    return key_violations(_staged(spark, source_dir), schemas.OPERATION_KEY, stored)


def duplicate_keys_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged operation keys held by two or more rows, with how many distinct
    rows (and distinct valid rows) their copies form.

    Exact copies are counted first per distinct row, which combines map-side,
    so a key arriving a great many times is reduced before the shuffle.
    """
    staged = _staged(spark, source_dir).drop("p_date")
    valid = F.col("account_number_from") > 0
    for c in schemas.TRANSACTION_COLUMNS:
        valid = valid & F.col(c).isNotNull()
    rows = staged.groupBy(*schemas.TRANSACTION_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    rows = rows.withColumn("valid", F.coalesce(valid, F.lit(False)))
    out = rows.groupBy(*schemas.OPERATION_KEY).agg(
        F.sum("n").alias("copies"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.sum(_flag(F.col("valid"))).cast("bigint").alias("valid_distinct_rows"),
    )
    return out.where(F.col("copies") >= 2)


def dq_daily_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per day of the source operations (null day for rows without a
    timestamp): volume, incomplete rows, negative and zero senders, malformed
    rows, distinct lower-cased ids and repeated rows."""
    tx = read_source(spark, source_dir, "src_transactions")
    incomplete = F.lit(False)
    for c in schemas.TRANSACTION_COLUMNS:
        incomplete = incomplete | F.col(c).isNull()
    per_row = tx.groupBy(*schemas.TRANSACTION_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    per_row = per_row.select(
        F.to_date("transaction_dt").alias("p_date"),
        F.lower("operation_id").alias("op"),
        "n",
        _flag(incomplete).alias("inc"),
        _flag(F.col("account_number_from") < 0).alias("neg"),
        _flag(F.col("account_number_from") == 0).alias("zero"),
        _flag(transaction_reason().isNotNull()).alias("bad"),
    )
    return per_row.groupBy("p_date").agg(
        F.sum("n").alias("rows"),
        F.sum(F.col("n") * F.col("inc")).alias("incomplete_rows"),
        F.sum(F.col("n") * F.col("neg")).alias("negative_senders"),
        F.sum(F.col("n") * F.col("zero")).alias("zero_senders"),
        F.sum(F.col("n") * F.col("bad")).alias("malformed_rows"),
        F.count_distinct("op").alias("distinct_operations"),
        (F.sum("n") - F.count(F.lit(1))).alias("repeated_rows"),
    )


def load_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per day, where each source operation row went between extract and
    detail: rejected, or staged and then incomplete, bad sender, duplicate
    or kept in detail.  source_rows = rejected + staged and
    staged = incomplete + bad_sender + duplicates + detail_rows."""
    tx = read_source(spark, source_dir, "src_transactions").where(F.col("transaction_dt").isNotNull())
    complete = F.lit(True)
    for c in schemas.TRANSACTION_COLUMNS:
        complete = complete & F.col(c).isNotNull()
    rejected = transaction_reason().isNotNull()
    staged = ~rejected
    good = staged & complete & (F.col("account_number_from") > 0)
    key = F.when(good, F.struct(F.lower("operation_id").alias("id"), cut_to_millis(F.col("transaction_dt")).alias("ts")))
    rows = tx.select(
        F.to_date("transaction_dt").alias("p_date"),
        _flag(rejected).alias("rej"),
        _flag(staged & ~complete).alias("inc"),
        _flag(staged & complete & ~(F.col("account_number_from") > 0)).alias("bad"),
        _flag(good).alias("good"),
        key.alias("k"),
    )
    agg = rows.groupBy("p_date").agg(
        F.count(F.lit(1)).alias("source_rows"),
        F.sum("rej").alias("rejected"),
        F.sum("inc").alias("incomplete"),
        F.sum("bad").alias("bad_sender"),
        F.sum("good").alias("good"),
        F.count_distinct("k").alias("detail_rows"),
    )
    return agg.select(
        "p_date",
        "source_rows",
        F.col("rejected").cast("bigint").alias("rejected"),
        (F.col("source_rows") - F.col("rejected")).cast("bigint").alias("staged"),
        F.col("incomplete").cast("bigint").alias("incomplete"),
        F.col("bad_sender").cast("bigint").alias("bad_sender"),
        (F.col("good") - F.col("detail_rows")).cast("bigint").alias("duplicates"),
        "detail_rows",
    )
