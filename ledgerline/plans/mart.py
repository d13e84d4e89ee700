"""Mart layer: the daily per-currency metrics and their upsert.

For each day and source currency: the value of completed operations
converted at every same-day rate into the reporting currency, the number of
operation-rate pairs, the distinct sending accounts and pairs per account.
Operations with no same-day rate drop out (an operation already in the
reporting currency needs a self rate), and a day with two rates counts its
operations twice in the value and the count but not in the senders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions.money import as_measure, convert
from ledgerline.operators.aggregates import (
    SKETCH_LG_K,
    converted_operations,
    daily_metrics,
    daily_metrics_estimated,
    estimated_distinct,
)
from ledgerline.operators.filters import filter_done
from ledgerline.operators.joins import broadcast_if_small, pair_with_rates, quoted_rates
from ledgerline.operators.merge import classify_keys, describe_changes
from ledgerline.plans.detail import operations_from_source, rates_from_source
from ledgerline.schemas import MART_KEY, MART_MEASURES, REPORTING_CURRENCY, TRANSACTION_COLUMNS
from ledgerline.sources.tables import read_source


def global_metrics(
    spark: SparkSession, source_dir: str, start=None, end=None, reporting_currency: int = REPORTING_CURRENCY
) -> DataFrame:
    """Daily mart rows of [start, end) computed from the source tables."""
    ops = operations_from_source(spark, source_dir, start, end)
    rates = rates_from_source(spark, source_dir, start, end)
    return daily_metrics(ops, rates, reporting_currency)


def approx_global_metrics(
    spark: SparkSession, source_dir: str, start=None, end=None, reporting_currency: int = REPORTING_CURRENCY
) -> DataFrame:
    """Daily mart rows with distinct senders estimated (about 0.8% error)."""
    ops = operations_from_source(spark, source_dir, start, end)
    rates = rates_from_source(spark, source_dir, start, end)
    return daily_metrics_estimated(ops, rates, reporting_currency)


def _detail(spark: SparkSession, source_dir: str, start=None, end=None):
    return operations_from_source(spark, source_dir, start, end), rates_from_source(spark, source_dir, start, end)


def rate_join(spark: SparkSession, source_dir: str, reporting_currency: int = REPORTING_CURRENCY) -> DataFrame:
    """Each detail operation (any status) paired with every same-day detail
    rate of its currency into the reporting currency."""
    ops, rates = _detail(spark, source_dir)
    pairs = pair_with_rates(ops, rates, reporting_currency)
    return pairs.select(*TRANSACTION_COLUMNS, "rate_dt", "currency_with_div")


def convert_amount(spark: SparkSession, source_dir: str, reporting_currency: int = REPORTING_CURRENCY) -> DataFrame:
    """Each operation-rate pair with its amount converted exactly."""
    pairs = rate_join(spark, source_dir, reporting_currency)
    return pairs.select(
        "operation_id",
        "transaction_dt",
        "rate_dt",
        "amount",
        "currency_with_div",
        convert(F.col("amount"), F.col("currency_with_div")).alias("amount_usd"),
    )


def daily_totals(spark: SparkSession, source_dir: str, reporting_currency: int = REPORTING_CURRENCY) -> DataFrame:
    """Converted value and pair count of completed operations per day and currency."""
    ops, rates = _detail(spark, source_dir)
    conv = converted_operations(ops, rates, reporting_currency)
    agg = conv.groupBy("p_date", "currency_code").agg(F.sum("amount_sum").alias("t"), F.sum("pairs").alias("n"))
    return agg.select(
        F.col("p_date").alias("date_update"),
        F.col("currency_code").alias("currency_from"),
        as_measure(F.col("t"), "amount_total").alias("amount_total"),
        F.col("n").alias("cnt_transactions"),
    )


def daily_senders(spark: SparkSession, source_dir: str, reporting_currency: int = REPORTING_CURRENCY) -> DataFrame:
    """Exact distinct sending accounts of converted completed operations."""
    return global_metrics(spark, source_dir, reporting_currency=reporting_currency).select(
        "date_update", "currency_from", "cnt_accounts_make_transactions"
    )


def tx_per_account(spark: SparkSession, source_dir: str, reporting_currency: int = REPORTING_CURRENCY) -> DataFrame:
    """Pairs per distinct sender, half up to three decimals."""
    return global_metrics(spark, source_dir, reporting_currency=reporting_currency).select(
        "date_update", "currency_from", "avg_transactions_per_account"
    )


def approx_daily_senders(
    spark: SparkSession, source_dir: str, reporting_currency: int = REPORTING_CURRENCY, lg_k: int = SKETCH_LG_K
) -> DataFrame:
    """Distinct senders estimated with an HLL sketch (about 0.8% error)."""
    ops, rates = _detail(spark, source_dir)
    conv = converted_operations(ops, rates, reporting_currency)
    agg = conv.groupBy("p_date", "currency_code").agg(estimated_distinct("account_number_from", lg_k).alias("n"))
    return agg.select(
        F.col("p_date").alias("date_update"),
        F.col("currency_code").alias("currency_from"),
        F.col("n").cast("bigint").alias("approx_senders"),
    )


def unconverted_operations(spark: SparkSession, source_dir: str, reporting_currency: int = REPORTING_CURRENCY) -> DataFrame:
    """Completed detail operations that no same-day rate converts, per day and
    currency: they vanish from the mart."""
    ops, rates = _detail(spark, source_dir)
    keys = broadcast_if_small(quoted_rates(rates, reporting_currency).select("currency_code", "p_date").distinct())
    lost = filter_done(ops).join(keys, ["currency_code", "p_date"], "left_anti")
    return lost.groupBy("p_date", "currency_code").agg(
        F.count(F.lit(1)).alias("operations"),
        F.sum("amount").alias("amount_unconverted"),
        F.count_distinct("account_number_from").alias("senders"),
    )


def multi_rate_days(spark: SparkSession, source_dir: str, reporting_currency: int = REPORTING_CURRENCY) -> DataFrame:
    """Days and currencies with two or more rates into the reporting currency,
    with the completed operations the mart counts once per rate."""
    ops, rates = _detail(spark, source_dir)
    multi = (
        quoted_rates(rates, reporting_currency)
        .groupBy("p_date", "currency_code")
        .agg(
            F.count(F.lit(1)).alias("rates"),
            F.min("currency_with_div").alias("min_rate"),
            F.max("currency_with_div").alias("max_rate"),
        )
        .where(F.col("rates") >= 2)
    )
    done = filter_done(ops).groupBy("p_date", "currency_code").agg(F.count(F.lit(1)).alias("done_operations"))
    out = multi.join(done, ["p_date", "currency_code"], "left")
    return out.select(
        "p_date", "currency_code", "rates", "min_rate", "max_rate",
        F.coalesce(F.col("done_operations"), F.lit(0)).alias("done_operations"),
    )


def merge_match(spark: SparkSession, source_dir: str, reporting_currency: int = REPORTING_CURRENCY) -> DataFrame:
    """Keys of the new mart rows and the stored mart: update, insert or keep."""
    new = global_metrics(spark, source_dir, reporting_currency=reporting_currency)
    prior = read_source(spark, source_dir, "mart_prior")
    return classify_keys(new, prior, MART_KEY)


def mart_changes(spark: SparkSession, source_dir: str, reporting_currency: int = REPORTING_CURRENCY) -> DataFrame:
    """Per mart key, what upserting the new rows would do, with old and new values."""
    new = global_metrics(spark, source_dir, reporting_currency=reporting_currency)
    prior = read_source(spark, source_dir, "mart_prior")
    return describe_changes(new, prior, MART_KEY, MART_MEASURES, ["amount_total", "cnt_transactions"])


def mart_by_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """The stored mart in ascending date order."""
    return read_source(spark, source_dir, "mart_prior").orderBy("date_update")


def top_senders(
    spark: SparkSession, source_dir: str, k: int = 3, reporting_currency: int = REPORTING_CURRENCY
) -> DataFrame:
    """Per day and source currency, the ``k`` senders with the most converted
    completed operation-rate pairs (ties by account number), with their
    share of that day and currency's pairs.

    A concentration report: one very active account can dominate a day's
    count while the mart shows only totals.  Ranking runs over per-sender
    totals, and the top-``k`` limit is applied within each input task before
    the shuffle, so no task sorts all senders of a day.
    """
    ops, rates = _detail(spark, source_dir)
    conv = converted_operations(ops, rates, reporting_currency)
    per_sender = conv.groupBy("p_date", "currency_code", "account_number_from").agg(F.sum("pairs").alias("pairs"))
    order = Window.partitionBy("p_date", "currency_code").orderBy(F.desc("pairs"), F.asc("account_number_from"))
    ranked = per_sender.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    totals = conv.groupBy("p_date", "currency_code").agg(F.sum("pairs").alias("total"))
    return ranked.join(totals, ["p_date", "currency_code"]).select(
        F.col("p_date").alias("date_update"),
        F.col("currency_code").alias("currency_from"),
        "rank",
        "account_number_from",
        F.col("pairs").cast("bigint").alias("pairs"),
        (F.col("pairs") / F.col("total")).cast("double").alias("share"),
    )
