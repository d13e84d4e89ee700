"""Daily per-currency measures of converted completed operations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.money import as_measure, convert, ratio_half_up
from ledgerline.operators.filters import filter_done
from ledgerline.operators.joins import CURRENCY_CODES, broadcast_if_small, daily_rate_sums

MART_COLUMNS = [
    "date_update",
    "currency_from",
    "amount_total",
    "cnt_transactions",
    "avg_transactions_per_account",
    "cnt_accounts_make_transactions",
]


def converted_operations(
    operations: DataFrame, rates: DataFrame, reporting_currency: int, status: str = "done", days: int | None = None
) -> DataFrame:
    """Completed operations with a same-day rate, one row per operation.

    ``amount_sum`` is the amount converted at each of the day's rates and
    summed; ``pairs`` is the number of those rates.  Operations without a
    rate drop out.  ``days``, when known, bounds the rate sums to one row per
    currency and day, which proves them small enough to broadcast.
    """
    bound = None if days is None else days * CURRENCY_CODES
    sums = broadcast_if_small(daily_rate_sums(rates, reporting_currency), upper_bound=bound)
    done = filter_done(operations, status).select("p_date", "currency_code", "account_number_from", "amount")
    return done.join(sums, ["currency_code", "p_date"], "inner").select(
        "p_date",
        "currency_code",
        "account_number_from",
        convert(F.col("amount"), F.col("rate_sum")).alias("amount_sum"),
        F.col("rate_count").alias("pairs"),
    )


def daily_metrics(
    operations: DataFrame, rates: DataFrame, reporting_currency: int, status: str = "done", days: int | None = None
) -> DataFrame:
    """The daily mart rows: per day and source currency, the converted value
    of completed operations, the number of operation-rate pairs, the exact
    number of distinct senders and pairs per sender (half up, 3 places).

    The distinct count is planned as a two-level aggregation: first by day,
    currency and sender (combined map-side, so a very active sender is
    reduced before the shuffle), then by day and currency.
    """
    conv = converted_operations(operations, rates, reporting_currency, status, days)
    agg = conv.groupBy("p_date", "currency_code").agg(
        F.sum("amount_sum").alias("total"),
        F.sum("pairs").alias("cnt"),
        F.count_distinct("account_number_from").alias("senders"),
    )
    return agg.select(
        F.col("p_date").alias("date_update"),
        F.col("currency_code").alias("currency_from"),
        as_measure(F.col("total"), "amount_total").alias("amount_total"),
        F.col("cnt").alias("cnt_transactions"),
        ratio_half_up(F.col("cnt"), F.col("senders")).alias("avg_transactions_per_account"),
        F.col("senders").alias("cnt_accounts_make_transactions"),
    )


# log2 of the HLL sketch size: relative standard error about 1.04 / 2**(K/2),
# 0.8% for 14; small groups are counted in the sketch's exact list mode.
SKETCH_LG_K = 14


def estimated_distinct(col: str, lg_k: int = SKETCH_LG_K) -> F.Column:
    """Distinct count of ``col`` estimated with a mergeable HLL sketch (at least 1)."""
    return F.greatest(F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k)), F.lit(1))


def daily_metrics_estimated(
    operations: DataFrame, rates: DataFrame, reporting_currency: int, lg_k: int = SKETCH_LG_K, status: str = "done"
) -> DataFrame:
    """The daily mart with distinct senders estimated by an HLL sketch.

    Totals and counts stay exact.  One aggregation level only: sketches merge
    map-side, so no shuffle by sender is needed; the estimate is never below 1.
    """
    conv = converted_operations(operations, rates, reporting_currency, status)
    agg = conv.groupBy("p_date", "currency_code").agg(
        F.sum("amount_sum").alias("total"),
        F.sum("pairs").alias("cnt"),
        estimated_distinct("account_number_from", lg_k).alias("senders"),
    )
    return agg.select(
        F.col("p_date").alias("date_update"),
        F.col("currency_code").alias("currency_from"),
        as_measure(F.col("total"), "amount_total").alias("amount_total"),
        F.col("cnt").alias("cnt_transactions"),
        ratio_half_up(F.col("cnt"), F.col("senders")).alias("avg_transactions_per_account"),
        F.col("senders").cast("bigint").alias("cnt_accounts_make_transactions"),
    )
