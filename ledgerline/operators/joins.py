"""Joins of operations to same-day exchange rates.

The rate side is bounded by the number of currencies times the number of
days (times a few publications per day); it does not grow with the volume of
operations.  It is broadcast only after its row count is checked against a
limit, and joined by shuffle beyond it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.filters import filter_quote

# Most rows a side may hold to be broadcast (rate rows are about 40 bytes).
BROADCAST_ROW_LIMIT = 2_000_000


# Distinct currency codes a smallint can hold: a bound on rates per day.
CURRENCY_CODES = 1 << 16


def broadcast_if_small(df: DataFrame, row_limit: int = BROADCAST_ROW_LIMIT, upper_bound: int | None = None) -> DataFrame:
    """``df`` marked for broadcast when it holds at most ``row_limit`` rows.

    When the caller knows an ``upper_bound`` on the rows (from the shape of
    the data, such as one row per currency and day of a bounded range) within
    the limit, no counting is needed; otherwise the rows are counted in a
    small job.  Beyond the limit the join keeps its shuffle plan (and
    adaptive execution may still pick a broadcast from measured sizes).
    """
    if upper_bound is not None and upper_bound <= row_limit:
        return F.broadcast(df)
    if df.limit(row_limit + 1).count() <= row_limit:
        return F.broadcast(df)
    return df


def days_bound(start, end) -> int | None:
    """Number of days in [start, end), or None when the range is open."""
    if start is None or end is None:
        return None
    from ledgerline.functions.time import as_date

    return max(0, (as_date(end) - as_date(start)).days)


def quoted_rates(rates: DataFrame, reporting_currency: int) -> DataFrame:
    """Detail rates into the reporting currency, keyed by currency and day."""
    return filter_quote(rates, reporting_currency).select(
        "currency_code",
        F.to_date("date_update").alias("p_date"),
        F.col("date_update").alias("rate_dt"),
        "currency_with_div",
    )


def pair_with_rates(operations: DataFrame, rates: DataFrame, reporting_currency: int) -> DataFrame:
    """Each operation paired with every same-day rate of its currency into the
    reporting currency: one row per pair.

    Operations without such a rate drop out, including operations already in
    the reporting currency when no self rate exists that day.
    """
    side = broadcast_if_small(quoted_rates(rates, reporting_currency))
    return operations.join(side, ["currency_code", "p_date"], "inner")


def daily_rate_sums(rates: DataFrame, reporting_currency: int) -> DataFrame:
    """Per currency and day: the sum and number of rates into the reporting
    currency.

    Summing an operation's amount over its k same-day rates equals the amount
    times the rate sum, and it forms k pairs, so aggregates over pairs can be
    computed from one joined row per operation.
    """
    return (
        quoted_rates(rates, reporting_currency)
        .groupBy("currency_code", "p_date")
        .agg(F.sum("currency_with_div").alias("rate_sum"), F.count(F.lit(1)).alias("rate_count"))
    )
