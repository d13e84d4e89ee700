"""Row filters of the detail and mart loads."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.time import as_date, in_days


def filter_day(df: DataFrame, column: str, day) -> DataFrame:
    """Rows whose timestamp falls on ``day``: day <= ts < day + 1."""
    first = as_date(day)
    return df.where(in_days(F.col(column), first, first + dt.timedelta(days=1)))


def filter_complete(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Rows with a value in every one of ``columns`` (default: all).

    An empty or blank string is a value, not a null.
    """
    return df.dropna(how="any", subset=columns or df.columns)


def filter_sender(df: DataFrame) -> DataFrame:
    """Operations whose sending account is positive; the receiver is not checked."""
    return df.where(F.col("account_number_from") > 0)


def filter_done(df: DataFrame, status: str = "done") -> DataFrame:
    """Operations whose status equals ``status`` exactly (case and spaces matter)."""
    return df.where(F.col("status") == F.lit(status))


def filter_quote(df: DataFrame, currency: int) -> DataFrame:
    """Rates quoted in ``currency``."""
    return df.where(F.col("currency_code_with") == F.lit(currency))
