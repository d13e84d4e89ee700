"""Deduplication by key: one row per key, chosen by a total order.

Both choices are aggregations rather than windows: ``min`` combines map-side
before the shuffle, so a key repeated millions of times (a burst of exact
copies) is reduced inside each input task and never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.schemas import OPERATION_KEY, RATE_KEY, TRANSACTION_COLUMNS


def least_row_per_key(df: DataFrame, key: list[str], order: list[str], nulls_last: bool = True) -> DataFrame:
    """One row per ``key``: the least by ``order`` columns compared in turn.

    Numbers compare by value and text by code point; with ``nulls_last`` a
    null sorts after every value of its column.  Columns other than the key
    and ``order`` are carried along from the chosen row.
    """
    parts = []
    for name in order:
        if nulls_last:
            parts.append(F.col(name).isNull().alias(f"_null_{name}"))
        parts.append(F.col(name).alias(name))
    rest = [c for c in df.columns if c not in key and c not in order]
    parts += [F.col(c).alias(c) for c in rest]
    best = F.min(F.struct(*parts)).alias("_best")
    out = df.groupBy(*key).agg(best)
    return out.select(*key, *[F.col(f"_best.{c}").alias(c) for c in order + rest]).select(*df.columns)


def dedup_transactions(staged: DataFrame, complete: bool = False) -> DataFrame:
    """One staged operation row per (operation_id, transaction_dt).

    The kept row is the least by the remaining columns in table order,
    nulls after values.  Never keyed on the id alone: an operation at two
    instants keeps both.  ``complete`` declares that no compared column
    holds a null, which makes the comparison narrower.
    """
    order = [c for c in TRANSACTION_COLUMNS if c not in OPERATION_KEY]
    return least_row_per_key(staged, OPERATION_KEY, order, nulls_last=not complete)


def dedup_rates(staged_rates: DataFrame) -> DataFrame:
    """One rate per (currency_code, currency_code_with, date_update).

    Keeps the least non-null rate, or null when every copy is null; rows
    with a null code or time are dropped.
    """
    return (
        staged_rates.where(F.col("currency_code").isNotNull() & F.col("currency_code_with").isNotNull()
                           & F.col("date_update").isNotNull())
        .groupBy(*RATE_KEY)
        .agg(F.min("currency_with_div").alias("currency_with_div"))
        .select("date_update", "currency_code", "currency_code_with", "currency_with_div")
    )
