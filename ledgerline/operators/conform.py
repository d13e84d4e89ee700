"""Staging conformance: which source rows fit the staging column types.

A transaction row fits when its id is an 8-4-4-4-12 hexadecimal UUID (either
case) and each text column has at most 30 characters.  A rate fits when its
value is below 100 in absolute value, as ``decimal(5,3)`` requires.  Fitting
rows are staged with the id lower-cased and timestamps cut to the staging
precision (milliseconds for operations, seconds for rates); cutting never
changes a row's day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline import schemas
from ledgerline.functions.checks import fits_text, is_uuid
from ledgerline.functions.time import cut_to_millis, cut_to_seconds


def transaction_reason() -> Column:
    """Name of the first column, in table order, that breaks staging types;
    null when the row conforms."""
    reason = F.when(~is_uuid(F.col("operation_id")), F.lit("operation_id"))
    for name in schemas.TEXT_COLUMNS:
        reason = reason.when(~fits_text(F.col(name)), F.lit(name))
    return reason


def rate_reason() -> Column:
    """``currency_with_div`` when the rate does not fit ``decimal(5,3)``."""
    return F.when(F.abs(F.col("currency_with_div")) >= 100, F.lit("currency_with_div"))


def check_types(transactions: DataFrame) -> DataFrame:
    """Every source transaction row with the reason it cannot be staged."""
    return transactions.select(*schemas.TRANSACTION_COLUMNS, transaction_reason().alias("reason"))


def staged_transaction_columns() -> list[Column]:
    """Staging projection of a conforming transaction row, plus ``p_date``."""
    cols = [F.lower("operation_id").alias("operation_id")]
    cols += [F.col(c) for c in schemas.TRANSACTION_COLUMNS[1:-1]]
    ts = cut_to_millis(F.col("transaction_dt"))
    return cols + [ts.alias("transaction_dt"), F.to_date("transaction_dt").alias("p_date")]


def staged_rate_columns() -> list[Column]:
    """Staging projection of a conforming rate row, plus ``p_date`` (no id)."""
    return [
        cut_to_seconds(F.col("date_update")).alias("date_update"),
        F.col("currency_code"),
        F.col("currency_code_with"),
        F.col("currency_with_div").cast("decimal(5,3)").alias("currency_with_div"),
        F.to_date("date_update").alias("p_date"),
    ]


def stage_transactions(transactions: DataFrame) -> DataFrame:
    """Conforming transaction rows with a timestamp, in staging form.

    Rows without a timestamp belong to no day and are neither staged nor
    rejected.
    """
    return transactions.where(F.col("transaction_dt").isNotNull() & transaction_reason().isNull()).select(
        staged_transaction_columns()
    )


def stage_rates(rates: DataFrame) -> DataFrame:
    """Conforming rate rows with a publication time, in staging form (no id)."""
    return rates.where(F.col("date_update").isNotNull() & rate_reason().isNull()).select(staged_rate_columns())


def as_line(columns: list[str]) -> Column:
    """A row rendered as one semicolon-delimited line, for reject tables."""
    return F.to_csv(F.struct(*columns), {"sep": ";", "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]"})


def reject_form(rejected: DataFrame, columns: list[str], date_column: str, source: str) -> DataFrame:
    """Source rows that carry a ``reason``, in reject-table form: the source
    name, the row as a delimited line, the reason and the row's day (as
    ``load_date`` and ``p_date``)."""
    day = F.to_date(date_column)
    return rejected.select(
        F.lit(source).alias("source_file"),
        F.lit(None).cast("timestamp_ntz").alias("exported_at"),
        F.lit(None).cast("bigint").alias("line_no"),
        as_line(columns).alias("raw_line"),
        F.col("reason"),
        day.alias("load_date"),
        day.alias("p_date"),
    )


def bind_by_position(df: DataFrame, spec: schemas.TableSpec) -> DataFrame:
    """Bind ``df``'s columns, by position, to the target table's input
    columns (its columns in order, without generated ones such as ``id`` and
    without the partition day), cast to the target types.

    The input must have exactly as many columns as the target takes; a value
    that does not fit its target type becomes null (use the conformance
    checks first to reject such rows instead).
    """
    names = spec.data_columns
    if len(df.columns) != len(names):
        raise ValueError(f"{spec.name} takes {len(names)} columns by position, got {len(df.columns)}")
    types = {f.name: f.dataType for f in spec.schema.fields}
    return df.toDF(*names).select([F.col(n).try_cast(types[n]).alias(n) for n in names])
