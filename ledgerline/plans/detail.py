"""Detail layer: complete, deduplicated operations and exchange rates.

Checks run before duplicate removal, so an invalid copy of a key never
displaces a valid one, and the kept row is chosen by a total order, so the
result never depends on input order or partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline import schemas
from ledgerline.functions.time import date_in_days
from ledgerline.operators.conform import stage_rates, stage_transactions
from ledgerline.operators.dedup import dedup_rates as dedup_rate_rows
from ledgerline.operators.dedup import dedup_transactions as dedup_operation_rows
from ledgerline.operators.filters import filter_complete, filter_sender
from ledgerline.sources.extract import extract_source


def clean_operation_rows(staged: DataFrame, start=None, end=None) -> DataFrame:
    """Detail operations from staged rows of days in [start, end).

    Keeps rows with no null among the nine columns and a positive sender (any
    status), then one row per (operation_id, transaction_dt), the least by
    the other columns in table order.
    """
    rows = staged.where(date_in_days(F.col("p_date"), start, end))
    rows = filter_sender(filter_complete(rows, schemas.TRANSACTION_COLUMNS))
    return dedup_operation_rows(rows.select(*schemas.DETAIL_OPERATIONS.fieldNames()), complete=True)


def clean_rate_rows(staged_rates: DataFrame, start=None, end=None) -> DataFrame:
    """Detail rates from staged rates of days in [start, end).

    Keeps rows with all four rate columns (and the id, when present), then
    one row per (currency_code, currency_code_with, date_update) carrying
    the least rate; among copies with that rate the least id is kept.
    Currency codes are not checked against any list.
    """
    required = list(schemas.RATE_COLUMNS) + (["id"] if "id" in staged_rates.columns else [])
    rows = filter_complete(staged_rates.where(date_in_days(F.col("p_date"), start, end)), required)
    id_col = F.col("id") if "id" in rows.columns else F.lit(None).cast("bigint")
    best = F.min(F.struct(F.col("currency_with_div").alias("rate"), id_col.alias("id"))).alias("_best")
    out = rows.groupBy(*schemas.RATE_KEY).agg(best)
    return out.select(
        F.col("_best.id").alias("id"),
        "date_update",
        "currency_code",
        "currency_code_with",
        F.col("_best.rate").alias("currency_with_div"),
        F.to_date("date_update").alias("p_date"),
    )


def staged_transactions_from_source(spark: SparkSession, source_dir: str, start=None, end=None) -> DataFrame:
    """Staged form of the source operations of [start, end), read directly."""
    return stage_transactions(extract_source(spark, source_dir, "src_transactions", start, end).drop("p_date"))


def staged_rates_from_source(spark: SparkSession, source_dir: str, start=None, end=None) -> DataFrame:
    """Staged form (without id) of the source rates of [start, end)."""
    return stage_rates(extract_source(spark, source_dir, "src_currencies", start, end).drop("p_date"))


def operations_from_source(spark: SparkSession, source_dir: str, start=None, end=None) -> DataFrame:
    """Detail operations of [start, end) computed straight from the source."""
    return clean_operation_rows(staged_transactions_from_source(spark, source_dir, start, end))


def rates_from_source(spark: SparkSession, source_dir: str, start=None, end=None) -> DataFrame:
    """Detail rates of [start, end) computed straight from the source (id null)."""
    return clean_rate_rows(staged_rates_from_source(spark, source_dir, start, end))


def dedup_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged operations of all days, one row per (operation_id, transaction_dt)."""
    return dedup_operation_rows(staged_transactions_from_source(spark, source_dir).drop("p_date"))


def dedup_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged rates of all days, one per pair and instant, least rate kept."""
    return dedup_rate_rows(staged_rates_from_source(spark, source_dir))
