"""Row-level views of the source operations: day, completeness, sender and
status filters, the detail projection and day extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline import schemas
from ledgerline.operators import filters
from ledgerline.operators.conform import bind_by_position
from ledgerline.sources import extract, tables
from ledgerline.sources.tables import read_source

DEFAULT_DAY = "2022-11-01"


def _tx(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_source(spark, source_dir, "src_transactions")


def filter_day(spark: SparkSession, source_dir: str, day=DEFAULT_DAY) -> DataFrame:
    """Source operations of one calendar day, unchanged."""
    return filters.filter_day(_tx(spark, source_dir), "transaction_dt", day)


def filter_complete(spark: SparkSession, source_dir: str) -> DataFrame:
    """Source operations with a value in all nine columns."""
    return filters.filter_complete(_tx(spark, source_dir), schemas.TRANSACTION_COLUMNS)


def filter_sender(spark: SparkSession, source_dir: str) -> DataFrame:
    """Source operations with a positive sending account."""
    return filters.filter_sender(_tx(spark, source_dir))


def filter_done(spark: SparkSession, source_dir: str, status: str = "done") -> DataFrame:
    """Source operations whose status is exactly ``status``."""
    return filters.filter_done(_tx(spark, source_dir), status)


def project_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Source operations in detail column order with their day ``p_date``."""
    tx = _tx(spark, source_dir)
    return tx.select(*schemas.TRANSACTION_COLUMNS, F.to_date("transaction_dt").alias("p_date"))


def extract_day(spark: SparkSession, source_dir: str, table: str = "src_transactions", start=None, end=None) -> DataFrame:
    """Source rows on days in [start, end), with ``p_date``; rows received
    per day are logged."""
    return extract.extract_day(spark, source_dir, table, start, end)


def table_scan(spark: SparkSession, source_dir: str, table: str = "src_transactions", start=None, end=None) -> DataFrame:
    """A source table with its declared schema, optionally some days only."""
    return tables.table_scan(spark, source_dir, table, start, end)


def align_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Source rates bound by position onto the staging rates table's input
    columns (all but the generated id), with the staging types."""
    rates = read_source(spark, source_dir, "src_currencies")
    return bind_by_position(rates, schemas.STAGING_RATES_SPEC)
