"""Read stored or source tables with their declared schema.

A source folder holds one Parquet dataset per table, named ``<table>.parquet``:
``src_transactions``, ``src_currencies``, ``transaction_feed``, ``export_lines``
and ``mart_prior``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline import schemas
from ledgerline.functions.time import in_days

# Declared schema of each source table, by name.
SOURCE_SCHEMAS = {
    "src_transactions": schemas.SOURCE_TRANSACTIONS,
    "src_currencies": schemas.SOURCE_RATES,
    "transaction_feed": schemas.TRANSACTION_FEED,
    "export_lines": schemas.EXPORT_LINES,
    "mart_prior": schemas.MART,
}

# Date column of each source table, used by day extracts.
SOURCE_DATE_COLUMNS = {
    "src_transactions": "transaction_dt",
    "src_currencies": "date_update",
    "export_lines": "exported_at",
}


class MissingColumnError(ValueError):
    """A declared column is absent from the stored data."""


def table_path(source_dir: str, name: str) -> str:
    return os.path.join(source_dir, f"{name}.parquet")


def read_declared(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read Parquet at ``path`` as exactly the declared columns and types.

    The stored schema comes from the file footers; a declared column that is
    missing raises instead of silently reading as nulls.  Only the declared
    columns are selected, so the scan's read schema is pruned to them.
    """
    stored = spark.read.parquet(path)
    present = {f.name for f in stored.schema.fields}
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise MissingColumnError(f"{path} lacks declared columns {missing}")
    return stored.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one source table of a source folder with its declared schema."""
    return read_declared(spark, table_path(source_dir, name), SOURCE_SCHEMAS[name])


def scan_days(df: DataFrame, date_column: str, start=None, end=None) -> DataFrame:
    """Keep rows whose ``date_column`` falls on a day in [start, end).

    Rows with a null date column are never kept.  Without bounds, every row
    with a date is kept.
    """
    return df.where(in_days(F.col(date_column), start, end))


def table_scan(
    spark: SparkSession,
    source_dir: str,
    table: str = "src_transactions",
    start=None,
    end=None,
) -> DataFrame:
    """Read a stored table with its declared schema, optionally some days only."""
    df = read_source(spark, source_dir, table)
    if start is None and end is None:
        return df
    return scan_days(df, SOURCE_DATE_COLUMNS[table], start, end)
