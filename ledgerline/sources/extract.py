"""Daily extracts from a source table: the rows of a range of days.

The extract reads all columns of the rows whose date column falls on a
requested day, unvalidated, and tags each with its day ``p_date``.  Reading
a range equals reading its days one by one, so a backfill extracts the whole
range in one scan instead of looping over days.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.sources.tables import SOURCE_DATE_COLUMNS, read_source, scan_days


log = logging.getLogger("ledgerline.extract")


def report_received(table: str, day_counts: list[tuple]) -> None:
    """Log the rows an extract received, per day."""
    for day, rows in sorted(day_counts, key=lambda x: (x[0] is None, x[0])):
        log.info("extract %s %s: %d rows received", table, day, rows)


def extract_days(df: DataFrame, date_column: str, start=None, end=None) -> DataFrame:
    """Rows of ``df`` on days in [start, end), unchanged, plus ``p_date``."""
    return scan_days(df, date_column, start, end).withColumn("p_date", F.to_date(date_column))


def extract_source(
    spark: SparkSession, source_dir: str, table: str = "src_transactions", start=None, end=None
) -> DataFrame:
    """The daily extract of a source table over [start, end)."""
    return extract_days(read_source(spark, source_dir, table), SOURCE_DATE_COLUMNS[table], start, end)


def extract_day(spark: SparkSession, source_dir: str, table: str = "src_transactions", start=None, end=None) -> DataFrame:
    """Source rows whose date column falls on the requested days, with
    ``p_date``; rows received per day are logged."""
    rows = extract_source(spark, source_dir, table, start, end)
    counts = rows.groupBy("p_date").agg(F.count(F.lit(1)).alias("n")).collect()
    report_received(table, [(r.p_date, r.n) for r in counts])
    return rows


def extract_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows each daily extract receives, per source table and day.

    One aggregation per table over its date column; rows with a null date
    belong to no day.
    """
    parts = []
    for label, table in (("transactions", "src_transactions"), ("currencies", "src_currencies")):
        parts.append(
            extract_source(spark, source_dir, table)
            .groupBy("p_date")
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(label).alias("table_name"), "p_date", "rows")
        )
    return parts[0].unionByName(parts[1])
