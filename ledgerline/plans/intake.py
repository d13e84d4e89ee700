"""Loads that bring rows in by other ways than the source tables alone."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline import schemas
from ledgerline.plans import loads
from ledgerline.plans.files import stage_files
from ledgerline.plans.warehouse import Warehouse
from ledgerline.session import run_dir
from ledgerline.sources.delimited import export_days, read_exported
from ledgerline.sources.extract import extract_days, extract_source
from ledgerline.sources.tables import SOURCE_SCHEMAS, read_source


def export_tables(spark: SparkSession, source_dir: str, folder: str, start=None, end=None) -> None:
    """Write the daily extracts of both source tables as delimited files, one
    per table and day, to a subfolder for each table."""
    for table, (source, _, _) in loads.STAGED_TABLES.items():
        rows = extract_source(spark, source_dir, source, start, end)
        export_days(rows, os.path.join(folder, table), SOURCE_SCHEMAS[source].fieldNames())


def stage_exported(wh: Warehouse, folder: str, run_id: str = "exported-files") -> None:
    """Stage the files that ``export_tables`` left in ``folder``.

    Fields are bound to columns by position.  A record with another number of
    fields stops the load; one that breaks a staging type goes to its table's
    rejects.
    """
    for table, (source, _, _) in loads.STAGED_TABLES.items():
        rows = read_exported(wh.spark, os.path.join(folder, table), SOURCE_SCHEMAS[source])
        loads.stage_table(wh, rows, table, run_id)


def stage_through_files(spark: SparkSession, source_dir: str, start=None, end=None) -> DataFrame:
    """Export the source days of [start, end) to delimited files and stage what
    the files hold; the staged operations."""
    folder = run_dir(spark, "exported-days")
    export_tables(spark, source_dir, folder, start, end)
    wh = Warehouse.fresh(spark, "through-files")
    stage_exported(wh, folder)
    return wh.read("staging_transactions")


def all_sources_to_mart(
    spark: SparkSession, source_dir: str, reporting_currency: int = schemas.REPORTING_CURRENCY
) -> DataFrame:
    """Stage the source tables, the feed and the delivered files together and
    run them through detail into the stored mart; the whole mart afterwards.

    Duplicates are removed over all staged rows, so what several sources
    deliver counts once and their order plays no part.
    """
    wh = Warehouse.fresh(spark, "all-sources")
    loads.seed_mart(wh, read_source(spark, source_dir, "mart_prior"))
    loads.stage_range(wh, source_dir, run_id="source-tables")
    feed = extract_days(read_source(spark, source_dir, "transaction_feed"), "transaction_dt")
    loads.stage_table(wh, feed, "transactions", "feed", source_name="transaction_feed")
    # Lines whose timestamp is empty belong to no day; detail needs complete rows anyway.
    stage_files(wh, read_source(spark, source_dir, "export_lines"))
    loads.load_detail(wh)
    return loads.load_mart(wh, reporting_currency=reporting_currency)
