"""Stage rejected transaction lines after all, where only their writing was at fault.

An exporter may write whole numbers with decimal zeros (``123.0``) or times day
first (``31/12/2022 23:59``).  Both can be read without guessing; every other
fault leaves a line rejected.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.plans.files import accepted_transactions, file_day, file_table, parse_transaction_lines, stage_files
from ledgerline.plans.warehouse import Warehouse
from ledgerline.sources.tables import read_source

REJECTS = "staging_transactions_rej"
STAGING = "staging_transactions"


def without_decimal_zeros(text: Column) -> Column:
    """``123.0`` as ``123``; any other text as it is."""
    return F.regexp_replace(text, r"\A(-?[0-9]+)\.0+\z", "$1")


def day_first_time(text: Column) -> Column:
    """``DD/MM/YYYY HH:MM`` as ``YYYY-MM-DD HH:MM:00``; any other text as it is."""
    return F.regexp_replace(text, r"\A([0-9]{2})/([0-9]{2})/([0-9]{4}) ([0-9]{2}:[0-9]{2})\z", "$3-$2-$1 $4:00")


REPAIRS = {
    "account_number_from": without_decimal_zeros,
    "account_number_to": without_decimal_zeros,
    "currency_code": without_decimal_zeros,
    "amount": without_decimal_zeros,
    "transaction_dt": day_first_time,
}


def recover_lines(wh: Warehouse) -> DataFrame:
    """Stage the rejected transaction lines that fit once repaired, and take them
    out of the reject table; the rows staged.

    The repaired lines are stored apart and recorded before either table changes, so a run
    that was stopped goes on with the same rows and stages none twice.  Only the
    reject table's days that hold such lines are written again.
    """
    wh.finish_replacements(REJECTS)
    run_id = wh.open_run("recover_lines")
    folder = os.path.join(wh.root, "_recovered", run_id.rpartition(":")[2])
    if not wh.has_logged("recovered", STAGING, run_id):
        # Rows set aside by an extract have no export time; they were typed when they were read.
        rejected = wh.read(REJECTS).where("exported_at is not null").where(file_table(F.col("source_file")) == "transactions")
        lines = rejected.withColumnsRenamed({"source_file": "file_path", "raw_line": "line"})
        parse_transaction_lines(lines, REPAIRS).write.mode("overwrite").parquet(folder)
        wh.log("recovered", STAGING, [(None, 0)], run_id)
    recovered = accepted_transactions(wh.spark.read.parquet(folder))
    if not wh.has_logged("staging", STAGING, run_id):
        wh.append(STAGING, recovered)
        per_day = [(row.p_date, row["count"]) for row in recovered.groupBy("p_date").count().collect()]
        wh.log("staging", STAGING, per_day, run_id)
    file_days = [row.day for row in recovered.select(file_day(F.col("file_path")).alias("day")).distinct().collect()]
    if file_days:
        keys = recovered.select(F.col("file_path").alias("source_file"), "exported_at", "line_no")
        wh.replace_days(REJECTS, wh.read(REJECTS, days=file_days).join(keys, keys.columns, "left_anti"), file_days)
    wh.end_run("recover_lines", run_id)
    return recovered


def recover_rejects(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Load every delivered transaction line, then recover what was rejected for its writing alone."""
    wh = warehouse or Warehouse.fresh(spark, "recover")
    stage_files(wh, read_source(spark, source_dir, "export_lines"), tables=("transactions",))
    return recover_lines(wh)
