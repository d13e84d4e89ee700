"""One day's load through all layers with as few Spark jobs as possible.

A day-by-day catch-up repeats every step for every day, so fixed costs decide
its speed.  The sources are split by day once; a day then reads its own folder,
writes straight into the day folders of the stored tables without a shuffle by
day, and takes its counts from the writes themselves.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from ledgerline import schemas
from ledgerline.operators.aggregates import daily_metrics
from ledgerline.operators.conform import (
    rate_reason,
    reject_form,
    staged_rate_columns,
    staged_transaction_columns,
    transaction_reason,
)
from ledgerline.operators.joins import days_bound
from ledgerline.operators.merge import upsert_rows
from ledgerline.plans.detail import clean_operation_rows, clean_rate_rows
from ledgerline.plans.loads import STAGED_TABLES, side_by_side
from ledgerline.plans.warehouse import Warehouse
from ledgerline.sources.extract import extract_source

DayExtracts = dict[str, dict[dt.date, DataFrame]]

# Most rows of an extract's file. A file is read by one task, so a large day needs several.
FILE_ROWS = 100_000


def split_by_day(wh: Warehouse, source_dir: str, start: dt.date, end: dt.date) -> DayExtracts:
    """The extracts of [start, end), stored by day: one read of each source."""
    extracts: DayExtracts = {}
    for table, (source, _, _) in STAGED_TABLES.items():
        rows = wh.materialize(
            extract_source(wh.spark, source_dir, source, start, end), f"extract-{table}", "p_date", FILE_ROWS
        )
        days = [row.p_date for row in rows.select("p_date").distinct().collect()]
        extracts[table] = {day: rows.where(F.col("p_date") == F.lit(day)) for day in days}
    return extracts


def load_day(
    wh: Warehouse, extracts: DayExtracts, day: dt.date, reporting_currency: int = schemas.REPORTING_CURRENCY
) -> None:
    """Stage one day, add its new detail rows and upsert its mart rows."""
    done = side_by_side([lambda t=t: _stage_and_clean(wh, t, extracts[t], day) for t in extracts])
    after = day + dt.timedelta(days=1)
    new = daily_metrics(
        wh.read("operations", day, after), wh.read("currencies", day, after), reporting_currency, days=days_bound(day, after)
    ).withColumn("p_date", F.col("date_update"))
    wh.replace_days("global_metrics", upsert_rows(wh.read("global_metrics", day, after), new, schemas.MART_KEY))
    wh.log_writes([row for rows in done for row in rows], f"daily:{day}")


def _stage_and_clean(wh: Warehouse, table: str, extracts: dict[dt.date, DataFrame], day: dt.date) -> list[tuple]:
    """Staging and detail of one table and day; (layer, table, day, rows) per write."""
    if day not in extracts:
        return []
    source, staging, rejects = STAGED_TABLES[table]
    is_tx = table == "transactions"
    classified = extracts[day].withColumn("reason", transaction_reason() if is_tx else rate_reason())
    seen = Observation()
    counted = classified.observe(
        seen, F.count_if(F.col("reason").isNull()).alias("good"), F.count_if(F.col("reason").isNotNull()).alias("bad")
    )
    good = counted.where(F.col("reason").isNull())
    if is_tx:
        wh.append_day(staging, day, good.select(staged_transaction_columns()))
    else:
        ids = Observation()
        numbered = good.select(
            (F.monotonically_increasing_id() + wh.max_id(staging) + 1).alias("id"), *staged_rate_columns()
        )
        wh.append_day(staging, day, numbered.observe(ids, F.max("id").alias("last")))
        wh.note_max_id(staging, ids.get["last"] or 0)
    counts = seen.get
    if counts["bad"]:
        columns = schemas.TRANSACTION_COLUMNS if is_tx else schemas.RATE_COLUMNS
        date_column = "transaction_dt" if is_tx else "date_update"
        bad = classified.where(F.col("reason").isNotNull())
        wh.append_day(rejects, day, reject_form(bad, columns, date_column, source))

    after = day + dt.timedelta(days=1)
    clean, detail, key = (
        (clean_operation_rows, "operations", schemas.OPERATION_KEY)
        if is_tx
        else (clean_rate_rows, "currencies", schemas.RATE_KEY)
    )
    # Cleaning leaves complete rows with one row per key, so only stored keys need a look.
    rows = clean(wh.read(staging, day, after), day, after)
    added = Observation()
    new = rows.join(wh.read(detail, day, after).select(*key), list(key), "left_anti")
    wh.append_day(detail, day, new.observe(added, F.count("*").alias("rows")))
    return [
        ("staging", staging, day, counts["good"]),
        ("staging", rejects, day, counts["bad"]),
        ("detail", detail, day, added.get["rows"]),
    ]
