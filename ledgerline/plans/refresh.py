"""Bring a loaded warehouse up to date by loading again only the days that changed.

A source table does not say which of its rows are new.  So each refresh takes a
fingerprint of every source day, a sum of row hashes that does not depend on the
rows' order, and compares it with the one that the last refresh stored.  Days
that differ are staged again; their detail rows and mart rows are merged into
what is stored.  All other days are left untouched.

The fingerprints are stored last, so a refresh that was stopped is made up for by
the next one.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline import schemas
from ledgerline.functions.time import in_days
from ledgerline.operators.aggregates import daily_metrics
from ledgerline.operators.merge import describe_changes
from ledgerline.plans import loads
from ledgerline.plans.detail import clean_operation_rows, clean_rate_rows
from ledgerline.plans.warehouse import Warehouse
from ledgerline.sources.extract import extract_days

FINGERPRINTS = T.StructType(
    [
        T.StructField("p_date", T.DateType()),
        T.StructField("rows", T.LongType()),
        T.StructField("fingerprint", T.DecimalType(38, 0)),
        T.StructField("version", T.LongType()),
    ]
)
REFRESHED = T.StructType(
    [
        T.StructField("p_date", T.DateType()),
        T.StructField("new_rows", T.LongType()),
        T.StructField("added_operations", T.LongType()),
        T.StructField("replaced_operations", T.LongType()),
        T.StructField("changed_metrics", T.LongType()),
    ]
)
DATE_COLUMNS = {"transactions": "transaction_dt", "currencies": "date_update"}


def day_fingerprints(rows: DataFrame, date_column: str) -> DataFrame:
    """Per day: the number of rows and the sum of their hashes.

    Which values are null is hashed too, as a null leaves a hash unchanged.
    Rows without a date belong to no day.
    """
    names = sorted(rows.columns)
    nulls = F.concat(*[F.col(name).isNull().cast("int").cast("string") for name in names])
    value = F.xxhash64(*names, nulls).cast("decimal(20,0)")
    return (
        rows.where(F.col(date_column).isNotNull())
        .groupBy(F.to_date(date_column).alias("p_date"))
        .agg(F.count(F.lit(1)).alias("rows"), F.sum(value).cast("decimal(38,0)").alias("fingerprint"))
    )


def _known(wh: Warehouse, table: str) -> tuple[int, dict]:
    """The last refresh's version and its fingerprint per day."""
    stored = wh.read_folder(f"fingerprints/{table}", FINGERPRINTS)
    version = stored.agg(F.max("version")).first()[0] or 0
    return version, {row.p_date: row for row in stored.where(F.col("version") == version).collect()}


def _of_days(rows: DataFrame, date_column: str, days: list[dt.date]) -> DataFrame:
    """The extract of some days; the span between the first and the last reaches the scan."""
    span = in_days(F.col(date_column), days[0], days[-1] + dt.timedelta(days=1))
    return extract_days(rows.where(span), date_column).where(F.col("p_date").isin(days))


def refresh_changed_days(
    wh: Warehouse, operations: DataFrame, rates: DataFrame, reporting_currency: int = schemas.REPORTING_CURRENCY
) -> DataFrame:
    """Load the days on which ``operations`` or ``rates`` differ from the last refresh.

    Both are whole source tables as they are now; the first refresh of a warehouse
    loads every day.  Returns one row per day whose operations differ: how many
    source rows it gained (repeats included), detail operations added, stored
    operations replaced by a lesser copy of their key, and currencies whose mart
    row is new or has another measure.
    """
    run_id = f"refresh:{uuid.uuid4().hex[:12]}"
    sources = {"transactions": operations, "currencies": rates}

    def detail(table: str) -> tuple[dict, dict, int, list]:
        """Stage and clean one table's changed days: rows gained and detail changes per day."""
        source, date_column = sources[table], DATE_COLUMNS[table]
        version, before = _known(wh, table)
        now = day_fingerprints(source, date_column).collect()
        changed = {
            row.p_date: row.rows - (before[row.p_date].rows if row.p_date in before else 0)
            for row in now
            if row.p_date not in before or before[row.p_date].fingerprint != row.fingerprint
        }
        if not changed:
            return {}, {}, version, []
        days = sorted(changed)
        loads.stage_table(wh, _of_days(source, date_column, days), table, run_id)
        clean, name, spec = (
            (clean_operation_rows, "operations", schemas.OPERATIONS_SPEC)
            if table == "transactions"
            else (clean_rate_rows, "currencies", schemas.RATES_SPEC)
        )
        rows = clean(wh.read(loads.STAGED_TABLES[table][1], days=days))
        merged = loads.merge_least(wh, rows, name, spec, wh.read(name, days=days))
        return changed, merged, version, [(row.p_date, row.rows, row.fingerprint, version + 1) for row in now]

    of_operations, of_rates = loads.side_by_side([lambda: detail("transactions"), lambda: detail("currencies")])
    days = sorted({*of_operations[0], *of_rates[0]})
    metrics: dict = {}
    if days:
        stored = (wh.read("operations", days=days), wh.read("currencies", days=days))
        new = wh.materialize(daily_metrics(*stored, reporting_currency, days=len(days)), "refresh-mart")
        wh.finish_replacements("global_metrics")
        target = wh.read("global_metrics", days=days)
        changes = describe_changes(new, target, schemas.MART_KEY, schemas.MART_MEASURES, [])
        changes = changes.where(F.col("action").isin("insert", "update")).groupBy("date_update").count()
        metrics = {row.date_update: row["count"] for row in changes.collect()}
        loads.upsert_mart_rows(wh, new.withColumn("p_date", F.col("date_update")), run_id, days=days)
    for table, (_, _, _, fingerprints) in zip(sources, (of_operations, of_rates), strict=True):
        if fingerprints:
            wh.append_folder(f"fingerprints/{table}", wh.spark.createDataFrame(fingerprints, FINGERPRINTS))
    gained, merged = of_operations[:2]
    report = [(day, gained[day], *merged.get(day, (0, 0)), metrics.get(day, 0)) for day in sorted(gained)]
    return wh.spark.createDataFrame(report, REFRESHED)
