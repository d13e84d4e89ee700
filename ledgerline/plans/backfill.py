"""Catching up the load: a whole range as one set, day by day, or again.

``backfill`` runs staging, detail and mart over [start, end) as one set: one
scan of each source for the range, one write per table, one mart upsert.
Every completed write is recorded per day under the run's name, and a run
started again with the same parameters resumes after the last recorded
write: staged days are not appended twice, detail keys already stored are
skipped and the mart upsert is idempotent, so the final detail tables and
mart equal those of an uninterrupted run.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline import schemas
from ledgerline.functions.time import as_date
from ledgerline.plans import daily, loads
from ledgerline.plans.warehouse import Warehouse
from ledgerline.sources.tables import read_source

RERUN_DAY = "2022-11-01"

class Interrupted(RuntimeError):
    """A run was stopped on purpose after a number of writes."""


def _range(spark: SparkSession, source_dir: str, start, end) -> tuple[dt.date, dt.date | None]:
    first = as_date(start or schemas.LOAD_START)
    last = as_date(end) if end is not None else loads.default_end(spark, source_dir)
    return first, last


def _prepare(spark: SparkSession, source_dir: str, warehouse: Warehouse | None, label: str) -> Warehouse:
    if warehouse is not None:
        return warehouse
    wh = Warehouse.fresh(spark, label)
    loads.seed_mart(wh, read_source(spark, source_dir, "mart_prior"))
    return wh


def run_backfill(
    wh: Warehouse,
    source_dir: str,
    start=None,
    end=None,
    reporting_currency: int = schemas.REPORTING_CURRENCY,
    on_write=None,
) -> DataFrame:
    """Stage, detail and mart for [start, end) in layer order.

    A run of this range that was stopped is resumed; after one that ended, a
    new run reads the whole range again and so picks up late rows.
    """
    first, last = _range(wh.spark, source_dir, start, end)
    if last is None or first >= last:
        return loads.mart_rows(wh)
    name = f"backfill:{first}:{last}"
    run_id = wh.open_run(name)
    loads.stage_range(wh, source_dir, first, last, run_id=run_id, resume=True, on_write=on_write)
    loads.load_detail(wh, first, last, run_id=run_id, resume=True, on_write=on_write)
    mart = loads.load_mart(wh, first, last, reporting_currency, run_id=run_id, resume=True, on_write=on_write)
    wh.end_run(name, run_id)
    return mart


def backfill(
    spark: SparkSession,
    source_dir: str,
    start=schemas.LOAD_START,
    end=None,
    reporting_currency: int = schemas.REPORTING_CURRENCY,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Catch up all layers from ``start`` (default the first load day) to the
    day after the latest source day, as one set; the mart afterwards."""
    wh = _prepare(spark, source_dir, warehouse, "backfill")
    return run_backfill(wh, source_dir, start, end, reporting_currency)


def backfill_restart(
    spark: SparkSession,
    source_dir: str,
    start=schemas.LOAD_START,
    end=None,
    stops: tuple[int, ...] = (1, 3, 5),
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Recovery drill: a backfill stopped after the given numbers of completed
    writes and started again each time, then run to the end; the mart
    afterwards, which equals an uninterrupted backfill's."""
    wh = _prepare(spark, source_dir, warehouse, "restart")
    for stop in stops:
        count = {"writes": 0}

        def stop_after(layer: str, table: str, limit=stop, seen=count) -> None:
            seen["writes"] += 1
            if seen["writes"] >= limit:
                raise Interrupted(f"stopped after {layer} {table}")

        try:
            run_backfill(wh, source_dir, start, end, on_write=stop_after)
        except Interrupted:
            pass
    return run_backfill(wh, source_dir, start, end)


def catchup_daily(
    spark: SparkSession,
    source_dir: str,
    start=schemas.LOAD_START,
    end=None,
    reporting_currency: int = schemas.REPORTING_CURRENCY,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """One run per day in ascending order, each staging, loading detail and
    upserting the mart before the next day starts; the mart afterwards."""
    wh = _prepare(spark, source_dir, warehouse, "catchup")
    first, last = _range(spark, source_dir, start, end)
    if last is not None and first < last:
        wh.finish_replacements("global_metrics")
        extracts = daily.split_by_day(wh, source_dir, first, last)
        for offset in range((last - first).days):
            daily.load_day(wh, extracts, first + dt.timedelta(days=offset), reporting_currency)
    return loads.mart_rows(wh)


def stored_day_counts(wh: Warehouse) -> DataFrame:
    """Rows per stored table and day."""
    parts = []
    for table in ("staging_transactions", "staging_currencies", "operations", "currencies", "global_metrics"):
        parts.append(wh.day_counts(table).select(F.lit(table).alias("table_name"), "p_date", "rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def rerun_day(spark: SparkSession, source_dir: str, day=RERUN_DAY, warehouse: Warehouse | None = None) -> DataFrame:
    """Backfill, then run one loaded day again through all layers; rows per
    stored table and day afterwards (staging grows, detail and mart don't)."""
    wh = _prepare(spark, source_dir, warehouse, "rerun")
    run_backfill(wh, source_dir)
    first = as_date(day)
    nxt = first + dt.timedelta(days=1)
    loads.stage_range(wh, source_dir, first, nxt, run_id=f"rerun:{first}")
    loads.load_detail(wh, first, nxt, run_id=f"rerun:{first}")
    loads.load_mart(wh, first, nxt, run_id=f"rerun:{first}")
    return stored_day_counts(wh)
