"""The three layers of the daily load as range jobs over a warehouse.

* ``stage_range`` extracts a range of days from the source tables and
  appends well-typed rows to staging (rates get new surrogate ids) and the
  rest, with a reason, to the reject tables;
* ``load_detail`` cleans staged rows into the keyed detail tables, skipping
  keys already stored;
* ``load_mart`` computes the daily metrics from detail and upserts them.

Each completed write is recorded in the warehouse's run log (layer, table,
day).  With ``resume`` a job skips days its run already completed, so a run
stopped partway can be started again with the same parameters.  ``on_write``
is called after each recorded write (progress reporting).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline import schemas
from ledgerline.functions.time import as_date
from ledgerline.operators.aggregates import daily_metrics
from ledgerline.operators.conform import (
    rate_reason,
    reject_form,
    staged_rate_columns,
    staged_transaction_columns,
    transaction_reason,
)
from ledgerline.operators.constraints import ConstraintError, require_new_keys
from ledgerline.operators.joins import broadcast_if_small, days_bound
from ledgerline.operators.keys import assign_ids
from ledgerline.operators.layout import PLACED, by_day, by_time, write_days
from ledgerline.operators.merge import DuplicateKeyError, upsert_rows
from ledgerline.plans.detail import clean_operation_rows, clean_rate_rows
from ledgerline.plans.warehouse import Warehouse
from ledgerline.sources.extract import extract_source, report_received
from ledgerline.sources.tables import SOURCE_DATE_COLUMNS, read_source

WriteHook = Callable[[str, str], None]

# Most stored rows, of about 200 bytes, that are sent to every task to be compared with new ones.
MET_ROWS = 500_000

STAGE_COUNTS = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("p_date", T.DateType()),
        T.StructField("source_rows", T.LongType()),
        T.StructField("staged_rows", T.LongType()),
        T.StructField("rejected_rows", T.LongType()),
    ]
)
DETAIL_COUNTS = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("p_date", T.DateType()),
        T.StructField("detail_rows", T.LongType()),
    ]
)

# Source table, staging table and reject table of each staged table name.
STAGED_TABLES = {
    "transactions": ("src_transactions", "staging_transactions", "staging_transactions_rej"),
    "currencies": ("src_currencies", "staging_currencies", "staging_currencies_rej"),
}


def side_by_side(steps: list[Callable[[], list]]) -> list[list]:
    """Run independent steps (each submitting its own Spark jobs) at the same
    time from driver threads; results in step order, first error raised."""
    if len(steps) == 1:
        return [steps[0]()]
    with ThreadPoolExecutor(max_workers=len(steps)) as pool:
        futures = [pool.submit(step) for step in steps]
        return [f.result() for f in futures]


def _skip_days(df: DataFrame, done: set) -> DataFrame:
    return df.where(~F.col("p_date").isin(sorted(done))) if done else df


def stage_table(
    wh: Warehouse,
    source: DataFrame,
    table: str,
    run_id: str,
    done: tuple[set, set] = (frozenset(), frozenset()),
    on_write: WriteHook | None = None,
    source_name: str | None = None,
) -> list[tuple]:
    """Stage one extracted source table (rows with ``p_date``) into ``wh``.

    The three outputs (per-day counts, staged rows, rejects) each recompute
    the classification from the scan: it is row-local, and the count needs
    only the columns the checks read, so recomputing is cheaper at scale
    than caching a whole range of source rows.  ``done`` has the days whose
    staged rows, and those whose rejects, this run has written before.
    Rejects name ``source_name`` (by default the table's own source) as their
    origin.  Returns (table, day, source, staged, rejected) per day.
    """
    src_table, staging, rejects = STAGED_TABLES[table]
    src_table = source_name or src_table
    is_tx = table == "transactions"
    reason = transaction_reason() if is_tx else rate_reason()
    columns = schemas.TRANSACTION_COLUMNS if is_tx else schemas.RATE_COLUMNS
    date_column = "transaction_dt" if is_tx else "date_update"
    done_staged, done_rejects = done
    classified = _skip_days(source, done_staged & done_rejects).withColumn("reason", reason)
    counts = (
        classified.groupBy("p_date")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count_if(F.col("reason").isNull()).alias("ok"),
            F.count_if(F.col("reason").isNotNull()).alias("rej"),
        )
        .collect()
    )
    report_received(src_table, [(r.p_date, r.n) for r in counts])
    if any(r.ok for r in counts if r.p_date not in done_staged):
        good = _skip_days(classified, done_staged).where(F.col("reason").isNull())
        if is_tx:
            staged = good.select(staged_transaction_columns())
        else:
            base = wh.max_id(staging)
            staged = assign_ids(good.select(staged_rate_columns()), base)
        wh.append(staging, staged)
        if not is_tx:
            wh.note_max_id(staging, base + sum(r.ok for r in counts))
    wh.log("staging", staging, [(r.p_date, r.ok) for r in counts if r.p_date not in done_staged], run_id)
    if on_write:
        on_write("staging", staging)
    if any(r.rej for r in counts if r.p_date not in done_rejects):
        bad = _skip_days(classified, done_rejects).where(F.col("reason").isNotNull())
        wh.append(rejects, reject_form(bad, columns, date_column, src_table))
    wh.log("staging", rejects, [(r.p_date, r.rej) for r in counts if r.p_date not in done_rejects], run_id)
    if on_write:
        on_write("staging", rejects)
    return [(table, r.p_date, r.n, r.ok, r.rej) for r in counts]


def stage_unchanged(wh: Warehouse, source: DataFrame, table: str, run_id: str) -> int:
    """Append the rows of a table without declared staging types (with
    ``p_date``) to ``staging/<table>``; the number of rows received."""
    counts = [(r.p_date, r["count"]) for r in source.groupBy("p_date").count().collect()]
    report_received(table, counts)
    write_days(source, wh.path(f"staging/{table}"))
    wh.log("staging", table, counts, run_id)
    return sum(n for _, n in counts)


def stage_range(
    wh: Warehouse,
    source_dir: str,
    start=None,
    end=None,
    tables: tuple[str, ...] = ("transactions", "currencies"),
    run_id: str = "stage",
    resume: bool = False,
    on_write: WriteHook | None = None,
) -> DataFrame:
    """Stage the source rows of [start, end) of each table; per-table, per-day
    counts of this run (source = staged + rejected)."""

    def one(table: str) -> list[tuple]:
        src_name, staging, rejects = STAGED_TABLES[table]
        done = (set(), set())
        if resume:
            done = tuple(wh.done_days("staging", name, run_id, start, end) for name in (staging, rejects))
        source = extract_source(wh.spark, source_dir, src_name, start, end)
        return stage_table(wh, source, table, run_id, done, on_write)

    out = [row for part in side_by_side([lambda t=t: one(t) for t in tables]) for row in part]
    return wh.spark.createDataFrame(out, STAGE_COUNTS)


def load_operations(
    wh: Warehouse,
    start=None,
    end=None,
    on_conflict: str = "ignore",
    run_id: str = "detail",
    resume: bool = False,
    on_write: WriteHook | None = None,
) -> list[tuple]:
    """Append clean operations of [start, end) to detail.

    Keys already stored are skipped (``on_conflict='ignore'``), give way to lesser
    copies (``'least'``) or fail the run before any write (``'error'``).  Returns
    (day, clean rows) per day."""
    done = wh.done_days("detail", "operations", run_id, start, end) if resume else set()
    staged = _skip_days(wh.read("staging_transactions", start, end), done)
    return _append_keyed(wh, staged, clean_operation_rows, "operations", schemas.OPERATIONS_SPEC, start, end, on_conflict, run_id, on_write)


def load_rates(
    wh: Warehouse,
    start=None,
    end=None,
    on_conflict: str = "ignore",
    run_id: str = "detail",
    resume: bool = False,
    on_write: WriteHook | None = None,
) -> list[tuple]:
    """Append clean rates of [start, end) to detail, like ``load_operations``."""
    done = wh.done_days("detail", "currencies", run_id, start, end) if resume else set()
    staged = _skip_days(wh.read("staging_currencies", start, end), done)
    return _append_keyed(wh, staged, clean_rate_rows, "currencies", schemas.RATES_SPEC, start, end, on_conflict, run_id, on_write)


def batch_stats(rows: DataFrame, key: list[str], required: list[str]) -> list:
    """Per day: rows, rows missing a required value, and rows beyond the
    first of their key.

    Rows are grouped by key first (a key determines its day); rows that come
    out of a deduplication are already partitioned by key, so that step
    needs no shuffle, and only the per-key counts move for the day totals.
    """
    missing = F.lit(False)
    for c in required:
        missing = missing | F.col(c).isNull()
    per_key = rows.groupBy(*key).agg(
        F.min("p_date").alias("p_date"),
        F.count(F.lit(1)).alias("c"),
        F.count_if(missing).alias("m"),
    )
    return (
        per_key.groupBy("p_date")
        .agg(F.sum("c").alias("n"), F.sum("m").alias("nulls"), F.sum(F.col("c") - 1).alias("repeats"))
        .collect()
    )


def rows_met(stored: DataFrame, rows: DataFrame, key: list[str]) -> DataFrame:
    """The stored rows whose key may be in ``rows``: all that are, and hardly any other.

    Only a hash of each key is shuffled, as late copies of stored keys are few.
    """
    mark = F.xxhash64(*key).alias("_mark")
    met = stored.select(mark).join(rows.select(mark), "_mark", "left_semi").distinct()
    return stored.withColumn("_mark", mark).join(broadcast_if_small(met), "_mark", "left_semi").drop("_mark")


def merge_least(wh: Warehouse, rows: DataFrame, table: str, spec: schemas.TableSpec, stored: DataFrame) -> dict:
    """Store ``rows`` (one per key) so that every key keeps the least row seen.

    New keys are appended.  A stored row gives way to a lesser one of its key, for
    which its day is rewritten; days without such a row are never rewritten.
    ``stored`` has the table's rows of the same days.  Returns the keys (added,
    replaced) per day.
    """
    if stored.isEmpty():
        rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            added = {row.p_date: (row["count"], 0) for row in rows.groupBy("p_date").count().collect()}
            if added:
                wh.append(table, rows)
        finally:
            rows.unpersist()
        return added
    key = list(spec.key)  # a key determines its day
    rest = F.struct(*[name for name in spec.compared if name not in spec.key])
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    old = rows_met(stored, rows, key).select(*key, rest.alias("_old")).persist(StorageLevel.MEMORY_AND_DISK)
    is_less = F.col("_old").isNull() | (rest < F.col("_old"))
    changes = rows.join(broadcast_if_small(old, MET_ROWS), key, "left").where(is_less).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        is_new = F.col("_old").isNull()
        per_day = changes.groupBy("p_date").agg(F.count_if(is_new).alias("added"), F.count_if(~is_new).alias("replaced"))
        counts = {row.p_date: (row.added, row.replaced) for row in per_day.collect()}
        rewritten = sorted(day for day, (_, replaced) in counts.items() if replaced)
        if len(rewritten) < len(counts):
            wh.append(table, changes.where(~F.col("p_date").isin(rewritten)) if rewritten else changes)
        if rewritten:
            of_days = changes.where(F.col("p_date").isin(rewritten)).select(*stored.columns)
            replaced = changes.where(~is_new).select(*key)
            n_replaced = sum(n for _, n in counts.values())
            gone = F.broadcast(replaced) if n_replaced <= MET_ROWS else replaced
            kept = stored.where(F.col("p_date").isin(rewritten)).join(gone, key, "left_anti")
            wh.replace_days(table, kept.select(*stored.columns).unionByName(of_days))
    finally:
        for kept_rows in (changes, old, rows):
            kept_rows.unpersist()
    return counts


def _append_keyed(wh, staged, clean, table, spec, start, end, on_conflict, run_id, on_write) -> list[tuple]:
    """Clean and check staged rows, then append those whose key is not stored yet.

    A key determines its day, so only rows of days that are stored already are
    compared with stored keys; the others are moved once, to be deduplicated and
    stored.  The checks run on all cleaned rows (a superset of those written): one
    aggregation gives per-day counts, missing values and repeated keys, and
    the write is refused before anything is stored when a check fails.
    """
    if on_conflict not in ("ignore", "least", "error"):
        raise ValueError(f"on_conflict must be 'ignore', 'least' or 'error', not {on_conflict!r}")
    key = list(spec.key)
    stored = wh.read(table, start, end)
    held = [r.p_date for r in stored.select("p_date").distinct().collect()]
    of_new_days = _skip_days(staged, set(held))
    spread = by_time(of_new_days, spec.date_column, key)
    fresh = clean(of_new_days if spread is None else spread, start, end).persist(StorageLevel.MEMORY_AND_DISK)
    batches = [fresh]
    if held:
        met = clean(staged.where(F.col("p_date").isin(held)), start, end).persist(StorageLevel.MEMORY_AND_DISK)
        batches.append(met)
    try:
        stats = [row for rows in batches for row in batch_stats(rows, key, list(spec.required))]
        bad = [(r.p_date, r.nulls, r.repeats) for r in stats if r.nulls or r.repeats]
        if bad:
            raise ConstraintError(f"detail {table}: (day, nulls, repeated keys) {bad[:5]}")
        counts = [(r.p_date, r.n) for r in stats]
        new = [by_day(fresh) if spread is None else fresh]
        if held and on_conflict == "least":
            merge_least(wh, met, table, spec, stored)
        elif held:
            if on_conflict == "error":
                require_new_keys(met.select(*key), key, stored.select(*key), f"detail {table}")
            # Joined by the key alone, the rows stay where the cleaning put them.
            new.append(by_day(met.join(stored.select(*key), key, "left_anti")))
        if counts:
            wh.append(table, reduce(DataFrame.unionByName, new).withColumn(PLACED, F.lit(True)))
        wh.log("detail", table, counts, run_id)
        if on_write:
            on_write("detail", table)
    finally:
        for rows in batches:
            rows.unpersist()
    return counts


def load_detail(
    wh: Warehouse,
    start=None,
    end=None,
    run_id: str = "detail",
    resume: bool = False,
    on_write: WriteHook | None = None,
) -> DataFrame:
    """Load detail rates, then detail operations, for [start, end); rows per
    table and day that the cleaning gives.  A lesser copy of a stored key that
    came late replaces it, so the result is that of loading all rows at once."""
    rates, ops = side_by_side(
        [
            lambda: load_rates(wh, start, end, "least", run_id=run_id, resume=resume, on_write=on_write),
            lambda: load_operations(wh, start, end, "least", run_id=run_id, resume=resume, on_write=on_write),
        ]
    )
    out = [("currencies", d, n) for d, n in rates] + [("operations", d, n) for d, n in ops]
    return wh.spark.createDataFrame(out, DETAIL_COUNTS)


def seed_mart(wh: Warehouse, prior: DataFrame) -> None:
    """Store existing mart rows as the starting mart, and apart as what it started from."""
    dated = prior.withColumn("p_date", F.col("date_update"))
    wh.overwrite_days("global_metrics_start", dated)
    wh.overwrite_days("global_metrics", dated)


def load_mart(
    wh: Warehouse,
    start=None,
    end=None,
    reporting_currency: int = schemas.REPORTING_CURRENCY,
    run_id: str = "mart",
    resume: bool = False,
    on_write: WriteHook | None = None,
) -> DataFrame:
    """Upsert the daily metrics of [start, end) into the stored mart and
    return the whole mart.

    New rows are computed from detail; only days that get new rows are
    rewritten, from materialised merged rows; stored keys without a new row
    keep their values.  A replacement of mart days that an earlier run left
    unfinished is completed first.
    """
    wh.finish_replacements("global_metrics")
    done = wh.done_days("mart", "global_metrics", run_id, start, end) if resume else set()
    ops = _skip_days(wh.read("operations", start, end), done)
    rates = _skip_days(wh.read("currencies", start, end), done)
    new = daily_metrics(ops, rates, reporting_currency, days=days_bound(start, end))
    upsert_mart_rows(wh, new.withColumn("p_date", F.col("date_update")), run_id, on_write, start, end)
    return mart_rows(wh)


def upsert_mart_rows(
    wh: Warehouse,
    new: DataFrame,
    run_id: str = "mart",
    on_write: WriteHook | None = None,
    start=None,
    end=None,
    days: list[dt.date] | None = None,
) -> None:
    """Merge new mart rows into the stored mart, rewriting only their days.

    Stored rows of the days that get new rows (read with partition pruning
    to [start, end) or ``days`` when given) are merged with the new rows and the result
    is materialised once; it is checked (no missing value, no repeated key)
    before the stored days are overwritten from it.  A failed check leaves
    the mart untouched.  A replacement that an earlier run left unfinished is
    completed first, so that it cannot bring back older rows later.
    """
    wh.finish_replacements("global_metrics")
    new = new.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        touched = new.select("p_date").distinct()
        target = wh.read("global_metrics", start, end, days).join(touched, "p_date", "left_semi")
        merged = wh.materialize(upsert_rows(target, new, schemas.MART_KEY), "mart-merged")
    finally:
        new.unpersist()
    stats = batch_stats(merged, schemas.MART_KEY, list(schemas.MART_SPEC.required))
    bad = [(r.p_date, r.nulls, r.repeats) for r in stats if r.nulls or r.repeats]
    if bad:
        raise DuplicateKeyError(f"mart source: (day, nulls, repeated keys) {bad[:5]}")
    if stats:
        wh.replace_days("global_metrics", merged)
        wh.log("mart", "global_metrics", [(r.p_date, r.n) for r in stats], run_id)
    if on_write:
        on_write("mart", "global_metrics")


def mart_rows(wh: Warehouse) -> DataFrame:
    """The stored mart without its partition column."""
    return wh.read("global_metrics").select(*schemas.MART.fieldNames())


def latest_day(spark: SparkSession, source_dir: str) -> dt.date | None:
    """The latest day in either source table."""
    days = []
    for table in ("src_transactions", "src_currencies"):
        col = SOURCE_DATE_COLUMNS[table]
        days.append(read_source(spark, source_dir, table).agg(F.max(F.to_date(col))).first()[0])
    days = [d for d in days if d is not None]
    return max(days) if days else None


def default_end(spark: SparkSession, source_dir: str):
    """The day after the latest source day (the end of a catch-up)."""
    last = latest_day(spark, source_dir)
    return None if last is None else as_date(last) + dt.timedelta(days=1)
