"""Entry points of the staging, detail and mart layers over a warehouse.

Each takes the source folder and an optional warehouse; without one, a
fresh warehouse is made under the session's shared folder, so the job's
writes can be inspected afterwards.  The returned DataFrame reads what the
job stored (or reports what it did).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline import schemas
from ledgerline.operators.conform import stage_rates
from ledgerline.operators.keys import assign_ids
from ledgerline.plans import loads
from ledgerline.plans.mart import global_metrics
from ledgerline.plans.warehouse import Warehouse
from ledgerline.sources.extract import extract_days, extract_source
from ledgerline.sources.tables import read_source, table_path

INGEST_TABLES = [("currencies", "date_update"), ("transactions", "transaction_dt")]
INSERT_SPLIT_DAY = "2022-11-15"
UPSERT_RANGE = ("2022-11-01", "2022-12-01")


def _wh(spark: SparkSession, warehouse: Warehouse | None, label: str) -> Warehouse:
    return warehouse if warehouse is not None else Warehouse.fresh(spark, label)


def stage_day(spark: SparkSession, source_dir: str, start=None, end=None, warehouse: Warehouse | None = None) -> DataFrame:
    """Stage source transactions and rates of [start, end); counts per table and day."""
    wh = _wh(spark, warehouse, "stage")
    return loads.stage_range(wh, source_dir, start, end)


def clean_operations(spark: SparkSession, source_dir: str, start=None, end=None, warehouse: Warehouse | None = None) -> DataFrame:
    """Stage, then load detail operations of [start, end); the stored rows."""
    wh = _wh(spark, warehouse, "operations")
    loads.stage_range(wh, source_dir, start, end, tables=("transactions",))
    loads.load_operations(wh, start, end)
    return wh.read("operations", start, end)


def clean_rates(spark: SparkSession, source_dir: str, start=None, end=None, warehouse: Warehouse | None = None) -> DataFrame:
    """Stage, then load detail rates of [start, end); the stored rows."""
    wh = _wh(spark, warehouse, "rates")
    loads.stage_range(wh, source_dir, start, end, tables=("currencies",))
    loads.load_rates(wh, start, end)
    return wh.read("currencies", start, end)


def load_detail_day(spark: SparkSession, source_dir: str, start=None, end=None, warehouse: Warehouse | None = None) -> DataFrame:
    """Stage, then load both detail tables of [start, end); rows per table and day."""
    wh = _wh(spark, warehouse, "detail")
    loads.stage_range(wh, source_dir, start, end)
    return loads.load_detail(wh, start, end)


def load_mart(
    spark: SparkSession,
    source_dir: str,
    start=None,
    end=None,
    reporting_currency: int = schemas.REPORTING_CURRENCY,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Run all layers for [start, end) on a mart that starts as the stored
    prior mart; the whole mart afterwards."""
    wh = _wh(spark, warehouse, "mart")
    if warehouse is None:
        loads.seed_mart(wh, read_source(spark, source_dir, "mart_prior"))
    loads.stage_range(wh, source_dir, start, end)
    loads.load_detail(wh, start, end)
    return loads.load_mart(wh, start, end, reporting_currency)


def insert_select(spark: SparkSession, source_dir: str, on_conflict: str = "ignore", warehouse: Warehouse | None = None) -> DataFrame:
    """Detail operations first hold the days before the split day; then all
    days are appended, skipping stored keys (or failing on them)."""
    wh = _wh(spark, warehouse, "insert")
    loads.stage_range(wh, source_dir, tables=("transactions",))
    loads.load_operations(wh, end=INSERT_SPLIT_DAY)
    loads.load_operations(wh, on_conflict=on_conflict)
    return wh.read("operations")


def merge_upsert(
    spark: SparkSession,
    source_dir: str,
    start=UPSERT_RANGE[0],
    end=UPSERT_RANGE[1],
    reporting_currency: int = schemas.REPORTING_CURRENCY,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Upsert the daily metrics of [start, end) (computed from the source)
    into the stored prior mart; the mart afterwards."""
    wh = _wh(spark, warehouse, "upsert")
    if warehouse is None:
        loads.seed_mart(wh, read_source(spark, source_dir, "mart_prior"))
    new = global_metrics(spark, source_dir, start, end, reporting_currency).withColumn("p_date", F.col("date_update"))
    loads.upsert_mart_rows(wh, wh.materialize(new, "upsert-source"))
    return loads.mart_rows(wh)


def surrogate_key(spark: SparkSession, source_dir: str, start=None, end=None) -> DataFrame:
    """Staged rates of [start, end) numbered with ids unique across loads,
    the days loaded in ascending order (later days get larger ids)."""
    staged = stage_rates(extract_source(spark, source_dir, "src_currencies", start, end).drop("p_date"))
    return assign_ids(staged, 0).select("id", *schemas.RATE_COLUMNS)


INGEST_COUNTS = T.StructType(
    [T.StructField("table_name", T.StringType()), T.StructField("rows_received", T.LongType())]
)


def ingest_tables(
    spark: SparkSession,
    source_dir: str,
    tables: list[tuple[str, str]] | None = None,
    start=None,
    end=None,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Extract and stage every configured (table, date column) pair; rows
    received per table (0 when it has none in the range).

    Tables other than the two with declared staging types are those of the
    source folder; their rows are staged unchanged, one partition per day.
    """
    wh = _wh(spark, warehouse, "ingest")
    out = []
    for table, date_column in tables or INGEST_TABLES:
        if table in loads.STAGED_TABLES:
            source = read_source(spark, source_dir, loads.STAGED_TABLES[table][0])
            extracted = extract_days(source, date_column, start, end)
            per_day = loads.stage_table(wh, extracted, table, "ingest")
            out.append((table, sum(r[2] for r in per_day)))
        else:
            extracted = extract_days(spark.read.parquet(table_path(source_dir, table)), date_column, start, end)
            out.append((table, loads.stage_unchanged(wh, extracted, table, "ingest")))
    return spark.createDataFrame(out, INGEST_COUNTS)
