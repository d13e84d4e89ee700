"""Storage layout jobs: day partitions, hash-clustered files and age tiers."""

from __future__ import annotations

import datetime as dt
import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline import schemas
from ledgerline.functions.time import age_tier as tier_of
from ledgerline.functions.time import as_date
from ledgerline.operators.layout import with_tier, write_clustered, write_days, write_tiers
from ledgerline.plans import loads
from ledgerline.plans.detail import operations_from_source
from ledgerline.plans.warehouse import Warehouse
from ledgerline.session import run_dir
from ledgerline.sources.tables import read_source

DEFAULT_AS_OF = "2023-01-15"
# Rows of a bucket: what one task shuffles and sorts in memory, about 50 MB of operations.
BUCKET_ROWS = 1_000_000
REWRITE_DAY = "2022-11-01"


def age_tier(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Each calendar day of the source operations with its storage tier by age."""
    days = (
        read_source(spark, source_dir, "src_transactions")
        .where(F.col("transaction_dt").isNotNull())
        .select(F.to_date("transaction_dt").alias("p_date"))
        .distinct()
    )
    tier, grain = tier_of(F.col("p_date"), as_of)
    return days.select("p_date", tier.alias("tier"), grain.alias("grain"))


def _folder(spark: SparkSession, label: str) -> str:
    return run_dir(spark, label)


def bucket_count(df: DataFrame) -> int:
    """Buckets that keep each one's size about the same however large ``df`` is."""
    return 1 + df.count() // BUCKET_ROWS


def partitioned_write(spark: SparkSession, source_dir: str, day=REWRITE_DAY, folder: str | None = None) -> DataFrame:
    """Detail operations stored one partition per day; then one day written
    again in overwrite mode, replacing that day only.  The table read back."""
    path = folder or _folder(spark, "partitioned")
    write_days(operations_from_source(spark, source_dir), path)
    next_day = as_date(day) + dt.timedelta(days=1)
    write_days(operations_from_source(spark, source_dir, day, next_day), path, mode="overwrite")
    return spark.read.schema(schemas.DETAIL_OPERATIONS).parquet(path)


def clustered_write(
    spark: SparkSession, source_dir: str, buckets: int | None = None, folder: str | None = None
) -> DataFrame:
    """Detail operations stored bucketed by their key and sorted by day and
    time within each file, as the table's declared layout requires."""
    path = folder or _folder(spark, "clustered")
    rows = operations_from_source(spark, source_dir)
    n = buckets or bucket_count(read_source(spark, source_dir, "src_transactions"))
    spec = schemas.OPERATIONS_SPEC
    name = "operations_clustered_" + os.path.basename(path).replace("-", "_")
    write_clustered(rows, name, path, list(spec.hash_columns), ["p_date", *spec.sort_columns], n)
    return spark.table(name).select(*schemas.DETAIL_OPERATIONS.fieldNames())


def tiered_compaction(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF, folder: str | None = None) -> DataFrame:
    """Detail operations archived by age tier; per tier, its rows and the
    first and last day they cover (read back from the archive)."""
    path = folder or _folder(spark, "tiers")
    rows = operations_from_source(spark, source_dir)
    write_tiers(rows, path, as_of, sort_columns=["transaction_dt"])
    archive = spark.read.parquet(path)
    return archive.groupBy("tier_start", "grain").agg(
        F.count(F.lit(1)).alias("rows"), F.min("p_date").alias("first_day"), F.max("p_date").alias("last_day")
    ).select(F.col("tier_start").cast("date").alias("tier_start"), "grain", "rows", "first_day", "last_day")


STORED_TABLES = {
    "staging_transactions": schemas.STAGING_TRANSACTIONS_SPEC,
    "staging_currencies": schemas.STAGING_RATES_SPEC,
    "operations": schemas.OPERATIONS_SPEC,
    "currencies": schemas.RATES_SPEC,
    "global_metrics": schemas.MART_SPEC,
}


def warehouse_layout(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Load all layers, then store each of the five tables in its declared
    layout: partitioned by age tier, bucketed by its hash columns, sorted by day
    and sort column within files.  Per table and tier, what the stored copy holds."""
    wh = Warehouse.fresh(spark, "layout")
    loads.seed_mart(wh, read_source(spark, source_dir, "mart_prior"))
    loads.stage_range(wh, source_dir)
    loads.load_detail(wh)
    loads.load_mart(wh)

    def store(table: str, spec: schemas.TableSpec) -> list[DataFrame]:
        rows = wh.read(table)
        path = os.path.join(wh.root, "layout", table)
        name = f"{table}_{os.path.basename(wh.root).replace('-', '_')}"
        order = ["p_date", *spec.sort_columns]
        tiered = with_tier(rows, as_of)
        write_clustered(tiered, name, path, list(spec.hash_columns), order, bucket_count(rows), ["tier_start", "grain"])
        return [spark.table(name).groupBy(F.lit(table).alias("table_name"), "tier_start", "grain").agg(
            F.count(F.lit(1)).alias("rows"), F.min("p_date").alias("first_day"), F.max("p_date").alias("last_day")
        )]

    steps = [lambda table=table, spec=spec: store(table, spec) for table, spec in STORED_TABLES.items()]
    return reduce(DataFrame.unionByName, [found for part in loads.side_by_side(steps) for found in part])
