"""Days on which a transaction type's amounts are distributed unlike those before.

Each day's amounts per type are kept as a quantile sketch.  Sketches merge, so
a day is compared with the four weeks before it without reading their
operations again, and a summary's size doesn't grow with its operations.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions.time import as_date, date_in_days
from ledgerline.plans.detail import operations_from_source
from ledgerline.plans.warehouse import Warehouse

SUMMARIES = "amount_summaries"
PRIOR_DAYS = 28
#: Sketch size: shares are wrong by about 0.0014 at most, 99 times of 100; exact up to as many rows.
SKETCH_SIZE = 2000
#: Two distributions are compared at this many quantiles of each, which adds an error of one part in as many.
QUANTILES = 1000
#: Drift that chance exceeds about once in a thousand days, times the root of 1/n + 1/m.
LIMIT = 1.95


def summarise_amounts(wh: Warehouse, operations: DataFrame) -> None:
    """Store each day's rows and sketch of amounts per type; days summarised before are replaced."""
    summaries = operations.groupBy("p_date", "transaction_type").agg(
        F.count(F.lit(1)).alias("rows"), F.kll_sketch_agg_bigint("amount", SKETCH_SIZE).alias("amounts")
    )
    wh.overwrite_days(SUMMARIES, summaries)


def drift_of_days(wh: Warehouse, start=None, end=None) -> DataFrame:
    """Greatest difference between the shares of amounts up to any value, of each
    day of [start, end) and type and of the 28 days before, from stored summaries.

    Types without rows in those 28 days are left out.
    """
    first = as_date(start) - dt.timedelta(days=PRIOR_DAYS) if start else None
    summaries = wh.read(SUMMARIES, first, end)
    days = summaries.where(date_in_days(F.col("p_date"), start, end))
    later = F.explode(F.sequence(F.date_add("p_date", 1), F.date_add("p_date", PRIOR_DAYS)))
    days_with_type = days.select("p_date", "transaction_type")
    prior = (
        summaries.select(later.alias("p_date"), "transaction_type", "rows", "amounts")
        .join(days_with_type, ["p_date", "transaction_type"], "left_semi")
        .groupBy("p_date", "transaction_type")
        .agg(F.sum("rows").alias("prior_rows"), F.kll_merge_agg_bigint("amounts").alias("prior_amounts"))
    )
    shares = F.lit([i / QUANTILES for i in range(1, QUANTILES + 1)])
    both = days.join(prior, ["p_date", "transaction_type"])
    key = ["p_date", "transaction_type", "rows", "prior_rows"]
    # The share of amounts up to a value is the share of quantiles up to it.
    steps = [
        both.select(*key, F.explode(F.kll_sketch_get_quantile_bigint(sketch, shares)).alias("amount"), F.lit(step).alias("step"))
        for sketch, step in (("amounts", 1), ("prior_amounts", -1))
    ]
    up_to = Window.partitionBy(*key).orderBy("amount").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    differences = steps[0].unionByName(steps[1]).withColumn("difference", F.abs(F.sum("step").over(up_to)))
    compared = differences.groupBy(*key).agg((F.max("difference") / QUANTILES).alias("drift"))
    by_chance = LIMIT * F.sqrt(1 / F.col("rows") + 1 / F.col("prior_rows"))
    return compared.select(
        "p_date",
        "transaction_type",
        F.col("rows").alias("day_rows"),
        "prior_rows",
        "drift",
        (F.col("drift") > by_chance).alias("shifted"),
    )


def amount_drift(spark: SparkSession, source_dir: str, start=None, end=None, warehouse: Warehouse | None = None) -> DataFrame:
    """Summarise the operations of [start, end) and compare each of its days with
    the four weeks before, whose summaries earlier runs may have stored."""
    wh = warehouse or Warehouse.fresh(spark, "drift")
    summarise_amounts(wh, operations_from_source(spark, source_dir, start, end))
    return drift_of_days(wh, start, end)
