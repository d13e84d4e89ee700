"""What each load of a feed changed in the daily mart."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions.money import as_measure, convert, ratio_half_up
from ledgerline.operators.filters import filter_complete, filter_done, filter_sender
from ledgerline.operators.conform import staged_transaction_columns, transaction_reason
from ledgerline.operators.joins import broadcast_if_small, daily_rate_sums
from ledgerline.operators.layout import write_days
from ledgerline.plans.detail import rates_from_source
from ledgerline.schemas import MART, MART_KEY, MART_MEASURES, OPERATION_KEY, REPORTING_CURRENCY, TRANSACTION_COLUMNS
from ledgerline.session import run_dir
from ledgerline.sources.tables import read_source


def _kept_rows(feed: DataFrame) -> DataFrame:
    """The detail row of each operation key over time: its values, the load
    from which it is the key's least copy (``since``), and the load that
    replaces it (``until``, null while it stands)."""
    rest = [name for name in TRANSACTION_COLUMNS if name not in OPERATION_KEY]
    staged = feed.where(F.col("transaction_dt").isNotNull() & transaction_reason().isNull()).select(
        *staged_transaction_columns(), F.to_date("arrived_at").alias("since")
    )
    complete = filter_sender(filter_complete(staged, TRANSACTION_COLUMNS))
    per_load = complete.groupBy(*OPERATION_KEY, "p_date", "since").agg(F.min(F.struct(*rest)).alias("row"))
    loads = Window.partitionBy(*OPERATION_KEY).orderBy("since")
    before = F.min("row").over(loads.rowsBetween(Window.unboundedPreceding, -1))
    changes = per_load.withColumn("before", before).where("before is null or row < before")
    return changes.withColumn("until", F.lead("since").over(loads)).select("p_date", "since", "until", "row.*")


def mart_versions(feed: DataFrame, rates: DataFrame, reporting_currency: int = REPORTING_CURRENCY) -> DataFrame:
    """Mart rows that each day's load of the feed computes anew.

    ``feed`` has source operations and ``arrived_at``.  Load R sees all rows
    that arrived up to the end of day R.  One row per key and load
    (``loaded_on``) in which rows of the key came or went; in between, the
    values stay.  All loads are computed together from changes: money and
    counts are running sums, and a sender counts while it has operations.
    """
    sums = broadcast_if_small(daily_rate_sums(rates, reporting_currency))
    kept = filter_done(_kept_rows(feed)).join(sums, ["currency_code", "p_date"])
    value = convert(F.col("amount"), F.col("rate_sum"))
    steps = F.array(
        F.struct(F.col("since").alias("loaded_on"), value.alias("value"), F.col("rate_count").alias("pairs")),
        F.struct(F.col("until").alias("loaded_on"), (-value).alias("value"), (-F.col("rate_count")).alias("pairs")),
    )
    key = ["p_date", "currency_code"]
    per_sender = (
        kept.select(*key, "account_number_from", F.inline(steps))
        .where("loaded_on is not null")
        .groupBy(*key, "account_number_from", "loaded_on")
        .agg(F.sum("value").alias("value"), F.sum("pairs").alias("pairs"))
    )
    of_sender = Window.partitionBy(*key, "account_number_from").orderBy("loaded_on")
    after = F.sum("pairs").over(of_sender.rowsBetween(Window.unboundedPreceding, 0))
    per_sender = per_sender.withColumn("after", after)
    came = (F.col("after") > 0).cast("int") - (F.col("after") > F.col("pairs")).cast("int")
    per_load = per_sender.withColumn("senders", came).groupBy(*key, "loaded_on").agg(
        *[F.sum(name).alias(name) for name in ("value", "pairs", "senders")]
    )
    so_far = Window.partitionBy(*key).orderBy("loaded_on").rowsBetween(Window.unboundedPreceding, 0)
    totals = per_load.select(
        "loaded_on", *key, *[F.sum(name).over(so_far).alias(name) for name in ("value", "pairs", "senders")]
    )
    return totals.where("pairs > 0").select(
        "loaded_on",
        F.col("p_date").alias("date_update"),
        F.col("currency_code").alias("currency_from"),
        as_measure(F.col("value"), "amount_total").alias("amount_total"),
        F.col("pairs").alias("cnt_transactions"),
        ratio_half_up(F.col("pairs"), F.col("senders")).alias("avg_transactions_per_account"),
        F.col("senders").alias("cnt_accounts_make_transactions"),
    )


def mart_history(
    spark: SparkSession, source_dir: str, reporting_currency: int = REPORTING_CURRENCY, folder: str | None = None
) -> DataFrame:
    """The mart values that each day's load of the feed replaced or added.

    Starts from the stored mart.  Under ``folder`` the history is stored as
    ``history`` and the mart as each load left it as ``mart``, both with one
    partition per load.
    """
    path = folder or run_dir(spark, "mart-history")
    feed = read_source(spark, source_dir, "transaction_feed")
    versions = mart_versions(feed, rates_from_source(spark, source_dir), reporting_currency)
    prior = read_source(spark, source_dir, "mart_prior").select(F.lit(None).cast("date").alias("loaded_on"), "*")

    of_key = Window.partitionBy(*MART_KEY).orderBy(F.asc_nulls_first("loaded_on"))
    stored = prior.unionByName(versions).select(
        "*",
        F.lead("loaded_on").over(of_key).alias("until"),
        F.lag(F.struct(*MART_MEASURES)).over(of_key).alias("old"),
    )
    stored.write.parquet(f"{path}/versions")
    stored = spark.read.schema(stored.schema).parquet(f"{path}/versions")

    loads = feed.select(F.to_date("arrived_at").alias("loaded_on")).distinct()
    ends = loads.agg(F.min("loaded_on").alias("first"), F.max("loaded_on").alias("last")).first()
    first = F.coalesce("loaded_on", F.lit(ends.first))
    last = F.coalesce(F.date_sub("until", 1), F.lit(ends.last))
    stands = stored.where(first <= last).select(F.explode(F.sequence(first, last)).alias("loaded_on"), *MART.fieldNames())
    write_days(stands.join(broadcast_if_small(loads), "loaded_on", "left_semi"), f"{path}/mart", "loaded_on")

    is_changed = F.col("old").isNull() | (F.col("old") != F.struct(*MART_MEASURES))
    history = stored.where(F.col("loaded_on").isNotNull() & is_changed).select(
        "loaded_on",
        *MART_KEY,
        F.when(F.col("old").isNull(), "insert").otherwise("update").alias("action"),
        *[F.col(f"old.{name}").alias(f"old_{name}") for name in MART_MEASURES],
        *[F.col(name).alias(f"new_{name}") for name in MART_MEASURES],
    )
    write_days(history, f"{path}/history", "loaded_on")
    return spark.read.schema(history.schema).parquet(f"{path}/history").select(*history.columns)
