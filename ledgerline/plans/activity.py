"""Reports on how senders behave over days: activity, double payments, missing value."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions.money import convert
from ledgerline.functions.time import day_lit
from ledgerline.operators.aggregates import converted_operations
from ledgerline.operators.filters import filter_done
from ledgerline.operators.joins import broadcast_if_small, quoted_rates
from ledgerline.plans.detail import operations_from_source, rates_from_source
from ledgerline.schemas import REPORTING_CURRENCY
from ledgerline.sources.tables import read_source

WEEK, MONTH = 7, 30
# Operations whose senders one task follows through the days. A sender's day takes few
# bytes when shuffled but hundreds in memory, so shuffled sizes are no guide.
TASK_OPERATIONS = 500_000
#: Minutes between a payment and its accidental repetition.
RESEND_GAP = 10
PAYMENT = ["account_number_from", "account_number_to", "currency_code", "amount"]


def active_senders(spark: SparkSession, source_dir: str, reporting_currency: int = REPORTING_CURRENCY) -> DataFrame:
    """Exact distinct senders of converted completed operations over the last 7
    and 30 days, and those of the 7 days who also sent in the 7 days before.

    One row per currency and calendar day with a sender in the last 30 days.
    Each operation is read once, however many windows it counts in: a sender's
    active days become the days on which it enters and leaves each window, and
    the senders within a window are the running sum of both.
    """
    conv = converted_operations(
        operations_from_source(spark, source_dir), rates_from_source(spark, source_dir), reporting_currency
    )
    sender = ["currency_code", "account_number_from"]
    tasks = 1 + read_source(spark, source_dir, "src_transactions").count() // TASK_OPERATIONS
    active = conv.select(*sender, "p_date").distinct().repartition(tasks, *sender)
    following = F.lead("p_date").over(Window.partitionBy(*sender).orderBy("p_date"))

    def step(day: Column, week: int = 0, week_before: int = 0, month: int = 0, active: int = 0) -> Column:
        names = {"week": week, "week_before": week_before, "month": month, "active": active}
        return F.struct(day.alias("day"), *[F.lit(n).alias(name) for name, n in names.items()])

    def until(days: int) -> Column:
        return F.least(F.date_add("p_date", days), F.col("following"))

    steps = F.array(
        step(F.col("p_date"), week=1, month=1, active=1),
        step(until(WEEK), week=-1),
        step(until(MONTH), month=-1),
        step(F.date_add("p_date", WEEK), week_before=1),
        step(F.date_add(until(WEEK), WEEK), week_before=-1),
    )
    changes = active.withColumn("following", following).select(*sender, F.inline(steps))
    names = ["week", "week_before", "month", "active"]
    changes = changes.groupBy(*sender, "day").agg(*[F.sum(name).alias(name) for name in names])
    of_sender = Window.partitionBy(*sender).orderBy("day")
    so_far = of_sender.rowsBetween(Window.unboundedPreceding, 0)
    in_both = F.sum("week").over(so_far) * F.sum("week_before").over(so_far)
    changes = changes.withColumn("in_both", in_both)
    changes = changes.withColumn("returned", F.col("in_both") - F.coalesce(F.lag("in_both").over(of_sender), F.lit(0)))

    # From here on there is one row per currency and day.
    per_day = changes.groupBy("currency_code", "day").agg(*[F.sum(name).alias(name) for name in ["week", "month", "returned", "active"]])
    of_currency = Window.partitionBy("currency_code").orderBy("day")
    last_day = F.max(F.when(F.col("active") > 0, F.col("day"))).over(Window.partitionBy())
    standing = per_day.select(
        "currency_code",
        "day",
        F.least(F.coalesce(F.date_sub(F.lead("day").over(of_currency), 1), last_day), last_day).alias("last"),
        *[
            F.sum(name).over(of_currency.rowsBetween(Window.unboundedPreceding, 0)).alias(name)
            for name in ["week", "month", "returned"]
        ],
    )
    return standing.where("month > 0 and day <= last").select(
        F.explode(F.sequence("day", "last")).alias("date_update"),
        F.col("currency_code").alias("currency_from"),
        F.col("week").alias("senders_7d"),
        F.col("month").alias("senders_30d"),
        F.col("returned").alias("returned_7d"),
    )


def last_rates(rates: DataFrame, reporting_currency: int, last_day: dt.date) -> DataFrame:
    """The rate that holds for each currency and day from its first rate to ``last_day``:
    the latest one of an earlier day, and whether the day has a rate of its own."""
    per_day = quoted_rates(rates, reporting_currency).groupBy("currency_code", "p_date").agg(
        F.max(F.struct("rate_dt", "currency_with_div")).alias("latest")
    )
    following = F.lead("p_date").over(Window.partitionBy("currency_code").orderBy("p_date"))
    end = F.coalesce(F.date_sub("following", 1), F.greatest("p_date", day_lit(last_day)))
    spans = per_day.withColumn("following", following).select("*", F.explode(F.sequence("p_date", end)).alias("day"))
    return spans.select("currency_code", F.col("day").alias("p_date"), "latest", (F.col("day") == F.col("p_date")).alias("has_own"))


def unconverted_value(spark: SparkSession, source_dir: str, reporting_currency: int = REPORTING_CURRENCY) -> DataFrame:
    """Completed operations without a same-day rate, valued at their currency's
    last earlier rate, however old; without one the rate columns are null.

    Such a rate is of an earlier day, so it depends on the currency and day
    alone: operations are joined to one row per currency and day instead of being
    searched through all rates.
    """
    last_day = read_source(spark, source_dir, "src_transactions").agg(F.to_date(F.max("transaction_dt"))).first()[0]
    operations = filter_done(operations_from_source(spark, source_dir))
    rates = last_rates(rates_from_source(spark, source_dir), reporting_currency, last_day)
    valued = operations.join(broadcast_if_small(rates), ["currency_code", "p_date"], "left").where("has_own is null or not has_own")
    return valued.select(
        "operation_id",
        "transaction_dt",
        "currency_code",
        "amount",
        "latest.rate_dt",
        "latest.currency_with_div",
        F.date_diff("p_date", F.to_date("latest.rate_dt")).cast("long").alias("rate_age_days"),
        convert(F.col("amount"), F.col("latest.currency_with_div")).alias("amount_estimated"),
    )


def _series(rows: DataFrame, within: list[str], first: str, last: str, payments: Column, gap: int) -> DataFrame:
    """Join rows of one group that follow each other by at most ``gap`` minutes."""
    in_order = Window.partitionBy(*within).orderBy(first, last)
    starts = F.col(first) > F.timestamp_add("MINUTE", F.lit(gap), F.lag(last).over(in_order))
    numbered = rows.withColumn("starts", F.coalesce(starts, F.lit(False)).cast("int"))
    numbered = numbered.withColumn("series", F.sum("starts").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(*within, "series").agg(
        F.min(first).alias("first_dt"), F.max(last).alias("last_dt"), payments.alias("payments")
    ).drop("series")


def resent_payments(spark: SparkSession, source_dir: str, gap: int = RESEND_GAP) -> DataFrame:
    """Series of payments alike in sender, receiver, currency and amount, each
    completed at most ``gap`` minutes after the one before, under its own id.

    An operation counts once, when it was first completed.  Series are formed
    within each day first.  Only those of two or more payments, and those so close
    to midnight that they may go on, are then joined across days, so an account
    that pays the same all the time does not fill one task with all its days.
    """
    done = filter_done(operations_from_source(spark, source_dir))
    paid = done.groupBy("operation_id").agg(F.min(F.struct("transaction_dt", "p_date", *PAYMENT)).alias("first")).select("first.*")
    of_day = _series(paid, [*PAYMENT, "p_date"], "transaction_dt", "transaction_dt", F.count("*"), gap)
    midnight = F.col("p_date").cast("timestamp_ntz")
    may_go_on = (F.col("first_dt") <= F.timestamp_add("MINUTE", F.lit(gap), midnight)) | (
        F.timestamp_add("MINUTE", F.lit(gap), F.col("last_dt")) >= F.timestamp_add("DAY", F.lit(1), midnight)
    )
    kept = of_day.where((F.col("payments") > 1) | may_go_on)
    return _series(kept, PAYMENT, "first_dt", "last_dt", F.sum("payments"), gap).where("payments > 1")
