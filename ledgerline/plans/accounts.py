"""Reports per account and per operation, built from the detail operations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions.money import convert
from ledgerline.functions.time import millis_between
from ledgerline.operators.filters import filter_done
from ledgerline.operators.joins import broadcast_if_small, daily_rate_sums
from ledgerline.plans.detail import operations_from_source, rates_from_source
from ledgerline.schemas import REPORTING_CURRENCY


def account_flows(spark: SparkSession, source_dir: str, reporting_currency: int = REPORTING_CURRENCY) -> DataFrame:
    """Converted money that completed operations moved out of and into each
    account per day, and its net position so far.

    An operation counts once per same-day rate, as in the mart, so each day's
    sent and received money both add up to the mart's total.  Every operation
    is booked on both of its accounts; bookings are summed per account and day
    map-side, so the running position sees at most one row per day of even the
    most active account.
    """
    rates = daily_rate_sums(rates_from_source(spark, source_dir), reporting_currency)
    operations = filter_done(operations_from_source(spark, source_dir))
    converted = operations.join(broadcast_if_small(rates), ["currency_code", "p_date"]).select(
        "p_date",
        "account_number_from",
        "account_number_to",
        convert(F.col("amount"), F.col("rate_sum")).alias("value"),
        F.col("rate_count").alias("pairs"),
    )
    nothing = F.lit(0).cast(converted.schema["value"].dataType)
    none = F.lit(0).cast("bigint")

    def booking(account: str, sent, received, n_sent, n_received):
        return F.struct(
            F.col(account).alias("account_number"), sent.alias("sent"), received.alias("received"),
            n_sent.alias("cnt_sent"), n_received.alias("cnt_received"),
        )

    value, pairs = F.col("value"), F.col("pairs")
    bookings = F.array(
        booking("account_number_from", value, nothing, pairs, none),
        booking("account_number_to", nothing, value, none, pairs),
    )
    per_day = converted.select("p_date", F.inline(bookings)).groupBy("account_number", "p_date").agg(
        *[F.sum(name).cast("decimal(38,3)").alias(name) for name in ("sent", "received")],
        *[F.sum(name).alias(name) for name in ("cnt_sent", "cnt_received")],
    )
    so_far = Window.partitionBy("account_number").orderBy("p_date").rowsBetween(Window.unboundedPreceding, 0)
    net = F.sum(F.col("received") - F.col("sent")).over(so_far).cast("decimal(38,3)")
    return per_day.withColumn("net_to_date", net)


def operation_lifecycle(spark: SparkSession, source_dir: str, status: str = "done") -> DataFrame:
    """Each operation's way through its statuses: the first and the last one,
    how often it reached ``status`` and how long that took at first.

    An operation that completed more than once is one that the mart counts
    more than once.
    """
    rows = operations_from_source(spark, source_dir)
    is_done = F.col("status") == F.lit(status)
    per_operation = rows.groupBy("operation_id").agg(
        F.count(F.lit(1)).alias("status_rows"),
        F.min(F.struct("transaction_dt", "status")).alias("first"),
        F.max(F.struct("transaction_dt", "status")).alias("last"),
        F.count_if(is_done).alias("completions"),
        F.min(F.when(is_done, F.col("transaction_dt"))).alias("done_dt"),
    )
    return per_operation.select(
        "operation_id",
        "status_rows",
        F.col("first.transaction_dt").alias("first_dt"),
        F.col("last.transaction_dt").alias("last_dt"),
        F.col("first.status").alias("first_status"),
        F.col("last.status").alias("last_status"),
        "completions",
        millis_between(F.col("first.transaction_dt"), F.col("done_dt")).alias("ms_to_done"),
    )
