"""Late rows: only changed days are loaded again, and the stored tables end up as
if everything had been there at once.  The rows are made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerline import schemas
from ledgerline.plans import loads
from ledgerline.plans.refresh import day_fingerprints, refresh_changed_days
from ledgerline.plans.warehouse import Warehouse

FIRST, SECOND = dt.datetime(2022, 11, 1, 9), dt.datetime(2022, 11, 2, 9)


def operation(number: int, amount: int, at: dt.datetime, sender: int = 7) -> tuple:
    return (f"{number:08x}-0000-0000-0000-000000000000", sender, 8, 410, "aa", "done", "fee", amount, at)


def tables(spark, operations: list[tuple]):
    rates = [(dt.datetime(2022, 11, day), 410, 420, 2) for day in (1, 2)]
    rates = spark.createDataFrame(rates, "date_update timestamp_ntz, currency_code short, currency_code_with short, r int")
    rates = rates.select("date_update", "currency_code", "currency_code_with", F.col("r").cast("decimal(9,3)").alias("currency_with_div"))
    return spark.createDataFrame(operations, schemas.SOURCE_TRANSACTIONS), rates


def mart(wh: Warehouse) -> dict:
    return {row.date_update.day: (int(row.amount_total), row.cnt_transactions) for row in loads.mart_rows(wh).collect()}


def test_only_changed_days_are_loaded(spark, scratch):
    wh = Warehouse(spark, scratch)
    start = [operation(1, 30, FIRST), operation(2, 10, SECOND)]
    first = refresh_changed_days(wh, *tables(spark, start)).collect()
    assert [tuple(row)[1:] for row in first] == [(1, 1, 0, 1), (1, 1, 0, 1)]
    assert mart(wh) == {1: (60, 1), 2: (20, 1)}
    files = {file for file in wh.read("operations").inputFiles() if "2022-11-02" in file}

    # A lesser copy of the first operation, a new one, and a row that cannot be staged.
    late = [operation(1, 20, FIRST), operation(3, 5, FIRST), ("no id", *operation(4, 1, FIRST)[1:])]
    second = refresh_changed_days(wh, *tables(spark, start + late)).collect()
    assert [tuple(row) for row in second] == [(FIRST.date(), 3, 1, 1, 1)]
    assert mart(wh) == {1: (50, 2), 2: (20, 1)}
    assert {file for file in wh.read("operations").inputFiles() if "2022-11-02" in file} == files

    assert refresh_changed_days(wh, *tables(spark, start + late)).isEmpty()
    assert mart(wh) == {1: (50, 2), 2: (20, 1)}


def test_stopped_refresh_is_made_up_for(spark, scratch, monkeypatch):
    wh = Warehouse(spark, scratch)

    def stop(*args, **options):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(loads, "upsert_mart_rows", stop)
        with pytest.raises(RuntimeError):
            refresh_changed_days(wh, *tables(spark, [operation(1, 30, FIRST)]))
    refresh_changed_days(Warehouse(spark, scratch), *tables(spark, [operation(1, 30, FIRST)]))
    assert wh.read("operations").count() == 1
    assert mart(wh) == {1: (60, 1)}


def test_fingerprint_ignores_order_but_not_repeats_or_nulls(spark):
    def prints(rows: list[tuple]) -> list:
        return day_fingerprints(tables(spark, rows)[0], "transaction_dt").orderBy("p_date").collect()

    a, b = operation(1, 30, FIRST), operation(2, 10, FIRST)
    assert prints([a, b]) == prints([b, a])
    assert prints([a, a, b]) != prints([a, b, b])
    assert prints([(*a[:1], None, 8, *a[3:])]) != prints([(*a[:1], 8, None, *a[3:])])
    assert prints([(*a[:-1], None)]) == []


def test_late_lesser_copy_replaces_stored_operation(spark, scratch):
    wh = Warehouse(spark, scratch)
    for amount in (20, 10, 30):
        operations, _ = tables(spark, [operation(1, amount, FIRST)])
        loads.stage_table(wh, operations.withColumn("p_date", F.to_date("transaction_dt")), "transactions", f"run-{amount}")
        loads.load_detail(wh, FIRST.date(), SECOND.date())
    assert [row.amount for row in wh.read("operations").collect()] == [10]


def test_stopped_replacement_does_not_bring_back_old_mart_rows(spark, scratch, monkeypatch):
    wh = Warehouse(spark, scratch)

    def rows(count: int):
        made = spark.createDataFrame([(FIRST.date(), 410, count)], "date_update date, currency_from short, n long")
        money = F.lit(1).cast("decimal(17,3)")
        return made.select(
            "date_update", "currency_from", money.alias("amount_total"), F.col("n").alias("cnt_transactions"),
            money.alias("avg_transactions_per_account"), F.col("n").alias("cnt_accounts_make_transactions"),
            F.col("date_update").alias("p_date"),
        )

    def stop(*args):
        raise RuntimeError("stopped")

    loads.upsert_mart_rows(wh, rows(1))
    with monkeypatch.context() as patch:
        patch.setattr(Warehouse, "overwrite_days", stop)
        with pytest.raises(RuntimeError):
            loads.upsert_mart_rows(wh, rows(4))
    again = Warehouse(spark, scratch)
    loads.upsert_mart_rows(again, rows(9))
    loads.load_mart(again)
    assert [row.cnt_transactions for row in loads.mart_rows(again).collect()] == [9]
