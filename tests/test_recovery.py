"""Late rows, stopped runs and stopped replacements of stored days."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerline import schemas
from ledgerline.plans import backfill, loads, mart
from ledgerline.plans.warehouse import Warehouse

START, END = "2022-10-03", "2022-10-05"


@pytest.fixture()
def source(spark, sf_small, scratch):
    """Two days of operations with their rates, to which a test can add rows."""
    operations = spark.read.parquet(f"{sf_small}/src_transactions.parquet")
    day = F.to_date("transaction_dt")
    operations = operations.where((day >= START) & (day < END))
    late = F.pmod(F.xxhash64("operation_id"), F.lit(3)) == 0
    operations.where(~late).write.parquet(f"{scratch}/src_transactions.parquet")
    spark.read.parquet(f"{sf_small}/src_currencies.parquet").write.parquet(f"{scratch}/src_currencies.parquet")
    return scratch, operations.where(late)


def test_second_backfill_loads_late_rows(spark, source):
    folder, late = source
    wh = Warehouse.fresh(spark, "late")
    backfill.backfill(spark, folder, START, END, warehouse=wh)
    before = wh.read("operations").count()
    late.write.mode("append").parquet(f"{folder}/src_transactions.parquet")
    found = backfill.backfill(spark, folder, START, END, warehouse=wh)
    assert wh.read("operations").count() > before
    assert sorted(found.collect()) == sorted(mart.global_metrics(spark, folder, START, END).collect())


def test_finished_layer_is_not_staged_again(spark, source):
    folder, _ = source
    wh = Warehouse.fresh(spark, "resume")

    def stop(layer, table):
        if layer == "detail":
            raise backfill.Interrupted(table)

    with pytest.raises(backfill.Interrupted):
        backfill.run_backfill(wh, folder, START, END, on_write=stop)
    staged = wh.read("staging_transactions").count()
    backfill.run_backfill(wh, folder, START, END)
    assert wh.read("staging_transactions").count() == staged


def test_stopped_replacement_is_completed(spark, monkeypatch):
    """The state a stop leaves: a recorded replacement whose day is gone from the table."""
    wh = Warehouse.fresh(spark, "replace")
    day = dt.date(2022, 10, 3)
    prior = spark.createDataFrame([(day, 840, None, 4, None, 2)], schemas.MART)
    prior = prior.withColumns({"amount_total": F.lit(7).cast("decimal(17,3)"), "avg_transactions_per_account": F.lit(2).cast("decimal(17,3)")})
    rows = prior.withColumn("p_date", F.col("date_update"))
    monkeypatch.setattr(Warehouse, "_replace", lambda *_: None)
    wh.replace_days("global_metrics", rows)
    monkeypatch.undo()
    assert loads.mart_rows(wh).isEmpty()
    assert wh.finish_replacements("global_metrics") == 1
    assert [tuple(row) for row in loads.mart_rows(wh).collect()] == [tuple(row) for row in prior.collect()]
    assert wh.finish_replacements("global_metrics") == 0


def test_jobs_per_day_are_few(spark, source):
    folder, _ = source
    wh = Warehouse.fresh(spark, "jobs")
    backfill.catchup_daily(spark, folder, START, START, warehouse=wh)
    status = spark.sparkContext.statusTracker()

    def last_job() -> int:
        spark.range(1).count()
        return max(status.getJobIdsForGroup(None))

    from ledgerline.plans import daily

    first, last = dt.date.fromisoformat(START), dt.date.fromisoformat(END)
    extracts = daily.split_by_day(wh, folder, first, last)
    before = last_job()
    daily.load_day(wh, extracts, first)
    assert last_job() - before <= 35
