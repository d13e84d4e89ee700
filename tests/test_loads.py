"""Re-runs, key conflicts, upserts and empty input on a small warehouse."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerline.operators import layout
from ledgerline.operators.constraints import ConstraintError
from ledgerline.plans import loads
from ledgerline.plans.detail import operations_from_source
from ledgerline.plans.warehouse import Warehouse
from ledgerline.schemas import MART
from ledgerline.sources.tables import read_source

DAY = "2022-10-05"
NEXT = "2022-10-06"


def test_rerun_day_grows_staging_but_not_detail_or_mart(spark, sf_small, scratch):
    wh = Warehouse(spark, scratch)
    loads.seed_mart(wh, read_source(spark, sf_small, "mart_prior"))
    first = {(r.table_name, r.p_date): r.staged_rows for r in loads.stage_range(wh, sf_small, DAY, NEXT).collect()}
    loads.load_detail(wh, DAY, NEXT)
    mart1 = sorted(loads.load_mart(wh, DAY, NEXT).collect())
    ops1 = sorted(wh.read("operations").collect())
    loads.stage_range(wh, sf_small, DAY, NEXT)
    loads.load_detail(wh, DAY, NEXT)
    mart2 = sorted(loads.load_mart(wh, DAY, NEXT).collect())
    staged = wh.read("staging_transactions").count()
    assert staged == 2 * first[("transactions", dt.date(2022, 10, 5))]
    assert sorted(wh.read("operations").collect()) == ops1
    assert mart1 == mart2


def test_existing_key_with_error_fails_before_any_write(spark, sf_small, scratch):
    wh = Warehouse(spark, scratch)
    loads.stage_range(wh, sf_small, DAY, NEXT, tables=("transactions",))
    loads.load_operations(wh, DAY, NEXT)
    before = wh.read("operations").count()
    loads.stage_range(wh, sf_small, DAY, NEXT, tables=("transactions",))
    with pytest.raises(ConstraintError):
        loads.load_operations(wh, DAY, NEXT, on_conflict="error")
    assert wh.read("operations").count() == before


def _mart_rows(spark, rows):
    return spark.createDataFrame(rows, MART).withColumn("p_date", F.col("date_update"))


def test_upsert_updates_inserts_and_keeps(spark, scratch):
    d1, d2 = dt.date(2022, 10, 1), dt.date(2022, 10, 2)
    wh = Warehouse(spark, scratch)
    loads.seed_mart(wh, spark.createDataFrame([
        (d1, 410, Decimal("1.000"), 1, Decimal("1.000"), 1),
        (d1, 420, Decimal("2.000"), 2, Decimal("1.000"), 2),
        (d2, 410, Decimal("3.000"), 3, Decimal("1.000"), 3),
    ], MART))
    new = _mart_rows(spark, [
        (d1, 410, Decimal("9.000"), 9, Decimal("4.500"), 2),
        (d1, 430, Decimal("5.000"), 5, Decimal("1.000"), 5),
    ])
    loads.upsert_mart_rows(wh, new)
    once = sorted(loads.mart_rows(wh).collect())
    assert [(r.date_update, r.currency_from, r.cnt_transactions) for r in once] == [
        (d1, 410, 9), (d1, 420, 2), (d1, 430, 5), (d2, 410, 3)]
    loads.upsert_mart_rows(wh, new)
    assert sorted(loads.mart_rows(wh).collect()) == once


def test_empty_day_writes_nothing_and_does_not_fail(spark, sf_small, scratch):
    wh = Warehouse(spark, scratch)
    counts = loads.stage_range(wh, sf_small, "2030-01-01", "2030-01-02")
    assert counts.count() == 0
    assert loads.load_detail(wh, "2030-01-01", "2030-01-02").count() == 0
    assert loads.load_mart(wh, "2030-01-01", "2030-01-02").count() == 0


def test_mart_total_that_cannot_fit_fails(spark):
    from ledgerline.functions.money import as_measure

    df = spark.createDataFrame([(Decimal("100000000000000.000"),)], "t decimal(38,3)")
    with pytest.raises(Exception):
        df.select(as_measure(F.col("t"), "amount_total")).collect()


def test_create_tables_makes_empty_typed_tables_once(spark, scratch):
    wh = Warehouse(spark, scratch)
    made = wh.create_tables()
    assert "operations" in made and "global_metrics" in made
    assert wh.read("operations").count() == 0
    assert wh.read("operations").schema == Warehouse(spark, scratch).schema("operations")
    assert wh.create_tables() == []


def test_appended_rows_are_not_moved_to_look_for_stored_keys(spark, sf_small, scratch, monkeypatch):
    wh = Warehouse(spark, scratch)
    loads.stage_range(wh, sf_small, tables=("transactions",))
    plans, append = [], wh.append

    def noted(table, df):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        append(table, df)

    monkeypatch.setattr(wh, "append", noted)
    loads.load_operations(wh, end=NEXT)
    loads.load_operations(wh)
    first, second = plans
    assert "Join" not in first
    joined_by = next(line for line in second.splitlines() if "Join LeftAnti" in line)
    assert "p_date" not in joined_by and "operation_id" in joined_by
    assert wh.read("operations").count() == wh.read("operations").select("operation_id", "transaction_dt").distinct().count()


def test_rows_of_new_days_are_moved_once(spark, monkeypatch):
    days = spark.range(4000).selectExpr("cast(id % 2000 as string) AS k", "timestamp_ntz'2022-11-01' + make_dt_interval(id % 40) AS t")
    spread = layout.by_time(days, "t", ["k", "t"])
    kept = spread.groupBy("k", "t").count()
    assert kept.count() == 2000
    assert kept._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    places = kept.select(F.spark_partition_id(), F.to_date("t")).distinct().count()
    assert places < 40 + spread.rdd.getNumPartitions()
    monkeypatch.setattr(layout, "KEY_COPIES", 1)
    assert layout.by_time(days, "t", ["k", "t"]) is None


@pytest.mark.parametrize("copies", [1, 2_000_000])
def test_load_over_stored_and_new_days(spark, sf_small, scratch, monkeypatch, copies):
    monkeypatch.setattr(layout, "KEY_COPIES", copies)
    wh = Warehouse(spark, scratch)
    loads.stage_range(wh, sf_small, tables=("transactions",))
    loads.load_operations(wh, end=NEXT)
    loads.load_operations(wh)
    assert sorted(wh.read("operations").collect()) == sorted(operations_from_source(spark, sf_small).collect())
