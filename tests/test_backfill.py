"""A range loaded as one set equals its days loaded one by one, and a
stopped backfill resumes to the same result."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerline import schemas
from ledgerline.plans import backfill, daily
from ledgerline.plans.warehouse import Warehouse

START, END = "2022-10-01", "2022-10-04"


def _state(wh):
    ops = sorted(wh.read("operations").collect())
    rates = sorted(tuple(r)[1:] for r in wh.read("currencies").collect())
    mart = sorted(wh.read("global_metrics").collect())
    return ops, rates, mart


def test_one_set_equals_day_by_day(spark, sf_small):
    one = Warehouse.fresh(spark, "one-set")
    daily = Warehouse.fresh(spark, "daily")
    from ledgerline.plans import loads
    from ledgerline.sources.tables import read_source

    for wh in (one, daily):
        loads.seed_mart(wh, read_source(spark, sf_small, "mart_prior"))
    backfill.backfill(spark, sf_small, START, END, warehouse=one)
    backfill.catchup_daily(spark, sf_small, START, END, warehouse=daily)
    assert _state(one) == _state(daily)
    ids = [r.id for r in daily.read("staging_currencies").orderBy("p_date").collect()]
    days = [r.p_date for r in daily.read("staging_currencies").orderBy("p_date").collect()]
    by_day = {}
    for d, i in zip(days, ids):
        by_day.setdefault(d, []).append(i)
    ordered = sorted(by_day)
    for a, b in zip(ordered, ordered[1:]):
        assert max(by_day[a]) < min(by_day[b])


def test_a_large_day_is_split_into_several_files(spark, scratch, monkeypatch):
    monkeypatch.setattr(daily, "FILE_ROWS", 3)
    at = dt.datetime(2022, 10, 1, 12)
    rows = [(f"{n:08x}-0000-0000-0000-000000000000", 5, 8, 410, "aa", "done", "fee", 1, at) for n in range(10)]
    spark.createDataFrame(rows, schemas.SOURCE_TRANSACTIONS).write.parquet(f"{scratch}/src_transactions.parquet")
    rates = [(at, 410, 420, Decimal(1))]
    spark.createDataFrame(rates, schemas.SOURCE_RATES).write.parquet(f"{scratch}/src_currencies.parquet")
    first = at.date()
    extracts = daily.split_by_day(Warehouse.fresh(spark, "split"), scratch, first, first + dt.timedelta(days=1))
    per_file = extracts["transactions"][first].groupBy(F.input_file_name()).count().collect()
    assert sum(row["count"] for row in per_file) == 10
    assert max(row["count"] for row in per_file) <= 3


@pytest.mark.parametrize("stops", [(1,), (2, 4)])
def test_restart_after_stops_equals_uninterrupted(spark, sf_small, stops):
    plain = Warehouse.fresh(spark, "plain")
    drill = Warehouse.fresh(spark, "drill")
    from ledgerline.plans import loads
    from ledgerline.sources.tables import read_source

    for wh in (plain, drill):
        loads.seed_mart(wh, read_source(spark, sf_small, "mart_prior"))
    backfill.backfill(spark, sf_small, START, END, warehouse=plain)
    backfill.backfill_restart(spark, sf_small, START, END, stops=stops, warehouse=drill)
    assert _state(plain) == _state(drill)
    key_rows = drill.read("operations").groupBy("operation_id", "transaction_dt").count()
    assert key_rows.where("count > 1").count() == 0
