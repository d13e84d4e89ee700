"""Physical plans: filters reach the scan, day filters prune partitions, the
rate side is broadcast, and no Python function runs in the hot path."""

from __future__ import annotations

import contextlib
import io

from ledgerline.plans import mart, views
from ledgerline.plans.warehouse import Warehouse


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_mart_pushes_filters_and_broadcasts_rates(spark, sf_small):
    text = plan(mart.global_metrics(spark, sf_small, "2022-10-01", "2022-10-08"))
    assert "BroadcastHashJoin" in text
    assert "PushedFilters" in text and "GreaterThan(account_number_from,0)" in text
    assert "EqualTo(currency_code_with,420)" in text
    assert "PythonUDF" not in text and "ArrowEvalPython" not in text and "BatchEvalPython" not in text


def test_range_is_pushed_to_the_scan(spark, sf_small):
    text = plan(views.extract_day(spark, sf_small, start="2022-11-01", end="2022-11-02"))
    assert "GreaterThanOrEqual(transaction_dt,2022-11-01T00:00)" in text
    assert "LessThan(transaction_dt,2022-11-02T00:00)" in text


def test_projection_prunes_read_schema(spark, sf_small):
    text = plan(views.filter_done(spark, sf_small).select("status"))
    assert "ReadSchema: struct<status:string>" in text


def test_stored_day_reads_prune_partitions(spark, sf_small, scratch):
    from ledgerline.plans import loads

    wh = Warehouse(spark, scratch)
    loads.stage_range(wh, sf_small, "2022-10-01", "2022-10-04", tables=("transactions",))
    df = wh.read("staging_transactions", "2022-10-02", "2022-10-03")
    text = plan(df)
    assert "PartitionFilters: [isnotnull(p_date" in text
    assert {r.p_date.isoformat() for r in df.select("p_date").distinct().collect()} == {"2022-10-02"}


def test_wide_ranges_read_the_table_with_pruning(spark, sf_small, scratch):
    from ledgerline.plans import loads

    wh = Warehouse(spark, scratch)
    loads.stage_range(wh, sf_small, "2022-10-01", "2022-10-04", tables=("transactions",))
    narrow = wh.read("staging_transactions", "2022-10-02", "2022-10-04").count()
    wide = wh.read("staging_transactions", "1990-01-01", "2022-10-04").count()
    assert wide == wh.read("staging_transactions").count()
    assert 0 < narrow < wide
    assert "PartitionFilters" in plan(wh.read("staging_transactions", "1990-01-01", "2022-10-02"))
