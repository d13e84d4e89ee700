"""Staging conformance, truncation and deduplication on rows built here,
including odd ones (nulls, spaces, non-ASCII text, conflicting copies)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerline.functions.time import cut_to_millis, cut_to_seconds
from ledgerline.operators.conform import check_types, stage_transactions
from ledgerline.operators.dedup import dedup_rates, dedup_transactions
from ledgerline.plans.detail import clean_operation_rows, clean_rate_rows
from ledgerline.schemas import SOURCE_TRANSACTIONS, STAGED_RATES

GOOD = "0f8fad5b-d9cb-469f-a165-70867728950e"
TS = dt.datetime(2022, 10, 1, 23, 59, 59, 999999)


def row(op=GOOD, frm=1, to=2, cur=410, country="aa", status="done", kind="fee", amount=5, ts=TS):
    return (op, frm, to, cur, country, status, kind, amount, ts)


def test_reasons_name_first_failing_column(spark):
    rows = [
        row(),
        row(op=GOOD.upper()),
        row(op=GOOD[:-1]),
        row(op=GOOD[:-1] + "g"),
        row(op=GOOD + "\n"),
        row(country="ø" * 30),
        row(country="ø" * 31, status="x" * 40),
        row(status=" " * 31),
        row(kind="k" * 31),
        row(country=None, status=None, kind=None),
    ]
    df = spark.createDataFrame(rows, SOURCE_TRANSACTIONS)
    got = [r.reason for r in check_types(df).collect()]
    assert got == [None, None, "operation_id", "operation_id", "operation_id", None, "country", "status",
                   "transaction_type", None]


def test_staging_lowers_ids_and_cuts_to_millis_without_changing_day(spark):
    df = spark.createDataFrame([row(op=GOOD.upper()), row(ts=None)], SOURCE_TRANSACTIONS)
    staged = stage_transactions(df).collect()
    assert len(staged) == 1
    assert staged[0].operation_id == GOOD
    assert staged[0].transaction_dt == dt.datetime(2022, 10, 1, 23, 59, 59, 999000)
    assert staged[0].p_date == dt.date(2022, 10, 1)


def test_cut_to_seconds(spark):
    df = spark.createDataFrame([(TS,)], "ts timestamp_ntz")
    r = df.select(cut_to_seconds(F.col("ts")).alias("s"), cut_to_millis(F.col("ts")).alias("m")).first()
    assert r.s == dt.datetime(2022, 10, 1, 23, 59, 59)
    assert r.m == dt.datetime(2022, 10, 1, 23, 59, 59, 999000)


def test_dedup_keeps_least_row_nulls_last_and_never_by_id_alone(spark):
    later = TS - dt.timedelta(hours=1)
    rows = [
        row(frm=5, country=None),
        row(frm=5, country="b"),
        row(frm=7),
        row(frm=3, ts=later),
        row(frm=3, ts=later, status="queued"),
    ]
    staged = stage_transactions(spark.createDataFrame(rows, SOURCE_TRANSACTIONS))
    got = sorted((r.transaction_dt, r.account_number_from, r.country, r.status) for r in dedup_transactions(staged.drop("p_date")).collect())
    assert got == [
        (dt.datetime(2022, 10, 1, 22, 59, 59, 999000), 3, "aa", "done"),
        (dt.datetime(2022, 10, 1, 23, 59, 59, 999000), 5, "b", "done"),
    ]


def test_invalid_copy_never_displaces_valid_one(spark):
    for rows in ([row(country=None, frm=1), row(frm=2)], [row(frm=2), row(country=None, frm=1)]):
        staged = stage_transactions(spark.createDataFrame(rows, SOURCE_TRANSACTIONS))
        kept = clean_operation_rows(staged).collect()
        assert [(r.account_number_from, r.country) for r in kept] == [(2, "aa")]


def test_sender_filter_drops_zero_negative_and_null(spark):
    rows = [row(frm=0), row(frm=-1, op=GOOD[:-1] + "1"), row(frm=None), row(frm=9, to=-4)]
    staged = stage_transactions(spark.createDataFrame(rows, SOURCE_TRANSACTIONS))
    assert [r.account_number_from for r in clean_operation_rows(staged).collect()] == [9]


def test_rates_keep_least_rate_and_its_least_id(spark):
    t = dt.datetime(2022, 10, 1)
    rows = [
        (3, t, 410, 420, Decimal("1.200"), dt.date(2022, 10, 1)),
        (1, t, 410, 420, Decimal("1.100"), dt.date(2022, 10, 1)),
        (2, t, 410, 420, Decimal("1.100"), dt.date(2022, 10, 1)),
        (4, t, 410, 420, None, dt.date(2022, 10, 1)),
        (5, t, 990, 990, Decimal("1.000"), dt.date(2022, 10, 1)),
    ]
    df = spark.createDataFrame(rows, STAGED_RATES)
    got = sorted((r.currency_code, r.currency_with_div, r.id) for r in clean_rate_rows(df).collect())
    assert got == [(410, Decimal("1.100"), 1), (990, Decimal("1.000"), 5)]
    d = {r.currency_code: r.currency_with_div for r in dedup_rates(df.drop("id", "p_date")).collect()}
    assert d == {410: Decimal("1.100"), 990: Decimal("1.000")}


def test_jdbc_day_predicates_are_half_open_days():
    from ledgerline.sources.jdbc import day_predicates

    preds = day_predicates("transaction_dt", "2022-10-30", "2022-11-02")
    assert preds == [
        "transaction_dt >= TIMESTAMP '2022-10-30 00:00:00' AND transaction_dt < TIMESTAMP '2022-10-31 00:00:00'",
        "transaction_dt >= TIMESTAMP '2022-10-31 00:00:00' AND transaction_dt < TIMESTAMP '2022-11-01 00:00:00'",
        "transaction_dt >= TIMESTAMP '2022-11-01 00:00:00' AND transaction_dt < TIMESTAMP '2022-11-02 00:00:00'",
    ]
    assert day_predicates("d", "2022-10-01", "2022-10-01") == []
