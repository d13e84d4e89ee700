"""Reports on senders over days: reference SQL, and hand-made cases with known results."""

from __future__ import annotations

import datetime as dt
import re
from decimal import Decimal

import pytest

from ledgerline import schemas
from ledgerline.plans import activity, activity_sql
from tests.helpers import assert_same_rows

CASES = {
    "active_senders": (activity.active_senders, activity_sql.ACTIVE_SENDERS),
    "unconverted_value": (activity.unconverted_value, activity_sql.UNCONVERTED_VALUE),
    "resent_payments": (activity.resent_payments, activity_sql.RESENT_PAYMENTS),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_matches_reference_sql(spark, request, name, folder):
    source = request.getfixturevalue(folder)
    job, sql = CASES[name]
    assert_same_rows(job(spark, source), sql, source)


@pytest.fixture()
def source(spark, scratch):
    """Writes a source folder of operations (id, sender, amount, time) and rate days."""

    def write(operations: list[tuple], rate_days: list[dt.datetime]) -> str:
        rows = [
            (f"{number:08x}-0000-0000-0000-000000000000", sender, 8, 410, "aa", "done", "fee", amount, at)
            for number, sender, amount, at in operations
        ]
        spark.createDataFrame(rows, schemas.SOURCE_TRANSACTIONS).write.parquet(f"{scratch}/src_transactions.parquet")
        rates = [(day, 410, 420, Decimal(at + 1)) for at, day in enumerate(rate_days)]
        spark.createDataFrame(rates, schemas.SOURCE_RATES).write.parquet(f"{scratch}/src_currencies.parquet")
        return scratch

    return write


def test_senders_enter_and_leave_windows(spark, source):
    start = dt.datetime(2022, 10, 1, 12)
    days = [start + dt.timedelta(days=n) for n in range(45)]
    operations = [(1, 5, 1, days[0]), (2, 5, 1, days[7]), (3, 6, 1, days[0]), (4, 6, 1, days[0]), (5, 7, 1, days[44])]
    found = {(row.date_update - start.date()).days: tuple(row)[2:] for row in activity.active_senders(spark, source(operations, days)).collect()}
    assert found == {
        **{n: (2, 2, 0) for n in range(7)},
        **{n: (1, 2, 1) for n in range(7, 14)},
        **{n: (0, 2, 0) for n in range(14, 30)},
        **{n: (0, 1, 0) for n in range(30, 37)},
        44: (1, 1, 0),
    }


def test_more_operations_are_spread_over_more_tasks(spark, source, monkeypatch):
    monkeypatch.setattr(activity, "TASK_OPERATIONS", 2)
    days = [dt.datetime(2022, 10, 1 + n) for n in range(7)]
    senders = activity.active_senders(spark, source([(n, n + 1, 1, day) for n, day in enumerate(days)], days))
    plan = senders._jdf.queryExecution().analyzed().toString()
    assert re.search(r"RepartitionByExpression \[currency_code#\d+, account_number_from#\d+L?\], 4\b", plan)
    assert sorted(row.senders_30d for row in senders.collect()) == [1, 2, 3, 4, 5, 6, 7]


def test_repeated_payments_at_the_edges_of_the_gap(spark, source):
    night = dt.datetime(2022, 10, 1, 23, 55)

    def later(minutes: int, millis: int = 0) -> dt.datetime:
        return night + dt.timedelta(minutes=minutes, milliseconds=millis)

    operations = [
        (1, 5, 1, night), (2, 5, 1, later(10)), (3, 5, 1, later(20)),  # one series across midnight
        (4, 5, 1, later(30, 1)), (5, 5, 1, later(40)),  # a millisecond too late for the first
        (6, 6, 1, night), (6, 6, 1, later(5)),  # one operation, completed twice
        (7, 7, 1, night), (8, 7, 2, night),  # different amounts
        (9, 8, 1, night), (10, 8, 1, night),  # the same instant
    ]
    found = activity.resent_payments(spark, source(operations, [])).collect()
    assert sorted((row.account_number_from, row.first_dt, row.last_dt, row.payments) for row in found) == [
        (5, night, later(20), 3), (5, later(30, 1), later(40), 2), (8, night, night, 2),
    ]


def test_value_at_the_last_earlier_rate(spark, source):
    day = dt.datetime(2022, 10, 5, 8)
    rates = [dt.datetime(2022, 10, 5, 9), dt.datetime(2022, 10, 5, 10), dt.datetime(2022, 10, 20)]
    operations = [(1, 5, 10, day - dt.timedelta(days=1)), (2, 5, 10, day), (3, 5, -10, day + dt.timedelta(days=3)), (4, 5, 10, day + dt.timedelta(days=20))]
    found = {int(row.operation_id[:8], 16): tuple(row)[4:] for row in activity.unconverted_value(spark, source(operations, rates)).collect()}
    assert found == {
        1: (None, None, None, None),
        3: (rates[1], Decimal(2), 3, Decimal(-20)),
        4: (rates[2], Decimal(3), 5, Decimal(30)),
    }
