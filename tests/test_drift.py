"""Drift of amounts: against exact counts, and from summaries stored by an earlier run."""

from __future__ import annotations

import datetime as dt

import pytest

from ledgerline import schemas
from ledgerline.plans import drift, drift_sql
from ledgerline.plans.warehouse import Warehouse
from tests.helpers import duck_rows


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_close_to_exact_drift(spark, request, folder):
    source = request.getfixturevalue(folder)
    found = {tuple(row[:4]): row for row in drift.amount_drift(spark, source).collect()}
    exact = {row[:4]: row[4] for row in duck_rows(drift_sql.AMOUNT_DRIFT, source)[1]}
    assert found.keys() == exact.keys() and found
    for key, expected in exact.items():
        limit = 1.95 * (1 / key[2] + 1 / key[3]) ** 0.5
        assert abs(found[key].drift - expected) <= 0.01
        assert found[key].shifted == (expected > limit) or abs(expected - limit) <= 0.01


def test_later_run_needs_no_old_operations(spark, scratch):
    """Amounts rise on the last day; that day alone is summarised by the second run."""
    wh = Warehouse(spark, scratch)
    first, last = dt.date(2022, 11, 1), dt.date(2022, 11, 10)

    def operations(day: dt.date, lowest: int):
        at = dt.datetime.combine(day, dt.time(12))
        rows = [(f"id-{i}", 1, 2, 840, "aa", "done", "fee", lowest + i % 100, at, day) for i in range(3000)]
        return spark.createDataFrame(rows, schemas.DETAIL_OPERATIONS)

    drift.summarise_amounts(wh, operations(first, 0).unionByName(operations(first + dt.timedelta(days=1), 0)))
    drift.summarise_amounts(wh, operations(last, 50))
    found = {row.p_date: row for row in drift.drift_of_days(wh).collect()}
    assert sorted(found) == [dt.date(2022, 11, 2), last]
    assert not found[dt.date(2022, 11, 2)].shifted and found[last].shifted
    assert abs(found[last].drift - 0.5) <= 0.01 and found[last].prior_rows == 6000
    only_last = drift.drift_of_days(wh, last, last + dt.timedelta(days=1)).collect()
    assert only_last == [found[last]]
