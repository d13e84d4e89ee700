"""Small files are combined, rows and large files stay as they are."""

from __future__ import annotations

import datetime as dt

import pytest

from ledgerline import schemas
from ledgerline.plans.compaction import compact_files, stored_files
from ledgerline.plans.warehouse import Warehouse

TABLE = "staging_transactions"
DAYS = [dt.date(2022, 11, 1), dt.date(2022, 11, 2)]


def rows_of(day: dt.date, load: int, n: int) -> list[tuple]:
    at = dt.datetime.combine(day, dt.time(load))
    return [(f"{load}-{i * 7919 % 100_003}", i, None, 840, "aa", "done", "fee", i, at, day) for i in range(n)]


@pytest.fixture()
def warehouse(spark, scratch):
    """Three loads of both days, the same rows twice among them, and one large load of the first."""
    wh = Warehouse(spark, scratch)
    for load, n in ((1, 10), (1, 10), (2, 30)):
        rows = [row for day in DAYS for row in rows_of(day, load, n)]
        wh.append(TABLE, spark.createDataFrame(rows, schemas.STAGED_TRANSACTIONS))
    wh.append(TABLE, spark.createDataFrame(rows_of(DAYS[0], 3, 20_000), schemas.STAGED_TRANSACTIONS).coalesce(1))
    return wh


def all_rows(wh: Warehouse) -> list:
    return sorted(wh.read(TABLE).collect(), key=repr)


def paths(wh: Warehouse) -> set:
    return {row.path for row in stored_files(wh.read(TABLE)).collect()}


def test_small_files_are_combined(warehouse):
    before = all_rows(warehouse)
    found = [tuple(row) for row in compact_files(warehouse, TABLE, target=50_000).orderBy("p_date").collect()]
    assert found == [(DAYS[0], 20_050, 4, 2), (DAYS[1], 50, 3, 1)]
    assert all_rows(warehouse) == before
    kept = paths(warehouse)
    again = compact_files(warehouse, TABLE, target=50_000).where("files_before <> files_after")
    assert again.isEmpty() and paths(warehouse) == kept


def test_stopped_run_loses_no_row(warehouse, monkeypatch):
    before = all_rows(warehouse)

    def stop(*args):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(warehouse, "overwrite_days", stop)
        with pytest.raises(RuntimeError):
            compact_files(warehouse, TABLE)
    found = compact_files(Warehouse(warehouse.spark, warehouse.root), TABLE).collect()
    assert {row.files_after for row in found} == {1}
    assert all_rows(warehouse) == before


def test_empty_table(spark, scratch):
    assert compact_files(Warehouse(spark, scratch), TABLE).isEmpty()
