"""Surrogate ids: positive, unique, larger for later days and later loads,
whatever the partitioning."""

from __future__ import annotations

import datetime as dt

from ledgerline.operators.keys import assign_ids


def test_ids_are_dense_unique_and_ordered_by_day(spark):
    rows = [(dt.date(2022, 10, 1 + (i * 7) % 5), i) for i in range(200)]
    df = spark.createDataFrame(rows, "p_date date, v int").repartition(7)
    got = assign_ids(df, 1000).collect()
    ids = [r.id for r in got]
    assert len(set(ids)) == 200 and min(ids) == 1001 and max(ids) == 1200
    by_day = {}
    for r in got:
        by_day.setdefault(r.p_date, []).append(r.id)
    days = sorted(by_day)
    for a, b in zip(days, days[1:]):
        assert max(by_day[a]) < min(by_day[b])
    assert sorted(r.v for r in got) == list(range(200))


def test_successive_loads_continue_after_the_stored_maximum(spark):
    first = assign_ids(spark.createDataFrame([(dt.date(2022, 10, 1), 1)] * 3, "p_date date, v int"), 0).collect()
    base = max(r.id for r in first)
    second = assign_ids(spark.createDataFrame([(None, 2)] * 2, "p_date date, v int"), base).collect()
    assert min(r.id for r in second) > base
