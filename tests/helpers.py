"""Comparison helpers: run reference SQL in DuckDB and compare row multisets."""

from __future__ import annotations

import datetime as dt
import decimal
import os
from collections import Counter

import duckdb

SOURCE_TABLES = ["src_transactions", "src_currencies", "transaction_feed", "export_lines", "mart_prior"]


def duck_rows(sql: str, source_dir: str) -> tuple[list[str], list[tuple]]:
    """Columns and rows of ``sql`` over the source tables of ``source_dir``."""
    con = duckdb.connect()
    for name in SOURCE_TABLES:
        path = os.path.join(source_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(value):
    """A comparable form of one value: decimals as exact text, dates as dates."""
    if isinstance(value, decimal.Decimal):
        return format(value.normalize(), "f") if value != 0 else "0"
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def as_multiset(cols, rows, order):
    idx = [cols.index(c) for c in order]
    return Counter(tuple(norm(r[i]) for i in idx) for r in rows)


def assert_same_rows(df, sql: str, source_dir: str) -> int:
    """The DataFrame and the SQL give the same multiset of rows (by column name)."""
    scols, srows = spark_rows(df)
    dcols, drows = duck_rows(sql, source_dir)
    assert sorted(scols) == sorted(dcols), (scols, dcols)
    left = as_multiset(scols, srows, scols)
    right = as_multiset(dcols, drows, scols)
    if left != right:
        only_left = list((left - right).items())[:5]
        only_right = list((right - left).items())[:5]
        raise AssertionError(f"rows differ: only in Spark {only_left}; only in SQL {only_right}")
    return len(srows)
