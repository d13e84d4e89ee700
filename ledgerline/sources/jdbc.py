"""Day extracts from an operational database over JDBC.

Each requested day becomes one half-open timestamp predicate, so Spark reads
the days in parallel, one partition per day, and the database can answer
each predicate from an index on the date column.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.time import as_date


def day_predicates(date_column: str, start, end) -> list[str]:
    """One ``date_column`` predicate per day of [start, end)."""
    first, stop = as_date(start), as_date(end)
    out = []
    day = first
    while day < stop:
        nxt = day + dt.timedelta(days=1)
        out.append(f"{date_column} >= TIMESTAMP '{day} 00:00:00' AND {date_column} < TIMESTAMP '{nxt} 00:00:00'")
        day = nxt
    return out


def read_jdbc_days(
    spark: SparkSession,
    url: str,
    table: str,
    date_column: str,
    start,
    end,
    properties: dict | None = None,
) -> DataFrame:
    """Rows of a database table on days in [start, end), plus ``p_date``.

    Timestamps are read without a time zone (``preferTimestampNTZ``).
    """
    props = {"preferTimestampNTZ": "true", **(properties or {})}
    df = spark.read.jdbc(url, table, predicates=day_predicates(date_column, start, end), properties=props)
    return df.withColumn("p_date", F.to_date(date_column))
