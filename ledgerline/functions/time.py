"""Day and timestamp expressions on ``timestamp_ntz`` columns.

All timestamps of the load are wall-clock values without a zone, so every
expression here stays in ``timestamp_ntz`` and never depends on the session
time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

DayLike = "str | dt.date | None"


def as_date(value) -> dt.date | None:
    """Parse a day given as ``date``, ``datetime`` or ``YYYY-MM-DD`` text."""
    if value is None:
        return None
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def day_lit(value) -> Column:
    """A ``date`` literal."""
    return F.lit(as_date(value))


def midnight_lit(value) -> Column:
    """Midnight of a day as a ``timestamp_ntz`` literal."""
    return F.lit(as_date(value)).cast("timestamp_ntz")


def cut_to_millis(col: Column) -> Column:
    """Drop the microseconds below the millisecond; the day never changes."""
    micros = (F.extract(F.lit("SECOND"), col) * 1_000_000).cast("bigint") % 1000
    return F.timestamp_add("MICROSECOND", -micros, col)


def cut_to_seconds(col: Column) -> Column:
    """Drop the fraction of a second; the day never changes."""
    micros = (F.extract(F.lit("SECOND"), col) * 1_000_000).cast("bigint") % 1_000_000
    return F.timestamp_add("MICROSECOND", -micros, col)


def millis_between(start: Column, end: Column) -> Column:
    """Whole milliseconds from ``start`` to ``end`` by the wall clock: no
    session time zone, so no clock change, comes in."""

    def of_day(ts: Column) -> Column:
        millis = F.extract(F.lit("SECOND"), ts) * 1000
        return (F.hour(ts) * 60 + F.minute(ts)) * 60_000 + F.floor(millis)

    days = F.date_diff(F.to_date(end), F.to_date(start)).cast("bigint")
    return (days * 86_400_000 + of_day(end) - of_day(start)).cast("bigint")


def in_days(ts: Column, start=None, end=None) -> Column:
    """True when ``ts`` falls on a day in the half-open range [start, end).

    The test is a timestamp range, so it reaches the Parquet reader as a
    pushed filter and a null timestamp never passes.
    """
    cond = ts.isNotNull()
    if start is not None:
        cond = cond & (ts >= midnight_lit(start))
    if end is not None:
        cond = cond & (ts < midnight_lit(end))
    return cond


def date_in_days(day: Column, start=None, end=None) -> Column:
    """True when the ``date`` column is in [start, end); prunes partitions."""
    cond = day.isNotNull()
    if start is not None:
        cond = cond & (day >= day_lit(start))
    if end is not None:
        cond = cond & (day < day_lit(end))
    return cond


def age_tier(day: Column, as_of) -> tuple[Column, Column]:
    """Storage tier of a day by age, as (tier start, grain).

    Two or more calendar years before ``as_of`` a day belongs to its year,
    else three or more calendar months before to its month, else to itself.
    """
    ref = day_lit(as_of)
    years = F.year(ref) - F.year(day)
    months = years * 12 + F.month(ref) - F.month(day)
    tier = (
        F.when(years >= 2, F.trunc(day, "year"))
        .when(months >= 3, F.trunc(day, "month"))
        .otherwise(day)
    )
    grain = F.when(years >= 2, "year").when(months >= 3, "month").otherwise("day")
    return tier, grain
