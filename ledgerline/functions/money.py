"""Exact conversion and ratio arithmetic for mart measures."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Largest absolute value a decimal(17,3) measure holds, exclusive.
MEASURE_LIMIT = 10**14


def convert(amount: Column, rate: Column) -> Column:
    """Amount in minor units times the rate, exactly: ``decimal(26,3)``."""
    return amount.cast("decimal(20,0)") * rate


def as_measure(total: Column, name: str) -> Column:
    """Cast a total to ``decimal(17,3)``, failing the job when it cannot fit.

    The check does not depend on ANSI mode, so an overflow is never stored
    as a null or a wrapped value.
    """
    return F.when(
        F.abs(total) >= MEASURE_LIMIT,
        F.raise_error(F.concat(F.lit(f"{name} does not fit decimal(17,3): "), total.cast("string"))),
    ).otherwise(total.cast("decimal(17,3)"))


def ratio_half_up(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` of two positive counts as the exact
    fraction rounded half up to three decimals, typed ``decimal(17,3)``.

    In thousandths the result is floor((2000 n + d) / (2 d)); the floor is
    taken as an exact integer division, so no intermediate rounding occurs.
    """
    top = numerator.cast("decimal(38,0)") * 2000 + denominator.cast("decimal(38,0)")
    bottom = denominator.cast("decimal(38,0)") * 2
    thousandths = ((top - F.pmod(top, bottom)) / bottom).cast("decimal(20,0)")
    return (thousandths * F.lit(Decimal("0.001"))).cast("decimal(17,3)")
