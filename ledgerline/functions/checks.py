"""Type-conformance tests for staging columns and delimited text fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerline.schemas import TEXT_LIMIT

# 8-4-4-4-12 hexadecimal digits, either case, and nothing else.
UUID_PATTERN = r"\A[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}\z"
# An optional minus sign and decimal digits.
INTEGER_PATTERN = r"\A-?[0-9]+\z"
# Date and time of day, with an optional fraction of 1 to 9 digits.
TIMESTAMP_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?\z"
# An optional minus sign, digits and at most three decimals.
RATE_PATTERN = r"\A-?[0-9]+(\.[0-9]{0,3})?\z"


def is_uuid(col: Column) -> Column:
    """True for a well-formed UUID text, false for anything else or null."""
    return F.coalesce(col.rlike(UUID_PATTERN), F.lit(False))


def fits_text(col: Column, limit: int = TEXT_LIMIT) -> Column:
    """True when the text has at most ``limit`` characters; null passes."""
    return F.coalesce(F.char_length(col) <= limit, F.lit(True))


def parse_integer(text: Column, type_name: str) -> Column:
    """Parse ``-?digits`` into an integer type; anything else gives null."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast(type_name))


def parse_timestamp(text: Column, keep_fraction_digits: int) -> Column:
    """Parse ``YYYY-MM-DD HH:MM:SS[.fraction]`` into ``timestamp_ntz``.

    The fraction is cut (never rounded) to ``keep_fraction_digits`` digits;
    an invalid calendar day or time of day gives null.
    """
    whole = F.substring(text, 1, 19)
    fraction = F.regexp_extract(text, r"\.([0-9]+)\z", 1)
    if keep_fraction_digits > 0:
        kept = F.substring(fraction, 1, keep_fraction_digits)
        whole = F.when(kept == "", whole).otherwise(F.concat(whole, F.lit("."), kept))
    return F.when(text.rlike(TIMESTAMP_PATTERN), whole.try_cast("timestamp_ntz"))


def parse_rate(text: Column) -> Column:
    """Parse a rate with at most three decimals into ``decimal(5,3)``.

    Values of 100 or more in absolute value do not fit and give null.
    """
    value = text.try_cast("decimal(20,3)")
    return F.when(
        text.rlike(RATE_PATTERN) & (F.abs(value) < 100), value.cast("decimal(5,3)")
    )
