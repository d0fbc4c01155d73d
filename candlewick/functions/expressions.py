"""Reusable column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Broker feeds mark an unset number with the largest double.
UNSET_DOUBLE = 1.7976931348623157e308


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def unset_to_null(c: str | Column) -> Column:
    """Null out the broker's "unset" sentinel."""
    c = col(c)
    return F.when(c == F.lit(UNSET_DOUBLE), F.lit(None).cast("double")).otherwise(c)


def text_to_double(c: str | Column) -> Column:
    """Parse text as a double: null unless it is a plain decimal number, and for the unset sentinel.

    A cast alone would also take the suffixes of Java's number literals (``12d``).
    """
    text = F.trim(col(c))
    v = F.when(text.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"), text.try_cast("double"))
    return F.when(v != F.lit(UNSET_DOUBLE), v)


def r1(c: str | Column) -> Column:
    """Round to one decimal, halves to even (order prices)."""
    return F.rint(col(c) * 10.0) / 10.0


def latest(value: str | Column, order: str | Column) -> Column:
    """The value of the row with the greatest ``order`` inside a group."""
    return F.max_by(col(value), col(order))


def millis_to_time(c: str | Column) -> Column:
    """A UTC time from epoch milliseconds; null before year 1 and after year 9999."""
    c = col(c)
    return F.when(c.between(-62_135_596_800_000, 253_402_300_799_999), F.timestamp_millis(c.try_cast("long")))
