"""Parse numbers from string columns.

Each parser validates the format first, because Spark's casts also accept forms such as ``1d``,
``0x1p3`` and ``Infinity`` that are invalid in these tables.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_FLOAT_PATTERN = r"\A *[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)? *\z"
_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
_MONEY_PATTERN = r"\A *-?[0-9]{1,10}(?:\.[0-9]{1,2})? *\z"
# Sentinel strings that carrier systems use for an unknown id; matched anywhere in the value.
_UNKNOWN_ID_MARKERS = "inf|NaN|nan"
_LONG_LIMIT = 2.0**63


def finite_or_null(number: Column) -> Column:
    """Replace NaN and positive or negative infinity with null."""
    return F.when(F.abs(number) < math.inf, number)


def parse_double(text: Column) -> Column:
    """Parse a finite double in decimal or scientific notation, returning null if invalid.

    Leading and trailing spaces are ignored.
    """
    return F.when(text.rlike(_FLOAT_PATTERN), finite_or_null(text.try_cast("double")))


def parse_integer(text: Column, integer_type: str = "bigint") -> Column:
    """Parse an optionally signed integer, returning null if invalid or out of range."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast(integer_type))


def parse_money(text: Column) -> Column:
    """Parse a monetary amount as an exact decimal, returning null if invalid.

    Accepts up to ten integer digits and two decimal places, ignoring leading and trailing spaces.
    """
    return F.when(text.rlike(_MONEY_PATTERN), text.try_cast("decimal(18,2)"))


def has_unknown_marker(text: Column) -> Column:
    """Check whether an id contains a sentinel string for "unknown"."""
    return text.rlike(_UNKNOWN_ID_MARKERS)


def truncate_to_long(number: Column) -> Column:
    """Truncate a number to a 64-bit integer, returning null on overflow."""
    return F.when(F.abs(number) < _LONG_LIMIT, number.try_cast("bigint"))


def zero_if_unknown(text: Column) -> Column:
    """Replace ids that are null or marked as unknown with ``'0'``."""
    return F.when(F.isnull(text) | has_unknown_marker(text), "0").otherwise(text)


def clean_id(text: Column) -> Column:
    """Parse an agency or clerk id as an integer: 0 if unknown, null if invalid or out of range."""
    return F.when(F.isnull(text) | has_unknown_marker(text), 0).otherwise(
        truncate_to_long(parse_double(text))
    )
