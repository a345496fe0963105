"""Date and local timestamp helpers. All results are independent of the session time zone."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripmart.errors import ParameterError

SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_YEAR_PATTERN = "(?!0000)[0-9]{4}"
_LENIENT_DATE_PATTERN = _YEAR_PATTERN + "-[0-9]{1,2}-[0-9]{1,2}"
_ISO_DATE_PATTERN = _YEAR_PATTERN + "-[0-9]{2}-[0-9]{2}"
_MINUTE_TIMESTAMP_PATTERN = _ISO_DATE_PATTERN + " [0-9]{2}:[0-9]{2}"


def parse_day(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd`` date, returning null if invalid."""
    return _cast_if_matches(text, _ISO_DATE_PATTERN, "date")


def parse_typed_day(text: Column) -> Column:
    """Parse a year-month-day date with optional zero padding, returning null if invalid."""
    return _cast_if_matches(text, _LENIENT_DATE_PATTERN, "date")


def parse_minute(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd HH:mm`` local timestamp, returning null if invalid."""
    return _cast_if_matches(text, _MINUTE_TIMESTAMP_PATTERN, "timestamp_ntz")


def parse_minute_multi_format(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd HH:mm`` or ``dd/MM/yyyy HH:mm`` local timestamp; null if invalid."""
    return parse_minute(
        F.regexp_replace(text, r"\A([0-9]{2})/([0-9]{2})/([0-9]{4})", "$3-$2-$1")
    )


def _cast_if_matches(text: Column, pattern: str, data_type: str) -> Column:
    return F.when(text.rlike(rf"\A{pattern}\z"), text.try_cast(data_type))


def start_of_day(day: Column) -> Column:
    """Convert a date to a local timestamp at midnight."""
    return day.cast("timestamp_ntz")


def micros_between(start: Column, end: Column) -> Column:
    """Return wall-clock microseconds from ``start`` to ``end``, treating dates as midnight.

    ``timestamp_diff`` converts through the session time zone and shifts timestamps that fall in a
    DST gap. Subtracting two ``timestamp_ntz`` values avoids this.
    """
    interval = end.cast("timestamp_ntz") - start.cast("timestamp_ntz")
    return (interval.cast("decimal(18,6)") * SECOND).cast("bigint")


def epoch_micros(timestamp: Column) -> Column:
    """Return wall-clock microseconds since 1970-01-01 00:00."""
    return micros_between(F.lit("1970-01-01"), timestamp)


def floor_to_units(micros: Column, unit: int) -> Column:
    """Divide a duration by ``unit`` (such as ``HOUR``), rounding toward negative infinity."""
    return F.call_function("div", micros - F.pmod(micros, F.lit(unit)), F.lit(unit))


def date_sequence(first: Column, last: Column) -> Column:
    """Return the dates from ``first`` to ``last`` inclusive, or null if ``first > last``."""
    return F.when(first <= last, F.sequence(first, last))


def parse_date_param(value: date | str) -> date:
    """Parse a job parameter given as a date or a year-month-day string."""
    if isinstance(value, date) and not isinstance(value, datetime):
        return value
    if isinstance(value, str) and re.fullmatch(_LENIENT_DATE_PATTERN, value):
        try:
            return date(*map(int, value.split("-")))
        except ValueError as error:
            raise ParameterError(f"{value!r} is not a real date: {error}") from None
    raise ParameterError(
        f"{value!r} is not a date; write year-month-day, as in 2024-04-01"
    )


@dataclass(frozen=True)
class DayRange:
    """An inclusive date range from ``first`` to ``last``, empty if ``first > last``."""

    first: date
    last: date

    @classmethod
    def of(cls, first: date | str, last: date | str | None = None) -> DayRange:
        """Build a range from two date parameters; ``last`` defaults to ``first``."""
        return cls(
            parse_date_param(first), parse_date_param(first if last is None else last)
        )

    @classmethod
    def day_before(cls, day: date | str) -> DayRange:
        return cls.of(day).shifted(-1)

    @classmethod
    def day_after(cls, day: date | str) -> DayRange:
        return cls.of(day).shifted(1)

    def shifted(self, days: int) -> DayRange:
        return DayRange(self.first + timedelta(days), self.last + timedelta(days))

    def __iter__(self) -> Iterator[date]:
        return map(
            date.fromordinal, range(self.first.toordinal(), self.last.toordinal() + 1)
        )

    def __str__(self) -> str:
        return f"{self.first}..{self.last}"

    def each_day(self) -> Column:
        """Explode the range into one row per date, avoiding a join with a calendar table."""
        return F.explode(date_sequence(F.lit(self.first), F.lit(self.last)))

    def holds(self, day: Column) -> Column:
        """Check whether a date column falls within the range."""
        return day.between(self.first, self.last)
