"""Column expressions that derive join keys from raw text.

Flight files are named ``DDMMYY-<flight token>-<aircraft>.csv``: the first
six characters are the departure day and the six characters before the
four-character extension are the aircraft.  Sample times are written as
``yyyy-MM-dd HH:mm:ss`` (sometimes with ``T`` or ``.000``); their first ten
characters are the calendar day.

All parsers are strict and never fail: text that does not have the expected
shape, or that names an impossible date, gives NULL.  Everything here is a
built-in Spark expression, so it runs inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DAY_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_TIME_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}\z"
_SIX_DIGITS = r"^[0-9]{6}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_date(text: Column | str) -> Column:
    """``yyyy-MM-dd`` text of exactly ten characters as a date, else NULL."""
    t = _col(text)
    # The pattern fixes the shape; the cast then rejects impossible dates.
    return F.when(t.rlike(_DAY_TEXT), t.try_cast("date"))


def aircraft_from_file_name(file_name: Column | str) -> Column:
    """The six characters before the four-character extension."""
    return F.substring(_col(file_name), -10, 6)


def name_day_token(file_name: Column | str) -> Column:
    """The first six characters of a file name, the ``DDMMYY`` day token."""
    return F.substring(_col(file_name), 1, 6)


def _two_digit_year_date(yy: Column, mm: Column, dd: Column) -> Column:
    return F.concat(F.lit("20"), yy, F.lit("-"), mm, F.lit("-"), dd).try_cast("date")


def file_day(file_name: Column | str) -> Column:
    """The name's day token read as ``DDMMYY`` with year 20YY, else NULL."""
    token = name_day_token(file_name)
    return F.when(
        token.rlike(_SIX_DIGITS),
        _two_digit_year_date(
            F.substring(token, 5, 2), F.substring(token, 3, 2), F.substring(token, 1, 2)
        ),
    )


def file_day_swapped(file_name: Column | str) -> Column:
    """The name's day token read in the wrong order, as ``YYMMDD``."""
    token = name_day_token(file_name)
    return F.when(
        token.rlike(_SIX_DIGITS),
        _two_digit_year_date(
            F.substring(token, 1, 2), F.substring(token, 3, 2), F.substring(token, 5, 2)
        ),
    )


def day_token(day: Column | str) -> Column:
    """A date written as the ``DDMMYY`` token used in flight file names."""
    return F.date_format(_col(day), "ddMMyy")


def line_day(sample_time: Column | str) -> Column:
    """Calendar day of a sample: its first ten characters as ``yyyy-MM-dd``."""
    return strict_date(F.substring(_col(sample_time), 1, 10))


def line_time(sample_time: Column | str) -> Column:
    """Time of a sample: its first 19 characters as ``yyyy-MM-dd HH:mm:ss``.

    A ``T`` may stand between date and time.  The result is a
    ``timestamp_ntz``: wall-clock time with no zone shift.
    """
    head = F.substring(_col(sample_time), 1, 19)
    return F.when(head.rlike(_TIME_TEXT), head.try_cast("timestamp_ntz"))


def to_date_of(ts: Column | str) -> Column:
    """Calendar date of a wall-clock timestamp, with no zone shift."""
    return F.to_date(_col(ts))


def month_start(day: Column | str) -> Column:
    """First day of the calendar month of a date or timestamp."""
    return F.trunc(F.to_date(_col(day)), "month")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Whole seconds from ``start`` to ``end`` (wall-clock, no zone)."""
    return F.timestamp_diff("SECOND", _col(start), _col(end))


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Hours from ``start`` to ``end`` as a double."""
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end)) / F.lit(3.6e9)
