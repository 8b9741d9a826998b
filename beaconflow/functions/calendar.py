"""Date helpers: UTC days from epoch milliseconds, week numbers, arguments."""

from __future__ import annotations

import datetime as _dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_MS_PER_DAY = 86_400_000
LAST_MS = 253_402_300_799_999  # the end of the year 9999, the last that dates can show
_DAY_TEXT = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}")


def utc_day(ms: Column) -> Column:
    """UTC calendar date of an epoch-millisecond column.

    Integer arithmetic only, so the result never depends on the session
    time zone.
    """
    days = F.floor(ms / F.lit(_MS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def sunday_week_of_year(d: Column) -> Column:
    """Week number with weeks starting on Sunday and week 1 holding 1 January.

    The week of a date is numbered by the Saturday that ends it: its day of
    the year, minus one, div 7, plus one.  That Saturday may fall in the
    next year, which is how 30 December 2018 lands in week 1.
    """
    saturday = F.date_add(d, F.lit(7) - F.dayofweek(d))
    return (F.floor((F.dayofyear(saturday) - 1) / 7) + 1).cast("int")


def parse_day_argument(day: str | _dt.date) -> _dt.date:
    """Check a ``yyyy-MM-dd`` job argument and return it as a date.

    Raises ``ValueError`` for text that is not a real calendar date
    (``2026-02-30``, ``2026-2-3``, ...).  Leap years are honoured.
    """
    if isinstance(day, _dt.datetime):
        return day.date()
    if isinstance(day, _dt.date):
        return day
    if not isinstance(day, str) or not _DAY_TEXT.fullmatch(day):
        raise ValueError(f"day must be yyyy-MM-dd, got {day!r}")
    try:
        return _dt.date.fromisoformat(day)
    except ValueError as exc:
        raise ValueError(f"not a calendar date: {day!r}") from exc
