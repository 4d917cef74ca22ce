"""Zone-independent time helpers: every calendar value here is UTC."""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

UTC = dt.timezone.utc


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def utc_wall(ts: Column) -> Column:
    """The instant's UTC wall clock as ``timestamp_ntz``, computed from epoch micros.

    No session time zone is involved, so the hour a local clock repeats when
    daylight saving ends cannot make it ambiguous.
    """
    micros = F.unix_micros(ts)
    day = F.floor(micros / F.lit(86_400_000_000))
    midnight = F.date_from_unix_date(day.cast("int")).cast("timestamp_ntz")
    return F.timestamp_add("MICROSECOND", micros - day * F.lit(86_400_000_000), midnight)


def utc_format(ts: Column, pattern: str) -> Column:
    """``date_format`` of the instant's UTC wall clock, whatever the session zone."""
    return F.date_format(utc_wall(ts), pattern)


def zone_wall(ts: Column, tz: str) -> Column:
    """The instant's wall clock in zone ``tz`` as ``timestamp_ntz``."""
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), utc_wall(ts))


def as_utc_datetime(value) -> dt.datetime:
    """A date, naive datetime (taken as UTC) or aware datetime as aware UTC."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=UTC) if value.tzinfo is None else value.astimezone(UTC)
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day, tzinfo=UTC)
    raise TypeError(f"not a date or time: {value!r}")


def epoch_seconds(value) -> int:
    return int(as_utc_datetime(value).timestamp() // 1)


def week_start_before(as_of) -> dt.datetime:
    """Monday 00:00 UTC of the week holding ``as_of`` minus seven days."""
    d = as_utc_datetime(as_of).date() - dt.timedelta(days=7)
    d = d - dt.timedelta(days=d.weekday())
    return dt.datetime(d.year, d.month, d.day, tzinfo=UTC)


def month_start_before(as_of, month_boundary: str = "calendar") -> dt.datetime:
    """First day of the month holding ``as_of`` minus one month.

    ``calendar`` steps back one calendar month.  ``overflow`` subtracts one
    from the month number and lets a day that does not exist roll forward,
    so 31 March gives 1 March.
    """
    d = as_utc_datetime(as_of).date()
    y, m = (d.year, d.month - 1) if d.month > 1 else (d.year - 1, 12)
    if month_boundary == "overflow" and d.day > calendar.monthrange(y, m)[1]:
        y, m = d.year, d.month
    elif month_boundary not in ("calendar", "overflow"):
        raise ValueError(f"month_boundary must be calendar or overflow: {month_boundary}")
    return dt.datetime(y, m, 1, tzinfo=UTC)
