"""Date, timestamp and duration expressions.

Days begin at midnight UTC. Conversions between dates and timestamps use arithmetic, because a cast
would apply the session time zone.
"""

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallymill.functions.columns import ColumnOrName
from tallymill.functions.numbers import floor_at_zero

SECONDS_PER = {"seconds": 1, "minutes": 60, "hours": 3_600, "days": 86_400}

_CALENDAR_PARTS = {"year": F.year, "month": F.month, "day": F.dayofmonth}


def calendar_columns(
    date: ColumnOrName, prefix: str, parts: tuple[str, ...] = ("year", "month")
) -> dict[str, Column]:
    """Build `<prefix>_year`, `<prefix>_month` or `<prefix>_day` columns for `withColumns`."""
    return {f"{prefix}_{part}": _CALENDAR_PARTS[part](date) for part in parts}


def epoch_seconds(date: ColumnOrName) -> Column:
    """Convert a date to Unix epoch seconds at midnight UTC."""
    return F.unix_date(date).cast("bigint") * SECONDS_PER["days"]


def midnight(date: ColumnOrName) -> Column:
    """Convert a date to a timestamp at midnight UTC."""
    return F.timestamp_seconds(epoch_seconds(date))


def date_of(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    epoch_days = F.floor(F.unix_seconds(timestamp) / SECONDS_PER["days"])
    return F.date_from_unix_date(epoch_days.cast("int"))


def month_start(date: ColumnOrName, as_date: bool = True) -> Column:
    """Truncate a date to the first of the month, as a date or a midnight UTC timestamp."""
    first_day = F.trunc(date, "month")
    return first_day if as_date else midnight(first_day)


def days_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of days from `start` to `end`, negative if `end` is earlier."""
    return F.datediff(end, start)


def age_days(date: ColumnOrName, as_of: dt.date | None = None) -> Column:
    """Return the signed number of days from `date` to `as_of`, which defaults to today."""
    return days_between(
        date, date_of(F.current_timestamp()) if as_of is None else F.lit(as_of)
    )


def elapsed(start: ColumnOrName, end: ColumnOrName, unit: str) -> Column:
    """Return the duration between two timestamps in `unit`, a key of `SECONDS_PER`.

    Negative durations are clamped to 0. The result is null if either timestamp is null.
    """
    return (
        floor_at_zero(F.unix_seconds(end) - F.unix_seconds(start)) / SECONDS_PER[unit]
    )
