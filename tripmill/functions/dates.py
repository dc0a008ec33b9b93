"""Date and time expressions for ``timestamp_ntz`` columns.

Spark's ``date_trunc``, ``date_format`` and ``timestampdiff`` convert these timestamps through the
session time zone, which shifts values near a daylight saving transition. These helpers use the date
and time fields directly, so their results do not depend on the time zone.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# Rush hours are 07:00 to 09:00 and 17:00 to 20:00.
RUSH_HOURS = (7, 8, 17, 18, 19)


def timestamp_ntz_literal(value: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal. ``lit`` would interpret the value in the system time zone."""
    if not isinstance(value, datetime) or value.tzinfo is not None:
        raise TypeError(f"expected a datetime without a zone, got {value!r}")
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def months_before(time: Column, months: int) -> Column:
    """Subtract ``months`` calendar months, keeping the time of day and clamping to the end of the month."""
    return time - F.make_ym_interval(F.lit(0), F.lit(months))


def period_start(time: Column, period: str) -> Column:
    """Truncate ``time`` to the start date of its day, week (Monday), month, quarter or year."""
    day = time.cast("date")
    return day if period == "day" else F.trunc(day, period)


def date_key(time: Column) -> Column:
    """Return the date as a YYYYMMDD integer."""
    return F.year(time) * 10_000 + F.month(time) * 100 + F.dayofmonth(time)


def time_key(time: Column) -> Column:
    """Return the time floored to 15 minutes as an HHMM integer, e.g. 1430 for 14:37."""
    minute = F.minute(time)
    return F.hour(time) * 100 + minute - minute % 15


def month_index(time: Column) -> Column:
    """Return a sequential month number for computing month differences across years."""
    return F.year(time) * 12 + F.month(time)


def decade(time: Column) -> Column:
    """Return the first year of the decade, e.g. 1990 for 1994."""
    return (F.year(time) - F.year(time) % 10).cast("smallint")


def day_of_week(time: Column) -> Column:
    """Return the day of the week, from 0 (Sunday) to 6 (Saturday)."""
    return F.dayofweek(time) - 1


def is_rush_hour(hour: Column) -> Column:
    return hour.isin(*RUSH_HOURS)


def date_label(time: Column, pattern: str = "yyyy-MM-dd") -> Column:
    """Format the date in English using a Spark datetime pattern."""
    return F.date_format(time.cast("date"), pattern)


def month_label(time: Column) -> Column:
    """Format the month as ``YYYY-MM``."""
    return date_label(time, "yyyy-MM")


def pad_two_digits(number: Column) -> Column:
    """Zero-pad a time field to two digits."""
    return F.lpad(number.cast("string"), 2, "0")


def display_label(time: Column) -> Column:
    """Format a timestamp for display with a 12-hour clock, e.g. ``Feb 09, 2025 07:05 PM``."""
    hour = F.hour(time)
    return F.concat(
        date_label(time, "MMM dd, yyyy "),
        pad_two_digits((hour + 11) % 12 + 1),
        F.lit(":"),
        pad_two_digits(F.minute(time)),
        F.when(hour < 12, " AM").otherwise(" PM"),
    )
