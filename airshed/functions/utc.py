"""Date and time components in UTC.

They are computed from epoch seconds, so they don't depend on the session's time zone.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    dayofmonth,
    floor,
    lit,
    month,
    pmod,
    timestamp_seconds,
    trunc,
    unix_seconds,
    weekday,
)

HOURS_PER_DAY = 24
SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = HOURS_PER_DAY * SECONDS_PER_HOUR


def hour_index(timestamp: Column | str) -> Column:
    """Return the number of whole hours since the Unix epoch."""
    return floor(unix_seconds(timestamp) / SECONDS_PER_HOUR)


def day_index(timestamp: Column | str) -> Column:
    """Return the number of whole days since the Unix epoch."""
    return floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")


def date_to_day_index(day: date) -> int:
    return (day - date(1970, 1, 1)).days


def hour_start(index: Column) -> Column:
    """Convert an `hour_index` to the timestamp at the start of that hour."""
    return timestamp_seconds(index.cast("long") * SECONDS_PER_HOUR)


def in_day_range(timestamp_col: str, first: int, last: int) -> Column:
    """Check for a timestamp in an inclusive range of day indexes. Supports predicate pushdown."""
    start, end = (
        timestamp_seconds(lit(day * SECONDS_PER_DAY)) for day in (first, last + 1)
    )
    return (col(timestamp_col) >= start) & (col(timestamp_col) < end)


def calendar_date(timestamp: Column | str) -> Column:
    return date_from_unix_date(day_index(timestamp))


def month_start(timestamp: Column | str) -> Column:
    return trunc(calendar_date(timestamp), "month")


def hour_of_day(timestamp: Column | str) -> Column:
    return pmod(hour_index(timestamp), lit(HOURS_PER_DAY)).cast("int")


def month_of_year(timestamp: Column | str) -> Column:
    return month(calendar_date(timestamp))


def calendar_parts(timestamp: Column | str) -> dict[str, Column]:
    """Return hour (0-23), day of month, day of week (Monday is 0) and month, by column name."""
    day = calendar_date(timestamp)
    return {
        "hour": hour_of_day(timestamp),
        "day": dayofmonth(day),
        "day_of_week": weekday(day),
        "month": month(day),
    }
