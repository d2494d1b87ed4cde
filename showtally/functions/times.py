"""Business date and time-of-day expressions.

All timestamps are timezone-naive local wall-clock times. Nothing here converts through the session
time zone, so a start time inside a daylight-saving gap is preserved.
"""

from datetime import datetime, time

from pyspark.sql import Column
from pyspark.sql import functions as F

from showtally.schemas import LOCAL_TIME

# Start hours of the business day and the calendar day.
BUSINESS_DAY_START_HOUR = 6
MIDNIGHT = 0

# Matches yyyy-MM-dd HH:mm:ss, the only timestamp format the feeds use.
_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"


def calendar_date(timestamp_col: str) -> Column:
    """Return the calendar date of a timestamp."""
    return F.col(timestamp_col).cast("date")


def business_date(
    timestamp_col: str, start_hour: int = BUSINESS_DAY_START_HOUR
) -> Column:
    """Return the business date, which starts in the morning so shows after midnight count toward the previous day."""
    return F.date_sub(
        calendar_date(timestamp_col), (F.hour(timestamp_col) < start_hour).cast("int")
    )


def day_start(day: Column, start_hour: int = BUSINESS_DAY_START_HOUR) -> Column:
    """Return the start timestamp of a business date."""
    return day.cast(LOCAL_TIME) + minutes(60 * start_hour)


def week_start(day: str | Column) -> Column:
    """Return the Monday on or before a date."""
    return F.trunc(day, "week")


def is_weekend(date_col: str) -> Column:
    """Return whether a date is a Saturday or a Sunday."""
    return F.weekday(date_col) >= 5


def minutes(count: int) -> Column:
    """Return an interval of ``count`` minutes for timestamp arithmetic."""
    return F.expr(f"INTERVAL {count:d} MINUTES")


def format_time_of_day(timestamp_col: str, seconds: bool = True) -> Column:
    """Format the time of day as ``HH:mm:ss``, or as ``HH:mm`` if ``seconds`` is false."""
    return F.substring(
        F.substring_index(F.col(timestamp_col).cast("string"), " ", -1),
        1,
        8 if seconds else 5,
    )


def starts_between(timestamp_col: str, start: time, end: time) -> Column:
    """Return whether the time of day is between ``start`` (inclusive) and ``end`` (exclusive)."""

    def is_at_or_after(bound: time) -> Column:
        if bound == time(bound.hour):
            return F.hour(timestamp_col) >= bound.hour
        return format_time_of_day(timestamp_col) >= bound.isoformat("seconds")

    return is_at_or_after(start) & ~is_at_or_after(end)


def epoch_hour(timestamp: Column) -> Column:
    """Return whole wall-clock hours since 1970, for bucketing nearby timestamps across midnight."""
    return F.unix_date(timestamp.cast("date")).cast("long") * 24 + F.hour(timestamp)


def parse_timestamp(text: Column) -> Column:
    """Parse a strict ``yyyy-MM-dd HH:mm:ss`` timestamp, returning null if it is invalid."""
    return F.when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast(LOCAL_TIME))


def timestamp_literal(timestamp: datetime | None) -> Column:
    """Build a timezone-naive literal. Plain ``lit`` would apply the Python process's time zone."""
    return F.lit(timestamp and timestamp.isoformat(" ")).cast(LOCAL_TIME)
