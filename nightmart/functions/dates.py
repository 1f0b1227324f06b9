"""Date and time expressions for timezone-naive timestamps (``timestamp_ntz``).

Values are never converted to instants, so they are unaffected by the system and session time zones
and by daylight-saving gaps.
"""

from datetime import date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    floor,
    lit,
    raise_error,
    to_date,
    trunc,
    typeof,
    when,
)

from nightmart.clock import ONE_DAY

_ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_DATE_PREFIX_PATTERN = r"\A\s*[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}"


def timestamp_literal(value: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal."""
    return lit(value.isoformat(" ")).cast("timestamp_ntz")


def date_literal(day: date) -> Column:
    """Return a date literal."""
    return lit(day.isoformat()).cast("date")


def to_calendar_date(timestamp: Column | str) -> Column:
    """Return the date part of a timestamp."""
    return to_date(timestamp)


def format_iso_date(day: Column | str) -> Column:
    """Format a date or timestamp as a yyyy-MM-dd string."""
    return to_calendar_date(day).cast("string")


def truncate_to_week(timestamp: Column | str) -> Column:
    """Return the Monday on or before a timestamp."""
    return trunc(to_calendar_date(timestamp), "week")


def truncate_to_month(timestamp: Column | str) -> Column:
    """Return the first day of a timestamp's month."""
    return trunc(to_calendar_date(timestamp), "month")


def is_in_date_range(timestamp: Column, start_date: date, end_date: date) -> Column:
    """Check whether a timestamp is in an inclusive date range, allowing predicate pushdown."""
    start = timestamp_literal(datetime.combine(start_date, time.min))
    end = timestamp_literal(datetime.combine(end_date + ONE_DAY, time.min))
    return (timestamp >= start) & (timestamp < end)


def is_on_date(timestamp: Column, day: date) -> Column:
    """Check whether a timestamp falls on ``day``, from midnight up to but excluding the next."""
    return is_in_date_range(timestamp, day, day)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the wall-clock time from ``start`` to ``end``, truncated to whole seconds."""
    return (end - start).cast("bigint")


def time_bucket(timestamp: Column, width: timedelta) -> Column:
    """Return the index of the fixed-width time bucket that contains a timestamp."""
    seconds = seconds_between(timestamp_literal(datetime.min), timestamp)
    return floor(seconds / int(width.total_seconds()))


def parse_timestamp(value: Column) -> Column:
    """Convert an ISO string, date or timestamp to ``timestamp_ntz``.

    Date-only values become midnight, and null or empty strings become null. Unparseable strings
    fail the job.
    """
    text = value.cast("string")
    parsed = when(text.rlike(_DATE_PREFIX_PATTERN), text.try_cast("timestamp_ntz"))
    parse_error = raise_error(concat(lit("Not a date: "), text))
    # The type check is constant-folded during planning, so a timestamp column passes through as is.
    is_temporal = typeof(value).isin("date", "timestamp", "timestamp_ntz")
    return when(is_temporal, value.try_cast("timestamp_ntz")).when(
        text != "", coalesce(parsed, parse_error)
    )


def strict_day(text: Column) -> Column:
    """Parse a date in strict yyyy-MM-dd format, returning null for invalid input."""
    return when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("date"))
