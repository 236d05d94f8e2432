"""Helpers for timezone-naive timestamps.

Call timestamps have no time zone. These helpers avoid `date_trunc`, `date_format` and
`unix_timestamp`, which convert through the session time zone and shift timestamps in a DST gap.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from callhouse import schemas

# Accepted timestamp format: date, a T or a space, time with seconds, up to six fractional digits.
CALL_TIME_PATTERN = r"\A(?!0000)\d{4}-\d\d?-\d\d?[T ]\d\d?:\d\d?:\d\d?(\.\d{1,6})?\z"


def parse_call_time(text: Column) -> Column:
    """Parse a call timestamp, returning null for unsupported formats and invalid dates."""
    return F.when(text.rlike(CALL_TIME_PATTERN), text.try_cast(schemas.TIMESTAMP_NTZ))


def strip_timezone(text: Column) -> Column:
    """Remove a trailing `Z` or UTC offset such as `+02:00`, without converting the time."""
    return F.regexp_replace(text, r"(Z|[+-]([01]\d|2[0-3]):[0-5]\d)\z", "")


def format_call_time(timestamp: Column) -> Column:
    """Format as ISO 8601 without a time zone, with six-digit microseconds unless they are zero."""
    parts = F.split(F.replace(timestamp.cast("string"), F.lit(" "), F.lit("T")), r"\.")
    return F.concat_ws(".", parts[0], F.rpad(F.get(parts, 1), 6, "0"))


def to_calendar_date(timestamp: Column) -> Column:
    """Return the calendar date of a timestamp."""
    return timestamp.cast("date")


def truncate_to_month(timestamp: Column) -> Column:
    """Return the first day of the timestamp's month."""
    return F.trunc(to_calendar_date(timestamp), "month")


def truncate_to_week(timestamp: Column) -> Column:
    """Return the Monday of the timestamp's week."""
    return F.trunc(to_calendar_date(timestamp), "week")


def minute_interval(minutes: int) -> Column:
    """Return an interval of the given number of minutes."""
    return F.make_dt_interval(mins=F.lit(minutes))


def floor_minutes(timestamp: Column, bucket_minutes: int) -> Column:
    """Round a timestamp down to the start of its bucket. `bucket_minutes` must be at most 60."""
    since_midnight = F.make_dt_interval(
        hours=F.hour(timestamp),
        mins=(F.minute(timestamp) / bucket_minutes).cast("int") * bucket_minutes,
    )
    return to_calendar_date(timestamp).cast(schemas.TIMESTAMP_NTZ) + since_midnight


def whole_seconds_between(start: Column, end: Column) -> Column:
    """Return `end - start` in seconds, rounded towards negative infinity."""
    return F.floor((end - start).cast("decimal(20,6)")).cast("long")
