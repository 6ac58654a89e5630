"""Date and time expressions that are independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

# Report date format, as a Spark pattern and as a strftime pattern.
REPORT_DATE_PATTERN = "MM/dd/yyyy"
REPORT_DATE_STRFTIME = "%m/%d/%Y"

_DATE_REGEX = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_REGEX = "[0-9]{2}:[0-9]{2}:[0-9]{2}"
_EPOCH = date(1970, 1, 1)
_SECONDS_PER_DAY = 86_400


def strict_date(text: Column) -> Column:
    """Parse an exact yyyy-MM-dd date, or return null if invalid. A plain cast is too lenient."""
    return F.when(text.rlike(rf"\A{_DATE_REGEX}\z"), text.try_cast("date"))


def strict_clock_time(text: Column) -> Column:
    """Parse an exact yyyy-MM-dd HH:mm:ss string as timestamp_ntz, or return null if invalid."""
    return F.when(
        text.rlike(rf"\A{_DATE_REGEX} {_TIME_REGEX}\z"), text.try_cast("timestamp_ntz")
    )


def epoch_date(seconds: Column) -> Column:
    """Convert epoch seconds to a UTC date; null for 0 (unset) or outside years 1 to 9999."""
    epoch_days = F.floor(seconds / _SECONDS_PER_DAY)
    in_range = epoch_days.between((date.min - _EPOCH).days, (date.max - _EPOCH).days)
    return F.date_from_unix_date(
        F.when((seconds != 0) & in_range, epoch_days).cast("int")
    )


def week_start(day: Column) -> Column:
    """Return the Monday on or before `day`."""
    return F.date_sub(day, F.weekday(day))


def seconds_between(start: Column, end: Column) -> Column:
    """Return `end - start` in seconds for timestamp_ntz columns, with microsecond precision."""
    return (end - start).cast("decimal(18,6)")


def report_date(day: Column) -> Column:
    return F.date_format(day, REPORT_DATE_PATTERN)
