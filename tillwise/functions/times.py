"""Date and time arithmetic on store-local ``timestamp_ntz`` values.

``date_format``, ``date_trunc`` and ``timestampdiff`` convert through the session time zone, which
shifts timestamps that fall in a daylight-saving gap. These helpers avoid that conversion.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)


def timestamp_ntz_literal(timestamp: datetime | str | None) -> Column:
    """Build a ``timestamp_ntz`` literal; ``lit`` reads a ``datetime`` in the system time zone."""
    text = timestamp.isoformat() if isinstance(timestamp, datetime) else timestamp
    return F.lit(text).cast("timestamp_ntz")


def days(num_days: Column | int) -> Column:
    """Return an interval of ``num_days`` 24-hour days."""
    return F.make_dt_interval(F.lit(num_days))


def whole_days_between(start: Column, end: Column) -> Column:
    """Count the 24-hour periods from ``start`` to ``end``, rounding towards negative infinity."""
    calendar_days = F.datediff(end.cast("date"), start.cast("date"))
    return calendar_days - (start + days(calendar_days) > end).cast("bigint")


def time_bucket(timestamp: Column, bucket_seconds: int) -> Column:
    """Return the index of the ``bucket_seconds``-wide bucket containing ``timestamp``."""
    return F.floor(
        (timestamp - timestamp_ntz_literal(datetime.min)).cast("bigint")
        / bucket_seconds
    )


def month_start(timestamp: Column) -> Column:
    """Return the first day of the month, a cheaper grouping key than ``month_label``."""
    return F.trunc(timestamp.cast("date"), "month")


def week_start(timestamp: Column) -> Column:
    """Return the date of the Monday on or before ``timestamp``."""
    return F.trunc(timestamp.cast("date"), "week")


def month_label(timestamp: Column) -> Column:
    """Format the month as ``yyyy-MM``."""
    return F.substring(timestamp.cast("date").cast("string"), 1, 7)


def weekday_name(weekday: Column) -> Column:
    """Map Spark's ``weekday`` index to the full English day name."""
    return F.get(F.lit(list(WEEKDAYS)), weekday)
