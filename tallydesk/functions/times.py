"""Date and time expressions for ``timestamp_ntz`` columns.

Several Spark functions, including ``timestamp_diff``, convert these values through the session time
zone and return incorrect results around DST transitions. These expressions are DST-safe.
"""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000

# A date with an optional time of up to microsecond precision. Year 0000 is rejected.
_EVENT_TIME_FORMAT = (
    r"\A(?!0000)\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?)?\z"
)


def timestamp_ntz_literal(value: date | datetime) -> Column:
    """Create a ``timestamp_ntz`` literal. A date is interpreted as midnight."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def parse_event_time(text: Column) -> Column:
    """Parse an event timestamp, returning null for an unsupported format or invalid value."""
    return F.when(text.rlike(_EVENT_TIME_FORMAT), text.try_cast("timestamp_ntz"))


def month_start(timestamp: Column | str) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return F.trunc(F.to_date(timestamp), "month")


def month_key(timestamp: Column | str) -> Column:
    """Format a date or timestamp as ``yyyy-MM``."""
    return F.substring(F.to_date(timestamp).cast("string"), 1, 7)


def micros_between(start: Column, end: Column) -> Column:
    """Return the number of microseconds from ``start`` to ``end``."""
    return F.call_function("div", end - start, F.expr("INTERVAL '0.000001' SECOND"))


def hours_between(start: Column, end: Column) -> Column:
    """Return the fractional number of hours from ``start`` to ``end``."""
    return micros_between(start, end) / MICROS_PER_HOUR


def whole_days_between(start: Column, end: Column) -> Column:
    """Return the number of complete 24-hour periods from ``start`` to ``end``."""
    return F.call_function("div", end - start, F.expr("INTERVAL '1' DAY"))


def epoch_micros(timestamp: Column) -> Column:
    """Return the number of microseconds since the Unix epoch."""
    return micros_between(timestamp_ntz_literal(date(1970, 1, 1)), timestamp)
