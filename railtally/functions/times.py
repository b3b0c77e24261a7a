"""``timestamp_ntz`` arithmetic that is independent of the session time zone.

``timestampdiff`` and ``unix_micros`` convert through the session time zone, which distorts results
around daylight saving transitions. These helpers use interval arithmetic instead.
"""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit, trunc

from railtally.functions.columns import ColumnOrName, as_column, integer_divide

SECOND_US = 1_000_000
MINUTE_US = 60 * SECOND_US
HOUR_US = 60 * MINUTE_US

DATE_FORMATS = ("%Y-%m-%d", "%d.%m.%Y")

DateLike = date | str

_MICROSECOND = "INTERVAL '0.000001' SECOND"


def parse_date(value: DateLike) -> date:
    """Parse a date object, an ISO string (2022-10-11) or a day-first string (11.10.2022)."""
    if isinstance(value, date):
        return date(value.year, value.month, value.day)
    for date_format in DATE_FORMATS:
        try:
            return datetime.strptime(value, date_format).date()
        except ValueError:
            continue
    raise ValueError(f"{value!r} is not a date like 2022-10-11 or 11.10.2022")


def timestamp_ntz_literal(value: datetime | str) -> Column:
    """Create a ``timestamp_ntz`` literal from a datetime or an ISO string."""
    timestamp = datetime.fromisoformat(value) if isinstance(value, str) else value
    return lit(timestamp.replace(tzinfo=None).isoformat()).cast("timestamp_ntz")


def micros_interval(micros: Column | int) -> Column:
    """Create an interval of the given number of microseconds."""
    return expr(_MICROSECOND) * micros


def minutes_interval(minutes: Column | int) -> Column:
    """Create an interval of the given number of minutes."""
    return expr("INTERVAL 1 MINUTE") * minutes


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the microseconds from ``start`` to ``end``; negative if ``end`` is earlier."""
    return integer_divide(as_column(end) - as_column(start), expr(_MICROSECOND))


def epoch_micros(timestamp: ColumnOrName) -> Column:
    """Return the microseconds since 1970-01-01 00:00 in local wall-clock time."""
    return micros_between(timestamp_ntz_literal("1970-01-01"), timestamp)


def truncate_to_day(timestamp: ColumnOrName) -> Column:
    """Return the date part of a timestamp."""
    return as_column(timestamp).cast("date")


def truncate_to_month(timestamp: ColumnOrName) -> Column:
    """Return the first day of the timestamp's month."""
    return trunc(truncate_to_day(timestamp), "month")


def is_in_date_range(
    timestamp: ColumnOrName, start: DateLike | None, end: DateLike | None
) -> Column:
    """Check whether a timestamp is in an inclusive date range. ``None`` leaves a bound open."""
    in_range = lit(True)
    if start is not None:
        in_range &= truncate_to_day(timestamp) >= lit(parse_date(start))
    if end is not None:
        in_range &= truncate_to_day(timestamp) <= lit(parse_date(end))
    return in_range
