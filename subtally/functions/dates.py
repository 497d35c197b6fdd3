"""Calendar arithmetic in UTC. A day is always 24 hours.

Days and months can also be represented as consecutive integers, which turns a time interval into
an integer range that can be counted, shifted and exploded.
"""

from datetime import date, datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    lit,
    make_date,
    timestamp_add,
    timestamp_micros,
    to_date,
    trunc,
    unix_date,
    unix_micros,
)

from subtally.functions.columns import ColumnOrName, as_column, truncating_div

# The end of the last financial year. Fixed rather than read from the clock, for reproducible runs.
DEFAULT_AS_OF = datetime(2026, 1, 1, tzinfo=timezone.utc)

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def to_utc(moment: datetime) -> datetime:
    """Convert to UTC, treating a naive datetime as already in UTC."""
    if moment.tzinfo is None:
        return moment.replace(tzinfo=timezone.utc)
    return moment.astimezone(timezone.utc)


def instant(moment: datetime) -> Column:
    """Return a timestamp literal that does not depend on the system time zone."""
    return lit(to_utc(moment))


def month_of(moment: ColumnOrName) -> Column:
    """Truncate to the first day of the month, as a date."""
    return trunc(moment, "month")


def plus_days(moment: ColumnOrName, days: Column | int) -> Column:
    """Add a number of 24-hour days."""
    return timestamp_micros(unix_micros(moment) + days * MICROS_PER_DAY)


def plus_months(moment: ColumnOrName, months: Column | int) -> Column:
    """Add calendar months, keeping the time of day and clamping to the month's last day."""
    return timestamp_add("MONTH", as_column(months), moment)


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the elapsed microseconds; negative if ``end`` is before ``start``."""
    return unix_micros(end) - unix_micros(start)


def whole_days_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return elapsed days, truncated towards zero. Unlike ``datediff``, ignores date boundaries."""
    return truncating_div(micros_between(start, end), MICROS_PER_DAY)


def count_periods_started(
    start: ColumnOrName, end: ColumnOrName, period_days: Column
) -> Column:
    """Count the consecutive periods from ``start`` that begin strictly before ``end``."""
    period_micros = period_days * MICROS_PER_DAY
    return greatest(
        truncating_div(micros_between(start, end) + period_micros - 1, period_micros),
        lit(0),
    )


def is_active_at(moment: Column) -> Column:
    """Return whether a subscription is active at ``moment`` (start inclusive, end exclusive)."""
    cancelled_at = col("cancelled_at")
    return (col("started_at") <= moment) & (
        cancelled_at.isNull() | (cancelled_at > moment)
    )


def month_number(moment: ColumnOrName) -> Column:
    """Return the number of months since January of year 0."""
    return F.year(moment) * 12 + F.month(moment) - 1


def month_number_at(moment: datetime) -> int:
    """Return the ``month_number`` of a Python datetime."""
    moment = to_utc(moment)
    return moment.year * 12 + moment.month - 1


def month_start_at(moment: datetime, month_offset: int = 0) -> datetime:
    """Return the start of a Python datetime's month, shifted by ``month_offset`` months."""
    year, month = divmod(month_number_at(moment) + month_offset, 12)
    return datetime(year, month + 1, 1, tzinfo=timezone.utc)


def last_complete_month(as_of: datetime) -> int:
    """Return the month number of the latest month that has ended by ``as_of``."""
    return month_number_at(as_of) - 1


def month_number_to_date(number: ColumnOrName) -> Column:
    """Convert a month number to the first day of that month."""
    number = as_column(number)
    return make_date(truncating_div(number, 12), number % 12 + 1, lit(1))


def first_month_on_or_after(moment: ColumnOrName) -> Column:
    """Return the month number of the first month that begins at or after a timestamp."""
    return month_number(_minus_one_microsecond(moment)) + 1


def day_number_at(moment: datetime) -> int:
    """Return the epoch day (days since 1970-01-01) of a Python datetime."""
    return (to_utc(moment).date() - date(1970, 1, 1)).days


def first_day_on_or_after(moment: ColumnOrName) -> Column:
    """Return the epoch day of the first day that begins at or after a timestamp."""
    return unix_date(to_date(_minus_one_microsecond(moment))) + 1


def _minus_one_microsecond(moment: ColumnOrName) -> Column:
    return timestamp_micros(unix_micros(moment) - 1)
