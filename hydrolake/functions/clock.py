"""UTC date and time functions that are independent of the session time zone."""

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds, the resolution of all timestamps."""
    return duration // timedelta(microseconds=1)


def timestamp_literal(dt: datetime) -> Column:
    """Build a timestamp literal. Naive datetimes are treated as UTC."""
    aware_dt = dt if dt.tzinfo else dt.replace(tzinfo=UTC)
    return F.timestamp_micros(F.lit(to_micros(aware_dt - _EPOCH)))


def period_index(column: str, period: timedelta) -> Column:
    """Return the number of full periods since the Unix epoch. `period` must be whole seconds."""
    return F.expr(f"floor(unix_seconds({column}) / {int(period.total_seconds())})")


def utc_date_sql(column: str) -> str:
    """Return the SQL expression for `utc_date`, for use in persistent views."""
    return f"date_from_unix_date(int(floor(unix_seconds({column}) / 86400)))"


def utc_date(column: str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.expr(utc_date_sql(column))


def utc_month(column: str) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return F.trunc(utc_date(column), "month")


def utc_week(column: str) -> Column:
    """Return the Monday of a timestamp's UTC week."""
    return F.trunc(utc_date(column), "week")


def utc_hour(column: str) -> Column:
    """Return the UTC hour of the day, 0 to 23."""
    return F.pmod(period_index(column, HOUR), F.lit(24)).cast("int")


def in_epoch_day_range(column: str, first: int, last: int) -> Column:
    """Check whether the timestamp falls within UTC epoch days `first` to `last`, inclusive.

    Compares the raw column with literals so that predicate pushdown can skip Parquet row groups.
    """
    start, end = (
        F.timestamp_micros(F.lit(day * to_micros(DAY))) for day in (first, last + 1)
    )
    return (F.col(column) >= start) & (F.col(column) < end)


def on_utc_date(column: str, day: date) -> Column:
    """Check whether the timestamp falls on the given UTC date, using `in_epoch_day_range`."""
    epoch_day = (day - _EPOCH.date()).days
    return in_epoch_day_range(column, epoch_day, epoch_day)


def micros_between(start: str, end: str) -> Column:
    """Return `end` minus `start` in microseconds."""
    return F.unix_micros(end) - F.unix_micros(start)


def seconds_between(start: str, end: str) -> Column:
    """Return `end` minus `start` in signed, fractional seconds."""
    return micros_between(start, end) / MICROS_PER_SECOND
