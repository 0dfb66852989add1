"""Arithmetic on UTC ``timestamp_ntz`` values, independent of the session time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import col, explode, hour, lit, sequence, trunc, when

from fetchlens.functions.numbers import int_div

MICROSECOND = timedelta(microseconds=1)
MILLISECOND = timedelta(milliseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
EPOCH = datetime(1970, 1, 1)


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def timestamp_literal(dt: datetime) -> Column:
    """Create a ``timestamp_ntz`` literal in UTC; a naive ``datetime`` is assumed to be UTC."""
    if dt.tzinfo is not None:
        dt = dt.astimezone(UTC).replace(tzinfo=None)
    return lit(dt.isoformat()).cast("timestamp_ntz")


def elapsed(start: Column | str, end: Column | str, unit: timedelta) -> Column:
    """Return the number of whole units from ``start`` to ``end``, truncated toward zero."""
    return int_div(_to_column(end) - _to_column(start), lit(unit))


def epoch_micros(time: Column | str) -> Column:
    return elapsed(timestamp_literal(EPOCH), time, MICROSECOND)


def from_epoch_micros(micros: Column) -> Column:
    return timestamp_literal(EPOCH) + lit(MICROSECOND) * micros


def truncate_to_date(time: Column | str) -> Column:
    return _to_column(time).cast("date")


def truncate_to_hour(time: Column | str) -> Column:
    """Truncate a timestamp to the start of the hour."""
    return truncate_to_date(time).cast("timestamp_ntz") + lit(HOUR) * hour(time)


def week_of(time: Column | str) -> Column:
    """Return the start date (Monday) of the timestamp's week."""
    return trunc(truncate_to_date(time), "week")


def explode_date_range(start: Column | str, end: Column | str) -> Column:
    """Generate one row per date from ``start`` to ``end`` inclusive; none if ``end`` is earlier."""
    return explode(when(_to_column(start) <= _to_column(end), sequence(start, end)))
