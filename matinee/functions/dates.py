"""UTC date helpers that use epoch arithmetic to stay independent of the session time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_microseconds(duration: timedelta) -> int:
    """Convert a duration to microseconds, the resolution of Spark timestamps."""
    return duration // timedelta(microseconds=1)


def floor_div(value: Column, divisor: int) -> Column:
    """Divide, rounding towards negative infinity so that pre-1970 timestamps are bucketed correctly."""
    return F.call_function("div", value - F.pmod(value, F.lit(divisor)), F.lit(divisor))


def period_index(timestamp: Column | str, period: timedelta) -> Column:
    """Return the index of the fixed-length period containing `timestamp`, counted from the epoch."""
    return floor_div(F.unix_micros(timestamp), to_microseconds(period))


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(period_index(timestamp, timedelta(days=1)).cast("int"))


def utc_month(timestamp: Column | str) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return F.trunc(utc_day(timestamp), "month")


def is_at_or_after(timestamp_col: str, start: str) -> Column:
    """Check whether the timestamp is at or after `start`, an ISO date or datetime (UTC by default).

    Null timestamps are treated as earlier, so the result is never null.
    """
    cutoff = datetime.fromisoformat(start)
    cutoff = cutoff if cutoff.tzinfo else cutoff.replace(tzinfo=UTC)
    return F.col(timestamp_col).isNotNull() & (F.col(timestamp_col) >= F.lit(cutoff))
