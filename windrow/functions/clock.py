"""UTC time arithmetic on epoch microseconds, independent of the session's time zone."""

from datetime import datetime, timedelta, timezone
from zoneinfo import ZoneInfo, ZoneInfoNotFoundError

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def duration_micros(duration: timedelta) -> int:
    """Convert ``duration`` to microseconds."""
    return duration // timedelta(microseconds=1)


def bucket_width_micros(duration: timedelta) -> int:
    """Convert a bucket width to microseconds, raising ``ValueError`` unless it is positive."""
    if duration <= timedelta(0):
        raise ValueError(f"a step, window or gap must be positive; got {duration}")
    return duration_micros(duration)


def zone(tz: str) -> ZoneInfo:
    """Look up a time zone by name, raising ``ValueError`` if it is unknown."""
    try:
        return ZoneInfo(tz)
    except ZoneInfoNotFoundError:
        raise ValueError(f"no such time zone: {tz!r}") from None


def epoch_micros(dt: datetime, tz: str = "UTC") -> int:
    """Convert ``dt`` to epoch microseconds, interpreting a naive datetime in ``tz``."""
    return duration_micros((dt if dt.tzinfo else dt.replace(tzinfo=zone(tz))) - _EPOCH)


def timestamp_literal(epoch_us: int) -> Column:
    """Return a timestamp literal that Spark can use in predicate pushdown."""
    return F.timestamp_micros(F.lit(epoch_us))


def floor_to(epoch_us: Column, width: int) -> Column:
    """Round ``epoch_us`` down to a multiple of ``width``, including for times before 1970."""
    return epoch_us - F.pmod(epoch_us, F.lit(width))


def floor_div(dividend: Column, divisor: int) -> Column:
    """Divide integers, rounding towards negative infinity, without casting to double."""
    return F.call_function("div", floor_to(dividend, divisor), F.lit(divisor))


def slot(ts: Column | str, width_us: int) -> Column:
    """Return the bucket index of ``ts``, counting ``width_us``-wide buckets from the epoch."""
    return floor_div(F.unix_micros(ts), width_us)


def bucket_start_time(bucket: Column | str, width_us: int) -> Column:
    """Return the start timestamp for a bucket index."""
    return F.timestamp_micros(
        (F.col(bucket) if isinstance(bucket, str) else bucket) * width_us
    )


def hour_start(ts: Column | str) -> Column:
    """Truncate ``ts`` to the start of its UTC hour."""
    return F.timestamp_micros(floor_to(F.unix_micros(ts), MICROS_PER_HOUR))


def utc_day(ts: Column | str) -> Column:
    """Return the UTC date of ``ts``."""
    return F.date_from_unix_date(slot(ts, MICROS_PER_DAY).cast("int"))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the signed duration from ``start`` to ``end`` in microseconds."""
    return F.unix_micros(end) - F.unix_micros(start)
