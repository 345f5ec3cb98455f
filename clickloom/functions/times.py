"""UTC date and time arithmetic that is independent of the session time zone.

The column functions accept a column name or any SQL expression.
"""

from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(weeks=1)
EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)

_MAX_LONG = 2**63 - 1
# Minimum and maximum epoch milliseconds for the years 1 to 9999.
FIRST_MILLI = -62_135_596_800_000
LAST_MILLI = 253_402_300_799_999


def to_millis(duration: timedelta) -> int:
    """Convert a duration to whole milliseconds."""
    return duration // timedelta(milliseconds=1)


def micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def interval(duration: timedelta) -> str:
    """Format a duration as an interval string for windows, watermarks and triggers."""
    return f"{to_millis(duration)} milliseconds"


def utc_midnight(day: date) -> datetime:
    """Return midnight UTC at the start of `day`."""
    return datetime.combine(day, time(), timezone.utc)


def utc_today() -> date:
    """Return the current UTC date."""
    return datetime.now(timezone.utc).date()


def as_utc(instant: datetime | str) -> datetime:
    """Convert a datetime or ISO string to a timezone-aware datetime, assuming UTC if it is naive."""
    instant = datetime.fromisoformat(instant) if isinstance(instant, str) else instant
    return instant if instant.tzinfo else instant.replace(tzinfo=timezone.utc)


def floor_div(value: str, divisor: int) -> Column:
    """Divide and round towards negative infinity. The result is exact for all 64-bit values."""
    return F.expr(f"({value}) DIV {divisor} - if(({value}) % {divisor} < 0, 1, 0)")


def saturating_add(value: str, amount: int) -> Column:
    """Add a positive amount, capped at the 64-bit maximum so a bad timestamp cannot overflow and fail the job."""
    return F.expr(f"least({value}, {_MAX_LONG - amount}) + {amount}")


def from_epoch_millis(value: str) -> Column:
    """Convert epoch milliseconds to a timestamp, or null if outside the years 1 to 9999."""
    return F.expr(
        f"if({value} BETWEEN {FIRST_MILLI} AND {LAST_MILLI}, timestamp_millis({value}), NULL)"
    )


def floor_time(ts: str, step: timedelta) -> Column:
    """Truncate `ts` to a multiple of `step`, such as a UTC minute, hour or day."""
    return F.expr(
        f"timestamp_micros(unix_micros({ts}) - pmod(unix_micros({ts}), {micros(step)}))"
    )


def utc_date(ts: str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.expr(f"date_from_unix_date(int(floor(unix_seconds({ts}) / 86400)))")


def utc_hour(ts: str) -> Column:
    """Return the UTC hour of a timestamp, from 0 to 23."""
    return F.expr(f"int(pmod(floor(unix_seconds({ts}) / 3600), 24))")


def utc_week(ts: str) -> Column:
    """Return the Monday that starts a timestamp's UTC week."""
    return F.trunc(utc_date(ts), "week")
