"""UTC dates and periods, computed from epoch offsets to be independent of the session time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskloom.functions.numbers import floor_div

MICROSECOND = timedelta(microseconds=1)
MILLISECOND = timedelta(milliseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
FIVE_MINUTES = timedelta(minutes=5)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(weeks=1)

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def utc_now() -> datetime:
    return datetime.now(UTC)


def as_utc(moment: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC already."""
    return (
        moment.replace(tzinfo=UTC) if moment.tzinfo is None else moment.astimezone(UTC)
    )


def instant(moment: datetime) -> Column:
    """Return a UTC timestamp literal."""
    return F.lit(as_utc(moment))


def period_start(timestamp: Column | str, interval: timedelta) -> Column:
    """Truncate ``timestamp`` to the start of its minute, hour or other fixed-length period."""
    micros = F.unix_micros(timestamp)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(interval // MICROSECOND)))


def period_number(timestamp: Column | str, interval: timedelta) -> Column:
    """Return the number of whole periods between the Unix epoch and ``timestamp``."""
    return floor_div(F.unix_micros(timestamp), interval // MICROSECOND)


def utc_date(timestamp: Column | str) -> Column:
    return F.date_from_unix_date(period_number(timestamp, DAY).cast("int"))


def micros_between(start: Column | str, end: Column | str) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)
