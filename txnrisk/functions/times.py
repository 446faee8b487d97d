"""Calendar parts of message times in UTC, whatever the session's time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR_MICROS = 3_600_000_000
DAY_MICROS = 24 * HOUR_MICROS


def _start(time: Column | str, micros: int) -> Column:
    since_epoch = F.unix_micros(F.col(time) if isinstance(time, str) else time)
    return since_epoch - F.pmod(since_epoch, F.lit(micros))


def utc_day(time: Column | str) -> Column:
    """The UTC date of a timestamp."""
    return F.date_from_unix_date((_start(time, DAY_MICROS) / DAY_MICROS).cast("int"))


def utc_hour(time: Column | str) -> Column:
    """The start of the UTC hour of a timestamp, as a timestamp."""
    return F.timestamp_micros(_start(time, HOUR_MICROS))


def seconds_between(earlier: Column | str, later: Column | str) -> Column:
    """Seconds from one timestamp to another, with their fraction."""
    earlier, later = (F.col(t) if isinstance(t, str) else t for t in (earlier, later))
    return (F.unix_micros(later) - F.unix_micros(earlier)) / 1_000_000
