"""Parsing of the feed's time stamps, kept entirely in JVM expressions."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# year-month-day, one space, hour:minute:second; every part one or more ASCII
# digits, unpadded parts allowed, nothing before or after.
GPS_TIME_SHAPE = r"^[0-9]+-[0-9]+-[0-9]+ [0-9]+:[0-9]+:[0-9]+\z"


def parse_gps_time(text: Column) -> Column:
    """Parse ``yyyy-M-d H:m:s`` text into ``timestamp_ntz``; null when it fails.

    Fails (null) on null or empty text, surrounding spaces, fractions, a ``T``
    separator, an impossible calendar date (30 February) or a time outside
    00:00:00..23:59:59.

    One shape check (digits and the three separators only) routes the row to
    Spark's own string-to-timestamp cast, which is time-zone free for
    ``timestamp_ntz`` and yields null for impossible dates; the rare shapes
    the cast declines (more than two digits in a part) are rebuilt field by
    field.
    """
    return F.when(text.rlike(GPS_TIME_SHAPE), F.coalesce(text.try_cast("timestamp_ntz"), _by_fields(text)))


def _by_fields(text: Column) -> Column:
    parts = F.split(text, "[- :]")
    year, month, day, hour, minute, second = [F.get(parts, i).try_cast("int") for i in range(6)]
    in_range = hour.between(0, 23) & minute.between(0, 59) & second.between(0, 59)
    return F.when(in_range, F.try_make_timestamp_ntz(year, month, day, hour, minute,
                                                     second.cast("decimal(16,6)")))


def pin_to_date(ts: Column, service_date: str) -> Column:
    """Keep the time of day of ``ts`` and move it onto ``service_date``."""
    d = _dt.date.fromisoformat(service_date)
    return F.make_timestamp_ntz(
        F.lit(d.year), F.lit(d.month), F.lit(d.day),
        F.hour(ts), F.minute(ts), F.second(ts).cast("decimal(16,6)"),
    )


def day_bounds(service_date: str) -> tuple[str, str]:
    """The first and last whole second of a service day, as literals."""
    return f"{service_date} 00:00:00", f"{service_date} 23:59:59"


def ntz(value: str) -> Column:
    """A ``timestamp_ntz`` literal from ``yyyy-MM-dd HH:mm:ss`` text."""
    return F.lit(value).cast("timestamp_ntz")


def epoch_seconds(ts: Column) -> Column:
    """Whole seconds since 1970-01-01 00:00:00 of a ``timestamp_ntz``.

    The difference of two ``timestamp_ntz`` values is a day-time interval
    with no time zone involved; read as seconds it is the epoch value.
    """
    origin = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return (ts - origin).cast("interval second").cast("bigint")


def truncate(ts: Column, unit: str) -> Column:
    """``ts`` cut down to the start of its minute or hour, as ``timestamp_ntz``,
    rebuilt from its fields so no time zone is involved."""
    if unit not in ("minute", "hour"):
        raise ValueError(f"unit must be 'minute' or 'hour', got {unit!r}")
    minute = F.minute(ts) if unit == "minute" else F.lit(0)
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), minute, F.lit(0))
