"""Instants and durations as Column expressions.

Durations are stored as signed microseconds (``LongType``).  Display values
are seconds as doubles; the recent-probes view keeps only the seconds field
of a duration, as the view it mirrors does.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND

# ``2026-03-04 05:06:07.123456+00``, ``...T...Z``, ``...+05:30``: date, time,
# optional fraction up to microseconds, and a UTC offset.
_INSTANT = (
    r"^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(?:\.(\d{1,6}))?"
    r"(Z|[+-]\d{2}(?::?\d{2})?)$"
)
# ``0.007 seconds``, ``-0.0042 seconds``, ``1 second``.
_SECONDS = r"^\s*([+-]?(?:\d+(?:\.\d*)?|\.\d+))\s*seconds?\s*$"
# ``-00:01:01.5``, ``1 day 02:00:00``, ``-1 days +02:03:04``, ``3 days``.
_INTERVAL = r"^(?:[+-]?\d{1,6} days?)?(?:(?:^|(?<=[ys]) )[+-]?\d{1,7}:[0-5]\d:[0-5]\d(?:\.\d{1,6})?)?$"


def utc_instant(value: datetime | str | None) -> datetime:
    """A timezone-aware UTC datetime from a datetime or ISO text; now if None."""
    if value is None:
        return datetime.now(timezone.utc)
    if isinstance(value, str):
        value = datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    return value.astimezone(timezone.utc)


def cutoff(now: datetime | str | None, seconds: int) -> datetime:
    """``now`` minus a whole, non-negative number of seconds."""
    if seconds is None or int(seconds) != seconds or seconds < 0:
        raise ValueError(f"seconds must be a whole non-negative number, got {seconds!r}")
    return utc_instant(now) - timedelta(seconds=int(seconds))


def parse_instant(text: Column) -> Column:
    """Instant from text with an explicit UTC offset; null when invalid."""
    trimmed = F.regexp_replace(text, r"^\s+|\s+$", "")
    return F.when(trimmed.rlike(_INSTANT), trimmed.try_cast("timestamp"))


def parse_seconds_us(text: Column) -> Column:
    """Microseconds from ``<signed decimal> second(s)``; null when invalid."""
    number = F.regexp_extract(text, _SECONDS, 1)
    value = number.try_cast("decimal(38,9)")
    return F.when(
        text.rlike(_SECONDS), F.round(value * MICROS_PER_SECOND, 0).cast("bigint")
    )


def parse_interval_us(text: Column) -> Column:
    """Microseconds from ``[N day[s]] [[-]H:MM:SS[.ffffff]]``, a day being 24 hours; null when invalid.

    Days and time have a sign each.  Months and years have no fixed length and are invalid.
    """

    days = F.when(text.contains("day"), F.substring_index(text, " ", 1).try_cast("bigint")).otherwise(F.lit(0))
    clock = F.when(text.contains(":"), F.substring_index(text, " ", -1)).otherwise(F.lit("0:0:0"))
    hours = F.abs(F.substring_index(clock, ":", 1).try_cast("bigint"))
    minutes = F.substring_index(F.substring_index(clock, ":", 2), ":", -1).try_cast("bigint")
    seconds_us = (F.substring_index(clock, ":", -1).try_cast("decimal(8,6)") * MICROS_PER_SECOND).cast("bigint")
    time = (hours * 60 + minutes) * MICROS_PER_MINUTE + seconds_us
    signed = F.when(clock.startswith("-"), -time).otherwise(time)
    return F.when(text.rlike(_INTERVAL) & (text != ""), days * 24 * 60 * MICROS_PER_MINUTE + signed)


def elapsed_us(later: Column, earlier: Column) -> Column:
    """Microseconds from ``earlier`` to ``later``."""
    return F.unix_micros(later) - F.unix_micros(earlier)


def total_seconds(us: Column) -> Column:
    """The whole duration in seconds."""
    return us / F.lit(float(MICROS_PER_SECOND))


def seconds_field(us: Column) -> Column:
    """Seconds field only: whole minutes removed, sign kept (-61.5 s gives -1.5)."""
    return (us % F.lit(MICROS_PER_MINUTE)) / F.lit(float(MICROS_PER_SECOND))


def iso8601(ts: Column) -> Column:
    """``YYYY-MM-DDTHH:MM:SS[.ffffff]+00:00``; no fraction on a whole second.

    Rendered in the session time zone, which ``configure_session`` pins to UTC.
    """
    whole = F.unix_micros(ts) % MICROS_PER_SECOND == 0
    return F.concat(
        F.when(whole, F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss")).otherwise(
            F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
        ),
        F.lit("+00:00"),
    )


def utc_date(ts: Column) -> Column:
    """UTC calendar date of an instant (session time zone is UTC)."""
    return F.to_date(ts)
