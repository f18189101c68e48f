"""Reading the log time and bucketing instants by UTC calendar units.

Log times look like ``19/Aug/2024:07:45:10 +0530``: a wall clock followed by a
signed offset.  The wall clock is kept as a zoneless timestamp (``logDateTime``)
and the true instant (wall clock minus offset) as a timestamp (``eventTime``).
Month abbreviations are read in any case; impossible dates give null.

Buckets are computed from epoch seconds, so days, hours and weeks are UTC no
matter which time zone the session uses.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Log-time layout: day/month-abbreviation/year:hour:minute:second offset.
LOG_TIME_FORMAT = "dd/MMM/yyyy:HH:mm:ss Z"


def event_instant(date_time: Column) -> Column:
    """The instant a log time denotes, or null when it cannot be read."""
    return F.try_to_timestamp(date_time, F.lit(LOG_TIME_FORMAT))


def wall_clock(date_time: Column) -> Column:
    """The wall clock of a log time, offset dropped, or null when unreadable.

    The zoneless parse raises on impossible dates under ANSI mode, so it only
    runs for values whose full reading succeeded.
    """
    return F.when(event_instant(date_time).isNotNull(),
                  F.to_timestamp_ntz(date_time, F.lit(LOG_TIME_FORMAT)))


def utc_day(ts: Column) -> Column:
    """The UTC calendar date of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def utc_floor(ts: Column, seconds: int) -> Column:
    """The instant rounded down to a multiple of ``seconds`` since the epoch."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / seconds) * seconds)


def utc_hour(ts: Column) -> Column:
    """Start of the UTC hour holding an instant."""
    return utc_floor(ts, 3600)


def hour_of_day(ts: Column) -> Column:
    """UTC hour of day, 0 to 23."""
    return F.pmod(F.floor(F.unix_seconds(ts) / 3600), F.lit(24)).cast("int")


def iso_weekday(day: Column) -> Column:
    """ISO weekday of a date: 1 = Monday to 7 = Sunday."""
    return (F.pmod(F.dayofweek(day) + 5, F.lit(7)) + 1).cast("int")


def week_start(day: Column) -> Column:
    """The Monday starting the ISO week of a date."""
    return F.date_sub(day, F.pmod(F.dayofweek(day) + 5, F.lit(7)).cast("int"))


def month_start(day: Column) -> Column:
    """The first day of the month of a date."""
    return F.trunc(day, "month")


def seconds_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in seconds, as a double with microsecond precision."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)
