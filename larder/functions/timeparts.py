"""Time-of-day parsing and calendar keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# "H:M", "HH:MM" or "HH:MM:SS", optionally padded with white space.
_TIME_PATTERN = r"^\s*(\d{1,2}):(\d{1,2})(?::(\d{1,2}))?\s*$"


def clock_time(text: Column) -> Column:
    """Normalise a time of day to zero-padded 'HH:MM:SS'; null when unparseable or out of range."""
    h = F.regexp_extract(text, _TIME_PATTERN, 1)
    m = F.regexp_extract(text, _TIME_PATTERN, 2)
    s = F.regexp_extract(text, _TIME_PATTERN, 3)
    hi = F.when(h != "", h.cast("int"))
    mi = F.when(m != "", m.cast("int"))
    si = F.when(s != "", s.cast("int")).otherwise(F.when(h != "", F.lit(0)))
    valid = hi.isNotNull() & mi.isNotNull() & (hi < 24) & (mi < 60) & (si < 60)
    return F.when(valid, F.format_string("%02d:%02d:%02d", hi, mi, si))


def seconds_of_day(hhmmss: Column) -> Column:
    """Seconds since midnight of a canonical 'HH:MM:SS' string."""
    parts = F.split(hhmmss, ":")
    return (parts.getItem(0).cast("int") * 3600 + parts.getItem(1).cast("int") * 60
            + parts.getItem(2).cast("int"))


def at_time(day: Column, hhmmss: Column) -> Column:
    """Combine a date and a canonical 'HH:MM:SS' time into a timestamp without time zone."""
    parts = F.split(hhmmss, ":")
    return F.make_timestamp_ntz(F.year(day), F.month(day), F.dayofmonth(day), parts.getItem(0).cast("int"),
                                parts.getItem(1).cast("int"), parts.getItem(2).cast("int"))


def time_key(ts: Column) -> Column:
    """Integer hour key YYYYMMDDHH of a timestamp."""
    return (F.year(ts).cast("long") * 1000000 + F.month(ts) * 10000 + F.dayofmonth(ts) * 100 + F.hour(ts)).cast("long")


def month_name(ts_or_date: Column) -> Column:
    """English month name ('January')."""
    return F.date_format(ts_or_date, "MMMM")


def weekday_name(ts_or_date: Column) -> Column:
    """English weekday name ('Monday')."""
    return F.date_format(ts_or_date, "EEEE")


def iso_weekday(ts_or_date: Column) -> Column:
    """Weekday with Monday = 1 and Sunday = 7."""
    return F.weekday(ts_or_date) + 1
