"""Date, time and duration column functions on naive (NTZ) timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ntz(text: str) -> Column:
    """A naive timestamp literal, such as ``ntz('2024-12-01 00:00:00')``."""
    return F.lit(text).cast("timestamp_ntz")


def month_range(month_start: str) -> tuple[Column, Column]:
    """[start, start + 1 month) as naive timestamp literals."""
    start = F.to_date(F.lit(month_start))
    return start.cast("timestamp_ntz"), F.add_months(start, 1).cast("timestamp_ntz")


def in_range(ts: Column, start: Column, end: Column) -> Column:
    """start <= ts < end (half-open, unlike ``between``)."""
    return (ts >= start) & (ts < end)


def weekday0(ts: Column) -> Column:
    """Monday 0 .. Sunday 6."""
    return F.weekday(ts)


def iso_weekday(ts: Column) -> Column:
    """Monday 1 .. Sunday 7."""
    return F.weekday(ts) + 1


def iso_year(ts: Column) -> Column:
    """ISO-8601 week-numbering year (2024-12-30 belongs to 2025)."""
    return F.extract(F.lit("YEAROFWEEK"), ts)


def iso_week(ts: Column) -> Column:
    return F.weekofyear(ts)


def seconds_between(start: Column, end: Column) -> Column:
    """Whole seconds from ``start`` to ``end`` (negative when ``end`` is earlier)."""
    return (end - start).cast("interval second").cast("long")


def split_days_seconds(total_seconds: Column) -> tuple[Column, Column]:
    """(days, seconds) with seconds in 0..86399; only days go negative."""
    days = F.floor(total_seconds / 86400).cast("long")
    return days, (total_seconds - days * 86400).cast("long")


def hms_text(total_seconds: Column) -> Column:
    """HH:MM:SS for non-negative seconds, hours may exceed 24; NULL when negative."""
    h = F.floor(total_seconds / 3600)
    m = F.floor(F.pmod(total_seconds, F.lit(3600)) / 60)
    s = F.pmod(total_seconds, F.lit(60))
    text = F.format_string("%02d:%02d:%02d", h.cast("long"), m.cast("long"), s.cast("long"))
    return F.when(total_seconds >= 0, text)


def parse_timestamp(text: Column, pattern: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Naive timestamp from text; NULL when the text does not match ``pattern``."""
    # Read as UTC and counted from the epoch, so that no session time zone moves it.
    read = F.try_to_timestamp(F.concat(text, F.lit(" +00:00")), F.lit(f"{pattern} XXX"))
    return ntz("1970-01-01 00:00:00") + F.make_dt_interval(secs=F.unix_micros(read).cast("decimal(20,0)") / 1_000_000)


def parse_date(text: Column, pattern: str = "yyyyMMdd") -> Column:
    """Date from compact or other patterned text (such as '20240430')."""
    return F.to_date(F.try_to_timestamp(text, F.lit(pattern)))


def make_datetime(year, month, day, hour=0, minute=0, second=0) -> Column:
    """A naive timestamp from its parts (columns or numbers)."""
    parts = [v if isinstance(v, Column) else F.lit(v) for v in (year, month, day, hour, minute, second)]
    return F.make_timestamp_ntz(*parts)


def truncate(ts: Column, unit: str) -> Column:
    """Naive timestamp truncated to 'second', 'minute', 'hour', 'day' or 'month'."""
    if unit == "month":
        return F.trunc(F.to_date(ts), "month").cast("timestamp_ntz")
    day = F.to_date(ts).cast("timestamp_ntz")
    parts = {"day": (), "hour": ("hours",), "minute": ("hours", "mins"), "second": ("hours", "mins", "secs")}[unit]
    values = {"hours": F.hour(ts), "mins": F.minute(ts), "secs": F.second(ts).cast("decimal(18,6)")}
    return day + F.make_dt_interval(**{k: values[k] for k in parts}) if parts else day


def month_period(ts: Column) -> Column:
    """The monthly period of a timestamp as the first day of its month."""
    return F.trunc(F.to_date(ts), "month")
