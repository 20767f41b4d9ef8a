"""UTC calendar helpers that do not depend on the session time zone.

Dates, hours and weekdays are computed from epoch microseconds, so the result
is the same whatever ``spark.sql.session.timeZone`` is. Window bounds are
passed as timezone-aware literals, which keeps them pushable to Parquet.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def _unix_day(ts: Column) -> Column:
    return F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int")


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC."""
    return F.date_from_unix_date(_unix_day(ts))


def utc_hour(ts: Column) -> Column:
    """Hour 0..23 of a timestamp in UTC."""
    return F.pmod(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_HOUR)), F.lit(24)).cast("int")


def utc_weekday_sunday0(ts: Column) -> Column:
    """Weekday of a timestamp in UTC: 0 = Sunday .. 6 = Saturday (1970-01-01 was a Thursday)."""
    return F.pmod(_unix_day(ts) + F.lit(4), F.lit(7)).cast("int")


def utc_minute_text(ts: Column) -> Column:
    """'yyyy-MM-dd HH:mm' of a timestamp in UTC."""
    micros = F.unix_micros(ts)
    hh = F.pmod(F.floor(micros / F.lit(MICROS_PER_HOUR)), F.lit(24))
    mm = F.pmod(F.floor(micros / F.lit(60_000_000)), F.lit(60))
    return F.concat(
        F.date_format(utc_date(ts), "yyyy-MM-dd"),
        F.lit(" "),
        F.lpad(hh.cast("string"), 2, "0"),
        F.lit(":"),
        F.lpad(mm.cast("string"), 2, "0"),
    )


def utc_midnight(d: date) -> datetime:
    """00:00 UTC of a date as an aware datetime (a literal Spark can push down)."""
    return datetime(d.year, d.month, d.day, tzinfo=timezone.utc)


def day_after(d: date) -> date:
    return d + timedelta(days=1)


def as_date(value: date | str) -> date:
    if isinstance(value, datetime):
        return value.date()
    if isinstance(value, date):
        return value
    return date.fromisoformat(value)


def as_instant(value: date | str) -> datetime:
    """A moment as given, a date as its 00:00 UTC."""
    return value if isinstance(value, datetime) else utc_midnight(as_date(value))


def window_days(days: int | None) -> int:
    """Dashboard windows are 7 or 30 days; any other value means 7."""
    return days if days in (7, 30) else 7


def window_start(as_of: date, days: int | None) -> date:
    return as_of - timedelta(days=window_days(days) - 1)
