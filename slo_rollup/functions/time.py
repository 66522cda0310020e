"""UTC calendar expressions on instants.

All are built from epoch arithmetic, so they give UTC hours, days and months
whatever ``spark.sql.session.timeZone`` is, and all stay inside whole-stage
codegen. A session in a zone with a half-hour offset would otherwise floor to
the wrong hour with ``date_trunc``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_MINUTE = 60_000_000
MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_to(ts: Column | str, micros: int) -> Column:
    """Floor an instant to a multiple of ``micros`` since the epoch."""
    m = F.unix_micros(_col(ts))
    return F.timestamp_micros(m - F.pmod(m, F.lit(micros)))


def hour_floor(ts: Column | str) -> Column:
    """Start of the UTC hour holding ``ts``."""
    return floor_to(ts, MICROS_PER_HOUR)


def five_minute_floor(ts: Column | str) -> Column:
    """Start of the 5-minute slot holding ``ts``."""
    return floor_to(ts, 5 * MICROS_PER_MINUTE)


def add_hours(ts: Column | str, hours: int | Column) -> Column:
    """``ts`` shifted by a whole number of hours."""
    n = hours if isinstance(hours, Column) else F.lit(hours)
    return F.timestamp_micros(F.unix_micros(_col(ts)) + n.cast("long") * F.lit(MICROS_PER_HOUR))


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Whole hours from ``start`` to ``end`` (floor division), as a long."""
    diff = F.unix_micros(_col(end)) - F.unix_micros(_col(start))
    return F.floor(diff / F.lit(MICROS_PER_HOUR)).cast("long")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Seconds from ``start`` to ``end`` as a double, microseconds kept."""
    return (F.unix_micros(_col(end)) - F.unix_micros(_col(start))) / F.lit(1_000_000.0)


def utc_day_number(ts: Column | str) -> Column:
    """Days since 1970-01-01 of the UTC date of ``ts``."""
    return F.floor(F.unix_micros(_col(ts)) / F.lit(MICROS_PER_DAY)).cast("int")


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of ``ts``."""
    return F.date_from_unix_date(utc_day_number(ts))


def hour_of_day(ts: Column | str) -> Column:
    """UTC hour of day, 0 to 23."""
    return F.pmod(F.floor(F.unix_micros(_col(ts)) / F.lit(MICROS_PER_HOUR)), F.lit(24)).cast("short")


def iso_weekday(ts: Column | str) -> Column:
    """UTC weekday, Monday 1 to Sunday 7 (1970-01-01 was a Thursday)."""
    return (F.pmod(utc_day_number(ts) + F.lit(3), F.lit(7)) + F.lit(1)).cast("short")


def year_month(ts: Column | str) -> Column:
    """UTC month as the integer yyyymm, the feature table's partition value."""
    d = utc_date(ts)
    return (F.year(d) * F.lit(100) + F.month(d)).cast("int")
