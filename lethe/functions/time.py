"""Time arithmetic for retention cutoffs.

A retention period of ``days`` means ``days`` x 86,400 seconds before the
run's instant ``as_of``: whole 24-hour days, never calendar days, so clock
changes and the session time zone play no part. Every expression here works
on microseconds or epoch seconds rather than on interval types, because
Spark adds day-time intervals in the session zone.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400
MICROS_PER_DAY = SECONDS_PER_DAY * 1_000_000

DEFAULT_AS_OF = datetime(2025, 1, 1, tzinfo=timezone.utc)

# The earliest instant a cutoff may take: 0001-01-01 00:00:00 UTC.
EARLIEST_INSTANT = datetime(1, 1, 1, tzinfo=timezone.utc)


def as_instant(value: datetime | str | None) -> datetime:
    """Normalize ``value`` to an aware UTC datetime; naive values are UTC."""
    if value is None:
        return DEFAULT_AS_OF
    if isinstance(value, str):
        value = datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        return value.replace(tzinfo=timezone.utc)
    return value.astimezone(timezone.utc)


def epoch_seconds(instant: datetime) -> int:
    """Whole epoch seconds of ``instant`` (rounded down)."""
    instant = as_instant(instant)
    delta = instant - datetime(1970, 1, 1, tzinfo=timezone.utc)
    return delta.days * SECONDS_PER_DAY + delta.seconds


def epoch_micros(instant: datetime) -> int:
    instant = as_instant(instant)
    delta = instant - datetime(1970, 1, 1, tzinfo=timezone.utc)
    return (delta.days * SECONDS_PER_DAY + delta.seconds) * 1_000_000 + delta.microseconds


def max_period_days(as_of: datetime) -> int:
    """Largest period whose cutoff does not precede year 1."""
    return (epoch_micros(as_of) - epoch_micros(EARLIEST_INSTANT)) // MICROS_PER_DAY


def cutoff_literal(as_of: datetime, days: int) -> Column:
    """The cutoff instant ``as_of - days`` as a literal, so scans can prune on it."""
    micros = epoch_micros(as_of) - int(days) * MICROS_PER_DAY
    return F.timestamp_micros(F.lit(micros))


def cutoff_epoch_literal(as_of: datetime, days: int) -> Column:
    return F.lit(epoch_seconds(as_of) - int(days) * SECONDS_PER_DAY)


def cutoff_column(as_of: datetime, days: Column) -> Column:
    """Per-row cutoff instant for a ``days`` column (validated periods only)."""
    micros = F.lit(epoch_micros(as_of)) - days.cast("long") * F.lit(MICROS_PER_DAY)
    return F.timestamp_micros(micros)


def cutoff_epoch_column(as_of: datetime, days: Column) -> Column:
    return F.lit(epoch_seconds(as_of)) - days.cast("long") * F.lit(SECONDS_PER_DAY)


def instant_minus_days(instant: Column, days: Column) -> Column:
    """``instant - days x 86,400 s`` for an instant column."""
    return F.timestamp_micros(F.unix_micros(instant) - days.cast("long") * F.lit(MICROS_PER_DAY))


def _whole(value: Column, unit: int) -> Column:
    """Times that ``unit`` fits into ``value``, rounded down, in integer arithmetic."""
    return F.call_function("div", value - F.pmod(value, F.lit(unit)), F.lit(unit)).cast("int")


def utc_day(instant: Column) -> Column:
    """UTC calendar date of an instant, independent of the session zone."""
    return F.date_from_unix_date(_whole(F.unix_micros(instant), MICROS_PER_DAY))


def utc_day_of_epoch(seconds: Column) -> Column:
    return F.date_from_unix_date(_whole(seconds, SECONDS_PER_DAY))


def age_days(instant: Column, as_of: datetime) -> Column:
    """Fractional age in days of an instant at ``as_of`` (negative in the future)."""
    return (F.lit(epoch_micros(as_of)) - F.unix_micros(instant)) / F.lit(float(MICROS_PER_DAY))


def age_days_of_epoch(seconds: Column, as_of: datetime) -> Column:
    return (F.lit(epoch_seconds(as_of)) - seconds) / F.lit(float(SECONDS_PER_DAY))
