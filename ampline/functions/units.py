"""Scalar column functions: id namespaces, energy units and UTC calendar fields.

Calendar fields are computed from epoch milliseconds with integer arithmetic,
so they are UTC whatever the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000
MS_PER_HOUR = 3_600_000


def prefix_id(prefix: str, id_col: Column) -> Column:
    """Put a provider namespace on an id; a null id becomes ``<prefix>null``."""
    return F.concat(F.lit(prefix), F.coalesce(id_col, F.lit("null")))


def wh_to_kwh(wh: Column) -> Column:
    """Watt-hours to kilowatt-hours, divided and rounded in 32-bit float."""
    return (wh.cast("float") / F.lit(1000.0)).cast("float")


def utc_day(epoch_ms: Column) -> Column:
    """UTC calendar date of an instant in epoch milliseconds; null for instants beyond the calendar."""
    return F.date_from_unix_date(F.floor(epoch_ms / F.lit(MS_PER_DAY)).try_cast("int"))


def utc_day_of_timestamp(ts: Column) -> Column:
    """UTC calendar date of a timestamp column."""
    return utc_day(F.unix_millis(ts))


def utc_hour(epoch_ms: Column) -> Column:
    """UTC hour of day, 0 to 23."""
    return F.pmod(F.floor(epoch_ms / F.lit(MS_PER_HOUR)), F.lit(24)).cast("int")


def utc_weekday(epoch_ms: Column) -> Column:
    """ISO weekday in UTC: 1 is Monday and 7 is Sunday (1970-01-01 was a Thursday)."""
    days = F.floor(epoch_ms / F.lit(MS_PER_DAY))
    return (F.pmod(days + F.lit(3), F.lit(7)) + F.lit(1)).cast("int")


def utc_instant(text: str) -> Column:
    """A literal UTC instant, such as ``2026-02-01T00:00:00Z``, as a timestamp."""
    return F.to_timestamp(F.lit(text.replace("Z", "+00:00")))
