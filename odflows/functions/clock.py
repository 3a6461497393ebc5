"""Time formatting that does not depend on the session time zone.

Instants are reduced to epoch microseconds, shifted by a fixed offset, and
formatted through the epoch day, so the same instant always gives the same text.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

IST_OFFSET_SECONDS = 5 * 3600 + 30 * 60  # the dashboard's fixed +05:30 offset
_DAY_US = 86_400_000_000

DEFAULT_AS_OF = datetime(2026, 8, 22, 20, 46, tzinfo=timezone.utc)


def as_of_literal(as_of: datetime | None) -> Column:
    """A TIMESTAMP literal for an aware datetime (naive values are read as UTC)."""
    value = as_of or DEFAULT_AS_OF
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    micros = int(value.timestamp()) * 1_000_000 + value.microsecond
    return F.timestamp_micros(F.lit(micros))


def _local_micros(ts: Column, offset_seconds: int) -> Column:
    return F.unix_micros(ts) + F.lit(offset_seconds * 1_000_000)


def local_date(ts: Column, offset_seconds: int = IST_OFFSET_SECONDS) -> Column:
    """Calendar date of an instant at a fixed offset."""
    days = F.floor(_local_micros(ts, offset_seconds) / F.lit(_DAY_US)).cast("int")
    return F.date_from_unix_date(days)


def _time_of_day(ts: Column, offset_seconds: int) -> tuple[Column, Column, Column, Column]:
    local = _local_micros(ts, offset_seconds)
    us = F.pmod(local, F.lit(_DAY_US))
    hour = F.floor(us / F.lit(3_600_000_000))
    minute = F.floor(F.pmod(us, F.lit(3_600_000_000)) / F.lit(60_000_000))
    second = F.floor(F.pmod(us, F.lit(60_000_000)) / F.lit(1_000_000))
    micro = F.pmod(us, F.lit(1_000_000))
    return hour, minute, second, micro


def _pad(c: Column, n: int) -> Column:
    return F.lpad(c.cast("bigint").cast("string"), n, "0")


def stamp_text(ts: Column, offset_seconds: int = IST_OFFSET_SECONDS) -> Column:
    """'23 Aug 2026, 02:16 IST' for 2026-08-22 20:46 UTC."""
    hour, minute, _, _ = _time_of_day(ts, offset_seconds)
    return F.concat(F.date_format(local_date(ts, offset_seconds), "dd MMM yyyy"), F.lit(", "),
                    _pad(hour, 2), F.lit(":"), _pad(minute, 2), F.lit(" IST"))


def badge_date_text(ts: Column, offset_seconds: int = IST_OFFSET_SECONDS) -> Column:
    """'23 Aug 2026': the local date of the stamp."""
    return F.date_format(local_date(ts, offset_seconds), "dd MMM yyyy")


def utc_iso_text(ts: Column) -> Column:
    """'yyyy-MM-ddTHH:mm:ss.SSSSSS' in UTC."""
    hour, minute, second, micro = _time_of_day(ts, 0)
    return F.concat(F.date_format(local_date(ts, 0), "yyyy-MM-dd"), F.lit("T"),
                    _pad(hour, 2), F.lit(":"), _pad(minute, 2), F.lit(":"), _pad(second, 2),
                    F.lit("."), _pad(micro, 6))
