"""Time parsing and formatting.  All text times are UTC wall-clock times."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

TEXT_FORMAT = "yyyy-MM-dd HH:mm:ss"
# Exactly yyyy-MM-dd HH:mm:ss with ASCII digits and nothing around it.
_TEXT_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
# ISO form yyyy-MM-ddTHH:mm:ss.SSSZ with literal T and Z.
_ISO_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z\z"

MICROS_PER_SECOND = 1_000_000
# Epoch seconds whose microsecond value stays inside 64 bits (about +-292,000 years).
_MAX_EPOCH_SECONDS = 9_000_000_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_timestamp(text: Column | str) -> Column:
    """Timestamp from exactly ``yyyy-MM-dd HH:mm:ss`` (zero padded, a real
    calendar date, hour 00-23), read in the session zone (UTC); else null."""
    t = _col(text)
    return F.when(t.rlike(_TEXT_SHAPE), F.try_to_timestamp(t, F.lit(TEXT_FORMAT)))


def is_iso_millis(text: Column | str) -> Column:
    """True when the text has the ISO shape ``yyyy-MM-ddTHH:mm:ss.SSSZ``."""
    return F.coalesce(_col(text).rlike(_ISO_SHAPE), F.lit(False))


def iso_to_text(text: Column | str) -> Column:
    """Rewrite ``yyyy-MM-ddTHH:mm:ss.SSSZ`` as ``yyyy-MM-dd HH:mm:ss``: the
    milliseconds are dropped and 'Z' is a literal, so there is no zone shift.
    Other text is returned unchanged."""
    t = _col(text)
    return F.when(is_iso_millis(t),
                  F.concat(F.substring(t, 1, 10), F.lit(" "), F.substring(t, 12, 8))).otherwise(t)


def seconds_to_timestamp(seconds: Column | str) -> Column:
    """Timestamp from epoch seconds; null when the value is outside the
    timestamp range instead of failing the job."""
    s = _col(seconds)
    return F.when(F.abs(s) <= _MAX_EPOCH_SECONDS, F.timestamp_seconds(s))


def seconds_to_micros(seconds: Column | str) -> Column:
    """Epoch microseconds from epoch seconds, null outside the timestamp range."""
    s = _col(seconds)
    return F.when(F.abs(s) <= _MAX_EPOCH_SECONDS, s * F.lit(MICROS_PER_SECOND))


def floor_micros(micros: Column, size_micros: int) -> Column:
    """Start of the epoch-aligned window of ``size_micros`` holding ``micros``."""
    return micros - F.pmod(micros, F.lit(size_micros))


def window_start(ts: Column | str, size_micros: int) -> Column:
    """Start of the epoch-aligned tumbling window of a timestamp."""
    return F.timestamp_micros(floor_micros(F.unix_micros(_col(ts)), size_micros))


def format_text(ts: Column | str) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss`` in the session zone (UTC)."""
    return F.date_format(_col(ts), TEXT_FORMAT)


def whole_minutes_between(start: Column, end: Column) -> Column:
    """Whole minutes of ``end - start``, truncated toward zero (-90 s is -1)."""
    diff = F.unix_seconds(end) - F.unix_seconds(start)
    return F.when(diff >= 0, F.floor(diff / 60)).otherwise(-F.floor(-diff / 60)).cast("bigint")


def parse_interval(text: str) -> int:
    """Microseconds of a duration such as '3 seconds', '5 s', '4000 ms' or '1 hour'."""
    units = {
        "us": 1, "microsecond": 1, "microseconds": 1,
        "ms": 1_000, "millisecond": 1_000, "milliseconds": 1_000,
        "s": 1_000_000, "sec": 1_000_000, "second": 1_000_000, "seconds": 1_000_000,
        "m": 60_000_000, "min": 60_000_000, "minute": 60_000_000, "minutes": 60_000_000,
        "h": 3_600_000_000, "hour": 3_600_000_000, "hours": 3_600_000_000,
        "d": 86_400_000_000, "day": 86_400_000_000, "days": 86_400_000_000,
    }
    number, unit = text.strip().split(None, 1) if " " in text.strip() else (text.strip(), "s")
    return int(float(number) * units[unit.strip().lower()])
