"""Time parsing and rendering that does not depend on the session time zone.

Instants are TIMESTAMP columns.  Wall clocks are TIMESTAMP_NTZ columns and are
rendered from their fields, because ``date_format`` would pass them through
the session zone and shift times that fall in its daylight-saving gaps.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_ZONE = "Asia/Shanghai"

_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"

# Local GPS time: yyyy-MM-dd HH:mm:ss, fields possibly unpadded, anything
# after the seconds ignored.
_LOCAL_PARTS = r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2}) ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})"

# Notification time: yyyy-MM-dd'T'HH:mm:ss.SSS then Z or +HH:MM / -HH:MM.
ISO_OFFSET_TEXT = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}(Z|[+-][0-9]{2}:[0-9]{2})\z"

# The calendar repeats every 400 years, weekdays included.
CYCLE_YEARS = 400
CYCLE_MILLIS = 146_097 * 86_400_000

# A decimal integer with optional sign, nothing else.
DECIMAL_INTEGER = r"\A[+-]?[0-9]+\z"


def local_text_to_instant(text: Column, zone: str = DEFAULT_ZONE) -> Column:
    """Read lenient local ``yyyy-MM-dd HH:mm:ss`` text in ``zone`` as an instant.

    Null for text that does not start with a date and time, and for
    impossible dates and times (February 29 of a common year, hour 24).
    """
    parts = [F.regexp_extract(text, _LOCAL_PARTS, i) for i in range(1, 7)]
    padded = F.concat(
        parts[0], F.lit("-"), F.lpad(parts[1], 2, "0"), F.lit("-"), F.lpad(parts[2], 2, "0"),
        F.lit(" "), F.lpad(parts[3], 2, "0"), F.lit(":"), F.lpad(parts[4], 2, "0"),
        F.lit(":"), F.lpad(parts[5], 2, "0"), F.lit(" " + zone))
    return F.when(text.rlike(_LOCAL_PARTS),
                  F.try_to_timestamp(padded, F.lit("yyyy-MM-dd HH:mm:ss VV")))


def iso_text_to_instant(text: Column) -> Column:
    """Read strict ``yyyy-MM-dd'T'HH:mm:ss.SSS`` + ``Z``/offset text; null otherwise."""
    return F.when(text.rlike(ISO_OFFSET_TEXT),
                  F.try_to_timestamp(text, F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSXXX")))


def epoch_millis(text: Column) -> Column:
    """Read epoch-millisecond text: any 64-bit decimal integer; null otherwise."""
    return F.when(text.rlike(DECIMAL_INTEGER), text.try_cast("bigint"))


def utc_wall_clock(instant: Column) -> Column:
    """The UTC wall clock of an instant, as TIMESTAMP_NTZ."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), F.expr(_EPOCH_NTZ))


def wall_clock(instant: Column, zone: str = DEFAULT_ZONE) -> Column:
    """The wall clock of an instant in ``zone``, as TIMESTAMP_NTZ."""
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_wall_clock(instant))


def wall_clock_to_instant(clock: Column, zone: str = DEFAULT_ZONE) -> Column:
    """The instant at which ``zone`` shows the wall clock ``clock``."""
    utc = F.convert_timezone(F.lit(zone), F.lit("UTC"), clock)
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", F.expr(_EPOCH_NTZ), utc))


def _padded(value: Column, width: int) -> Column:
    """At least ``width`` digits; longer values, such as five-digit years, stay whole."""
    text = value.cast("string")
    return F.lpad(text, F.greatest(F.length(text), F.lit(width)), "0")


def format_clock(clock: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text of a wall clock; null for null."""
    return F.concat(_padded(F.year(clock), 4), F.lit("-"), _padded(F.month(clock), 2), F.lit("-"),
                    _padded(F.dayofmonth(clock), 2), F.lit(" "), _padded(F.hour(clock), 2), F.lit(":"),
                    _padded(F.minute(clock), 2), F.lit(":"), _padded(F.second(clock), 2))


def format_day(clock: Column) -> Column:
    """``yyyy-MM-dd`` text of a wall clock; null for null."""
    return F.concat(_padded(F.year(clock), 4), F.lit("-"), _padded(F.month(clock), 2), F.lit("-"),
                    _padded(F.dayofmonth(clock), 2))


def format_utc_clock(clock: Column) -> Column:
    """``yyyy-MM-dd'T'HH:mm:ss.SSS'Z'`` text of a UTC wall clock; null for null."""
    millis = F.timestamp_diff("MILLISECOND", F.date_trunc("second", clock), clock)
    return F.concat(_padded(F.year(clock), 4), F.lit("-"), _padded(F.month(clock), 2), F.lit("-"),
                    _padded(F.dayofmonth(clock), 2), F.lit("T"), _padded(F.hour(clock), 2), F.lit(":"),
                    _padded(F.minute(clock), 2), F.lit(":"), _padded(F.second(clock), 2), F.lit("."),
                    _padded(millis, 3), F.lit("Z"))


def format_utc_iso(instant: Column) -> Column:
    """``yyyy-MM-dd'T'HH:mm:ss.SSS'Z'`` text of an instant in UTC; null for null."""
    return format_utc_clock(utc_wall_clock(instant))


def local_day(instant: Column, zone: str = DEFAULT_ZONE) -> Column:
    """The calendar day of an instant in ``zone`` as ``yyyy-MM-dd`` text."""
    return format_day(wall_clock(instant, zone))


def local_day_of_millis(millis: Column, zone: str = DEFAULT_ZONE) -> Column:
    """The calendar day in ``zone`` of any 64-bit number of epoch milliseconds.

    Timestamps end about 292,000 years from 1970.  Times far from today are
    moved by whole 400-year cycles, which change nothing but the year.
    """
    whole = F.call_function("div", millis, F.lit(CYCLE_MILLIS))
    # Moved times stay outside the years whose zone rules are history.
    cycles = F.when(whole > 0, whole - 1).when(whole < 0, whole + 1).otherwise(F.lit(0))
    clock = wall_clock(F.timestamp_millis(millis - cycles * CYCLE_MILLIS), zone)
    return F.format_string("%04d-%02d-%02d", F.year(clock) + cycles * CYCLE_YEARS, F.month(clock), F.dayofmonth(clock))
