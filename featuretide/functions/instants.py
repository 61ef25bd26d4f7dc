"""UTC time arithmetic, parsing and formatting.

Spark's datetime functions depend on the session time zone. These helpers use microseconds since the epoch
instead, so a job gives the same result in any session.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MILLISECOND = timedelta(milliseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_HOUR_MINUTE = r"(?:[01]\d|2[0-3]):[0-5]\d"
_STRICT_UTC = rf"\A{_DATE}T{_HOUR_MINUTE}:[0-5]\d(?:\.\d{{1,9}})?Z\z"
_ANY_ZONE = rf"\A{_DATE}[T ]{_HOUR_MINUTE}:[0-5]\d(?:\.\d+)?(?:Z|[+-]{_HOUR_MINUTE})?\z"


def to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def format_interval(duration: timedelta) -> str:
    """Format a duration as an interval string for `window`, `withWatermark` and triggers."""
    return f"{to_micros(duration)} microseconds"


def floor_divide(dividend: Column, divisor: int) -> Column:
    """Divide integers, rounding toward negative infinity."""
    return F.call_function(
        "div", dividend - F.pmod(dividend, F.lit(divisor)), F.lit(divisor)
    )


def shift_timestamp(timestamp: Column | str, offset: timedelta) -> Column:
    return F.timestamp_micros(F.unix_micros(timestamp) + to_micros(offset))


def floor_timestamp(timestamp: Column | str, step: timedelta) -> Column:
    """Round `timestamp` down to a multiple of `step` since the epoch."""
    epoch_micros = F.unix_micros(timestamp)
    return F.timestamp_micros(
        epoch_micros - F.pmod(epoch_micros, F.lit(to_micros(step)))
    )


def micros_between(start: Column | str, end: Column | str) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)


def millis_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time in milliseconds, rounded down."""
    return floor_divide(micros_between(start, end), 1000)


def lag_millis(watermark: Column | str, now: Column | str) -> Column:
    """Return the watermark lag in milliseconds, or 0 if the watermark is null or ahead of `now`."""
    return F.greatest(millis_between(watermark, now), F.lit(0))


def freshness_millis(computed_at: Column | str, now: Column | str) -> Column:
    """Return a value's age in milliseconds to two decimal places; negative if `computed_at` is after `now`."""
    return (micros_between(computed_at, now).cast("decimal(20,0)") / 1000).cast(
        "decimal(20,2)"
    )


def utc_date(timestamp: Column | str) -> Column:
    return F.date_from_unix_date(
        floor_divide(F.unix_micros(timestamp), to_micros(DAY)).cast("int")
    )


def parse_strict_utc(text: Column) -> Column:
    """Parse 'YYYY-MM-DDTHH:MM:SS[.fffffffff]Z', truncating to microseconds; return null for anything else."""
    return F.when(text.rlike(_STRICT_UTC), text.try_cast("timestamp"))


def parse_any_zone(text: Column) -> Column:
    """Parse a 'T'- or space-separated timestamp with an optional 'Z' or offset (default UTC); null if invalid."""
    sign = F.substring(text, -6, 1)
    minutes = F.substring(text, -5, 2).try_cast("long") * 60 + F.substring(
        text, -2, 2
    ).try_cast("long")
    offset = F.when(sign == "-", -minutes).otherwise(minutes) * to_micros(MINUTE)
    local_time = _parse_as_utc(F.left(text, F.length(text) - 6))
    timestamp = (
        F.when(text.endswith("Z"), text.try_cast("timestamp"))
        .when(
            sign.isin("+", "-"), F.timestamp_micros(F.unix_micros(local_time) - offset)
        )
        .otherwise(_parse_as_utc(text))
    )
    return F.when(text.rlike(_ANY_ZONE), timestamp)


def format_iso(timestamp: Column | str, pad_whole_seconds: bool = True) -> Column:
    """Format as 'YYYY-MM-DDTHH:MM:SS.ffffffZ', omitting a zero fraction if `pad_whole_seconds` is false."""
    fraction = F.pmod(F.unix_micros(timestamp), F.lit(to_micros(SECOND)))
    digits = F.concat(F.lit("."), F.lpad(fraction.cast("string"), 6, "0"))
    if not pad_whole_seconds:
        digits = F.when(fraction == 0, "").otherwise(digits)
    return F.concat(
        F.replace(_format_utc_seconds(timestamp), F.lit(" "), F.lit("T")),
        digits,
        F.lit("Z"),
    )


def format_time_of_day(timestamp: Column | str) -> Column:
    """Format as 'HH:MM:SS' in UTC."""
    return F.right(_format_utc_seconds(timestamp), F.lit(8))


def _parse_as_utc(local_time: Column) -> Column:
    return F.concat(local_time, F.lit("Z")).try_cast("timestamp")


def _format_utc_seconds(timestamp: Column | str) -> Column:
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_add("SECOND", F.unix_seconds(timestamp), epoch).cast("string")
