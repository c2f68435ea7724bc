"""Time expressions that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000
# Largest epoch-millisecond magnitude turned into a timestamp (about year 285,000).
_MAX_MILLIS = 9_000_000_000_000_000


def utc_day(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / _MICROS_PER_DAY).cast("int"))


def day_key(ts: Column | str) -> Column:
    """UTC day of a timestamp as 'yyyyMMdd' text (the daily partition key)."""
    return F.date_format(utc_day(ts), "yyyyMMdd")


def month_key(ts: Column | str) -> Column:
    """UTC month of a timestamp as 'yyyyMM' text (the monthly partition key)."""
    return F.date_format(utc_day(ts), "yyyyMM")


def seconds_to_timestamp(seconds: Column, unit: str) -> Column:
    """Float epoch seconds to a timestamp, truncated toward zero to ``unit``.

    ``unit`` is 'ms' or 'us'. NULL input, or a value out of range, gives NULL.
    """
    scale, make, most = ((1000.0, F.timestamp_millis, _MAX_MILLIS) if unit == "ms"
                         else (1_000_000.0, F.timestamp_micros, _MAX_MILLIS * 1000))
    scaled = seconds * F.lit(scale)
    ok = scaled.isNotNull() & (F.abs(scaled) < F.lit(float(most)))
    return F.when(ok, make(scaled.cast("bigint")))


def epoch() -> Column:
    return F.timestamp_micros(F.lit(0).cast("bigint"))


def day_of_year_timestamp(time_parts: Column) -> tuple[Column, Column]:
    """Timestamp from ``[year, day_of_year, second_of_day, nanosecond]``.

    UTC midnight of January 1 of the year, plus day_of_year - 1 days, plus the
    seconds, plus the nanoseconds truncated to milliseconds; offsets past the
    year roll forward. Returns ``(timestamp, usable)``: ``usable`` is false
    when the list is not four integers, holds a NULL or the year lies outside
    1970..9999, and the timestamp is then NULL.
    """
    def part(i: int) -> Column:
        return F.try_element_at(time_parts, F.lit(i))

    year, doy, sec, nano = part(1), part(2), part(3), part(4)
    usable = (
        time_parts.isNotNull()
        & (F.size(time_parts) == 4)
        & F.forall(time_parts, lambda x: x.isNotNull())
        & (year >= 1970) & (year <= 9999)
    )
    jan1 = F.unix_date(F.make_date(F.when(usable, year).cast("int"), F.lit(1), F.lit(1))).cast("bigint")
    days = F.try_subtract(F.try_add(jan1, doy), F.lit(1).cast("bigint"))
    millis = F.try_add(
        F.try_add(F.try_multiply(days, F.lit(86_400_000).cast("bigint")),
                  F.try_multiply(sec, F.lit(1000).cast("bigint"))),
        ((nano - nano % 1_000_000) / 1_000_000).cast("bigint"),
    )
    in_range = millis.isNotNull() & (F.abs(millis) < F.lit(_MAX_MILLIS))
    return F.when(usable & in_range, F.timestamp_millis(millis)), usable
