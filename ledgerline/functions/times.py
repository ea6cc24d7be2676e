"""Order-time parsing, flooring and formatting.

Order times arrive as text. The accepted form is ISO-8601 with a leading
calendar date: ``YYYY-MM-DD`` alone (midnight), or followed by ``T``,
``hh:mm:ss``, an optional fraction of up to six digits and an optional ``Z``
or ``±hh:mm`` offset. Text without an offset is UTC. Everything else (a space
instead of ``T``, a time alone, epoch numbers, impossible dates, ``null``,
empty text) has no order time and parses to NULL.

Floors and dates are computed on epoch microseconds, so they are UTC whatever
the session time zone is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The accepted order-time text, anchored at both ends: years 0001-9999, hours
# 00-23, minutes and seconds 00-59, offsets up to 18 hours (the range of a
# zone offset). Day and month validity is left to the parser.
ORDER_TIME_PATTERN = (r"^(000[1-9]|00[1-9][0-9]|0[1-9][0-9]{2}|[1-9][0-9]{3})-[0-9]{2}-[0-9]{2}"
                      r"(T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?"
                      r"(Z|[+-](0[0-9]|1[0-7]):[0-5][0-9]|[+-]18:00)?)?\z")

_MICROS = {"second": 1_000_000, "minute": 60_000_000, "hour": 3_600_000_000,
           "day": 86_400_000_000}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_order_time(text: Column | str = "order_date") -> Column:
    """Order-time text to a TIMESTAMP instant, NULL when it is not readable."""
    s = _col(text)
    has_zone = s.rlike(r"(Z|[+-][0-9]{2}:[0-9]{2})\z")
    is_date = s.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z")
    explicit = (F.when(is_date, F.concat(s, F.lit("T00:00:00Z")))
                .when(has_zone, s)
                .otherwise(F.concat(s, F.lit("Z"))))
    return F.when(s.rlike(ORDER_TIME_PATTERN), F.try_to_timestamp(explicit))


def floor_time(ts: Column | str, unit: str) -> Column:
    """Floor a timestamp to a whole second, minute, hour or UTC day (never rounds)."""
    step = _MICROS[unit]
    us = F.unix_micros(_col(ts))
    return F.timestamp_micros(us - F.pmod(us, F.lit(step)))


def utc_day(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / _MICROS["day"]).cast("int"))


def week_start(day: Column | str) -> Column:
    """The Monday that starts the week of a date (1970-01-01 was a Thursday)."""
    d = F.unix_date(_col(day))
    return F.date_from_unix_date(d - F.pmod(d + 3, F.lit(7)))


def format_iso_timestamp(ts: Column | str) -> Column:
    """A timestamp as ``yyyy-MM-ddTHH:mm:ss.ffffff`` in UTC, without the fraction
    when it is zero; the form the order producer writes. Needs a UTC session."""
    text = F.date_format(_col(ts), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
    return F.regexp_replace(text, r"\.000000$", "")
