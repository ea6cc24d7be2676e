"""Column expressions. All are built from Spark SQL functions and run inside
whole-stage code generation; none is a Python UDF."""

from ledgerline.functions.jsonvalues import (
    STRICT_JSON_OPTIONS, json_as_int, json_as_text, json_kind, payload_text)
from ledgerline.functions.money import line_amount
from ledgerline.functions.times import (
    floor_time, format_iso_timestamp, parse_order_time, utc_day, week_start)

__all__ = [
    "STRICT_JSON_OPTIONS", "json_as_int", "json_as_text", "json_kind", "payload_text",
    "line_amount", "floor_time", "format_iso_timestamp", "parse_order_time", "utc_day",
    "week_start",
]
