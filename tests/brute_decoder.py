"""A plain-Python statement of the decoding rules, used to check the Spark
decoder record by record."""

from __future__ import annotations

import json
import math
from decimal import Decimal

INT_MIN, INT_MAX = -2**31, 2**31 - 1
WS = " \t\n\r"


def java_double_text(d: float) -> str:
    """Java's Double.toString for a finite or infinite double."""
    if math.isnan(d):
        return "NaN"
    if math.isinf(d):
        return "Infinity" if d > 0 else "-Infinity"
    if d == 0:
        return "-0.0" if math.copysign(1.0, d) < 0 else "0.0"
    sign = "-" if d < 0 else ""
    t = Decimal(repr(abs(d))).as_tuple()
    digits = "".join(map(str, t.digits)).rstrip("0") or "0"
    exp10 = len(t.digits) + t.exponent - 1  # position of the first digit
    if 1e-3 <= abs(d) < 1e7:
        if exp10 >= 0:
            whole = digits[:exp10 + 1].ljust(exp10 + 1, "0")
            frac = digits[exp10 + 1:] or "0"
        else:
            whole = "0"
            frac = "0" * (-exp10 - 1) + digits
        return f"{sign}{whole}.{frac}"
    return f"{sign}{digits[0]}.{digits[1:] or '0'}E{exp10}"


def _trunc_clamp(d: float) -> int:
    if math.isnan(d):
        return 0
    if d >= INT_MAX:
        return INT_MAX
    if d <= INT_MIN:
        return INT_MIN
    return int(d)


def _low32(i: int) -> int:
    i &= 0xFFFFFFFF
    return i - 2**32 if i >= 2**31 else i


def _java_parse_double(s: str) -> float | None:
    t = s.strip()
    if t in ("NaN", "+NaN", "-NaN"):
        return math.nan
    if t in ("Infinity", "+Infinity"):
        return math.inf
    if t == "-Infinity":
        return -math.inf
    body = t[1:] if t[:1] in "+-" else t
    if not body or not all(c in "0123456789.eE+-dDfF" for c in body):
        return None
    if body[-1] in "dDfF":
        t = t[:-1]
    try:
        return float(t)
    except ValueError:
        return None


def text_to_int(s: str) -> int:
    s = s.strip("".join(chr(c) for c in range(0x21)))
    if not s:
        return 0
    if s[0] == "+":
        s = s[1:]
    body = s[1:] if s[:1] == "-" else s
    if body and body.isascii() and body.isdigit():
        v = int(s)
        return v if INT_MIN <= v <= INT_MAX else 0
    d = _java_parse_double(s)
    return 0 if d is None else _trunc_clamp(d)


def as_int(v) -> int:
    if v is None:
        return 0
    if isinstance(v, bool):
        return int(v)
    if isinstance(v, int):
        return _low32(v)
    if isinstance(v, float):
        return _trunc_clamp(v)
    if isinstance(v, str):
        return text_to_int(v)
    return 0


def as_text(v) -> str:
    if v is None:
        return "null"
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, int):
        return str(v)
    if isinstance(v, float):
        return java_double_text(v)
    if isinstance(v, str):
        return v
    return ""


def _no_constants(name):
    raise ValueError(f"non-numeric number {name}")


def decode(text: str | None, fields: list[tuple[str, str]]):
    """("ok", values) or ("reject", reason) for one payload text."""
    if text is None or text.strip(WS) == "":
        return "reject", "empty"
    start = len(text) - len(text.lstrip(WS))
    decoder = json.JSONDecoder(parse_constant=_no_constants)
    try:
        value, _ = decoder.raw_decode(text, start)
    except ValueError:
        return "reject", "invalid_json"
    if not isinstance(value, dict):
        return "reject", "not_object"
    if any(name not in value for name, _ in fields):
        return "reject", "missing_field"
    out = []
    for name, kind in fields:
        out.append(as_int(value[name]) if kind == "int" else as_text(value[name]))
    return "ok", tuple(out)
