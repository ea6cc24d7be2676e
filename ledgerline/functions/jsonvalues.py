"""Lenient JSON field coercion, as the ingest has always decoded messages.

A message is parsed with strict JSON rules (double quotes only, no NaN or
Infinity, no comments). Each field is read as a VARIANT so that an absent
member (SQL NULL) can be told apart from a JSON ``null`` (a variant null), and
is then coerced to the column's kind:

=====================  ===============================  ==========================
JSON value             int column                       text column
=====================  ===============================  ==========================
null                   0                                ``"null"``
integer                its low 32 bits                  its digits
fraction or exponent   truncated toward 0, clamped      Java double text (``1000.0``)
true / false           1 / 0                            ``"true"`` / ``"false"``
string                 trimmed and read as a number     itself
array or object        0                                ``""``
=====================  ===============================  ==========================

A string is read as an integer when it is all digits (after trimming control
characters and spaces and dropping one leading ``+``); an integer beyond 32
bits then gives 0. Otherwise it is read as a double and truncated and clamped;
text that is no number gives 0.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INT_MIN = -2147483648
INT_MAX = 2147483647

# Parser options for strict JSON; the remaining strictness options
# (unquoted names, comments, leading zeros, control characters) are off by default.
STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}


def payload_text(value: Column | str = "value") -> Column:
    """Message bytes as UTF-8 text; invalid byte sequences become U+FFFD."""
    v = F.col(value) if isinstance(value, str) else value
    return F.make_valid_utf8(v.cast("string"))


def json_kind(v: Column, literal: Column, type_name: Column | None = None) -> Column:
    """The JSON type of a variant: null, boolean, integer, number, string, array
    or object; SQL NULL when the member is absent.

    A variant keeps only integers of up to 64 bits as they were written. For any
    other number, ``literal`` (the same member read as a STRING) tells a wide
    integer from a fraction; it may be NULL elsewhere. ``type_name`` may pass a
    precomputed ``schema_of_variant(v)``.
    """
    t = F.schema_of_variant(v) if type_name is None else type_name
    return (F.when(v.isNull(), F.lit(None).cast("string"))
            .when(t == "VOID", F.lit("null"))
            .when(t == "BOOLEAN", F.lit("boolean"))
            .when(t == "BIGINT", F.lit("integer"))
            .when(t == "STRING", F.lit("string"))
            .when(t.startswith("ARRAY"), F.lit("array"))
            .when(t.startswith("OBJECT"), F.lit("object"))
            .when(literal.rlike("^-?[0-9]+$"), F.lit("integer"))
            .otherwise(F.lit("number")))


def _truncate_clamp(d: Column) -> Column:
    """Double to INT: truncate toward zero, clamp to the INT range, NaN to 0."""
    return (F.when(d.isNull(), F.lit(None).cast("int"))
            .when(F.isnan(d), F.lit(0))
            .when(d >= INT_MAX, F.lit(INT_MAX))
            .when(d <= INT_MIN, F.lit(INT_MIN))
            .otherwise(d.cast("int")))


def _low_32_bits(x: Column) -> Column:
    """The low 32 bits of a BIGINT, read as a signed INT."""
    return F.shiftright(F.shiftleft(x, 32), 32).cast("int")


def _low_32_bits_of_digits(digits: Column) -> Column:
    """The low 32 bits of an integer of any width, read as a signed INT. As 2^32
    divides 10^32, they depend on the last 32 digits alone."""
    last = F.regexp_replace(digits, "^(-?)[0-9]*?([0-9]{1,32})$", "$1$2").try_cast("decimal(38,0)")
    m = F.pmod(last, F.lit(4294967296).cast("decimal(38,0)")).cast("bigint")
    return F.when(m >= 2147483648, m - 4294967296).otherwise(m).cast("int")


def java_trim(s: Column) -> Column:
    """Drop leading and trailing characters up to U+0020, as Java's trim does."""
    return F.regexp_replace(s, r"^[\x00-\x20]+|[\x00-\x20]+$", "")


def drop_plus(s: Column) -> Column:
    """Drop one leading ``+``."""
    return F.when(s.startswith("+"), F.substring(s, 2, 1 << 30)).otherwise(s)


def number_text_to_int(unsigned: Column) -> Column:
    """A trimmed, plus-stripped string to INT: all digits read exactly (0 when
    beyond 32 bits), anything else read as a double, truncated and clamped
    (0 when it is no number)."""
    all_digits = unsigned.rlike(r"^-?[0-9]+$")
    # Spark also reads inf/infinity/nan in any case; Java reads only these spellings.
    odd_special = (unsigned.rlike(r"(?i)^[+-]?(inf|infinity|nan)$")
                   & ~unsigned.rlike(r"^[+-]?(Infinity|NaN)$"))
    as_double = F.when(odd_special, F.lit(None).cast("double")).otherwise(
        unsigned.try_cast("double"))
    return (F.when(all_digits, F.coalesce(unsigned.try_cast("int"), F.lit(0)))
            .otherwise(F.coalesce(_truncate_clamp(as_double), F.lit(0))))


def int_from_parts(kind: Column, as_bigint: Column, literal: Column,
                   as_boolean: Column, unsigned_text: Column) -> Column:
    """Combine the pieces of a variant member into its INT coercion.

    The pieces are the member read as BIGINT and BOOLEAN, its literal (needed for
    numbers that are no 64-bit integers), and its string value trimmed and
    stripped of a leading ``+``. Computing them in an earlier projection keeps
    each generated method small.
    """
    return (F.when(kind.isNull(), F.lit(None).cast("int"))
            .when(kind == "integer", F.coalesce(_low_32_bits(as_bigint), _low_32_bits_of_digits(literal)))
            .when(kind == "number", _truncate_clamp(literal.try_cast("double")))
            .when(kind == "boolean", F.when(as_boolean, F.lit(1)).otherwise(F.lit(0)))
            .when(kind == "string", number_text_to_int(unsigned_text))
            .otherwise(F.lit(0)))


def int_parts(v: Column, kind: Column, type_name: Column | None = None) -> dict[str, Column]:
    """The pieces :func:`int_from_parts` needs, each read only for the kinds
    that use it. ``type_name`` may pass a precomputed ``schema_of_variant(v)``."""
    t = F.schema_of_variant(v) if type_name is None else type_name
    return {
        "as_bigint": F.when(t == "BIGINT", F.try_variant_get(v, "$", "bigint")),
        "as_boolean": F.when(kind == "boolean", F.try_variant_get(v, "$", "boolean")),
        "trimmed_text": F.when(kind == "string", java_trim(F.try_variant_get(v, "$", "string"))),
    }


def text_from_parts(kind: Column, as_text: Column, literal: Column) -> Column:
    """Combine a variant member's kind, its value read as STRING and its literal
    into its STRING coercion."""
    return (F.when(kind.isNull(), F.lit(None).cast("string"))
            .when(kind == "null", F.lit("null"))
            .when(kind == "integer", F.coalesce(literal, as_text))
            .when(kind.isin("string", "boolean"), as_text)
            .when(kind == "number", literal.try_cast("double").cast("string"))
            .otherwise(F.lit("")))


def json_as_int(v: Column, literal: Column) -> Column:
    """Coerce a VARIANT member to INT by the rules in the module docstring.

    ``literal`` is the same member read as a STRING. Returns SQL NULL only when
    the member is absent. For many fields in one projection, compute
    :func:`int_parts` first and combine them with :func:`int_from_parts`."""
    t = F.schema_of_variant(v)
    kind = json_kind(v, literal, t)
    p = int_parts(v, kind, t)
    return int_from_parts(kind, p["as_bigint"], literal, p["as_boolean"], drop_plus(p["trimmed_text"]))


def json_as_text(v: Column, literal: Column) -> Column:
    """Coerce a VARIANT member to STRING by the rules in the module docstring.

    ``literal`` is the same member read as a STRING. Returns SQL NULL only when
    the member is absent."""
    return text_from_parts(json_kind(v, literal), F.try_variant_get(v, "$", "string"), literal)
