"""Column expressions for the wire formats of the topics.

Payloads are JSON objects written by provider software that is not strict
about JSON. Decoding is lenient where the producers are (unquoted or
single-quoted field names, numbers in quotes, a repeated field's last value
wins, trailing text ignored) and strict where the data would otherwise be
wrong (malformed text, non-objects, non-finite energy, ids that are not whole
32-bit numbers). Everything here is a built-in Spark expression, so decoding
runs inside the JVM over whole columns.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Options for the lenient JSON reader.
JSON_OPTIONS = {
    "allowUnquotedFieldNames": "true",
    "allowSingleQuotes": "true",
    "allowNonNumericNumbers": "true",
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_corrupt_record",
}

_ARRAY_OPTIONS = {k: v for k, v in JSON_OPTIONS.items() if k != "columnNameOfCorruptRecord"}

# A complete JSON scalar at the start of the text (anything may follow it).
_JSON_SCALAR = (
    r'^\s*(null|true|false|-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?|"([^"\\]|\\.)*")'
    r"(?![A-Za-z0-9_])"
)

# Reasons a payload is rejected, in the order in which they are tested.
REJECT_REASONS = (
    "null_value",
    "empty_value",
    "malformed_json",
    "not_an_object",
    "non_finite_energy",
    "bad_id",
)

INT32_MIN = -(2**31)
INT32_MAX = 2**31 - 1


def utf8_text(col: Column) -> Column:
    """Bytes as UTF-8 text; invalid byte sequences become U+FFFD."""
    return F.make_valid_utf8(col.cast("string"))


def parse_object(text: Column, fields: list[str]) -> Column:
    """Parse JSON text into a struct of the named fields, each kept as raw text.

    Reading every field as a string defers typing to :func:`as_float`,
    :func:`as_whole_double` and :func:`as_long`, which accept quoted numbers.
    Text that is not a well-formed object fills ``_corrupt_record``.
    """
    ddl = ", ".join(f"`{f}` STRING" for f in fields) + ", `_corrupt_record` STRING"
    return F.from_json(text, ddl, JSON_OPTIONS)


def parse_typed(text: Column, fields: list[tuple[str, str]]) -> Column:
    """Parse JSON text with typed fields, ``(name, sql type)``; anything off-type fills ``_corrupt_record``.

    This is the fast path for well-typed payloads. Payloads it flags (quoted
    numbers, ``1.0``-style longs, malformed text) are parsed again with
    :func:`parse_object`.
    """
    ddl = ", ".join(f"`{f}` {t}" for f, t in fields) + ", `_corrupt_record` STRING"
    return F.from_json(text, ddl, JSON_OPTIONS)


def shape_reject_reason(value: Column, text: Column, parsed: Column, typed_ok: Column | None = None) -> Column:
    """Why a payload is not a usable JSON object, or null when it is one.

    ``parsed`` is the all-string parse; ``typed_ok`` marks payloads the typed
    fast path already read as an object.
    """
    parsed_ok = parsed.isNotNull() & parsed["_corrupt_record"].isNull()
    if typed_ok is not None:
        parsed_ok = typed_ok | parsed_ok
    head = F.regexp_extract(text, r"^\s*(.)", 1)
    array_ok = F.from_json(text, "ARRAY<STRING>", _ARRAY_OPTIONS).isNotNull()
    return (
        F.when(value.isNull(), F.lit("null_value"))
        .when(F.length(value) == 0, F.lit("empty_value"))
        .when(parsed_ok, F.lit(None).cast("string"))
        .when(head == "{", F.lit("malformed_json"))
        .when(head == "[", F.when(array_ok, F.lit("not_an_object")).otherwise(F.lit("malformed_json")))
        .when(text.rlike(_JSON_SCALAR), F.lit("not_an_object"))
        .otherwise(F.lit("malformed_json"))
    )


def unquote(raw: Column) -> Column:
    """Drop one pair of surrounding double quotes (non-numeric tokens such as NaN come quoted)."""
    quoted = raw.startswith('"') & raw.endswith('"') & (F.length(raw) >= 2)
    return F.when(quoted, raw.substr(F.lit(2), F.length(raw) - F.lit(2))).otherwise(raw)


def to_float(d: Column) -> Column:
    """A double narrowed to a 32-bit float (out-of-range values become infinite or null)."""
    return d.try_cast("float")


def as_float(raw: Column) -> Column:
    """Raw JSON number text as a 32-bit float, read as a double and then narrowed; null when not a number."""
    return to_float(unquote(raw).try_cast("double"))


def is_finite(x: Column) -> Column:
    return ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))


def as_whole_double(raw: Column) -> Column:
    """Raw JSON number text as a double, for checking that an id is whole."""
    return unquote(raw).try_cast("double")


def is_whole_int32(d: Column) -> Column:
    """True when a double is a whole number (``1`` or ``1.0``) in 32-bit signed range."""
    return d.isNotNull() & (d == F.floor(d)) & d.between(F.lit(INT32_MIN), F.lit(INT32_MAX))


def as_long(raw: Column) -> Column:
    """Raw number text as a 64-bit integer, accepting exponent forms; null otherwise."""
    u = unquote(raw)
    return F.coalesce(u.try_cast("bigint"), u.try_cast("decimal(38,6)").try_cast("bigint"))


def int32_from_be_bytes(key: Column) -> Column:
    """A 4-byte big-endian signed integer; null for null keys or other lengths."""
    unsigned = F.conv(F.hex(key), 16, 10).cast("bigint")
    signed = F.when(unsigned >= F.lit(2**31), unsigned - F.lit(2**32)).otherwise(unsigned)
    return F.when(F.length(key) == 4, signed.cast("int"))


def int32_to_be_bytes(x: Column) -> Column:
    """A 32-bit signed integer as 4 big-endian bytes (two's complement)."""
    unsigned = x.cast("bigint").bitwiseAND(F.lit(0xFFFFFFFF))
    return F.unhex(F.lpad(F.hex(unsigned), 8, "0"))


def utf8_bytes(text: Column) -> Column:
    return F.encode(text, "UTF-8")


def json_bytes(*cols: Column | str) -> Column:
    """A JSON object of the given columns as UTF-8 bytes; null fields are omitted."""
    return F.encode(F.to_json(F.struct(*cols)), "UTF-8")


def number_as_written(value: Column, payload: Column, name: str) -> Column:
    """A text field whose value is a bare number, as the payload spells it.

    The JSON reader gives ``1.50`` as ``1.5``. Only values in the reader's own form
    for fractions are looked up in the payload; all others are returned as they are.
    """
    found = F.regexp_extract_all(
        payload, F.lit(rf"(?:^|[^A-Za-z0-9_]){name}[\"']?\s*:\s*(-?[0-9][0-9.eE+-]*)"), F.lit(1)
    )
    written = F.try_element_at(found, F.lit(-1))
    same = written.try_cast("double") == value.try_cast("double")
    return F.when(value.rlike(r"^-?[0-9]+\.[0-9]+(E-?[0-9]+)?$") & same, written).otherwise(value)
