"""Brute-force implementations used by the tests.

A small lenient JSON reader (unquoted and single-quoted names, NaN and
Infinity, trailing text ignored) and per-record decoders written directly in
Python, record by record, to check the Spark jobs against.
"""

from __future__ import annotations

import math
import struct


class Malformed(Exception):
    pass


_WS = " \t\r\n"


def _skip(s: str, i: int) -> int:
    while i < len(s) and s[i] in _WS:
        i += 1
    return i


def _string(s: str, i: int) -> tuple[str, int]:
    quote = s[i]
    i += 1
    out = []
    while i < len(s):
        c = s[i]
        if c == quote:
            return "".join(out), i + 1
        if c == "\\":
            i += 1
            if i >= len(s):
                raise Malformed("escape")
            e = s[i]
            if e == "u":
                code = int(s[i + 1 : i + 5], 16)
                i += 5
                # A high surrogate followed by an escaped low one is one character.
                if 0xD800 <= code < 0xDC00 and s[i : i + 2] == "\\u":
                    low = int(s[i + 2 : i + 6], 16)
                    if 0xDC00 <= low < 0xE000:
                        code = 0x10000 + ((code - 0xD800) << 10) + (low - 0xDC00)
                        i += 6
                out.append(chr(code))
                continue
            out.append({"n": "\n", "t": "\t", "r": "\r", "b": "\b", "f": "\f"}.get(e, e))
            i += 1
            continue
        out.append(c)
        i += 1
    raise Malformed("unterminated string")


_NUMBER_CHARS = set("0123456789+-.eE")


def _value(s: str, i: int):
    """Parse one value at i; returns (value, raw_text_if_number_or_None, next index)."""
    i = _skip(s, i)
    if i >= len(s):
        raise Malformed("end")
    c = s[i]
    if c == "{":
        obj = {}
        i = _skip(s, i + 1)
        if i < len(s) and s[i] == "}":
            return obj, None, i + 1
        while True:
            i = _skip(s, i)
            if i >= len(s):
                raise Malformed("end in object")
            if s[i] in "\"'":
                name, i = _string(s, i)
            else:
                j = i
                while j < len(s) and (s[j].isalnum() or s[j] in "_$"):
                    j += 1
                if j == i:
                    raise Malformed("name")
                name, i = s[i:j], j
            i = _skip(s, i)
            if i >= len(s) or s[i] != ":":
                raise Malformed("colon")
            v, raw, i = _value(s, i + 1)
            obj[name] = (v, raw)
            i = _skip(s, i)
            if i >= len(s):
                raise Malformed("end in object")
            if s[i] == ",":
                i += 1
                continue
            if s[i] == "}":
                return obj, None, i + 1
            raise Malformed("separator")
    if c == "[":
        arr = []
        i = _skip(s, i + 1)
        if i < len(s) and s[i] == "]":
            return arr, None, i + 1
        while True:
            v, _, i = _value(s, i)
            arr.append(v)
            i = _skip(s, i)
            if i >= len(s):
                raise Malformed("end in array")
            if s[i] == ",":
                i += 1
                continue
            if s[i] == "]":
                return arr, None, i + 1
            raise Malformed("separator")
    if c in "\"'":
        v, i = _string(s, i)
        return v, None, i
    for lit, val in (("true", True), ("false", False), ("null", None), ("NaN", math.nan), ("Infinity", math.inf), ("-Infinity", -math.inf)):
        if s.startswith(lit, i):
            return val, lit, i + len(lit)
    j = i
    while j < len(s) and s[j] in _NUMBER_CHARS:
        j += 1
    raw = s[i:j]
    if not raw:
        raise Malformed("token")
    if len(raw) > 1 and raw.lstrip("-").startswith("0") and raw.lstrip("-")[1:2].isdigit():
        raise Malformed("leading zero")
    try:
        v = float(raw) if any(ch in raw for ch in ".eE") else int(raw)
    except ValueError as e:
        raise Malformed("number") from e
    return v, raw, j


def classify(value: bytes | None):
    """(reason or None, fields dict of name -> (value, raw number text))."""
    if value is None:
        return "null_value", None
    if value == b"":
        return "empty_value", None
    text = value.decode("utf-8", errors="replace")
    try:
        v, _, _ = _value(text, 0)
    except (Malformed, ValueError, IndexError):
        return "malformed_json", None
    if not isinstance(v, dict):
        return "not_an_object", None
    return None, v


def _f32(x: float) -> float:
    return struct.unpack("f", struct.pack("f", x))[0]


def _energy(fields, name):
    if name not in fields or fields[name][0] is None:
        return 0.0, False
    v, _ = fields[name]
    if isinstance(v, str):
        try:
            v = float(v)
        except ValueError:
            return None, True
    if isinstance(v, bool) or not isinstance(v, (int, float)):
        return None, True
    f = _f32(float(v)) if math.isfinite(float(v)) and abs(float(v)) < 3.5e38 else float("inf")
    if not math.isfinite(f):
        return None, True
    return f, False


def _text(fields, name):
    if name not in fields or fields[name][0] is None:
        return None
    v, raw = fields[name]
    if isinstance(v, str):
        return v
    return raw if raw is not None else str(v)


def _int32(fields, name):
    if name not in fields or fields[name][0] is None:
        return None, False
    v, _ = fields[name]
    if isinstance(v, str):
        try:
            v = float(v)
        except ValueError:
            return None, True
    if isinstance(v, bool) or not isinstance(v, (int, float)) or not math.isfinite(v) or v != math.floor(v):
        return None, True
    if not -(2**31) <= v <= 2**31 - 1:
        return None, True
    return int(v), False


def decode_csp1(value: bytes | None) -> dict:
    reason, fields = classify(value)
    if reason:
        return {"reject_reason": reason}
    kwh, bad = _energy(fields, "kwh_charged")
    if bad:
        return {"reject_reason": "non_finite_energy"}
    return {
        "customer_id": _text(fields, "customer_id"),
        "charging_station_id": _text(fields, "charging_station_id"),
        "kwh_charged": kwh,
        "reject_reason": None,
    }


def decode_csp2(value: bytes | None) -> dict:
    reason, fields = classify(value)
    if reason:
        return {"reject_reason": reason}
    wh, bad = _energy(fields, "wh_charged")
    if bad:
        return {"reject_reason": "non_finite_energy"}
    c, bad_c = _int32(fields, "customer_id")
    s, bad_s = _int32(fields, "charging_station_id")
    if bad_c or bad_s:
        return {"reject_reason": "bad_id"}
    return {"customer_id": c, "charging_station_id": s, "wh_charged": wh, "reject_reason": None}


def decode_transaction(value: bytes | None) -> dict:
    reason, fields = classify(value)
    if reason:
        return {"reject_reason": reason}
    kwh, bad = _energy(fields, "kwh_charged")
    if bad:
        return {"reject_reason": "non_finite_energy"}
    ts = None
    if "timestamp" in fields and fields["timestamp"][0] is not None:
        v = fields["timestamp"][0]
        try:
            ts = int(v) if not isinstance(v, float) else int(v)
        except (TypeError, ValueError):
            ts = None
    return {
        "customer_id": _text(fields, "customer_id"),
        "charging_station_id": _text(fields, "charging_station_id"),
        "kwh_charged": kwh,
        "timestamp": ts,
        "reject_reason": None,
    }


def int32_key(key: bytes | None):
    if key is None or len(key) != 4:
        return None
    return struct.unpack(">i", key)[0]
