"""Comparing a Spark result with rows from another engine or a brute-force version."""

from __future__ import annotations

import datetime as dt
import math

TOL = 1e-9


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return ("ts", int(v.timestamp() * 1_000_000))
    if isinstance(v, dt.date):
        return ("date", v.isoformat())
    if isinstance(v, (bytes, bytearray, memoryview)):
        return ("bytes", bytes(v))
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, int):
        return ("num", float(v))
    if isinstance(v, float):
        return ("num", v)
    return ("any", v)


def _close(a, b) -> bool:
    if a[0] == "num" and b[0] == "num":
        x, y = a[1], b[1]
        if math.isnan(x) and math.isnan(y):
            return True
        return abs(x - y) <= TOL * max(1.0, abs(x), abs(y))
    return a == b


def _key(row):
    return tuple((t, repr(v)) if t != "num" else (t, round(v, 6)) for t, v in row)


def same_rows(got: list[tuple], want: list[tuple]) -> list:
    """Differences between two row multisets (floats compared with a relative tolerance)."""
    g = sorted((tuple(_norm(v) for v in r) for r in got), key=_key)
    w = sorted((tuple(_norm(v) for v in r) for r in want), key=_key)
    if len(g) != len(w):
        return [("row counts", len(g), len(w))]
    diffs = []
    for a, b in zip(g, w):
        if len(a) != len(b) or not all(_close(x, y) for x, y in zip(a, b)):
            diffs.append((a, b))
    return diffs
