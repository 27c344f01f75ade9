"""Helpers that build small envelope tables for tests."""

from __future__ import annotations

import datetime as dt

from ampline.schemas import ENVELOPE

EPOCH = dt.datetime(2026, 1, 5, tzinfo=dt.timezone.utc)


def envelope_rows(payloads, topic="t", key=None, start_ms=0, partition=0):
    """One envelope row per payload, at consecutive offsets of one partition."""
    rows = []
    for i, p in enumerate(payloads):
        value = p.encode("utf-8") if isinstance(p, str) else p
        k = key(i) if callable(key) else key
        ts = EPOCH + dt.timedelta(milliseconds=start_ms + 1000 * i)
        rows.append((k, value, topic, partition, i, ts, 0))
    return rows


def envelope_df(spark, rows):
    return spark.createDataFrame(rows, ENVELOPE)
