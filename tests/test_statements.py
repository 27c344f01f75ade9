"""Monthly statements against plain Python, and their stability when months are added."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest

from ampline.plans import statements, usage


def test_statements_equal_plain_sums(spark, sf001):
    months = defaultdict(lambda: [0, 0.0, 0, 0.0])
    for r in usage.usage_records(spark, sf001, "key", "kwh_charged", "timestamp", "record_time").collect():
        if r.key is None:
            continue
        month = r.record_time.date().replace(day=1)
        start = dt.datetime(month.year, month.month, 1, tzinfo=dt.timezone.utc).timestamp() * 1000
        late, kwh = r.timestamp is not None and r.timestamp < start, r.kwh_charged or 0.0
        row = months[r.key, month]
        row[:] = row[0] + 1, row[1] + kwh, row[2] + late, row[3] + late * kwh
    got = {(r.customer, r.month): r[2:] for r in statements.customer_statements(spark, sf001).collect()}
    assert got.keys() == months.keys() and len({m for _, m in got}) > 2
    balance = defaultdict(float)
    for key in sorted(months, key=lambda k: k[1]):
        opening = balance[key[0]]
        balance[key[0]] += months[key][1]
        assert got[key] == pytest.approx((*months[key], opening, balance[key[0]]), rel=1e-9, abs=1e-6)


def test_added_months_leave_earlier_statements_alone(spark, scratch):
    when = lambda month, day: dt.datetime(2026, month, day, tzinfo=dt.timezone.utc)
    ms = lambda t: int(t.timestamp() * 1000)
    rows = [("a", 2.0, ms(when(1, 5)), when(1, 5)), ("b", None, None, when(1, 6)), (None, 9.0, 0, when(1, 7))]
    rows += [("a", 3.0, ms(when(1, 31)), when(3, 1)), ("a", -1.0, ms(when(3, 1)), when(3, 2)), ("c", 1.0, 0, when(4, 1))]
    monthly = statements.monthly_usage(
        spark.createDataFrame(rows, "key string, kwh_charged float, timestamp long, record_time timestamp")
    )
    path = f"{scratch}/statements"
    statements.issue_first(monthly.where("month = '2026-01-01'"), path)
    january = statements.read_statements(spark, path).inputFiles()
    for month in (3, 3, 4):  # March is run twice
        statements.issue_month(monthly, path, dt.date(2026, month, 1))
    stored = statements.read_statements(spark, path)
    assert set(january) <= set(stored.inputFiles())
    assert {(r.customer, r.month.month): r[2:] for r in stored.collect()} == {
        ("a", 1): (1, 2.0, 0, 0.0, 0.0, 2.0),
        ("b", 1): (1, 0.0, 0, 0.0, 0.0, 0.0),
        ("a", 3): (2, 2.0, 1, 3.0, 2.0, 4.0),
        ("c", 4): (1, 1.0, 1, 1.0, 0.0, 1.0),
    }
