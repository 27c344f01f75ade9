"""Merged daily summaries against exact results over the same days."""

from __future__ import annotations

import bisect
import datetime as dt
import math
from collections import Counter, defaultdict

import pytest

from ampline.plans import rolling, usage


@pytest.fixture(scope="module")
def by_day(spark, sf001):
    rows = usage.usage_records(spark, sf001, "key", "charging_station_id", "kwh_charged", "record_time").collect()
    days = defaultdict(list)
    for r in rows:
        days[r.record_time.date()].append(r)
    return days


def last_days(by_day, day) -> list:
    return [r for i in range(28) for r in by_day.get(day - dt.timedelta(days=i), ())]


def test_station_profiles_stay_within_their_errors(spark, sf001, by_day):
    got = rolling.rolling_station_profile(spark, sf001).collect()
    assert len(got) == len({(r.charging_station_id, d) for d, rs in by_day.items() for r in rs if r.charging_station_id is not None})
    stations, wrong = {}, 0
    for row in got:
        if row.day not in stations:
            stations[row.day] = defaultdict(list)
            for r in last_days(by_day, row.day):
                stations[row.day][r.charging_station_id].append(r)
        records = stations[row.day][row.charging_station]
        kwh = sorted(r.kwh_charged for r in records)
        assert row.transaction_count == len(kwh) and math.isclose(row.kwh_total, sum(kwh), rel_tol=1e-9, abs_tol=1e-6)
        customers = len({r.key for r in records} - {None})
        assert row.active_customers == customers if customers < 100 else abs(row.active_customers - customers) <= 0.05 * customers
        for q, value in ((0.5, row.p50_kwh), (0.95, row.p95_kwh)):
            rank, slack = math.ceil(q * len(kwh)), 0.01 * len(kwh)
            wrong += not (bisect.bisect_left(kwh, value) + 1 - slack <= rank <= bisect.bisect_right(kwh, value) + slack)
    assert wrong <= 0.01 * len(got)


def test_heavy_customers_stay_within_their_errors(spark, sf001, by_day):
    found = defaultdict(dict)
    for r in rolling.rolling_heavy_customers(spark, sf001).collect():
        found[r.day][r.customer] = r
    for day in by_day:
        true = Counter(r.key for r in last_days(by_day, day) if r.key is not None)
        n = sum(true.values())
        assert {c for c, k in true.items() if k >= 0.01 * n} <= set(found[day])
        for customer, row in found[day].items():
            assert row.total_count == n and true[customer] >= 0.009 * n and abs(row.est_count - true[customer]) <= 0.001 * n
