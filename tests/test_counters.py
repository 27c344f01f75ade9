"""Counter histories against totals of the records themselves."""

from __future__ import annotations

import random

from ampline.plans import counters, usage
from compare import same_rows


def test_any_period_is_the_difference_of_two_readings(spark, sf001, scratch):
    path = f"{scratch}/history"
    counters.store_counter_history(spark, sf001, path)
    source = random.Random(5)
    instants = [f"2026-0{source.randint(1, 3)}-{source.randint(6, 27):02d}T{source.randint(0, 23):02d}:31:07Z" for _ in range(4)]
    for start, end in [sorted(instants[:2]), sorted(instants[2:]), ("2026-01-09T00:00:00Z", "2026-02-01T00:00:00Z")]:
        got = [tuple(r) for r in counters.usage_from_counters(spark, sf001, path, start, end).collect()]
        want = [tuple(r) for r in usage.usage_in_period(spark, sf001, start, end).collect()]
        assert want and sorted(r[:3] for r in got) == sorted(r[:3] for r in want)
        kwh = {r[:2]: r[3] for r in want}
        assert all(abs(r[3] - kwh[r[:2]]) < 1e-6 for r in got)


def test_last_readings_equal_the_totals(spark, sf001):
    rows = counters.usage_counter_history(spark, sf001).collect()
    last = {}
    for r in sorted(rows, key=lambda r: r.day):
        last[r.dimension, r.entity_id] = (r.transaction_count, r.kwh_total)
    want = [tuple(r) for r in usage.usage_totals(spark, sf001).collect()]
    assert not same_rows([(*k, *v) for k, v in last.items()], want)
