"""Reports over the canonical topic against brute-force Python over the same records."""

from __future__ import annotations

import collections
import datetime as dt
import math
import statistics

import pyarrow.parquet as pq
import pytest

import brute
import conftest
from ampline.plans import sketches, usage
from compare import same_rows


def records(data_dir: str) -> list[dict]:
    """Accepted canonical records, one per (partition, offset), decoded record by record."""
    t = pq.read_table(f"{data_dir}/transactions_feed.parquet").to_pylist()
    seen, out = set(), []
    for r in t:
        if (r["partition"], r["offset"]) in seen:
            continue
        seen.add((r["partition"], r["offset"]))
        d = brute.decode_transaction(r["value"])
        if d["reject_reason"] is None:
            d["key"] = None if r["key"] is None else r["key"].decode("utf-8", errors="replace")
            d["partition"], d["offset"], d["record_time"] = r["partition"], r["offset"], r["timestamp"]
            out.append(d)
    return out


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request):
    d = conftest.data_dir(request.param)
    return d, records(d)


def day_of(ms: int) -> dt.date:
    return dt.date(1970, 1, 1) + dt.timedelta(days=ms // 86_400_000)


def check(df, want):
    diffs = same_rows([tuple(r) for r in df.collect()], want)
    assert not diffs, diffs[:3]


def test_usage_totals(spark, case):
    d, recs = case
    agg = collections.defaultdict(lambda: [0, 0.0])
    for r in recs:
        for dim, ent in (("customer", r["key"]), ("charging_station", r["charging_station_id"])):
            if ent is not None:
                agg[(dim, ent)][0] += 1
                agg[(dim, ent)][1] += r["kwh_charged"]
    check(usage.usage_totals(spark, d), [(k[0], k[1], v[0], v[1]) for k, v in agg.items()])
    check(usage.count_by_customer(spark, d), [(k[1], v[0]) for k, v in agg.items() if k[0] == "customer"])
    check(usage.kwh_by_station(spark, d), [(k[1], v[1]) for k, v in agg.items() if k[0] == "charging_station"])


def test_daily_and_hourly(spark, case):
    d, recs = case
    daily = collections.defaultdict(lambda: [0, 0.0])
    hourly = collections.defaultdict(lambda: [0, 0.0])
    for r in recs:
        if r["timestamp"] is None:
            continue
        if r["charging_station_id"] is not None:
            k = (r["charging_station_id"], day_of(r["timestamp"]))
            daily[k][0] += 1
            daily[k][1] += r["kwh_charged"]
        when = dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=r["timestamp"])
        h = (when.isoweekday(), when.hour)
        hourly[h][0] += 1
        hourly[h][1] += r["kwh_charged"]
    check(usage.daily_usage_by_station(spark, d), [(k[0], k[1], v[0], v[1]) for k, v in daily.items()])
    check(usage.hourly_usage_profile(spark, d), [(k[0], k[1], v[0], v[1], v[1] / v[0]) for k, v in hourly.items()])


def test_customer_views(spark, case):
    d, recs = case
    per = collections.defaultdict(list)
    for r in recs:
        if r["key"] is not None:
            per[r["key"]].append(r)
    first_last = []
    first_day = collections.Counter()
    for k, rs in per.items():
        ts = [r["timestamp"] for r in rs if r["timestamp"] is not None]
        first_last.append((k, min(ts) if ts else None, max(ts) if ts else None, len(rs)))
        if ts:
            first_day[(day_of(min(ts)), "csp1" if k.startswith("CSP1:") else "csp2")] += 1
    check(usage.customer_first_last_seen(spark, d), first_last)
    check(usage.new_customers_daily(spark, d), [(k[0], k[1], v) for k, v in first_day.items()])
    mismatch = [(r["partition"], r["offset"], r["key"], r["customer_id"]) for r in recs if r["key"] != r["customer_id"]]
    check(usage.key_payload_mismatch_audit(spark, d), mismatch)


def test_top_k(spark, case):
    d, recs = case
    kwh = collections.defaultdict(float)
    cnt = collections.Counter()
    for r in recs:
        if r["key"] is not None:
            kwh[r["key"]] += r["kwh_charged"]
            cnt[r["key"]] += 1
    order = sorted(kwh, key=lambda k: (-kwh[k], k.encode("utf-8")))[:100]
    got = usage.top_customers_by_kwh(spark, d).orderBy("rank").collect()
    assert [g.customer for g in got] == order
    assert [g.rank for g in got] == list(range(1, len(order) + 1))


def test_station_stats_and_shares(spark, case):
    d, recs = case
    per = collections.defaultdict(list)
    share = collections.defaultdict(lambda: [0, 0.0])
    for r in recs:
        s = r["charging_station_id"]
        if s is None:
            continue
        per[s].append(r["kwh_charged"])
        p = "csp1" if (r["customer_id"] or "").startswith("CSP1:") else "csp2"
        share[(s, p)][0] += 1
        share[(s, p)][1] += r["kwh_charged"]
    stats = [
        (s, len(v), min(v), max(v), sum(v) / len(v), statistics.stdev(v) if len(v) > 1 else None) for s, v in per.items()
    ]
    check(usage.station_session_stats(spark, d), stats)
    station_total = collections.defaultdict(float)
    for (s, _), v in share.items():
        station_total[s] += v[1]
    want = [(s, p, v[0], v[1], v[1] / station_total[s] if station_total[s] != 0 else None) for (s, p), v in share.items()]
    check(usage.provider_share_by_station(spark, d), want)


def test_null_key_audit(spark, case):
    d, recs = case
    def tally(pred):
        sel = [r["kwh_charged"] for r in recs if pred(r)]
        return len(sel), float(sum(sel))
    want = [
        ("customer", *tally(lambda r: r["key"] is None)),
        ("charging_station", *tally(lambda r: r["charging_station_id"] is None)),
        ("customer_literal_null", *tally(lambda r: r["customer_id"] == "CSP1:null")),
    ]
    check(usage.null_key_audit(spark, d), want)


def test_running_totals_with_small_blocks(spark, case):
    d, recs = case
    want = []
    for dim, col in (("customer", "key"), ("charging_station", "charging_station_id")):
        running = collections.defaultdict(lambda: [0, 0.0])
        for r in sorted(recs, key=lambda r: (r["partition"], r["offset"])):
            e = r[col]
            if e is None:
                continue
            running[e][0] += 1
            running[e][1] += r["kwh_charged"]
            want.append((dim, e, r["partition"], r["offset"], running[e][0], running[e][1]))
    # Small blocks exercise the prefix-over-blocks path.
    check(usage.running_totals_replay(spark, d, block_offsets=7), want)
    check(usage.running_totals_replay(spark, d), want)


def test_sketches_within_bounds(spark, case):
    d, recs = case
    exact = collections.defaultdict(set)
    values = collections.defaultdict(list)
    for r in recs:
        if r["charging_station_id"] is not None:
            values[r["charging_station_id"]].append(r["kwh_charged"])
            # A station whose records have no key is listed, with no customers.
            exact[r["charging_station_id"]] |= set() if r["key"] is None else {r["key"]}
    got = {r.charging_station: r.distinct_customers for r in sketches.approx_distinct_customers_per_station(spark, d).collect()}
    assert set(got) == set(exact)
    for s, ids in exact.items():
        n = len(ids)
        if n < 100:
            assert got[s] == n
        else:
            assert abs(got[s] - n) <= 0.05 * n
    for r in sketches.kwh_quantiles_per_station(spark, d).collect():
        v = sorted(values[r.charging_station])
        n = len(v)
        for q, x in ((0.5, r.p50_kwh), (0.95, r.p95_kwh)):
            target = math.ceil(q * n)
            lo = v.index(x) + 1
            hi = n - v[::-1].index(x)
            assert lo - 0.01 * n <= target <= hi + 0.01 * n
    keyed = [r["key"] for r in recs if r["key"] is not None]
    counts = collections.Counter(keyed)
    n = len(keyed)
    got = {r.customer: r.est_count for r in sketches.heavy_hitter_customers(spark, d).collect()}
    for k, c in counts.items():
        if c >= 0.01 * n:
            assert k in got and abs(got[k] - c) <= 0.001 * n
        if c < 0.009 * n:
            assert k not in got


def test_customer_and_provider_daily(spark, case):
    d, recs = case
    per_customer = collections.defaultdict(lambda: [0, 0.0])
    per_provider = collections.defaultdict(lambda: [0, 0.0, set()])
    for r in recs:
        if r["key"] is None or r["timestamp"] is None:
            continue
        day = day_of(r["timestamp"])
        per_customer[(r["key"], day)][0] += 1
        per_customer[(r["key"], day)][1] += r["kwh_charged"]
        p = per_provider[("csp1" if r["key"].startswith("CSP1:") else "csp2", day)]
        p[0] += 1
        p[1] += r["kwh_charged"]
        p[2].add(r["key"])
    check(usage.customer_daily_usage(spark, d), [(k[0], k[1], v[0], v[1]) for k, v in per_customer.items()])
    check(usage.provider_daily_usage(spark, d), [(k[0], k[1], v[0], v[1], len(v[2])) for k, v in per_provider.items()])


def test_usage_in_period(spark, case):
    d, recs = case
    start = dt.datetime(2026, 2, 1, tzinfo=dt.timezone.utc)
    end = dt.datetime(2026, 2, 15, tzinfo=dt.timezone.utc)
    agg = collections.defaultdict(lambda: [0, 0.0])
    for r in recs:
        if not (start <= r["record_time"] < end):
            continue
        for dim, ent in (("customer", r["key"]), ("charging_station", r["charging_station_id"])):
            if ent is not None:
                agg[(dim, ent)][0] += 1
                agg[(dim, ent)][1] += r["kwh_charged"]
    got = usage.usage_in_period(spark, d, "2026-02-01T00:00:00Z", "2026-02-15T00:00:00Z")
    check(got, [(k[0], k[1], v[0], v[1]) for k, v in agg.items()])
