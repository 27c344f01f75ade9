"""Provider-feed jobs against brute-force Python over the same archives."""

from __future__ import annotations

import collections
import datetime as dt
import json
import struct
import unicodedata

import numpy as np
import pyarrow.parquet as pq
import pytest

import brute
import conftest
from ampline.plans import csp1, csp2, providers
from compare import same_rows


def records(data_dir, name, decoder):
    out, seen = [], set()
    for r in pq.read_table(f"{data_dir}/{name}.parquet").to_pylist():
        if (r["partition"], r["offset"]) in seen:
            continue
        seen.add((r["partition"], r["offset"]))
        d = decoder(r["value"])
        d.update(topic=r["topic"], partition=r["partition"], offset=r["offset"], record_time=r["timestamp"], key=r["key"])
        out.append(d)
    return out


def latest(data_dir, name):
    best = {}
    for r in pq.read_table(f"{data_dir}/{name}.parquet").to_pylist():
        k = brute.int32_key(r["key"])
        if k is None:
            continue
        pos = (r["offset"], r["partition"])
        if k not in best or pos > best[k][0]:
            best[k] = (pos, None if r["value"] is None else r["value"].decode("utf-8", "replace"))
    return {k: v for k, (_, v) in best.items() if v is not None}


def f32(x):
    return struct.unpack("f", struct.pack("f", x))[0]


def day(ts):
    return ts.astimezone(dt.timezone.utc).date()


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def feeds(request):
    d = conftest.data_dir(request.param)
    c1 = records(d, "csp1_feed", brute.decode_csp1)
    c2 = records(d, "csp2_feed", brute.decode_csp2)
    return d, c1, c2, latest(d, "customer_map_log"), latest(d, "station_map_log")


def enriched(c2, customers, stations):
    rows = []
    for r in c2:
        if r["reject_reason"] is None and customers.get(r["customer_id"]) is not None and stations.get(r["charging_station_id"]) is not None:
            rows.append((r["partition"], r["offset"], customers[r["customer_id"]], stations[r["charging_station_id"]], f32(r["wh_charged"] / 1000.0)))
    return rows


def check(df, want):
    diffs = same_rows([tuple(r) for r in df.collect()], want)
    assert not diffs, diffs[:3]


def test_enrichment_and_unmatched(spark, feeds):
    d, _, c2, customers, stations = feeds
    got = csp2.enrich_csp2_feed(spark, d).select("source_partition", "source_offset", "customer_id", "charging_station_id", "kwh_charged")
    check(got, enriched(c2, customers, stations))
    keyed = csp2.enrich_csp2_feed(spark, d).where("key <> customer_id").count()
    assert keyed == 0
    unmatched = []
    for r in c2:
        if r["reject_reason"] is not None:
            continue
        c, s = r["customer_id"], r["charging_station_id"]
        reason = (
            "null_customer" if c is None else "unknown_customer" if c not in customers
            else "null_station" if s is None else "unknown_station" if s not in stations else None
        )
        if reason:
            unmatched.append((r["partition"], r["offset"], c, s, reason))
    check(csp2.unmatched_csp2_records(spark, d), unmatched)


def test_coverage_and_reconciliation(spark, feeds):
    d, c1, c2, customers, stations = feeds
    cov = collections.defaultdict(lambda: [0, 0, 0, 0])
    rec = collections.defaultdict(lambda: [0, 0, 0, 0.0])
    for r in c2:
        k = day(r["record_time"])
        acc = r["reject_reason"] is None
        cm = acc and r["customer_id"] in customers
        sm = acc and r["charging_station_id"] in stations
        if acc:
            c = cov[k]
            c[0] += 1
            c[1] += cm
            c[2] += sm
            c[3] += cm and sm
        x = rec[("csp2", k)]
        x[0] += 1
        x[1] += not acc
        x[2] += acc and not (cm and sm)
        if cm and sm:
            x[3] += f32(r["wh_charged"] / 1000.0)
    for r in c1:
        x = rec[("csp1", day(r["record_time"]))]
        x[0] += 1
        x[1] += r["reject_reason"] is not None
        if r["reject_reason"] is None:
            x[3] += r["kwh_charged"]
    check(csp2.csp2_mapping_coverage(spark, d), [(k, *v, v[3] / v[0]) for k, v in cov.items()])
    want = [(p, k, v[0], v[1], v[2], v[0] - v[1] - v[2], v[3]) for (p, k), v in rec.items()]
    check(providers.provider_daily_reconciliation(spark, d), want)


def test_outliers_and_quarantine(spark, feeds):
    d, c1, c2, _, _ = feeds
    out = []
    for r in c1:
        if r["reject_reason"] is None and (r["kwh_charged"] < 0 or r["kwh_charged"] > 1000):
            out.append((r["topic"], r["partition"], r["offset"], r["kwh_charged"], "negative" if r["kwh_charged"] < 0 else "too_large"))
    for r in c2:
        if r["reject_reason"] is None:
            k = f32(r["wh_charged"] / 1000.0)
            if k < 0 or k > 1000:
                out.append((r["topic"], r["partition"], r["offset"], k, "negative" if k < 0 else "too_large"))
    check(providers.energy_outlier_records(spark, d), out)
    tx = records(d, "transactions_feed", brute.decode_transaction)
    want = []
    for feed in (c1, c2, tx):
        counts = collections.Counter(r["reject_reason"] for r in feed)
        for reason, n in counts.items():
            if reason is not None:
                want.append((feed[0]["topic"], reason, n, len(feed)))
    check(providers.quarantine_report(spark, d), want)


def test_merged_totals(spark, feeds):
    d, c1, c2, customers, stations = feeds
    agg = collections.defaultdict(lambda: [0, 0.0])
    rows = [("CSP1:" + (r["customer_id"] if r["customer_id"] is not None else "null"), r["charging_station_id"], r["kwh_charged"]) for r in c1 if r["reject_reason"] is None]
    rows += [(c, s, k) for _, _, c, s, k in enriched(c2, customers, stations)]
    for c, s, k in rows:
        for dim, ent in (("customer", c), ("charging_station", s)):
            if ent is not None:
                agg[(dim, ent)][0] += 1
                agg[(dim, ent)][1] += k
    check(providers.merged_usage_totals(spark, d), [(a, b, v[0], v[1]) for (a, b), v in agg.items()])


def java_float_text(x):
    """Shortest text that reads back as the same 32-bit float, in Java's layout."""
    f = np.float32(x)
    if f == 0:
        return "-0.0" if np.signbit(f) else "0.0"
    if 1e-3 <= abs(float(f)) < 1e7:
        s = np.format_float_positional(f, unique=True, trim="0")
        return s + "0" if s.endswith(".") else (s if "." in s else s + ".0")
    m, e = np.format_float_scientific(f, unique=True, trim="0", exp_digits=1).split("e")
    m = m + "0" if m.endswith(".") else (m if "." in m else m + ".0")
    return f"{m}E{int(e)}"


def test_tail_lines_and_republished_records(spark, feeds):
    d, c1, _, _, _ = feeds
    want = []
    for r in c1:
        if r["reject_reason"] is None:
            key = "null" if r["key"] is None else r["key"].decode("utf-8", "replace")
            c = "null" if r["customer_id"] is None else r["customer_id"]
            s = "null" if r["charging_station_id"] is None else r["charging_station_id"]
            want.append((r["partition"], r["offset"], f"{key}: Customer {c} charged {java_float_text(r['kwh_charged'])} kWh at the charging station {s}"))
    check(csp1.tail_csp1_feed(spark, d), want)
    by_pos = {(r["partition"], r["offset"]): r for r in c1}
    for row in csp1.publish_csp1_records(spark, d).collect():
        assert row.key is None
        payload = json.loads(bytes(row.value).decode("utf-8"))
        src = by_pos[(row.source_partition, row.source_offset)]
        assert payload.get("customer_id") == src["customer_id"]
        assert payload.get("charging_station_id") == src["charging_station_id"]
        assert f32(payload["kwh_charged"]) == src["kwh_charged"]


def test_customer_id_hygiene(spark, feeds):
    d, c1, _, _, _ = feeds
    raw = collections.Counter(r["customer_id"] for r in c1 if r["reject_reason"] is None and r["customer_id"] is not None)
    groups = collections.defaultdict(lambda: [0, 0])
    for ident, n in raw.items():
        g = groups[unicodedata.normalize("NFC", ident.strip()).lower()]
        g[0] += 1
        g[1] += n
    check(csp1.customer_id_hygiene(spark, d), [(k, v[0], v[1]) for k, v in groups.items() if v[0] > 1])
