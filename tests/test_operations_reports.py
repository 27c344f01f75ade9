"""Peak loads, late mappings, payload profiles, live metrics and the whole run, against brute-force versions."""

from __future__ import annotations

import collections
import math

import pyarrow.parquet as pq
import pytest

import brute
import conftest
from ampline.plans import csp2, payloads, providers, stations, usage
from ampline.streaming import totals as stotals
from compare import same_rows
from envelopes import envelope_df, envelope_rows
from test_provider_jobs import f32, latest, records


def rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_station_peaks(spark, scale):
    data = conftest.data_dir(scale)
    found = collections.defaultdict(list)
    for r in records(data, "transactions_feed", brute.decode_transaction):
        if r["reject_reason"] is None and r["charging_station_id"] is not None and r["timestamp"] is not None:
            found[r["charging_station_id"]].append((r["timestamp"], r["kwh_charged"]))
    got = {r.charging_station: r for r in stations.station_peak_load(spark, data).collect()}
    assert got.keys() == found.keys()
    for station, times in found.items():
        windows = {t: [k for s, k in times if t - 3_600_000 < s <= t] for t, _ in times}
        peak = max(map(sum, windows.values()))
        r = got[station]
        assert r.peak_transactions == max(map(len, windows.values()))
        assert r.peak_kwh == pytest.approx(peak) and sum(windows[r.peak_end_ms]) == pytest.approx(peak)


def test_station_peaks_at_the_edges_of_windows(spark, scratch):
    hour = 3_600_000
    times = [5, hour + 4, hour + 5, -1, -hour, 2**63 - 1, -(2**63)]
    values = [f'{{"customer_id":"c","charging_station_id":"s","kwh_charged":1,"timestamp":{t}}}'.encode() for t in times]
    envelope_df(spark, envelope_rows(values)).write.parquet(f"{scratch}/transactions_feed.parquet")
    assert rows(stations.station_peak_load(spark, scratch))[0][3] == 2


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_recovered_records_complete_the_backfill(spark, scale, scratch):
    data = conftest.data_dir(scale)
    position = ["source_partition", "source_offset"]
    recovered = rows(csp2.recover_late_mapped_csp2(spark, data))
    as_of = set(rows(csp2.enrich_csp2_as_of(spark, data).select(*position)))
    now = set(rows(csp2.enrich_csp2_feed(spark, data).select(*position)))
    places = {r[:2] for r in recovered}
    assert len(places) == len(recovered) and not places & as_of and now - as_of == places
    assert all(r[-1] or r[-2] for r in recovered)
    customers, points = latest(data, "customer_map_log"), latest(data, "station_map_log")
    facts = {(r["partition"], r["offset"]): r for r in records(data, "csp2_feed", brute.decode_csp2)}
    for place_and_row in recovered:
        fact = facts[place_and_row[:2]]
        assert place_and_row[3:5] == (customers[fact["customer_id"]], points[fact["charging_station_id"]])
    if scale == "odd":
        return
    assert recovered
    csp2.run_csp2_backfill(spark, data, scratch)
    spark.read.parquet(f"{scratch}/canonical").write.parquet(f"{scratch}/transactions_feed.parquet")
    for _ in range(2):
        csp2.run_csp2_recovery(spark, data, scratch)
        assert spark.read.parquet(f"{scratch}/transactions_feed.parquet").count() == len(as_of) + len(recovered)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_payload_fields(spark, scale):
    data = conftest.data_dir(scale)
    names = {str: "text", bool: "boolean", int: "number", float: "number", type(None): "null", dict: "object", list: "array"}
    want, seen = {}, set()
    for feed in payloads.FEED_PAYLOADS:
        for r in pq.read_table(f"{data}/{feed}.parquet").to_pylist():
            place = (r["topic"], r["partition"], r["offset"])
            reason, fields = brute.classify(r["value"])
            if reason is None and place not in seen:
                seen.add(place)
                for field, (value, _) in fields.items():
                    want.setdefault((r["topic"], field, names[type(value)]), []).append(r["timestamp"])
    got = rows(payloads.payload_field_profile(spark, data))
    assert not same_rows(got, [(*k, len(v), min(v), max(v)) for k, v in want.items()])


def test_unusual_payloads(spark, scratch):
    texts = [
        "{a: 1, a: 'x', \"b\": NaN, 'c': null} tail",
        '{"A": {"x": 1, "x": 2}, "a": [1], "t": true, "n": "one"}',
        '{"n": "1"}',
        "{}",
        '{"A": {"x": 1, "x": 2}, "n": "1", "t": "true", "s": " {hi\\n"}',
    ]
    records = [("t", 0, i, None, text.encode()) for i, text in enumerate(texts)]
    objects = spark.createDataFrame(records, "topic string, partition int, offset long, record_time timestamp, value binary")
    payloads.store_payloads(objects, scratch)
    fields = payloads.payload_fields(spark.read.parquet(scratch)).collect()
    assert [sorted((r.field, r.value_type) for r in fields if r.offset == i) for i in range(len(texts))] == [
        [("a", "text"), ("b", "number"), ("c", "null")],
        [("A", "object"), ("a", "array"), ("n", "text"), ("t", "boolean")],
        [("n", "text")],
        [],
        [("A", "object"), ("n", "text"), ("s", "text"), ("t", "text")],
    ]
    values = {(r.offset, r.field): (r.text_value, r.number_value, r.json_value) for r in fields}
    assert values[0, "a"] == ("x", None, None) and math.isnan(values[0, "b"][1]) and values[0, "c"] == (None, None, None)
    assert values[1, "A"] == (None, None, '{"x":2}') and values[1, "t"] == ("true", None, None)
    assert values[4, "s"] == (" {hi\n", None, None)


def test_live_metrics_equal_the_batch(spark, sf0001, scratch):
    assert stotals.metrics_text(stotals.complete_totals(spark, f"{scratch}/none")).count() == 8
    live = sorted(rows(stotals.live_dashboard_metrics(spark, sf0001)))
    assert live == sorted(rows(usage.usage_dashboard_metrics(spark, sf0001)))


def test_whole_run_twice_gives_the_same_totals(spark, sf0001, scratch):
    mapped = []
    for name in ("customer_id_mapping", "chargingstation_id_mapping"):
        table = pq.read_table(f"{sf0001}/{name}.parquet").to_pylist()
        mapped.append({r["csp2_id"]: r["our_id"] for r in table if r["our_id"] is not None})
    want = collections.defaultdict(lambda: [0, 0.0])
    pairs = [
        ("CSP1:" + str(r["customer_id"] or "null"), r["charging_station_id"], r["kwh_charged"])
        for r in records(sf0001, "csp1_feed", brute.decode_csp1)
        if r["reject_reason"] is None
    ]
    for r in records(sf0001, "csp2_feed", brute.decode_csp2):
        if r["reject_reason"] is None and r["customer_id"] in mapped[0] and r["charging_station_id"] in mapped[1]:
            pairs.append((mapped[0][r["customer_id"]], mapped[1][r["charging_station_id"]], f32(r["wh_charged"] / 1000)))
    for customer, station, kwh in pairs:
        for key in (("customer", customer), ("charging_station", station)):
            if key[1] is not None:
                want[key][0] += 1
                want[key][1] += kwh
    for _ in range(2):
        providers.run_sources_to_dashboard(spark, sf0001, scratch)
        got = rows(spark.read.parquet(f"{scratch}/dashboard/usage_totals"))
        assert not same_rows(got, [(*k, *v) for k, v in want.items()])
