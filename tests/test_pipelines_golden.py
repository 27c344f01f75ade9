"""End-to-end golden cases on small hand-built archives, and the changelog and position rules."""

from __future__ import annotations

import datetime as dt
import json
import struct

from pyspark.sql import functions as F

from ampline.operators import lookups, totals
from ampline.operators.metrics import metrics_text, number_lines
from ampline.plans import csp2, mappings, providers
from ampline.sources.archive import next_positions
from ampline.sources.mapping_tables import incremental_rows
from compare import same_rows
from envelopes import EPOCH, envelope_df, envelope_rows

# Mappings made up for these tests.
CUSTOMERS = {500 + i: f"member-{i}" for i in range(1, 7)}
STATIONS = {i: f"CST2:POLE{i:02d}" for i in range(1, 11)}


def key32(i):
    return None if i is None else struct.pack(">i", i)


def write_archives(spark, folder, tables: dict):
    for name, rows in tables.items():
        envelope_df(spark, rows).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")


def csp1(c, s, e):
    d = {}
    if c is not None:
        d["customer_id"] = c
    if s is not None:
        d["charging_station_id"] = s
    if e is not None:
        d["kwh_charged"] = e
    return json.dumps(d)


def csp2_payload(c, s, e):
    d = {"charging_station_id": s, "wh_charged": e}
    if c is not None:
        d["customer_id"] = c
    return json.dumps(d)


def golden_folder(spark, folder):
    csp1_rows = envelope_rows(
        [
            csp1("rider-1", "A-100", 12.5),
            csp1("rider-1", "A-200", 0.25),
            csp1("rider-2", "A-100", 30.0),
            csp1("rider-2", "A-100", 30.0),
            csp1(None, "A-100", 1.0),
            csp1("rider-5", None, 2.0),
            csp1("rider-4", "A-300", None),
        ],
        topic="csp1_transactions",
    )
    csp2_rows = envelope_rows(
        [
            csp2_payload(501, 1, 12500.0),
            csp2_payload(501, 10, 100.0),
            csp2_payload(506, 1, 50000.0),
            csp2_payload(999, 1, 1000.0),
            csp2_payload(502, 11, 1000.0),
            csp2_payload(None, 1, 1000.0),
        ],
        topic="csp2_transactions",
    )
    cust_log = [
        (key32(k), v.encode(), "csp2_customer_id_mapping", 0, i, EPOCH - dt.timedelta(days=1), 0)
        for i, (k, v) in enumerate(CUSTOMERS.items())
    ]
    station_log = [
        (key32(k), v.encode(), "csp2_chargingstation_id_mapping", 0, i, EPOCH - dt.timedelta(days=1), 0)
        for i, (k, v) in enumerate(STATIONS.items())
    ]
    write_archives(
        spark,
        folder,
        {"csp1_feed": csp1_rows, "csp2_feed": csp2_rows, "customer_map_log": cust_log, "station_map_log": station_log},
    )
    return folder


GOLDEN_TOTALS = [
    ("customer", "member-1", 2, 12.600000001490116),
    ("customer", "CSP1:rider-1", 2, 12.75),
    ("customer", "CSP1:rider-2", 2, 60.0),
    ("customer", "CSP1:rider-4", 1, 0.0),
    ("customer", "CSP1:rider-5", 1, 2.0),
    ("customer", "CSP1:null", 1, 1.0),
    ("customer", "member-6", 1, 50.0),
    ("charging_station", "A-100", 4, 73.5),
    ("charging_station", "CST2:POLE01", 2, 62.5),
    ("charging_station", "CST2:POLE10", 1, 0.10000000149011612),
    ("charging_station", "A-200", 1, 0.25),
    ("charging_station", "A-300", 1, 0.0),
]


def test_merged_usage_totals_golden(spark, scratch):
    d = golden_folder(spark, scratch)
    got = providers.merged_usage_totals(spark, d)
    assert not same_rows([tuple(r) for r in got.collect()], GOLDEN_TOTALS)


def test_unmatched_reasons_golden(spark, scratch):
    d = golden_folder(spark, scratch)
    got = {r.offset: r.reason for r in csp2.unmatched_csp2_records(spark, d).collect()}
    assert got == {3: "unknown_customer", 4: "unknown_station", 5: "null_customer"}


def test_metrics_text_golden(spark):
    t = spark.createDataFrame(GOLDEN_TOTALS, "dimension string, entity_id string, transaction_count bigint, kwh_total double")
    lines = [r.line for r in metrics_text(t).orderBy("line_no").collect()]
    assert len(lines) == 32
    assert lines[0] == "# HELP transaction_count_per_chargingstation Transactions per Charging Station"
    assert lines[1] == "# TYPE transaction_count_per_chargingstation counter"
    assert lines[2] == 'transaction_count_per_chargingstation{charging_station = "A-100"} 4'
    assert 'transaction_charged_per_customer{customer = "member-1"} 12.600000' in lines
    assert lines[-1] == 'transaction_charged_per_customer{customer = "member-6"} 50.000000'


def test_metrics_text_empty_and_escaped(spark):
    empty = spark.createDataFrame([], "dimension string, entity_id string, transaction_count bigint, kwh_total double")
    assert metrics_text(empty).count() == 8
    # A made-up label with a quote, a backslash and a newline.
    odd = spark.createDataFrame([("customer", 'a"b\\c\nd', 1, 0.0078125)], empty.schema)
    lines = [r.line for r in metrics_text(odd).orderBy("line_no").collect()]
    assert 'transaction_count_per_customer{customer = "a\\"b\\\\c\\nd"} 1' in lines
    assert lines[-1].endswith(" 0.007813")


def test_number_lines_across_partitions(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("k"))
    got = number_lines(df, ["k"], partitions=7).collect()
    assert sorted((r.line_no, r.k) for r in got) == [(i + 1, i) for i in range(5000)]


def test_latest_by_key_rules(spark):
    log = [(1, "a"), (2, "b"), (1, "c"), (2, None), (3, None), (None, "z")]
    rows = [(key32(k), None if v is None else v.encode(), "m", 0, i, EPOCH, 0) for i, (k, v) in enumerate(log)]
    changes = lookups.decode_mapping_log(envelope_df(spark, rows), "customer")
    assert {(r.csp2_id, r.our_id) for r in lookups.latest_by_key(changes).collect()} == {(1, "c")}
    rows.append((key32(2), b"d", "m", 0, len(rows), EPOCH, 0))
    changes = lookups.decode_mapping_log(envelope_df(spark, rows), "customer")
    assert {(r.csp2_id, r.our_id) for r in lookups.latest_by_key(changes).collect()} == {(1, "c"), (2, "d")}


def test_as_of_rules(spark):
    def at(ms):
        return EPOCH + dt.timedelta(milliseconds=ms)

    log = [(key32(1), b"a", "m", 0, 0, at(10), 0), (key32(1), b"b", "m", 0, 1, at(20), 0), (key32(1), None, "m", 0, 2, at(30), 0)]
    changes = lookups.decode_mapping_log(envelope_df(spark, log), "customer")
    facts = spark.createDataFrame([(1, at(t), t) for t in (5, 10, 25, 35)], "customer_id int, record_time timestamp, t int")
    got = lookups.lookup_as_of(facts, lookups.validity_intervals(changes), "customer_id", "record_time", "resolved")
    assert {(r.t, r.resolved) for r in got.collect()} == {(10, "a"), (25, "b")}


def test_as_of_same_instant_takes_higher_offset(spark):
    t0 = EPOCH
    log = [(key32(1), b"x", "m", 0, 0, t0, 0), (key32(1), b"y", "m", 0, 1, t0, 0)]
    changes = lookups.decode_mapping_log(envelope_df(spark, log), "customer")
    facts = spark.createDataFrame([(1, t0)], "customer_id int, record_time timestamp")
    got = lookups.lookup_as_of(facts, lookups.validity_intervals(changes), "customer_id", "record_time", "resolved")
    assert [r.resolved for r in got.collect()] == ["y"]


def test_incremental_mark_misses_lower_inserts(spark):
    first = spark.createDataFrame([(1, "a"), (5, "b"), (9, "c")], "csp2_id bigint, our_id string")
    rows = incremental_rows(first, "t", None).collect()
    assert sorted(r.csp2_id for r in rows) == [1, 5, 9] and {r.next_mark for r in rows} == {9}
    later = spark.createDataFrame([(1, "a"), (5, "B"), (7, "d"), (9, "c"), (12, "e")], "csp2_id bigint, our_id string")
    assert [r.csp2_id for r in incremental_rows(later, "t", 9).collect()] == [12]


def test_resume_positions_rule(spark):
    df = spark.createDataFrame([("t", 0, 0), ("t", 0, 1), ("t", 0, 2), ("t", 1, 7), ("t", 1, 7)], "topic string, partition int, offset bigint")
    assert {(r.partition, r.next_offset) for r in next_positions(df).collect()} == {(0, 3), (1, 8)}


def test_record_key_counts_not_payload_customer(spark):
    recs = spark.createDataFrame([("x", "y", "S", 1.0)], "key string, customer_id string, charging_station_id string, kwh_charged float")
    got = {(r.dimension, r.entity_id) for r in totals.usage_totals(recs).collect()}
    assert got == {("customer", "x"), ("charging_station", "S")}


def test_publish_mapping_tables_round_trip(spark, sf001):
    published = mappings.publish_mapping_tables(spark, sf001)
    table = mappings.mapping_tables(spark, sf001)
    decoded = published.select(
        F.col("topic"),
        F.conv(F.hex("key"), 16, 10).cast("bigint").alias("u"),
        F.col("value").cast("string").alias("our_id"),
    ).withColumn("csp2_id", F.when(F.col("u") >= 2**31, F.col("u") - 2**32).otherwise(F.col("u")))
    got = sorted((r.topic, r.csp2_id, r.our_id) for r in decoded.collect())
    want = sorted(("csp2_" + r.table_name, r.csp2_id, r.our_id) for r in table.collect())
    assert got == want


def brute_as_of(sf001):
    """Each accepted CSP2 fact with a customer id, resolved by scanning its id's changes."""
    import collections

    import pyarrow.parquet as pq

    import brute

    changes = collections.defaultdict(list)
    seen = set()
    for r in pq.read_table(f"{sf001}/customer_map_log.parquet").to_pylist():
        k = brute.int32_key(r["key"])
        if k is None or (r["partition"], r["offset"]) in seen:
            continue
        seen.add((r["partition"], r["offset"]))
        changes[k].append((r["timestamp"], r["offset"], r["partition"], None if r["value"] is None else r["value"].decode("utf-8", "replace")))
    out, seen = {}, set()
    for r in pq.read_table(f"{sf001}/csp2_feed.parquet").to_pylist():
        if (r["partition"], r["offset"]) in seen:
            continue
        seen.add((r["partition"], r["offset"]))
        d = brute.decode_csp2(r["value"])
        if d["reject_reason"] is not None or d["customer_id"] is None:
            continue
        past = [c for c in changes.get(d["customer_id"], []) if c[0] <= r["timestamp"]]
        if not past:
            continue
        value = max(past)[3]
        if value is not None:
            out[(r["partition"], r["offset"])] = value
    return out


def test_as_of_replay_matches_brute_force_with_small_blocks(spark, sf001):
    from ampline.operators import lookups as lk

    want = brute_as_of(sf001)
    got = {(r.partition, r.offset): r.customer_id for r in csp2.lookup_as_of_replay(spark, sf001).collect()}
    assert got == want
    changes = mappings.mapping_changes(spark, sf001, "customer", distinct=False)
    small = lk.validity_intervals(changes, block_ms=3_600_000)
    whole = lk.validity_intervals(changes, block_ms=10**15)
    assert sorted(tuple(r) for r in small.collect()) == sorted(tuple(r) for r in whole.collect())


def test_scan_resumes_from_stored_positions(spark, sf001):
    from ampline.plans import archive

    everything = archive.scan_feed_records(spark, sf001, ["csp1_feed"])
    first = everything.where("offset < 100")
    positions = next_positions(first.select("topic", "partition", "offset"))
    rest = archive.scan_feed_records(spark, sf001, ["csp1_feed"], positions)
    assert first.count() + rest.count() == everything.count()
    assert rest.where("offset < 100").count() == 0
