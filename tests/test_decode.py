"""Payload decoding: golden cases, and the whole feeds against a brute-force decoder."""

from __future__ import annotations

import math

import pytest

import brute
from ampline.operators import decode
from ampline.sources.archive import read_archive
from envelopes import envelope_df, envelope_rows

# Deliberately malformed and odd payloads, made up for these tests.
CSP2_CASES = [
    ('{"customer_id":1,"wh_charged":1.5,"x":1}', (1, None, 1.5, None)),
    ("{}", (None, None, 0.0, None)),
    ('{"customerId":1}', (None, None, 0.0, None)),
    ('{"Customer_Id":1}', (None, None, 0.0, None)),
    ('{"customer_id":"1","wh_charged":"1.5"}', (1, None, 1.5, None)),
    ('{"customer_id":1.0,"wh_charged":2}', (1, None, 2.0, None)),
    ("{customer_id:1}", (1, None, 0.0, None)),
    ("{'customer_id':1}", (1, None, 0.0, None)),
    ('{"customer_id":1,"customer_id":2}', (2, None, 0.0, None)),
    ('{"customer_id":1.5}', (None, None, None, "bad_id")),
    ('{"customer_id":3000000000}', (None, None, None, "bad_id")),
    ('{"customer_id":-2147483648,"charging_station_id":2147483647}', (-(2**31), 2**31 - 1, 0.0, None)),
    ('{"customer_id":1', (None, None, None, "malformed_json")),
    ('[{"customer_id":1}]', (None, None, None, "not_an_object")),
    ("[1,2", (None, None, None, "malformed_json")),
    ("null", (None, None, None, "not_an_object")),
    ("42", (None, None, None, "not_an_object")),
    ("nul", (None, None, None, "malformed_json")),
    (b"", (None, None, None, "empty_value")),
    (None, (None, None, None, "null_value")),
    ('{"wh_charged":NaN}', (None, None, None, "non_finite_energy")),
    ('{"wh_charged":"NaN"}', (None, None, None, "non_finite_energy")),
    ('{"wh_charged":Infinity}', (None, None, None, "non_finite_energy")),
    ('{"customer_id":1} x', (1, None, 0.0, None)),
    ('{"customer_id":null,"charging_station_id":7,"wh_charged":null}', (None, 7, 0.0, None)),
]


def test_csp2_golden_cases(spark):
    rows = envelope_rows([c for c, _ in CSP2_CASES])
    got = decode.decode_csp2(envelope_df(spark, rows)).orderBy("offset").collect()
    assert len(got) == len(CSP2_CASES)
    for r, (payload, want) in zip(got, CSP2_CASES):
        have = (r.customer_id, r.charging_station_id, r.wh_charged, r.reject_reason)
        assert have == want, payload


def test_csp1_keeps_text_verbatim_and_prefix_free(spark):
    # Made-up ids with spaces, tabs, case and non-ASCII forms.
    payloads = [
        '{"customer_id":" usr-1 ","charging_station_id":"DE*A\\tB","kwh_charged":"1.25e1"}',
        '{"customer_id":"Usr-\\u00e9","kwh_charged":-3}',
        '{"customer_id":20151,"kwh_charged":0}',
        b'{"customer_id":"bad\xff\xfe","kwh_charged":1}',
    ]
    got = decode.decode_csp1(envelope_df(spark, envelope_rows(payloads))).orderBy("offset").collect()
    assert got[0].customer_id == " usr-1 " and got[0].charging_station_id == "DE*A\tB" and got[0].kwh_charged == 12.5
    assert got[1].customer_id == "Usr-é" and got[1].kwh_charged == -3.0
    assert got[2].customer_id == "20151"
    assert got[3].customer_id == "bad��"
    assert all(r.reject_reason is None for r in got)


def test_archive_copies_collapse_but_equal_payloads_stay(spark):
    rows = envelope_rows(['{"customer_id":"a"}', '{"customer_id":"a"}'])
    rows.append(rows[0])
    got = decode.decode_csp1(envelope_df(spark, rows)).collect()
    assert sorted(r.offset for r in got) == [0, 1]


def _compare(spark, data_dir, name, spark_decode, brute_decode, fields):
    env = read_archive(spark, data_dir, name)
    got = {(r.partition, r.offset): r for r in spark_decode(env, extra=("key",) if name != "transactions_feed" else ()).collect()}
    raw = env.select("partition", "offset", "value").distinct().collect()
    assert len(got) == len({(r.partition, r.offset) for r in raw})
    mismatches = []
    for r in raw:
        want = brute_decode(r.value)
        have = got[(r.partition, r.offset)]
        if want["reject_reason"] != have.reject_reason:
            mismatches.append((r.value, want, have))
            continue
        if want["reject_reason"] is None:
            for f in fields:
                a, b = want[f], have[f]
                if isinstance(a, float) and isinstance(b, float):
                    if not (a == b or (math.isnan(a) and math.isnan(b))):
                        mismatches.append((r.value, f, a, b))
                elif a != b:
                    mismatches.append((r.value, f, a, b))
    assert not mismatches, mismatches[:5]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_feeds_match_brute_force(spark, scale):
    import conftest

    d = conftest.data_dir(scale)
    _compare(spark, d, "csp1_feed", decode.decode_csp1, brute.decode_csp1, ["customer_id", "charging_station_id", "kwh_charged"])
    _compare(spark, d, "csp2_feed", decode.decode_csp2, brute.decode_csp2, ["customer_id", "charging_station_id", "wh_charged"])
    _compare(
        spark,
        d,
        "transactions_feed",
        decode.decode_transactions,
        brute.decode_transaction,
        ["customer_id", "charging_station_id", "kwh_charged", "timestamp"],
    )


def test_accepted_plus_rejected_equal_records(spark, sf001):
    env = read_archive(spark, sf001, "csp1_feed")
    d = decode.decode_csp1(env)
    n = env.select("topic", "partition", "offset").distinct().count()
    assert decode.accepted(d).count() + decode.rejected(d).count() == n


def test_parse_runs_once_per_row(spark, sf001):
    plan = decode.canonical_usage(read_archive(spark, sf001, "transactions_feed"))._jdf.queryExecution().executedPlan().toString()
    # One typed parse for every row; the all-text parse only for rows it flags.
    assert plan.count("from_json(StructField") == 2, plan
    assert plan.count("THEN from_json(StructField") == 1, plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan
