"""Properties: decoding inverts encoding, and keys survive the 4-byte form."""

from __future__ import annotations

import json
import math
import struct

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ampline.functions import wire
from ampline.operators import decode
from ampline.schemas import CANONICAL
from envelopes import envelope_df, envelope_rows

text = st.one_of(st.none(), st.text(max_size=40))
finite_f32 = st.floats(width=32, allow_nan=False, allow_infinity=False)
rows = st.lists(
    st.tuples(text, text, finite_f32, st.one_of(st.none(), st.integers(min_value=-(2**62), max_value=2**62))),
    min_size=1,
    max_size=30,
)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows)
def test_encode_then_decode_gives_the_same_fields(spark, data):
    df = spark.createDataFrame(data, CANONICAL)
    payloads = [r[0] for r in df.select(wire.json_bytes("customer_id", "charging_station_id", "kwh_charged", "timestamp")).collect()]
    decoded = decode.decode_transactions(envelope_df(spark, envelope_rows(payloads))).orderBy("offset").collect()
    assert len(decoded) == len(data)
    for got, (c, s, k, t) in zip(decoded, data):
        assert got.reject_reason is None
        assert (got.customer_id, got.charging_station_id, got.timestamp) == (c, s, t)
        assert got.kwh_charged == k or (math.isnan(got.kwh_charged) and math.isnan(k))


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.integers(min_value=-(2**31), max_value=2**31 - 1), min_size=1, max_size=50))
def test_int32_keys_round_trip(spark, ids):
    df = spark.createDataFrame([(i,) for i in ids], "id int")
    out = df.select("id", wire.int32_to_be_bytes(F.col("id")).alias("k")).select(
        "id", "k", wire.int32_from_be_bytes(F.col("k")).alias("back")
    ).collect()
    for r in out:
        assert bytes(r.k) == struct.pack(">i", r.id)
        assert r.back == r.id


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.one_of(st.none(), st.binary(max_size=30), st.text(max_size=30).map(str.encode)), min_size=1, max_size=30))
def test_accepted_plus_rejected_is_every_record(spark, payloads):
    # Arbitrary bytes, most of them not JSON.
    decoded = decode.decode_csp2(envelope_df(spark, envelope_rows(payloads))).collect()
    assert len(decoded) == len(payloads)
    for r in decoded:
        if r.reject_reason is None:
            assert r.wh_charged is not None and math.isfinite(r.wh_charged)
        else:
            assert r.reject_reason in wire.REJECT_REASONS
            assert r.customer_id is None and r.wh_charged is None


keyed_rows = st.lists(
    st.tuples(st.text(min_size=1, max_size=5), st.text(min_size=1, max_size=5), st.floats(width=32, min_value=-1e6, max_value=1e6)),
    min_size=1,
    max_size=40,
)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(keyed_rows)
def test_customer_and_station_totals_agree_without_null_keys(spark, data):
    from ampline.operators.totals import usage_totals

    df = spark.createDataFrame(data, "key string, charging_station_id string, kwh_charged float")
    sums = {
        r.dimension: (r.n, r.kwh)
        for r in usage_totals(df).groupBy("dimension").agg(F.sum("transaction_count").alias("n"), F.sum("kwh_total").alias("kwh")).collect()
    }
    assert sums["customer"][0] == sums["charging_station"][0] == len(data)
    assert math.isclose(sums["customer"][1], sums["charging_station"][1], rel_tol=1e-9, abs_tol=1e-6)


def _name(style: str, name: str) -> str:
    return {"double": f'"{name}"', "single": f"'{name}'", "bare": name}[style]


id_values = st.one_of(
    st.integers(min_value=-(2**31), max_value=2**31 - 1).map(str),
    st.integers(min_value=2**31, max_value=2**40).map(str),
    st.integers(min_value=-1000, max_value=1000).map(lambda i: f"{i}.0"),
    st.integers(min_value=-1000, max_value=1000).map(lambda i: f"{i}.5"),
    st.integers(min_value=0, max_value=10**6).map(lambda i: f'"{i}"'),
    st.just("null"),
)
energy_values = st.one_of(
    st.floats(min_value=-1e6, max_value=1e6, allow_nan=False).map(repr),
    st.integers(min_value=-(10**6), max_value=10**6).map(str),
    st.floats(min_value=0, max_value=1e5, allow_nan=False).map(lambda x: f'"{x!r}"'),
    st.sampled_from(["NaN", "null", "1e3", "2.5E-1"]),
)
payloads = st.builds(
    lambda fields, style, space, tail, cut: (
        "{" + ("," + space).join(f"{_name(style, n)}:{space}{v}" for n, v in fields) + "}" + tail
    )[: cut if cut else None],
    st.lists(
        st.one_of(
            st.tuples(st.just("customer_id"), id_values),
            st.tuples(st.just("charging_station_id"), id_values),
            st.tuples(st.just("wh_charged"), energy_values),
            st.tuples(st.sampled_from(["customerId", "extra"]), st.just("1")),
        ),
        max_size=5,
    ),
    st.sampled_from(["double", "single", "bare"]),
    st.sampled_from(["", " "]),
    st.sampled_from(["", " x", "]"]),
    st.one_of(st.none(), st.integers(min_value=1, max_value=40)),
)


@settings(max_examples=30, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(payloads, min_size=1, max_size=40))
def test_csp2_decoding_agrees_with_brute_force(spark, texts):
    # Made-up payloads in the shapes providers send, including broken ones.
    import brute

    decoded = decode.decode_csp2(envelope_df(spark, envelope_rows(texts))).orderBy("offset").collect()
    for text, got in zip(texts, decoded):
        want = brute.decode_csp2(text.encode("utf-8"))
        assert got.reject_reason == want["reject_reason"], text
        if want["reject_reason"] is None:
            assert (got.customer_id, got.charging_station_id) == (want["customer_id"], want["charging_station_id"]), text
            assert got.wh_charged == want["wh_charged"], text


text_values = st.one_of(
    st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=12).map(lambda s: json.dumps(s)),
    st.integers(min_value=0, max_value=10**9).map(str),
    st.just("null"),
)
timestamp_values = st.one_of(
    st.integers(min_value=0, max_value=2 * 10**12).map(str),
    st.integers(min_value=0, max_value=2 * 10**12).map(lambda i: f'"{i}"'),
    st.just("null"),
)
canonical_payloads = st.builds(
    lambda fields, style, tail, cut: (
        "{" + ",".join(f"{_name(style, n)}:{v}" for n, v in fields) + "}" + tail
    )[: cut if cut else None],
    st.lists(
        st.one_of(
            st.tuples(st.just("customer_id"), text_values),
            st.tuples(st.just("charging_station_id"), text_values),
            st.tuples(st.just("kwh_charged"), energy_values),
            st.tuples(st.just("timestamp"), timestamp_values),
        ),
        max_size=5,
    ),
    st.sampled_from(["double", "single", "bare"]),
    st.sampled_from(["", " trailing"]),
    st.one_of(st.none(), st.integers(min_value=1, max_value=40)),
)


@settings(max_examples=30, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(canonical_payloads, min_size=1, max_size=40))
def test_text_payload_decoding_agrees_with_brute_force(spark, texts):
    # Made-up payloads in the shapes the canonical topic and CSP1 carry, including broken ones.
    import brute

    env = envelope_df(spark, envelope_rows(texts))
    canonical = decode.decode_transactions(env).orderBy("offset").collect()
    provider = decode.decode_csp1(env).orderBy("offset").collect()
    for text, got, got1 in zip(texts, canonical, provider):
        want = brute.decode_transaction(text.encode("utf-8"))
        want1 = brute.decode_csp1(text.encode("utf-8"))
        assert got.reject_reason == want["reject_reason"] and got1.reject_reason == want1["reject_reason"], text
        if want["reject_reason"] is None:
            have = (got.customer_id, got.charging_station_id, got.kwh_charged, got.timestamp)
            assert have == (want["customer_id"], want["charging_station_id"], want["kwh_charged"], want["timestamp"]), text
            assert (got1.customer_id, got1.kwh_charged) == (want1["customer_id"], want1["kwh_charged"]), text
