"""Pipelines that write their outputs: streaming enrichment, tail, live mappings, publishers."""

from __future__ import annotations

import glob
import os

from pyspark.sql import functions as F

from ampline.operators.metrics import metrics_text
from ampline.plans import csp1, csp2, mappings, usage
from ampline.sources.archive import read_archive_folder_stream, read_archive_stream
from ampline.streaming import pipelines
from test_streaming import split_archive


def test_streaming_enrichment_matches_batch(spark, sf001, scratch):
    os.makedirs(f"{scratch}/live")
    split_archive(sf001, "csp2_feed", f"{scratch}/live", 3)
    out, chk = f"{scratch}/out", f"{scratch}/chk"
    pipelines.run_csp2_enrichment(read_archive_stream(spark, f"{scratch}/live", "csp2_feed", 1), sf001, out, chk)
    pipelines.run_csp2_enrichment(read_archive_stream(spark, f"{scratch}/live", "csp2_feed", 1), sf001, out, chk)
    got = spark.read.option("recursiveFileLookup", "true").parquet(f"{out}/canonical")
    parsed = got.select("source_partition", "source_offset", F.from_json(F.col("value").cast("string"), "customer_id string, charging_station_id string, kwh_charged float").alias("v"))
    have = sorted((r.source_partition, r.source_offset, r.v.customer_id, r.v.charging_station_id, r.v.kwh_charged) for r in parsed.collect())
    want = sorted(
        (r.source_partition, r.source_offset, r.customer_id, r.charging_station_id, r.kwh_charged)
        for r in csp2.enrich_csp2_feed(spark, sf001).collect()
    )
    assert have == want
    rejected = csp2.decode_csp2_feed(spark, sf001).where(F.col("reject_reason").isNotNull()).count()
    assert spark.read.option("recursiveFileLookup", "true").parquet(f"{out}/quarantine").count() == rejected


def test_streaming_tail_matches_batch(spark, sf001, scratch):
    os.makedirs(f"{scratch}/live")
    split_archive(sf001, "csp1_feed", f"{scratch}/live", 2)
    out, chk = f"{scratch}/out", f"{scratch}/chk"
    pipelines.run_csp1_tail(read_archive_stream(spark, f"{scratch}/live", "csp1_feed", 1), out, chk)
    got = sorted(r.value for r in spark.read.text(out).collect())
    want = sorted(r.line for r in csp1.tail_csp1_feed(spark, sf001).collect())
    assert got == want


def test_live_mapping_matches_batch(spark, sf001, scratch):
    os.makedirs(f"{scratch}/live")
    split_archive(sf001, "customer_map_log", f"{scratch}/live", 3)
    out, chk = f"{scratch}/out", f"{scratch}/chk"
    pipelines.run_live_mapping(read_archive_stream(spark, f"{scratch}/live", "customer_map_log", 1), "customer", out, chk)
    got = sorted(tuple(r) for r in pipelines.read_live_mapping(spark, out).collect())
    want = sorted(tuple(r) for r in mappings.latest_mapping_by_key(spark, sf001).where("mapping = 'customer'").collect())
    assert got == want


def test_publish_dashboard_writes_table_and_text(spark, sf001, scratch):
    usage.publish_dashboard(spark, sf001, scratch)
    files = sorted(glob.glob(f"{scratch}/metrics/part-*"))
    text = []
    for f in files:
        with open(f, encoding="utf-8") as fh:
            text.extend(fh.read().splitlines())
    stored = spark.read.parquet(f"{scratch}/usage_totals")
    want = [r.line for r in metrics_text(stored).orderBy("line_no").collect()]
    assert text == want
    assert stored.count() == usage.usage_totals(spark, sf001).count()


def test_mapping_publisher_stores_marks_after_write(spark, sf001, scratch):
    marks_path = f"{scratch}/marks"
    marks = mappings.run_mapping_publisher(spark, sf001, f"{scratch}/topics", marks_path)
    table = mappings.mapping_tables(spark, sf001)
    assert marks == {r.table_name: r.m for r in table.groupBy("table_name").agg(F.max("csp2_id").alias("m")).collect()}
    first = spark.read.parquet(f"{scratch}/topics/csp2_customer_id_mapping").count()
    assert mappings.run_mapping_publisher(spark, sf001, f"{scratch}/topics", marks_path) == marks
    assert spark.read.parquet(f"{scratch}/topics/csp2_customer_id_mapping").count() == first


def test_text_variants(spark):
    from ampline.functions.text import describe_csp1_copy, describe_transaction

    df = spark.createDataFrame([("c", 1.5, "s", 7)], "c string, k float, s string, t bigint")
    row = df.select(describe_csp1_copy(F.col("c"), F.col("k"), F.col("s")).alias("a"), describe_transaction(F.col("c"), F.col("k"), F.col("s"), F.col("t")).alias("b")).first()
    assert row.a == "CSP1! Customer c charged 1.5 kWh at the charging station s"
    assert row.b == "Customer c charged 1.5 kWh at the charging station s at timestamp 7"


def test_stream_wrappers_match_batch(spark, sf001):
    live = sorted(tuple(r) for r in pipelines.live_mapping_tables(spark, sf001).collect())
    assert live == sorted(tuple(r) for r in mappings.latest_mapping_by_key(spark, sf001).collect())
    cols = ["source_partition", "source_offset", "key", "customer_id", "charging_station_id", "kwh_charged"]
    streamed = sorted(tuple(r) for r in pipelines.csp2_enrichment_stream(spark, sf001).select(*cols).collect())
    batch = sorted(tuple(r) for r in csp2.enrich_csp2_feed(spark, sf001).select(*cols).collect())
    assert streamed == batch


def test_batch_writers(spark, sf001, scratch):
    from ampline.plans import providers

    csp1.run_decode_csp1(spark, sf001, f"{scratch}/csp1")
    decoded = csp1.decode_csp1_feed(spark, sf001)
    assert spark.read.parquet(f"{scratch}/csp1/accepted").count() == decoded.where("reject_reason is null").count()
    assert spark.read.parquet(f"{scratch}/csp1/quarantine").count() == decoded.where("reject_reason is not null").count()
    csp2.run_decode_csp2(spark, sf001, f"{scratch}/csp2")
    assert spark.read.parquet(f"{scratch}/csp2/accepted").count() + spark.read.parquet(f"{scratch}/csp2/quarantine").count() == csp2.decode_csp2_feed(spark, sf001).count()
    csp2.run_csp2_backfill(spark, sf001, f"{scratch}/backfill")
    assert spark.read.parquet(f"{scratch}/backfill/canonical").count() == csp2.enrich_csp2_as_of(spark, sf001).count()
    providers.write_canonical_topic(spark, sf001, f"{scratch}/topic")
    assert spark.read.parquet(f"{scratch}/topic/transactions_feed.parquet").count() == providers.canonical_transactions(spark, sf001).count()
    rejected = sum(f(spark, sf001).where("reject_reason is not null").count() for f in (csp1.decode_csp1_feed, csp2.decode_csp2_feed))
    assert spark.read.parquet(f"{scratch}/topic/quarantine").count() == rejected


def test_mapping_change_affects_only_later_batches(spark, scratch):
    import datetime as dt
    import struct

    from envelopes import EPOCH, envelope_df, envelope_rows

    def log(rows):
        return [(struct.pack(">i", k), v.encode(), "m", 0, i, EPOCH - dt.timedelta(days=1), 0) for i, (k, v) in enumerate(rows)]

    mapping_dir = f"{scratch}/mappings"
    live = f"{scratch}/live"
    os.makedirs(live)
    stations = log([(1, "CST2:A")])
    envelope_df(spark, stations).write.parquet(f"{mapping_dir}/station_map_log.parquet")
    envelope_df(spark, log([(7, "old-id")])).write.mode("overwrite").parquet(f"{mapping_dir}/customer_map_log.parquet")
    fact = '{"customer_id":7,"charging_station_id":1,"wh_charged":1000}'
    envelope_df(spark, envelope_rows([fact], topic="c")).coalesce(1).write.parquet(f"{live}/batch-0")
    out, chk = f"{scratch}/out", f"{scratch}/chk"
    pipelines.run_csp2_enrichment(read_archive_folder_stream(spark, live), mapping_dir, out, chk)
    # The mapping changes; a later fact sees the new value, the earlier one keeps the old.
    envelope_df(spark, log([(7, "old-id"), (7, "new-id")])).write.mode("overwrite").parquet(f"{mapping_dir}/customer_map_log.parquet")
    later = envelope_rows([fact], topic="c")
    later = [(k, v, t, p, 1, ts, tt) for (k, v, t, p, _, ts, tt) in later]
    envelope_df(spark, later).coalesce(1).write.parquet(f"{live}/batch-1")
    pipelines.run_csp2_enrichment(read_archive_folder_stream(spark, live), mapping_dir, out, chk)
    got = spark.read.option("recursiveFileLookup", "true").parquet(f"{out}/canonical")
    assert sorted((r.source_offset, r.key.decode()) for r in got.collect()) == [(0, "old-id"), (1, "new-id")]


def test_enrichment_reads_live_mapping_tables(spark, sf001, scratch):
    for mapping, log in (("customer", "customer_map_log"), ("station", "station_map_log")):
        pipelines.run_live_mapping(
            read_archive_stream(spark, sf001, log), mapping, f"{scratch}/{mapping}", f"{scratch}/{mapping}-chk"
        )
    source = pipelines.mappings_from_live_tables(f"{scratch}/customer", f"{scratch}/station")
    out, chk = f"{scratch}/out", f"{scratch}/chk"
    pipelines.run_csp2_enrichment(read_archive_stream(spark, sf001, "csp2_feed"), source, out, chk)
    got = spark.read.option("recursiveFileLookup", "true").parquet(f"{out}/canonical")
    assert got.count() == csp2.enrich_csp2_feed(spark, sf001).count()


def test_transactions_quarantine_and_csp1_republish(spark, sf001, scratch):
    from ampline.operators import decode
    from ampline.schemas import ENVELOPE

    usage.run_decode_transactions(spark, sf001, f"{scratch}/tx")
    decoded = usage.decode_transactions_feed(spark, sf001)
    assert spark.read.parquet(f"{scratch}/tx/quarantine").count() == decoded.where("reject_reason is not null").count()
    assert spark.read.parquet(f"{scratch}/tx/accepted").count() == decoded.where("reject_reason is null").count()
    csp1.run_publish_csp1(spark, sf001, f"{scratch}/pub")
    csp1.run_publish_csp1(spark, sf001, f"{scratch}/pub")
    archived = spark.read.schema(ENVELOPE).parquet(f"{scratch}/pub")
    again = decode.accepted(decode.decode_csp1(archived))
    original = decode.accepted(decode.decode_csp1(spark.read.schema(ENVELOPE).parquet(f"{sf001}/csp1_feed.parquet")))
    cols = ["partition", "offset", "customer_id", "charging_station_id", "kwh_charged"]
    assert sorted(tuple(r) for r in again.select(*cols).collect()) == sorted(tuple(r) for r in original.select(*cols).collect())


def test_reports_from_the_stored_typed_table(spark, sf001, scratch):
    from ampline.operators import totals

    usage.store_usage_records(spark, sf001, f"{scratch}/records")
    stored = usage.read_usage_records(spark, f"{scratch}/records", *usage.BOTH_KWH)
    got = sorted(tuple(r) for r in totals.usage_totals(stored).collect())
    want = sorted(tuple(r) for r in usage.usage_totals(spark, sf001).collect())
    assert [g[:3] for g in got] == [w[:3] for w in want]
    assert all(abs(g[3] - w[3]) <= 1e-9 * max(1.0, abs(w[3])) for g, w in zip(got, want))
