"""Streaming jobs: any split into micro-batches, stops and restarts give the batch answer."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ampline.operators import decode
from ampline.plans import csp1, usage
from ampline.sources.archive import read_archive_stream
from ampline.streaming import relay
from ampline.streaming import totals as stotals
from ampline.streaming.store import TotalsStore
from compare import same_rows
from envelopes import envelope_df, envelope_rows


def split_archive(src: str, name: str, folder: str, parts: int) -> list[str]:
    """Write ``name`` as ``parts`` files in row order, the last one repeating some earlier rows as archive copies."""
    t = pq.read_table(f"{src}/{name}.parquet")
    n = t.num_rows
    paths = []
    for i in range(parts):
        piece = t.slice(i * n // parts, (i + 1) * n // parts - i * n // parts)
        if i == parts - 1:
            piece = pa.concat_tables([piece, t.slice(0, 25)])
        path = f"{folder}/{name}-{i}.parquet"
        paths.append(path)
        pq.write_table(piece, path)
    return paths


def test_continuous_totals_survive_restart(spark, sf001, scratch):
    staged = f"{scratch}/staged"
    live = f"{scratch}/live"
    os.makedirs(staged)
    os.makedirs(live)
    paths = split_archive(sf001, "transactions_feed", staged, 3)
    out, chk = f"{scratch}/out", f"{scratch}/chk"
    # First run sees two files, in one file per micro-batch.
    for p in paths[:2]:
        os.link(p, f"{live}/{os.path.basename(p)}")
    stotals.run_usage_totals(read_archive_stream(spark, live, "transactions_feed", 1), out, chk)
    # Restart with the rest of the archive, including stored copies of early rows.
    os.link(paths[2], f"{live}/{os.path.basename(paths[2])}")
    stotals.run_usage_totals(read_archive_stream(spark, live, "transactions_feed", 1), out, chk)
    # A restart with nothing new adds nothing.
    stotals.run_usage_totals(read_archive_stream(spark, live, "transactions_feed", 1), out, chk)
    updates = stotals.read_updates(spark, out)
    assert updates.select("batch_id").distinct().count() == 3
    got = stotals.latest_totals(updates)
    want = usage.usage_totals(spark, sf001)
    assert not same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in want.collect()])


def test_exactly_once_relay_with_restarts(spark, sf001, scratch):
    staged = f"{scratch}/staged"
    live = f"{scratch}/live"
    os.makedirs(staged)
    os.makedirs(live)
    paths = split_archive(sf001, "csp1_feed", staged, 4)
    out, chk = f"{scratch}/out", f"{scratch}/chk"
    for i, p in enumerate(paths):
        os.link(p, f"{live}/{os.path.basename(p)}")
        relay.run_csp1_relay(read_archive_stream(spark, live, "csp1_feed", 2), out, chk)
    relay.run_csp1_relay(read_archive_stream(spark, live, "csp1_feed", 2), out, chk)
    got = relay.relay_output(spark, out)
    want = csp1.normalize_csp1_feed(spark, sf001)
    assert got.count() == got.select("source_partition", "source_offset").distinct().count()
    assert not same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in want.collect()])
    rejected = csp1.decode_csp1_feed(spark, sf001).where(F.col("reject_reason").isNotNull()).count()
    assert relay.relay_quarantine(spark, out).count() == rejected


@pytest.mark.parametrize("as_topic", [False, True])
def test_relay_carries_payloads_of_rejects_only(spark, scratch, monkeypatch, as_topic):
    good = '{"customer_id":"c","charging_station_id":"s","kwh_charged":1.5}'
    # Made-up payloads: a repeated one, one without fields, and three that can't be decoded.
    made = envelope_rows([good, good, "{}", "not json", b"", None])
    envelope_df(spark, made + made[2:5]).write.parquet(f"{scratch}/csp1_feed.parquet")
    real, carried = decode.quarantine_rows, []

    def look(batch):
        carried.extend((r.offset, None if r.value is None else bytes(r.value)) for r in batch.collect())
        return real(batch)

    monkeypatch.setattr(decode, "quarantine_rows", look)
    stream = read_archive_stream(spark, scratch, "csp1_feed")
    relay.run_csp1_relay(stream, f"{scratch}/out", f"{scratch}/chk", as_topic=as_topic)
    assert sorted(carried) == [(0, None), (1, None), (2, None), (3, b"not json"), (4, b""), (5, None)]
    rejects = relay.relay_quarantine(spark, f"{scratch}/out").orderBy("offset").collect()
    assert [(r.offset, r.value) for r in rejects] == [(3, b"not json"), (4, b""), (5, None)]


def test_incremental_batch_runs_add_each_record_once(spark, sf001, scratch):
    staged = f"{scratch}/staged"
    os.makedirs(staged)
    t = pq.read_table(f"{sf001}/csp1_feed.parquet")
    # First run: records below a cut offset in every partition.
    cut = pa.compute.less(t.column("offset"), pa.scalar(200, pa.int64()))
    pq.write_table(t.filter(cut), f"{staged}/csp1_feed.parquet")
    out = f"{scratch}/out"
    first = relay.run_incremental_csp1(spark, staged, out, "run-1")
    pq.write_table(t, f"{staged}/csp1_feed.parquet")
    second = relay.run_incremental_csp1(spark, staged, out, "run-2")
    third = relay.run_incremental_csp1(spark, staged, out, "run-3")
    assert third.count() == 0
    both = [tuple(r) for r in first.collect()] + [tuple(r) for r in second.collect()]
    want = [tuple(r) for r in csp1.normalize_csp1_feed(spark, sf001).collect()]
    assert not same_rows(both, want)


def test_totals_store_merges_each_batch_once(spark, sf001, scratch):
    got = usage.totals_upsert(spark, sf001, store_dir=f"{scratch}/store")
    want = usage.usage_totals(spark, sf001)
    assert not same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in want.collect()])
    store = TotalsStore(spark, f"{scratch}/store")
    assert store.log().count() == 2
    assert store.apply("history", usage.usage_totals(spark, sf001)) is False


def test_totals_can_be_scanned_from_state(spark, sf001, scratch):
    out, chk = f"{scratch}/out", f"{scratch}/chk"
    stotals.run_usage_totals(read_archive_stream(spark, sf001, "transactions_feed"), out, chk)
    got = stotals.totals_from_state(spark, chk)
    want = usage.usage_totals(spark, sf001)
    assert not same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in want.collect()])


def test_totals_without_deduplication_count_copies(spark, sf001, scratch):
    # Without record-id state, an archive's stored copies count again.
    out, chk = f"{scratch}/out", f"{scratch}/chk"
    stotals.run_usage_totals(read_archive_stream(spark, sf001, "transactions_feed"), out, chk, deduplicate=False)
    got = stotals.latest_totals(stotals.read_updates(spark, out)).where("dimension = 'customer'").agg(F.sum("transaction_count")).first()[0]
    deduped = usage.usage_totals(spark, sf001).where("dimension = 'customer'").agg(F.sum("transaction_count")).first()[0]
    raw = pq.read_table(f"{sf001}/transactions_feed.parquet", columns=["offset"]).num_rows
    assert deduped < got <= raw


def test_relay_crash_inside_a_batch_then_restart(spark, sf001, scratch, monkeypatch):
    from pyspark.errors import StreamingQueryException

    from ampline.operators import decode

    os.makedirs(f"{scratch}/live")
    split_archive(sf001, "csp1_feed", f"{scratch}/live", 3)
    out, chk = f"{scratch}/out", f"{scratch}/chk"
    real = decode.quarantine_rows
    calls = {"n": 0}

    def crash_on_second_batch(batch):
        # Simulated crash: batch 1 has written its canonical rows but not its rejects.
        calls["n"] += 1
        if calls["n"] == 2:
            raise RuntimeError("simulated crash")
        return real(batch)

    monkeypatch.setattr(decode, "quarantine_rows", crash_on_second_batch)
    try:
        relay.run_csp1_relay(read_archive_stream(spark, f"{scratch}/live", "csp1_feed", 1), out, chk)
        raise AssertionError("the stream should have failed")
    except StreamingQueryException:
        pass
    monkeypatch.setattr(decode, "quarantine_rows", real)
    relay.run_csp1_relay(read_archive_stream(spark, f"{scratch}/live", "csp1_feed", 1), out, chk)
    got = relay.relay_output(spark, out)
    want = csp1.normalize_csp1_feed(spark, sf001)
    assert got.count() == got.select("source_partition", "source_offset").distinct().count()
    assert not same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in want.collect()])
    rejected = csp1.decode_csp1_feed(spark, sf001).where(F.col("reject_reason").isNotNull()).count()
    assert relay.relay_quarantine(spark, out).count() == rejected


def test_totals_replayed_batch_adds_nothing(spark, sf001, scratch, monkeypatch):
    from pyspark.errors import StreamingQueryException

    os.makedirs(f"{scratch}/live")
    split_archive(sf001, "transactions_feed", f"{scratch}/live", 3)
    out, chk = f"{scratch}/out", f"{scratch}/chk"
    real = stotals._write_updates

    def write_then_crash(out_dir):
        inner = real(out_dir)

        def write(batch, batch_id):
            inner(batch, batch_id)
            if batch_id == 1:
                # Simulated crash after the batch's output, before its commit.
                raise RuntimeError("simulated crash")

        return write

    monkeypatch.setattr(stotals, "_write_updates", write_then_crash)
    try:
        stotals.run_usage_totals(read_archive_stream(spark, f"{scratch}/live", "transactions_feed", 1), out, chk)
        raise AssertionError("the stream should have failed")
    except StreamingQueryException:
        pass
    monkeypatch.setattr(stotals, "_write_updates", real)
    stotals.run_usage_totals(read_archive_stream(spark, f"{scratch}/live", "transactions_feed", 1), out, chk)
    got = stotals.latest_totals(stotals.read_updates(spark, out))
    want = usage.usage_totals(spark, sf001)
    assert not same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in want.collect()])


def test_totals_store_retry_after_unlogged_version(spark, sf001, scratch):
    records = usage.usage_records(spark, sf001, *usage.BOTH_KWH, "record_time")
    cut = F.to_timestamp(F.lit("2026-02-16 00:00:00+00:00"))
    history = usage.totals.usage_totals(records.where(F.col("record_time") < cut))
    batch = usage.totals.usage_totals(records.where(F.col("record_time") >= cut))
    store = TotalsStore(spark, f"{scratch}/store")
    store.apply("history", history)
    # Simulated crash: the next version's files exist, but the log never recorded them.
    batch.write.parquet(f"{scratch}/store/version=1")
    assert store.current().count() == history.count()
    assert store.apply("batch", batch) is True
    got = [tuple(r) for r in store.current().collect()]
    assert not same_rows(got, [tuple(r) for r in usage.usage_totals(spark, sf001).collect()])
