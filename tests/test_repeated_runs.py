"""Batch runs that fail before their last write and are repeated, and positions in written topics."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from ampline.plans import csp1, mappings
from ampline.schemas import CANONICAL_ROWS
from ampline.sources.archive import read_archive_stream
from ampline.sources.sinks import MAX_SOURCE_PARTITIONS, canonical_records
from ampline.streaming import pipelines, relay
from compare import same_rows
from test_streaming import split_archive


def fail(*_):
    raise RuntimeError("simulated crash")


def test_a_failed_batch_run_repeated_under_a_new_id_adds_nothing(spark, sf0001, scratch, monkeypatch):
    real = relay.next_positions
    monkeypatch.setattr(relay, "next_positions", fail)
    with pytest.raises(RuntimeError):
        relay.run_incremental_csp1(spark, sf0001, scratch, "monday")
    monkeypatch.setattr(relay, "next_positions", real)
    relay.run_incremental_csp1(spark, sf0001, scratch, "tuesday")
    relay.run_incremental_csp1(spark, sf0001, scratch, "tuesday")
    relay.run_incremental_csp1(spark, sf0001, scratch, "wednesday")
    want = [tuple(r) for r in csp1.normalize_csp1_feed(spark, sf0001).collect()]
    assert want and not same_rows([tuple(r) for r in relay.relay_output(spark, scratch).collect()], want)
    rejected = csp1.decode_csp1_feed(spark, sf0001).where("reject_reason is not null").count()
    assert relay.relay_quarantine(spark, scratch).count() == rejected


def test_lookups_read_what_incremental_runs_publish(spark, scratch, monkeypatch):
    def table(name: str, ids: list[int]) -> None:
        pq.write_table(pa.table({"csp2_id": ids, "our_id": [f"{name}-{i}" for i in ids]}), f"{scratch}/{name}.parquet")

    def publish():
        mappings.run_mapping_publisher(spark, scratch, f"{scratch}/topics", f"{scratch}/marks")

    table("customer_id_mapping", [1, 2, 5])
    table("chargingstation_id_mapping", [7])
    publish()
    table("customer_id_mapping", [1, 2, 5, 8, 9, 1 << 31])
    real = mappings.store_marks
    monkeypatch.setattr(mappings, "store_marks", fail)
    with pytest.raises(RuntimeError):
        publish()
    monkeypatch.setattr(mappings, "store_marks", real)
    publish()
    got = {(r.mapping, r.csp2_id, r.our_id) for r in mappings.published_mapping(spark, f"{scratch}/topics").collect()}
    assert got == {("customer", i, f"customer_id_mapping-{i}") for i in (1, 2, 5, 8, 9)} | {
        ("station", 7, "chargingstation_id_mapping-7")
    }
    rows = spark.read.parquet(f"{scratch}/topics/csp2_customer_id_mapping")
    assert rows.distinct().count() == rows.select("partition", "offset").distinct().count() == 5
    assert {r.csp2_id for r in spark.read.parquet(f"{scratch}/topics/quarantine/customer_id_mapping").collect()} == {1 << 31}


def test_positions_of_different_records_differ(spark):
    partitions = [0, 1, 1023, 1024, 1025, MAX_SOURCE_PARTITIONS - 1]
    rows = [(p, o, "k", "k", "s", 1.0, 0) for p in partitions for o in range(20)]
    records = canonical_records(spark.createDataFrame(rows, CANONICAL_ROWS), "csp1_transactions")
    assert records.select("offset").distinct().count() == len(rows)
    beyond = spark.createDataFrame([(MAX_SOURCE_PARTITIONS, 0, "k", "k", "s", 1.0, 0)], CANONICAL_ROWS)
    with pytest.raises(PySparkException, match="no position"):
        canonical_records(beyond, "csp1_transactions").collect()


def test_live_tables_keep_few_versions(spark, sf0001, scratch):
    os.makedirs(f"{scratch}/live")
    split_archive(sf0001, "customer_map_log", f"{scratch}/live", 6)
    stream = read_archive_stream(spark, f"{scratch}/live", "customer_map_log", 1)
    pipelines.run_live_mapping(stream, "customer", f"{scratch}/out", f"{scratch}/chk")
    assert len([n for n in os.listdir(f"{scratch}/out") if n.startswith("version-")]) == pipelines.KEPT_VERSIONS
    want = mappings.latest_mapping_by_key(spark, sf0001).where(F.col("mapping") == "customer")
    got = pipelines.read_live_mapping(spark, f"{scratch}/out")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
