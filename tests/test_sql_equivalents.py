"""Archive and mapping jobs against the same results stated in SQL, run in DuckDB."""

from __future__ import annotations

import os

import duckdb
import pytest

import conftest
from ampline.plans import archive, mappings
from compare import same_rows

TABLES = [
    "csp1_feed",
    "csp2_feed",
    "transactions_feed",
    "customer_map_log",
    "station_map_log",
    "customer_id_mapping",
    "chargingstation_id_mapping",
]

CASES = [
    (archive.scan_feed_records, archive.SCAN_FEED_RECORDS_SQL),
    (archive.resume_positions, archive.RESUME_POSITIONS_SQL),
    (archive.archive_duplicate_records, archive.ARCHIVE_DUPLICATE_RECORDS_SQL),
    (archive.duplicate_payload_audit, archive.DUPLICATE_PAYLOAD_AUDIT_SQL),
    (archive.late_record_audit, archive.LATE_RECORD_AUDIT_SQL),
    (archive.partition_skew_report, archive.PARTITION_SKEW_REPORT_SQL),
    (mappings.decode_mapping_log, mappings.DECODE_MAPPING_LOG_SQL),
    (mappings.latest_mapping_by_key, mappings.LATEST_MAPPING_BY_KEY_SQL),
    (mappings.mapping_table_size, mappings.MAPPING_TABLE_SIZE_SQL),
    (mappings.mapping_change_history, mappings.MAPPING_CHANGE_HISTORY_SQL),
    (mappings.mapping_log_drift, mappings.MAPPING_LOG_DRIFT_SQL),
    (mappings.incremental_mapping_ingest, mappings.INCREMENTAL_MAPPING_INGEST_SQL),
]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_dir, t + '.parquet')}')")
    return con


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_its_sql(spark, scale, job, sql):
    d = conftest.data_dir(scale)
    got = job(spark, d)
    want = duck(d).sql(sql)
    assert [c.lower() for c in want.columns] == [c.lower() for c in got.columns]
    diffs = same_rows([tuple(r) for r in got.collect()], want.fetchall())
    assert not diffs, diffs[:3]


def test_change_history_with_small_blocks_matches_sql(spark, sf001):
    got = mappings.mapping_change_history(spark, sf001, block_offsets=3)
    want = duck(sf001).sql(mappings.MAPPING_CHANGE_HISTORY_SQL)
    diffs = same_rows([tuple(r) for r in got.collect()], want.fetchall())
    assert not diffs, diffs[:3]
