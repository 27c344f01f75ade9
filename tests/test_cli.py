"""The command line lists jobs and runs one into a Parquet folder."""

from __future__ import annotations

from ampline.__main__ import jobs, main


def test_jobs_are_discovered():
    names = set(jobs())
    assert {"usage_totals", "merged_usage_totals", "enrich_csp2_feed", "continuous_usage_totals"} <= names
    assert "decoded_csp1" not in names


def test_run_writes_the_result(spark, sf0001, scratch):
    assert main(["run", "count_by_station", "--data", sf0001, "--out", f"{scratch}/out"]) == 0
    assert spark.read.parquet(f"{scratch}/out").count() > 0
    assert main(["run", "no_such_job", "--data", sf0001, "--out", f"{scratch}/x"]) == 2
