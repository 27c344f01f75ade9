"""Physical plan checks: the shapes the jobs are meant to run with."""

from __future__ import annotations

from ampline.plans import csp1, csp2, mappings, providers, sketches, usage
from ampline.sources.mapping_tables import incremental_rows, read_mapping_table


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_enrichment_uses_two_broadcast_joins(spark, sf001):
    plan = plan_of(csp2.enrich_csp2_feed(spark, sf001))
    assert plan.count("BroadcastHashJoin") == 2
    assert "SortMergeJoin" not in plan


def test_totals_shuffle_once_after_collapsing_copies(spark, sf001):
    plan = plan_of(usage.usage_totals(spark, sf001))
    # One exchange collapses archive copies, one combines the partial totals.
    assert plan.count("Exchange hashpartitioning") == 2
    assert "Expand" in plan and "partial_sum" in plan


def test_incremental_read_pushes_the_mark_to_the_scan(spark, sf001):
    rows = incremental_rows(read_mapping_table(spark, sf001, "customer_id_mapping"), "customer_id_mapping", 1_000_000)
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(csp2_id), GreaterThan(csp2_id,1000000)]" in plan


def test_scans_read_only_needed_columns(spark, sf001):
    plan = plan_of(usage.count_by_station(spark, sf001))
    assert "ReadSchema: struct<value:binary,topic:string,partition:int,offset:bigint>" in plan
    plan = plan_of(mappings.latest_mapping_by_key(spark, sf001))
    assert "timestampType" not in plan


def test_no_python_in_hot_paths(spark, sf001):
    for df in (
        providers.merged_usage_totals(spark, sf001),
        usage.running_totals_replay(spark, sf001),
        csp2.enrich_csp2_as_of(spark, sf001),
        sketches.approx_distinct_customers_per_station(spark, sf001),
        csp1.tail_csp1_feed(spark, sf001),
    ):
        plan = plan_of(df)
        assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_running_totals_windows_are_bounded_by_blocks(spark, sf001):
    plan = plan_of(usage.running_totals_replay(spark, sf001))
    # The per-row window is partitioned by entity, partition and offset block,
    # never by entity alone.
    for line in plan.splitlines():
        if "Window [count(1)" in line:
            assert "_block" in line.split("windowspecdefinition(")[1].split("ASC")[0]


def test_bucketed_archive_collapses_copies_without_a_shuffle(spark, sf001, scratch):
    from ampline.operators import decode, totals
    from ampline.sources.archive import read_archive, read_bucketed_archive, store_bucketed_archive

    store_bucketed_archive(read_archive(spark, sf001, "transactions_feed", spread=False), "transactions_bucketed", 8, f"{scratch}/t")
    bucketed = totals.usage_totals(decode.canonical_usage(read_bucketed_archive(spark, "transactions_bucketed"), ["key", "charging_station_id", "kwh_charged"]))
    plan = plan_of(bucketed)
    # Only the exchange that combines partial totals remains.
    assert plan.count("Exchange hashpartitioning") == 1, plan
    got = sorted(tuple(r) for r in bucketed.collect())
    want = sorted(tuple(r) for r in usage.usage_totals(spark, sf001).collect())
    assert [g[:3] for g in got] == [w[:3] for w in want]
    assert all(abs(g[3] - w[3]) <= 1e-9 * max(1.0, abs(w[3])) for g, w in zip(got, want))


def test_lookup_falls_back_to_a_shuffle_join_beyond_the_bound(spark, sf001):
    from ampline.operators import decode, lookups
    from ampline.plans.mappings import current_mapping, mapping_changes
    from ampline.sources.archive import read_archive

    # Automatic broadcasting is switched off so the fallback path runs.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    try:
        facts = decode.accepted(decode.decode_csp2(read_archive(spark, sf001, "csp2_feed")))
        mapping = current_mapping(spark, sf001, "customer")
        small = lookups.lookup(facts, mapping, "customer_id", "resolved")
        large = lookups.lookup(facts, mapping, "customer_id", "resolved", max_broadcast_rows=0)
        assert "BroadcastHashJoin" in plan_of(small)
        assert "SortMergeJoin" in plan_of(large) and "BroadcastHashJoin" not in plan_of(large)
        cols = ["partition", "offset", "resolved"]
        assert sorted(tuple(r) for r in small.select(*cols).collect()) == sorted(tuple(r) for r in large.select(*cols).collect())
        intervals = lookups.validity_intervals(mapping_changes(spark, sf001, "customer", distinct=False))
        a = lookups.lookup_as_of(facts, intervals, "customer_id", "record_time", "resolved")
        b = lookups.lookup_as_of(facts, intervals, "customer_id", "record_time", "resolved", max_broadcast_rows=0)
        assert sorted(tuple(r) for r in a.select(*cols).collect()) == sorted(tuple(r) for r in b.select(*cols).collect())
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")


def test_each_feed_is_parsed_once_per_job(spark, sf001):
    # Two parse calls per feed: the typed fast path and the text re-parse of flagged records.
    cases = [
        (providers.quarantine_report(spark, sf001), 3),
        (providers.merged_usage_totals(spark, sf001), 2),
        (providers.provider_daily_reconciliation(spark, sf001), 2),
        (providers.energy_outlier_records(spark, sf001), 2),
        (usage.null_key_audit(spark, sf001), 1),
        (sketches.heavy_hitter_customers(spark, sf001), 0),
        (usage.totals_upsert(spark, sf001), 0),
    ]
    for df, feeds in cases:
        assert plan_of(df).count("from_json(StructField") == 2 * feeds


def test_scans_are_spread_only_when_they_have_fewer_splits_than_cores(spark):
    from ampline.sources.archive import spread_scan

    cores = spark.sparkContext.defaultParallelism
    narrow = spark.range(0, 1000, numPartitions=1)
    wide = spark.range(0, 1000, numPartitions=4 * cores)
    assert spread_scan(narrow).rdd.getNumPartitions() == 2 * cores
    assert spread_scan(wide) is wide


def test_mappings_with_long_texts_are_not_broadcast(spark, monkeypatch):
    from ampline.operators import lookups

    mapping = spark.createDataFrame([(1, "é" * 50), (2, None)], "csp2_id int, our_id string")
    is_broadcast = lambda: "broadcast" in lookups.bounded_broadcast(mapping)._jdf.queryExecution().logical().toString()
    monkeypatch.setattr(lookups, "BROADCAST_MAX_TEXT_BYTES", 100)
    assert is_broadcast()
    monkeypatch.setattr(lookups, "BROADCAST_MAX_TEXT_BYTES", 99)
    assert not is_broadcast()
