"""Exact copies against plain grouping, on small texts made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from ampline.llm import exact_copies

SCHEMA = "doc_id long, text string, size long, digest string"  # with names that the operator uses itself


def brute_report(rows) -> list[tuple]:
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[text or ""].append(doc_id)
    out = []
    for text, ids in groups.items():
        ids.sort(key=lambda i: (i is not None, i or 0), reverse=True)
        digest = hashlib.sha256(text.encode()).hexdigest()
        out += [(i, ids[0], len(ids), place == 0, digest) for place, i in enumerate(ids)]
    return sorted(out, key=str)


@pytest.fixture()
def rows() -> list[tuple]:
    source = random.Random(2)
    texts = [None, "", " ", "é", "é", "a" * 50_000] + [f"text {i}" for i in range(150)]
    made = [(i, source.choice(texts) if i % 3 else "very common", 1, "x") for i in range(600)]
    return [*made, made[7], made[9], made[9], (None, "text 1", 1, "x"), (None, "nowhere else", 1, "x")]


@pytest.mark.parametrize("middle", [-1, 300, 1000])
def test_report_equals_plain_grouping(spark, rows, middle):
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    got = exact_copies.copy_report(docs, is_new=F.col("doc_id") > middle).collect()
    assert sorted(map(tuple, got), key=str) == brute_report(rows)


def test_texts_decide_where_digests_agree(spark, rows, monkeypatch):
    monkeypatch.setattr(exact_copies, "MAX_SENT_DIGESTS", 0)
    docs = spark.createDataFrame(rows, SCHEMA)
    weak = F.encode(F.substring(F.coalesce("text", F.lit("")), -1, 1), "UTF-8")
    got = exact_copies.copy_report(docs, F.col("doc_id") > 300, digest=weak).drop("text_sha256").collect()
    assert sorted(map(tuple, got), key=str) == sorted((r[:4] for r in brute_report(rows)), key=str)


def test_no_documents(spark):
    assert exact_copies.copy_report(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0


@pytest.mark.parametrize("n", [0, 1, 2, 10, 4000, 60_000])
def test_filter_holds_its_keys_and_few_others(spark, n):
    keys = np.random.default_rng(n).integers(0, 1 << 64, (2, n + 20_000), np.uint64)
    built = exact_copies.build_filter(*keys[:, :n])
    held = built | {"bytes": built["bytes"].tolist()}
    pairs = [(i, *map(int, pair)) for i, pair in enumerate(keys.view(np.int64).T)]
    rows = spark.createDataFrame(pairs, "i long, first long, second long")
    one = spark.createDataFrame([(held,)], f"filter {exact_copies.FILTER}")
    found = {r[0] for r in rows.join(F.broadcast(one)).where(exact_copies.may_hold("filter", "first", "second")).select("i").collect()}
    assert found >= set(range(n)) and len(found) - n < 20_000 / 256 * 1.5
    assert len(held["bytes"]) < 1.3 * n + 100 * (n < 100) + 3000
