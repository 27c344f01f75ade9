"""The whole cleaning pipeline on documents made up for the test, whose survivors are known."""

from __future__ import annotations

import random

import corpus_pipeline

QUESTION = "A farmer packs 12 crates with 30 eggs each and then drops two of them. How many eggs are left to sell at the market?"


def words(source: random.Random, n: int) -> str:
    return " ".join("".join(source.choices("abcdefghij", k=source.randint(3, 7))) for _ in range(n))


def test_clean_documents_stay_and_planted_ones_go(spark, scratch):
    source = random.Random(3)
    passage = words(source, 60)
    good = {i: f"{words(source, 60)}\n{words(source, 40)}" for i in range(200)}
    bad = {i: " ".join(f"{w}!!" for w in words(source, 2).upper().split() * 30) for i in range(200, 260)}
    texts = good | bad
    texts |= {300: f"{passage}\n{words(source, 80)}", 301: f"{words(source, 80)}\n{passage}"}  # share a passage
    texts |= {310: good[5], 311: f"{words(source, 50)} {QUESTION} {words(source, 50)}"}  # a copy, and a leak
    columns = "doc_id long, text string, source string, n_chars long"
    docs = spark.createDataFrame([(i, t, "made up", len(t)) for i, t in texts.items()], columns)
    docs.write.parquet(f"{scratch}/documents.parquet")
    labels = spark.createDataFrame([(i, int(i < 200)) for i in [*good, *bad]], "doc_id long, quality int")
    labels.write.parquet(f"{scratch}/labels.parquet")
    benchmark = spark.createDataFrame([(1, QUESTION)], "item_id long, text string")
    benchmark.write.parquet(f"{scratch}/benchmark.parquet")

    kept = {r.doc_id: r for r in corpus_pipeline.run(spark, scratch).collect()}
    # The copy loses both its lines, which stay in document 5, and remains as an empty text.
    assert set(kept) - {310} == {*good, 300, 301}
    assert kept[301].text == texts[301].split("\n")[0] and kept[300].text == texts[300]
    assert all(kept[i].text == t for i, t in good.items())
    assert all(r.n_chars == len(r.text) for r in kept.values())
