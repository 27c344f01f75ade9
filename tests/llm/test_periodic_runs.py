"""Periodic runs against a search through all stretches, on small texts made up for the tests."""

from __future__ import annotations

import hashlib
import random

from ampline.llm import periodic_runs


def brute_runs(words: list[str]) -> list[tuple[int, int, int]]:
    runs = {}
    for q in range(1, len(words) // 2 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j + q - i >= max(12, 2 * q):
                runs.setdefault((i, j + q - i), q)  # the smallest period comes first
            i = j + 1
    return sorted(((*place, q) for place, q in runs.items()), key=lambda r: (r[0], r[2]))


def brute_report(text: str | None) -> tuple:
    words = [w for w in (text or "").translate({c: " " for c in range(9, 14)}).split(" ") if w]
    runs = brute_runs(words)
    repeats = {i for s, n, q in runs for i in range(s + q, s + n)}
    longest = min(runs, key=lambda r: (-r[1], r[0], r[2]), default=(None, None, None))
    texts = "".join(f"{s},{n},{q}\n" for s, n, q in runs), " ".join(w for i, w in enumerate(words) if i not in repeats)
    exponent = 1000 * longest[1] // longest[2] if runs else None
    return len(runs), *longest, exponent, *(hashlib.sha256(t.encode()).hexdigest() for t in texts)


def test_runs_equal_a_search_through_all_stretches(spark):
    source = random.Random(8)
    texts = [None, "", " \n\t", "a", "a " * 11, "a " * 12, "b\x0ba\r\n" * 300, "é à " * 6, "a b " * 12 + "c"]
    for _ in range(250):  # few different words repeat by chance, copied stretches on purpose
        words = source.choices("abcdefgh"[: source.randint(1, 8)], k=source.randint(1, 60))
        for _ in range(source.randint(0, 3)):
            start = source.randrange(len(words))
            part = words[start : start + source.randint(1, 40)]
            words[start:start] = (part * 5)[: source.randint(1, 4 * len(part))]
        texts.append(" ".join(words))
    texts += [" ".join(f"w{i % 333}" for i in range(2000)), " ".join(f"w{i}" for i in range(3000))]
    rows = spark.createDataFrame([(i, t, 5) for i, t in enumerate(texts)], "doc_id long, text string, period int")
    got = {r[0]: tuple(r[1:]) for r in periodic_runs.with_runs(rows.repartition(3)).collect()}
    assert got == {i: brute_report(t) for i, t in enumerate(texts)}


def test_repeated_rows_and_empty_tables(spark):
    schema = "doc_id long, text string"
    got = periodic_runs.with_runs(spark.createDataFrame([(1, "a " * 20)] * 3 + [(None, "a b")], schema)).collect()
    assert sorted((r.doc_id or 0, r.n_runs) for r in got) == [(0, 0), (1, 1), (1, 1), (1, 1)]
    assert periodic_runs.with_runs(spark.createDataFrame([], schema)).count() == 0
