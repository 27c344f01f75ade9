"""Source divergence against a count in plain Python, on small texts made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa

from ampline.llm import source_divergence
from ampline.llm.perfect_hash import PerfectHash

SCHEMA = "doc_id long, text string, lang string, source string, term string"


def brute_divergence(rows, min_documents: int, top: int) -> set[tuple]:
    groups, documents = defaultdict(lambda: defaultdict(Counter)), defaultdict(Counter)
    for _, text, lang, source, _ in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in terms]
        groups[lang or ""][source or ""].update(terms)
        documents[lang or ""].update(set(terms))
    out = set()
    for lang, sources in groups.items():
        kept = [t for t, n in documents[lang].items() if n >= min_documents]
        total = sum(sources.values(), Counter())

        def shares(counts, kept=kept):
            n = sum(counts[t] for t in kept)
            return {t: 1 + 10**9 * (counts[t] + 5) // (n + 5 * len(kept)) for t in kept}

        parts, whole = {s: shares(c) for s, c in sources.items()}, shares(total)
        for source, p in parts.items():
            pairs = [(sum(abs(p[t] - q[t]) for t in kept), o) for o, q in parts.items() if o != source]
            terms = [(p[t] - whole[t], t) for t in kept if sources[source][t] and p[t] > whole[t]]
            for part, found in (("pair", pairs), ("term", terms)):
                found.sort(key=lambda x: (-x[0], x[1].encode()))
                for rank, (value, item) in enumerate(found if part == "pair" else found[:top], 1):
                    out.add((lang, source, part, item, value, rank))
    return out


def test_divergence_equals_a_plain_count(spark, monkeypatch):
    source = random.Random(3)
    vocabulary = ["".join(source.choices("abcdéß一Z", k=source.randint(1, 5))) for _ in range(400)]
    rows = [(0, None, None, None, "x"), (1, "", "en", "quiet", "x"), (1, "", "en", "quiet", "x"), (2, "a1b_c", "xx", "one", "x")]
    for i in range(300):
        words = source.choices(vocabulary[: source.choice([20, 400])], k=source.randint(0, 80))
        text = "".join(w + source.choice([" ", "\n", ", ", "7", "\x00"]) for w in words)
        rows.append((i, text, source.choice(["en", "de", None]), source.choice(["s1", "s2", "s3", "", None]), "x"))
    docs = spark.createDataFrame(rows, SCHEMA).repartition(4)
    want = brute_divergence(rows, 8, 10)
    assert set(map(tuple, source_divergence.divergence(docs, 8, 10).collect())) == want
    # Many small shards, several passes and early sums give the same.
    for name, value in {"SHARD_TERMS": 20, "SHARDS_AT_ONCE": 9, "COUNTERS": 50, "TERM_ROWS": 10}.items():
        monkeypatch.setattr(source_divergence, name, value)
    assert set(map(tuple, source_divergence.divergence(docs, 8, 10).collect())) == want


def test_no_documents(spark):
    assert source_divergence.divergence(spark.createDataFrame([], SCHEMA)).count() == 0


def test_perfect_hash_is_minimal_and_knows_its_keys():
    keys = pa.array([f"key {i}" for i in range(20_000)])
    found = PerfectHash.of(keys)
    assert np.array_equal(np.sort(found.slots(keys)), np.arange(20_000))
    assert (found.slots(pa.array([f"other {i}" for i in range(20_000)])) == -1).all()
