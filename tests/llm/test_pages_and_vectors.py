"""Web archives, URL verdicts and vector search against brute-force versions."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pytest

from ampline.llm import curve_search, url_filter, web_archive


def test_archive_round_trip(spark):
    rows = [(i, f"http://WWW.a{i % 5}.example.com/x?{i % 3}\n", "ab" * 60 if i % 4 == 0 else f"é{i}" * i) for i in range(900)]
    rows += [(1000, None, None), (1001, "", ""), (1002, "no url", "z" * 99), (1003, "no url", "z" * 99)]
    rows += [(1004, "http://q", "z" * 300)] * 2 + [(1005, "http://q", "z" * 300), (1005, "http://q", "y" * 300)]
    first: dict[str, int] = {}
    for page_id, _, html in rows:
        if html and len(html.encode()) >= 100:
            first[html] = min(page_id, first.get(html, page_id))
    expected = []
    for page_id, _, html in rows:
        data, stored = (html or "").encode(), first.get(html, page_id)
        kind = ("response", None) if stored == page_id else ("revisit", stored)
        expected.append((page_id, len(data), hashlib.sha256(data).hexdigest(), *kind))
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = [tuple(r) for r in web_archive.archive_round_trip(pages).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)
    assert web_archive.archive_round_trip(pages.limit(0)).count() == 0


RULES = [
    url_filter.Rule("block", "net", "/"),
    url_filter.Rule("allow", "good.net", "/en/"),
    url_filter.Rule("block", "com", "/de/"),
]


def brute_rule(url: str | None) -> tuple:
    if url is None or "://" not in url:
        return "", "", None, None
    host, path = re.match("([^/?#]*)([^?#]*)", url.split("://", 1)[1]).groups()
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = [r for r in RULES if (host == r.host or host.endswith(f".{r.host}")) and path.startswith(r.path)]
    best = max(fits, key=lambda r: len(r.host + r.path), default=None)
    return host, path, best and best.host + best.path, best and best.verdict


def test_url_rules_and_mined_verdicts(spark):
    urls = [None, "", "words", "http://net", "http://NET/", "x://a.good.net/en/1?q", "x://good.net/en", "://É.com/de/#", "http://xnet/"]
    urls += [f"http://a{i}.com/de/{i}" for i in range(40)] + [f"http://b{i}.good.net/en/{i}" for i in range(40)]
    urls += ["http://new.org/de/77", "http://new.org/en/78"]
    pages = spark.createDataFrame([*enumerate(urls), (4, urls[4])], "page_id long, url string")
    got = url_filter.judge(pages, RULES).collect()
    assert len(got) == len(urls) + 1
    for row in got:
        host, path, rule, verdict = brute_rule(urls[row.page_id])
        assert (row.host, row.path, row.rule) == (host, path, rule)
        assert row.verdict == verdict if verdict else row.verdict in ("block", "allow")
    by_url = {urls[r.page_id]: r.verdict for r in got}
    assert by_url["http://new.org/de/77"] == "block" and by_url["http://new.org/en/78"] == "allow"
    assert url_filter.judge(pages.limit(0), RULES).count() == 0


def test_hilbert_curve_visits_neighbours():
    cube = np.stack(np.meshgrid(*[np.arange(8)] * 3, indexing="ij"), -1).reshape(-1, 3)
    path = cube[np.argsort(curve_search.hilbert_keys(cube, 3))]
    assert (np.abs(np.diff(path, axis=0)).sum(1) == 1).all()


def test_search_recall_ties_and_odd_vectors(spark):
    random = np.random.default_rng(9)
    vectors = random.normal(size=(1500, 24))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    vectors[100:160] = vectors[100]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(2000, None), (2020, [0.0] * 24), (2040, [float("nan")] * 24), (2060, [None] + [1.0] * 23), (2080, [])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found: dict[int, list] = {}
    for row in curve_search.nearest(table, table.where("vec_id % 20 = 0")).orderBy("query_id", "rank").collect():
        found.setdefault(row.query_id, []).append((row.vec_id, row.score))
    assert found.keys() == set(range(0, 1500, 20))
    hits = 0
    for query, own in found.items():
        exact = (vectors * vectors[query]).sum(1)
        exact[query] = -np.inf
        best = np.lexsort((np.arange(1500), -exact))[:20]
        hits += len({v for v, _ in own} & set(best.tolist()))
        assert all(abs(score - exact[v]) < 1e-12 for v, score in own)
        if 100 <= query < 160:
            assert [v for v, _ in own] == best.tolist()
    assert hits / (20 * len(found)) >= 0.9
    few = curve_search.nearest(table.where("vec_id < 3"), table.where("vec_id = 0"))
    assert few.count() == 2
    assert curve_search.nearest(table.limit(0), table.limit(0)).count() == 0


@pytest.mark.parametrize("n", [1, 5, 12, 25, 60])
def test_small_tables_are_searched_whole(spark, n):
    vectors = np.random.default_rng(n).normal(size=(n, 8))
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, [1.0] * 9)] * (n > 1)
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = curve_search.nearest(table, table, top=20).collect()
    products = vectors @ vectors.T
    want = {(q, r, int(v)) for q in range(n) for r, v in enumerate([v for v in np.argsort(-products[q]) if v != q][:20], 1)}
    assert {(r.query_id, r.rank, r.vec_id) for r in found} == want
