"""Operators on documents against brute-force versions, on small rows made up for the tests."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from ampline.llm import decontamination, line_chunks, personal_data, quality, simhash
from ampline.llm.components import connected_components

SCHEMA = "doc_id long, text string, key string, score string"  # with names that the operators use themselves


def words(source: random.Random, n: int) -> str:
    return " ".join("".join(source.choices("abcdefghij", k=source.randint(2, 7))) for _ in range(n))


def table(spark, texts: dict):
    return spark.createDataFrame([(i, t, "k", "s") for i, t in texts.items()], SCHEMA)


def brute_fingerprint(text: str) -> int:
    found = [w for w in re.split(r"[\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text)) if w]
    grams = [" ".join(found[i : i + 3]) for i in range(len(found) - 2)] or ([" ".join(found)] if found else [])
    hashes = [xxhash.xxh64(g.encode(), seed=42).intdigest() for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(10, 60)] + [(100, i) for i in range(101, 120)] + [(7, 7), (61, 62), (60, 61)]
    got = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert got == {**{i: 10 for i in range(10, 63)}, **{i: 100 for i in range(100, 120)}, 7: 7}


def test_golay_code_covers_all_words():
    code = np.unique(simhash.nearest_codeword(np.arange(1 << 23)))
    assert len(code) == 1 << 12
    some = np.random.default_rng(1).integers(0, 1 << 23, 5000)
    assert np.bitwise_count(some ^ simhash.nearest_codeword(some)).max() == 3


def test_near_duplicates_equal_all_pairs(spark):
    source = random.Random(4)
    long = words(source, 900)
    texts = {i: words(source, source.choice([1, 2, 3, 40])) for i in range(40)}
    for i in range(40, 90):  # near copies: one word of many is changed
        changed = long.split(" ")
        changed[source.randrange(900)] = "changed"
        texts[i] = " ".join(changed)
    texts |= {90: "", 91: None, 92: " \n", 93: texts[0].upper(), 94: "É " + texts[1]}
    prints = {i: brute_fingerprint(t or "") for i, t in texts.items()}
    groups = {i: i for i in texts}
    for _ in texts:
        for i in texts:
            groups[i] = min(groups[j] for j in texts if (prints[i] ^ prints[j]).bit_count() <= 2)
    docs = table(spark, texts)
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.fingerprint_report(docs).collect()}
    assert got == {i: (f"{prints[i]:016x}", groups[i]) for i in texts}
    assert len(set(groups.values())) < len(texts) - 10
    kept = simhash.without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == set(groups.values())
    assert simhash.fingerprint_report(docs.limit(0)).count() == 0


def repeated_lines(texts: dict, min_words: int) -> dict:
    """The lines that each text should lose, from all runs of lines of all texts."""
    runs = {}
    for i, text in texts.items():
        lines = (text or "").split("\n")
        for a in range(len(lines)):
            for b in range(a + 1, len(lines) + 1):
                run = "\n".join(lines[a:b])
                if len(run.split()) > min_words:
                    runs.setdefault(run, []).append((i, a, b))
    lost = {i: set() for i in texts}
    for places in runs.values():
        for i, a, b in places:
            if i != min(places)[0]:
                lost[i].update(range(a, b))
    return lost


def test_repeated_passages_stay_once(spark):
    source = random.Random(5)
    passages = ["\n".join(words(source, n) for n in sizes) for sizes in ([60], [2, 30, 25, 1], [12] * 9, [3] * 20, [0, 51, 0])]
    short = words(source, 50)
    texts = {}
    for i in range(1, 40):
        own = [words(source, source.randint(0, 30)) for _ in range(source.randint(2, 6))]
        own.insert(source.randint(0, len(own)), source.choice([*passages, short]))
        texts[i] = "\n".join(own)
    texts |= {50: texts[1], 51: None, 52: "", 53: "one line", 54: "one line", 55: "\n\n\n", 56: words(source, 60)}
    docs = table(spark, texts)
    got = {r.doc_id: r for r in line_chunks.without_repeated_chunks(docs).collect()}
    lost = repeated_lines(texts, 50)
    assert sum(map(bool, lost.values())) > 20
    for i, text in texts.items():
        kept = text and "\n".join(line for n, line in enumerate(text.split("\n")) if n not in lost[i])
        assert (got[i].text, got[i].removed_chunks > 0, got[i].key) == (kept, bool(lost[i]), "k")
    assert line_chunks.without_repeated_chunks(docs, counter=None).columns == docs.columns
    assert line_chunks.without_repeated_chunks(docs.limit(0)).count() == 0


def test_passages_repeated_within_a_text_and_repeated_rows(spark):
    source = random.Random(8)
    passage, end = words(source, 70), words(source, 5)
    rows = [(1, f"{passage}\n{end}\n{passage}"), (2, passage + "\nx"), (2, passage + "\nx"), (None, passage), (3, "a b\n" * 200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted(r.text for r in line_chunks.without_repeated_chunks(docs).collect())
    assert got == sorted([f"{passage}\n{end}", "x", "x", passage, "a b\n" * 26])


def test_different_chunks_with_one_key_stay(spark, monkeypatch):
    passage = words(random.Random(9), 60)
    docs = spark.createDataFrame([(1, f"{passage}\nx"), (2, f"{passage}\ny")], "doc_id long, text string")
    (key,) = line_chunks.chunks([passage], 50)[2].tolist()

    def other_bytes(batches):  # as if the two documents' chunks had only their key in common
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([key] * batch.num_rows), batch.column(0)], ["key", "chunk"])

    assert {r.text for r in line_chunks.without_repeated_chunks(docs).collect()} == {f"{passage}\nx", "y"}
    monkeypatch.setattr(line_chunks, "_texts", lambda min_words: other_bytes)
    assert {r.text for r in line_chunks.without_repeated_chunks(docs).collect()} == {f"{passage}\nx", f"{passage}\ny"}


def test_boundaries_depend_on_the_passage_alone():
    source = random.Random(12)
    passage = [words(source, source.choice([0, 1, 8, 30])) for _ in range(12)]
    cuts = []
    for _ in range(20):
        before, after = ([words(source, source.randint(0, 20)) for _ in range(source.randint(0, 9))] for _ in range(2))
        found = line_chunks.chunks(before + passage + after, 50)
        inside = (found.begin >= len(before)) & (found.end <= len(before) + len(passage))
        cuts.append([(k, c - len(before)) for k, c in zip(found.key[inside].tolist(), found.cut[inside].tolist())])
    assert cuts[0] and all(c == cuts[0] for c in cuts)


def test_lines_of_repeated_passages_are_compared_few_times():
    text = words(random.Random(13), 5000)
    lines = text.split(" ")  # one word a line: every line is in 51 of the shortest passages
    found = line_chunks.chunks(lines, 50)
    rows = [(k, content(i)) for keys, content in line_chunks.contents(lines, found, np.arange(len(found.key))) for i, k in enumerate(keys.tolist())]
    assert len(dict(rows)) == len(set(rows))  # no key stands for two things
    assert len(rows) < 6 * len(lines)


def test_quality_on_held_out_documents(spark):
    source = random.Random(6)
    good = {i: words(source, 60) for i in range(300)}
    bad = {i: " ".join(f"{w}!!" for w in words(source, 60).upper().split()) for i in range(300, 400)}
    docs = table(spark, good | bad | {900: None, 901: "", 902: "x"})
    labels = spark.createDataFrame([(i, int(i < 300)) for i in [*good, *bad]] + [(None, 1), (5, None)], "doc_id long, quality int")
    got = {r.doc_id: r for r in quality.with_quality(docs, labels).collect()}
    held_out = [r for i, r in got.items() if r.held_out and i < 400]
    assert len(held_out) > 40
    assert all(r.predicted == (r.doc_id < 300) for r in held_out)
    assert all(0 <= r.score <= 1 for r in got.values()) and len(got) == 403
    assert {r.doc_id for r in quality.only_good(docs, labels).collect()} == {i for i, r in got.items() if r.predicted}
    assert {r.score for r in quality.with_quality(docs, labels.limit(0)).collect()} == {0.5}


def test_benchmark_items_are_found_also_with_other_numbers(spark):
    item = "Anna buys 12 apples and 7 pears for 12 dollars. How many pieces of fruit does Anna carry home?"
    other = item.replace("Anna", "Boris").replace("12", "30").replace("7", "9")
    mixed_up = item.replace("for 12", "for 99")  # one value of the item became two
    source = random.Random(7)
    texts = {1: f"{words(source, 30)} {item} {words(source, 5)}", 2: f"{words(source, 9)}\n{other}", 3: mixed_up}
    texts |= {4: words(source, 400), 5: None, 6: "", 7: "How many pieces of fruit?"}
    benchmark = spark.createDataFrame([(1, item), (2, None), (3, "too short"), (1, item)], "item_id long, text string")
    docs = table(spark, texts)
    got = {(r.doc_id, r.item_id) for r in decontamination.benchmark_matches(docs, benchmark).collect()}
    assert got == {(1, 1), (2, 1)}
    kept = decontamination.without_benchmark_items(docs, benchmark)
    assert {r.doc_id for r in kept.collect()} == {3, 4, 5, 6, 7} and kept.columns == docs.columns
    assert decontamination.benchmark_matches(docs, benchmark.limit(0)).count() == 0


def test_values_that_became_several_cost_only_their_windows(spark):
    item = (
        "A shop sold 3 apples and 3 pears before noon. In the afternoon a customer bought half of what was left and "
        "paid with a large note. How much change did the customer get back from the owner of the shop?"
    )
    docs = table(spark, {1: item.replace("3 apples", "4 apples").replace("3 pears", "9 pears"), 2: item})
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    got = {r.doc_id: r.matched for r in decontamination.benchmark_matches(docs, benchmark).collect()}
    assert got[2] == 1 and 0.5 < got[1] < 1


def test_benchmark_items_are_found_in_any_letter_case(spark):
    item = "In March, Anna met Boris. They bought 12 pears. Then Clara came. She ate 7. Who had the rest? Why?"
    forms = [item.upper(), item.lower(), item.title(), item.swapcase(), item.upper().replace("12", "15")]
    docs = table(spark, dict(enumerate(forms)))
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    got = {r.doc_id: r.matched for r in decontamination.benchmark_matches(docs, benchmark).collect()}
    assert got == dict.fromkeys(range(5), 1.0)


def test_benchmark_items_are_found_after_small_edits(spark):
    item = "a baker sells bread to Anna and then gives the rest of it away for free at noon"
    one_word, two_words = item.replace("rest", "remains"), item.replace("Anna", "Mary Ann")
    often = " ".join(["a baker sells bread to Anna"] * 9)  # a small part of the item
    docs = table(spark, {1: one_word, 2: two_words, 3: often})
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    assert {r.doc_id for r in decontamination.benchmark_matches(docs, benchmark).collect()} == {1, 2}


def brute_spans(text: str) -> list[tuple[int, int, int]]:
    def luhn(d):
        return sum(int(c) if i % 2 == 0 else sum(map(int, str(2 * int(c)))) for i, c in enumerate(reversed(d))) % 10 == 0

    digits = lambda m: re.sub("[^0-9]", "", m[0])
    rules = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m[0].split("."))),
        (r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(digits(m)) <= 19 and luhn(digits(m))),
        (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
    ]
    return [(kind, *m.span()) for kind, (rule, fits) in enumerate(rules) for m in re.finditer(rule, text) if fits(m)]


@pytest.mark.parametrize("alphabet", ["a@.b-_ ", "12.9@a ", "0123456789- ", "+123 ().-9é"])
def test_spans_by_form_equal_plain_patterns(alphabet):
    source = random.Random(8)
    for _ in range(4000):
        text = "".join(source.choices(alphabet, k=source.randint(0, 60)))
        assert personal_data.spans_by_form(text) == brute_spans(text)


def test_context_finds_identifiers_of_another_form(spark):
    # Made-up phone numbers; the last has a form that alone says nothing.
    texts = {i: f"please call me at +1 (020) 555-01{i} today" for i in range(10, 20)}
    texts |= {50: "you may call me at 555-0199 today", 51: "page 555-0300 of the book", 52: None, 53: ""}
    got = {r.doc_id: r for r in personal_data.span_report(table(spark, texts)).collect()}
    assert len(got) == len(texts)
    assert all(got[i].n_phone == 1 and got[i].n_discovered == 0 for i in range(10, 20))
    assert got[50].spans == "phone:19:27" and got[50].n_phone == 0
    assert got[51].spans == got[52].spans == got[53].spans == ""


def test_numbers_of_any_length_are_read():
    long = "1." + "0" * 6000 + ".0.1"
    assert personal_data.spans_by_form(f"{long} {'9' * 6000}.0.0.1") == [(1, 0, len(long))]


def test_one_row_of_each_group_stays_where_ids_repeat(spark):
    source = random.Random(6)
    t, u, v = (words(source, 60) for _ in range(3))
    rows = [(1, t, "k", "s"), (1, t, "k", "s"), (2, t, "k", "s"), (2, u, "k", "s"), (3, v, "k", "s"), (None, v, "k", "s")]
    kept = simhash.without_near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.text for r in kept), key=[t, u, v].index) == [t, u, v, v]


def test_short_items_need_their_first_word(spark):
    docs = table(spark, {1: "Berlin is the capital of Germany", 2: "So what is the capital of France", 3: "What is the capital of Peru?"})
    benchmark = spark.createDataFrame([(1, "What is the capital of France?")], "item_id long, text string")
    assert {r.doc_id for r in decontamination.benchmark_matches(docs, benchmark).collect()} == {2, 3}
