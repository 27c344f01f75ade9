"""How differently the sources of a language use its words.

A first pass over the texts finds the terms that enough documents of a language
hold. Their minimal perfect hashes are then sent to all tasks in shards, and a
second pass counts every occurrence in a dense row of slots per source. From the
counts follow the distance of every two sources and the terms that set a source
apart from its language.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from ampline.llm.perfect_hash import PerfectHash
from ampline.llm.words import LETTERS, in_parts, split_words
from ampline.session import materialize

#: Terms in a shard, on average, and shards that are sent to the tasks at once. More shards take more passes.
SHARD_TERMS = 2048
SHARDS_AT_ONCE = 1000
#: Counters that a task holds, and rows of single terms that it sums up, before it passes them on.
COUNTERS = 16 << 20
TERM_ROWS = 1 << 19

SCALE = 1000  # shares are in billionths, found in three steps of a thousand
SMOOTHING = 5
GROUP = ["lang", "source"]


def _coded(values: pa.Array) -> tuple[np.ndarray, pa.Array]:
    encoded = values.dictionary_encode()
    return encoded.indices.to_numpy().astype(np.int64), encoded.dictionary


def _terms_of_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many documents of a language each term occurs, summed up over many documents."""
    waiting: list[pa.RecordBatch] = []

    def passed_on() -> Iterator[pa.RecordBatch]:
        if waiting:
            found = pa.Table.from_batches(waiting).group_by(["lang", "term"]).aggregate([("n", "sum")])
            yield from found.rename_columns(["lang", "term", "n"]).to_batches()
            waiting.clear()

    for batch in in_parts(batches, "text"):
        words, ends = split_words(batch.column("text"), LETTERS, lower=True)
        if not len(words):
            continue
        term, terms = _coded(words)
        lang, langs = _coded(batch.column("lang"))
        document = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0))
        once = np.unique(document * len(terms) + term)
        found, n = np.unique(lang[once // len(terms)] * len(terms) + once % len(terms), return_counts=True)
        names = langs.take(pa.array(found // len(terms))), terms.take(pa.array(found % len(terms))).cast(pa.string())
        waiting.append(pa.RecordBatch.from_arrays([*names, pa.array(n)], ["lang", "term", "n"]))
        if sum(map(len, waiting)) > TERM_ROWS:
            yield from passed_on()
    yield from passed_on()


def frequent_terms(docs: DataFrame, min_documents: int) -> DataFrame:
    """``(lang, term)`` of the terms that at least ``min_documents`` documents of the language hold."""
    found = docs.select("lang", "text").mapInArrow(_terms_of_documents, "lang string, term string, n long")
    return found.groupBy("lang", "term").agg(F.sum("n").alias("n")).where(F.col("n") >= min_documents).drop("n")


def _hash_of_shard(shard: pa.Table) -> pa.Table:
    found = PerfectHash.of(shard["term"].combine_chunks())
    row = {"lang": shard["lang"][:1], "shard": shard["shard"][:1], "shards": shard["shards"][:1], "sizes": [found.sizes]}
    row |= {"bits": [np.packbits(found.bits).tobytes()], "terms": pa.array([found.keys.to_pylist()], pa.list_(pa.string()))}
    return pa.table(row)


def hashed_terms(terms: DataFrame) -> DataFrame:
    """Perfect hashes of each language's terms, in shards: ``lang, shard, shards, sizes, bits, terms`` (by slot)."""
    shards = terms.groupBy("lang").agg(F.floor(F.count("*") / SHARD_TERMS + 1).alias("shards"))
    dealt = terms.join(shards, "lang").withColumn("shard", F.pmod(F.xxhash64("term"), F.col("shards")))
    schema = "lang string, shard long, shards long, sizes array<long>, bits binary, terms array<string>"
    return dealt.groupBy("lang", "shard").applyInArrow(_hash_of_shard, schema)


def _sent(rows: list[Row]) -> dict[str, tuple[int, dict[int, PerfectHash]]]:
    """By language, the number of all its shards and the hashes of those given."""
    found = {}
    for row in rows:
        bits = np.unpackbits(np.frombuffer(row["bits"], np.uint8), count=sum(row["sizes"])).astype(bool)
        shards = found.setdefault(row["lang"], (row["shards"], {}))[1]
        shards[row["shard"]] = PerfectHash(row["sizes"], bits, pa.array(row["terms"], pa.string()))
    return found


def _slots(terms: pa.Array, shards: int, hashes: dict[int, PerfectHash], starts: dict[int, int]) -> np.ndarray:
    """The place of each term in its language's row of counters, or -1."""
    codes = map(xxhash.xxh64_intdigest, terms.cast(pa.large_binary()).to_pylist(), repeat(42))
    shard = np.fromiter(codes, np.uint64, len(terms)).view(np.int64) % shards
    slots, order = np.full(len(terms), -1), np.argsort(shard, kind="stable")
    borders = np.searchsorted(shard[order], np.arange(shards + 1))
    for number, one in hashes.items():
        here = order[borders[number] : borders[number + 1]]
        found = one.slots(terms.take(pa.array(here)))
        slots[here] = np.where(found >= 0, found + starts[number], -1)
    return slots


def _slot_counter(sent: Broadcast) -> Callable:
    """Counts the terms of the hashes sent: a dense row of slots for every source that a task meets."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = sent.value
        sizes = {lang: [len(h.keys) for h in some.values()] for lang, (_, some) in hashes.items()}
        starts = {lang: dict(zip(some, np.cumsum([0, *sizes[lang]]).tolist())) for lang, (_, some) in hashes.items()}
        counters: dict[tuple, np.ndarray] = {}

        def passed_on() -> Iterator[pa.RecordBatch]:
            for (lang, source), row in counters.items():
                parts = np.split(row, np.cumsum(sizes[lang])[:-1])
                used = [(shard, part.tobytes(), int(part.sum())) for shard, part in zip(starts[lang], parts) if part.any()]
                for shard, part, n in used:
                    yield pa.RecordBatch.from_pydict(
                        {"lang": [lang], "source": [source], "shard": [shard], "counts": [part], "n": [n]}
                    )
            counters.clear()

        for batch in in_parts(batches, "text"):
            words, ends = split_words(batch.column("text"), LETTERS, lower=True)
            term, terms = _coded(words)
            members = defaultdict(lambda: defaultdict(list))
            for lang, source, begin, end in zip(*(batch.column(c).to_pylist() for c in GROUP), [0, *ends[:-1]], ends):
                if lang in hashes and begin < end:
                    members[lang][source].append(term[begin:end])
            for lang, sources in members.items():
                used = np.zeros(len(terms), bool)
                for parts in sources.values():
                    for part in parts:
                        used[part] = True
                slots = np.full(len(terms), -1)
                slots[used] = _slots(terms.filter(pa.array(used)), *hashes[lang], starts[lang])
                for source, parts in sources.items():
                    if (lang, source) not in counters:
                        if sum(map(len, counters.values())) + sum(sizes[lang]) > COUNTERS:
                            yield from passed_on()
                        counters[lang, source] = np.zeros(sum(sizes[lang]), np.int32)
                    found = slots[np.concatenate(parts)]
                    np.add.at(counters[lang, source], found[found >= 0], 1)
        yield from passed_on()

    return count


def slot_counts(docs: DataFrame, hashed: DataFrame) -> DataFrame:
    """``lang, source, shard, counts, n``: parts of what each source counts in the slots of each shard (int32), and their sum."""
    spark, schema = docs.sparkSession, "lang string, source string, shard long, counts binary, n long"
    counted = spark.createDataFrame([], schema)
    languages, shards = hashed.agg(F.count_distinct("lang"), F.max("shards")).first()
    step = max(1, SHARDS_AT_ONCE // max(1, languages))
    for first in range(0, shards or 0, step):
        some = hashed.where(F.col("shard").between(first, first + step - 1)).collect()
        sent = spark.sparkContext.broadcast(_sent(some))
        counted = counted.union(docs.select(*GROUP, "text").mapInArrow(_slot_counter(sent), schema))
    return counted


def shares(counts: np.ndarray, total: int) -> np.ndarray:
    """Smoothed counts as shares of the smoothed total, in billionths, at least 1; exact for totals up to 9 * 10^15."""
    quotient, rest = np.divmod(counts + SMOOTHING, total)
    for _ in range(3):
        more, rest = np.divmod(rest * SCALE, total)
        quotient = quotient * SCALE + more
    return 1 + quotient


def _compared(top: int) -> Callable:
    """What one shard of terms adds to the distances of sources, and its terms that may be among a source's ``top``."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        totals: dict[str, int] = {}
        for batch in batches:
            for row in batch.to_pylist():
                lang, shard, source, lang_total = (row[c] for c in ("lang", "shard", "source", "lang_total"))
                totals[source] = row["total"]
                held = counts.setdefault(source, np.zeros(row["slots"], np.int64))
                if row["counts"]:
                    held += np.frombuffer(row["counts"], np.int32)
        names, matrix = list(counts), np.stack(list(counts.values()))
        if matrix.size:
            whole = shares(matrix.sum(0), lang_total)
            share = np.stack([shares(row, totals[name]) for name, row in zip(names, matrix)])
        else:
            whole, share = matrix[0], matrix
        for i, name in enumerate(names):
            apart = np.abs(share - share[i]).sum(1)
            excess = np.where(matrix[i] > 0, share[i] - whole, 0)
            least = np.partition(excess, -top)[-top] if len(excess) > top else 0
            slots = np.flatnonzero((excess > 0) & (excess >= least))
            n = len(names) + len(slots)
            yield pa.RecordBatch.from_pydict(
                {
                    "lang": [lang] * n,
                    "shard": pa.array([shard] * n, pa.int64()),
                    "source": [name] * n,
                    "item": pa.array([*names, *[None] * len(slots)], pa.string()),
                    "slot": pa.array([*[None] * len(names), *slots.tolist()], pa.int64()),
                    "value": np.concatenate([apart, excess[slots]]),
                }
            )

    return compare


def divergence(docs: DataFrame, min_documents: int = 30, top: int = 50) -> DataFrame:
    """``lang, source, part, item, value, rank``: each source's distance to the others, and what sets it apart.

    A term is a stretch of letters, where every non-ASCII character counts as a
    letter and A-Z are lower-cased. A language keeps the terms that at least
    ``min_documents`` of its documents hold. A source's share of a term is
    smoothed and in billionths (:func:`shares`). Part ``pair`` has the summed
    differences of these shares to each other source of the language; part
    ``term`` the ``top`` terms whose share exceeds that of the whole language.
    The greatest value has rank 1; ties go by item.

    Null texts, languages and sources count as empty. Repeated rows count each
    time. A source without terms still has its distances; an empty table gives
    no rows. Other columns are not read.
    """
    docs = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in (*GROUP, "text")])
    hashed = materialize(hashed_terms(frequent_terms(docs, min_documents)), "term-hashes")
    counts = materialize(slot_counts(docs, hashed), "slot-counts")

    sources = docs.select(*GROUP).distinct().join(counts.groupBy(*GROUP).agg(F.sum("n").alias("n")), GROUP, "left")
    shards = hashed.select("lang", "shard", F.size("terms").alias("slots"))
    smoothing = shards.groupBy("lang").agg((F.sum("slots") * SMOOTHING).alias("smoothing"))
    languages = sources.groupBy("lang").agg(F.sum("n").alias("lang_n")).join(smoothing, "lang", "left")
    added = F.coalesce("smoothing", F.lit(0))
    totals = sources.join(languages, "lang").select(
        *GROUP, (F.coalesce("n", F.lit(0)) + added).alias("total"), (F.coalesce("lang_n", F.lit(0)) + added).alias("lang_total")
    )
    # Every source is in every shard of its language, with or without counts.
    rows = totals.join(shards, "lang", "left").withColumn("slots", F.coalesce("slots", F.lit(0)))
    rows = rows.join(counts.drop("n"), [*GROUP, "shard"], "left")
    schema = "lang string, shard long, source string, item string, slot long, value long"
    rows = rows.repartition("lang", "shard")  # else the joins' partitioning by language alone is kept
    compared = materialize(rows.groupBy("lang", "shard").applyInArrow(_compared(top), schema), "compared-sources")

    pairs = compared.where("slot is null and source != item").groupBy(*GROUP, "item").agg(F.sum("value").alias("value"))
    names = hashed.select("lang", "shard", F.posexplode("terms").alias("slot", "term"))
    marks = compared.where("slot is not null").join(names, ["lang", "shard", "slot"]).select(*GROUP, F.col("term").alias("item"), "value")
    rank = F.row_number().over(Window.partitionBy(*GROUP).orderBy(F.desc("value"), "item")).alias("rank")
    pairs = pairs.select(*GROUP, F.lit("pair").alias("part"), "item", "value", rank)
    return pairs.unionByName(marks.select(*GROUP, F.lit("term").alias("part"), "item", "value", rank).where(F.col("rank") <= top))
