"""Removing passages of whole lines that other documents hold as well.

A passage is any run of lines that has more than a given number of words. Where two
neighbouring lines of it have the least rolling hash, there is its boundary. That
depends on the passage alone, so its copies have the same boundary wherever they
stand. Boundaries are counted over all documents first. Only at repeated ones are
passages compared: from the boundary outwards, line by line, by hashes and then by
their bytes. A repeated passage stays only where it occurs first.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ampline.llm.words import in_parts
from ampline.session import materialize

FACTOR = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2^64
INVERSE = pow(FACTOR, -1, 1 << 64)
BEFORE, AFTER = 0x5851F42D4C957F2D, 0x14057B7EF767814F  # tell the keys of lines before and after a boundary apart


class Chunks(NamedTuple):
    """Shortest passages of a text, by their beginnings: lines ``begin`` to ``end``, which is exclusive."""

    begin: np.ndarray
    end: np.ndarray
    key: np.ndarray
    cut: np.ndarray  # the line after the boundary; the only line, if there is just one
    rolled: Callable[[np.ndarray, np.ndarray], np.ndarray]  # hash of the lines from one place to another


def chunks(lines: list[str], min_words: int) -> Chunks:
    """The passages that are the shortest of over ``min_words`` words from their first line on, or up to their last.

    Every longer passage is made of such ones.
    """
    n = len(lines)
    words = np.cumsum([0, *(len(line.split()) for line in lines)])
    if words[-1] <= min_words:
        return Chunks(*(np.zeros(0, np.int64),) * 4, lambda begin, end: begin)
    ends = np.searchsorted(words, words[:-1] + min_words, side="right")
    begins = np.searchsorted(words, words[1:] - min_words, side="left") - 1
    forwards, backwards = np.flatnonzero(ends <= n), np.flatnonzero(begins >= 0)
    runs = np.concatenate([forwards * (n + 1) + ends[forwards], begins[backwards] * (n + 1) + backwards + 1])
    begin, end = np.divmod(np.unique(runs), n + 1)
    # The hash of some lines is the difference of two sums, shifted to the first of them.
    hashes = np.fromiter((xxhash.xxh64_intdigest(line) for line in lines), np.uint64, n)
    sums, shifts = np.zeros(n + 1, np.uint64), _powers(INVERSE, n + 1)
    np.cumsum(hashes * _powers(FACTOR, n), out=sums[1:])

    def rolled(begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        return ((sums[end] - sums[begin]) * shifts[begin]).view(np.int64)

    cut = begin.copy()
    several = np.flatnonzero(end - begin > 1)
    if len(several):
        pairs = rolled(np.arange(n - 1), np.arange(2, n + 1))
        cut[several] = _least(pairs, begin[several], end[several] - 1) + 1
    return Chunks(begin, end, rolled(begin, end), cut, rolled)


def _powers(base: int, n: int) -> np.ndarray:
    factors = np.full(n, base, np.uint64)
    factors[0] = 1
    return np.multiply.accumulate(factors)


def _least(values: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """The place of the least value from ``first`` to before ``last``, for many ranges; the first of equal ones."""
    better = lambda a, b: np.where(values[b] < values[a], b, a)
    found, best = np.zeros(len(first), np.int64), np.arange(len(values))
    levels = np.frexp((last - first).astype(float))[1] - 1
    for level in range(levels.max() + 1):  # ``best`` is for ranges of 2^level values
        if level:
            best = better(best[: -(1 << level - 1)], best[1 << level - 1 :])
        here = np.flatnonzero(levels == level)
        found[here] = better(best[first[here]], best[last[here] - (1 << level)])
    return found


def _boundaries(min_words: int):
    """Each document's boundaries, with the keys of the passages around them; repeated keys stand there twice."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches, "text"):
            found = []
            for i, text in enumerate(batch.column(1).to_pylist()):
                begin, _, key, cut, rolled = chunks((text or "").split("\n"), min_words)
                if len(key):
                    found.append((np.full(len(key), i), rolled(np.maximum(cut - 1, begin), cut + 1), key))
            if not found:
                continue
            doc, boundary, key = map(np.concatenate, zip(*found))
            order = np.lexsort((key, boundary, doc))
            doc, boundary, key = doc[order], boundary[order], key[order]
            other = np.concatenate([[True], (doc[1:] != doc[:-1]) | (boundary[1:] != boundary[:-1])])
            new = other | np.concatenate([[True], key[1:] != key[:-1]])
            kept = np.flatnonzero(new | np.concatenate([[False], new[:-1]]))
            starts = np.flatnonzero(other[kept])
            keys = pa.ListArray.from_arrays(pa.array([*starts, len(kept)], pa.int32()), pa.array(key[kept]))
            again = np.logical_or.reduceat(~new[kept], starts)
            first = kept[starts]
            columns = [batch.column(0).take(pa.array(doc[first])), pa.array(boundary[first]), pa.array(again), keys]
            yield pa.RecordBatch.from_arrays(columns, ["chunk_doc", "boundary", "again", "keys"])

    return rows


def _spread(first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers from ``first`` to before ``last`` of many ranges, and the range of each."""
    sizes = last - first
    of = np.repeat(np.arange(len(first)), sizes)
    return np.arange(len(of)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + first[of], of


def contents(lines: list[str], found: Chunks, which: np.ndarray) -> Iterator[tuple[np.ndarray, Callable[[int], str]]]:
    """Keys, and what each stands for, of the passages ``which`` and of all steps from their boundaries to their ends.

    A step stands for the step before it and one more line. So if no key stands for two
    things, passages of equal keys have equal bytes, although each line is compared alone.
    """
    begin, end, key, cut = (column[which] for column in found[:4])
    before = lambda a, b: found.rolled(a, b) ^ np.int64(BEFORE)
    after = lambda a, b: found.rolled(a, b) ^ np.int64(AFTER)
    left, right = before(begin, cut), after(cut, end)
    yield key, lambda i: f"{cut[i] - begin[i]} {end[i] - cut[i]} {left[i]} {right[i]}"
    cuts, groups = np.unique(cut, return_index=True)  # passages are in order, and so are their boundaries
    if len(cuts):
        at, of = _spread(np.minimum.reduceat(begin, groups), cuts)
        nearer = before(at + 1, cuts[of])
        yield before(at, cuts[of]), lambda i: f"{cuts[of[i]] - at[i]} {nearer[i]} {lines[at[i]]}"
        to, by = _spread(cuts, np.maximum.reduceat(end, groups))
        shorter = after(cuts[by], to)
        yield after(cuts[by], to + 1), lambda i: f"{to[i] - cuts[by[i]]} {shorter[i]} {lines[to[i]]}"


def _texts(min_words: int):
    """What the keys of a document's repeated passages stand for."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, elsewhere, here in zip(*(column.to_pylist() for column in batch.columns)):
                lines = text.split("\n")
                found = chunks(lines, min_words)
                for keys, content in contents(lines, found, np.isin(found.key, [*elsewhere, *here])):
                    for i in range(0, len(keys), 1000):
                        part = keys[i : i + 1000]
                        texts = pa.array([content(j) for j in range(i, i + len(part))], pa.string())
                        yield pa.RecordBatch.from_arrays([pa.array(part), texts], ["key", "chunk"])

    return rows


def _keys_of_passages(min_words: int):
    """``(chunk_doc, passage, key)``: all keys that a document's repeated passages rest on."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, text, elsewhere, here in zip(batch.column(0), *(c.to_pylist() for c in batch.columns[1:])):
                lines = text.split("\n")
                found = chunks(lines, min_words)
                for i in np.flatnonzero(np.isin(found.key, [*elsewhere, *here])):
                    keys = np.concatenate([keys for keys, _ in contents(lines, found, np.array([i]))])
                    columns = [pa.repeat(doc_id, len(keys)), pa.array(np.full(len(keys), found.key[i])), pa.array(keys)]
                    yield pa.RecordBatch.from_arrays(columns, ["chunk_doc", "passage", "key"])

    return rows


def _without(text: str, elsewhere: set[int], here: set[int], min_words: int) -> tuple[str, int]:
    """The text without passages that stay elsewhere and without later copies of those that stay here."""
    lines = text.split("\n")
    gone, removed, first_end = np.zeros(len(lines), bool), 0, {}
    for begin, end, key in zip(*map(np.ndarray.tolist, chunks(lines, min_words)[:3])):
        if key in elsewhere or (key in here and begin >= first_end.setdefault(key, end)):
            gone[begin:end] = True
            removed += 1
    return ("\n".join(line for line, out in zip(lines, gone) if not out) if removed else text), removed


def without_repeated_chunks(
    docs: DataFrame, counter: str | None = "removed_chunks", min_words: int = 50
) -> DataFrame:
    """``docs`` without repeated passages of over ``min_words`` words in ``text``.

    A passage is one or more whole lines. It stays in the document with the smallest
    ``doc_id`` that holds it, and there only once. Rows that share a ``doc_id`` count
    as one document. All other lines stay as they are, and so do null and empty
    texts, and texts without a ``doc_id``. No row is dropped: a document made of
    repeated passages ends up empty. The column ``counter`` tells how many shortest passages
    went; a column of that name is replaced. Without ``counter``, the columns are
    those of ``docs``. Should different passages share a key, they stay.
    """
    boundaries = materialize(
        docs.select(F.col("doc_id").cast("long"), "text")
        .where("doc_id is not null")
        .mapInArrow(_boundaries(min_words), "chunk_doc long, boundary long, again boolean, keys array<long>"),
        "boundaries",
    )
    shared = boundaries.groupBy("boundary").agg(F.count("*").alias("docs"), F.max("again").alias("again"))
    keys = materialize(
        boundaries.join(shared.where("docs > 1 or again").select("boundary"), "boundary").select(
            "chunk_doc", F.explode("keys").alias("key")
        ),
        "chunk-keys",
    )
    repeated = (
        keys.groupBy("key")
        .agg(F.min("chunk_doc").alias("first_doc"), F.count("*").alias("occurrences"))
        .where("occurrences > 1")
    )
    elsewhere = F.col("first_doc") != F.col("chunk_doc")
    marks = (
        keys.join(repeated, "key")
        .groupBy("chunk_doc")
        .agg(
            F.collect_set(F.when(elsewhere, F.col("key"))).alias("elsewhere"),
            F.collect_set(F.when(~elsewhere, F.col("key"))).alias("here"),
        )
    )
    # The document travels as one value, so its columns can't clash with the marks.
    boxed = docs.select(F.struct("*").alias("doc"))
    marked = materialize(boxed.join(marks, F.col("doc.doc_id") == F.col("chunk_doc"), "left"), "marked-documents")

    with_marks = marked.where("chunk_doc is not null and doc.text is not null")
    different = materialize(
        with_marks.select("doc.text", "elsewhere", "here")
        .mapInArrow(_texts(min_words), "key long, chunk string")
        .distinct()
        .groupBy("key")
        .agg(F.count("*").alias("texts"))
        .where("texts > 1")
        .select("key"),
        "unequal-keys",
    )
    unequal = F.lit(None).cast("array<long>")
    if not different.isEmpty():  # hardly ever: some hashes agree by chance
        resting = with_marks.select("chunk_doc", "doc.text", "elsewhere", "here").mapInArrow(
            _keys_of_passages(min_words), "chunk_doc long, passage long, key long"
        )
        by_doc = resting.join(different, "key").groupBy("chunk_doc").agg(F.collect_set("passage").alias("unequal"))
        marked, unequal = marked.join(by_doc, "chunk_doc", "left"), F.col("unequal")
    cleaned_type = pa.struct([("text", pa.string()), ("removed", pa.int32())])

    @F.arrow_udf("struct<text: string, removed: int>")
    def clean(texts: pa.Array, elsewhere: pa.Array, here: pa.Array, unequal: pa.Array) -> pa.Array:
        out = [
            (text, 0) if text is None or a is None else _without(text, {*a} - {*(c or ())}, {*b} - {*(c or ())}, min_words)
            for text, a, b, c in zip(*(column.to_pylist() for column in (texts, elsewhere, here, unequal)))
        ]
        return pa.array([{"text": text, "removed": n} for text, n in out], cleaned_type)

    cleaned = marked.select("doc", clean("doc.text", "elsewhere", "here", unequal).alias("cleaned"))
    changed = {"text": F.col("cleaned.text")} | ({counter: F.col("cleaned.removed")} if counter else {})
    kept = [changed.pop(c, F.col(f"doc.`{c}`")).alias(c) for c in docs.columns]
    return cleaned.select(*kept, *[value.alias(name) for name, value in changed.items()])
