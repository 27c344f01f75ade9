"""Stretches of a text that repeat the same few words, or the same long passage, several times.

A *run* is a stretch of words with a smallest period ``q``: words ``q`` apart are
the same. It holds at least two periods and can't be extended on either side.

Periods are searched by octave. An octave's tiles overlap and lie around
boundaries that are as far apart as its smallest period, so every run of the
octave crosses one. Each tile is solved by itself: Z-functions to both sides of
its boundary tell how far the text goes on to repeat at each period. What a
run shows in several tiles is then stitched together by document and period.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ampline.llm.words import NOT_SPACE, in_parts, split_words
from ampline.session import materialize

#: Runs of fewer words don't count.
MIN_WORDS = 12
#: Periods of the first octave; it needs no boundary more often than the shortest runs have words that recur.
FIRST_PERIODS = 7
#: Words next to a boundary that are compared before its tile is solved.
PROBES = 6

FRAGMENTS = "array<struct<period:int,first:int,last:int>>"
REPORT = {
    **dict.fromkeys(["n_runs", "start", "length", "period", "exponent_milli"], "long"),
    **dict.fromkeys(["runs_sha256", "collapsed_sha256"], "string"),
}


def z_function(s: list[int]) -> list[int]:
    """For each position, how many words from there on equal the words from the beginning."""
    n = len(s)
    z = [0] * n
    z[0] = n
    left = right = 0
    for i in range(1, n):
        k = min(right - i, z[i - left]) if i < right else 0
        if i + k >= right:
            while i + k < n and s[k] == s[i + k]:
                k += 1
            left, right = i, i + k
        z[i] = k
    return z


@lru_cache(1 << 16)
def _parts_of(period: int) -> list[int]:
    """The longest proper divisors: a word group that repeats inside itself does so at one of them."""
    parts, rest, prime = [], period, 2
    while rest > 1:
        if prime * prime > rest:
            prime = rest
        if rest % prime == 0:
            parts.append(period // prime)
            while rest % prime == 0:
                rest //= prime
        prime += 1
    return parts


def octaves(longest: int) -> Iterator[tuple[int, range]]:
    """The distance of boundaries and the periods of each octave, for texts of up to ``longest`` words."""
    yield MIN_WORDS - FIRST_PERIODS + 1, range(1, FIRST_PERIODS + 1)
    step = FIRST_PERIODS + 1
    while 2 * step <= longest:
        yield step, range(step, 2 * step)
        step *= 2


def _worth_solving(words: np.ndarray, step: int, periods: range) -> np.ndarray:
    """Boundaries at which some period recurs, with enough equal words on one of the sides."""
    n, found = len(words), []
    boundaries = np.arange(0, n, step)
    if periods.start == step:  # boundary and period then follow from the place of the second word
        second = np.flatnonzero(words[step:] == np.repeat(words[::step], step)[: n - step]) + step
        at = (second // step - 1) * step
    else:
        pairs = [(b := boundaries[boundaries + p < n], b + p) for p in periods]
        at, second = (np.concatenate(x) for x in zip(*pairs))
        same = words[at] == words[second]
        at, second = at[same], second[same]
    # A run's words that recur are at least `step`, and half of them lie on one side.
    for side in (1, -1):
        a, b = at, second
        for k in range(1, min(PROBES, step // 2) + 1):
            inside = (a + side * k >= 0) & (b + side * k < n)
            a, b = a[inside], b[inside]
            same = words[a + side * k] == words[b + side * k]
            a, b = a[same], b[same]
        found.append(a)
    return np.unique(np.concatenate(found))


def _solve_tile(words: np.ndarray, at: int, step: int, periods: range) -> Iterator[tuple[int, int, int]]:
    """``(period, first, last)`` of the words around a boundary that recur one period later.

    Looks one step to each side. Periods that only repeat a shorter one are left
    out: if one part of a run does, the whole run does.
    """
    ahead = words[at : at + periods.stop + step].tolist()
    behind = words[max(0, at - step) : at + periods.stop][::-1].tolist()
    before = words[max(0, at - step) : at][::-1].tolist()
    right = z_function(ahead)
    left = z_function([*before, -1, *behind])
    for p in periods:
        if p >= len(ahead) or not right[p]:
            continue
        if any(right[part] >= p - part for part in _parts_of(p)):
            continue
        after, earlier = min(right[p], step), left[len(behind) + 1 - p] if before else 0
        if after == step or earlier == step or after + earlier >= max(MIN_WORDS - p, p):
            yield p, at - earlier, at + after


def _fragments(words: np.ndarray, longest: int) -> Iterator[tuple[int, int, int]]:
    for step, periods in octaves(longest):
        if len(words) > step:
            for at in _worth_solving(words, step, periods).tolist():
                yield from _solve_tile(words, at, step, periods)


def _digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in in_parts(batches, "_text"):
        words, ends = split_words(batch.column("_text"), NOT_SPACE)
        counts = np.diff(ends, prepend=0)
        # All texts are searched as one, with a word of its own after each text.
        codes = np.insert(words.dictionary_encode().indices.to_numpy().astype(np.int64), ends, -2 - np.arange(len(ends)))
        begins = ends - counts + np.arange(len(ends))
        found = np.array(list(_fragments(codes, int(counts.max(initial=0)))), np.int64).reshape(-1, 3)
        owner = np.searchsorted(begins, found[:, 1], "right") - 1
        found = found[np.argsort(owner, kind="stable")]
        owner = np.sort(owner)
        places = (found - begins[owner][:, None] * [0, 1, 1]).astype(np.int32)
        parts = pa.StructArray.from_arrays([pa.array(c) for c in places.T], ["period", "first", "last"])
        offsets = np.searchsorted(owner, np.arange(len(ends) + 1)).astype(np.int32)
        fragments = pa.ListArray.from_arrays(pa.array(offsets), parts)
        # A text without fragments is done here; only the others travel on.
        done = np.diff(offsets) == 0
        by_text = pa.LargeListArray.from_arrays(pa.array(np.concatenate([[0], ends])), words)
        joined = pc.binary_join(by_text, pa.scalar(" ", pa.large_string()))
        digests = pa.array([_digest(t.as_py()) if d else None for t, d in zip(joined, done)], pa.string())
        joined = pc.if_else(pa.array(done), pa.scalar(None, pa.large_string()), joined)
        columns = [batch.column("_id"), batch.column("_row"), joined.cast(pa.string()), fragments, digests]
        yield pa.RecordBatch.from_arrays(columns, ["_id", "_row", "_words", "_fragments", "_collapsed"])


def stitched(fragments: DataFrame) -> DataFrame:
    """``(row, start, length, period)`` of the runs that fragments ``(row, period, first, last)`` show together."""
    order = Window.partitionBy("row", "period").orderBy("first", "last")
    apart = F.col("first") > F.coalesce(F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(-1))
    return (
        fragments.withColumn("apart", apart.cast("int"))
        .withColumn("part", F.sum("apart").over(order.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("row", "period", "part")
        .agg(F.min("first").alias("start"), (F.max("last") + F.col("period") - F.min("first")).alias("length"))
        .where(F.col("length") >= F.greatest(F.lit(MIN_WORDS), 2 * F.col("period")))
    )


def without_repeats(words: list[str], runs: list[tuple[int, int, int]]) -> list[str]:
    """The words that no run ``(start, length, period)`` holds after its first period."""
    change = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        change[start + period] += 1
        change[start + length] -= 1
    return [w for w, n in zip(words, np.cumsum(change)) if not n]


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text, found in zip(batch.column("_words").to_pylist(), batch.column("_runs").to_pylist()):
            runs = sorted(((r["start"], r["length"], r["period"]) for r in found or []), key=lambda r: (r[0], r[2]))
            kept = " ".join(without_repeats(text.split(" "), runs))
            longest = min(runs, key=lambda r: (-r[1], r[0], r[2]), default=(None, None, None))
            exponent = 1000 * longest[1] // longest[2] if runs else None
            listed = "".join(f"{start},{length},{period}\n" for start, length, period in runs)
            rows.append((len(runs), *longest, exponent, _digest(listed), _digest(kept)))
        columns = [pa.array(c, pa.int64() if i < 5 else pa.string()) for i, c in enumerate(zip(*rows))]
        if rows:
            yield pa.RecordBatch.from_arrays([batch.column("_id"), *columns], ["_id", *REPORT])


def with_runs(docs: DataFrame, text: str = "text", id_column: str = "doc_id") -> DataFrame:
    """``id_column`` of each row with its number of runs, its longest run, and digests of all runs and of the rest.

    Words are what stands between ASCII white space. ``start``, ``length`` and
    ``period`` count words; of equally long runs the first counts, then that of the
    smallest period. ``runs_sha256`` is the digest of a line ``start,length,period``
    for each run, ``collapsed_sha256`` that of the text without its repeats. A
    null or empty text has no runs, and nulls in their place. Repeated rows are
    judged one by one; other columns are not read.
    """
    id_type = docs.schema[id_column].dataType.simpleString()
    rows = docs.select(
        F.monotonically_increasing_id().alias("_row"), F.col(id_column).alias("_id"), F.col(text).alias("_text")
    )
    found = f"_id {id_type}, _row long, _words string, _fragments {FRAGMENTS}, _collapsed string"
    solved = materialize(rows.mapInArrow(_solve, found), "period-fragments")
    quiet = solved.where("_words is null").select(
        "_id",
        F.lit(0).cast("long").alias("n_runs"),
        *[F.lit(None).cast("long").alias(c) for c in list(REPORT)[1:5]],
        F.lit(_digest("")).alias("runs_sha256"),
        F.col("_collapsed").alias("collapsed_sha256"),
    )
    busy = solved.where("_words is not null")
    runs = stitched(busy.select(F.col("_row").alias("row"), F.inline("_fragments")))
    runs = runs.groupBy("row").agg(F.collect_list(F.struct("start", "length", "period")).alias("_runs"))
    described = (
        busy.join(runs, F.col("_row") == F.col("row"), "left")
        .select("_id", "_words", "_runs")
        .mapInArrow(_describe, f"_id {id_type}, {', '.join(f'{c} {t}' for c, t in REPORT.items())}")
    )
    return quiet.unionByName(described).withColumnRenamed("_id", id_column)
