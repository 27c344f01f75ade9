"""Finding benchmark questions in documents, also when their numbers and names were changed.

Numbers, capitalised names and units become typed placeholders. Windows of
consecutive words of such templates are matched by hash between documents and
benchmark items. What stands in the placeholders is then compared: in a
re-parameterised copy, a value of the item is replaced by one value throughout.
Windows with a value that became several don't count.

Names show only by their capitals, so each text is read a second time without
regard to case, with names as plain words. That finds items written in capitals,
in lower case or in title case.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Units of measurement and currencies, lower-cased.
UNITS = set(
    "mm cm km kg mg ml kb mb gb tb hz khz mhz ghz kw kwh mph kph percent degrees "
    "second seconds minute minutes hour hours day days week weeks month months year years "
    "metre metres meter meters kilometre kilometres kilometer kilometers mile miles foot feet inch inches "
    "gram grams kilogram kilograms pound pounds ounce ounces litre litres liter liters gallon gallons "
    "dollar dollars euro euros cent cents usd eur gbp".split()
)
WORD = regex.compile(r"[\p{L}\p{N}]+(?:[.,]\p{N}+)*")

WINDOW = 5  # words; one changed word breaks no more windows than this
WHOLE = 8  # items of up to so many words are matched whole
SHORTEST = 5  # items of fewer words are not searched for
FILTER_BITS = 24  # of the broadcast filter, whose size does not depend on the benchmark
BASE = np.uint64(0x9E3779B97F4A7C15)


def _signed_hash(text: str) -> int:
    return int.from_bytes(xxhash.xxh64_digest(text), "big", signed=True)


class _Words(dict):
    """Hash of each word met so far, whatever its case; placeholders have hashes of their own."""

    SLOTS = {kind: _signed_hash(f"<{kind}>") for kind in ("number", "name", "unit")}

    def __init__(self, names: bool):
        self.names = names  # whether capitalised words are placeholders

    def __missing__(self, word: str) -> int:
        if len(self) > 500_000:
            self.clear()
        kind = (
            "number" if any(map(str.isdigit, word))
            else "unit" if word.lower() in UNITS
            else "name" if self.names and word[0].isupper() and not word[1:].isupper()
            else None
        )
        self[word] = value = self.SLOTS[kind] if kind else _signed_hash(word.casefold())
        return value


_WORDS, _CASELESS_WORDS = _Words(names=True), _Words(names=False)
_SLOT_HASHES = np.array(sorted(_Words.SLOTS.values()), np.int64)


def template(text: str) -> tuple[list[str], np.ndarray]:
    """The words of a text, and their template hashes."""
    words = WORD.findall(text)
    return words, np.fromiter(map(_WORDS.__getitem__, words), np.int64, len(words))


def caseless(words: list[str], hashes: np.ndarray) -> np.ndarray:
    """The template hashes of a text if names are plain words."""
    hashes = hashes.copy()
    names = np.flatnonzero(hashes == _Words.SLOTS["name"])
    hashes[names] = [_CASELESS_WORDS[words[i]] for i in names.tolist()]
    return hashes


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """The hash of each window of ``size`` words."""
    count = max(0, len(hashes) - size + 1)
    rolled = np.full(count, size, np.uint64)
    for i in range(size):
        rolled = rolled * BASE + hashes[i : i + count].view(np.uint64)
        rolled ^= rolled >> np.uint64(29)
    return rolled.view(np.int64)


def _bit(hashes: np.ndarray) -> np.ndarray:
    return (hashes.view(np.uint64) * BASE >> np.uint64(64 - FILTER_BITS)).astype(np.int64)


def _window_rows(sizes: list[int] | None, wanted: np.ndarray | None):
    """Rows ``(id, size, caseless, at, window, fillers)`` for batches of ``(id, text)``.

    Without ``sizes``, each text has the one window size that suits its length.
    ``wanted`` is a bitmap of the window hashes worth a row.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, sizes_found, readings, places, hashes, fillers = [], [], [], [], [], []
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                words, with_names = template(text or "")
                own_sizes = sizes or [len(words) if SHORTEST <= len(words) <= WHOLE else WINDOW]
                for reading, word_hashes in enumerate((with_names, caseless(words, with_names))):
                    for size in own_sizes:
                        found = windows(word_hashes, size)
                        at = np.arange(len(found)) if wanted is None else np.flatnonzero(_unpack(wanted, _bit(found)))
                        slots = np.isin(word_hashes, _SLOT_HASHES) if len(at) else None
                        for i in at.tolist():
                            filled = [
                                _signed_hash(w.casefold()) if s else 0
                                for w, s in zip(words[i : i + size], slots[i : i + size])
                            ]
                            fillers.append(filled if any(filled) else [])
                        ids += [key] * len(at)
                        sizes_found += [size] * len(at)
                        readings += [reading == 1] * len(at)
                        places += at.tolist()
                        hashes += found[at].tolist()
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(ids, pa.int64()), pa.array(sizes_found, pa.int32()), pa.array(readings, pa.bool_()),
                    pa.array(places, pa.int32()), pa.array(hashes, pa.int64()), pa.array(fillers, pa.list_(pa.int64())),
                ],
                ["id", "size", "caseless", "at", "window", "fillers"],
            )

    return rows


def _unpack(bitmap: np.ndarray, at: np.ndarray) -> np.ndarray:
    return bitmap[at >> 3] >> (at & 7).astype(np.uint8) & 1


ROWS = "id long, size int, caseless boolean, at int, window long, fillers array<long>"


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, share: float = 0.5) -> DataFrame:
    """``(doc_id, item_id, matched)`` for each benchmark item that a document holds.

    ``matched`` is the share of the item's windows that stand in the document in
    the same order and at the same distances, with consistent placeholders, read
    with or without regard to case, whichever gives more; it is at least ``share``.
    Null texts, texts or items of fewer than five words, and rows without an id match
    nothing.
    """
    spark = docs.sparkSession
    items = (
        benchmark.where("item_id is not null")
        .select(F.col("item_id").cast("long"), "text")
        .distinct()
        .mapInArrow(_window_rows(None, None), ROWS)
        .toDF("item_id", "size", "caseless", "item_at", "window", "item_fillers")
    )
    # The driver gets one bit for each window hash: at most 2 MB, whatever the benchmark's size.
    bitmap = np.zeros(1 << FILTER_BITS - 3, np.uint8)
    packed = items.select("window").distinct().mapInArrow(_bitmaps, "part int, bits binary")
    for row in packed.groupBy("part").agg(F.collect_set("bits").alias("bits")).toLocalIterator():
        width = len(bitmap) // PARTS
        for bits in row.bits:
            bitmap[row.part * width : (row.part + 1) * width] |= np.frombuffer(bits, np.uint8)
    sizes = [r[0] for r in items.select("size").distinct().orderBy("size").collect()]
    shared = spark.sparkContext.broadcast(bitmap)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _window_rows(sizes, shared.value)(batches)

    found = (
        docs.where("doc_id is not null")
        .select(F.col("doc_id").cast("long"), "text")
        .mapInArrow(find, ROWS)
        .withColumnRenamed("id", "doc_id")
    )
    pairs = F.arrays_zip(F.col("item_fillers").alias("item"), F.col("fillers").alias("doc"))
    total = items.groupBy("item_id").agg(F.countDistinct("item_at").alias("total"))
    # In an item of a single window, a capital at the beginning makes no name: that word has to agree.
    items = items.join(total, "item_id")
    first, there = F.get("item_fillers", F.lit(0)), F.get("fillers", F.lit(0))
    agrees = (F.col("total") > 1) | F.col("caseless") | F.coalesce((first == 0) | (first == there), F.lit(True))
    aligned = (
        found.join(items, ["size", "caseless", "window"])
        .where(agrees)
        .groupBy("doc_id", "item_id", "caseless", (F.col("at") - F.col("item_at")).alias("shift"))
        .agg(F.collect_set(F.struct("item_at", pairs.alias("slots"))).alias("found"))
        .withColumn("slots", F.array_distinct(F.flatten("found.slots")))
    )
    # A value that became two says nothing. Windows that hold it don't count; the others do.
    of_item = lambda slots: F.transform(slots, lambda s: s["item"])
    clashing = F.filter(
        F.array_distinct(of_item("slots")),
        lambda value: F.size(F.filter("slots", lambda s: s["item"] == value)) > 1,
    )
    agreeing = F.filter("found", lambda w: ~F.arrays_overlap(of_item(w["slots"]), F.col("clashing")))
    no_clash = F.size("slots") == F.size(F.array_distinct(of_item("slots")))
    # The explode of one value keeps the plan from finding the clashing values again for each window.
    aligned = aligned.select("*", F.explode(F.array(F.when(~no_clash, clashing))).alias("clashing")).withColumn(
        "windows", F.transform(F.when(F.col("clashing").isNull(), F.col("found")).otherwise(agreeing), lambda w: w["item_at"])
    )
    # A window that the document holds several times counts once.
    windows_by = lambda reading: F.size(F.array_distinct(F.flatten(F.collect_list(F.when(reading, F.col("windows"))))))
    return (
        aligned.groupBy("doc_id", "item_id")
        .agg(F.greatest(windows_by(F.col("caseless")), windows_by(~F.col("caseless"))).alias("windows"))
        .join(total, "item_id")
        .select("doc_id", "item_id", F.least(F.lit(1.0), F.col("windows") / F.col("total")).alias("matched"))
        .where(F.col("matched") >= share)
    )


PARTS = 64


def _bitmaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The filter bits of a partition's window hashes, in parts that have any."""
    bits = np.zeros(1 << FILTER_BITS, bool)
    for batch in batches:
        bits[_bit(batch.column(0).to_numpy())] = True
    parts = np.packbits(bits, bitorder="little").reshape(PARTS, -1)
    used = np.flatnonzero(parts.any(1))
    yield pa.RecordBatch.from_arrays(
        [pa.array(used, pa.int32()), pa.array([parts[i].tobytes() for i in used], pa.binary())], ["part", "bits"]
    )


def without_benchmark_items(docs: DataFrame, benchmark: DataFrame, share: float = 0.5) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item."""
    leaks = benchmark_matches(docs, benchmark, share).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)
