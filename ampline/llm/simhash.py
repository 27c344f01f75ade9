"""Near-duplicate documents by SimHash fingerprints, matched at anchor points.

Each text gets a 64-bit fingerprint of its word shingles. To find fingerprints
that differ in few bits without comparing all pairs, the codewords of a
covering code serve as anchors. Two blocks of 23 bits are covered by the perfect
binary Golay code, in which every word lies within three bits of exactly one
codeword. Two fingerprints that differ in at most ``k`` bits have a point
halfway between them, and both lie within the covering radius plus ``k / 2`` of
that point's anchor. So a fingerprint is sent to the anchors of all points that
near, and fingerprints are compared only at an anchor they share.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import chain, combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ampline.llm.components import connected_components
from ampline.session import materialize

GOLAY_GENERATOR = 0xC75  # x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1
BLOCK = 23
BLOCK_MASK = (1 << BLOCK) - 1
PLACE = "_place_in_collection"


def _fingerprint(text: str, shingle: int) -> int:
    words = text.encode().lower().split()  # on bytes, both treat ASCII only
    if not words:
        return 0
    if len(words) > shingle:
        grams = map(b" ".join, zip(*(words[i:] for i in range(shingle))))
    else:
        grams = [b" ".join(words)]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, grams, repeat(42)), ">u8")
    ones = np.zeros(64, np.int64)
    for part in np.array_split(hashes, len(hashes) // 4096 + 1):
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big", signed=True)


def fingerprint(text: Column, shingle: int = 3) -> Column:
    """The SimHash of a whole text as a signed 64-bit integer.

    A-Z are lower-cased, words are split at ASCII white space, and every shingle
    counts as often as it occurs. A text of fewer words is one shingle; without
    words (also null) it is 0. A bit is set if it is set in over half of the
    shingles' XXH64 values (seed 42).
    """

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array([_fingerprint(t or "", shingle) for t in texts.to_pylist()], pa.int64())

    return simhash(text)


@cache
def _remainders() -> tuple[np.ndarray, np.ndarray]:
    """Remainders of all 23-bit words modulo the generator, and the error each remainder stands for."""
    rest = np.zeros(1 << BLOCK, np.uint16)
    for bit in range(BLOCK):
        value = 1 << bit
        for shift in range(bit, 10, -1):
            if value >> shift & 1:
                value ^= GOLAY_GENERATOR << (shift - 11)
        rest[1 << bit : 2 << bit] = rest[: 1 << bit] ^ value
    errors = np.zeros(1 << 11, np.int64)
    for weight in range(4):
        for bits in combinations(range(BLOCK), weight):
            error = sum(1 << b for b in bits)
            errors[rest[error]] = error
    return rest, errors


def nearest_codeword(words: np.ndarray) -> np.ndarray:
    """The Golay codeword within three bits of each 23-bit word."""
    rest, errors = _remainders()
    return words ^ errors[rest[words]]


@cache
def _flips(bits: int, most: int) -> np.ndarray:
    """All ways to flip up to ``most`` of the lowest ``bits`` bits."""
    return np.array([sum(1 << b for b in c) for n in range(most + 1) for c in combinations(range(bits), n)], np.uint64)


def anchors(fingerprints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """``(position, anchor)`` of every anchor that each fingerprint is sent to."""
    near = fingerprints.view(np.uint64)[:, None] ^ _flips(2 * BLOCK, (max_bits + 1) // 2)
    low, high = (near & np.uint64(BLOCK_MASK)).astype(np.int64), (near >> np.uint64(BLOCK)).astype(np.int64)
    found = nearest_codeword(low) | nearest_codeword(high & BLOCK_MASK) << BLOCK
    found.sort(axis=1)
    new = np.ones(found.shape, bool)
    new[:, 1:] = found[:, 1:] != found[:, :-1]
    return np.nonzero(new)[0], found[new]


def _links_at_anchors(anchor: np.ndarray, prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of linked fingerprints that share an anchor, given sorted anchors.

    Fingerprints meet at the points halfway between them. Of those that meet at
    one point, each is compared with the next, which keeps all of them connected
    without writing every pair of a large group.
    """
    same = anchor[1:] == anchor[:-1]
    shared = np.flatnonzero(np.append(same, False) | np.insert(same, 0, False))
    a, b = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    flips = _flips(64, (max_bits + 1) // 2)
    groups = np.append(np.flatnonzero(np.diff(anchor[shared], prepend=-1)), len(shared))
    begin = 0
    while begin < len(groups) - 1:  # whole anchors, about 2^14 fingerprints at a time
        end = max(begin + 1, np.searchsorted(groups, groups[begin] + (1 << 14), side="right") - 1)
        part = shared[groups[begin] : groups[end]]
        points = (prints[part].view(np.uint64)[:, None] ^ flips).ravel()
        who = np.repeat(part, len(flips))
        order = np.lexsort((who, points, anchor[who]))
        points, who = points[order], who[order]
        meet = (points[1:] == points[:-1]) & (anchor[who[1:]] == anchor[who[:-1]])
        a.append(who[:-1][meet])
        b.append(who[1:][meet])
        begin = end
    a, b = np.concatenate(a), np.concatenate(b)
    return a, b


def near_duplicate_groups(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for each document.

    Documents whose fingerprints differ in at most ``max_bits`` bits (an even
    number) are linked, and ``component_id`` is the smallest ``doc_id`` that can
    be reached over links. Repeated rows give repeated rows. A null ``doc_id``
    belongs to no component unless an equal fingerprint has an id.
    """
    if max_bits % 2:
        raise ValueError("max_bits must be even")
    prints = materialize(docs.select("doc_id", fingerprint(F.col("text"), shingle).alias("fingerprint")), "prints")
    nodes = materialize(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")).where("node is not null"), "nodes")

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values, node = (batch.column(i).to_numpy() for i in range(2))
            at, anchor = anchors(values, max_bits)
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchor), pa.array(values[at]), pa.array(node[at])], ["anchor", "fingerprint", "node"]
            )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = [np.zeros(0, np.int64)] * 3
        for batch in chain(batches, [None]):
            rows = rest if batch is None else [
                np.concatenate([old, batch.column(i).to_numpy()]) for i, old in enumerate(rest)
            ]
            # The last anchor's fingerprints may go on in the next batch.
            cut = len(rows[0]) if batch is None else np.searchsorted(rows[0], rows[0][-1]) if len(rows[0]) else 0
            rest = [x[cut:] for x in rows]
            anchor, values, node = (x[:cut] for x in rows)
            a, b = _links_at_anchors(anchor, values, max_bits)
            pairs = np.unique(np.stack([node[a], node[b]]), axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(pairs[1])], ["a", "b"])

    links = (
        nodes.mapInArrow(send, "anchor long, fingerprint long, node long")
        .repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(compare, "a long, b long")
    )
    components = connected_components(links)
    found = nodes.join(components, "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id")
    )
    return prints.join(found, "fingerprint", "left").select("doc_id", "fingerprint", "component_id")


def fingerprint_report(docs: DataFrame) -> DataFrame:
    """:func:`near_duplicate_groups` with fingerprints as 16 hexadecimal digits."""
    hexadecimal = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return near_duplicate_groups(docs).withColumn("fingerprint", hexadecimal)


def without_near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: the one with the smallest ``doc_id``.

    Documents without an id stay. If rows share an id, all rows are told apart by
    their place instead, and the first of each group stays.
    """
    known = docs.where("doc_id is not null")
    if known.groupBy("doc_id").count().where("count > 1").isEmpty():
        groups = near_duplicate_groups(known, shingle, max_bits)
        others = groups.where("doc_id != component_id").select("doc_id")
        return docs.join(others, "doc_id", "left_anti").select(docs.columns)
    placed = materialize(docs.withColumn(PLACE, F.monotonically_increasing_id()), "placed-documents")
    known = placed.where("doc_id is not null").select(F.col(PLACE).alias("doc_id"), "text")
    others = near_duplicate_groups(known, shingle, max_bits).where("doc_id != component_id").select(F.col("doc_id").alias(PLACE))
    return placed.join(others, PLACE, "left_anti").select(docs.columns)
