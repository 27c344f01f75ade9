"""Byte-level BPE encoding and decoding with a segment tree of pair ranks.

A segment tree over the byte positions of a piece keeps, at its root, the
leftmost pair of lowest rank. A merge changes three leaves (the merged pair and
its live neighbours), so it costs a logarithmic number of updates, also in
pieces of many thousand bytes. Pieces that a Python worker has met before come
from a bounded store.
"""

from __future__ import annotations

import base64
import hashlib
from collections import defaultdict
from functools import cache, cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ampline.llm.lookup import MISSING, IntTable
from ampline.llm.pieces import split_texts

#: Encoded pieces that a worker keeps; beyond that it starts afresh.
MOST_KEPT = 1 << 19

#: Byte positions whose pieces are merged side by side, and token ids that are decoded together.
AT_ONCE = 1 << 18

ROWS = 512  # texts that are encoded together

GONE = -1  # the token that stood here is now part of the one to its left


def take_runs(flat: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The runs ``flat[start : start + size]``, one after the other."""
    ends = np.cumsum(size)
    return flat[np.repeat(start - ends + size, size) + np.arange(ends[-1] if len(ends) else 0)]


class ByteBPE:
    """Encodes and decodes by the ranks of a ``.tiktoken`` file (lines of base64 token and rank)."""

    def __init__(self, ranks: bytes):
        lines = (line.split() for line in ranks.splitlines() if line.strip())
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.sizes = np.zeros(max(self.tokens) + 1, np.int64)
        self.sizes[list(self.tokens)] = [len(token) for token in self.tokens.values()]
        self.bytes = np.array([self.ranks[bytes([b])] for b in range(256)], np.int32)
        splits = {
            (self.ranks[token[:i]] * len(self.sizes) + self.ranks[token[i:]]): rank
            for token, rank in self.ranks.items()
            for i in range(1, len(token))
            if token[:i] in self.ranks and token[i:] in self.ranks
        }
        self.pairs = IntTable()
        self.pairs.add(np.fromiter(splits.keys(), np.int64), np.fromiter(splits.values(), np.int64))
        self.text = np.frombuffer(b"".join(self.tokens[i] for i in sorted(self.tokens)), np.uint8)
        self._forget()

    def _pair_keys(self, rows: np.ndarray, at: np.ndarray, work: dict) -> np.ndarray:
        """Rank and position, in one number, of the pairs that start at positions ``at``."""
        n, none = work["leaves"], work["none"]
        right = work["after"][rows, at]
        pairs = work["token"][rows, at].astype(np.int64) * len(self.sizes) + work["token"][rows, right]
        rank = self.pairs.find(pairs)
        return np.where((rank == MISSING) | (right >= work["length"][rows]), none, rank.astype(np.int64) * n + at)

    def _merge(self, pieces: list[bytes], n: int) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of pieces of at most ``n`` bytes, a power of two, and their number in each piece.

        All pieces merge their first pair at the same time, then their next.
        """
        length = np.fromiter(map(len, pieces), np.int64, len(pieces))
        symbols = np.frombuffer(b"".join(p.ljust(n, b"\0") for p in pieces), np.uint8).reshape(-1, n)
        ends = np.arange(1, n + 1, dtype=np.int32)
        none = len(self.sizes) * n
        work = {
            "leaves": n,
            "none": none,
            "length": length,
            "token": np.pad(self.bytes[symbols], ((0, 0), (0, 1))),
            "after": np.pad(np.tile(ends, (len(pieces), 1)), ((0, 0), (0, 1)), constant_values=n),
        }
        before = np.tile(np.arange(-1, n, dtype=np.int32), (len(pieces), 1))
        tree = np.full((len(pieces), 2 * n), none, np.int64)
        every = np.repeat(np.arange(len(pieces)), n)
        tree[:, n:] = self._pair_keys(every, np.tile(np.arange(n), len(pieces)), work).reshape(-1, n)
        for node in range(n - 1, 0, -1):
            tree[:, node] = np.minimum(tree[:, 2 * node], tree[:, 2 * node + 1])

        token, after = work["token"], work["after"]
        rows = np.flatnonzero(tree[:, 1] < none)
        while rows.size:
            rank, at = np.divmod(tree[rows, 1], n)
            right = after[rows, at]
            end = after[rows, right]
            token[rows, at] = rank
            token[rows, right] = GONE
            after[rows, at] = end
            before[rows, end] = at
            left = before[rows, at]
            has_left = left >= 0
            leaf_rows = np.concatenate([rows, rows, rows[has_left]])
            leaf = np.concatenate([right, at, left[has_left]])
            tree[rows, right + n] = none
            changed = slice(len(rows), None)
            tree[leaf_rows[changed], leaf[changed] + n] = self._pair_keys(leaf_rows[changed], leaf[changed], work)
            node = leaf + n
            while node[0] > 1:  # up to the root, one level at a time
                node >>= 1
                tree[leaf_rows, node] = np.minimum(tree[leaf_rows, 2 * node], tree[leaf_rows, 2 * node + 1])
            rows = rows[tree[rows, 1] < none]
        live = (token[:, :n] != GONE) & (np.arange(n) < length[:, None])
        return token[:, :n][live], live.sum(1)

    def _add_pieces(self, pieces: list[bytes]) -> np.ndarray:
        """Encodes distinct pieces, keeps their ids, and returns the numbers they are kept under."""
        waiting = defaultdict(list)
        for i, piece in enumerate(pieces):
            waiting[1 if piece in self.ranks else 1 << (len(piece) - 1).bit_length()].append(i)
        order, ids, sizes = [], [self.ids], [self.id_count]
        for n, group in waiting.items():
            at_once = max(1, AT_ONCE // n)
            for i in range(0, len(group), at_once):
                part = [pieces[k] for k in group[i : i + at_once]]
                if n == 1:
                    found = np.array([self.ranks[p] for p in part], np.int32), np.ones(len(part), np.int64)
                else:
                    found = self._merge(part, n)
                ids.append(found[0])
                sizes.append(found[1])
            order += group
        numbers = np.empty(len(pieces), np.int64)
        numbers[order] = np.arange(len(self.id_count), len(self.id_count) + len(pieces))
        self.ids, self.id_count = np.concatenate(ids), np.concatenate(sizes)
        self.id_start = np.cumsum(self.id_count) - self.id_count
        return numbers

    def _forget(self) -> None:
        self.short, self.long = IntTable(), {}
        self.ids, self.id_count = np.zeros(0, np.int32), np.zeros(0, np.int64)
        self.id_start = np.zeros(0, np.int64)

    def _numbers(self, data: bytes, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The number under which each piece of ``data`` is kept, after encoding those not met before."""
        length = end - start
        numbers = np.empty(len(start), np.int64)
        # Pieces of up to seven bytes are found by their bytes and length, packed in one integer.
        few = np.flatnonzero(length < 8)
        windows = np.ndarray(len(data), "<u8", data + bytes(8), strides=(1,))
        keys = windows[start[few]] & ((1 << 8 * length[few]) - 1).astype(np.uint64)
        keys = keys.astype(np.int64) | length[few] << 56
        known = self.short.find(keys)
        missing = known == MISSING
        if missing.any():
            new, first = np.unique(keys[missing], return_index=True)
            at = few[missing][first]
            self.short.add(new, self._add_pieces([data[a:b] for a, b in zip(start[at].tolist(), end[at].tolist())]))
            known = self.short.find(keys)
        numbers[few] = known
        many = np.flatnonzero(length >= 8)
        pieces = [data[a:b] for a, b in zip(start[many].tolist(), end[many].tolist())]
        new = list(set(pieces).difference(self.long))
        self.long.update(zip(new, self._add_pieces(new).tolist()))
        numbers[many] = np.fromiter(map(self.long.__getitem__, pieces), np.int64, len(pieces))
        return numbers

    def encode(self, texts: list[str]) -> pa.ListArray:
        """Token ids of each text."""
        values = [np.zeros(0, np.int32)]
        total = np.zeros(len(texts), np.int64)
        for found in split_texts(texts):
            if len(self.id_count) > MOST_KEPT:
                self._forget()
            numbers = self._numbers(found.data, found.start, found.end)
            sizes = self.id_count[numbers]
            values.append(take_runs(self.ids, self.id_start[numbers], sizes))
            total += np.bincount(found.owner, sizes, len(texts)).astype(np.int64)
        offsets = np.concatenate([[0], np.cumsum(total)]).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, np.concatenate(values))

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The bytes that each list of token ids stands for."""
        return self._spell(ids, self.text, self.sizes)

    def decimal(self, ids: pa.ListArray) -> pa.Array:
        """Each list of token ids as decimal numbers, each followed by a comma."""
        return self._spell(ids, *self._numbers_text)

    @cached_property
    def _numbers_text(self) -> tuple[np.ndarray, np.ndarray]:
        numbers = [b"%d," % i for i in range(len(self.sizes))]
        return np.frombuffer(b"".join(numbers), np.uint8), np.fromiter(map(len, numbers), np.int64)

    def _spell(self, ids: pa.ListArray, text: np.ndarray, text_sizes: np.ndarray) -> pa.Array:
        """Joins what ``text`` holds for each id; ``text_sizes`` tells how many bytes that are."""
        text_start = np.cumsum(text_sizes) - text_sizes
        flat = ids.flatten().to_numpy(zero_copy_only=False)
        ends = np.cumsum(ids.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
        data, offsets, begin, at = [], [np.zeros(1, np.int64)], 0, 0
        while begin < len(ends):  # rows with about as many ids as are handled at once
            end = max(begin + 1, np.searchsorted(ends, at + AT_ONCE, side="right"))
            part = flat[at : ends[end - 1]]
            sizes = text_sizes[part]
            data.append(take_runs(text, text_start[part], sizes).tobytes())
            places = np.concatenate([[0], np.cumsum(sizes)])
            offsets.append(offsets[-1][-1] + places[ends[begin:end] - at])
            begin, at = end, ends[end - 1]
        offsets = np.concatenate(offsets).astype(np.int32)
        return pa.Array.from_buffers(
            pa.binary(), len(ids), [None, pa.py_buffer(offsets), pa.py_buffer(b"".join(data))]
        )


@cache
def _coder(ranks: bytes) -> ByteBPE:
    """One for each Python worker and vocabulary."""
    return ByteBPE(ranks)


class Codec:
    """Column functions for one vocabulary, which the driver reads and broadcasts.

    Its size does not depend on the data.
    """

    def __init__(self, spark: SparkSession, ranks_path: str):
        with open(ranks_path, "rb") as file:
            self.ranks = spark.sparkContext.broadcast(file.read())

    def encode(self, text: Column) -> Column:
        """Token ids (array of int) of each whole text; a null text has none."""
        ranks = self.ranks

        @F.arrow_udf("array<int>")
        def encode(texts: pa.Array) -> pa.Array:
            coder = _coder(ranks.value)
            parts = (texts[i : i + ROWS].to_pylist() for i in range(0, max(1, len(texts)), ROWS))
            return pa.concat_arrays([coder.encode([t or "" for t in part]) for part in parts])

        return encode(text)

    def decode(self, token_ids: Column) -> Column:
        """The UTF-8 bytes (binary) that token ids stand for; null counts as no ids."""
        ranks = self.ranks

        @F.arrow_udf("binary")
        def decode(ids: pa.Array) -> pa.Array:
            return _coder(ranks.value).decode(ids)

        return decode(token_ids)


def with_token_ids(docs: DataFrame, ranks_path: str) -> DataFrame:
    """``docs`` with ``token_ids``, the encoding of each whole ``text`` without special tokens.

    Replaces a column of that name. Null texts count as empty; rows are neither
    dropped nor merged.
    """
    return docs.withColumn("token_ids", Codec(docs.sparkSession, ranks_path).encode(F.col("text")))


def _digests(coder: ByteBPE, texts: list[str]) -> list[dict]:
    ids = coder.encode(texts)
    sha256 = lambda data: hashlib.sha256(data).hexdigest()
    return [
        {"n_tokens": n, "ids_sha256": sha256(listed.as_buffer()[:-1] if n else b""), "decoded_sha256": sha256(decoded.as_buffer())}
        for n, listed, decoded in zip(ids.value_lengths().to_pylist(), coder.decimal(ids), coder.decode(ids))
    ]


def round_trip_digests(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Encodes every text, decodes the ids again, and returns digests of both by ``doc_id``.

    ``ids_sha256`` is taken of the decimal ids, joined by commas.
    """
    ranks = Codec(docs.sparkSession, ranks_path).ranks
    fields = pa.struct([("n_tokens", pa.int64()), ("ids_sha256", pa.string()), ("decoded_sha256", pa.string())])

    @F.arrow_udf("struct<n_tokens: bigint, ids_sha256: string, decoded_sha256: string>")
    def digests(texts: pa.Array) -> pa.Array:
        coder, rows = _coder(ranks.value), []
        for i in range(0, len(texts), ROWS):
            rows += _digests(coder, [t or "" for t in texts[i : i + ROWS].to_pylist()])
        return pa.array(rows, fields)

    return docs.select("doc_id", digests(F.col("text")).alias("digests")).select("doc_id", "digests.*")
