"""Token counts by a transducer compiled from a byte-level BPE vocabulary.

Encoding a piece of text byte by byte, the number of tokens of every prefix
can be told from a bounded window: the last token of each recent prefix. That
window is the state of a deterministic transducer. A transition reads one byte
and carries the change in the number of tokens. States and transitions are
compiled when a text first needs them, and then serve all later texts of the
Python worker.

Pieces start in the same state whatever precedes them, so all pieces of a
batch run through the transducer side by side. Where pieces start is found by
a second transducer, whose chunk state maps are composed by a parallel prefix
scan (see ``pieces``).
"""

from __future__ import annotations

import json
from functools import cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ampline.llm.lookup import MISSING, IntTable
from ampline.llm.pieces import split_texts

#: A compiled transducer is dropped, and compiled anew, once it has more transitions.
MOST_TRANSITIONS = 1 << 21

NONE = -1  # no token ends before the first byte of a piece


def _byte_symbols() -> dict[str, int]:
    """The printable symbols that byte-level vocabularies write for the 256 bytes."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class CountingTransducer:
    """Counts the tokens that a ``tokenizers`` file of kind byte-level BPE gives."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        split = spec["pre_tokenizer"] or {}
        if (
            spec["model"].get("type") != "BPE"
            or spec.get("normalizer")
            or split.get("type") != "ByteLevel"
            or split.get("add_prefix_space")
            or not split.get("use_regex", True)
        ):
            raise ValueError("only byte-level BPE with the usual split pattern and no normalizer is supported")
        symbols = _byte_symbols()
        spell = lambda text: bytes(symbols[c] for c in text)
        special = {token["content"] for token in spec["added_tokens"]}
        self.special = sorted(special, key=len, reverse=True)
        self.ids = {spell(text): i for text, i in spec["model"]["vocab"].items() if text not in special}
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        self.merge_rank = {(spell(a), spell(b)): i for i, (a, b) in enumerate(merges)}
        self.tokens = {i: token for token, i in self.ids.items()}
        self.prefixes = {token[:n] for token in self.ids for n in range(len(token) + 1)}
        self._forget()

    def _forget(self) -> None:
        self.pairs: dict[tuple[int, int], bool] = {}
        self.states = [(b"", (NONE, 0))]
        self.numbers = {self.states[0]: 0}
        self.table = IntTable()

    def _stay_apart(self, left: int, right: int) -> bool:
        """Whether the two tokens are the encoding of their joined bytes."""
        if left == NONE:
            return True
        apart = self.pairs.get((left, right))
        if apart is None:
            parts = [bytes([b]) for b in self.tokens[left] + self.tokens[right]]
            while len(parts) > 1:
                ranks = [self.merge_rank.get(pair, len(self.merge_rank)) for pair in zip(parts, parts[1:])]
                first = min(ranks)
                if first == len(self.merge_rank):
                    break
                at = ranks.index(first)
                parts[at : at + 2] = [parts[at] + parts[at + 1]]
            apart = self.pairs[left, right] = parts == [self.tokens[left], self.tokens[right]]
        return apart

    def _compile(self, state: int, byte: int) -> tuple[int, int]:
        """The next state and the change in the number of tokens.

        A state holds the longest end of the text that may still become part
        of a token, and for each position in it the token that ends there with
        the number of tokens so far, relative to the whole.
        """
        recent, window = self.states[state]
        recent += bytes([byte])
        for at in range(len(recent)):
            token = self.ids.get(recent[at:])
            if token is not None and self._stay_apart(window[2 * at], token):
                break
        else:
            raise ValueError(f"the vocabulary lacks byte {byte}")
        change = window[2 * at + 1] + 1
        window += (token, change)
        drop = next(n for n in range(len(recent) + 1) if recent[n:] in self.prefixes)
        window = tuple(x - change if i % 2 else x for i, x in enumerate(window[2 * drop :]))
        found = recent[drop:], window
        number = self.numbers.setdefault(found, len(self.states))
        if number == len(self.states):
            self.states.append(found)
        return number, change

    def _step(self, keys: np.ndarray) -> np.ndarray:
        """Next state and change of count, packed, for each ``state * 256 + byte``."""
        out = self.table.find(keys)
        missing = out == MISSING
        if missing.any():
            new = np.unique(keys[missing])
            packed = [(s << 8) + d + 128 for s, d in (self._compile(k >> 8, k & 255) for k in new.tolist())]
            self.table.add(new, np.array(packed, np.int32))
            out = self.table.find(keys)
        return out

    def _run(self, data: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Number of tokens of each piece; all pieces advance together, the longest first."""
        order = np.argsort(-length, kind="stable")
        at, falling = start[order], -length[order]
        state = np.zeros(len(order), np.int64)
        count = np.zeros(len(order), np.int64)
        for i in range(-int(falling[0]) if len(order) else 0):
            n = np.searchsorted(falling, -i, side="left")
            packed = self._step(state[:n] << 8 | data[at[:n] + i])
            state[:n] = packed >> 8
            count[:n] += (packed & 255) - 128
        out = np.empty_like(count)
        out[order] = count
        return out

    def count(self, texts: list[str]) -> np.ndarray:
        """Number of tokens of each text. Special strings count as the one token that they are."""
        total = np.zeros(len(texts), np.int64)
        parts, owner = texts, None
        if any(s in text for s in self.special for text in texts):
            pattern = regex.compile("|".join(map(regex.escape, self.special)))
            split = [pattern.split(text) for text in texts]
            total += [len(s) - 1 for s in split]
            parts = [part for s in split for part in s]
            owner = np.repeat(np.arange(len(texts)), [len(s) for s in split])
        for found in split_texts(parts):
            if len(self.table) > MOST_TRANSITIONS:
                self._forget()
            counts = self._run(np.frombuffer(found.data, np.uint8), found.start, found.end - found.start)
            of = found.owner if owner is None else owner[found.owner]
            total += np.bincount(of, counts, len(texts)).astype(np.int64)
        return total


@cache
def _transducer(definition: str) -> CountingTransducer:
    """One for each Python worker and vocabulary."""
    return CountingTransducer(definition)


def token_count(spark: SparkSession, text: Column, tokenizer_path: str) -> Column:
    """The number of tokens of ``text`` as a column; a null text has none.

    ``tokenizer_path`` is a ``tokenizers`` JSON file of kind byte-level BPE.
    The driver reads it; its size does not depend on the data.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = spark.sparkContext.broadcast(file.read())

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        return pa.array(_transducer(definition.value).count([t or "" for t in texts.to_pylist()]))

    return count(text)


def with_token_counts(docs: DataFrame, tokenizer_path: str, limit: int = 512) -> DataFrame:
    """``docs`` with the size of each whole ``text``.

    Adds ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than
    ``limit`` tokens), and replaces columns of these names. Null texts count as
    empty; rows are neither dropped nor merged.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    return docs.withColumns(
        {"n_bytes": F.octet_length(text).cast("long"), "n_tokens": token_count(docs.sparkSession, text, tokenizer_path)}
    ).withColumn("over_limit", F.col("n_tokens") > limit)
