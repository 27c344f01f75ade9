"""Token counts and BPE encoding against the libraries that the vocabularies are made for."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pytest
import regex
import tiktoken
from tokenizers import Tokenizer

from ampline.llm.byte_bpe import ByteBPE, round_trip_digests, with_token_ids
from ampline.llm.lookup import MISSING, IntTable
from ampline.llm.pieces import PATTERN, split_texts
from ampline.llm.token_counts import with_token_counts

COUNTS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def texts() -> list[str]:
    """Random mixes of characters that the split pattern treats differently, and odd texts."""
    source = random.Random(3)
    parts = [*"strvmedlab'' \n\t  12.,!é\x85\x1c中٣", "<|endoftext|>", "the", "ing", "'re", "'ll"]
    mixed = ["".join(source.choices(parts, k=source.randint(0, 200))) for _ in range(400)]
    return [*mixed, "", " ", "'", "a" * 3000, " " * 3000, "<|endoftext|>", "it's " * 500]


@pytest.mark.parametrize("at_once", [37, 1 << 19])
def test_pieces_equal_the_pattern(texts, at_once):
    found = [[] for _ in texts]
    for pieces in split_texts(texts, at_once):
        for start, end, owner in zip(pieces.start, pieces.end, pieces.owner):
            found[owner].append(pieces.data[start:end].decode())
    assert found == [regex.findall(PATTERN, text) for text in texts]


def test_table_finds_what_was_added():
    table, keys = IntTable(2), np.arange(0, 9000, 3)
    for part in np.array_split(keys, 7):
        table.add(part, part * 2)
    assert (table.find(keys) == keys * 2).all()
    assert (table.find(keys + 1) == MISSING).all()


def test_counts_equal_the_library(spark, texts):
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(None, None, "x"), (0, texts[0], "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens string")
    got = with_token_counts(docs, COUNTS).collect()
    assert len(got) == len(rows)
    library = Tokenizer.from_file(COUNTS)
    for row in got:
        text = row.text or ""
        expected = len(library.encode(text, add_special_tokens=False).ids)
        assert (row.n_bytes, row.n_tokens, row.over_limit) == (len(text.encode()), expected, expected > 512)
    assert with_token_counts(docs.limit(0), COUNTS).count() == 0


def test_encoding_equals_the_library_and_round_trips(spark, texts):
    with open(RANKS, "rb") as file:
        coder = ByteBPE(file.read())
    library = tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=coder.ranks, special_tokens={})
    expected = [library.encode_ordinary(text) for text in texts]
    ids = coder.encode(texts)
    assert ids.to_pylist() == expected
    assert coder.decode(ids).to_pylist() == [text.encode() for text in texts]

    docs = spark.createDataFrame([*enumerate(texts), (-1, None), (0, texts[0])], "doc_id long, text string")
    assert {r.doc_id: r.token_ids for r in with_token_ids(docs, RANKS).collect()} == {**dict(enumerate(expected)), -1: []}
    sha256 = lambda data: hashlib.sha256(data).hexdigest()
    for row in round_trip_digests(docs, RANKS).collect():
        text, own = (texts[row.doc_id], expected[row.doc_id]) if row.doc_id >= 0 else ("", [])
        assert row.n_tokens == len(own)
        assert row.ids_sha256 == sha256(",".join(map(str, own)).encode())
        assert row.decoded_sha256 == sha256(text.encode())
