"""Splitting many texts into words at once, on their UTF-8 bytes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

ASCII_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
ASCII_LETTER = np.isin(np.arange(256) | 0x20, np.arange(ord("a"), ord("z") + 1)) & (np.arange(256) < 128)
#: Bytes of words between white space, and of words of letters. Every byte of a non-ASCII character is in both.
NOT_SPACE = ~ASCII_SPACE
LETTERS = ASCII_LETTER | (np.arange(256) >= 128)
LOWER = (np.arange(256) + 32 * (ASCII_LETTER & (np.arange(256) < ord("a")))).astype(np.uint8)


def split_words(texts: pa.Array, word_bytes: np.ndarray, lower: bool = False) -> tuple[pa.Array, np.ndarray]:
    """All words of all texts in order, and the number of words up to the end of each text.

    A word is a longest stretch of bytes that ``word_bytes`` marks. ``lower``
    lower-cases A-Z. A null text has no words.
    """
    texts = pa.concat_arrays([texts.cast(pa.large_string()).fill_null("")])
    borders = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if borders[0] == borders[-1]:
        return pa.array([], pa.large_string()), np.zeros(len(texts), np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[borders[0] : borders[-1]]
    borders = borders - borders[0]
    inside = word_bytes[data]
    inner = np.unique(borders[(borders > 0) & (borders < len(data))])
    goes_on = inside[1:] & inside[:-1]
    goes_on[inner - 1] = False
    starts = np.flatnonzero(inside & ~np.concatenate([[False], goes_on]))
    ends = np.flatnonzero(inside & ~np.concatenate([goes_on, [False]])) + 1
    offsets = np.concatenate([[0], np.cumsum(ends - starts)])
    kept = data[inside]
    kept = LOWER[kept] if lower else kept
    words = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(kept))
    return words, np.searchsorted(starts, borders[1:])


def in_parts(batches: Iterator[pa.RecordBatch], column: str, max_bytes: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """The rows of the batches in parts whose texts have about ``max_bytes`` bytes; a longer text is a part of its own."""
    for batch in batches:
        texts = batch.column(column).cast(pa.large_string())
        ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        start = 0
        while start < len(batch):
            stop = max(start + 1, int(np.searchsorted(ends, ends[start] + max_bytes, "right")) - 1)
            yield batch.slice(start, stop - start)
            start = stop
