"""Splitting texts into the pieces that byte-level BPE encodes one by one.

The usual split pattern of byte-level BPE vocabularies is

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+

It is compiled here into a transducer with eleven states that reads one
character class at a time and reports where pieces start. Texts are read in
many chunks side by side. Each chunk first yields its state map (the state it
ends in, for every state it may start in). A parallel prefix scan composes the
maps, which gives each chunk its true start state, and a second reading then
writes the piece starts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import regex

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Character classes. The letters of contractions have classes of their own.
LETTER, NUMBER, OTHER, SPACE, BLANK, APOSTROPHE, STMD, RV, E, L, END = range(11)
LETTERS = (LETTER, STMD, RV, E, L)

# States: what the text read so far ends in. A run of white space is told
# apart by its length (one, or more) and by whether a plain space ends it.
START, IN_LETTERS, IN_NUMBERS, IN_OTHERS, ONE_SPACE, SPACES, ONE_BLANK, BLANKS, QUOTE, QUOTE_RV, QUOTE_L = range(11)
N_STATES = 11

# What a transition reports: a piece starts here, or started one character ago.
HERE, BEFORE = 1, 2

CHUNK = 128  # characters that one lane reads


class Pieces(NamedTuple):
    """Pieces of several texts: bytes ``start`` to ``end`` of ``data`` belong to text ``owner``."""

    data: bytes
    start: np.ndarray
    end: np.ndarray
    owner: np.ndarray


def _begin(kind: int) -> int:
    """The state after a first character of a piece."""
    if kind in LETTERS:
        return IN_LETTERS
    return {
        NUMBER: IN_NUMBERS, OTHER: IN_OTHERS, SPACE: ONE_SPACE, BLANK: ONE_BLANK, APOSTROPHE: QUOTE, END: START,
    }[kind]


def _transition(state: int, kind: int) -> tuple[int, int]:
    """The next state and what is reported when ``state`` reads a character of class ``kind``."""
    if state in (QUOTE_RV, QUOTE_L):
        if (state, kind) in ((QUOTE_RV, E), (QUOTE_L, L)):
            return START, 0
        # No contraction: the quote stands alone, and a piece began at the letter.
        after, report = _transition(IN_LETTERS, kind)
        return after, report | BEFORE
    if kind == END:
        return START, HERE
    if state == QUOTE:
        if kind == STMD:
            return START, 0
        if kind in (RV, L):
            return (QUOTE_RV if kind == RV else QUOTE_L), 0
        return (IN_OTHERS, 0) if kind in (OTHER, APOSTROPHE) else (_begin(kind), HERE)
    if state in (ONE_SPACE, SPACES, ONE_BLANK, BLANKS):
        if kind in (SPACE, BLANK):
            return (SPACES if kind == SPACE else BLANKS), 0
        # The last white space of a longer run is split off; a plain space joins what follows.
        report = BEFORE if state in (SPACES, BLANKS) else 0
        if state in (ONE_SPACE, SPACES):
            return (IN_OTHERS if kind == APOSTROPHE else _begin(kind)), report
        return _begin(kind), report | HERE
    goes_on = {IN_LETTERS: LETTERS, IN_NUMBERS: (NUMBER,), IN_OTHERS: (OTHER, APOSTROPHE)}.get(state, ())
    return (state, 0) if kind in goes_on else (_begin(kind), HERE)


@cache
def _tables() -> tuple[bytes, bytes]:
    """Next states and reports as 256-byte tables, indexed by ``state * 16 + class``."""
    after, report = bytearray(256), bytearray(256)
    for state in range(N_STATES):
        for kind in range(END + 1):
            after[state * 16 + kind], report[state * 16 + kind] = _transition(state, kind)
    return bytes(after), bytes(report)


@cache
def _classes() -> np.ndarray:
    """The class of every code point."""
    chars = "".join(map(chr, range(0xD800))) + " " * 0x800 + "".join(map(chr, range(0xE000, 0x110000)))
    kinds = np.full(0x110000, OTHER, np.uint8)
    for pattern, kind in ((r"\p{L}+", LETTER), (r"\p{N}+", NUMBER), (r"\s+", BLANK)):
        for match in regex.finditer(pattern, chars):
            kinds[match.start() : match.end()] = kind
    for letters, kind in (("stmd", STMD), ("rv", RV), ("e", E), ("l", L), ("'", APOSTROPHE), (" ", SPACE)):
        kinds[[ord(c) for c in letters]] = kind
    return kinds


def _read(keys: np.ndarray, table: bytes) -> np.ndarray:
    return np.frombuffer(keys.tobytes().translate(table), np.uint8).reshape(keys.shape)


def piece_starts(kinds: np.ndarray) -> np.ndarray:
    """Marks the characters at which a piece starts, given the class of each character."""
    after, report = _tables()
    lanes = -(-(len(kinds) + 1) // CHUNK)
    grid = np.full(lanes * CHUNK, END, np.uint8)
    grid[: len(kinds)] = kinds
    grid = np.ascontiguousarray(grid.reshape(lanes, CHUNK).T)

    maps = np.repeat(np.arange(N_STATES, dtype=np.uint8)[:, None], lanes, axis=1)
    for column in grid:
        maps = _read(maps << 4 | column, after)
    step = 1
    while step < lanes:  # each lane's map takes in the maps of all lanes before it
        earlier = maps[:, :-step]
        maps = np.concatenate([maps[:, :step], np.take_along_axis(maps[:, step:], earlier.astype(np.intp), axis=0)], 1)
        step *= 2

    state = np.concatenate([[START], maps[START, :-1]]).astype(np.uint8)
    reports = np.empty_like(grid)
    for i, column in enumerate(grid):
        keys = state << 4 | column
        reports[i] = _read(keys, report)
        state = _read(keys, after)
    reports = reports.T.ravel()
    return (reports[: len(kinds)] & HERE | reports[1 : len(kinds) + 1] >> 1).astype(bool)


def _split(texts: list[str], owners: list[int]) -> Pieces:
    """Pieces of a few texts, read together."""
    joined = "\n".join(texts)
    kinds = _classes()[np.frombuffer(joined.encode("utf-32-le"), np.uint32)]
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    separators = np.cumsum(lengths + 1)[:-1] - 1
    kinds[separators] = END
    starts = np.flatnonzero(piece_starts(kinds))
    owner = np.searchsorted(separators, starts, side="right")
    data = joined.encode()
    if len(data) > len(joined):
        units = np.frombuffer(data, np.uint8)
        at = np.append(np.flatnonzero((units & 0xC0) != 0x80), len(data))
    else:
        at = np.arange(len(data) + 1)
    ends = at[np.append(starts[1:], len(joined))]
    real = kinds[starts] != END
    return Pieces(data, at[starts][real], ends[real], np.asarray(owners, np.int64)[owner[real]])


def split_texts(texts: list[str], at_once: int = 1 << 19) -> Iterator[Pieces]:
    """All pieces of ``texts``, in order, in batches of about ``at_once`` characters.

    Longer texts are read in parts. A part's last pieces are read again with
    the next part, because what follows them may still change them.
    """
    waiting: list[str] = []
    owners: list[int] = []
    size = 0
    for i, text in enumerate(texts):
        at, part = 0, at_once
        while len(text) - at > part:
            found = _split([text[at : at + part]], [i])
            if len(found.start) < 4:  # very long pieces: take a longer part
                part *= 2
                continue
            keep = len(found.start) - 3
            yield Pieces(found.data, found.start[:keep], found.end[:keep], found.owner[:keep])
            at, part = at + len(found.data[: found.start[keep]].decode()), at_once
        text = text[at:]
        if not text:
            continue
        waiting.append(text)
        owners.append(i)
        size += len(text)
        if size >= at_once:
            yield _split(waiting, owners)
            waiting, owners, size = [], [], 0
    if waiting:
        yield _split(waiting, owners)
