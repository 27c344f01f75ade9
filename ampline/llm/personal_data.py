"""Personal identifiers in texts, found by form and then by context.

E-mail addresses, IP addresses, payment cards and phone numbers with an
unmistakable form are the seeds. The words before a seed are its pattern. Over
the whole collection, patterns and the identifier-like strings that follow them
make a graph, and both sides are scored in turn: a pattern by the share of
believed strings after it, a string by the patterns it follows. Strings that
only high-confidence patterns precede are reported as well, although their form
alone would not give them away.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ampline.session import materialize

KINDS = ("email", "ip", "card", "phone")

LOCAL = re.compile(r"[A-Za-z0-9._%+-]")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A digit run is entered at its first digit only, which keeps long runs linear.
IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
CARD = re.compile(r"(?<![0-9])[0-9](?:[\x20-]?[0-9])++")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
DIGIT = re.compile(r"[0-9]")
SPACE = re.compile(r"\s")

SHORTEST, LONGEST = 5, 64  # characters of an identifier-like string
CONTEXT = 48  # characters before it in which its pattern is looked for

SPAN = pa.struct([("kind", pa.int32()), ("start", pa.int32()), ("end", pa.int32())])
MENTION = pa.struct([*SPAN, ("value", pa.string()), ("pattern", pa.string())])
FOUND = pa.struct([("base", pa.list_(SPAN)), ("mentions", pa.list_(MENTION))])
FOUND_TYPE = (
    "struct<base: array<struct<kind: int, start: int, end: int>>, "
    "mentions: array<struct<kind: int, start: int, end: int, value: string, pattern: string>>>"
)


def _digits(text: str) -> str:
    return "".join(DIGIT.findall(text))


def passes_luhn(digits: str) -> bool:
    """The check sum of payment card numbers."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def spans_by_form(text: str) -> list[tuple[int, int, int]]:
    """``(kind, start, end)`` of identifiers with an unmistakable form, by kind and then by place."""
    found = []
    end, at = 0, text.find("@")
    while at >= 0:
        domain = DOMAIN.match(text, at)
        start = at
        while domain and start > end and LOCAL.match(text, start - 1):
            start -= 1
        if start < at:
            end = domain.end()
            found.append((0, start, end))
        at = text.find("@", max(at + 1, end))
    for match in IP.finditer(text):
        parts = [part.lstrip("0") for part in match.groups()]  # of any length
        if all(len(part) <= 3 and int(part or 0) <= 255 for part in parts):
            found.append((1, *match.span()))
    for match in CARD.finditer(text):
        digits = _digits(match[0])
        if 13 <= len(digits) <= 19 and passes_luhn(digits):
            found.append((2, *match.span()))
    if "+" in text:
        found += [(3, *m.span()) for m in PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return found


def mentions(text: str, base: list[tuple[int, int, int]]) -> list[dict]:
    """Seeds and other identifier-like strings (with a digit), each with the two words before it."""
    places = list(base)
    taken = sorted((start, end) for _, start, end in base)
    end = 0
    for match in DIGIT.finditer(text):
        if match.start() < end:
            continue
        start = match.start()
        while start > end and match.start() - start <= LONGEST and not text[start - 1].isspace():
            start -= 1
        space = SPACE.search(text, match.end())
        end = space.start() if space else len(text)
        inner = text[start:end].strip("\"'.,;:!?()[]{}<>")
        if SHORTEST <= len(inner) <= LONGEST:
            start = text.index(inner, start)
            if not any(a < start + len(inner) and start < b for a, b in taken):
                places.append((-1, start, start + len(inner)))
    out = []
    for kind, start, stop in places:
        words = text[max(0, start - CONTEXT) : start].lower().split()
        before = text[start - CONTEXT : start - CONTEXT + 1] if start > CONTEXT else " "
        words = words if before.isspace() else words[1:]  # the first word may be cut
        if len(words) >= 2:
            value = text[start:stop].lower()
            out.append({"kind": kind, "start": start, "end": stop, "value": value, "pattern": " ".join(words[-2:])})
    return out


def _find(texts: pa.Array) -> pa.Array:
    rows = []
    for text in texts.to_pylist():
        base = spans_by_form(text or "")
        rows.append(
            {
                "base": [{"kind": k, "start": a, "end": b} for k, a, b in base],
                "mentions": mentions(text or "", base),
            }
        )
    return pa.array(rows, FOUND)


def find_by_form(text: Column) -> Column:
    """Spans by form (``base``), and all identifier-like strings with their patterns (``mentions``)."""
    return F.arrow_udf(_find, FOUND_TYPE)(text)


def confident_values(found: DataFrame, rounds: int, support: int, confidence: float) -> DataFrame:
    """``(value, kind, score)`` of strings that patterns take for identifiers.

    ``found`` holds one row ``(value, pattern, kind)`` for each mention, with kind
    -1 for those that are no seeds. Only patterns that precede at least
    ``support`` different believed strings count, and only if those are at least
    a share of ``confidence`` of all strings after the pattern.
    """
    edges = materialize(found.groupBy("pattern", "value").agg(F.max("kind").alias("kind")), "pattern-edges")
    seeds = edges.where("kind >= 0").groupBy("value", "kind").agg(F.lit(1.0).alias("score"))
    strings = edges.groupBy("pattern").agg(F.count("*").alias("strings"))
    others = edges.where("kind < 0").select("pattern", "value")
    believed, learnt = seeds, None
    for _ in range(rounds):
        patterns = (
            edges.select("pattern", "value")
            .join(believed, "value")
            .groupBy("pattern", "kind")
            .agg(F.sum("score").alias("believed"), F.count("*").alias("different"))
            .where(F.col("different") >= support)
            .join(strings, "pattern")
            .select("pattern", "kind", (F.col("believed") / F.col("strings")).alias("share"))
            .where(F.col("share") >= confidence)
        )
        doubt = F.sum(F.log(1 - F.least("share", F.lit(0.999))))
        learnt = materialize(
            others.join(patterns, "pattern").groupBy("value", "kind").agg((1 - F.exp(doubt)).alias("score")),
            "pattern-scores",
        )
        believed = seeds.union(learnt)
    return learnt


def with_personal_data(
    docs: DataFrame, rounds: int = 3, support: int = 3, confidence: float = 0.5
) -> DataFrame:
    """``(doc_id, base, discovered)``: spans by form, and spans by context, of each whole text.

    A span has ``kind`` (its place in ``KINDS``), ``start`` and ``end`` in
    characters, the end being exclusive. Null texts have none. Repeated rows
    give repeated rows.
    """
    rows = docs.select("doc_id", find_by_form(F.col("text")).alias("found")).select(
        F.monotonically_increasing_id().alias("row"), "doc_id", "found.base", "found.mentions"
    )
    rows = materialize(rows, "identifiers")
    each = rows.select("row", F.explode("mentions").alias("m")).select("row", "m.*")
    values = confident_values(each.select("value", "pattern", "kind"), rounds, support, confidence)
    best = values.groupBy("value").agg(F.max_by("kind", F.struct("score", -F.col("kind"))).alias("as_kind"))
    discovered = (
        each.where("kind < 0")
        .join(best, "value")
        .groupBy("row")
        .agg(F.sort_array(F.collect_list(F.struct(F.col("as_kind").alias("kind"), "start", "end"))).alias("discovered"))
    )
    return rows.join(discovered, "row", "left").select(
        "doc_id", "base", F.coalesce("discovered", F.expr("cast(array() as array<struct<kind:int,start:int,end:int>>)")).alias("discovered")
    )


def _listed(spans: Column) -> Column:
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", kinds[s["kind"]], s["start"], s["end"])), ",")


def span_report(docs: DataFrame) -> DataFrame:
    """Counts by kind, a digest of the spans by form, and the list of all spans, for each document."""
    found = with_personal_data(docs)
    count = lambda i: F.size(F.filter("base", lambda s: s["kind"] == i)).cast("long")
    return found.select(
        "doc_id",
        *[count(i).alias(f"n_{kind}") for i, kind in enumerate(KINDS)],
        F.sha2(_listed(F.col("base")), 256).alias("base_sha256"),
        _listed(F.sort_array(F.concat("base", "discovered"))).alias("spans"),
        F.size("discovered").cast("long").alias("n_discovered"),
    )
