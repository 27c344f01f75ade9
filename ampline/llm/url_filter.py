"""Blocking and allowing URLs by given rules, and by rules mined from labelled URLs.

Given rules name a host and a path and hold for all subdomains. For other URLs,
FP-growth mines combinations of URL tokens that go with one verdict. Rules
pruned by support and confidence are kept in an inverted index from token to
rule; a rule applies to a URL that has all its tokens.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ampline.session import materialize

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


class Rule(NamedTuple):
    """A verdict for a host with its subdomains, on paths that start with ``path``."""

    verdict: str
    host: str
    path: str


def parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty without ``://``."""
    after = F.when(F.instr(url, "://") > 0, F.substr(url, F.instr(url, "://") + F.lit(3)))
    host = F.translate(F.regexp_extract(after, "^([^/?#]*)", 1), UPPER, UPPER.lower())
    path = F.regexp_extract(after, "^[^/?#]*([^?#]*)", 1)
    return F.coalesce(host, F.lit("")), F.coalesce(path, F.lit(""))


def longest_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """The longest rule that fits, as ``struct(rule, verdict)``; null if none does."""
    found = F.lit(None).cast("struct<rule: string, verdict: string>")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == rule.host) | F.endswith(host, F.lit(f".{rule.host}"))) & F.startswith(path, F.lit(rule.path))
        here = F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))
        found = F.when(fits, here).otherwise(found)
    return found


def tokens(host: Column, path: Column) -> Column:
    """At most six tokens of a URL: its last labels, whether it has more, and its first two folders.

    Digits are folded, so that numbered pages share their tokens. The number of
    tokens is fixed, which bounds the combinations that mining looks at.
    """
    labels = F.reverse(F.split(host, r"\."))
    folders = F.slice(F.split(path, "/"), 2, 2)
    named = lambda kind, value: F.concat(F.lit(f"{kind}:"), F.regexp_replace(value, "[0-9]+", "0"))
    return F.array_sort(
        F.array_distinct(
            F.array_compact(
                F.array(
                    *[named(f"host{i}", F.get(labels, F.lit(i))) for i in range(3)],
                    F.when(F.size(labels) > 3, F.lit("subdomain")),
                    *[named(f"folder{i}", F.get(folders, F.lit(i))) for i in range(2)],
                )
            )
        )
    )


def mine_rules(labelled: DataFrame, min_support: float = 0.01, min_confidence: float = 0.8) -> DataFrame:
    """``(tokens, verdict, confidence, support)`` from rows ``(tokens, verdict)``.

    Combinations of tokens count if they occur in a share of ``min_support`` of
    the rows, and if their rows have the verdict with ``min_confidence``.
    """
    items = labelled.select(F.concat("tokens", F.array(F.concat(F.lit("verdict:"), F.col("verdict")))).alias("items"))
    rules = FPGrowth(minSupport=min_support, minConfidence=min_confidence).fit(items).associationRules
    verdict = F.col("consequent")[0]
    return rules.where(F.startswith(verdict, F.lit("verdict:"))).select(
        F.col("antecedent").alias("tokens"),
        F.substr(verdict, F.lit(len("verdict:") + 1)).alias("verdict"),
        "confidence",
        "support",
    )


def apply_mined(token_sets: DataFrame, mined: DataFrame) -> DataFrame:
    """``(tokens, mined_verdict)`` for each set of tokens that has all the tokens of a mined rule.

    Of several such rules, the most confident decides, then the best supported,
    then the one with more tokens; a tie goes to ``block``.
    """
    weight = F.struct(
        "confidence", "support", F.size("tokens").alias("size"), (F.col("verdict") == "block").alias("block"), "verdict"
    )
    index = mined.select(
        F.xxhash64("tokens").alias("rule_id"),
        F.size("tokens").alias("needed"),
        weight.alias("weight"),
        F.explode("tokens").alias("token"),
    )
    hits = token_sets.select("tokens", F.explode("tokens").alias("token")).join(index, "token")
    full = hits.groupBy("tokens", "rule_id", "needed", "weight").agg(F.count("*").alias("met")).where("met = needed")
    best = full.groupBy("tokens").agg(F.max("weight").alias("weight"))
    return best.select("tokens", F.col("weight.verdict").alias("mined_verdict"))


def judge(pages: DataFrame, rules: list[Rule], otherwise: str = "allow") -> DataFrame:
    """``(page_id, host, path, rule, verdict)`` for each row ``(page_id, url)``.

    URLs under a given rule get its verdict and serve as labels. From them the
    verdicts of all other URLs are mined; a URL that no mined rule fits gets
    ``otherwise``. Null and malformed URLs have an empty host and path. No row is
    dropped, and repeated rows stay repeated.
    """
    host, path = parts(F.col("url"))
    split = pages.select("page_id", host.alias("host"), path.alias("path"))
    given = materialize(
        split.withColumn("given", longest_rule(F.col("host"), F.col("path"), rules)).withColumn(
            "tokens", tokens(F.col("host"), F.col("path"))
        ),
        "url-tokens",
    )
    labelled = given.where("given is not null").select("tokens", "given.verdict")
    judged = given.withColumn("mined_verdict", F.lit(None).cast("string"))
    if not labelled.isEmpty():
        open_sets = given.where("given is null").select("tokens").distinct()
        # As a table, the verdicts are broadcast while they are few. Else, adaptive execution splits a frequent set's pages.
        verdicts = materialize(apply_mined(open_sets, mine_rules(labelled)), "mined-verdicts")
        judged = given.join(verdicts, "tokens", "left")
    return judged.select(
        "page_id",
        "host",
        "path",
        F.col("given.rule").alias("rule"),
        F.coalesce("given.verdict", "mined_verdict", F.lit(otherwise)).alias("verdict"),
    )
