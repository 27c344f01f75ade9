"""Connected components of a graph given as links between integer nodes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ampline.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of the links ``(a, b)``; the component is its smallest node.

    Alternates two steps until nothing changes: every node links its larger
    neighbours, then its smaller ones, to its smallest neighbour. Chains halve
    with each round, and a component ends as a star around its smallest node.
    Each round is written to shared storage, so no lineage builds up. Links of a
    node to itself keep the node in the result.
    """
    low, high = F.least("a", "b").alias("low"), F.greatest("a", "b").alias("high")
    given = materialize(links.select(high, low).distinct(), "links")
    alone, stars = given.where("high = low"), given.where("high != low")
    before = None
    while True:
        seen = stars.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first()
        if seen == before:
            break
        before = seen
        both = stars.select(F.col("high").alias("node"), F.col("low").alias("other")).union(stars.select("low", "high"))
        smallest = both.groupBy("node").agg(F.min("other").alias("smallest"))
        larger = (
            both.join(smallest, "node")
            .where("other > node")
            .select(F.col("other").alias("high"), F.least("node", "smallest").alias("low"))
            .distinct()
        )
        smallest = larger.groupBy("high").agg(F.min("low").alias("smallest"))
        smaller = larger.join(smallest, "high").where("low > smallest").select(F.col("low").alias("high"), "smallest")
        stars = materialize(smaller.union(smallest).distinct().toDF("high", "low"), "links")
    centres = stars.select(F.col("low").alias("high"), "low").distinct()
    return stars.union(centres).union(alone).distinct().toDF("node", "component")
