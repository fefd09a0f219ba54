"""Connected components of a link table by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aidlens.llm.common import written


def _star(near: DataFrame, only_larger: bool) -> DataFrame:
    """Link each node's neighbours to the smallest of them; ``near`` has (node, other)."""
    least = written(near.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("least")), "stars")
    linked = near.join(least, "node")
    if only_larger:
        return linked.where("other > node").select(F.col("other").alias("a"), F.col("least").alias("b"))
    return (linked.select(F.col("other").alias("a"), F.col("least").alias("b"))
            .union(least.select("node", "least")).where("a <> b"))


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) for every node of ``links`` (a, b).

    Each step keeps connectivity and never has more links than before; the rounds grow with the
    logarithm of the longest chain.  Ends when a whole round leaves the links as they were."""
    state = lambda x: x.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
    links = written(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                    .where("a <> b").distinct(), "links")
    before = state(links)
    while before[0]:
        both = links.select(F.col("a").alias("node"), F.col("b").alias("other"))
        both = both.union(links.select("b", "a"))
        large = written(_star(both, only_larger=True).distinct(), "links")
        links = written(_star(large.select(F.col("a").alias("node"), F.col("b").alias("other")), only_larger=False)
                        .distinct(), "links")
        now = state(links)
        if now == before:
            break
        before = now
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        links.select("b", "b").distinct())
