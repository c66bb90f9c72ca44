"""Connected components of a link table that is larger than any machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regolith.llm.tables import stored


def _tidy(links: DataFrame) -> DataFrame:
    """Each link once, larger end first, without loops."""
    return links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _large_star(links: DataFrame) -> DataFrame:
    """Every node hands its larger neighbours to the smallest node it knows."""
    both = links.union(links.select("b", "a"))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return _tidy(both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")))


def _small_star(links: DataFrame) -> DataFrame:
    """Every node hands its smaller neighbours, and itself, to the smallest of them."""
    least = links.groupBy("a").agg(F.min("b").alias("m"))
    moved = links.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return _tidy(moved.union(least.select("a", F.col("m").alias("b"))))


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node reachable, for every node with a link.

    ``links`` has long columns ``a`` and ``b``; repeated links, both
    directions and loops are allowed, NULL ends are not.  An empty table gives
    an empty result.  Alternating star rounds at most double the stored links
    and need about log(nodes) rounds.  Neighbour minima are summed before the
    shuffle, and a node with very many links is a skewed join, which adaptive
    execution splits.  Each round is stored, so a lost executor costs one round.
    """
    now = stored(_tidy(links), "components")
    seen = None
    while True:
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state[0] == 0 or state == seen:
            break
        seen = state
        now = stored(_small_star(_large_star(now)), "components")
    return now.select(F.col("a").alias("node"), F.col("b").alias("root")) \
        .union(now.select("b", "b").distinct())
