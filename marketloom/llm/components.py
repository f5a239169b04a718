"""Connected components of a graph that is given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketloom.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for every node of ``links`` but the roots.

    ``links`` has two columns ``a`` and ``b`` of one orderable type; a root is
    the smallest node that can be reached.  Rows with a null or with equal ends
    are no links.  An empty table gives an empty result.

    Each pass hangs the larger neighbours of every node, then the smaller ones,
    below the smallest neighbour, until every component is a star.  A pass is
    two aggregations and two joins, so a node with very many links is combined
    before the shuffle and never gathered; the passes grow with the logarithm
    of the longest chain.
    """
    down = stored(
        links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct(),
        "links",
    )
    before = _fingerprint(down)
    while True:
        both = down.unionByName(down.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.min("root").alias("low"))
        least = least.select("node", F.least("node", "low").alias("low"))
        large = (
            both.where("root > node")
            .join(least, "node")
            .select(F.col("root").alias("node"), F.col("low").alias("root"))
            .distinct()
        )
        large = stored(large, "links")
        low = large.groupBy("node").agg(F.min("root").alias("low"))
        small = (
            large.join(low, "node")
            .where("root <> low")
            .select(F.col("root").alias("node"), F.col("low").alias("root"))
            .unionByName(low.select("node", F.col("low").alias("root")))
            .distinct()
        )
        down = stored(small, "links")
        now = _fingerprint(down)
        if now == before:
            return down
        before = now


def _fingerprint(links: DataFrame) -> tuple:
    """Tells whether two tables of links are the same, up to a hash collision."""
    mixed = F.xxhash64("node", "root").cast("decimal(20,0)")
    return tuple(links.agg(F.count("*"), F.sum(mixed)).first())
