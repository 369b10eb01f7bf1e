"""Connected components of a graph kept as a table of links."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of `links` (a, b): root is the component's least node.

    Every round first ties each node's greater neighbours to its least neighbour, then all its
    neighbours that are not greater. Both keep components together and turn them into stars
    in a few rounds. A round's links are written to the shared checkpoint folder; they stay
    at most as many as at the start.
    """
    links = (links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .where("a <> b").distinct().checkpoint())
    before = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        links = _tie(both, F.col("b") > F.col("a"))
        least = links.groupBy("a").agg(F.min("b").alias("b"))
        links = _tie(links, F.lit(True)).unionByName(least).distinct().checkpoint()
        # Links sum up alike only when a round has changed none.
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        links.select("b").distinct().select(F.col("b").alias("node"), F.col("b").alias("root")))


def _tie(links: DataFrame, which: Column) -> DataFrame:
    """Link the neighbours `b` of each `a` for which `which` holds to the least of them all and `a`."""
    least = links.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    return (links.join(least, "a").where(which).select(F.col("b").alias("a"), F.col("least").alias("b"))
            .where("a <> b").distinct())
