"""Connected components of a link table, in rounds of joins and minima."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def _to_least(links: DataFrame, upward: bool) -> DataFrame:
    """Every node's links moved to the least node around it: of all its
    neighbours the larger ones (`upward`), or the node with its smaller ones."""
    if upward:
        around = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        around = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = around.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    met = around.join(least, "a")
    if upward:
        moved = met.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = met.select("b", "least").union(least).toDF("a", "b")
    return moved.where("a <> b").distinct()


def components(links: DataFrame) -> DataFrame:
    """(node, least): for each node of `links` (a, b) the least node it is
    connected with. Nodes without links, and links to oneself, don't appear.

    Both steps keep all connections, and each round shortens the ways, so the
    rounds grow with the logarithm of the longest one. Each result is written
    to the checkpoint folder, which keeps plans short."""
    def state(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    links = links.where("a <> b").select("a", "b").distinct().checkpoint()
    before = None
    while before != (now := state(links)):
        before, links = now, _to_least(_to_least(links, upward=True), upward=False).checkpoint()
    return links.select(F.col("a").alias("node"), F.col("b").alias("least"))
