"""Connected components of a graph of links, without gathering a component anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``; the component is its smallest
    node. Links are undirected; repeated ones and self-links are allowed; no links, no rows.

    Each round hangs the larger neighbours of a node on its smallest one, then does the same
    among the smaller ones, until every component is a star (the alternation of large-star and
    small-star steps). The minima are partial aggregates, so a node with a third of all links
    costs no task more than its share. Every round is a checkpoint, which ends its lineage."""

    def hung(pairs: DataFrame, larger: bool) -> DataFrame:
        """Link each node's neighbours (the larger ones, or the smaller ones and itself) with
        its smallest neighbour or itself."""
        least = pairs.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        kept = pairs.where("b > a" if larger else "b < a").join(least, "a")
        out = kept.select(F.col("b").alias("a"), F.col("least").alias("b"))
        return out if larger else out.unionByName(least.where("least < a").select("a", F.col("least").alias("b")))

    def both(pairs: DataFrame) -> DataFrame:
        return pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))

    edges = links.select("a", "b").where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    seen = None
    while True:
        stars = hung(both(edges), True).where("a != b").distinct()
        edges = hung(stars, False).where("a != b").distinct().checkpoint()
        state = tuple(edges.agg(F.count("*"), F.count_distinct("a"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if state == seen:
            break
        seen = state
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
