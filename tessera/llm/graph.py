"""Connected components of a link table that no single machine could hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.tables import staged


def _fingerprint(links: DataFrame) -> tuple:
    row = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    return row[0], row[1]


def components(links: DataFrame) -> DataFrame:
    """Label every node of the undirected links (a, b) with the smallest node it reaches.

    Alternates two steps until nothing changes: each node hands its larger neighbours to its
    smallest neighbour, then its smaller ones. Links turn into stars around the smallest
    nodes in a few rounds, also for long chains. The smallest neighbour is an aggregate that
    combines before the shuffle and is joined back, so a node with very many links is never
    gathered in one task. Each round is written to the shared folder.

    Returns (node, component) for nodes with a link to another node; self-links and null
    nodes are ignored.
    """
    links = (links.filter("a <> b")
             .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    links = staged(links, "links")
    before = None
    while (now := _fingerprint(links)) != before:
        before = now
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = (both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .distinct())
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a")
        links = staged(small.select("a", F.col("m").alias("b"))
                       .union(small.filter("b <> m").select("b", "m")).distinct(), "links")
    return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
