"""Connected components of a large graph, as rounds of joins over its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from schoolpulse.sources.sinks import cut_lineage


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest node of the component of every node: (node, component).

    `edges` holds pairs (a, b) of comparable, non-null ids. Each round first
    links every node's larger neighbours to its smallest one, then its smaller
    neighbours, until only stars around the smallest nodes are left; chains
    shorten by a constant factor a round. Minima are taken before the shuffle,
    so a node with very many neighbours is no burden to one task.
    """
    links = cut_lineage(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before or not now[0]:
            break
        before = now
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        large = large.where("a != b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).where("a != b")
        links = cut_lineage(small.unionByName(least.select("a", F.col("least").alias("b"))).distinct())
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
