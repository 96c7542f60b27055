"""Connected components of a large graph, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm.tables import kept


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of the undirected ``links`` (a, b); root is its
    component's smallest node.

    Each round connects every node's larger neighbours, then its smaller ones, to the
    smallest neighbour, until all components are stars.  Only minima are gathered per node,
    so a node with very many links is no burden.  No links give no rows.
    """
    stars = links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct()
    stars, before = kept(stars, "stars"), None
    while True:
        both = stars.union(stars.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.least(F.min("root"), F.col("node")).alias("least"))
        larger = (both.join(least, "node").where("root > node").select(F.col("root").alias("node"), F.col("least").alias("root")))
        larger = larger.where("node <> root").distinct()
        least = larger.groupBy("node").agg(F.min("root").alias("least"))
        smaller = (larger.join(least, "node").where("root <> least").select(F.col("root").alias("node"), F.col("least").alias("root"))
                   .union(least.select("node", "least")))
        stars = kept(smaller.distinct(), "stars")
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if now == before:
            return stars
        before = now
