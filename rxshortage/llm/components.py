"""Connected components of a large graph by star contraction.

The smallest neighbours are stored before they are joined back to the links: both sides
of that join are then plain shuffles, which Spark splits where one node has very many links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxshortage.llm.tables import materialize


def _large_star(edges: DataFrame) -> DataFrame:
    """Links every larger neighbour of a node to the node's smallest neighbour (or itself)."""
    both = edges.union(edges.select("b", "a"))
    least = materialize(both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m")), "links")
    return both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Links a node and its smaller neighbours to the smallest of them."""
    least = materialize(edges.groupBy("a").agg(F.min("b").alias("m")), "links")
    moved = edges.join(least, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(least.select("a", F.col("m").alias("b"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and the smallest node ``component`` it reaches, for every linked node.

    ``links`` has two columns of comparable ids; direction, repeats and links of a node to
    itself do not matter, and links with a null are no links. Each round halves the
    distances at least roughly, works on the links alone and stores its result; no group
    of links is gathered in one task.
    """
    a, b = (links[c] for c in links.columns[:2])
    edges = materialize(links.where(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
                        .distinct(), "links")
    state = None
    while True:
        edges = materialize(_small_star(_large_star(edges)), "links")
        seen = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select("b", "b").distinct())
        state = seen
