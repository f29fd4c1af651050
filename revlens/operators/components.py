"""Groups of things that are linked directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.session import materialize


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """(member, root) for everything in ``links``; root is the smallest member of its group.

    Edges always point from a node to a smaller one. A round first hands the
    larger neighbours of every node to its smallest neighbour, then does the
    same with the smaller ones. Groups keep their members, and end as stars
    around their smallest one. Long chains shrink by a constant factor a
    round, so rounds grow with the logarithm of a chain's length. Neighbours
    are joined, never gathered, so a node may have any number of them.
    """

    def downward(edges: DataFrame) -> DataFrame:
        """Edges from the larger to the smaller end, without loops and repeats."""
        return edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).where("u != v").distinct()

    def summary(edges: DataFrame) -> tuple:
        return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())

    edges = materialize(downward(links.select(F.col(a).alias("u"), F.col(b).alias("v"))))
    before, now = None, summary(edges)
    while now != before:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        smallest = both.groupBy("u").agg(F.least("u", F.min("v")).alias("low"))
        upper = both.join(smallest, "u").where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v"))
        upper = materialize(downward(upper))
        smallest = upper.groupBy("u").agg(F.min("v").alias("low"))
        lower = upper.join(smallest, "u").select(F.col("v").alias("u"), F.col("low").alias("v"))
        edges = materialize(downward(lower.unionByName(smallest.select("u", F.col("low").alias("v")))))
        before, now = now, summary(edges)
    roots = edges.select(F.col("v").alias("member"), F.col("v").alias("root")).distinct()
    return edges.select(F.col("u").alias("member"), F.col("v").alias("root")).unionByName(roots)
