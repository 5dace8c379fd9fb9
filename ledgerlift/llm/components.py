"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import stage


def _signature(edges: DataFrame) -> tuple:
    row = edges.agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("node", "root")).alias("x")).first()
    return row["n"], row["x"]


def connected_components(links: DataFrame, left: str = "a", right: str = "b") -> DataFrame:
    """``node`` and ``root`` for every linked node that isn't the smallest of its component.

    Large-star and small-star steps alternate: each node's larger neighbours,
    then its smaller ones, are tied to its smallest neighbour, until every
    component is a star around its smallest node. The number of steps grows
    with the logarithm of the size of a component. Minima are pre-aggregated,
    so a node with very many neighbours sends one row per task.
    """
    a, b = F.col(left), F.col(right)
    edges = stage(links.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).distinct(),
                  "component-links")
    before = _signature(edges)
    while before[0]:
        both = edges.union(edges.select("root", "node"))
        least = both.groupBy("node").agg(F.min("root").alias("least"))
        larger = (both.join(least, "node").where(F.col("root") > F.col("node"))
                  .select(F.col("root").alias("node"), F.least("least", "node").alias("root")).distinct())
        least = larger.groupBy("node").agg(F.min("root").alias("least"))
        tied = larger.join(least, "node").select(
            F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(F.col("root")).alias("node"),
            F.col("least").alias("root"))
        edges = stage(tied.distinct(), "component-links")
        after = _signature(edges)
        if after == before:
            break
        before = after
    return edges
