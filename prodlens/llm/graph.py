"""Connected components of an edge table, by alternating star contractions.

Each pass points every node at the smallest node it can see. Only per-node minima are aggregated, so
a node with a large share of all edges costs one partial aggregate per task and one splittable join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prodlens.sources.workspace import shared_dir


def _pointed(edges: DataFrame, both_ways: bool) -> DataFrame:
    """Points the neighbours (u > v unless both_ways) of each node at the smallest of them."""
    if both_ways:
        edges = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    lowest = edges.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    met = edges.join(lowest, "u")
    if both_ways:
        return met.where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
    return met.select("v", "m").union(lowest).toDF("u", "v").where("u <> v").distinct()


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """(node, component) for every node with an edge to another; component is the smallest node.

    Rows with a null end and edges from a node to itself say nothing and are ignored; repeated edges
    count once. An empty edge table gives an empty result. Each pass is cut off with a checkpoint.
    """
    shared_dir(edges.sparkSession)
    a, b = F.col(left), F.col(right)
    now = edges.where(a != b).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct().checkpoint()
    seen = None
    while True:
        # The sum of row hashes tells whether a pass changed the table, whatever its order.
        state = now.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == seen:
            return now.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
                now.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
            )
        seen = state
        now = _pointed(_pointed(now, True), False).checkpoint()
