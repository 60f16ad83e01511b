"""Connected components of graphs of any size and shape."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millpulse.session import ensure_checkpoint_dir


def _to_smallest(edges: DataFrame, lowest: DataFrame) -> DataFrame:
    """Re-link every ``v`` of the edges (u, v) to the lowest neighbour of its ``u``."""
    return edges.join(lowest, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node with an edge to another one; component is the
    smallest node reachable.

    ``edges`` has two columns of one orderable type; direction, repeats, self-links
    and NULL ends don't matter. Alternating large-star and small-star steps turn every
    component into a star around its smallest node. The number of rounds grows with
    the logarithm of the longest chain, so nothing caps them. Only one row per edge
    is ever shuffled, and each round is checkpointed.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    a, b = (F.col(f"`{c}`") for c in edges.columns)
    stars = edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"),
                         (a != b).alias("linked")).where("linked").drop("linked").distinct().checkpoint()
    seen = None
    while True:
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            return (stars.select(F.col("u").alias("node"), F.col("v").alias("component"))
                    .unionByName(stars.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()))
        seen = state
        both = stars.unionByName(stars.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = _to_smallest(both.where("v > u"), lowest).distinct()
        lowest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = _to_smallest(large, lowest).unionByName(lowest.select("u", F.col("m").alias("v")))
        stars = small.where("u != v").distinct().checkpoint()
