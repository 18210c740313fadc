"""Connected components of an edge table, by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelscope.session import shared_dir


def _signature(edges: DataFrame) -> tuple:
    """Number of edges and an order-free sum over them, to see whether a step changed anything."""
    row = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "near").cast("decimal(20,0)"))).first()
    return tuple(row)


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of ``edges``.

    ``edges`` has two columns of one orderable type. Loops, repeats and either direction are fine;
    edges with a null end are left out. The number of rounds grows with the logarithm of the longest
    path. Each round takes minima with map-side combining and joins them back, so a node with very many
    neighbours is split like any skewed join key. Rounds are cut by ``checkpoint()`` in the shared folder.
    """
    shared_dir(edges.sparkSession)
    a, b = edges.columns
    nodes = edges.where(F.col(a) == F.col(b)).select(F.col(a).alias("node"))
    pairs = edges.where(F.col(a) != F.col(b)).select(
        F.greatest(a, b).alias("node"), F.least(a, b).alias("near")).distinct().checkpoint()
    before = _signature(pairs)
    while before[0]:
        # Large star: all greater neighbours of a node go to the smallest of its neighbourhood.
        both = pairs.union(pairs.select(F.col("near").alias("node"), F.col("node").alias("near")))
        least = both.groupBy("node").agg(F.min("near").alias("least"))
        least = least.select("node", F.least("node", "least").alias("least"))
        large = both.join(least, "node").where("near > node").select(F.col("near").alias("node"), F.col("least").alias("near")).distinct()
        # Small star: a node and its smaller neighbours go to the smallest of them.
        least = large.groupBy("node").agg(F.min("near").alias("least"))
        small = large.join(least, "node").where("near != least").select(F.col("near").alias("node"), F.col("least").alias("near"))
        pairs = small.union(least.select("node", F.col("least").alias("near"))).distinct().checkpoint()
        after = _signature(pairs)
        if after == before:
            break
        before = after
    roots = pairs.select(F.col("near").alias("node")).union(nodes).distinct().join(pairs.select("node"), "node", "left_anti")
    return pairs.select("node", F.col("near").alias("component")).union(roots.select("node", F.col("node").alias("component")))
