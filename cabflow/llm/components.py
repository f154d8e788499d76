"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """One step that ties the neighbours of every node (the larger ones, or the smaller ones and itself) to the smallest.

    The minimum is taken per task before any shuffle, and the join deals out a node with very many edges.
    """
    if large:
        edges = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = edges.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    tied = edges.join(least, "a")
    if large:
        return tied.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return tied.select("b", "low").unionByName(least.select(F.col("a").alias("b"), "low")).where("b <> low").select(
        F.col("b").alias("a"), F.col("low").alias("b"))


def connected_components(edges: DataFrame, folder: str) -> DataFrame:
    """Smallest reachable node of every node that has an edge: ``(node, component)``.

    ``edges`` holds two long columns ``a`` and ``b``; loops, repeats and either direction are fine, rows with a null
    are ignored. Each round writes its edges to ``folder``, so no lineage grows; rounds grow with the logarithm
    of the longest path.
    """
    spark = edges.sparkSession
    edges.where("a <> b").select("a", "b").distinct().write.parquet(f"{folder}/round=0")
    before, n = None, 0
    while True:
        edges = spark.read.parquet(f"{folder}/round={n}")
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before:
            break
        before, n = now, n + 1
        _star(_star(edges, large=True).distinct(), large=False).distinct().write.parquet(f"{folder}/round={n}")
    roots = edges.select(F.col("b").alias("node")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        roots.select("node", F.col("node").alias("component")))
