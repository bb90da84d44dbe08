"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from advisorylake.llm.common import staged


def _large_star(edges: DataFrame) -> DataFrame:
    """Tie each node's neighbours above it to the lowest of its neighbours and itself.

    Edges have a > b. The lowest neighbour comes from an aggregate that combines
    inside each task, so a node with very many edges is no burden.
    """
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    lowest = both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("low"))
    tied = both.join(lowest, F.col("a") == F.col("node")).where("b > a")
    return tied.select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Tie each node and its neighbours below it to the lowest of them."""
    lowest = edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low"))
    below = edges.join(lowest, F.col("a") == F.col("node")).where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return below.unionByName(lowest.select(F.col("node").alias("a"), F.col("low").alias("b"))).distinct()


def components(edges: DataFrame) -> DataFrame:
    """node and component (its lowest node) for every node that has an edge.

    ``edges`` holds pairs (a, b) of longs in any order, repeats and loops
    allowed; loops alone make no component. Every round turns the graph into
    flatter stars; it ends when nothing changes, after about log(n) rounds.
    """
    now = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    now, before = staged(now, "components"), None
    while True:
        state = now.select(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.col("b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before, now = state, staged(_small_star(_large_star(now)), "components")
    roots = now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
