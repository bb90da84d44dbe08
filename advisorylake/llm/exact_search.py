"""Exact top-k search by distributed histogram selection.

Every pass scores all candidates against all queries, block by block, and keeps
only counts: how many scores of a query fall into each bin of its current
range. The bin that holds the k-th highest score becomes the next range, until
it is one value wide. A last pass keeps the scores from that value on and
settles ties by the smaller id.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from advisorylake.llm.common import read, staged
from advisorylake.llm.vectors import block_pairs, pair_matrices, usable
from advisorylake.session import ship_package

BINS = 2048
SCALE = 1024
#: Whole numbers below this are exact in doubles.
EXACT = 2.0**53


def whole_scores(candidates: pa.Table, queries: pa.Table) -> np.ndarray:
    """Integer inner products, one row per query; they must fit into a long."""
    c, q = pair_matrices(candidates, queries)
    if len(c) and len(q) and np.abs(c).max(initial=0) * np.abs(q).max(initial=0) * max(c.shape[1], 1) >= EXACT:
        return q.astype(np.int64) @ c.astype(np.int64).T
    return (q @ c.T).astype(np.int64)


def top_bins(scores: np.ndarray, own: np.ndarray, low: int, width: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The highest filled bins of one query with their counts, down to the k-th score.

    Scores above the range fall into one more bin. Lower bins can't hold the k-th
    highest of all scores, as k higher ones are here already.
    """
    scores = scores[own]
    bins = np.minimum((scores[scores >= low] - low) // width, BINS)
    found, counts = np.unique(bins, return_counts=True)
    found, counts = found[::-1], counts[::-1]
    end = int(np.searchsorted(np.cumsum(counts), k)) + 1
    return found[:end], counts[:end]


def exact_top_k(table: DataFrame, is_query: str, k: int) -> DataFrame:
    """The ``k`` highest integer inner products of each query: query_id, rank, vec_id, score.

    ``table`` has vec_id (unique) and embedding; ``is_query`` is a condition on
    its rows. A vector's components are turned into floor(1024 * x). Queries take
    part as candidates of other queries. Vectors that are null or hold null or
    non-finite components take no part; shorter vectors count as ending in
    zeros. With fewer than ``k`` candidates, all are returned.
    """
    ship_package(table.sparkSession)
    scaled = F.transform("v", lambda x: F.floor(x * SCALE).cast("double"))
    vectors = staged(usable(table).select("vec_id", scaled.alias("v")), "search-vectors")
    queries = vectors.where(is_query)
    norm = F.aggregate("v", F.lit(0.0), lambda a, x: a + x * x)
    rows, asked, longest = vectors.select(F.count("*"), F.count(F.expr(f"if({is_query}, 1, null)")), F.max(norm)).first()
    bound = int(longest or 0) + 1
    width = -(-(2 * bound + 1) // BINS)
    edges = queries.select("vec_id", F.lit(-bound).cast("long").alias("low"))

    def counter(width: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
        def count(candidates: pa.Table, asking: pa.Table) -> pa.Table:
            scores, ids = whole_scores(candidates, asking), candidates["vec_id"].to_numpy()
            out: tuple[list, list, list] = ([], [], [])
            for query, low, row in zip(asking["vec_id"].to_pylist(), asking["low"].to_pylist(), scores):
                bins, counts = top_bins(row, ids != query, low, width, k)
                for column, values in zip(out, (np.full(len(bins), query), bins, counts)):
                    column.append(values)
            return pa.table({n: np.concatenate([*c, np.zeros(0, np.int64)]).astype(np.int64) for n, c in zip(("vec_id", "bin", "n"), out)})

        return count

    while True:
        counts = block_pairs(vectors, queries.join(edges, "vec_id"), counter(width), "vec_id long, bin long, n long", rows, asked)
        total = counts.groupBy("vec_id", "bin").agg(F.sum("n").alias("n"))
        down = Window.partitionBy("vec_id").orderBy(F.desc("bin"))
        reached = total.withColumn("upto", F.sum("n").over(down)).groupBy("vec_id").agg(
            F.coalesce(F.max(F.when(F.col("upto") >= k, F.col("bin"))), F.lit(0)).alias("bin")
        )
        edges = edges.join(reached, "vec_id", "left").select(
            "vec_id", (F.col("low") + F.coalesce("bin", F.lit(0)) * width).alias("low")
        )
        edges = staged(edges, "search-edges")
        if width == 1:
            break
        width = -(-width // BINS)

    def select(candidates: pa.Table, asking: pa.Table) -> pa.Table:
        scores, ids = whole_scores(candidates, asking), candidates["vec_id"].to_numpy()
        out: tuple[list, list, list] = ([], [], [])
        for query, low, row in zip(asking["vec_id"].to_pylist(), asking["low"].to_pylist(), scores):
            above, ties = np.flatnonzero((row > low) & (ids != query)), np.flatnonzero((row == low) & (ids != query))
            keep = np.concatenate([above, ties[np.argsort(ids[ties])[:k]]])
            for column, values in zip(out, (np.full(len(keep), query), ids[keep], row[keep])):
                column.append(values)
        return pa.table({n: np.concatenate([*c, np.zeros(0, np.int64)]).astype(np.int64) for n, c in zip(("query_id", "vec_id", "score"), out)})

    found = block_pairs(vectors, queries.join(edges, "vec_id"), select, "query_id long, vec_id long, score long", rows, asked)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def exact_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best matches of every hundredth vector, the truth to measure faster searches against."""
    return exact_top_k(read(spark, data_dir, "embeddings"), "vec_id % 100 = 0", 10)
