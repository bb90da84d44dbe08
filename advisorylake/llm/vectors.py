"""Vector rows and their scoring in blocks, shared by the two searches."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows per block: a task scores at most BLOCK candidates against QUERIES queries at a time.
BLOCK = 8192
QUERIES = 1024


def usable(table: DataFrame) -> DataFrame:
    """vec_id and ``v``, the vector as doubles, without vectors that are null or hold null or non-finite components."""
    v = F.col("embedding").cast("array<double>")
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return table.where(F.col("embedding").isNotNull() & finite).select("vec_id", v.alias("v"))


def matrix(column: pa.ChunkedArray | pa.Array, width: int = 0) -> np.ndarray:
    """A list column as a matrix; short rows end in zeros."""
    lists = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    sizes = lists.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    width = max(width, int(sizes.max(initial=0)))
    values = lists.flatten().to_numpy(zero_copy_only=False)
    out = np.zeros((len(sizes), width))
    out[np.arange(width) < sizes[:, None]] = values
    return out


def pair_matrices(candidates: pa.Table, queries: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Both tables' vectors with the same number of columns."""
    c, q = matrix(candidates["v"]), matrix(queries["v"])
    width = max(c.shape[1], q.shape[1])
    return np.pad(c, ((0, 0), (0, width - c.shape[1]))), np.pad(q, ((0, 0), (0, width - q.shape[1])))


def renewed(df: DataFrame) -> DataFrame:
    """``df`` with columns of its own, so that it can be grouped with a table it comes from."""
    return df.select(*(F.col(c).alias(c) for c in df.columns))


def block_pairs(candidates: DataFrame, queries: DataFrame, score: Callable[[pa.Table, pa.Table], pa.Table], schema: str,
                rows: int, asked: int) -> DataFrame:
    """``score(candidates, queries)`` for every pair of a candidate block and a query block.

    ``rows`` and ``asked`` are the two sides' row counts. Every row is copied
    once for each block of the other side, so the shuffled data grows with the
    number of block pairs, not of row pairs.
    """
    parts, blocks = -(-max(rows, 1) // BLOCK), -(-max(asked, 1) // QUERIES)
    part, block = F.pmod(F.xxhash64("vec_id"), F.lit(parts)), F.pmod(F.xxhash64("vec_id"), F.lit(blocks))
    left = candidates.withColumn("part", part).withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)).cast("array<long>")))
    right = queries.withColumn("block", block).withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1)).cast("array<long>")))
    return left.groupBy("part", "block").cogroup(renewed(right).groupBy("part", "block")).applyInArrow(score, schema)


def best(scores: np.ndarray, ids: np.ndarray, own: int, k: int) -> np.ndarray:
    """Positions of the ``k`` highest scores but the query's own, ties to the smaller id; ``ids`` must be sorted."""
    keep = np.flatnonzero(ids != own)
    if len(keep) > k:
        edge = np.partition(scores[keep], len(keep) - k)[len(keep) - k]
        above = keep[scores[keep] > edge]
        keep = np.concatenate([above, keep[scores[keep] == edge][: k - len(above)]])
    return keep[np.lexsort((ids[keep], -scores[keep]))]
