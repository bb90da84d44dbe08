"""A dense global rank without gathering all rows in one task.

``row_number()`` over a window with no partition moves every row to a single
task. Here rows are range-partitioned on the ordering and sorted within each
partition; a row's rank is its position inside its partition plus the number
of rows in all earlier partitions. The per-partition counts form a table with
one row per partition, so it is small by construction and is broadcast.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from advisorylake.session import written

_LOW_BITS = 33  # monotonically_increasing_id keeps the record number in the low 33 bits


def global_rank(df: DataFrame, order: Sequence[Column], name: str = "rank", partitions: int | None = None) -> DataFrame:
    """``df`` with ``name`` = 1, 2, ... in ``order`` (ties broken by the order columns only)."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    # Range borders are sampled anew whenever the plan runs, so the rows and their
    # counts must come from the same run.
    ids = written(ranged.withColumn("_mid", F.monotonically_increasing_id()), "rank")
    ids = ids.withColumn("_part", F.shiftright("_mid", _LOW_BITS)).withColumn(
        "_local", F.col("_mid").bitwiseAND(F.lit((1 << _LOW_BITS) - 1))
    )
    counts = ids.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_before"),
    )
    ranked = ids.join(F.broadcast(offsets), "_part")
    return ranked.withColumn(name, F.coalesce("_before", F.lit(0)) + F.col("_local") + 1).drop(
        "_mid", "_part", "_local", "_before"
    )
