"""Whole-batch conditions that must fail a job instead of emitting rows.

A load that must abort when any member is invalid, or when a key repeats,
cannot decide row by row. Its condition is tested where the job is put together,
before any of its rows can be used, so no later filter removes the failure. The
batch should be written by then, or it is computed once more for its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def stop_on_rows(offenders: DataFrame, message: str) -> None:
    """Raise ``message`` now if ``offenders`` has any row."""
    if not offenders.isEmpty():
        raise ValueError(message)


def repeated_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Keys occurring in more than one row, with their count ``n``."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1)


def documents_once(batch: DataFrame, keys: list[str], digest: str, message: str) -> DataFrame:
    """A written batch with exact repeats of a document taken out; raises ``message`` if two documents share a key.

    ``digest`` is a column that differs between different documents. Keys are
    counted inside each task before the shuffle, so a key with many rows never
    lands whole on one task, and a batch without repeats isn't shuffled itself.
    """
    per_key = batch.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), (F.min(digest) != F.max(digest)).alias("conflict")
    )
    found = per_key.agg(F.count_if("conflict").alias("conflicts"), F.count_if(F.col("n") > 1).alias("repeats")).first()
    if found["conflicts"]:
        raise ValueError(message)
    return batch.dropDuplicates(keys) if found["repeats"] else batch


def rows_where(df: DataFrame, flag: str, keep: bool = True) -> DataFrame:
    """Rows of ``df`` whose boolean column ``flag`` is ``keep``, filtered where they are.

    A plain ``filter`` on a column computed from a parsed document is pushed
    below the projection that computes it, and the optimizer then inlines
    the parse into every reference of the check: one row would be parsed
    once per schema field, before the rows are spread over the cores. Here
    the rows pass through a generator instead, which the optimizer does not
    push predicates through, so each document is parsed and checked once.
    """
    cond = (lambda r: r[flag]) if keep else (lambda r: ~r[flag])
    packed = F.array(F.struct(*[F.col(c) for c in df.columns]))
    return df.select(F.inline(F.filter(packed, cond)))
