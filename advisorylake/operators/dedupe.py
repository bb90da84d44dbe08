"""Keep one row per key by an explicit order.

``dropDuplicates`` keeps an arbitrary row, so the choice is made by an
aggregate that picks the row with the smallest or greatest ordering struct.
The aggregate combines rows inside each task before the shuffle, so a key
holding a large share of the rows does not land whole on one task.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _pick(df: DataFrame, keys: Sequence[str], order: Sequence[Column], newest: bool) -> DataFrame:
    rest = [c for c in df.columns if c not in keys]
    row = F.struct(*[F.col(c) for c in rest])
    by = F.struct(*order)
    picked = F.max_by(row, by) if newest else F.min_by(row, by)
    return df.groupBy(*keys).agg(picked.alias("_row")).select(*keys, *[F.col("_row")[c].alias(c) for c in rest])


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Per key, the row with the smallest ``order``."""
    return _pick(df, keys, order, newest=False)


def keep_last(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Per key, the row with the greatest ``order``."""
    return _pick(df, keys, order, newest=True)
