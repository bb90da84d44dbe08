"""Reading, staging and Arrow helpers shared by the corpus operators."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from advisorylake.session import new_work_dir, ship_package


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table ``<data_dir>/<name>.parquet``, whole."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once below the shared folder and read back.

    The written table cuts the lineage and outlives the executors that made it.
    """
    path = f"{new_work_dir(df.sparkSession, purpose)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def map_batches(df: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
                schema: str) -> DataFrame:
    """``df.mapInArrow`` with this package importable on the executors."""
    ship_package(df.sparkSession)
    return df.mapInArrow(function, schema)


def groups_by_size(texts: list[str], limit: int) -> Iterator[list[str]]:
    """Runs of ``texts`` of about ``limit`` characters each."""
    group, size = [], 0
    for text in texts:
        group.append(text)
        size += len(text)
        if size >= limit:
            yield group
            group, size = [], 0
    if group:
        yield group


def slices_by_size(rows: pa.Array | pa.RecordBatch, ends: np.ndarray, limit: int) -> Iterator[pa.Array | pa.RecordBatch]:
    """Slices of ``rows`` of about ``limit`` bytes each, if ``ends`` are their sizes summed up; an empty one for no rows."""
    borders = [0, *(np.flatnonzero(np.diff(ends // limit)) + 1).tolist(), len(rows)]
    for start, end in pairwise(borders):
        yield rows.slice(start, end - start)


def read_file(path: str) -> bytes:
    """A vocabulary file's bytes, read where the job starts and sent along with the tasks."""
    with open(path, "rb") as f:
        return f.read()


def load_tokenizer(model: bytes):
    """The tokenizer of a file's bytes, working in the calling thread.

    Spark gives a task one core, but the library would start a thread for every core of the machine in each task.
    Setting TOKENIZERS_PARALLELISM beforehand overrides this.
    """
    from tokenizers import Tokenizer

    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Tokenizer.from_buffer(model)


def tokenizer_file(name: str) -> str:
    """``name`` in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def partitions(spark: SparkSession) -> int:
    """The session's number of shuffle partitions, sized for the input by whoever runs the job."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
