"""Session conventions shared by every job.

Feed times are instants, so every job runs with a UTC session time zone.
Jobs that cut lineage or stage files write below the shared folder named by
``spark.checkpoint.dir``; a local session without that setting gets a fresh
folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
READ_PARTITIONS_CONF = "spark.advisorylake.readPartitions"


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the session to UTC so time parsing and formatting never shift."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one landed table ``<data_dir>/<name>.parquet``.

    Feed tables may land as few files with few, heavy rows, which Spark reads
    in few tasks. Where that is too slow, set ``spark.advisorylake.readPartitions``
    to deal each table out to that many tasks; by default tables are read as
    they lie.
    """
    table = spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))
    partitions = spark.conf.get(READ_PARTITIONS_CONF, None)
    return table.repartition(int(partitions)) if partitions else table


def written(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once below the shared folder and read back, so that later steps see the same rows."""
    path = f"{new_work_dir(df.sparkSession, purpose)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _is_local(spark: SparkSession) -> bool:
    try:
        return spark.sparkContext.master.startswith("local")
    except Exception:
        return False


def shared_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and staged tables.

    Read from ``spark.checkpoint.dir``. Only a local session may fall back to
    a fresh private folder; a cluster must name a shared one.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    if root:
        return root
    if not _is_local(spark):
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder every executor can reach")
    root = tempfile.mkdtemp(prefix="advisorylake-")
    spark.conf.set(CHECKPOINT_CONF, root)
    try:
        spark.sparkContext.setCheckpointDir(root)
    except Exception:
        pass
    return root


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder below the shared root for one run's files."""
    return os.path.join(shared_root(spark), f"{purpose}-{uuid.uuid4().hex[:12]}")


_SHIPPED_CONF = "spark.advisorylake.shippedTo"


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers, once per application.

    Only the steps that run Python on executors need it. The package is
    zipped in memory, written below the shared folder through Hadoop's file
    system API (so the folder may be any shared store) and added with
    ``addPyFile``.
    """
    import io
    import zipfile

    app = spark.sparkContext.applicationId
    if spark.conf.get(_SHIPPED_CONF, None) == app:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, dirs, files in os.walk(package_dir):
            dirs[:] = [d for d in dirs if d != "__pycache__"]
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    archive = f"{new_work_dir(spark, 'pyfiles')}/advisorylake.zip"
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(archive)
    out = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(path, False)
    try:
        out.write(bytearray(buffer.getvalue()))
    finally:
        out.close()
    spark.sparkContext.addPyFile(archive)
    spark.conf.set(_SHIPPED_CONF, app)
