"""Deliver stored feed tables to PostgreSQL, the destination the feeds were kept in.

Envelope tables keep their ``id``, ``published``, ``modified`` and ``data``
columns; ``data`` is JSON text that PostgreSQL casts to ``jsonb`` on insert
because the connection sends strings untyped (``stringtype=unspecified``).
Document tables (cves, exploits) go out as one JSON column per row, as the
feed's own tables store them. Spark's JDBC writer inserts in parallel from
every partition, in batches; ``num_partitions`` caps the open connections.

The PostgreSQL JDBC driver must be on the cluster's class path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

POSTGRES_DRIVER = "org.postgresql.Driver"


def envelope_rows(table: DataFrame) -> DataFrame:
    """An envelope table as it is delivered: key, both times and the JSON document as text."""
    return table.select("id", "published", "modified", F.col("data").cast("string").alias("data"))


def document_rows(table: DataFrame, column: str) -> DataFrame:
    """A typed table as one JSON document column named ``column``."""
    return table.select(F.to_json(F.struct(*[F.col(c) for c in table.columns])).alias(column))


def export_table(
    df: DataFrame,
    url: str,
    table: str,
    user: str | None = None,
    password: str | None = None,
    mode: str = "append",
    num_partitions: int = 8,
    batch_size: int = 10_000,
) -> None:
    """Write ``df`` to ``table`` over JDBC; ``mode`` is ``append`` or ``overwrite``."""
    props = {
        "driver": POSTGRES_DRIVER,
        "stringtype": "unspecified",
        "batchsize": str(batch_size),
        "numPartitions": str(num_partitions),
    }
    if user is not None:
        props["user"] = user
    if password is not None:
        props["password"] = password
    df.write.jdbc(url, table, mode=mode, properties=props)


def export_feed_tables(tables: dict[str, DataFrame], url: str, **options) -> None:
    """Deliver stored tables: envelope tables by name, ``cves`` and ``exploit_db`` as documents."""
    documents = {"cves": "cve", "exploit_db": "exploit_data"}
    for name, df in tables.items():
        rows = document_rows(df, documents[name]) if name in documents else envelope_rows(df)
        export_table(rows, url, name, **options)
