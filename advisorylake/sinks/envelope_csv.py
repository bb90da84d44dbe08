"""Headerless four-column envelope CSV: id, published, modified, document JSON.

Times are written as RFC 3339 in UTC with every microsecond digit. All fields
are quoted with ``"`` and embedded quotes doubled; white space is never
trimmed and multi-line values are kept. Reading uses the fixed schema and
fails on any malformed line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from advisorylake.functions.times import format_rfc3339, parse_rfc3339

ENVELOPE_CSV_SCHEMA = "id string, published string, modified string, data string"

_CSV_OPTIONS = {
    "header": "false",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_envelope_csv(envelope: DataFrame, path: str) -> None:
    """Write envelope rows as headerless CSV files under a new ``path``."""
    out = envelope.select(
        "id",
        format_rfc3339(F.col("published")).alias("published"),
        format_rfc3339(F.col("modified")).alias("modified"),
        "data",
    )
    out.write.mode("errorifexists").options(quoteAll="true", **_CSV_OPTIONS).csv(path)


def read_envelope_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read envelope CSV files back, failing fast on any malformed line."""
    raw = (
        spark.read.schema(ENVELOPE_CSV_SCHEMA)
        .options(mode="FAILFAST", multiLine="true", **_CSV_OPTIONS)
        .csv(path)
    )
    return raw.select(
        "id",
        parse_rfc3339(F.col("published")).alias("published"),
        parse_rfc3339(F.col("modified")).alias("modified"),
        "data",
    )
