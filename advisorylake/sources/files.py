"""Feed files as they are downloaded: ZIP archives, the exploit CSV and sitemap XML.

These readers produce the same rows as the landed tables the queries read:
``(path, text)`` archive members, the 17 exploit fields, and sitemap
``(loc, lastmod)`` entries.
"""

from __future__ import annotations

import zipfile
from typing import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from advisorylake.schemas import EXPLOIT_FIELDS
from advisorylake.session import ship_package

MEMBER_SCHEMA = "path string, text string"


def _member_slices(archive_path: str, n_slices: int):
    """A function for ``mapInPandas``: each slice number reads its contiguous share of ``.json`` members."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        with zipfile.ZipFile(archive_path) as zf:
            names = [i.filename for i in zf.infolist() if i.filename.endswith(".json") and not i.is_dir()]
            for batch in batches:
                for k in batch["slice"]:
                    lo, hi = k * len(names) // n_slices, (k + 1) * len(names) // n_slices
                    for start in range(lo, hi, 256):
                        chunk = names[start:min(hi, start + 256)]
                        texts = [zf.read(name).decode("utf-8") for name in chunk]
                        yield pd.DataFrame({"path": chunk, "text": texts})

    return read


def read_zip_members(spark: SparkSession, archive_path: str, n_slices: int | None = None) -> DataFrame:
    """One row ``(path, text)`` per ``.json`` member of a ZIP archive; other members are ignored.

    The archive is read by ``n_slices`` tasks (default: one per core), each
    opening it and decompressing a contiguous share of the members, so one
    large archive is read in parallel. Executors need the archive at a path
    they can all reach; only slice numbers pass through the driver.
    """
    ship_package(spark)
    n = n_slices or spark.sparkContext.defaultParallelism
    slices = spark.range(n).select(F.col("id").cast("int").alias("slice")).repartition(n)
    return slices.mapInPandas(_member_slices(archive_path, n), MEMBER_SCHEMA)


def read_json_files(spark: SparkSession, path: str) -> DataFrame:
    """One row ``(path, text)`` per loose ``.json`` file below ``path``, each file read whole."""
    files = spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", "*.json").text(path, wholetext=True)
    return files.select(F.input_file_name().alias("path"), F.col("value").alias("text"))


def read_exploit_csv(spark: SparkSession, path: str) -> DataFrame:
    """The exploit listing CSV: a header row, 17 text fields bound by name, empty fields as ''.

    Quoted fields may hold quotes (doubled) and newlines; a malformed file
    fails the read.
    """
    raw = (
        spark.read.option("header", "true")
        .option("multiLine", "true")
        .option("escape", '"')
        .option("mode", "FAILFAST")
        .schema(", ".join(f"`{c}` string" for c in EXPLOIT_FIELDS))
        .option("enforceSchema", "false")
        .csv(path)
    )
    return raw.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in EXPLOIT_FIELDS])


def read_sitemap_xml(spark: SparkSession, path: str, row_tag: str) -> DataFrame:
    """``(loc, lastmod)`` text of every ``<sitemap>`` or ``<url>`` element of sitemap files.

    Text is kept as written (entities decoded by the XML reader); trimming
    and date reading follow in ``sources.sitemaps``.
    """
    rows = (
        spark.read.format("xml")
        .option("rowTag", row_tag)
        .option("ignoreSurroundingSpaces", "false")
        .schema("loc string, lastmod string")
        .load(path)
    )
    return rows.select("loc", "lastmod")
