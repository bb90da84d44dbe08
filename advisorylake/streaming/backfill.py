"""Resumable backfill of the GitHub REST advisory tables.

Landed REST pages are streamed into a staging folder with Spark's file sink,
whose checkpoint and commit log make every page land exactly once: a
stopped backfill restarts after the last staged batch. The live tables, those
that the regular sync updates, are only written once the stream has staged
every landed page; each is then replaced, in one committed version, by the
deduplicated staging contents. After that the staging folder is retired: the next
backfill starts in a new one, with a checkpoint of its own. A run removes the
staging folder if it made it; one that an earlier run began is left to the
retention policy of the shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from advisorylake.plans.ghsa import latest_api_rows, live_table
from advisorylake.session import written
from advisorylake.sinks.tables import TableStore
from advisorylake.sources import ghsa_api
from advisorylake.streaming.common import read_stream

REVIEW_CLASSES = ("reviewed", "unreviewed")
STAGING = "ghsa_api_staging"
PUBLISHED = "ghsa_api_published"
PAGE_SCHEMA = "page_no bigint, review_type string, fetched_at timestamp, body string"


def open_backfill(store: TableStore) -> int:
    """The number of the backfill that is under way, or of the next one."""
    number = 0
    while store.has_mark(PUBLISHED, str(number)):
        number += 1
    return number


def stage_pages(
    spark: SparkSession, source: str, store: TableStore, checkpoint: str, files_per_batch: int | None = 2,
    until: str | None = None,
):
    """Stage every landed page, or those fetched before ``until``, into the open backfill's folder; returns the finished query."""
    number = open_backfill(store)
    stream = read_stream(spark, source, PAGE_SCHEMA, files_per_batch)
    if until is not None:
        stream = stream.where(F.col("fetched_at") < F.to_timestamp(F.lit(until)))
    query = (
        stream.writeStream.format("parquet")
        .option("path", store.table_dir(f"{STAGING}/{number}"))
        .option("checkpointLocation", f"{checkpoint.rstrip('/')}/{number}")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query


def staged_table(spark: SparkSession, store: TableStore) -> DataFrame:
    """The deduplicated staging contents: per (class, id) the accepted copy last in page order."""
    staged = spark.read.schema(PAGE_SCHEMA).parquet(store.table_dir(f"{STAGING}/{open_backfill(store)}"))
    return latest_api_rows(ghsa_api.advisories(ghsa_api.check_pages(staged)))


def run_backfill(
    spark: SparkSession, source: str, store: TableStore, checkpoint: str, files_per_batch: int | None = 2,
    until: str | None = None,
) -> DataFrame:
    """Stage all landed pages (resuming a stopped run), publish both classes, and return them.

    The regular sync takes over the published tables. Where its pages land in the
    same place, ``until`` names the time from which pages are its own.
    """
    number = open_backfill(store)
    resumed = store.folder_exists(f"{STAGING}/{number}")
    stage_pages(spark, source, store, checkpoint, files_per_batch, until)
    rows = written(staged_table(spark, store).withColumn("written_by", F.lit("backfill")), "backfill")
    paths = [store.write(live_table(c), rows.filter(F.col("review_class") == c)) for c in REVIEW_CLASSES]
    store.mark(PUBLISHED, str(number))
    if not resumed:
        store.drop(f"{STAGING}/{number}")
    return spark.read.parquet(*paths)
