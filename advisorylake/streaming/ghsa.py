"""The GitHub advisory archive kept current by streams of commits and of fetched file contents.

Commits are kept as the newest event per path (see ``streaming.changes``), contents as
the latest valid document per path. Either may land first: a change waits for its
contents, and contents wait for the commit that names their file. The table is put
together from the archive as loaded and both states, so every later batch may revise
any row, and a fault counts only while it lasts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from advisorylake.operators import changes as changeops
from advisorylake.plans import changes
from advisorylake.session import written
from advisorylake.sinks.tables import TableStore
from advisorylake.streaming import changes as commit_stream
from advisorylake.streaming.common import read_stream, start

CONTENTS = "ghsa_contents"
FILE_SCHEMA = "fetch_no bigint, path string, fetched_at timestamp, text string"


def keep_contents(store: TableStore):
    """The ``foreachBatch`` function for fetched files: only valid documents are kept."""
    return lambda files, batch_id: store.write(CONTENTS, changes.valid_contents(files))


def compact(store: TableStore) -> None:
    """Merge what both streams appended, for a schedule of its own."""
    commit_stream.compact(store)
    store.compact_changes(CONTENTS, changes.latest_contents)


def start_refresh_streams(
    spark: SparkSession,
    commits: str,
    files: str,
    store: TableStore,
    checkpoint: str,
    mode: str = "available_now",
    files_per_batch: int | None = None,
) -> list[StreamingQuery]:
    """Start the streams of landed commits and fetched files."""
    contents = read_stream(spark, files, FILE_SCHEMA, files_per_batch)
    return [
        commit_stream.start_change_stream(spark, commits, store, f"{checkpoint}/repo_commits", mode, files_per_batch),
        start(contents, keep_contents(store), f"{checkpoint}/repo_files", mode, name="repo_files"),
    ]


def refreshed_table(store: TableStore, loaded: DataFrame) -> DataFrame:
    """Both classes of the ``loaded`` archive after all changes that have landed, with each row's origin.

    Raises when an added file has no valid patch or two files bring one key, as
    things stand now; the stored table is then left as it is until that is resolved.
    """
    spark = loaded.sparkSession
    events = store.read_changes(commit_stream.STATE)
    if events is None:
        events = commit_stream.batch_events(spark.createDataFrame([], commit_stream.COMMIT_SCHEMA))
    compact = written(changeops.compact(events), "ghsa-changes")
    contents = store.read_changes(CONTENTS)
    if contents is None:
        contents = changes.valid_contents(spark.createDataFrame([], FILE_SCHEMA))
    documents = changes.changed_documents(compact, changes.latest_contents(contents))
    return changes.refreshed_classes(loaded, compact, documents)
