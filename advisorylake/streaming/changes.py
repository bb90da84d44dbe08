"""Compaction of the advisory repository's commit log as a stream of landed commits.

Every micro-batch turns its commits into events and appends each path's winning
one. Reading merges them by the same total order that the batch compaction uses,
so a commit that lands late and is older loses to a newer event, and a replayed
batch changes nothing. After all commits the events compact to the same rows as
the batch compaction over the whole log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from advisorylake.operators import changes as changeops
from advisorylake.sinks.tables import TableStore
from advisorylake.streaming.common import read_stream, start

STATE = "change_state"
COMMIT_SCHEMA = (
    "commit_url string, list_pos bigint, author_date string, committer_date string, "
    "files array<struct<filename:string,status:string,patch:string,previous_filename:string>>"
)


def batch_events(commits: DataFrame) -> DataFrame:
    """The per-path winning events of one batch of commits."""
    return changeops.newest_events(changeops.events(changeops.read_commit_files(commits)))


def apply_batch(store: TableStore):
    """The ``foreachBatch`` function: append one batch's events."""

    def apply(commits: DataFrame, batch_id: int) -> None:
        store.write(STATE, batch_events(commits))

    return apply


def compact(store: TableStore) -> None:
    """Merge the appended events into one per path, for a schedule of its own."""
    store.compact_changes(STATE, changeops.newest_events)


def start_change_stream(
    spark: SparkSession,
    source: str,
    store: TableStore,
    checkpoint: str,
    mode: str = "available_now",
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Start the stream of landed commit files in ``source`` into the per-path state."""
    stream = read_stream(spark, source, COMMIT_SCHEMA, files_per_batch)
    return start(stream, apply_batch(store), checkpoint, mode, name="repo_commits")


def compacted(store: TableStore) -> DataFrame | None:
    """The compacted change log so far: one final action per path."""
    events = store.read_changes(STATE)
    return None if events is None else changeops.compact(changeops.newest_events(events)).drop("patch")
