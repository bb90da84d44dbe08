"""The exploit list as a stream of snapshots that may land late, out of order or in pieces.

What a snapshot changes depends on the one before it, and that one may not have
landed yet. So the stream doesn't apply differences. It keeps, for every distinct
row, in which snapshots it was seen and how often in which landed file. The stored
table follows from that history whenever it is read, so the order of landing,
replays and restarts make no difference to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from advisorylake.plans.exploits import exploit_rows
from advisorylake.schemas import EXPLOIT_FIELDS
from advisorylake.sinks.tables import TableStore
from advisorylake.streaming.common import read_stream, start

HISTORY = "exploit_history"
LISTING_SCHEMA = "snapshot_date date, " + ", ".join(f"{name} string" for name in EXPLOIT_FIELDS)


def merged(history: DataFrame) -> DataFrame:
    """One row per distinct exploit row with everything seen of it; what a replay repeats counts once."""
    seen = F.array_distinct(F.flatten(F.collect_list("seen")))
    return history.groupBy(*EXPLOIT_FIELDS).agg(seen.alias("seen"))


def batch_history(listing: DataFrame) -> DataFrame:
    """One batch of listing rows as history: the 17 fields and ``seen`` (snapshot, file, copies in it).

    The stream reads a landed file in one batch, so its copies are counted whole.
    """
    rows = exploit_rows(listing.where("snapshot_date is not null"), keep=["snapshot_date", "file_path"])
    copies = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("copies"))
    return merged(copies.withColumn("seen", F.array(F.struct("snapshot_date", "file_path", "copies"))))


def apply_batch(store: TableStore):
    """The ``foreachBatch`` function: append one batch's history."""

    def apply(listing: DataFrame, batch_id: int) -> None:
        store.write(HISTORY, batch_history(listing))

    return apply


def compact(store: TableStore) -> None:
    """Merge the appended histories into one, for a schedule of its own."""
    store.compact_changes(HISTORY, merged)


def start_exploit_stream(
    spark: SparkSession,
    source: str,
    store: TableStore,
    checkpoint: str,
    mode: str = "available_now",
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Start the stream of landed listing files in ``source`` into the history."""
    stream = read_stream(spark, source, LISTING_SCHEMA, files_per_batch).select("*", F.col("_metadata.file_path"))
    return start(stream, apply_batch(store), checkpoint, mode, name="exploit_listing")


def stored_table(history: DataFrame) -> DataFrame:
    """The stored exploit table after all snapshots seen so far, in the order of their dates.

    A row is new or changed in a snapshot that holds it while the one before does
    not. Of the rows of an id, those stay that are new or changed in the latest
    snapshot with such a row; rows of the first snapshot stay as often as listed.
    """
    rows = merged(history).withColumn("dates", F.array_distinct("seen.snapshot_date"))
    # One date per snapshot: a single short list.
    snapshots = rows.select(F.explode("dates").alias("date")).agg(F.sort_array(F.collect_set("date"))).scalar()
    listed = rows.withColumn("snapshots", snapshots)
    before = lambda date: F.get("snapshots", F.array_position("snapshots", date).cast("int") - 2)
    entered = F.filter("dates", lambda date: before(date).isNull() | ~F.array_contains("dates", before(date)))
    dated = listed.withColumn("entered", F.array_max(entered))
    latest = dated.groupBy("id").agg(F.max("entered").alias("entered"))
    kept = dated.join(latest, ["id", "entered"], "left_semi")
    first = F.get("snapshots", 0)
    in_first = F.filter("seen", lambda s: s["snapshot_date"] == first)["copies"]
    copies = F.when(F.col("entered") == first, F.aggregate(in_first, F.lit(0).cast("long"), lambda a, n: a + n)).otherwise(1)
    return kept.withColumn("copy", F.explode(F.array_repeat(F.lit(1), copies.cast("int")))).select(*EXPLOIT_FIELDS)


def exploits_table(store: TableStore) -> DataFrame:
    """The current exploit table, read any time; empty before the first batch."""
    history = store.read_changes(HISTORY)
    if history is None:
        history = batch_history(store.spark.createDataFrame([], f"{LISTING_SCHEMA}, file_path string"))
    return stored_table(history)
