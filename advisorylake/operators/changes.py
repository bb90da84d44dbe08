"""Compaction of the advisory repository's commit log into one action per path.

The newest event for a path wins: commits are ordered by commit time, then
by listing position (later-listed first on a tie), and files within a commit
by position. A rename is split into a delete of the old path and an update of
the new one before compacting. The winner per path is chosen by an aggregate
that combines events inside each task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from advisorylake.functions.text import class_after, id_from_path
from advisorylake.functions.times import parse_rfc3339
from advisorylake.operators.dedupe import keep_last
from advisorylake.operators.ranking import global_rank

REVIEW_CLASSES = ["github-reviewed", "unreviewed"]

# File status in a commit, and the action it asks for.
STATUS_ACTIONS = [("added", "add"), ("modified", "update"), ("removed", "delete")]
RELOAD_STATUSES = ["copied", "changed", "unchanged"]


def commit_time(commits: DataFrame) -> Column:
    """Committer date as RFC 3339 in UTC, else the author date when the committer date is null."""
    return F.when(F.col("committer_date").isNotNull(), parse_rfc3339(F.col("committer_date"))).otherwise(
        parse_rfc3339(F.col("author_date"))
    )


def read_commit_files(commits: DataFrame) -> DataFrame:
    """One row per changed ``advisories/*.json`` file with its position and commit time."""
    files = commits.select(
        "commit_url",
        "list_pos",
        commit_time(commits).alias("commit_time"),
        F.posexplode("files").alias("file_pos", "f"),
    )
    name = F.col("f.filename")
    return files.filter(name.startswith("advisories/") & name.endswith(".json")).select(
        "commit_url",
        "list_pos",
        F.col("file_pos").cast("int").alias("file_pos"),
        F.col("f.filename").alias("filename"),
        F.col("f.status").alias("status"),
        F.col("f.patch").alias("patch"),
        F.col("f.previous_filename").alias("previous_filename"),
        "commit_time",
    )


def order_commits(commits: DataFrame) -> DataFrame:
    """Commits with a time, ranked from 1 newest first, the later-listed first on equal times."""
    timed = commits.select("commit_url", "list_pos", commit_time(commits).alias("commit_time")).filter(
        F.col("commit_time").isNotNull()
    )
    ranked = global_rank(timed, [F.col("commit_time").desc(), F.col("list_pos").desc()])
    return ranked.select("commit_url", "commit_time", F.col("rank").cast("bigint").alias("rank"))


def undated_commits(commits: DataFrame) -> DataFrame:
    """Commits with neither date: their presence means a full reload instead of an update."""
    return commits.filter(commit_time(commits).isNull()).select("commit_url", "list_pos")


def events(files: DataFrame) -> DataFrame:
    """Change events of dated commits; a rename gives a delete of the old path and an update of the new."""
    dated = files.filter(F.col("commit_time").isNotNull())
    action = F.lit("reload")
    for status, act in reversed(STATUS_ACTIONS):
        action = F.when(F.col("status") == status, F.lit(act)).otherwise(action)
    renamed = F.col("status") == "renamed"
    parts = F.when(
        renamed,
        F.array(
            F.named_struct(F.lit("path"), F.col("filename"), F.lit("action"), F.lit("update"), F.lit("sub"), F.lit(0)),
            F.named_struct(
                F.lit("path"), F.col("previous_filename"), F.lit("action"), F.lit("delete"), F.lit("sub"), F.lit(1)
            ),
        ),
    ).otherwise(F.array(F.named_struct(F.lit("path"), F.col("filename"), F.lit("action"), action, F.lit("sub"), F.lit(0))))
    return dated.select(
        "commit_url", "list_pos", "file_pos", "commit_time", "status", "patch", F.explode(parts).alias("e")
    ).select(
        F.col("e.path").alias("path"),
        F.col("e.action").alias("action"),
        F.col("e.sub").alias("sub"),
        "commit_url",
        "list_pos",
        "file_pos",
        "commit_time",
        "patch",
    ).filter(F.col("path").isNotNull())


def _review_class(path: Column) -> Column:
    seg = class_after(path, "advisories/")
    return F.when(seg.isin(REVIEW_CLASSES), seg).otherwise(
        F.raise_error(F.concat(F.lit("advisory path outside the review classes: "), path)).cast("string")
    )


def newest_events(evts: DataFrame) -> DataFrame:
    """Per path the event that wins: newest commit, later-listed on a tie, then earlier file position.

    The order is total and the pick is an aggregate, so merging winners of
    separate batches gives the same winners as one pass over all events.
    """
    order = [F.col("commit_time"), F.col("list_pos"), -F.col("file_pos"), -F.col("sub")]
    return keep_last(evts, ["path"], order)


def compact(evts: DataFrame) -> DataFrame:
    """One row per path: the newest event's action, with class, id and winning commit.

    Carries the winning event's ``patch`` for recovering added documents.
    """
    winners = newest_events(evts)
    return winners.select(
        "path",
        _review_class(F.col("path")).alias("review_class"),
        id_from_path(F.col("path")).alias("id"),
        "action",
        "commit_url",
        "patch",
    )


def summary(spark: SparkSession, evts: DataFrame, compacted: DataFrame) -> DataFrame:
    """Per review class: adds, updates, deletes, reloads, and events that lost to a newer one."""
    classes = spark.createDataFrame([(c,) for c in REVIEW_CLASSES], "review_class string")
    counts = compacted.groupBy("review_class").agg(
        F.count_if(F.col("action") == "add").alias("adds"),
        F.count_if(F.col("action") == "update").alias("updates"),
        F.count_if(F.col("action") == "delete").alias("deletes"),
        F.count_if(F.col("action") == "reload").alias("reloads"),
        F.count(F.lit(1)).alias("winners"),
    )
    all_events = evts.groupBy(_review_class(F.col("path")).alias("review_class")).agg(
        F.count(F.lit(1)).alias("n_events")
    )
    out = classes.join(counts, "review_class", "left").join(all_events, "review_class", "left")
    zero = F.lit(0).cast("bigint")
    return out.select(
        "review_class",
        *[F.coalesce(c, zero).alias(c) for c in ("adds", "updates", "deletes", "reloads")],
        (F.coalesce("n_events", zero) - F.coalesce("winners", zero)).alias("superseded"),
    )
