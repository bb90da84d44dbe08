"""Advisory repository change-log queries: compaction and its application.

The commit log is compacted to one final action per advisory path; added
files carry their whole document in the commit patch. The compacted changes
are applied to the loaded GitHub archive table, deletes first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from advisorylake.functions.text import document_from_patch, id_from_path
from advisorylake.functions.times import parse_rfc3339, rfc3339_utc_sql
from advisorylake.operators import changes, merge
from advisorylake.operators.checks import repeated_keys, stop_on_rows
from advisorylake.operators.dedupe import keep_last
from advisorylake.plans import ghsa
from advisorylake.session import prepare, read_table, written
from advisorylake.sinks.runs import feed_marks
from advisorylake.sources import archive

DEFAULT_SINCE = "2026-11-01T00:00:00Z"

# The run-log name of the repository sync.
REPO_FEED = "ghsa_repo"

# Key of the stored table.
KEY = ["review_class", "id"]

# Actions on files whose current contents are fetched, as no patch holds them whole.
CONTENT_ACTIONS = ["update", "reload"]


def _commits(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, data_dir, "repo_commits")


def read_commit_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per changed advisory file of every commit."""
    return changes.read_commit_files(_commits(spark, data_dir))


def order_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commits ranked newest first; undated commits are left out."""
    return changes.order_commits(_commits(spark, data_dir))


def commits_since(spark: SparkSession, data_dir: str, since: str = DEFAULT_SINCE) -> DataFrame:
    """Commits made at or after ``since`` with the number of files each touched."""
    commits = _commits(spark, data_dir)
    timed = commits.select(
        "commit_url", changes.commit_time(commits).alias("commit_time"), F.size("files").cast("int").alias("n_files")
    )
    return timed.filter(F.col("commit_time") >= F.to_timestamp(F.lit(since)))


def compacted(commits: DataFrame) -> DataFrame:
    """The compacted change log, with the winning event's patch."""
    return changes.compact(changes.events(changes.read_commit_files(commits)))


def compact_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """One final action per advisory path, the newest event winning."""
    return compacted(_commits(spark, data_dir)).drop("patch")


def patch_documents(compact: DataFrame, unique: bool = False) -> DataFrame:
    """Documents of added files recovered from their patches.

    The documents are read and checked once, and written. Raises when an added
    file has no patch or its document is not a valid GitHub advisory; with
    ``unique`` also when a class gets the same id twice.
    """
    added = compact.filter(F.col("action") == "add").select(
        "path", "review_class", document_from_patch(F.col("patch")).alias("text")
    )
    checked = archive.check_documents(added, archive.GHSA_SPEC, archive.GHSA_ID_LIMIT)
    doc = F.col("doc")
    modified = parse_rfc3339(F.try_variant_get(doc, "$.modified", "string"))
    published = parse_rfc3339(F.try_variant_get(doc, "$.published", "string"))
    rows = checked.select(
        "path",
        "review_class",
        F.try_variant_get(doc, "$.id", "string").alias("id"),
        F.coalesce(published, modified).alias("published"),
        modified.alias("modified"),
        F.col("text").alias("document"),
        (F.col("valid") & F.col("text").isNotNull()).alias("valid"),
    )
    rows = written(rows, "patch-documents")
    stop_on_rows(rows.filter("not valid"), "an added advisory has no patch or an invalid document")
    if unique:
        stop_on_rows(repeated_keys(rows, KEY), "two added advisories have the same id in one class")
    return rows.drop("valid")


def documents_from_patches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full document of every added advisory file, from its commit patch."""
    return patch_documents(compacted(_commits(spark, data_dir)))


def change_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compacted adds, updates, deletes, reloads and superseded events per review class."""
    evts = changes.events(changes.read_commit_files(_commits(spark, data_dir)))
    return changes.summary(spark, evts, changes.compact(evts))


def apply_compacted(table: DataFrame, compact: DataFrame) -> DataFrame:
    """The loaded table after the compacted deletes and patch upserts, with each row's origin."""
    deletes = compact.filter(F.col("action") == "delete").select(*KEY)
    upserts = patch_documents(compact, unique=True).select(
        *KEY, "published", "modified", F.col("document").alias("data"), F.lit("patch").alias("origin")
    )
    stored = table.select(*KEY, "published", "modified", "data", F.lit("archive").alias("origin"))
    return merge.apply_changes(stored, deletes, upserts, KEY, checked=True)


def apply_repo_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The loaded GitHub archive table after applying the compacted change log."""
    applied = apply_compacted(ghsa.load_ghsa_repo(spark, data_dir), compacted(_commits(spark, data_dir)))
    return applied.select("review_class", "id", "published", "modified", "origin")


def valid_contents(files: DataFrame) -> DataFrame:
    """Envelope rows of fetched advisory files, with ``path`` and ``fetch_no``.

    A text counts if it is a valid GitHub advisory with the file's id; of a
    path's texts, the one fetched last wins.
    """
    checked = archive.check_documents(files.select("path", "fetch_no", "text"), archive.GHSA_SPEC, archive.GHSA_ID_LIMIT)
    found = archive.envelope(checked, ["path", "fetch_no"], archive.ghsa_document)
    return latest_contents(found.filter(F.col("id") == id_from_path(F.col("path"))))


def latest_contents(contents: DataFrame) -> DataFrame:
    return keep_last(contents, ["path"], [F.col("fetch_no")])


def edited_files(compact: DataFrame) -> DataFrame:
    """Paths and classes of the files whose current contents are needed."""
    return compact.filter(F.col("action").isin(CONTENT_ACTIONS)).select("path", "review_class")


def changed_documents(compact: DataFrame, contents: DataFrame) -> DataFrame:
    """The documents that the change log brings, by path: added files from patches, others from ``valid_contents``.

    Written once. Raises when two files bring the same id to one class.
    """
    added = patch_documents(compact).withColumn("doc", F.try_parse_json("document"))
    patched = added.select(
        "path", *KEY, "published", "modified", archive.ghsa_document(F.col("doc")).alias("data"), F.lit("patch").alias("origin")
    )
    fetched = contents.join(edited_files(compact), "path").select("path", "review_class", *archive.ENVELOPE, F.lit("contents").alias("origin"))
    documents = written(patched.unionByName(fetched), "ghsa-documents")
    stop_on_rows(repeated_keys(documents, KEY), "two changed files bring the same advisory to one class")
    return documents


def documents_of(compact: DataFrame, files: DataFrame) -> DataFrame:
    """``changed_documents`` straight from all fetched files; only those of edited paths are parsed."""
    return changed_documents(compact, valid_contents(files.join(edited_files(compact), "path", "left_semi")))


def pending_changes(compact: DataFrame, documents: DataFrame) -> DataFrame:
    """Changes of edited and renamed files that have no valid contents yet."""
    return compact.filter(F.col("action").isin(CONTENT_ACTIONS)).join(documents.select("path"), "path", "left_anti")


def refreshed_classes(table: DataFrame, compact: DataFrame, documents: DataFrame) -> DataFrame:
    """The stored table after the change log, with each row's origin; no advisory is lost.

    Deleted rows go and documents replace the rows of their keys. A file
    without contents keeps its stored row; after a move between the classes it
    takes over the row deleted from the other one.
    """
    table = table.select(*KEY, "published", "modified", "data")
    deleted = compact.filter(F.col("action") == "delete").select(*KEY).distinct()
    waiting = pending_changes(compact, documents).select(*KEY).distinct().join(documents.select(*KEY), KEY, "left_anti")
    marks = deleted.withColumn("gone", F.lit(True)).join(waiting.withColumn("waits", F.lit(True)), KEY, "full_outer")
    kept = (
        table.join(documents.select(*KEY), KEY, "left_anti")
        .join(marks, KEY, "left")
        .filter("waits or gone is null")
        .withColumn("origin", F.when(F.col("waits"), "pending").otherwise("archive"))
        .drop("gone", "waits")
    )
    reviewed, unreviewed = changes.REVIEW_CLASSES
    other_class = F.when(F.col("review_class") == reviewed, unreviewed).otherwise(reviewed)
    moved = (
        table.join(deleted, KEY, "left_semi")
        .withColumn("review_class", other_class)
        .join(waiting.join(table.select(*KEY), KEY, "left_anti"), KEY, "left_semi")
        .withColumn("origin", F.lit("pending"))
    )
    return documents.drop("path").unionByName(kept).unionByName(moved)


def refresh_ghsa_repo(spark: SparkSession, data_dir: str) -> DataFrame:
    """The GitHub archive table after the whole commit log, edited and renamed files with their current contents."""
    compact = written(compacted(_commits(spark, data_dir)), "ghsa-changes")
    documents = documents_of(compact, read_table(spark, data_dir, "repo_files"))
    return refreshed_classes(ghsa.load_ghsa_repo(spark, data_dir), compact, documents)


def delete_report(table: DataFrame, compact: DataFrame) -> DataFrame:
    """Requested deletes per class against the stored rows they actually remove."""
    requested = compact.filter(F.col("action") == "delete").select(*KEY)
    hits = requested.join(table.select(*KEY, F.lit(True).alias("_stored")), KEY, "left")
    return hits.groupBy("review_class").agg(
        F.count(F.lit(1)).alias("requested"), F.count_if(F.col("_stored").isNotNull()).alias("deleted")
    )


def needs_reload(recent: DataFrame, compact: DataFrame) -> bool:
    """Whether the incremental sync must give way to a full reload.

    True when a commit in range has neither date or a winning change asks
    for a reload. Both tests read one aggregate row; no data reaches the
    driver.
    """
    undated = recent.filter(changes.commit_time(recent).isNull()).limit(1).count() > 0
    return undated or compact.filter(F.col("action") == "reload").limit(1).count() > 0


def repo_mark(spark: SparkSession, data_dir: str):
    """The repository feed's mark from the landed run log (one aggregate row), or None."""
    row = feed_marks(read_table(spark, data_dir, "sync_runs")).filter(F.col("feed") == REPO_FEED).first()
    return row["mark"] if row else None


def sync_ghsa_repo(spark: SparkSession, data_dir: str, since: str | None = None) -> DataFrame:
    """Both GitHub classes brought up to date from the commits since the feed's mark.

    The archive load is the stored state. The mark is ``since`` when given,
    else the start of the repository feed's latest successful run; with no
    mark, or when any commit since it has no date, or a winning change asks
    for a reload, the result is a full reload of the archive. No commits
    leaves the stored state as it is.
    """
    prepare(spark)
    mark = F.to_timestamp(F.lit(since)) if since else None
    if mark is None:
        found = repo_mark(spark, data_dir)
        mark = F.lit(found).cast("timestamp") if found is not None else None
    loaded = ghsa.load_ghsa_repo(spark, data_dir)
    full = loaded.select("review_class", "id", "published", "modified", "data", F.lit("archive").alias("origin"))
    if mark is None:
        return full
    commits = _commits(spark, data_dir)
    when = changes.commit_time(commits)
    recent = commits.filter(when.isNull() | (when >= mark))
    compact = written(compacted(recent.filter(changes.commit_time(recent).isNotNull())), "ghsa-changes")
    if needs_reload(recent, compact):
        return full
    return refreshed_classes(loaded, compact, documents_of(compact, read_table(spark, data_dir, "repo_files")))


_COMMIT_TIME_SQL = (
    f"CASE WHEN committer_date IS NOT NULL THEN {rfc3339_utc_sql('committer_date')} "
    f"ELSE {rfc3339_utc_sql('author_date')} END"
)

# DuckDB SQL (tables as views) stating the result of commits_since.
COMMITS_SINCE_SQL = f"""
SELECT * FROM (
  SELECT commit_url, {_COMMIT_TIME_SQL} AS commit_time, CAST(len(files) AS INTEGER) AS n_files FROM repo_commits
) WHERE commit_time >= TIMESTAMP '2026-11-01 00:00:00'
"""

# DuckDB SQL stating the result of order_commits.
ORDER_COMMITS_SQL = f"""
SELECT commit_url, commit_time, row_number() OVER (ORDER BY commit_time DESC, list_pos DESC) AS rank
FROM (SELECT commit_url, list_pos, {_COMMIT_TIME_SQL} AS commit_time FROM repo_commits)
WHERE commit_time IS NOT NULL
"""

# DuckDB SQL stating the result of read_commit_files.
READ_COMMIT_FILES_SQL = f"""
SELECT commit_url, list_pos, CAST(i - 1 AS INTEGER) AS file_pos, f.filename AS filename, f.status AS status,
       f.patch AS patch, f.previous_filename AS previous_filename, commit_time
FROM (SELECT commit_url, list_pos, {_COMMIT_TIME_SQL} AS commit_time,
             unnest(files) AS f, generate_subscripts(files, 1) AS i
      FROM repo_commits)
WHERE starts_with(f.filename, 'advisories/') AND ends_with(f.filename, '.json')
"""

_EVENTS_SQL = f"""
SELECT filename AS path,
       CASE status WHEN 'added' THEN 'add' WHEN 'modified' THEN 'update' WHEN 'removed' THEN 'delete'
                   WHEN 'renamed' THEN 'update' ELSE 'reload' END AS action,
       0 AS sub, commit_url, list_pos, file_pos, commit_time
FROM ({READ_COMMIT_FILES_SQL}) WHERE commit_time IS NOT NULL
UNION ALL
SELECT previous_filename, 'delete', 1, commit_url, list_pos, file_pos, commit_time
FROM ({READ_COMMIT_FILES_SQL})
WHERE commit_time IS NOT NULL AND status = 'renamed' AND previous_filename IS NOT NULL
"""

_WINNERS_SQL = f"""
SELECT path, regexp_extract(path, '(?:^|/)advisories/([^/]*)', 1) AS review_class,
       regexp_replace(regexp_extract(path, '[^/]*$'), '\\.json$', '') AS id, action, commit_url
FROM (SELECT *, row_number() OVER (PARTITION BY path ORDER BY commit_time DESC, list_pos DESC, file_pos, sub) AS rn
      FROM ({_EVENTS_SQL}))
WHERE rn = 1
"""

# DuckDB SQL stating the result of compact_changes.
COMPACT_CHANGES_SQL = _WINNERS_SQL

# DuckDB SQL stating the result of change_summary.
CHANGE_SUMMARY_SQL = f"""
WITH classes AS (SELECT * FROM (VALUES ('github-reviewed'), ('unreviewed')) AS t(review_class)),
w AS (SELECT review_class, count_if(action = 'add') AS adds, count_if(action = 'update') AS updates,
             count_if(action = 'delete') AS deletes, count_if(action = 'reload') AS reloads, count(*) AS winners
      FROM ({_WINNERS_SQL}) GROUP BY 1),
e AS (SELECT regexp_extract(path, '(?:^|/)advisories/([^/]*)', 1) AS review_class, count(*) AS n_events
      FROM ({_EVENTS_SQL}) GROUP BY 1)
SELECT c.review_class, coalesce(adds, 0) AS adds, coalesce(updates, 0) AS updates, coalesce(deletes, 0) AS deletes,
       coalesce(reloads, 0) AS reloads, coalesce(n_events, 0) - coalesce(winners, 0) AS superseded
FROM classes c LEFT JOIN w USING (review_class) LEFT JOIN e USING (review_class)
"""
