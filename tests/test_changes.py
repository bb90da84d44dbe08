"""Change-log compaction: newest event per path, renames split, equal to replaying the log."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from advisorylake.operators import changes
from advisorylake.plans.changes import apply_compacted, patch_documents
from helpers import rows

COMMITS = (
    "commit_url string, list_pos bigint, author_date string, committer_date string, "
    "files array<struct<filename:string,status:string,patch:string,previous_filename:string>>"
)
PATHS = [f"advisories/{c}/2026/01/GHSA-{n}/GHSA-{n}.json" for c in ("github-reviewed", "unreviewed") for n in "abcd"]


def _f(name, status, prev=None, patch=None):
    return {"filename": name, "status": status, "patch": patch, "previous_filename": prev}


def _random_log(rnd, n):
    """A made-up commit log of ``n`` commits."""
    log = []
    for i in range(n):
        day = rnd.randint(1, 6)
        when = f"2026-02-0{day}T10:00:00Z" if rnd.random() < 0.5 else f"2026-02-0{day}T12:00:00+02:00"
        files = []
        for _ in range(rnd.randint(1, 3)):
            status = rnd.choice(["added", "modified", "removed", "renamed", "modified", "copied"])
            prev = rnd.choice(PATHS) if status == "renamed" else None
            files.append(_f(rnd.choice(PATHS + ["README.md", "advisories/x.txt"]), status, prev))
        committer = None if rnd.random() < 0.2 else when
        author = when
        log.append((f"c{i}", i, author, committer, files))
    return log


def _replay(log):
    """Apply the log oldest first on a map of path to last action; a later event overwrites."""
    def key(c):
        return (changes_time(c), c[1])
    state = {}
    for commit in sorted(log, key=key):
        for pos, f in reversed(list(enumerate(commit[4]))):
            name = f["filename"]
            if not (name.startswith("advisories/") and name.endswith(".json")):
                continue
            events = {"added": [(name, "add")], "modified": [(name, "update")], "removed": [(name, "delete")],
                      "renamed": [(f["previous_filename"], "delete"), (name, "update")]}.get(f["status"], [(name, "reload")])
            for path, action in events:
                state[path] = (action, commit[0])
    return state


def changes_time(c):
    import datetime as dt
    text = c[3] or c[2]
    return dt.datetime.fromisoformat(text.replace("Z", "+00:00"))


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_compaction_equals_replay(spark, seed):
    log = _random_log(random.Random(seed), 25)
    commits = spark.createDataFrame(log, COMMITS)
    compact = changes.compact(changes.events(changes.read_commit_files(commits)))
    got = {r["path"]: (r["action"], r["commit_url"]) for r in compact.collect()}
    assert got == _replay(log)


def test_rename_splits_and_class_and_id_come_from_path(spark):
    log = [("c1", 0, "2026-01-01T00:00:00Z", "2026-01-01T00:00:00Z",
            [_f(PATHS[4], "renamed", prev=PATHS[0])])]
    compact = changes.compact(changes.events(changes.read_commit_files(spark.createDataFrame(log, COMMITS))))
    assert rows(compact, "path", "review_class", "id", "action") == [
        (PATHS[0], "github-reviewed", "GHSA-a", "delete"), (PATHS[4], "unreviewed", "GHSA-a", "update")]


def test_path_outside_review_classes_fails(spark):
    log = [("c1", 0, "2026-01-01T00:00:00Z", None, [_f("advisories/malware/GHSA-x.json", "added")])]
    compact = changes.compact(changes.events(changes.read_commit_files(spark.createDataFrame(log, COMMITS))))
    with pytest.raises(Exception, match="outside the review classes"):
        compact.collect()


def test_order_is_newest_first_with_later_listed_first_on_ties(spark):
    log = [("a", 0, "2026-01-02T00:00:00Z", None, []), ("b", 1, "2026-01-01T00:00:00Z", "2026-01-02T00:00:00Z", []),
           ("c", 2, None, None, []), ("d", 3, "2026-01-03T01:00:00+02:00", None, [])]
    ranked = changes.order_commits(spark.createDataFrame(log, COMMITS))
    assert rows(ranked, "rank", "commit_url") == [(1, "d"), (2, "b"), (3, "a")]
    assert rows(changes.undated_commits(spark.createDataFrame(log, COMMITS)), "commit_url") == [("c",)]


def test_apply_changes_survives_delete_then_add(spark):
    doc = '{"id":"GHSA-a","modified":"2026-01-05T00:00:00Z","database_specific":{"cwe_ids":[],"github_reviewed":true}}'
    patch = "@@ -0,0 +1,3 @@\n+" + doc[:20] + "\n+" + doc[20:]
    log = [("c1", 0, None, "2026-01-01T00:00:00Z", [_f(PATHS[0], "removed")]),
           ("c2", 1, None, "2026-01-02T00:00:00Z", [_f(PATHS[0], "added", patch=patch)]),
           ("c3", 2, None, "2026-01-02T00:00:00Z", [_f(PATHS[1], "removed")])]
    compact = changes.compact(changes.events(changes.read_commit_files(spark.createDataFrame(log, COMMITS))))
    stored = spark.createDataFrame(
        [("github-reviewed", "GHSA-a", None, None, "{}"), ("github-reviewed", "GHSA-b", None, None, "{}")],
        "review_class string, id string, published timestamp, modified timestamp, data string")
    applied = apply_compacted(stored, compact)
    assert rows(applied, "id", "origin") == [("GHSA-a", "patch")]
    assert applied.filter(F.col("data") == doc).count() == 1


def test_an_invalid_patch_stops_the_job_before_any_row_is_used(spark):
    compact = spark.createDataFrame(
        [("advisories/unreviewed/x/GHSA-x.json", "unreviewed", "GHSA-x", "add", "+{}")],
        "path string, review_class string, id string, action string, patch string",
    )
    with pytest.raises(ValueError, match="no patch or an invalid document"):
        patch_documents(compact)
