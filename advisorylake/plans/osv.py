"""OSV archive, store and refresh queries over landed feed tables.

The archive batch is validated as a whole before it may replace or merge into
the stored table; the refresh plan compares the sitemap manifest with the
store and locates each advisory's JSON through its fetched page.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from advisorylake.functions.text import without_trailing_slash
from advisorylake.functions.times import rfc3339_utc_sql
from advisorylake.operators import freshness, merge
from advisorylake.operators.checks import documents_once, stop_on_rows
from advisorylake.operators.dedupe import keep_first, keep_last
from advisorylake.session import new_work_dir, prepare, read_table, written
from advisorylake.sinks.envelope_csv import read_envelope_csv, write_envelope_csv
from advisorylake.sources import archive, pages, sitemaps

# The feed mark the refresh queries start from.
DEFAULT_MARK = "2026-06-01T00:00:00Z"
EPOCH = "1970-01-01T00:00:00Z"


def _members(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, data_dir, "osv_members")


def _store(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, data_dir, "advisory_store")


def validate_osv_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ``.json`` archive member with its validity and every error reason."""
    return archive.validate_osv(_members(spark, data_dir)).select("path", "valid", "errors")


def read_osv_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid OSV archive members as typed advisory rows."""
    return archive.typed_osv(archive.validate_osv(_members(spark, data_dir)))


def osv_batch(members: DataFrame, columns: Sequence[str] = archive.ENVELOPE) -> DataFrame:
    """The archive as envelope rows, or only some ``columns`` of them with the id; raises on any invalid member, or on an id that different documents share.

    Members with the same text are one document. Members are parsed and checked
    once, and the batch is tested as written, before any of its rows are used.
    """
    checked = archive.validate_osv(members).select("valid", archive.text_digest(), *archive.envelope_columns())
    batch = written(checked.select("valid", "digest", *columns), "osv-batch")
    stop_on_rows(batch.filter("not valid"), "OSV archive load aborted: an invalid member")
    once = documents_once(batch, ["id"], "digest", "OSV archive load aborted: different documents share an id")
    return once.select(*columns)


def load_osv(spark: SparkSession, data_dir: str) -> DataFrame:
    """The OSV table a full load writes: every archive document as an envelope row."""
    return osv_batch(_members(spark, data_dir))


def load_osv_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored table after merging the archive, newer copies only."""
    # load_osv already fails on a repeated id, so the merge need not check again.
    return merge.upsert_if_newer(_store(spark, data_dir), load_osv(spark, data_dir), origin=True, checked=True)


def osv_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored table after overwriting it with every archive advisory."""
    return merge.upsert(_store(spark, data_dir), load_osv(spark, data_dir), origin=True, checked=True)


def append_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive ids that would fail an insert-only append: already stored or repeated."""
    batch = read_osv_archive(spark, data_dir).select("id")
    counts = batch.groupBy("id").agg((F.count(F.lit(1)) > 1).alias("repeated"))
    stored = _store(spark, data_dir).select("id", F.lit(True).alias("stored"))
    joined = counts.join(stored, "id", "left").select(
        "id", F.coalesce("stored", F.lit(False)).alias("stored"), "repeated"
    )
    return joined.filter(F.col("stored") | F.col("repeated"))


def reconcile_upsert_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch, inserted, replaced, kept, untouched and result rows of both merges."""
    return merge.merge_counts(_store(spark, data_dir), load_osv(spark, data_dir))


def osv_id_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive documents whose id is longer than its feed allows, in characters."""
    osv = archive.json_members(_members(spark, data_dir)).select(
        F.lit("osv").alias("archive"), "path", "text", F.lit(archive.OSV_ID_LIMIT).alias("limit")
    )
    ghsa = archive.route_by_review(read_table(spark, data_dir, "ghsa_members")).select(
        F.lit("ghsa").alias("archive"), "path", "text", F.lit(archive.GHSA_ID_LIMIT).alias("limit")
    )
    docs = osv.unionByName(ghsa)
    doc = F.try_parse_json("text")
    id_value = F.variant_get(doc, "$.id", "variant")
    with_id = docs.select(
        "archive",
        "path",
        "limit",
        F.when(F.schema_of_variant(id_value) == "STRING", F.try_variant_get(id_value, "$", "string")).alias("id"),
    ).filter(F.col("id").isNotNull())
    return with_id.select("archive", "path", "id", F.char_length("id").alias("n_chars")).where(
        F.col("n_chars") > with_id["limit"]
    )


def envelope_csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """The OSV envelope table written as headerless CSV and read back fail-fast."""
    path = os.path.join(new_work_dir(spark, "envelope-csv"), "osv")
    write_envelope_csv(load_osv(spark, data_dir), path)
    return read_envelope_csv(spark, path)


def sitemaps_changed(spark: SparkSession, data_dir: str, mark: str = DEFAULT_MARK) -> DataFrame:
    """Ecosystem sitemaps changed strictly after the mark."""
    prepare(spark)
    return sitemaps.sitemaps_changed(read_table(spark, data_dir, "sitemap_index"), mark)


def manifest_at(spark: SparkSession, data_dir: str, mark: str) -> DataFrame:
    changed = sitemaps_changed(spark, data_dir, mark)
    return sitemaps.manifest(read_table(spark, data_dir, "sitemap_urls"), changed, mark)


def osv_manifest(spark: SparkSession, data_dir: str, mark: str = DEFAULT_MARK) -> DataFrame:
    """Advisories changed since the mark, one per id, the last listed winning."""
    return manifest_at(spark, data_dir, mark)


def classify_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every manifest advisory since the epoch labelled missing, more recent or up to date."""
    classified = freshness.classify(manifest_at(spark, data_dir, EPOCH), _store(spark, data_dir))
    return classified.select("id", "status")


def freshness_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Manifest advisories per freshness status, all three statuses present."""
    return freshness.count_by_status(spark, classify_freshness(spark, data_dir))


def extract_json_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each fetched advisory page's JSON data link, or an error flag."""
    prepare(spark)
    return pages.extract_json_links(read_table(spark, data_dir, "advisory_pages"))


def loaded_store(store: DataFrame) -> DataFrame:
    """``store``, which a refresh needs; raises when it holds nothing yet."""
    if store.isEmpty():
        raise ValueError("OSV refresh needs a full load first: the store is empty")
    return store


def refresh_plan(manifest: DataFrame, store: DataFrame, fetched_pages: DataFrame) -> DataFrame:
    """Missing and stale manifest ids with their page's JSON link; fails when the store is empty.

    Only the pages of planned advisories are parsed.
    """
    classified = freshness.classify(manifest, loaded_store(store))
    todo = classified.filter(F.col("status") != freshness.CURRENT).select(
        "id",
        "loc",
        F.when(F.col("status") == freshness.MISSING, F.lit("missing")).otherwise(F.lit("stale")).alias("status"),
    )
    page_key = without_trailing_slash(F.col("url"))
    asked = fetched_pages.join(todo.select(without_trailing_slash(F.col("loc")).alias("asked")), page_key == F.col("asked"), "left_semi")
    by_url = keep_first(
        pages.extract_json_links(asked).select(page_key.alias("page_key"), "url", "json_url", "error"),
        ["page_key"],
        [F.col("url")],
    )
    return todo.join(by_url, without_trailing_slash(todo["loc"]) == by_url["page_key"], "left").select(
        "id", "loc", "status", F.when(~F.col("error"), F.col("json_url")).alias("json_url")
    )


def sync_osv(spark: SparkSession, data_dir: str, mark: str = DEFAULT_MARK) -> DataFrame:
    """The refresh plan since the mark: ids to fetch, why, and where their JSON lies."""
    return refresh_plan(
        manifest_at(spark, data_dir, mark), _store(spark, data_dir), read_table(spark, data_dir, "advisory_pages")
    )


def due(manifest: DataFrame, store: DataFrame) -> DataFrame:
    """``id`` and ``loc`` of the manifest's advisories that are missing from the store or newer than it."""
    return freshness.classify(manifest, store).filter(F.col("status") != freshness.CURRENT).select("id", "loc")


def fetched_documents(fetches: DataFrame) -> DataFrame:
    """Envelope rows of the valid OSV documents among fetched bodies, with ``page`` and ``fetch_no``.

    ``page`` is the address asked for. Of the documents with one id from one page, the one fetched last counts.
    """
    bodies = fetches.select(without_trailing_slash(F.col("url")).alias("page"), "fetch_no", F.col("body").alias("text"))
    checked = archive.check_documents(bodies, archive.OSV_SPEC, archive.OSV_ID_LIMIT)
    return latest_fetched(archive.envelope(checked, keep=["page", "fetch_no"]))


def latest_fetched(documents: DataFrame) -> DataFrame:
    return keep_last(documents, ["page", "id"], [F.col("fetch_no")])


def with_page(planned: DataFrame) -> DataFrame:
    """Planned advisories (id, loc) with the ``page`` that fetches for them name."""
    return planned.select("id", without_trailing_slash(F.col("loc")).alias("page"))


def planned_documents(planned: DataFrame, documents: DataFrame) -> DataFrame:
    """Envelope rows of the planned advisories: the document with their id from their page (``fetched_documents``)."""
    return documents.join(with_page(planned), ["page", "id"], "left_semi").select(*archive.ENVELOPE)


def asked_documents(planned: DataFrame, fetches: DataFrame) -> DataFrame:
    """``planned_documents`` straight from all fetches; only those for planned pages are parsed."""
    asked = fetches.join(with_page(planned), without_trailing_slash(F.col("url")) == F.col("page"), "left_semi")
    return planned_documents(planned, fetched_documents(asked))


def refreshed_store(store: DataFrame, planned: DataFrame, documents: DataFrame) -> DataFrame:
    """The store with the fetched documents, and each row's origin: fetched, outstanding or stored."""
    waiting = planned.select("id", F.lit("outstanding").alias("origin"))
    kept = store.join(documents.select("id"), "id", "left_anti").join(waiting, "id", "left").select(
        "id", "published", "modified", "data", F.coalesce("origin", F.lit("stored")).alias("origin")
    )
    return documents.withColumn("origin", F.lit("fetched")).unionByName(kept)


def refresh_osv(spark: SparkSession, data_dir: str, mark: str = DEFAULT_MARK) -> DataFrame:
    """The stored table after a refresh since the mark; a failed fetch keeps the stored row."""
    store = loaded_store(_store(spark, data_dir))
    planned = written(due(manifest_at(spark, data_dir, mark), store), "osv-plan")
    documents = written(asked_documents(planned, read_table(spark, data_dir, "osv_fetches")), "osv-documents")
    return refreshed_store(store, planned, documents)


def delete_stale_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored table without the advisories the refresh plan marks stale."""
    stale = sync_osv(spark, data_dir).filter(F.col("status") == "stale").select("id")
    return merge.delete_by_key(_store(spark, data_dir).select("id", "published", "modified"), stale)


def _clean_loc_sql(text: str) -> str:
    out = f"regexp_replace({text}, '^\\s+|\\s+$', '', 'g')"
    for entity, char in [("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&apos;", "''"), ("&amp;", "&")]:
        out = f"replace({out}, '{entity}', '{char}')"
    return out


def _lastmod_sql(text: str) -> str:
    trimmed = f"regexp_replace({text}, '^\\s+|\\s+$', '', 'g')"
    return (
        f"CASE WHEN {text} IS NULL OR {trimmed} = '' THEN TIMESTAMP '1970-01-01 00:00:00' "
        f"ELSE {rfc3339_utc_sql(trimmed)} END"
    )


def _sitemaps_changed_sql(mark: str) -> str:
    return f"""
SELECT * FROM (SELECT {_clean_loc_sql('loc')} AS loc, {_lastmod_sql('lastmod')} AS lastmod FROM sitemap_index)
WHERE lastmod > TIMESTAMP '{mark}'
"""


def _manifest_sql(mark: str) -> str:
    return f"""
SELECT id, loc, lastmod FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY pos DESC) AS rn FROM (
    SELECT pos, list_extract(list_filter(string_split({_clean_loc_sql('loc')}, '/'), lambda x: x <> ''), -1) AS id,
           {_clean_loc_sql('loc')} AS loc, {_lastmod_sql('lastmod')} AS lastmod
    FROM sitemap_urls
    WHERE sitemap_loc IN (SELECT loc FROM ({_sitemaps_changed_sql(mark)}))
  ) WHERE id IS NOT NULL AND lastmod > TIMESTAMP '{mark}'
) WHERE rn = 1
"""


# DuckDB SQL (tables as views) stating the result of sitemaps_changed at the default mark.
SITEMAPS_CHANGED_SQL = _sitemaps_changed_sql("2026-06-01 00:00:00")

# DuckDB SQL stating the result of osv_manifest at the default mark.
OSV_MANIFEST_SQL = _manifest_sql("2026-06-01 00:00:00")

# DuckDB SQL stating the result of classify_freshness: the manifest since the epoch against the store.
CLASSIFY_FRESHNESS_SQL = f"""
SELECT m.id,
       CASE WHEN s.id IS NULL THEN 'Entry does not exist'
            WHEN m.lastmod > timezone('UTC', s.modified) THEN 'Input is more recent'
            ELSE 'Entry exists but is up-to-date' END AS status
FROM ({_manifest_sql("1970-01-01 00:00:00")}) m LEFT JOIN advisory_store s ON m.id = s.id
"""

# DuckDB SQL stating the result of freshness_counts.
FRESHNESS_COUNTS_SQL = f"""
SELECT s.status, coalesce(n, 0) AS n
FROM (VALUES ('Entry does not exist'), ('Input is more recent'), ('Entry exists but is up-to-date')) AS s(status)
LEFT JOIN (SELECT status, count(*) AS n FROM ({CLASSIFY_FRESHNESS_SQL}) GROUP BY status) c USING (status)
"""

# DuckDB SQL (tables as views) stating the result of osv_id_length: string ids longer than their feed allows.
OSV_ID_LENGTH_SQL = """
SELECT archive, path, id, CAST(length(id) AS INTEGER) AS n_chars FROM (
  SELECT 'osv' AS archive, path, text, 48 AS id_limit FROM osv_members WHERE ends_with(path, '.json')
  UNION ALL
  SELECT 'ghsa', path, text, 19 FROM ghsa_members
  WHERE ends_with(path, '.json')
    AND (starts_with(path, 'advisory-database-main/advisories/github-reviewed')
         OR starts_with(path, 'advisory-database-main/advisories/unreviewed'))
) m, LATERAL (SELECT CASE WHEN json_valid(text) AND json_type(text, '$.id') = 'VARCHAR'
                          THEN json_extract_string(text, '$.id') END AS id)
WHERE id IS NOT NULL AND length(id) > id_limit
"""
