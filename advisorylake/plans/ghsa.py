"""GitHub advisory queries: the archive's two review classes and the REST feed.

Archive members are routed to a review class by path, checked against OSV
with GitHub's typed extension, and loaded as envelope rows. REST pages are
accepted or rejected whole; accepted advisories overwrite the stored row of
their class and id, the latest page copy winning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from advisorylake.functions.times import parse_rfc3339
from advisorylake.operators.checks import documents_once, stop_on_rows
from advisorylake.operators.dedupe import keep_first, keep_last
from advisorylake.operators.merge import upsert
from advisorylake.session import prepare, read_table, written
from advisorylake.sinks.tables import TableStore
from advisorylake.sources import archive, ghsa_api

DEFAULT_API_MARK = "2026-06-15T13:45:00Z"


def _members(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, data_dir, "ghsa_members")


def _pages(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, data_dir, "ghsa_pages")


def route_by_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive members of the two review classes, with class and id from the path."""
    return archive.route_by_review(_members(spark, data_dir)).select("path", "review_class", "id")


def validate_ghsa_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every routed member with its validity and every reason."""
    return archive.validate_ghsa(_members(spark, data_dir)).select("path", "review_class", "valid", "errors")


def read_ghsa_osv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid routed members with GitHub's typed review and weakness fields."""
    return archive.typed_ghsa(archive.validate_ghsa(_members(spark, data_dir)))


_CHECKS = ("path", "review_class", "valid", "errors", "digest", "too_long")


def checked_batch(members: DataFrame, columns: Sequence[str] = archive.ENVELOPE, fields: Sequence[Column] = ()) -> DataFrame:
    """Every routed member as an envelope row, or ``columns`` of it, with its path, class, validity and reasons.

    ``fields`` are further columns taken from the parsed ``doc``. Members are
    parsed and checked once and written. Raises when a document's id is longer
    than 19 characters.
    """
    too_long = F.char_length(archive.id_text(F.col("doc"))) > archive.GHSA_ID_LIMIT
    checked = archive.validate_ghsa(members).select(
        *archive.envelope_columns(archive.ghsa_document),
        *fields,
        "path",
        "review_class",
        "valid",
        "errors",
        archive.text_digest(),
        F.coalesce(too_long, F.lit(False)).alias("too_long"),
    )
    batch = written(checked.drop(*set(archive.ENVELOPE).difference(columns)), "ghsa-batch")
    stop_on_rows(batch.filter("too_long"), "GitHub archive load aborted: an id over 19 characters")
    return batch


def valid_rows(batch: DataFrame) -> DataFrame:
    """The stored rows of a checked batch, each document once; invalid members are skipped.

    Raises when different documents of one class share an id.
    """
    message = "GitHub archive load aborted: different documents of one class share an id"
    once = documents_once(batch.filter("valid"), ["review_class", "id"], "digest", message)
    return once.select("review_class", *[c for c in batch.columns if c not in _CHECKS])


def load_ghsa_repo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both review classes of the archive as envelope rows."""
    return valid_rows(checked_batch(_members(spark, data_dir)))


def _checked_pages(spark, data_dir) -> DataFrame:
    return ghsa_api.check_pages(_pages(spark, data_dir))


def api_advisories(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per advisory of every accepted REST page, with the parsed ``item``."""
    return ghsa_api.advisories(_checked_pages(spark, data_dir))


def read_ghsa_api(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per advisory of every accepted REST page."""
    return api_advisories(spark, data_dir).drop("item")


def ghsa_api_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """REST pages that fail strict parsing, with the first reason."""
    return ghsa_api.rejected_pages(_checked_pages(spark, data_dir))


def latest_api_rows(rows: DataFrame) -> DataFrame:
    """Per (class, id) the advisory copy last in page order, as envelope rows."""
    envelope = rows.select(
        F.col("review_type").alias("review_class"),
        F.col("ghsa_id").alias("id"),
        F.col("published_at").alias("published"),
        F.col("updated_at").alias("modified"),
        F.to_json("item").alias("data"),
        "page_no",
        "pos",
    )
    latest = keep_last(envelope, ["review_class", "id"], [F.col("page_no"), F.col("pos")])
    return latest.select("review_class", "id", "published", "modified", "data")


def live_table(review_class: str) -> str:
    """The stored table of one class's REST advisories, which backfills replace and syncs update."""
    return f"ghsa_api_{review_class}"


def overwrite_advisories(store: TableStore, review_class: str, rows: DataFrame) -> None:
    """Write the class's stored table with the advisories ``rows`` (``ghsa_api.advisories``) in place of their ids' rows.

    The last copy in page order counts, whatever its dates. ``written_by`` tells
    such rows from those of a backfill.
    """
    batch = latest_api_rows(rows).withColumn("written_by", F.lit("sync"))
    stored = store.read(live_table(review_class))
    table = batch if stored is None else upsert(stored, batch, keys=["review_class", "id"], checked=True)
    store.write(live_table(review_class), table)


def sync_ghsa_api(spark: SparkSession, data_dir: str) -> DataFrame:
    """One REST table per class after applying every accepted page in order."""
    return latest_api_rows(api_advisories(spark, data_dir))


def ghsa_modified_since_day(
    spark: SparkSession, data_dir: str, mark: str = DEFAULT_API_MARK, review_type: str = "reviewed"
) -> DataFrame:
    """One class's REST advisories updated on or after the UTC day of the mark."""
    day = F.date_trunc("day", F.to_timestamp(F.lit(mark)))
    # The class is a page column, so it is filtered before the pages are
    # checked and reaches the scan as a pushed filter.
    pages = _pages(spark, data_dir).filter(F.col("review_type") == review_type)
    rows = ghsa_api.advisories(ghsa_api.check_pages(pages))
    return rows.filter(F.col("updated_at") >= day).select("page_no", "pos", "ghsa_id", "updated_at")


def _severity(name: Column) -> Column:
    """The feeds' severity names as one scale: the archive says MODERATE where REST says medium."""
    lower = F.lower(name)
    return F.coalesce(F.when(lower == "moderate", "medium").otherwise(lower), F.lit("unknown"))


def compare_ghsa_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Advisories that only the archive or only the REST feed has, or whose dates or severity differ.

    An id in both classes of the archive counts as reviewed; of several REST
    copies the last in page order counts.
    """
    doc, item = F.col("doc"), F.col("item")
    in_archive = valid_rows(checked_batch(_members(spark, data_dir), ("id", "published", "modified"), [
        parse_rfc3339(F.try_variant_get(doc, "$.withdrawn", "string")).alias("withdrawn"),
        _severity(F.try_variant_get(doc, "$.database_specific.severity", "string")).alias("severity"),
    ]))
    reported = api_advisories(spark, data_dir).select(
        F.col("ghsa_id").alias("id"),
        F.col("published_at").alias("published"),
        F.col("updated_at").alias("modified"),
        parse_rfc3339(F.try_variant_get(item, "$.withdrawn_at", "string")).alias("withdrawn"),
        _severity(F.col("severity")).alias("severity"),
        "page_no",
        "pos",
    )
    a = keep_first(in_archive, ["id"], [F.col("review_class") != "github-reviewed"]).alias("a")
    b = keep_last(reported, ["id"], [F.col("page_no"), F.col("pos")]).alias("b")
    found_in = F.when(F.col("b.id").isNull(), "archive").when(F.col("a.id").isNull(), "api").otherwise("both")
    differing = F.array_compact(F.array(*[
        F.when(~F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")), c) for c in ("published", "modified", "withdrawn", "severity")
    ]))
    return a.join(b, F.col("a.id") == F.col("b.id"), "full_outer").select(
        F.coalesce("a.id", "b.id").alias("id"),
        found_in.alias("found_in"),
        F.when(found_in == "both", differing).otherwise(F.array().cast("array<string>")).alias("differences"),
        F.col("a.modified").alias("archive_modified"),
        F.col("b.modified").alias("api_modified"),
    ).filter((F.col("found_in") != "both") | (F.size("differences") > 0))


# DuckDB SQL (tables as views) stating the result of route_by_review.
ROUTE_BY_REVIEW_SQL = """
SELECT path,
       CASE WHEN starts_with(path, 'advisory-database-main/advisories/github-reviewed')
            THEN 'github-reviewed' ELSE 'unreviewed' END AS review_class,
       regexp_replace(regexp_extract(path, '[^/]*$'), '\\.json$', '') AS id
FROM ghsa_members
WHERE ends_with(path, '.json')
  AND (starts_with(path, 'advisory-database-main/advisories/github-reviewed')
       OR starts_with(path, 'advisory-database-main/advisories/unreviewed'))
"""
