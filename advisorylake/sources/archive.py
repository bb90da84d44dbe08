"""Advisory archive members: OSV documents and GitHub's OSV extension.

Members are ``(path, text)`` rows, either landed as a table or read from a ZIP
archive with ``read_zip_members``. Only ``.json`` members are documents. Each
text is parsed once into a VARIANT and checked against the OSV schema: unknown
keys are rejected at every typed level, free-form ``database_specific`` and
``ecosystem_specific`` may hold anything, and times must be RFC 3339 with a
zone.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from advisorylake.functions.jsonrules import (
    Any,
    Arr,
    Bool,
    Enum,
    Obj,
    OneKey,
    Str,
    Time,
    document_errors,
    opt,
    req,
)
from advisorylake.functions.text import id_from_path
from advisorylake.functions.times import parse_rfc3339
from advisorylake.operators.checks import rows_where

# Longest id each archive accepts, in characters.
OSV_ID_LIMIT = 48
GHSA_ID_LIMIT = 19

# Columns of a stored archive document.
ENVELOPE = ["id", "published", "modified", "data"]

# Path prefixes of the two GitHub review classes inside the archive.
GHSA_PREFIXES = [
    ("advisory-database-main/advisories/github-reviewed", "github-reviewed"),
    ("advisory-database-main/advisories/unreviewed", "unreviewed"),
]

# Closed value lists of the OSV schema.
SEVERITY_TYPES = ("CVSS_V2", "CVSS_V3", "CVSS_V4", "Ubuntu")
RANGE_TYPES = ("GIT", "SEMVER", "ECOSYSTEM")
REFERENCE_TYPES = (
    "ADVISORY", "ARTICLE", "DETECTION", "DISCUSSION", "REPORT", "FIX",
    "INTRODUCED", "GIT", "PACKAGE", "EVIDENCE", "WEB",
)
CREDIT_TYPES = (
    "FINDER", "REPORTER", "ANALYST", "COORDINATOR", "REMEDIATION_DEVELOPER",
    "REMEDIATION_REVIEWER", "REMEDIATION_VERIFIER", "TOOL", "SPONSOR", "OTHER",
)
# GitHub's severity words in its OSV extension.
GHSA_SEVERITIES = ("UNKNOWN", "LOW", "MODERATE", "HIGH", "CRITICAL")

_SEVERITY = Obj({"type": req(Enum(SEVERITY_TYPES)), "score": req(Str())})
_PACKAGE = Obj({"ecosystem": req(Str()), "name": req(Str()), "purl": opt(Str())})
_EVENT = OneKey(("introduced", "fixed", "last_affected", "limit"))
_RANGE = Obj(
    {
        "type": req(Enum(RANGE_TYPES)),
        "repo": opt(Str()),
        "events": req(Arr(_EVENT)),
        "database_specific": opt(Any()),
    }
)
_AFFECTED = Obj(
    {
        "package": opt(_PACKAGE),
        "severity": opt(Arr(_SEVERITY)),
        "ranges": opt(Arr(_RANGE)),
        "versions": opt(Arr(Str())),
        "ecosystem_specific": opt(Any()),
        "database_specific": opt(Any()),
    }
)
_REFERENCE = Obj({"type": req(Enum(REFERENCE_TYPES)), "url": opt(Str())})
_CREDIT = Obj({"name": req(Str()), "contact": opt(Arr(Str())), "type": opt(Enum(CREDIT_TYPES))})


def osv_spec(database_specific) -> Obj:
    """The OSV document shape with a given top-level ``database_specific`` shape."""
    return Obj(
        {
            "schema_version": opt(Str()),
            "id": req(Str()),
            "modified": req(Time()),
            "published": opt(Time()),
            "withdrawn": opt(Time()),
            "aliases": opt(Arr(Str())),
            "related": opt(Arr(Str())),
            "upstream": opt(Arr(Str())),
            "summary": opt(Str()),
            "details": opt(Str()),
            "severity": opt(Arr(_SEVERITY)),
            "affected": opt(Arr(_AFFECTED)),
            "references": opt(Arr(_REFERENCE)),
            "credits": opt(Arr(_CREDIT)),
            "database_specific": opt(database_specific),
        }
    )


OSV_SPEC = osv_spec(Any())

# GitHub's typed top-level extension; other keys are allowed and dropped.
GHSA_SPECIFIC_KEYS = [
    "cwe_ids",
    "severity",
    "github_reviewed",
    "github_reviewed_at",
    "nvd_published_at",
    "last_known_affected_version_range",
]
GHSA_SPEC = osv_spec(
    Obj(
        {
            "cwe_ids": req(Arr(Str())),
            "severity": opt(Enum(GHSA_SEVERITIES)),
            "github_reviewed": req(Bool()),
            "github_reviewed_at": opt(Time()),
            "nvd_published_at": opt(Time()),
            "last_known_affected_version_range": opt(Str()),
        },
        strict=False,
    )
)


def id_text(doc: Column) -> Column:
    """The document's id; null unless it is text."""
    got = F.variant_get(doc, "$.id", "variant")
    return F.when(F.schema_of_variant(got) == "STRING", F.try_variant_get(got, "$", "string"))


def text_digest() -> Column:
    """``digest``: equal for members with the same text only."""
    return F.sha2("text", 256).alias("digest")


def check_documents(members: DataFrame, spec: Obj, id_limit: int) -> DataFrame:
    """Add ``doc`` (VARIANT), ``errors`` and ``valid`` to members with a ``text`` column.

    The id-length rule counts characters, not bytes.
    """
    doc = F.try_parse_json("text")
    parsed = members.withColumn("doc", doc)
    doc_id = id_text(F.col("doc"))
    too_long = F.when(
        F.char_length(doc_id) > id_limit, F.array(F.lit(f"id: longer than {id_limit} characters"))
    ).otherwise(F.array().cast("array<string>"))
    errors = F.concat(document_errors("doc", spec), too_long)
    return parsed.withColumn("errors", errors).withColumn("valid", F.size("errors") == 0)


def json_members(members: DataFrame) -> DataFrame:
    """Members whose path ends with ``.json`` (case-sensitive)."""
    return members.filter(F.col("path").endswith(".json"))


def validate_osv(members: DataFrame) -> DataFrame:
    """Every ``.json`` member with ``doc``, ``errors`` and ``valid``."""
    return check_documents(json_members(members), OSV_SPEC, OSV_ID_LIMIT)


def typed_osv(checked: DataFrame) -> DataFrame:
    """Typed advisory columns of valid checked members."""
    doc = F.col("doc")
    return rows_where(checked.drop("text", "errors"), "valid").select(
        "path",
        F.try_variant_get(doc, "$.id", "string").alias("id"),
        parse_rfc3339(F.try_variant_get(doc, "$.modified", "string")).alias("modified"),
        parse_rfc3339(F.try_variant_get(doc, "$.published", "string")).alias("published"),
        parse_rfc3339(F.try_variant_get(doc, "$.withdrawn", "string")).alias("withdrawn"),
        F.coalesce(F.try_variant_get(doc, "$.aliases", "array<string>"), F.array().cast("array<string>")).alias(
            "aliases"
        ),
        F.coalesce(F.size(F.try_variant_get(doc, "$.affected", "array<variant>")), F.lit(0)).alias("n_affected"),
    )


def envelope_columns(document: Callable[[Column], Column] = F.to_json) -> list[Column]:
    """id, published (else modified), modified and data from the parsed ``doc``.

    ``data`` is the document as compact JSON text; the published fallback
    does not alter it.
    """
    doc = F.col("doc")
    modified = parse_rfc3339(F.try_variant_get(doc, "$.modified", "string"))
    published = parse_rfc3339(F.try_variant_get(doc, "$.published", "string"))
    return [
        F.try_variant_get(doc, "$.id", "string").alias("id"),
        F.coalesce(published, modified).alias("published"),
        modified.alias("modified"),
        document(doc).alias("data"),
    ]


def envelope(
    checked: DataFrame, keep: Sequence[str] = (), document: Callable[[Column], Column] = F.to_json
) -> DataFrame:
    """Envelope rows of valid checked members, after the columns to ``keep``."""
    return rows_where(checked.drop("text", "errors"), "valid").select(*keep, *envelope_columns(document))


def route_by_review(members: DataFrame) -> DataFrame:
    """GitHub archive members under a review-class prefix, with ``review_class`` and ``id``."""
    path = F.col("path")
    review_class = F.lit(None).cast("string")
    for prefix, name in reversed(GHSA_PREFIXES):
        review_class = F.when(path.startswith(prefix), F.lit(name)).otherwise(review_class)
    routed = json_members(members).withColumn("review_class", review_class).filter(F.col("review_class").isNotNull())
    return routed.withColumn("id", id_from_path(path))


def validate_ghsa(members: DataFrame) -> DataFrame:
    """Routed GitHub members with ``doc``, ``errors`` and ``valid``."""
    return check_documents(route_by_review(members).drop("id"), GHSA_SPEC, GHSA_ID_LIMIT)


def ghsa_document(doc: Column) -> Column:
    """The document with ``database_specific`` reduced to GitHub's six known keys."""
    spec = F.variant_get(doc, "$.database_specific", "variant")
    reduced = F.to_variant_object(
        F.struct(*[F.variant_get(spec, f"$.{k}", "variant").alias(k) for k in GHSA_SPECIFIC_KEYS])
    )
    as_map = F.try_variant_get(doc, "$", "map<string,variant>")
    replaced = F.map_concat(
        F.map_filter(as_map, lambda k, v: k != "database_specific"),
        F.create_map(F.lit("database_specific"), reduced),
    )
    keep_spec = spec.isNotNull() & ~F.is_variant_null(spec)
    return F.when(keep_spec, F.to_json(replaced)).otherwise(F.to_json(doc))


def typed_ghsa(checked: DataFrame) -> DataFrame:
    """Typed GitHub review and weakness fields of valid checked members."""
    doc = F.col("doc")
    spec = F.variant_get(doc, "$.database_specific", "variant")
    return rows_where(checked.drop("text", "errors"), "valid").select(
        "review_class",
        F.try_variant_get(doc, "$.id", "string").alias("id"),
        F.coalesce(F.try_variant_get(spec, "$.cwe_ids", "array<string>"), F.array().cast("array<string>")).alias(
            "cwe_ids"
        ),
        F.try_variant_get(spec, "$.severity", "string").alias("severity"),
        F.coalesce(F.try_variant_get(spec, "$.github_reviewed", "boolean"), F.lit(False)).alias("github_reviewed"),
        parse_rfc3339(F.try_variant_get(spec, "$.github_reviewed_at", "string")).alias("github_reviewed_at"),
        parse_rfc3339(F.try_variant_get(spec, "$.nvd_published_at", "string")).alias("nvd_published_at"),
    )
