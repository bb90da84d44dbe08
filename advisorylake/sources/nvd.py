"""NVD CVE API pages: split into elements, check each, quarantine the bad ones.

A page body is cut into its ``vulnerabilities`` entries, and each entry is
checked on its own, so a bad one never loses the rest of its page.
Unknown keys are ignored, as the NVD record type does; every declared field
must carry its JSON type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from advisorylake.functions.jsonrules import Arr, Bool, Num, Obj, Str, dflt, req, value_errors
from advisorylake.functions.text import json_items
from advisorylake.operators.checks import rows_where
from advisorylake.schemas import NVD_CVE

_LANG_TEXT = Obj({"lang": req(Str()), "value": req(Str())}, strict=False)

_CVSS_DATA = Obj(
    {
        "version": req(Str()),
        "vectorString": req(Str()),
        "baseScore": dflt(Num()),
        "baseSeverity": dflt(Str()),
        "accessVector": dflt(Str()),
        "accessComplexity": dflt(Str()),
        "authentication": dflt(Str()),
        "confidentialityImpact": dflt(Str()),
        "integrityImpact": dflt(Str()),
        "availabilityImpact": dflt(Str()),
        "attackVector": dflt(Str()),
        "attackComplexity": dflt(Str()),
        "privilegesRequired": dflt(Str()),
        "userInteraction": dflt(Str()),
        "scope": dflt(Str()),
    },
    strict=False,
)

_CVSS_V3 = Obj(
    {
        "source": req(Str()),
        "type": req(Str()),
        "cvssData": req(_CVSS_DATA),
        "exploitabilityScore": req(Num()),
        "impactScore": req(Num()),
    },
    strict=False,
)

_CVSS_V2 = Obj(
    {
        "source": req(Str()),
        "type": req(Str()),
        "cvssData": req(_CVSS_DATA),
        "baseSeverity": req(Str()),
        "exploitabilityScore": req(Num()),
        "impactScore": req(Num()),
        "acInsufInfo": req(Bool()),
        "obtainAllPrivilege": req(Bool()),
        "obtainUserPrivilege": req(Bool()),
        "obtainOtherPrivilege": req(Bool()),
        "userInteractionRequired": dflt(Bool()),
    },
    strict=False,
)

_CPE_MATCH = Obj(
    {
        "vulnerable": req(Bool()),
        "criteria": req(Str()),
        "matchCriteriaId": req(Str()),
        "versionStartExcluding": dflt(Str()),
        "versionStartIncluding": dflt(Str()),
        "versionEndIncluding": dflt(Str()),
        "versionEndExcluding": dflt(Str()),
    },
    strict=False,
)

_NODE = Obj(
    {"operator": req(Str()), "negate": req(Bool()), "cpeMatch": req(Arr(_CPE_MATCH))},
    strict=False,
)

# The NVD CVE record: required fields, defaulted lists and nested records.
NVD_SPEC = Obj(
    {
        "id": req(Str()),
        "published": req(Str()),
        "lastModified": req(Str()),
        "sourceIdentifier": req(Str()),
        "vulnStatus": req(Str()),
        "descriptions": req(Arr(_LANG_TEXT)),
        "metrics": req(
            Obj(
                {
                    "cvssMetricV2": dflt(Arr(_CVSS_V2)),
                    "cvssMetricV30": dflt(Arr(_CVSS_V3)),
                    "cvssMetricV31": dflt(Arr(_CVSS_V3)),
                },
                strict=False,
            )
        ),
        "weaknesses": dflt(
            Arr(Obj({"source": req(Str()), "type": req(Str()), "description": req(Arr(_LANG_TEXT))}, strict=False))
        ),
        "configurations": dflt(Arr(Obj({"operator": dflt(Str()), "nodes": req(Arr(_NODE))}, strict=False))),
        "references": req(
            Arr(Obj({"url": req(Str()), "source": req(Str()), "tags": dflt(Arr(Str()))}, strict=False))
        ),
    },
    strict=False,
)


def _text(v, path: str):
    got = F.variant_get(v, path, "variant")
    return F.when(F.schema_of_variant(got) == "STRING", F.try_variant_get(got, "$", "string"))


def _entries(body):
    """A page's entries (see ``json_items``); null if the body is not a JSON object with a list of them."""
    return json_items(F.col(body), "vulnerabilities")


def unread_pages(pages: DataFrame) -> DataFrame:
    """Pages without a readable list of entries, for a retry or an alert."""
    reason = F.when(F.try_parse_json("body").isNull(), "body: not parseable JSON").otherwise("body: no list of vulnerabilities")
    return pages.filter(_entries("body").isNull()).select("page_no", "fetched_at", reason.alias("reason"))


def nvd_elements(pages: DataFrame) -> DataFrame:
    """One row per entry of each page's ``vulnerabilities`` list.

    Columns: ``page_no``, ``pos`` (0-based), ``cve`` (the element's ``cve``
    value as VARIANT), ``id`` and ``last_modified`` (text, null unless a JSON
    string), ``errors`` (reasons, empty when valid) and ``valid``. An entry that
    does not parse alone, such as one with a repeated key, is invalid. Pages whose
    body is not JSON give no rows; ``unread_pages`` reports them.
    """
    entry, text = F.col("entry.value"), F.col("entry.text")
    with_cve = pages.select("page_no", F.posexplode(_entries("body")).alias("pos", "entry")).select(
        "page_no",
        F.col("pos").cast("int").alias("pos"),
        F.try_variant_get(entry, "$.cve", "variant").alias("cve"),
        F.when(entry.isNull(), F.from_json(text, "cve struct<id: string, lastModified: string>")["cve"]).alias("seen"),
        (entry.isNull() & text.isNotNull()).alias("unread"),
    )
    cve = F.col("cve")
    errors = F.when(F.col("unread"), F.array(F.lit("element: not parseable JSON"))).when(cve.isNull() | F.is_variant_null(cve), F.array(F.lit("cve: missing"))).otherwise(
        value_errors("cve", NVD_SPEC, "")
    )
    return with_cve.select(
        "page_no",
        "pos",
        "cve",
        F.coalesce(_text(cve, "$.id"), "seen.id").alias("id"),
        F.coalesce(_text(cve, "$.lastModified"), "seen.lastModified").alias("last_modified"),
        errors.alias("errors"),
    ).withColumn("valid", F.size("errors") == 0)


def read_nvd(pages: DataFrame) -> DataFrame:
    """Element index: page, position, id, last modified text, validity and reason."""
    return nvd_elements(pages).select(
        "page_no",
        "pos",
        "id",
        "last_modified",
        "valid",
        F.when(~F.col("valid"), F.array_join("errors", "; ")).alias("error"),
    )


def valid_cves(pages: DataFrame) -> DataFrame:
    """Valid elements with the record read into typed columns under ``cve``."""
    elements = nvd_elements(pages).select("page_no", "pos", "id", "cve", "valid")
    return rows_where(elements, "valid").select(
        "page_no", "pos", "id", F.try_variant_get("cve", "$", NVD_CVE).alias("cve")
    )


def quarantine(pages: DataFrame) -> DataFrame:
    """Rejected elements with page, position and every reason."""
    elements = nvd_elements(pages).select("page_no", "pos", "id", "errors", "valid")
    return rows_where(elements, "valid", keep=False).select("page_no", "pos", "id", "errors")


def quarantine_summary(pages: DataFrame) -> DataFrame:
    """One row per page with rejected entries, or that can't be read, with every reason."""
    element = F.struct("pos", "id", F.array_join("errors", "; ").alias("reason"))
    per_page = nvd_elements(pages).groupBy("page_no").agg(
        F.count(F.lit(1)).alias("n_elements"), F.array_sort(F.collect_list(F.when(~F.col("valid"), element))).alias("bad")
    )
    rejected = per_page.filter(F.size("bad") > 0).join(pages.select("page_no", "fetched_at"), "page_no").select(
        "page_no", "fetched_at", F.lit(True).alias("readable"), "n_elements", F.size("bad").cast("bigint").alias("n_rejected"),
        F.col("bad.pos").alias("rejected_pos"), F.col("bad.id").alias("rejected_ids"), F.col("bad.reason").alias("reasons"),
    )
    none = F.lit(None).cast("bigint")
    unread = unread_pages(pages).select(
        "page_no", "fetched_at", F.lit(False).alias("readable"), none.alias("n_elements"), none.alias("n_rejected"),
        F.array().cast("array<int>").alias("rejected_pos"), F.array().cast("array<string>").alias("rejected_ids"),
        F.array("reason").alias("reasons"),
    )
    return rejected.unionByName(unread)
