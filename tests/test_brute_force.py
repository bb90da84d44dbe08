"""Queries recomputed in plain Python from the landed sf0.01 tables and compared row for row."""

from __future__ import annotations

import datetime as dt
import json
import os
import re

import pyarrow.parquet as pq
import pytest

from advisorylake.plans import changes, ghsa, nvd, osv
from advisorylake.sources import pages


@pytest.fixture(scope="module")
def mid_dir(data_root):
    return os.path.join(data_root, "sf0.01")


def _table(folder, name):
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


def _utc(text):
    try:
        parsed = dt.datetime.fromisoformat(text.strip())
    except (AttributeError, ValueError):
        return None
    if parsed.tzinfo is not None:
        parsed = parsed.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return parsed


def test_refresh_plan(spark, mid_dir):
    manifest = {r["id"]: r["loc"] for r in osv.osv_manifest(spark, mid_dir).collect()}
    lastmod = {r["id"]: r["lastmod"] for r in osv.osv_manifest(spark, mid_dir).collect()}
    stored = {r["id"]: r["modified"].replace(tzinfo=None) for r in _table(mid_dir, "advisory_store")}
    links = {}
    for page in sorted(_table(mid_dir, "advisory_pages"), key=lambda p: p["url"]):
        links.setdefault(page["url"].rstrip("/") if page["url"].endswith("/") else page["url"], pages.find_json_link(page["html"]))
    expected = set()
    for pid, loc in manifest.items():
        if pid not in stored:
            status = "missing"
        elif lastmod[pid] > stored[pid]:
            status = "stale"
        else:
            continue
        key = loc[:-1] if loc.endswith("/") else loc
        expected.add((pid, loc, status, links.get(key)))
    got = {(r["id"], r["loc"], r["status"], r["json_url"]) for r in osv.sync_osv(spark, mid_dir).collect()}
    assert got == expected


def test_documents_from_patches(spark, mid_dir):
    adds = {}
    compact = {r["path"]: r for r in changes.compact_changes(spark, mid_dir).collect()}
    files = {}
    for commit in _table(mid_dir, "repo_commits"):
        for pos, f in enumerate(commit["files"]):
            files[(commit["commit_url"], f["filename"])] = f["patch"]
    for path, row in compact.items():
        if row["action"] == "add":
            patch = files[(row["commit_url"], path)]
            text = re.search(r"\{.*\}", patch, re.S).group(0).replace("\n+", "")
            doc = json.loads(text)
            modified = _utc(doc["modified"])
            published = _utc(doc["published"]) if doc.get("published") else modified
            adds[path] = (row["review_class"], doc["id"], published, modified, text)
    got = {r["path"]: (r["review_class"], r["id"], r["published"], r["modified"], r["document"])
           for r in changes.documents_from_patches(spark, mid_dir).collect()}
    assert got == adds


def test_windows_and_time_ranges(spark, mid_dir):
    table = nvd.sync_nvd(spark, mid_dir).select("id", "published").collect()
    start, end = dt.datetime(2016, 1, 1), dt.datetime(2027, 1, 1)
    counts = {}
    for r in table:
        ts = _utc(r["published"])
        if ts is not None and start <= ts < end:
            counts[(ts - start).days // 120] = counts.get((ts - start).days // 120, 0) + 1
    windows = {r["window_no"]: r["n_cves"] for r in nvd.backfill_windows(spark, mid_dir).collect()}
    assert len(windows) == -(-(end - start).days // 120)
    assert {k: v for k, v in windows.items() if v} == counts
    lo, hi = dt.datetime(2024, 1, 1), dt.datetime(2024, 12, 31, 23, 59, 59, 999000)
    expected = {(r["id"], _utc(r["published"])) for r in table if _utc(r["published"]) and lo <= _utc(r["published"]) <= hi}
    assert {(r["id"], r["published"]) for r in nvd.cves_in_time_range(spark, mid_dir).collect()} == expected
    flat = nvd.flatten_cve(spark, mid_dir).select("page_no", "pos", "last_modified").collect()
    lo, hi = dt.datetime(2026, 10, 1), dt.datetime(2026, 12, 31)
    expected = {(r["page_no"], r["pos"]) for r in flat if _utc(r["last_modified"]) and lo <= _utc(r["last_modified"]) <= hi}
    assert {(r["page_no"], r["pos"]) for r in nvd.cves_modified_in_range(spark, mid_dir).collect()} == expected


def test_first_records_duplicates_and_scores(spark, mid_dir):
    from advisorylake.functions.text import DECIMAL_TEXT

    valid = [(r["page_no"], r["pos"], r["id"], r["last_modified"])
             for r in nvd.read_nvd(spark, mid_dir).filter("valid").collect()]
    first, counts = {}, {}
    for page_no, pos, cid, modified in sorted(valid):
        first.setdefault(cid, (cid, page_no, pos, modified))
        counts[cid] = counts.get(cid, 0) + 1
    got_first = {r["id"]: (r["id"], r["page_no"], r["pos"], r["last_modified"]) for r in nvd.first_cve_records(spark, mid_dir).collect()}
    assert got_first == first
    got_dups = {r["id"]: r["n_rows"] for r in nvd.duplicate_cve_ids(spark, mid_dir).collect()}
    assert got_dups == {k: v for k, v in counts.items() if v > 1}
    latest = {}
    for resp in sorted(_table(mid_dir, "epss_responses"), key=lambda r: r["response_no"]):
        try:
            body = json.loads(resp["body"])
        except ValueError:
            continue
        if not isinstance(body, dict) or not isinstance(body.get("data"), list):
            continue
        for item in body["data"]:
            if isinstance(item, dict) and isinstance(item.get("cve"), str):
                latest[item["cve"]] = item.get("epss")

    def score(text):
        if isinstance(text, str) and re.fullmatch(DECIMAL_TEXT.strip("^$"), text):
            return float(text)
        return 0.0

    expected = {cid: score(latest.get(cid)) for cid in counts}
    got = {r["id"]: r["epss_score"] for r in nvd.cve_epss(spark, mid_dir).collect()}
    assert got == expected


def test_archive_merges_and_conflicts(spark, mid_dir):
    batch = {r["id"]: (r["published"], r["modified"], r["data"]) for r in osv.load_osv(spark, mid_dir).collect()}
    stored = {r["id"]: (r["published"].replace(tzinfo=None), r["modified"].replace(tzinfo=None), r["data"])
              for r in _table(mid_dir, "advisory_store")}
    upsert = {k: v + ("stored",) for k, v in stored.items()}
    upsert.update({k: v + ("archive",) for k, v in batch.items()})
    newer = {k: v + ("stored",) for k, v in stored.items()}
    for k, v in batch.items():
        if k not in stored or stored[k][1] < v[1]:
            newer[k] = v + ("archive",)

    def got(df):
        return {r["id"]: (r["published"], r["modified"], r["data"], r["origin"]) for r in df.collect()}

    assert got(osv.osv_upsert(spark, mid_dir)) == upsert
    assert got(osv.load_osv_merge(spark, mid_dir)) == newer
    ids = [r["id"] for r in osv.read_osv_archive(spark, mid_dir).select("id").collect()]
    expected = {(i, i in stored, ids.count(i) > 1) for i in set(ids) if i in stored or ids.count(i) > 1}
    assert {(r["id"], r["stored"], r["repeated"]) for r in osv.append_conflicts(spark, mid_dir).collect()} == expected


def test_rest_sync_keeps_the_last_copy(spark, mid_dir):
    accepted = {r["page_no"] for r in ghsa.read_ghsa_api(spark, mid_dir).select("page_no").collect()}
    expected = {}
    for page in sorted(_table(mid_dir, "ghsa_pages"), key=lambda p: p["page_no"]):
        if page["page_no"] not in accepted:
            continue
        for item in json.loads(page["body"]):
            expected[(page["review_type"], item["ghsa_id"])] = (_utc(item["published_at"]), _utc(item["updated_at"]), item)
    got = {(r["review_class"], r["id"]): (r["published"], r["modified"], json.loads(r["data"]))
           for r in ghsa.sync_ghsa_api(spark, mid_dir).collect()}
    assert got == expected


_RFC3339 = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})$")
_SEVERITY_TYPES = {"CVSS_V2", "CVSS_V3", "CVSS_V4", "Ubuntu"}
_RANGE_TYPES = {"GIT", "SEMVER", "ECOSYSTEM"}
_REFERENCE_TYPES = {"ADVISORY", "ARTICLE", "DETECTION", "DISCUSSION", "REPORT", "FIX", "INTRODUCED", "GIT", "PACKAGE", "EVIDENCE", "WEB"}
_CREDIT_TYPES = {"FINDER", "REPORTER", "ANALYST", "COORDINATOR", "REMEDIATION_DEVELOPER", "REMEDIATION_REVIEWER",
                 "REMEDIATION_VERIFIER", "TOOL", "SPONSOR", "OTHER"}
_EVENT_KEYS = {"introduced", "fixed", "last_affected", "limit"}


def _is_time(v):
    if not isinstance(v, str) or not _RFC3339.match(v.upper()):
        return False
    text = re.sub(r"(\.[0-9]{6})[0-9]+", r"\1", v.upper().replace("Z", "+00:00"))
    try:
        dt.datetime.fromisoformat(text)
    except ValueError:
        return False
    return True


def _obj(v, allowed, strict=True):
    return isinstance(v, dict) and (not strict or set(v) <= allowed)


def _opt(d, key, test):
    return key not in d or d[key] is None or test(d[key])


def _req(d, key, test):
    return key in d and d[key] is not None and test(d[key])


def _list_of(test):
    return lambda v: isinstance(v, list) and all(x is not None and test(x) for x in v)


def _is_str(v):
    return isinstance(v, str)


def _in(values):
    return lambda v: isinstance(v, str) and v in values


def _severity(v):
    return _obj(v, {"type", "score"}) and _req(v, "type", _in(_SEVERITY_TYPES)) and _req(v, "score", _is_str)


def _event(v):
    return isinstance(v, dict) and len(v) == 1 and set(v) <= _EVENT_KEYS and _is_str(next(iter(v.values())))


def _range(v):
    return (_obj(v, {"type", "repo", "events", "database_specific"}) and _req(v, "type", _in(_RANGE_TYPES))
            and _opt(v, "repo", _is_str) and _req(v, "events", _list_of(_event)))


def _affected(v):
    package = lambda p: _obj(p, {"ecosystem", "name", "purl"}) and _req(p, "ecosystem", _is_str) and _req(p, "name", _is_str) and _opt(p, "purl", _is_str)
    return (_obj(v, {"package", "severity", "ranges", "versions", "ecosystem_specific", "database_specific"})
            and _opt(v, "package", package) and _opt(v, "severity", _list_of(_severity))
            and _opt(v, "ranges", _list_of(_range)) and _opt(v, "versions", _list_of(_is_str)))


def _ghsa_specific(v):
    return (isinstance(v, dict) and _req(v, "cwe_ids", _list_of(_is_str)) and _req(v, "github_reviewed", lambda b: isinstance(b, bool))
            and _opt(v, "severity", _in({"UNKNOWN", "LOW", "MODERATE", "HIGH", "CRITICAL"}))
            and _opt(v, "github_reviewed_at", _is_time) and _opt(v, "nvd_published_at", _is_time)
            and _opt(v, "last_known_affected_version_range", _is_str))


def _valid_document(text, limit, ghsa):
    def no_repeats(pairs):
        keys = [k for k, _ in pairs]
        if len(keys) != len(set(keys)):
            raise ValueError("repeated key")
        return dict(pairs)

    try:
        doc = json.loads(text, object_pairs_hook=no_repeats)
    except ValueError:
        return False
    top = {"schema_version", "id", "modified", "published", "withdrawn", "aliases", "related", "upstream", "summary",
           "details", "severity", "affected", "references", "credits", "database_specific"}
    reference = lambda r: _obj(r, {"type", "url"}) and _req(r, "type", _in(_REFERENCE_TYPES)) and _opt(r, "url", _is_str)
    credit = lambda c: (_obj(c, {"name", "contact", "type"}) and _req(c, "name", _is_str)
                        and _opt(c, "contact", _list_of(_is_str)) and _opt(c, "type", _in(_CREDIT_TYPES)))
    return bool(
        _obj(doc, top) and _req(doc, "id", _is_str) and len(doc["id"]) <= limit and _req(doc, "modified", _is_time)
        and _opt(doc, "published", _is_time) and _opt(doc, "withdrawn", _is_time)
        and all(_opt(doc, k, _list_of(_is_str)) for k in ("aliases", "related", "upstream"))
        and all(_opt(doc, k, _is_str) for k in ("schema_version", "summary", "details"))
        and _opt(doc, "severity", _list_of(_severity)) and _opt(doc, "affected", _list_of(_affected))
        and _opt(doc, "references", _list_of(reference)) and _opt(doc, "credits", _list_of(credit))
        and (not ghsa or _opt(doc, "database_specific", _ghsa_specific))
    )


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_archive_checks_agree_with_a_python_validator(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    osv_members = [m for m in _table(base, "osv_members") if m["path"].endswith(".json")]
    expected = sorted((m["path"], _valid_document(m["text"], 48, False)) for m in osv_members)
    got = sorted((r["path"], r["valid"]) for r in osv.validate_osv_members(spark, base).collect())
    assert got == expected
    prefixes = ("advisory-database-main/advisories/github-reviewed", "advisory-database-main/advisories/unreviewed")
    routed = [m for m in _table(base, "ghsa_members") if m["path"].endswith(".json") and m["path"].startswith(prefixes)]
    expected = sorted((m["path"], _valid_document(m["text"], 19, True)) for m in routed)
    got = sorted((r["path"], r["valid"]) for r in ghsa.validate_ghsa_members(spark, base).collect())
    assert sum(not ok for _, ok in expected) > 0 or folder == "sf0.01"
    assert got == expected


def _num(v):
    return isinstance(v, (int, float)) and not isinstance(v, bool)


def _bool(v):
    return isinstance(v, bool)


def _dflt(d, key, test):
    return key not in d or (d[key] is not None and test(d[key]))


def _lang_text(v):
    return isinstance(v, dict) and _req(v, "lang", _is_str) and _req(v, "value", _is_str)


def _cvss_data(v):
    texts = ["baseSeverity", "accessVector", "accessComplexity", "authentication", "confidentialityImpact",
             "integrityImpact", "availabilityImpact", "attackVector", "attackComplexity", "privilegesRequired",
             "userInteraction", "scope"]
    return (isinstance(v, dict) and _req(v, "version", _is_str) and _req(v, "vectorString", _is_str)
            and _dflt(v, "baseScore", _num) and all(_dflt(v, k, _is_str) for k in texts))


def _metric(v, v2):
    ok = (isinstance(v, dict) and _req(v, "source", _is_str) and _req(v, "type", _is_str) and _req(v, "cvssData", _cvss_data)
          and _req(v, "exploitabilityScore", _num) and _req(v, "impactScore", _num))
    if v2:
        flags = ["acInsufInfo", "obtainAllPrivilege", "obtainUserPrivilege", "obtainOtherPrivilege"]
        ok = ok and _req(v, "baseSeverity", _is_str) and all(_req(v, k, _bool) for k in flags) and _dflt(v, "userInteractionRequired", _bool)
    return ok


def _valid_cve(cve):
    if not isinstance(cve, dict):
        return False
    metrics = lambda m: (isinstance(m, dict) and _dflt(m, "cvssMetricV2", _list_of(lambda x: _metric(x, True)))
                         and _dflt(m, "cvssMetricV30", _list_of(lambda x: _metric(x, False)))
                         and _dflt(m, "cvssMetricV31", _list_of(lambda x: _metric(x, False))))
    weakness = lambda w: isinstance(w, dict) and _req(w, "source", _is_str) and _req(w, "type", _is_str) and _req(w, "description", _list_of(_lang_text))
    bounds = ["versionStartExcluding", "versionStartIncluding", "versionEndIncluding", "versionEndExcluding"]
    match = lambda m: (isinstance(m, dict) and _req(m, "vulnerable", _bool) and _req(m, "criteria", _is_str)
                       and _req(m, "matchCriteriaId", _is_str) and all(_dflt(m, b, _is_str) for b in bounds))
    node = lambda n: isinstance(n, dict) and _req(n, "operator", _is_str) and _req(n, "negate", _bool) and _req(n, "cpeMatch", _list_of(match))
    config = lambda c: isinstance(c, dict) and _dflt(c, "operator", _is_str) and _req(c, "nodes", _list_of(node))
    reference = lambda r: isinstance(r, dict) and _req(r, "url", _is_str) and _req(r, "source", _is_str) and _dflt(r, "tags", _list_of(_is_str))
    return bool(
        all(_req(cve, k, _is_str) for k in ("id", "published", "lastModified", "sourceIdentifier", "vulnStatus"))
        and _req(cve, "descriptions", _list_of(_lang_text)) and _req(cve, "metrics", metrics)
        and _dflt(cve, "weaknesses", _list_of(weakness)) and _dflt(cve, "configurations", _list_of(config))
        and _req(cve, "references", _list_of(reference))
    )


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_nvd_validity_agrees_with_a_python_validator(spark, data_root, folder):
    base = os.path.join(data_root, folder)

    def no_repeats(pairs):
        keys = [k for k, _ in pairs]
        if len(keys) != len(set(keys)):
            raise ValueError("repeated key")
        return dict(pairs)

    expected = []
    for page in _table(base, "nvd_pages"):
        try:
            body = json.loads(page["body"], object_pairs_hook=no_repeats)
        except ValueError:
            continue
        items = body.get("vulnerabilities") if isinstance(body, dict) else None
        if not isinstance(items, list):
            continue
        for pos, item in enumerate(items):
            cve = item.get("cve") if isinstance(item, dict) else None
            expected.append((page["page_no"], pos, cve is not None and _valid_cve(cve)))
    got = sorted((r["page_no"], r["pos"], r["valid"]) for r in nvd.read_nvd(spark, base).collect())
    assert sum(not ok for *_, ok in expected) > 0
    assert got == sorted(expected)


def _uint(v):
    return isinstance(v, int) and not isinstance(v, bool) and v >= 0


def _valid_advisory(a):
    user_urls = ["avatar_url", "url", "html_url", "followers_url", "following_url", "gists_url", "starred_url",
                 "subscriptions_url", "organizations_url", "repos_url", "events_url", "received_events_url"]
    user_keys = {"name", "email", "login", "id", "node_id", "gravatar_id", "type", "site_admin", "starred_at", "user_view_type", *user_urls}
    user = lambda u: (_obj(u, user_keys) and all(_opt(u, k, _is_str) for k in ("name", "email", "gravatar_id", "starred_at", "user_view_type"))
                      and _req(u, "login", _is_str) and _req(u, "id", _uint) and _req(u, "node_id", _is_str)
                      and all(_req(u, k, _is_str) for k in user_urls) and _req(u, "type", _is_str) and _req(u, "site_admin", _bool))
    credit_types = {"analyst", "finder", "reporter", "coordinator", "remediation_developer", "remediation_reviewer",
                    "remediation_verifier", "tool", "sponsor", "other"}
    ecosystems = {"rubygems", "npm", "pip", "maven", "nuget", "composer", "go", "rust", "erlang", "actions", "pub", "other", "swift"}
    cvss = lambda c: _obj(c, {"vector_string", "score"}) and _opt(c, "vector_string", _is_str) and _opt(c, "score", _num)
    package = lambda p: _obj(p, {"ecosystem", "name"}) and _req(p, "ecosystem", _in(ecosystems)) and _opt(p, "name", _is_str)
    vulnerability = lambda v: (_obj(v, {"package", "vulnerable_version_range", "first_patched_version", "vulnerable_functions"})
                               and _opt(v, "package", package) and _opt(v, "vulnerable_version_range", _is_str)
                               and _opt(v, "first_patched_version", _is_str) and _opt(v, "vulnerable_functions", _list_of(_is_str)))
    keys = {"ghsa_id", "cve_id", "url", "html_url", "repository_advisory_url", "summary", "description", "type", "severity",
            "source_code_location", "identifiers", "references", "published_at", "updated_at", "github_reviewed_at",
            "nvd_published_at", "withdrawn_at", "vulnerabilities", "cvss", "cvss_severities", "epss", "cwes", "credits"}
    return bool(
        _obj(a, keys)
        and all(_req(a, k, _is_str) for k in ("ghsa_id", "url", "html_url", "summary"))
        and all(_opt(a, k, _is_str) for k in ("cve_id", "repository_advisory_url", "description", "source_code_location"))
        and _req(a, "type", _in({"reviewed", "unreviewed", "malware"}))
        and _req(a, "severity", _in({"critical", "high", "medium", "low", "unknown"}))
        and _opt(a, "identifiers", _list_of(lambda i: _obj(i, {"type", "value"}) and _req(i, "type", _in({"CVE", "GHSA"})) and _req(i, "value", _is_str)))
        and _opt(a, "references", _list_of(_is_str))
        and _req(a, "published_at", _is_time) and _req(a, "updated_at", _is_time)
        and all(_opt(a, k, _is_time) for k in ("github_reviewed_at", "nvd_published_at", "withdrawn_at"))
        and _opt(a, "vulnerabilities", _list_of(vulnerability)) and _opt(a, "cvss", cvss)
        and _opt(a, "cvss_severities", lambda c: _obj(c, {"cvss_v3", "cvss_v4"}) and _opt(c, "cvss_v3", cvss) and _opt(c, "cvss_v4", cvss))
        and _opt(a, "epss", lambda e: _obj(e, {"percentage", "percentile"}) and _opt(e, "percentage", _num) and _opt(e, "percentile", _num))
        and _opt(a, "cwes", _list_of(lambda c: _obj(c, {"cwe_id", "name"}) and _req(c, "cwe_id", _is_str) and _req(c, "name", _is_str)))
        and _opt(a, "credits", _list_of(lambda c: _obj(c, {"user", "type"}) and _req(c, "user", user) and _req(c, "type", _in(credit_types))))
    )


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_rest_page_acceptance_agrees_with_a_python_validator(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    expected = set()
    for page in _table(base, "ghsa_pages"):
        try:
            items = json.loads(page["body"])
        except ValueError:
            continue
        if isinstance(items, list) and all(item is not None and _valid_advisory(item) for item in items):
            expected.add(page["page_no"])
    rejected = {r["page_no"] for r in ghsa.ghsa_api_rejects(spark, base).collect()}
    all_pages = {p["page_no"] for p in _table(base, "ghsa_pages")}
    assert all_pages - rejected == expected


def _utc_or_none(v):
    return _utc(re.sub(r"(\.[0-9]{6})[0-9]+", r"\1", v)) if isinstance(v, str) else None


def test_typed_archive_rows(spark, mid_dir):
    members = [m for m in _table(mid_dir, "osv_members") if m["path"].endswith(".json") and _valid_document(m["text"], 48, False)]
    expected = []
    for m in members:
        doc = json.loads(m["text"])
        expected.append((m["path"], doc["id"], _utc_or_none(doc["modified"]), _utc_or_none(doc.get("published")),
                         _utc_or_none(doc.get("withdrawn")), doc.get("aliases") or [], len(doc.get("affected") or [])))
    got = [(r["path"], r["id"], r["modified"], r["published"], r["withdrawn"], list(r["aliases"]), r["n_affected"])
           for r in osv.read_osv_archive(spark, mid_dir).collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)


def test_github_typed_fields_and_envelopes(spark, mid_dir):
    prefixes = {"advisory-database-main/advisories/github-reviewed": "github-reviewed",
                "advisory-database-main/advisories/unreviewed": "unreviewed"}
    typed, envelopes = set(), {}
    for m in _table(mid_dir, "ghsa_members"):
        cls = next((c for p, c in prefixes.items() if m["path"].startswith(p)), None)
        if cls is None or not m["path"].endswith(".json") or not _valid_document(m["text"], 19, True):
            continue
        doc = json.loads(m["text"])
        spec = doc.get("database_specific")
        s = spec or {}
        typed.add((cls, doc["id"], tuple(s.get("cwe_ids") or []), s.get("severity"), bool(s.get("github_reviewed", False)),
                   _utc_or_none(s.get("github_reviewed_at")), _utc_or_none(s.get("nvd_published_at"))))
        if spec is not None:
            known = ["cwe_ids", "severity", "github_reviewed", "github_reviewed_at", "nvd_published_at", "last_known_affected_version_range"]
            doc = dict(doc, database_specific={k: spec.get(k) for k in known})
        modified = _utc_or_none(doc["modified"])
        envelopes[(cls, doc["id"])] = (_utc_or_none(doc.get("published")) or modified, modified, doc)
    got = {(r["review_class"], r["id"], tuple(r["cwe_ids"]), r["severity"], r["github_reviewed"], r["github_reviewed_at"], r["nvd_published_at"])
           for r in ghsa.read_ghsa_osv(spark, mid_dir).collect()}
    assert got == typed

    def without_nulls(v):
        if isinstance(v, dict):
            return {k: without_nulls(x) for k, x in v.items() if x is not None}
        if isinstance(v, list):
            return [without_nulls(x) for x in v]
        return v

    loaded = {(r["review_class"], r["id"]): (r["published"], r["modified"], without_nulls(json.loads(r["data"])))
              for r in ghsa.load_ghsa_repo(spark, mid_dir).collect()}
    assert loaded == {k: (p, m, without_nulls(d)) for k, (p, m, d) in envelopes.items()}


def test_apply_repo_changes(spark, mid_dir):
    table = {(r["review_class"], r["id"]): (r["published"], r["modified"], "archive")
             for r in ghsa.load_ghsa_repo(spark, mid_dir).collect()}
    for r in changes.compact_changes(spark, mid_dir).filter("action = 'delete'").collect():
        table.pop((r["review_class"], r["id"]), None)
    for r in changes.documents_from_patches(spark, mid_dir).collect():
        table[(r["review_class"], r["id"])] = (r["published"], r["modified"], "patch")
    got = {(r["review_class"], r["id"]): (r["published"], r["modified"], r["origin"])
           for r in changes.apply_repo_changes(spark, mid_dir).collect()}
    assert got == table


def _flatten_python(cve):
    english = [d["value"] for d in cve["descriptions"] if d["lang"] == "en"]
    description = english[0].replace("\n", " ").replace("\r", "").lower() if english else ""
    metrics = cve["metrics"]
    chosen = None
    for kind in ("cvssMetricV31", "cvssMetricV30", "cvssMetricV2"):
        hits = [m for m in metrics.get(kind) or [] if m["source"] == "nvd@nist.gov"]
        if hits:
            chosen = (kind, hits[0])
            break
    if chosen is None:
        cvss = ("", "", "", 0.0, 0.0, 0.0, "")
    else:
        kind, m = chosen
        data = m["cvssData"]
        v2 = kind == "cvssMetricV2"
        severity = (m.get("baseSeverity") if v2 else data.get("baseSeverity")) or ""
        flags = ""
        if v2:
            names = ["acInsufInfo", "obtainAllPrivilege", "obtainUserPrivilege", "obtainOtherPrivilege", "userInteractionRequired"]
            flags = "AIF:%s/OAP:%s/OUP:%s/OOP:%s/UIR:%s" % tuple(str(bool(m.get(n, False))).lower() for n in names)
        cvss = (data["version"], data["vectorString"], severity, float(data.get("baseScore", 0.0)),
                float(m["exploitabilityScore"]), float(m["impactScore"]), flags)
    pairs = []
    for w in cve.get("weaknesses") or []:
        values = [d["value"] for d in w["description"] if d["lang"] == "en"]
        if values and (w["source"], values[0]) not in pairs:
            pairs.append((w["source"], values[0]))
    refs = [(r["url"], r["source"], tuple(r.get("tags") or [])) for r in cve["references"]]
    return (cve["id"], cve["sourceIdentifier"], cve["published"], cve["lastModified"], cve["vulnStatus"], description,
            *cvss, tuple(pairs), tuple(refs))


def test_flattened_rows(spark, mid_dir):
    expected = {}
    for page in _table(mid_dir, "nvd_pages"):
        try:
            body = json.loads(page["body"])
        except ValueError:
            continue
        for pos, item in enumerate(body.get("vulnerabilities") or []):
            cve = item.get("cve") if isinstance(item, dict) else None
            if cve is not None and _valid_cve(cve):
                expected[(page["page_no"], pos)] = _flatten_python(cve)
    got = {}
    for r in nvd.flatten_cve(spark, mid_dir).collect():
        got[(r["page_no"], r["pos"])] = (
            r["id"], r["source_identifier"], r["published"], r["last_modified"], r["vuln_status"], r["description"],
            r["cvss_version"], r["cvss_vector"], r["cvss_base_severity"], r["cvss_base_score"], r["exploitability_score"],
            r["impact_score"], r["v2_fields"], tuple((w["source"], w["value"]) for w in r["weaknesses"]),
            tuple((x["url"], x["source"], tuple(x["tags"])) for x in r["references"]),
        )
        assert r["epss_score"] == 0.0
    assert got == expected


def test_envelope_csv_round_trip_equals_the_load(spark, mid_dir):
    def rows_of(df):
        return {r["id"]: (r["published"], r["modified"], json.loads(r["data"])) for r in df.collect()}

    assert rows_of(osv.envelope_csv_roundtrip(spark, mid_dir)) == rows_of(osv.load_osv(spark, mid_dir))
