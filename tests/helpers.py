"""Small made-up rows and comparisons shared by the tests."""

from __future__ import annotations

import datetime as dt
import json
import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F


def rows(df, *cols):
    """Collected rows of ``df`` as sorted tuples of ``cols`` (all columns when none given)."""
    cols = cols or tuple(df.columns)
    return sorted(tuple(r[c] for c in cols) for r in df.select(*cols).collect())


def make_cve(cve_id: str, **fields) -> dict:
    """A valid NVD CVE record with the given fields replaced; made up for the tests."""
    cve = {
        "id": cve_id,
        "sourceIdentifier": "cve@example.test.invalid",
        "published": "2024-03-01T10:00:00.000",
        "lastModified": "2024-03-02T10:00:00.000",
        "vulnStatus": "Analyzed",
        "descriptions": [{"lang": "en", "value": "A made-up flaw."}],
        "metrics": {},
        "references": [{"url": "https://example.test.invalid/a", "source": "cve@example.test.invalid"}],
    }
    cve.update(fields)
    return {k: v for k, v in cve.items() if v is not None}


def nvd_page_rows(pages: list[list[dict]]) -> list[tuple]:
    """``nvd_pages`` rows holding the given lists of CVE records, one page each."""
    out = []
    for no, cves in enumerate(pages):
        body = {"resultsPerPage": len(cves), "startIndex": 0, "totalResults": len(cves),
                "vulnerabilities": [{"cve": c} for c in cves]}
        out.append((no, dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc), no * 100, json.dumps(body)))
    return out


NVD_PAGE_SCHEMA = "page_no bigint, fetched_at timestamp, start_index bigint, body string"


def land_parts(table_path, landing, parts, order):
    """Split a landed table into files and land those named by ``order`` into ``landing``."""
    table = pq.read_table(table_path)
    n = table.num_rows
    os.makedirs(landing, exist_ok=True)
    for i in order:
        lo, hi = i * n // parts, (i + 1) * n // parts
        pq.write_table(table.slice(lo, hi - lo), os.path.join(landing, f"part-{i:03d}.parquet"))


def same_rows(a, b):
    def norm(df):
        return df.select(*[F.to_json(F.struct(c)).alias(c) for c in df.columns])
    x, y = norm(a), norm(b)
    return x.count() == y.count() and x.exceptAll(y).count() == 0 and y.exceptAll(x).count() == 0
