"""Sitemaps, freshness, page links and the refresh plan."""

from __future__ import annotations

import datetime as dt

import pytest
from advisorylake.plans import osv
from advisorylake.sources import pages

MARK = "2026-06-01T00:00:00Z"


def _utc(*a):
    return dt.datetime(*a)


# Made-up advisory pages for the tests.
PAGE = """<html><body><dl class="other"><dt>JSON Data</dt><dd><a href="decoy">x</a></dd></dl>
<dl class="vulnerability-details wide"><dt>Aliases</dt><dd>CVE-1</dd>
<dt> JSON Data </dt><dd><a href="https://api.test.invalid/v1/vulns/A?x=1&amp;y=2">A</a><a href="second">B</a></dd></dl></body></html>"""


def test_json_link_extraction():
    assert pages.find_json_link(PAGE) == "https://api.test.invalid/v1/vulns/A?x=1&y=2"
    assert pages.find_json_link(PAGE.replace("JSON Data </dt>", "Data </dt>")) is None
    assert pages.find_json_link('<dl class="vulnerability-details"><dt>JSON Data</dt><dd>no link</dd></dl>') is None
    assert pages.find_json_link("<p>nothing</p>") is None
    first_without_href = '<dl class="vulnerability-details"><dt>JSON Data</dt><dd><a name="x">x</a><a href="later">y</a></dd></dl>'
    assert pages.find_json_link(first_without_href) is None


def test_refresh_plan_on_landed_tables(spark, small_dir):
    plan = osv.sync_osv(spark, small_dir)
    assert plan.count() == plan.select("id").distinct().count()
    assert set(r["status"] for r in plan.collect()) <= {"missing", "stale"}
    remaining = osv.delete_stale_entries(spark, small_dir)
    stale = plan.filter("status = 'stale'").select("id")
    assert remaining.join(stale, "id").count() == 0


def test_refreshes_need_a_store_whatever_is_read_of_them(spark, small_dir):
    store = spark.read.parquet(f"{small_dir}/advisory_store.parquet").limit(0)
    manifest = spark.createDataFrame([("A", "loc", _utc(2026, 7, 1))], "id string, loc string, lastmod timestamp")
    fetched = spark.createDataFrame([], "url string, html string")
    with pytest.raises(ValueError, match="full load first"):
        osv.refresh_plan(manifest, store, fetched)
    with pytest.raises(ValueError, match="full load first"):
        osv.loaded_store(store)
