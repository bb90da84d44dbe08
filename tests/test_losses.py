"""Rows that are easily lost: odd entries in pages, equal snapshots, outstanding fetches, ranks of large logs."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from advisorylake.functions.times import parse_rfc3339
from advisorylake.operators.ranking import global_rank
from advisorylake.plans import osv

DAY = dt.datetime(2026, 7, 1)


def test_an_outstanding_document_is_taken_when_it_comes(spark):
    document = lambda id: json.dumps({"id": id, "modified": "2026-07-01T00:00:00Z"})
    planned = spark.createDataFrame([("A", "https://x.test.invalid/A/"), ("B", "https://x.test.invalid/B")], "id string, loc string")
    store = spark.createDataFrame([("B", DAY, DAY, "old"), ("C", DAY, DAY, "old")], "id string, published timestamp, modified timestamp, data string")
    fetches = [(1, "https://x.test.invalid/A", document("A")), (2, "https://x.test.invalid/B/", "Not Found"), (3, "https://x.test.invalid/B", document("C"))]
    schema = "fetch_no long, url string, body string"
    first = osv.refreshed_store(store, planned, osv.asked_documents(planned, spark.createDataFrame(fetches, schema)))
    assert {r.id: r.origin for r in first.collect()} == {"A": "fetched", "B": "outstanding", "C": "stored"}
    fetches.append((4, "https://x.test.invalid/B", document("B")))
    second = osv.refreshed_store(store, planned, osv.asked_documents(planned, spark.createDataFrame(fetches, schema)))
    assert {r.id: r.origin for r in second.collect()} == {"A": "fetched", "B": "fetched", "C": "stored"}


@pytest.mark.parametrize("rows", [600_000])
def test_ranks_of_a_large_table_are_complete(spark, rows):
    table = spark.range(0, rows, numPartitions=6).select(F.xxhash64("id").alias("key"), F.expr("repeat('x', 50)").alias("text"))
    found = global_rank(table, [F.col("key")], partitions=8)
    low, high, distinct = found.agg(F.min("rank"), F.max("rank"), F.count_distinct("rank")).first()
    assert (low, high, distinct) == (1, rows, rows)


def test_a_time_with_a_line_break_is_none(spark):
    times = spark.createDataFrame([("2024-01-01T00:00:00Z",), ("2024-01-01T00:00:00Z\n",)], "t string")
    assert [r[0] is None for r in times.select(parse_rfc3339(F.col("t"))).collect()] == [False, True]
