"""Both searches against numpy over all pairs."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa

from advisorylake.llm import neighbour_search
from advisorylake.llm.exact_search import exact_top_k
from advisorylake.llm.neighbour_search import near_neighbours, nearest, visits_for

SCHEMA = "vec_id long, embedding array<float>, label int"


def brute(ids, vectors, step, k):
    out = {}
    for i in np.flatnonzero(ids % step == 0):
        scores = vectors @ vectors[i]
        order = [j for j in np.lexsort((ids, -scores)) if j != i][:k]
        out[int(ids[i])] = [(int(ids[j]), scores[j]) for j in order]
    return out


def odd_rows(n=700, copies=300):
    """Random vectors, many equal ones, and vectors that take no part."""
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(n, 8)).astype(np.float32)
    vectors[100:100 + copies] = vectors[100]
    rows = [(i, v.tolist(), 0) for i, v in enumerate(vectors)]
    bad = [(n, None, 0), (n + 100, [1.0, None] * 4, 0), (n + 200, [float("nan")] * 8, 0), (n + 300, [float("inf")] * 8, 0)]
    return np.arange(n), vectors.astype(np.float64), rows + bad


def test_exact_search_equals_all_pairs(spark):
    ids, vectors, rows = odd_rows()
    found = exact_top_k(spark.createDataFrame(rows, SCHEMA), "vec_id % 100 = 0", 10).collect()
    expected = brute(ids, np.floor(vectors * 1024), 100, 10)
    assert {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in found} == {
        (q, n + 1): (i, int(s)) for q, rows in expected.items() for n, (i, s) in enumerate(rows)
    }


def test_few_rows(spark):
    rows = [(0, [1.0, 0.5], 1), (100, [-1.0, 0.5], 1), (7, [0.0, 0.0], 1)]
    table = spark.createDataFrame(rows, SCHEMA)
    assert sorted((r.query_id, r["rank"], r.vec_id) for r in exact_top_k(table, "vec_id % 100 = 0", 10).collect()) == [
        (0, 1, 7), (0, 2, 100), (100, 1, 7), (100, 2, 0)]
    assert sorted((r.query_id, r.vec_id, r.score) for r in nearest(table, "vec_id % 20 = 0", 20).collect()) == [
        (0, 100, -0.75), (100, 0, -0.75)]
    empty = spark.createDataFrame([], SCHEMA)
    assert exact_top_k(empty, "vec_id % 100 = 0", 10).count() == nearest(empty, "vec_id % 20 = 0", 20).count() == 0


def test_recall_of_the_learned_partitions(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    table = spark.read.parquet(os.path.join(folder, "embeddings.parquet")).toPandas().sort_values("vec_id")
    expected = brute(table.vec_id.to_numpy(), np.stack(table.embedding).astype(np.float64), 20, 20)
    found: dict = {}
    for r in near_neighbours(spark, folder).collect():
        found.setdefault(r.query_id, set()).add(r.vec_id)
    assert all(len(found[q]) == 20 for q in expected)
    assert np.mean([len(found[q] & {i for i, _ in rows}) / 20 for q, rows in expected.items()]) >= 0.9


def test_clustered_vectors_are_searched_in_few_partitions(spark, monkeypatch):
    """With clusters to learn, larger tables have more partitions and a query sees a smaller share of the rows."""
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(60, 16))
    shares = []
    for n in (4000, 32000):
        vectors = (centres[rng.integers(60, size=n)] + 0.2 * rng.normal(size=(n, 16))).astype(np.float32)
        seen = {}

        def watch(index, is_query, router, k, recall, count=visits_for):
            seen["share"] = count(index, is_query, router, k, recall) / router.parts
            return round(seen["share"] * router.parts)

        monkeypatch.setattr(neighbour_search, "visits_for", watch)
        table = spark.createDataFrame(pa.table({"vec_id": np.arange(n), "embedding": list(vectors)}))
        found: dict = {}
        for r in nearest(table, "vec_id % 100 = 0", 20).collect():
            found.setdefault(r.query_id, set()).add(r.vec_id)
        expected = brute(np.arange(n), vectors.astype(np.float64), 100, 20)
        assert np.mean([len(found[q] & {i for i, _ in rows}) / 20 for q, rows in expected.items()]) >= 0.9
        shares.append(seen["share"])
    assert shares[1] <= shares[0] / 2 and shares[1] < 0.1
