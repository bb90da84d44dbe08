"""Approximate nearest neighbours over learned partitions.

A bounded sample of vectors gives a graph of near neighbours. The graph is cut
into partitions of equal size that keep neighbours together, and a small
classifier learns which partition a vector belongs to. It places every vector
in the index and sends each query to its most probable partitions, where
candidates are compared exactly.

The number of partitions grows with the table. How many of them a query visits
is set by a trial: the true neighbours of a few hundred queries in the whole
table show how far down a query's list of partitions its neighbours lie.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from advisorylake.llm.common import map_batches, read, staged
from advisorylake.llm.vectors import BLOCK, QUERIES, best, matrix, pair_matrices, renewed, usable
from advisorylake.session import ship_package

#: A partition holds about this many vectors, until the table needs more than MOST_PARTITIONS.
PARTITION_ROWS = 512
MOST_PARTITIONS = 256
#: Vectors per partition in the sample that the partitions and the classifier are learned from.
SAMPLE_ROWS = 64
GRAPH_NEIGHBOURS = 16
#: Queries in the trial, and the share of their true neighbours that the visited partitions must hold.
TRIAL = 256
RECALL = 0.95


@dataclass(frozen=True)
class Router:
    """A linear classifier of partitions."""

    weights: np.ndarray

    @property
    def parts(self) -> int:
        return self.weights.shape[1]

    def partitions(self, vectors: np.ndarray) -> np.ndarray:
        """The partitions of each vector, the most probable first."""
        vectors = vectors[:, : len(self.weights) - 1]
        vectors = np.pad(vectors, ((0, 0), (0, len(self.weights) - 1 - vectors.shape[1])))
        return np.argsort(-(features(vectors) @ self.weights), axis=1, kind="stable")


def features(vectors: np.ndarray) -> np.ndarray:
    """Unit vectors with a constant."""
    norm = np.linalg.norm(vectors, axis=1, keepdims=True)
    return np.hstack([vectors / np.where(norm > 0, norm, 1), np.ones((len(vectors), 1))])


def neighbour_graph(vectors: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` largest inner products of each vector with the others."""
    rows = []
    for at in range(0, len(vectors), 512):
        scores = vectors[at:at + 512] @ vectors.T
        scores[np.arange(len(scores)), at + np.arange(len(scores))] = -np.inf
        rows.append(np.argpartition(-scores, k - 1, axis=1)[:, :k])
    return np.concatenate(rows)


def balanced_partitions(vectors: np.ndarray, graph: np.ndarray, parts: int, rounds: int = 20) -> np.ndarray:
    """Cut the graph into equal parts with few edges between them.

    Starts from median cuts along the widest direction. In each round, nodes
    move to the part that most neighbours (in either direction) are in, the
    clearest cases first, while it has room.
    """
    label = np.zeros(len(vectors), np.int64)
    for level in range(int(np.log2(parts))):
        for part in range(2**level):
            rows = np.flatnonzero(label == part)
            centred = vectors[rows] - vectors[rows].mean(0)
            axis = np.linalg.svd(centred.T @ centred)[0][:, 0]
            label[rows[np.argsort(centred @ axis, kind="stable")[len(rows) // 2:]]] += 2**level
    room = int(np.ceil(1.1 * len(vectors) / parts))
    ends = np.repeat(np.arange(len(vectors)), graph.shape[1])
    for _ in range(rounds):
        votes = np.zeros((len(vectors), parts))
        np.add.at(votes, (ends, label[graph.ravel()]), 1)
        np.add.at(votes, (graph.ravel(), label[ends]), 1)
        wanted = votes.argmax(1)
        gain = votes.max(1) - votes[np.arange(len(votes)), label]
        filled, moved = np.bincount(label, minlength=parts), 0
        for node in np.argsort(-gain, kind="stable"):
            if gain[node] <= 0:
                break
            if filled[wanted[node]] < room:
                filled[label[node]] -= 1
                filled[wanted[node]] += 1
                label[node] = wanted[node]
                moved += 1
        if not moved:
            break
    return label


def learn_classifier(vectors: np.ndarray, label: np.ndarray, parts: int, steps: int = 300) -> np.ndarray:
    """Softmax regression by gradient steps with momentum."""
    x, truth = features(vectors), np.eye(parts)[label]
    weights = speed = np.zeros((x.shape[1], parts))
    for _ in range(steps):
        odds = x @ weights
        odds = np.exp(odds - odds.max(1, keepdims=True))
        speed = 0.9 * speed - 2.0 * (x.T @ (odds / odds.sum(1, keepdims=True) - truth) / len(x) + 1e-5 * weights)
        weights = weights + speed
    return weights


def learn_router(vectors: np.ndarray, parts: int) -> Router:
    """Up to ``parts`` partitions, a power of two, and their classifier from a sample; small samples give fewer."""
    while parts > 1 and len(vectors) < 32 * parts:
        parts //= 2
    if parts == 1:
        return Router(np.zeros((vectors.shape[1] + 1, 1)))
    return Router(learn_classifier(vectors, balanced_partitions(vectors, neighbour_graph(vectors, GRAPH_NEIGHBOURS), parts), parts))


def top_matches(found: pa.Table | pa.RecordBatch, queries: pa.Table | pa.RecordBatch, k: int) -> pa.Table:
    """The ``k`` largest inner products of each query among ``found``: query_id, at (the row of ``found``), vec_id, score.

    If the queries have a ``floor``, lower scores are left out.
    """
    floors = queries["floor"].to_numpy() if "floor" in queries.schema.names else np.full(queries.num_rows, -np.inf)
    order = np.argsort(found["vec_id"].to_numpy(), kind="stable")
    ids, (c, q) = found["vec_id"].to_numpy()[order], pair_matrices(found, queries)
    rows = [(np.zeros(0),) * 4]
    for query, floor, scores in zip(queries["vec_id"].to_pylist(), floors, (q @ c.T)[:, order]):
        keep = best(scores, ids, query, k)
        keep = keep[scores[keep] >= floor]
        rows.append((np.full(len(keep), query), order[keep], ids[keep], scores[keep]))
    types = (np.int64, np.int64, np.int64, np.float64)
    return pa.table([pa.array(np.concatenate(x).astype(t)) for x, t in zip(zip(*rows), types)], ["query_id", "at", "vec_id", "score"])


def ranked(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` best rows of each query with their rank, ties to the smaller vec_id."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def visits_for(index: DataFrame, is_query: str, router: Router, k: int, recall: float) -> int:
    """How many partitions a query must visit to meet ``recall`` of its true neighbours.

    At most TRIAL queries, the first in the order of a hash, are compared with
    the whole index.
    """
    queries = index.where(is_query).orderBy(F.xxhash64("vec_id"), "vec_id").limit(TRIAL).select("vec_id", "v").toArrow()
    if not queries.num_rows or router.parts == 1:
        return 1

    def compare(batches):
        for batch in batches:
            best_here = top_matches(batch, queries, k)
            part = batch.column("part").take(best_here["at"].combine_chunks())
            yield from best_here.drop_columns(["at"]).append_column("part", part).to_batches()

    # At most TRIAL * k rows.
    near = ranked(map_batches(index, compare, "query_id long, vec_id long, score double, part int"), k).select("query_id", "part").toArrow()
    if not near.num_rows:
        return 1
    place = np.argsort(router.partitions(matrix(queries["v"])), axis=1)
    row = {query: at for at, query in enumerate(queries["vec_id"].to_pylist())}
    places = place[[row[q] for q in near["query_id"].to_pylist()], near["part"].to_numpy()]
    return int(np.searchsorted(np.cumsum(np.bincount(places)) / len(places), recall)) + 1


def nearest(table: DataFrame, is_query: str, k: int, recall: float = RECALL) -> DataFrame:
    """The ``k`` largest inner products found for each query: query_id, rank, vec_id, score.

    ``table`` has vec_id (unique) and embedding; ``is_query`` is a condition on
    its rows. Vectors that are null, zero or hold null or non-finite components
    take no part. Scores are exact and ties go to the smaller vec_id; a neighbour
    is missed if its partition isn't visited. At most SAMPLE_ROWS vectors per
    partition, the first ones in the order of a hash, are learned from; all are
    indexed. If the visited partitions hold too few candidates, the query's other
    partitions are visited too.

    A partition is searched in blocks of candidates and of the queries that
    visit it, so its size doesn't matter. Each query is first compared with the
    sample: the k-th score there is a floor for what the partitions return, so
    their results don't grow with the number of visits.
    """
    ship_package(table.sparkSession)
    vectors = usable(table).where(F.exists("v", lambda x: x != 0))
    wanted = min(MOST_PARTITIONS, max(16, 2 ** int(np.log2(max(table.count(), 1) / PARTITION_ROWS + 1))))
    first = [F.xxhash64("vec_id"), F.col("vec_id")]
    learned = vectors.orderBy(*first).limit(SAMPLE_ROWS * wanted).toArrow()
    router = learn_router(matrix(learned["v"]), wanted) if learned.num_rows else Router(np.zeros((1, 1)))

    def place(batches):
        for batch in batches:
            part = pa.array(router.partitions(matrix(batch.column(1)))[:, 0].astype(np.int32))
            yield pa.RecordBatch.from_arrays([*batch.columns, part], ["vec_id", "v", "part"])

    index = staged(map_batches(vectors, place, "vec_id long, v array<double>, part int"), "search-index")
    visits = visits_for(index, is_query, router, k, recall)
    sample = index.orderBy(*first).limit(SAMPLE_ROWS * wanted).toArrow().sort_by("vec_id")
    ids, home, longest = sample["vec_id"].to_numpy(), sample["part"].to_numpy(), np.linalg.norm(matrix(sample["v"]), axis=1).max(initial=0)
    # One row per partition, at most MOST_PARTITIONS.
    sizes = np.zeros(router.parts, np.int64)
    for r in index.groupBy("part").count().collect():
        sizes[r["part"]] = r["count"]

    def visit(batches):
        # Few queries at a time, as each is compared with the whole sample.
        for batch in (b.slice(at, 512) for b in batches for at in range(0, b.num_rows, 512)):
            route = router.partitions(matrix(batch.column(1)))
            held = np.cumsum(sizes[route], axis=1) - sizes[route]
            # Visits go on until the partitions hold k candidates besides the query.
            go = ((np.arange(router.parts) < visits) | (held <= k)) & (sizes[route] > 0)
            parts = [r[g] for r, g in zip(route, go)]
            floors, others = [], []
            c, q = pair_matrices(sample, batch)
            for query, vector, scores, seen in zip(batch.column(0).to_pylist(), q, q @ c.T, parts):
                keep = best(scores, ids, query, k)
                # Sums of products may differ in their last digits from block to block.
                floors.append(scores[keep[-1]] - 1e-9 * longest * np.linalg.norm(vector) if len(keep) == k else -np.inf)
                # Matches in partitions that the query doesn't visit are returned from here.
                apart = keep[~np.isin(home[keep], seen)]
                others.append([{"vec_id": i, "score": x} for i, x in zip(ids[apart].tolist(), scores[apart].tolist())])
            yield pa.RecordBatch.from_arrays([
                *batch.columns, pa.array(floors, pa.float64()), pa.array(parts, pa.list_(pa.int32())),
                pa.array(others, pa.list_(pa.struct([("vec_id", pa.int64()), ("score", pa.float64())]))),
            ], ["vec_id", "v", "floor", "parts", "others"])

    queries = index.where(is_query).select("vec_id", "v")
    asked = staged(map_batches(
        queries, visit, "vec_id long, v array<double>, floor double, parts array<int>, others array<struct<vec_id:long,score:double>>"
    ), "search-queries")
    asking = asked.select("vec_id", "v", "floor", F.explode("parts").alias("part"))
    callers = np.zeros(router.parts, np.int64)
    for r in asking.groupBy("part").count().collect():
        callers[r["part"]] = r["count"]

    def pieces(rows: np.ndarray, size: int) -> Column:
        """How many blocks the row's partition is cut into."""
        return F.get(F.lit([int(-(-n // size)) for n in rows]), F.col("part"))

    blocks, groups = pieces(sizes, BLOCK), pieces(callers, QUERIES)
    key, spread = ["part", "block", "asked"], F.xxhash64("vec_id")
    candidates = index.where(groups > 0).select(
        "vec_id", "v", "part", F.pmod(spread, blocks).alias("block"), F.explode(F.sequence(F.lit(0), F.greatest(groups, F.lit(1)) - 1)).alias("asked")
    )
    asking = asking.select(
        "vec_id", "v", "floor", "part", F.explode(F.sequence(F.lit(0), blocks - 1)).alias("block"), F.pmod(spread, groups).alias("asked")
    )
    typed = [F.col(c).cast("long").alias(c) for c in key]
    found = candidates.select("vec_id", "v", *typed).groupBy(*key).cogroup(renewed(asking.select("vec_id", "v", "floor", *typed)).groupBy(*key)).applyInArrow(
        lambda found, queries: top_matches(found, queries, k).drop_columns(["at"]), "query_id long, vec_id long, score double"
    )
    beside = asked.select(F.col("vec_id").alias("query_id"), F.inline("others"))
    return ranked(found.unionByName(beside), k).select("query_id", "rank", "vec_id", "score")


def near_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twenty near neighbours of every twentieth vector, for semantic deduplication and retrieval."""
    return nearest(read(spark, data_dir, "embeddings"), "vec_id % 20 = 0", 20)
