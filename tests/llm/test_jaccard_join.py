"""The similarity join against a comparison of all pairs."""

from __future__ import annotations

import random

import numpy as np

from advisorylake.llm import jaccard_join
from advisorylake.llm.components import components
from advisorylake.llm.jaccard_join import shingles, similar_documents


def plain_shingles(text: str | None) -> set:
    words = (text or "").split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def texts() -> list[str | None]:
    """Random texts with chains of small edits, copies with other spaces, and odd ones."""
    rng = random.Random(3)
    out: list[str | None] = []
    for _ in range(25):
        words = [f"w{rng.randrange(500)}" for _ in range(rng.randint(60, 200))]
        for _ in range(rng.randint(1, 9)):
            out.append(" ".join(words))
            words = list(words)
            words[rng.randrange(len(words))] = f"n{rng.randrange(10**6)}"
    return out + [out[0] + "  ", out[0], None, "", " \n", "a b", "a b", "a b c", "é ü ß 日本 x y"]


def expected(rows: list[str | None]) -> dict[int, tuple[int, int]]:
    sets = [plain_shingles(t) for t in rows]
    links = {i: [j for j in range(len(rows)) if j != i and sets[i] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])]
             for i in range(len(rows))}
    lowest = list(range(len(rows)))
    for _ in rows:
        lowest = [min([lowest[i], *(lowest[j] for j in links[i])]) for i in range(len(rows))]
    return {i: (lowest[i], len(links[i])) for i in links}


def test_links_equal_all_pairs(docs):
    rows = texts()
    found = {r.doc_id: (r.class_id, r.n_links) for r in similar_documents(docs(rows)).collect()}
    assert found == expected(rows)


def test_block_by_block_gives_the_same(docs, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK", 3)
    rows = texts()
    found = {r.doc_id: (r.class_id, r.n_links) for r in similar_documents(docs(rows)).collect()}
    assert found == expected(rows)


def test_crowded_prefixes_give_the_same(docs, monkeypatch):
    monkeypatch.setattr(jaccard_join, "CROWD", 4)
    rows = texts()
    found = {r.doc_id: (r.class_id, r.n_links) for r in similar_documents(docs(rows)).collect()}
    assert found == expected(rows)


def test_a_crowd_loses_no_link(docs, monkeypatch):
    # Made-up texts: all share a notice, and each of 150 has a partner at just about the threshold.
    monkeypatch.setattr(jaccard_join, "CROWD", 8)
    rng = random.Random(9)
    notice, rows = [f"n{i}" for i in range(100)], []
    for _ in range(150):
        own = [f"w{rng.randrange(10**6)}" for _ in range(40)]
        rows += [" ".join(notice + own), " ".join(notice + own[:-14] + [f"v{rng.randrange(10**6)}" for _ in range(14)])]
    table = docs(rows)
    found = {r.doc_id: (r.class_id, r.n_links) for r in similar_documents(table).collect()}
    assert found == expected(rows) and {n for _, n in found.values()} == {1}
    # Their rarest shingles bring together the pairs and nobody else.
    signed = jaccard_join.signatures(table, 4).withColumnRenamed("doc_id", "id")
    met = jaccard_join.crowd_links(table.withColumnRenamed("doc_id", "id"), signed, 0.8, 4)
    assert {(r.a, r.b) for r in met.collect()} == {(i + 1, i) for i in range(0, 300, 2)}


def test_pairs_that_share_no_prefix_are_found(docs):
    # Made-up texts: pairs at exactly the threshold, chosen because they meet in no tree.
    rows = []
    for seed in (975, 3281, 5319, 5767, 9321):
        rng = random.Random(seed)
        words = [f"w{rng.randrange(10**6)}" for _ in range(44)]
        rows += [" ".join(words[:40]), " ".join(words[:36] + words[40:])]
    prefixes = jaccard_join.sign([t.encode() for t in rows], jaccard_join.prefix_depth(0.8))[1]
    assert not (prefixes[::2] == prefixes[1::2]).any()
    found = {r.doc_id: (r.class_id, r.n_links) for r in similar_documents(docs(rows)).collect()}
    assert found == expected(rows) == {i: (i - i % 2, 1) for i in range(10)}


def test_texts_that_share_a_notice_are_not_brought_together(docs):
    # Made-up texts: nearly half of each is the same notice, the rest is its own.
    rng = random.Random(5)
    notice = " ".join(f"n{i}" for i in range(90))
    rows = [f"{notice} {' '.join(f'w{rng.randrange(10**6)}' for _ in range(105))}" for _ in range(1500)]
    rows.append(rows[7] + " end")
    signed = jaccard_join.signatures(docs(rows), 4).withColumnRenamed("doc_id", "id")
    met = components(jaccard_join.likely_links(signed, 0.8, 4))
    assert {(r.node, r.component) for r in met.collect()} == {(7, 7), (1500, 7)}


def test_documents_without_an_id(spark):
    rows = [(1, "a b c d e f"), (None, "a b c  d e f"), (None, "q r s t u v w"), (None, "q r s t u v w x"), (2, "other words")]
    found = similar_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(((r.doc_id, r.class_id) for r in found), key=str) == [(1, 1), (2, 2), (None, 1), (None, None), (None, None)]


def test_shingle_counts():
    rows = [t.encode() for t in (" a b", "", "a b c d e f", "\n", "a b c d e f", "x")]
    grams, counts = shingles(rows)
    assert counts.tolist() == [1, 0, 2, 0, 2, 1]
    assert len(np.unique(grams)) == 4


def test_empty_table_and_components(docs, spark):
    assert similar_documents(docs([])).count() == 0
    edges = spark.createDataFrame([(1, 3), (2, 4), (3, 4), (7, 6), (5, 5), (9, 8), (8, 10), (10, 11)], "a long, b long")
    found = {r.node: r.component for r in components(edges).collect()}
    assert found == {1: 1, 2: 1, 3: 1, 4: 1, 6: 6, 7: 6, 8: 8, 9: 8, 10: 8, 11: 8}
