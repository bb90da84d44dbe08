"""Mixing against a plain computation of the targets."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from advisorylake.llm.mixing import copies


def plain_targets(sizes: dict, weights=(3, 1, 2), share=1.5) -> dict:
    """Give by weight, stop at twice the size, and share the excess again until none is above."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % 3] for i, s in enumerate(order)}
    full: set = set()
    while True:
        left = share * sum(sizes.values()) - sum(2 * sizes[s] for s in full)
        rest = sum(weight[s] for s in order if s not in full)
        target = {s: 2 * sizes[s] if s in full else left * weight[s] / rest for s in order}
        above = {s for s in order if s not in full and target[s] >= 2 * sizes[s]}
        if not above:
            return target
        full |= above


def test_sources_reach_their_targets(docs):
    rng = random.Random(5)
    rows = [("w " * (rng.randint(1, 400) if rng.random() < 0.95 else 4000), "en", rng.choice(["a", "a", "b", "c", "é", None]))
            for _ in range(600)]
    rows += [("same text here", "en", "b")] * 300 + [(None, None, None), ("", "en", "a"), (" \n\t", "en", "c")]
    table = docs(rows)
    found = copies(table).join(table.select("doc_id", "source"), "doc_id").collect()
    sizes: dict = {}
    for text, _, source in rows:
        sizes[source] = sizes.get(source, 0) + len((text or "").split())
    expected = plain_targets(sizes)
    assert len(found) == len(rows)
    for source, size in sizes.items():
        own = [r for r in found if r.source == source]
        assert {r.source_size for r in own} == {size}
        assert abs(own[0].target - expected[source]) < 1e-6 * expected[source]
        assert abs(sum(r.copies * r.size for r in own) - expected[source]) <= 4
        assert all(0 <= r.copies <= 2 for r in own)


def test_reruns_agree_and_small_tables_work(docs):
    table = docs([("a b c", "en", "x"), ("a b", "en", "x"), ("d", "en", "y"), ("d", "en", "y")])
    assert sorted(copies(table).collect()) == sorted(copies(table).collect())
    assert copies(docs([])).count() == 0
    assert copies(docs([None])).select(F.sum("copies")).first()[0] == 1
