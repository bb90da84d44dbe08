"""Fill-in-the-middle texts equal a plain cut at the same lines, and give their texts back."""

from __future__ import annotations

import hashlib
import re

import numpy as np
from pyspark.sql import functions as F

from advisorylake.llm import fill_in_middle as fim

# Made up for the tests: line ends of all kinds, marks inside texts, odd characters.
TEXTS = [
    None, "", "\n", "one line", "a\nb\nc\n", "a\n\n\nb", "é\n漢字\n🙂 end", "with <P> inside\nx", "<S", "x\r\ny z\n",
    "long line " * 3000 + "\nshort\n" * 50, "last\n" * 20_000,
]


def arranged_plainly(doc_id, text):
    """What the operator promises, cut from a list of lines."""
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in (0, 8, 16, 24)]
    a, b = sorted(x % (len(lines) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(part) for part in (lines[:a], lines[a:b], lines[b:]))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")):
        return (doc_id, len(lines), "plain", None, None, text)
    if h[3] % 100 < 50:
        return (doc_id, len(lines), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}")
    return (doc_id, len(lines), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}")


def test_arrangements_equal_a_plain_cut_and_are_reversible(spark, docs):
    texts = TEXTS + [f"line {i}\n" * (i % 7) + "end" for i in range(200)]
    result = fim.fill_in_middle(docs(texts)).withColumn("back", fim.restored(F.col("output"), F.col("form")))
    rows = {r["doc_id"]: r for r in result.collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        assert tuple(rows[i])[:6] == arranged_plainly(i, text)
        assert rows[i]["back"] == (text or "")
    assert {r["form"] for r in rows.values()} == {"plain", "psm", "spm"}


def test_rates_repeats_missing_ids_and_empty_tables(spark, docs):
    table = docs(["a\nb\nc"] * 50)
    assert {r["form"] for r in fim.fill_in_middle(table, percent=0).collect()} == {"plain"}
    assert {r["form"] for r in fim.fill_in_middle(table, spm_percent=100).collect()} == {"spm"}
    nameless = table.withColumn("doc_id", F.lit(None).cast("long")).withColumn("output", F.lit("clash"))
    assert fim.fill_in_middle(nameless).select("output").distinct().count() == 1
    assert fim.fill_in_middle(nameless).count() == 50
    assert fim.fill_in_middle(table.limit(0)).count() == 0


def test_index_gives_back_every_offset():
    rng = np.random.default_rng(1)
    for steps in (np.zeros(1), np.ones(5000), rng.integers(0, 5, 5000), rng.pareto(1, 5000) * 100, np.zeros(300)):
        offsets = np.cumsum(steps.astype(np.int64))
        index = fim.RankIndex(offsets)
        assert (index[np.arange(len(offsets))] == offsets).all()
        assert len(index.first) <= len(offsets)
    assert len(fim.RankIndex(np.arange(100_000) * 80).first) == 1
