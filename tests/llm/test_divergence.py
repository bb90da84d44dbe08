"""Source divergence equals a comparison of plain dictionaries."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from itertools import permutations

import pytest

from advisorylake.llm import divergence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def compared_plainly(rows, min_docs, top):
    """The operator's result for (text, lang, source) rows, from whole dictionaries."""
    counts, docs = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        small = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        found = TERM.findall(small)
        counts[lang or "", source or ""].update(found)
        docs[lang or ""].update(set(found))
    out = set()
    for lang in docs:
        kept = {t for t, n in docs[lang].items() if n >= min_docs}
        mine = {s: {t: c[t] for t in kept} for (lg, s), c in counts.items() if lg == lang}

        def shares(count):
            total = sum(count.values()) + 5 * len(kept)
            return {t: 1 + 1_000_000_000 * (count[t] + 5) // total for t in kept}

        whole = shares({t: sum(c[t] for c in mine.values()) for t in kept})
        p = {s: shares(c) for s, c in mine.items()}
        found = defaultdict(list)
        for a, b in permutations(mine, 2):
            found[a, "pair"].append((-sum(abs(p[a][t] - p[b][t]) for t in kept), b.encode()))
        for a in mine:
            found[a, "term"] = [(whole[t] - p[a][t], t.encode()) for t in kept if mine[a][t] and p[a][t] > whole[t]]
        for (source, part), values in found.items():
            for rank, (value, item) in enumerate(sorted(values), 1):
                if part == "pair" or rank <= top:
                    out.add((lang, source, part, item.decode(), -value, rank))
    return out


def made_up_rows(n):
    """Texts of random words whose use differs by source; made up for the test."""
    rng = random.Random(3)
    words = [f"{a}{b}" for a in ("Ab", "é", "Ü", "x", "漢", "ZZ") for b in "abcdefghijkl"]
    rows = []
    for _ in range(n):
        source = rng.choice(["a", "a", "a", "b", "c", "É", None, ""])
        start = first_word(source)
        text = rng.choice([" ", "-1", "[", "\n"]).join(rng.choice(words[start:]) for _ in range(rng.randrange(30)))
        rows.append((text, rng.choice(["en", "en", "de", None]), source))
    return rows + [(None, "en", "silent"), ("", "fr", "x"), ("once", "fr", "y"), ("once", "fr", "z"), (None, None, None)]


def first_word(source):
    return 7 * len(source or "") + (10 if source in ("b", "É") else 0)


@pytest.mark.parametrize("small", [False, True])
def test_result_equals_whole_dictionaries(spark, docs, monkeypatch, small):
    if small:
        # Several blocks, tiles and hand-overs, as large tables have them.
        monkeypatch.setattr(divergence, "BLOCK_TERMS", 10)
        monkeypatch.setattr(divergence, "TILE_SOURCES", 3)
    rows = made_up_rows(400)
    got = [tuple(r) for r in divergence.source_divergence(docs(rows), min_docs=5, top_terms=7).collect()]
    assert len(got) == len(set(got))
    assert set(got) == compared_plainly(rows, 5, 7)


def test_empty_table_and_columns_of_other_names(spark, docs):
    assert divergence.source_divergence(docs([]).limit(0)).count() == 0
    table = docs([("word", "en", "a"), ("word", "en", "b")]).selectExpr("*", "1 as term", "2 as rank", "3 as block")
    assert {r["value"] for r in divergence.source_divergence(table, min_docs=1).collect()} == {0}
