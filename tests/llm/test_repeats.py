"""Removed passages against a search for every string of the length."""

from __future__ import annotations

import random

import pytest

from advisorylake.llm import repeats
from advisorylake.llm.repeats import LENGTH, remove_repeats


def texts() -> list[str | None]:
    """Passages that overlap, touch, repeat within a text and differ by single bytes, and odd texts."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdé") for _ in range(rng.randint(1, 9)))
    passages = [" ".join(word() for _ in range(rng.randint(10, 60))) for _ in range(12)]
    out: list[str | None] = []
    for _ in range(70):
        text = "".join(rng.choice(passages)[rng.randint(0, 40):][:rng.randint(60, 400)] + word() for _ in range(rng.randint(1, 5)))
        if rng.random() < 0.3:
            at = rng.randrange(len(text))
            text = text[:at] + "#" + text[at + 1:]
        out.append(text)
    return [*out, out[3], out[3], None, "", "x" * 99, "x" * 100, "x" * 350, "ab" * 200, " ", "y" * 100, "y" * 101]


def expected(rows: list[str | None]) -> dict[int, tuple[int, list[tuple[int, int]], bytes]]:
    seen: set[bytes] = set()
    out = {}
    for i, row in enumerate(rows):
        text = (row or "").encode()
        gone = bytearray(len(text) + 1)
        for at in range(len(text) - LENGTH + 1):
            part = text[at:at + LENGTH]
            if part in seen:
                gone[at:at + LENGTH] = b"\1" * LENGTH
            seen.add(part)
        edges = [k for k in range(len(text) + 1) if gone[k] != (gone[k - 1] if k else 0)]
        out[i] = (len(text), [*zip(edges[::2], edges[1::2])], bytes(b for b, g in zip(text, gone) if not g))
    return out


def found(docs) -> dict:
    return {r.doc_id: (r.n_bytes, [tuple(s) for s in r.removed], bytes(r.kept)) for r in remove_repeats(docs).collect()}


@pytest.mark.parametrize("crowd", [repeats.CROWD, 3])
def test_every_repeated_passage_is_removed(docs, monkeypatch, crowd):
    monkeypatch.setattr(repeats, "CROWD", crowd)
    assert found(docs(texts())) == expected(texts())


def test_long_text_and_empty_table(docs):
    rng = random.Random(6)
    text = "".join(rng.choice("abcdefgh ") for _ in range(2_500_000))
    rows = [text, "!" + text[1_048_000:1_049_000] + "?", text[:500_000]]
    table = found(docs(rows))
    assert [table[i][1] for i in range(3)] == [[], [(1, 1001)], [(0, 500_000)]]
    assert found(docs([])) == {}


def test_rows_that_repeat_a_document_are_one_place(docs):
    twice = docs(["z" + "0123456789" * 9 + "abcdefghijk"]).withColumnsRenamed({"lang": "spans"})
    assert [r.removed for r in remove_repeats(twice.unionByName(twice)).collect()] == [[], []]
