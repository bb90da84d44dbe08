"""Which documents the stages of the corpus pipeline keep."""

from __future__ import annotations

import random
from collections import Counter

import pytest
import sentencepiece

import corpus_pipeline
from advisorylake.llm import jaccard_join
from advisorylake.llm.common import tokenizer_file

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def test_languages_reject_only_texts_without_letters(spark, docs):
    unlabelled = [("some text", None, "a"), ("12 %%", None, "a"), (None, None, "a"), ("é", None, "a")]
    kept = corpus_pipeline.identify_languages(spark, docs(unlabelled), "").collect()
    assert sorted((r.doc_id, r.lang) for r in kept) == [(0, "und"), (3, "und")]
    labelled = [("der Hund und die Katze", "de", "a"), ("der Hund", None, "a"), ("12", "de", "a")]
    kept = corpus_pipeline.identify_languages(spark, docs(labelled), "").collect()
    assert sorted((r.doc_id, r.lang) for r in kept) == [(0, "de"), (1, "de")]


def test_near_copies_with_missing_and_repeated_ids(spark):
    rows = [(1, "one two three four five six"), (2, "one two three four five six"), (3, "alone here"), (3, "alone here"), (4, "x"), (4, "y"),
            (5, "x"), (None, "no id"), (None, "alone here")]
    table = spark.createDataFrame([(i, t, "en", "a", len(t)) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    kept = [(r.doc_id, r.text) for r in corpus_pipeline.drop_near_copies(spark, table, "").collect()]
    assert sorted(kept, key=str) == sorted(
        [(1, rows[0][1]), (3, "alone here"), (4, "y"), (5, "x"), (None, "no id"), (None, "alone here")], key=str
    )


def test_near_copies_go_where_all_documents_share_a_notice(spark, docs, monkeypatch):
    # Made-up texts: all hold a notice, and every second one repeats most of the text before it.
    monkeypatch.setattr(jaccard_join, "CROWD", 8)
    rng, notice, texts = random.Random(10), " ".join(f"n{i}" for i in range(100)), []
    for _ in range(200):
        own = " ".join(f"w{rng.randrange(10**6)}" for _ in range(26))
        texts += [f"{notice} {own} {' '.join(f'v{rng.randrange(10**6)}' for _ in range(14))}" for _ in range(2)]
    kept = corpus_pipeline.drop_near_copies(spark, docs(texts), "").collect()
    assert sorted(r.doc_id for r in kept) == list(range(0, 400, 2))


def test_near_copies_go_where_their_signatures_have_no_prefix_in_common(spark, docs):
    # Made-up texts: each second one is just similar enough to the one before it.
    texts = []
    for seed in (16239, 17254, 18943):
        rng = random.Random(seed)
        words = [f"w{rng.randrange(10**6)}" for _ in range(44)]
        texts += [" ".join(words[:40]), " ".join(words[:36] + words[40:])]
    kept = corpus_pipeline.drop_near_copies(spark, docs(texts), "").collect()
    assert sorted(r.doc_id for r in kept) == [0, 2, 4]


def test_mixing_deals_copies_to_each_document_without_an_id(spark):
    rows = [(None if i % 2 else i, " ".join([f"w{i}"] * (5 + i % 3)), "en", "ab"[i % 4 // 2], 0) for i in range(400)]
    mixed = Counter(r.text for r in corpus_pipeline.mix_sources(spark, spark.createDataFrame(rows, DOCUMENTS), "").collect())
    nameless = [mixed[r[1]] for r in rows if r[0] is None]
    assert set(nameless) == {1, 2} and abs(sum(mixed.values()) - 600) < 30


@pytest.mark.parametrize("rows", [0, 40])
def test_the_whole_pipeline_on_small_and_empty_tables(spark, tmp_path, rows):
    # Made-up documents: a copy, missing values, no letters, and an address to redact.
    texts = [f"document {i} tells of {' '.join(f'thing{i * 7 + k}' for k in range(12))}" for i in range(rows)]
    odd = [texts[0], None, "123", "write to ann@mail.test.invalid now please"] if rows else []
    table = [(i, t, None if i % 5 == 0 else "en", None if i % 7 == 0 else "ab"[i % 2], 0) for i, t in enumerate(texts + odd)]
    spark.createDataFrame(table, DOCUMENTS).write.parquet(str(tmp_path / "documents.parquet"))
    pieces = sentencepiece.SentencePieceProcessor(model_file=tokenizer_file("piece_bpe_32k.model"))
    trained_on = {pieces.decode(list(r.ids)) for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    redacted = {t for t in trained_on if t.startswith("write to")}
    assert trained_on - redacted <= set(texts) and bool(trained_on) == bool(rows)
    assert not any("ann@mail" in t for t in redacted)
