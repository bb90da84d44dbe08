from __future__ import annotations

import pytest

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture()
def docs(spark):
    """Documents from texts, or from (text, lang, source) tuples, with doc_ids from 0."""

    def make(rows):
        full = [r if isinstance(r, tuple) else (r, "en", "a") for r in rows]
        return spark.createDataFrame([(i, *r, len(r[0] or "")) for i, r in enumerate(full)], DOCS)

    return make
