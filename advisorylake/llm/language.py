"""Language identification with naive Bayes over hashed character n-grams.

Training counts n-grams of two and three characters per language in one pass
over the labelled texts. The matrix of log-probabilities has a fixed number of
rows and a column per language, so it is small enough to send to every task,
where numpy scores whole Arrow batches.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from advisorylake.llm.common import map_batches, read

UNKNOWN = "und"
BUCKETS = 1 << 14
#: Beyond this many n-grams a longer text doesn't make a prediction surer.
EVIDENCE = 200
CHUNK_CHARS = 1 << 18


@dataclass(frozen=True)
class LanguageModel:
    """Languages and ``log P(bucket | language)``, one row per bucket; priors are equal."""

    languages: tuple[str, ...]
    log_probability: np.ndarray


def has_letter(text: str | None) -> bool:
    return text is not None and any(map(str.isalpha, text))


def gram_buckets(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed n-grams of all texts in a row, and where each text begins (plus the end).

    A text of n characters gives n + 1 pairs and n triples over its lower-case
    form between two line ends, so that even one letter has features.
    """
    joined = "".join(f"\n{t.lower()}\n\n" for t in texts)
    sizes = np.fromiter((len(t.lower()) + 3 for t in texts), np.int64, len(texts))
    codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    pairs = codes[:-1] * np.uint64(0x9E3779B97F4A7C15) + codes[1:] * np.uint64(0xC2B2AE3D27D4EB4F)
    triples = pairs[:-1] * np.uint64(0xFF51AFD7ED558CCD) + codes[2:] * np.uint64(0xC4CEB9FE1A85EC53)
    shift = np.uint64(64 - BUCKETS.bit_length() + 1)
    grams = np.empty((len(codes), 2), np.uint16)
    grams[:-1, 0], grams[-1, 0] = pairs >> shift, 0
    grams[:-2, 1], grams[-2:, 1] = triples >> shift, 0
    return grams, np.concatenate([[0], np.cumsum(sizes)])


def chunks(texts: list[str]) -> Iterator[tuple[int, int]]:
    """Ranges of ``texts`` of about CHUNK_CHARS characters; a longer text has its own."""
    start, size = 0, 0
    for i, text in enumerate(texts):
        if i > start and size + len(text) > CHUNK_CHARS:
            yield start, i
            start, size = i, 0
        size += len(text)
    if start < len(texts):
        yield start, len(texts)


def train(labelled: DataFrame) -> LanguageModel:
    """Fit on all rows of ``labelled`` (text, lang); rows with a null or no letter are left out.

    Each task sums its own counts, then Spark adds them up per language and
    bucket, so no language's rows meet in one task. The result holds at most
    BUCKETS numbers per language.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            by_lang: dict[str, list[str]] = {}
            for text, lang in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if has_letter(text):
                    by_lang.setdefault(lang, []).append(text)
            for lang, texts in by_lang.items():
                total = totals.setdefault(lang, np.zeros(BUCKETS, np.int64))
                for a, b in chunks(texts):
                    total += np.bincount(gram_buckets(texts[a:b])[0].ravel(), minlength=BUCKETS)
        for lang, total in totals.items():
            used = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(used), pa.string()), pa.array(used, pa.int32()), pa.array(total[used], pa.int64())],
                ["lang", "bucket", "n"],
            )

    rows = labelled.select("text", "lang").where("text is not null and lang is not null")
    counted = map_batches(rows, count, "lang string, bucket int, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    per_lang = counted.groupBy("lang").agg(F.collect_list("bucket").alias("b"), F.collect_list("n").alias("n"))
    found = sorted(per_lang.collect(), key=lambda r: r.lang)
    counts = np.ones((BUCKETS, len(found)))
    for k, row in enumerate(found):
        counts[row.b, k] += row.n
    return LanguageModel(tuple(r.lang for r in found), np.log(counts / counts.sum(axis=0)).astype(np.float32))


def score_texts(model: LanguageModel, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
    """The most probable language of each text and its probability."""
    names, scores = [UNKNOWN] * len(texts), np.zeros(len(texts))
    known = [i for i, t in enumerate(texts) if has_letter(t)] if model.languages else []
    for a, b in chunks([texts[i] for i in known]):
        rows = known[a:b]
        grams, starts = gram_buckets([texts[i] for i in rows])
        columns = np.ascontiguousarray(model.log_probability.T)
        sums = np.stack([np.add.reduceat(c[grams[:, 0]] + c[grams[:, 1]], starts[:-1], dtype=np.float64) for c in columns], 1)
        n = 2 * np.diff(starts)[:, None]
        sums *= np.minimum(n, EVIDENCE) / n
        odds = np.exp(sums - sums.max(axis=1, keepdims=True))
        best = odds.argmax(axis=1)
        for i, k, p in zip(rows, best, 1 / odds.sum(axis=1)):
            names[i], scores[i] = model.languages[k], p
    return names, scores


def predict(docs: DataFrame, model: LanguageModel, *keep: str) -> DataFrame:
    """The columns ``keep`` of ``docs`` with ``lang_pred`` and ``score`` (0 to 1), from the text alone.

    A text that is null or has no letter gets 'und' and 0, as does every text
    when nothing was learned.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores = score_texts(model, batch.column(batch.num_columns - 1).to_pylist())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(names, pa.string()), pa.array(scores)], [*keep, "lang_pred", "score"]
            )

    rows = docs.select(*keep, F.col("text").alias("text_to_score"))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields[:-1])
    return map_batches(rows, score, f"{schema}, lang_pred string, score double")


def held_out() -> Column:
    """True for the quarter of documents that training never sees."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, with a held-out quarter to measure accuracy on."""
    docs = read(spark, data_dir, "documents").withColumn("held_out", held_out())
    model = train(docs.where("not held_out"))
    return predict(docs, model, "doc_id", "held_out")
