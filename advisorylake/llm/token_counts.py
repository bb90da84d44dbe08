"""Token counts of whole documents without shipping the tokens.

Byte-level BPE never merges across the gap before a space that follows a
non-space character, so a text is cut there without changing its tokens.
Arrow cuts the texts and finds the distinct pieces, so that Python only sees
each of these once per group of texts. New ones go to the tokenizer in batches
of bounded size, and only lengths leave the Arrow function.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from advisorylake.llm.common import load_tokenizer, map_batches, read, read_file, slices_by_size, tokenizer_file

BATCH_CHARS = 1 << 20
CACHED_PIECES = 1 << 20
# Arrow's own \s knows ASCII spaces only; this one holds the characters of Python's \s.
SPACE_AFTER_SPACE = r"[\t-\r\x1c-\x1f\x{85}\pZ] "
SAFE_SPACE = re.compile(r" (?<=\S )")


def cut_at_spaces(texts: pa.StringArray) -> pa.ListArray:
    """The pieces of each text between the spaces that follow a non-space character or begin a text."""
    pieces = pc.split_pattern(texts, " ")
    odd = np.flatnonzero(pc.match_substring_regex(texts, SPACE_AFTER_SPACE))
    if not len(odd):
        return pieces
    cut = pa.array(map(SAFE_SPACE.split, texts.take(pa.array(odd)).to_pylist()), pieces.type)
    order = np.arange(len(texts))
    order[odd] = len(texts) + np.arange(len(odd))
    return pa.concat_arrays([pieces, cut]).take(pa.array(order))


class PieceCounter:
    """Token counts of texts under one byte-level BPE tokenizer."""

    def __init__(self, model: bytes):
        self.tokenizer = load_tokenizer(model)
        self.known: dict[str, int] = {}

    def learn(self, pieces: list[str]) -> None:
        """Count the tokens of ``pieces``; each one follows a space in its text."""
        batch, size = [], 0
        for piece in pieces:
            batch.append(piece)
            size += len(piece)
            if size >= BATCH_CHARS:
                self._encode(batch)
                batch, size = [], 0
        self._encode(batch)

    def _encode(self, batch: list[str]) -> None:
        encoded = self.tokenizer.encode_batch_fast([f" {p}" for p in batch], add_special_tokens=False)
        self.known.update(zip(batch, map(len, encoded)))

    def count(self, texts: pa.StringArray) -> np.ndarray:
        """The number of tokens of each text."""
        cut = cut_at_spaces(texts)
        heads = self.tokenizer.encode_batch_fast(pc.list_element(cut, 0).to_pylist(), add_special_tokens=False)
        rest = pc.list_slice(cut, 1)
        coded = rest.flatten().dictionary_encode()
        pieces = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self.known) > CACHED_PIECES:
            self.known = {p: self.known[p] for p in pieces if p in self.known}
        self.learn([p for p in pieces if p not in self.known])
        tokens = np.fromiter(map(self.known.__getitem__, pieces), np.int64, len(pieces))
        upto = np.r_[0, np.cumsum(tokens[coded.indices])]
        ends = np.cumsum(pc.list_value_length(rest))
        return np.fromiter(map(len, heads), np.int64, len(heads)) + np.diff(upto[ends], prepend=0)


@lru_cache(maxsize=2)
def piece_counter(model: bytes) -> PieceCounter:
    """One counter per worker process, kept between tasks."""
    return PieceCounter(model)


def token_counts(docs: DataFrame, tokenizer: str, limit: int = 512) -> DataFrame:
    """Bytes and tokens of each document: doc_id, n_bytes, n_tokens, over_limit.

    ``tokenizer`` is the path of a byte-level BPE file of the tokenizers
    library without a prefix space. Counts are those of the library for the
    whole text, special strings included, without added tokens. Null and empty
    texts have 0 tokens; repeated rows stay; other columns are ignored.
    """
    model = read_file(tokenizer)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = piece_counter(model)
        for batch in batches:
            slices = slices_by_size(batch.column(2), np.cumsum(batch.column(1)), 4 * BATCH_CHARS)
            counts = [pa.array(counter.count(texts)) for texts in slices]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.concat_arrays(counts)], ["doc_id", "n_bytes", "n_tokens"]
            )

    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), text.alias("text"))
    counted = map_batches(rows, count, "doc_id long, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of all documents, to size training runs and find over-long texts."""
    return token_counts(read(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))
