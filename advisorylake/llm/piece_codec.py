"""Encoding and decoding with SentencePiece BPE vocabularies.

Merge-type vocabularies join the adjacent pair of symbols with the best
score, leftmost first, until no pair is a piece. A word's pairs wait in an
agenda ordered by score: a short list for usual words, a heap for long ones.
No piece of such a vocabulary goes on past a word's end, so texts are cut into
words, each distinct word is encoded once per worker, and every new word is
checked against the sentencepiece library in the same Arrow batch.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from advisorylake.llm.common import groups_by_size, map_batches, read, read_file, tokenizer_file

SPACE = "▁"
WORD = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
SHORT_WORD = 48
CACHED_WORDS = 1 << 19
GROUP_CHARS = 1 << 20
NO_RANK = float("inf")


class PieceCodec:
    """Encoder and decoder of one BPE vocabulary with byte fallback."""

    def __init__(self, model: bytes, check: bool = True):
        from sentencepiece import SentencePieceProcessor

        self.library = SentencePieceProcessor(model_proto=model)
        size = self.library.get_piece_size()
        self.pieces = [self.library.id_to_piece(i) for i in range(size)]
        special = [self.library.is_control(i) or self.library.is_unknown(i) or self.library.is_byte(i) for i in range(size)]
        self.ids = {p: i for i, p in enumerate(self.pieces) if not special[i]}
        if any(SPACE in p.lstrip(SPACE) for p in self.ids):
            raise ValueError("the vocabulary has pieces that go on past a word's end")
        #: The lower, the earlier a pair is merged.
        self.ranks = {p: -self.library.get_score(i) for p, i in self.ids.items()}
        self.byte_ids = {int(p[3:5], 16): i for i, p in enumerate(self.pieces) if self.library.is_byte(i)}
        self.bytes_of = {i: b for b, i in self.byte_ids.items()}
        self.controls = {i for i in range(size) if self.library.is_control(i)}
        #: What each id stands for on its own; null for bytes that are part of a character.
        self.texts = ["" if i in self.controls else p for i, p in enumerate(self.pieces)]
        for i, byte in self.bytes_of.items():
            self.texts[i] = chr(byte) if byte < 128 else None
        self.check = check
        self.words: dict[str, bytes] = {}

    def merge_short(self, symbols: list[str]) -> list[str]:
        """Merge with the agenda as a list of the pairs' ranks, in text order."""
        rank = self.ranks.get
        agenda = [rank(a + b, NO_RANK) for a, b in zip(symbols, symbols[1:])]
        while agenda and (best := min(agenda)) != NO_RANK:
            i = agenda.index(best)
            symbols[i] += symbols.pop(i + 1)
            del agenda[i]
            if i < len(agenda):
                agenda[i] = rank(symbols[i] + symbols[i + 1], NO_RANK)
            if i:
                agenda[i - 1] = rank(symbols[i - 1] + symbols[i], NO_RANK)
        return symbols

    def merge_long(self, symbols: list[str]) -> list[str]:
        """The same merges with a heap, for words where searching a list would be slow."""
        after = [*range(1, len(symbols)), -1]
        before = [*range(-1, len(symbols) - 1)]

        def pair(i: int) -> tuple[float, int, str] | None:
            text = symbols[i] + symbols[after[i]]
            return (self.ranks[text], i, text) if text in self.ranks else None

        agenda = [p for i in range(len(symbols) - 1) if (p := pair(i))]
        heapify(agenda)
        while agenda:
            _, i, text = heappop(agenda)
            j = after[i]
            if not symbols[i] or j < 0 or symbols[i] + symbols[j] != text:
                continue
            symbols[i], symbols[j], after[i] = text, "", after[j]
            if after[i] >= 0:
                before[after[i]] = i
                if found := pair(i):
                    heappush(agenda, found)
            if before[i] >= 0 and (found := pair(before[i])):
                heappush(agenda, found)
        return [s for s in symbols if s]

    def encode_word(self, word: str) -> list[int]:
        """The ids of one word with its leading space marks."""
        merged = (self.merge_short if len(word) <= SHORT_WORD else self.merge_long)(list(word))
        out: list[int] = []
        for piece in merged:
            if (known := self.ids.get(piece)) is not None:
                out.append(known)
            elif self.byte_ids:
                out += [self.byte_ids[b] for b in piece.encode()]
            else:
                out.append(self.library.unk_id())
        return out

    def learn(self, words: set[str]) -> None:
        """Encode new words and hold them against the library, which adds one space mark itself."""
        new = list(words)
        found = [self.encode_word(w) for w in new]
        if self.check:
            expected = self.library.encode([w[1:] for w in new], num_threads=1)
            for word, ids, right in zip(new, found, expected):
                if ids != right and word != SPACE:
                    raise ValueError(f"encoding differs from the sentencepiece library for {word[:80]!r}")
        self.words.update((w, array("i", ids).tobytes()) for w, ids in zip(new, found))

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as packed 32-bit integers."""
        cut = [WORD.findall(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts]
        if len(self.words) > CACHED_WORDS:
            self.words.clear()
        self.learn(set().union(*cut).difference(self.words))
        known = self.words.__getitem__
        return [b"".join(map(known, words)) for words in cut]

    def decode(self, ids: list[int]) -> str:
        """The text of ``ids``: one leading space mark goes, bytes are joined into characters."""
        found = [self.texts[i] for i in ids]
        if None not in found:
            return "".join(found).removeprefix(SPACE).replace(SPACE, " ")
        out: list[str] = []
        run = bytearray()
        for i in ids:
            if (byte := self.bytes_of.get(i)) is not None:
                run.append(byte)
                continue
            if run:
                out.append(run.decode(errors="replace"))
                run.clear()
            if i not in self.controls:
                out.append(self.pieces[i])
        if run:
            out.append(run.decode(errors="replace"))
        return "".join(out).removeprefix(SPACE).replace(SPACE, " ")


@lru_cache(maxsize=2)
def codec(model: bytes) -> PieceCodec:
    """One codec per worker process, kept between tasks."""
    return PieceCodec(model)


def encoded_groups(pieces: PieceCodec, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """``doc_id`` and ``ids`` for a batch of doc_id and text, in groups of about a million characters."""
    start = 0
    for group in groups_by_size(batch.column(1).to_pylist(), GROUP_CHARS):
        packed = pieces.encode(group)
        offsets = np.cumsum([0, *(len(p) // 4 for p in packed)]).astype(np.int32)
        ids = pa.ListArray.from_arrays(offsets, np.frombuffer(b"".join(packed), np.int32))
        yield pa.RecordBatch.from_arrays([batch.column(0).slice(start, len(group)), ids], ["doc_id", "ids"])
        start += len(group)


def with_texts(pieces: PieceCodec, batch: pa.RecordBatch) -> pa.RecordBatch:
    """A batch of doc_id and ids with the decoded ``text``."""
    texts = [pieces.decode(ids.values.to_numpy().tolist() if ids.is_valid else []) for ids in batch.column(1)]
    return pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], ["doc_id", "ids", "text"])


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))


def encode_texts(docs: DataFrame, model_path: str) -> DataFrame:
    """``doc_id`` and the ``ids`` of each whole text, without begin and end ids.

    Null and empty texts have no ids. Repeated rows stay; other columns are ignored.
    """
    model = read_file(model_path)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from encoded_groups(codec(model), batch)

    return map_batches(_texts(docs), encode, "doc_id long, ids array<int>")


def decode_ids(encoded: DataFrame, model_path: str) -> DataFrame:
    """``encoded`` (doc_id, ids) with the decoded ``text``; null ids give an empty text."""
    model = read_file(model_path)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield with_texts(codec(model), batch)

    return map_batches(encoded.select("doc_id", "ids"), decode, "doc_id long, ids array<int>, text string")


def round_trip(docs: DataFrame, model_path: str) -> DataFrame:
    """``encode_texts`` followed by ``decode_ids``, in one pass and one Python worker a task."""
    model = read_file(model_path)

    def both(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group in encoded_groups(codec(model), batch):
                yield with_texts(codec(model), group)

    return map_batches(_texts(docs), both, "doc_id long, ids array<int>, text string")


def document_piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of each document's ids and of the text they decode to, to compare two corpus builds."""
    coded = round_trip(read(spark, data_dir, "documents"), tokenizer_file("piece_bpe_32k.model"))
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )
