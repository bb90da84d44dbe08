"""Fill-in-the-middle training texts, cut at line boundaries that a learned rank index finds.

A text is cut into prefix, middle and suffix at two of its line boundaries and
put together so that a model learns to write the middle last: either
``<P>prefix<S>suffix<M>middle`` (form psm) or ``<S>suffix<P>prefix<M>middle``
(form spm). Which boundaries and which form follow from a hash of the document
id, so reruns agree and no row depends on another.

The boundaries of a batch of texts are one rising sequence of byte offsets. The
index stores it as straight segments, each within a set error of the offsets it
covers, plus one byte a boundary for what the line is off by. The k-th boundary
is the segment's prediction for rank k, corrected by that byte.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from advisorylake.llm.common import map_batches, read

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"

# Largest error of a segment, so that a correction fits one signed byte.
MAX_ERROR = 127

# Bytes of text worked on at once.
SLICE_BYTES = 2 << 20


class RankIndex:
    """A rising sequence of whole numbers, stored as straight segments and one byte a member."""

    def __init__(self, offsets: np.ndarray):
        first, last = np.zeros(1, np.int64), np.full(1, len(offsets) - 1, np.int64)
        done = []
        # Halve the segments that miss an offset by too much until none does.
        while len(first):
            ranks, segment = _members(first, last)
            base, rise, run = offsets[first], offsets[last] - offsets[first], np.maximum(last - first, 1)
            error = offsets[ranks] - (base[segment] + rise[segment] * (ranks - first[segment]) // run[segment])
            starts = np.concatenate([[0], np.cumsum(last - first + 1)[:-1]])
            fits = np.maximum.reduceat(np.abs(error), starts) <= MAX_ERROR
            done.append(np.stack([first, base, rise, run], 1)[fits])
            first, last = first[~fits], last[~fits]
            middle = (first + last) // 2
            first, last = np.concatenate([first, middle + 1]), np.concatenate([middle, last])
        segments = np.concatenate(done)
        self.first, self.base, self.rise, self.run = segments[np.argsort(segments[:, 0])].T
        ranks = np.arange(len(offsets))
        self.residual = (offsets - self.predict(ranks)).astype(np.int8)

    def predict(self, ranks: np.ndarray) -> np.ndarray:
        """Each rank's offset as its segment gives it."""
        at = np.searchsorted(self.first, ranks, side="right") - 1
        return self.base[at] + self.rise[at] * (ranks - self.first[at]) // self.run[at]

    def __getitem__(self, ranks: np.ndarray) -> np.ndarray:
        """The exact offsets at ``ranks``."""
        return self.predict(ranks) + self.residual[ranks]


def _members(first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every rank of the segments, and the segment that each belongs to."""
    sizes = last - first + 1
    segment = np.repeat(np.arange(len(first)), sizes)
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes) + first[segment], segment


def line_boundaries(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The boundaries of all texts in ``data`` and the rank of each text's first one.

    ``data`` holds the texts' bytes one after the other and ``ends`` where each
    text ends, led by 0. A text of n lines has n + 1 boundaries, its start and
    end included; a last line may lack its newline.
    """
    after = np.flatnonzero(data == 10) + 1
    inner = after[~np.isin(after, ends)]
    filled = np.flatnonzero(np.diff(ends) > 0)
    offsets = np.concatenate([ends[:-1], inner, ends[1:][filled]])
    owner = np.concatenate([
        np.arange(len(ends) - 1), np.searchsorted(ends, inner, side="right") - 1, filled,
    ])
    order = np.lexsort((offsets, owner))
    return offsets[order], np.searchsorted(owner[order], np.arange(len(ends)))


def _slices(batch: pa.RecordBatch, column: int) -> Iterator[pa.RecordBatch]:
    """``batch`` in runs of rows with about SLICE_BYTES of text each."""
    lengths = np.asarray(pc.binary_length(batch.column(column)).fill_null(0))
    group = np.cumsum(lengths) // SLICE_BYTES
    edges = np.concatenate([[0], np.flatnonzero(np.diff(group)) + 1, [batch.num_rows]])
    for start, end in zip(edges[:-1], edges[1:]):
        if end > start:
            yield batch.slice(start, end - start)


def _arrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (doc_id, text, cut_a, cut_b, form) as rows of ARRANGED."""
    for whole in batches:
        for batch in _slices(whole, 1):
            texts = batch.column(1).to_pylist()
            data = [(t or "").encode() for t in texts]
            ends = np.concatenate([[0], np.cumsum([len(d) for d in data])]).astype(np.int64)
            text = b"".join(data)
            values = np.frombuffer(text, np.uint8)
            offsets, first = line_boundaries(values, ends)
            lines = np.diff(first) - 1
            index = RankIndex(offsets)
            cuts = [np.asarray(batch.column(i)).astype(np.int64) % (lines + 1) for i in (2, 3)]
            low, high = (index[first[:-1] + pick(*cuts)] for pick in (np.minimum, np.maximum))
            # A code point starts at each byte that doesn't continue one.
            points = np.concatenate([[0], np.cumsum((values & 0xC0) != 0x80)])
            forms, outputs = [], []
            marks = PREFIX.encode(), SUFFIX.encode(), MIDDLE.encode()
            for i, form in enumerate(batch.column(4).to_pylist()):
                if not data[i] or any(mark in data[i] for mark in marks):
                    form = "plain"
                prefix, middle, suffix = text[ends[i]:low[i]], text[low[i]:high[i]], text[high[i]:ends[i + 1]]
                p, s, m = marks[0] + prefix, marks[1] + suffix, marks[2] + middle
                outputs.append({"plain": data[i], "psm": p + s + m, "spm": s + p + m}[form])
                forms.append(form)
            plain = np.array(forms) == "plain"
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(lines), pa.array(forms, pa.string()),
                 pa.array(points[low] - points[ends[:-1]], mask=plain), pa.array(points[high] - points[low], mask=plain),
                 pa.array(outputs, pa.binary()).cast(pa.string())],
                ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"],
            )


ARRANGED = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string"


def fill_in_middle(docs: DataFrame, seed: int = 7, percent: int = 100, spm_percent: int = 50) -> DataFrame:
    """Each document's text arranged for learning to fill in its middle.

    ``docs`` has doc_id and text; other columns are ignored, and every row gives
    one row. Returns doc_id, n (lines), form, prefix_chars and middle_chars in
    code points (null if plain), and output. A text stays as it is (form plain)
    when it is null or empty, holds one of the marks, or isn't among the
    ``percent`` of documents to rearrange; ``spm_percent`` of the others put the
    suffix first. Rows with the same id get the same draws, and so do all rows
    without an id.
    """
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    cut_a, cut_b, kept, order = (F.conv(F.substring("drawn", at, 8), 16, 10).cast("long") for at in (1, 9, 17, 25))
    form = F.when(kept % 100 >= percent, "plain").when(order % 100 < spm_percent, "spm").otherwise("psm")
    rows = docs.select("doc_id", "text", drawn.alias("drawn")).select(
        F.col("doc_id").cast("long"), "text", cut_a.alias("cut_a"), cut_b.alias("cut_b"), form.alias("form")
    )
    return map_batches(rows, _arrange, ARRANGED)


def restored(output: Column, form: Column) -> Column:
    """The text that ``output`` was made from."""
    prefix_first = F.split_part(F.substr(output, F.lit(len(PREFIX) + 1)), F.lit(SUFFIX), F.lit(1))
    suffix_last = F.split_part(F.split_part(output, F.lit(SUFFIX), F.lit(2)), F.lit(MIDDLE), F.lit(1))
    suffix_first = F.split_part(F.substr(output, F.lit(len(SUFFIX) + 1)), F.lit(PREFIX), F.lit(1))
    prefix_last = F.split_part(F.split_part(output, F.lit(PREFIX), F.lit(2)), F.lit(MIDDLE), F.lit(1))
    middle = F.split_part(output, F.lit(MIDDLE), F.lit(2))
    return (
        F.when(form == "psm", F.concat(prefix_first, middle, suffix_last))
        .when(form == "spm", F.concat(prefix_last, middle, suffix_first))
        .otherwise(output)
    )


def arranged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's arrangement, with digests of its output and of the text rebuilt from it."""
    arranged = fill_in_middle(read(spark, data_dir, "documents"))
    return arranged.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )
