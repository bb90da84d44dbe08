"""Passages that repeat across or within documents, down to the byte.

A passage of LENGTH bytes is found through its anchor, the short string in it
with the lowest hash. Stretches of text around equal anchors that are equal as a
whole are settled by sorting; only the first one of each kind goes on. Those meet
in buckets, where an enhanced suffix array is scanned with a stack: each
interval of common prefixes whose members differ to the left is a maximal repeat,
and all its occurrences are known at once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from advisorylake.llm.common import map_batches, partitions, read, staged
from advisorylake.session import ship_package

LENGTH = 100
ANCHOR = 24
#: Bytes looked at together; a longer text is cut into overlapping pieces.
CHUNK = 1 << 20
#: Stretches around one anchor that are compared in one place; more are settled passage by passage.
CROWD = 4096

_MIX = np.uint64(0xD6E8FEB86659FD93)
_BASE = 0x9E3779B97F4A7C15
_PLACES = np.uint64(2 * CHUNK - 1)


def mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * _MIX
    x = (x ^ (x >> np.uint64(32))) * _MIX
    return x ^ (x >> np.uint64(32))


_BYTE = mix(np.arange(1, 257, dtype=np.uint64))
_POWERS = np.cumprod(np.full(2 * CHUNK, _BASE, np.uint64), dtype=np.uint64)
_INVERSE = np.cumprod(np.full(2 * CHUNK, pow(_BASE, -1, 1 << 64), np.uint64), dtype=np.uint64)


class Hashes:
    """Hashes of any substring of ``codes`` in one step, from sums over its prefixes."""

    def __init__(self, codes: np.ndarray):
        self.sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(_BYTE[codes] * _POWERS[:len(codes)], out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * _INVERSE[starts])


def pieces(texts: list[bytes]) -> Iterator[tuple[list[bytes], list[int], list[int]]]:
    """``texts`` in groups of about CHUNK bytes: pieces, the row of each and where it starts there."""
    group, rows, offsets, size = [], [], [], 0
    for row, text in enumerate(texts):
        for at in range(0, max(len(text) - LENGTH + 1, 0), CHUNK - LENGTH):
            piece = text[at:at + CHUNK - 1]
            if size + len(piece) >= 2 * CHUNK:
                yield group, rows, offsets
                group, rows, offsets, size = [], [], [], 0
            group.append(piece)
            rows.append(row)
            offsets.append(at)
            size += len(piece)
    if group:
        yield group, rows, offsets


def stretches(texts: list[bytes]) -> tuple[np.ndarray, ...]:
    """Runs of passages that share an anchor: its hash, the stretch's hash, its text, start and length."""
    codes = np.frombuffer(b"".join(texts), np.uint8)
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    hashes, ends = Hashes(codes), np.cumsum(sizes)
    places = np.arange(len(codes) - ANCHOR + 1)
    grams = hashes.of(places, places + ANCHOR)
    # The place in the lower bits makes the lowest value of a passage lead to its anchor.
    lowest, reach, wanted = (grams & ~_PLACES) | places.astype(np.uint64), 1, LENGTH - ANCHOR + 1
    while reach < wanted:
        step = min(reach, wanted - reach)
        lowest, reach = np.minimum(lowest[:-step], lowest[step:]), reach + step
    owner = np.repeat(np.arange(len(texts)), sizes)[:len(lowest)]
    starts = np.flatnonzero(np.arange(len(lowest)) + LENGTH <= ends[owner])
    anchor = (lowest[starts] & _PLACES).astype(np.int64)
    new = np.flatnonzero(np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (np.diff(starts) > 1)]))
    first, last = starts[new], starts[np.append(new[1:], len(starts)) - 1]
    text = owner[first]
    return grams[anchor[new]], hashes.of(first, last + LENGTH), text, first - (ends - sizes)[text], last - first + LENGTH


def find_stretches(docs: DataFrame) -> DataFrame:
    """anchor, stretch, doc_id and ``span`` (256 * start + length - LENGTH) of all stretches."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for group, rows, offsets in pieces(batch.column(1).to_pylist()):
                anchor, stretch, text, start, length = stretches(group)
                spans = 256 * (start + np.array(offsets)[text]) + length - LENGTH
                columns = (anchor.view(np.int64), stretch.view(np.int64), ids[np.array(rows)[text]], spans)
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["anchor", "stretch", "doc_id", "span"])

    return map_batches(docs.select("doc_id", "text"), find, "anchor long, stretch long, doc_id long, span long")


def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the kinds of stretches around each anchor, from 0; rows arrive sorted by anchor and stretch.

    A row that repeats an earlier stretch has kind -1. The only stretch around
    an anchor is left out. Memory is bounded, whatever the size of a group.
    """
    last, count = np.zeros((0, 4), np.int64), 0
    for batch in batches:
        table = np.concatenate([last, np.stack([c.to_numpy() for c in batch.columns], 1)])
        new = np.concatenate([[True], (table[1:, :2] != table[:-1, :2]).any(1)])
        first = np.maximum.accumulate(np.where(new, np.arange(len(table)), 0))
        again, kinds = table[(table != table[first]).any(1)], table[new]
        place = np.arange(len(kinds))
        change = np.concatenate([[True], kinds[1:, 0] != kinds[:-1, 0]])
        number = place - np.maximum.accumulate(np.where(change, place, 0)) + count * (kinds[:, 0] == kinds[0, 0])
        send = (number > 0) | np.append(number[1:] > 0, False)
        if len(last) and count:
            send[0] = False
        last, count = kinds[-1:], int(number[-1])
        out = np.concatenate([again, kinds[send]])
        number = np.concatenate([np.full(len(again), -1), number[send]])
        yield pa.RecordBatch.from_arrays(
            [*(pa.array(np.ascontiguousarray(out[:, k])) for k in (0, 2, 3)), pa.array(number)], ["anchor", "doc_id", "span", "kind"]
        )


def prefix_intervals(common: list[int], left: list[int]) -> Iterator[tuple[int, int, int]]:
    """Intervals of a suffix array whose members share a longest prefix and differ to the left: first, last, length.

    ``common[i]`` is the prefix length that suffix i shares with the one before.
    ``left`` holds the byte before each suffix, -1 where there is none.
    """
    stack: list[list[int]] = []
    for i, length in enumerate([*common[1:], 0], 1):
        start, before = i - 1, left[i - 1]
        while stack and stack[-1][0] > length:
            top, start, byte = stack.pop()
            before = byte if byte == before else -1
            if before == -1:
                yield start, i - 1, top
        if stack and stack[-1][0] == length:
            stack[-1][2] = before if stack[-1][2] == before else -1
        elif length:
            stack.append([length, start, before])


def maximal_repeats(codes: np.ndarray, ends: np.ndarray, keys: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, list[tuple[int, int, int]]]:
    """Suffixes in prefix order and the maximal repeats of LENGTH bytes or more among them.

    ``starts`` are the suffixes, ``ends`` where the text of each ends, and
    ``keys`` hashes of their first LENGTH bytes, which take the place of these
    bytes in the order. Suffixes are left out early if no other one has the same
    key, or if all that do have the same byte to the left.
    """
    begins = np.concatenate([[True], ends[1:] != ends[:-1]])
    left = np.where(begins, -1, codes[np.maximum(starts - 1, 0)].astype(np.int64))
    order = np.argsort(keys, kind="stable")
    heads = np.flatnonzero(np.concatenate([[True], np.diff(keys[order]) != 0]))
    low, high = np.minimum.reduceat(left[order], heads), np.maximum.reduceat(left[order], heads)
    sizes = np.diff(np.append(heads, len(order)))
    order = order[np.repeat((sizes > 1) & ((low != high) | (low < 0)), sizes)]
    if not len(order):
        return order, []
    rest = (ends - starts)[order] - LENGTH
    width = -(-(int(rest.max()) + 1) // 8) * 8
    at = (starts[order] + LENGTH)[:, None] + np.arange(width)
    tails = np.where(np.arange(width) < rest[:, None], codes[np.minimum(at, len(codes) - 1)], 255).astype(np.uint8)
    sort = np.lexsort((*tails.view(">u8").astype(np.uint64).T[::-1], keys[order]))
    order, rest, tails = order[sort], rest[sort], tails[sort]
    differ = np.concatenate([tails[1:] != tails[:-1], np.ones((len(order) - 1, 1), bool)], 1).argmax(1)
    common = LENGTH + np.minimum(differ, np.minimum(rest[1:], rest[:-1]))
    common = np.where(keys[order][1:] == keys[order][:-1], common, 0)
    return order, list(prefix_intervals([0, *common.tolist()], left[order].tolist()))


def compare(table: pa.Table) -> pa.Table:
    """Spans of a bucket's stretches (doc_id, span, crowded, text) that an earlier place also has.

    For crowded anchors, ``passage`` and the first place of every passage here
    are given too, to be compared with other buckets.
    """
    doc, span = table["doc_id"].to_numpy(), table["span"].to_numpy()
    texts = table["text"].to_pylist()
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    codes, text_ends, runs = np.frombuffer(b"".join(texts), np.uint8), np.cumsum(sizes), sizes - LENGTH + 1
    text = np.repeat(np.arange(len(texts)), runs)
    inner = np.arange(len(text)) - np.repeat(np.cumsum(runs) - runs, runs)
    starts, ends = (text_ends - sizes)[text] + inner, text_ends[text]
    keys = Hashes(codes).of(starts, starts + LENGTH)
    doc, place = doc[text], (span >> 8)[text] + inner
    order, repeats = maximal_repeats(codes, ends, keys, starts)
    rank = np.empty(len(order), np.int64)
    rank[np.lexsort((place[order], doc[order]))] = np.arange(len(order))
    covered = np.zeros(len(order), np.int64)
    for a, b, length in repeats:
        first = a + int(rank[a:b + 1].argmin())
        kept = covered[first]
        np.maximum(covered[a:b + 1], length, out=covered[a:b + 1])
        covered[first] = kept
    found = order[covered > 0]
    out = [(doc[found], 256 * place[found] + covered[covered > 0] - LENGTH, None)]
    if (crowded := np.flatnonzero(table["crowded"].to_numpy(zero_copy_only=False)[text])).size:
        by_key = crowded[np.lexsort((place[crowded], doc[crowded], keys[crowded]))]
        first = by_key[np.concatenate([[True], np.diff(keys[by_key]) != 0])]
        out.append((doc[first], 256 * place[first], keys[first].view(np.int64)))
    return pa.concat_tables(
        pa.table([pa.array(d), pa.array(s), pa.nulls(len(d), pa.int64()) if k is None else pa.array(k)], ["doc_id", "span", "passage"])
        for d, s, k in out
    )


def compare_buckets(table: pa.Table) -> pa.Table:
    """``compare`` for some anchors at a time, so that a large bucket takes no more memory."""
    table = table.sort_by("anchor")
    anchors, sizes = table["anchor"].to_numpy(), table["span"].to_numpy() % 256 + LENGTH
    part = np.cumsum(sizes) // CHUNK
    part = part[np.searchsorted(anchors, anchors)]
    cuts = [*np.flatnonzero(np.diff(part, prepend=-1)), len(part)]
    return pa.concat_tables(compare(table.slice(a, b - a)) for a, b in zip(cuts, cuts[1:]))


def repeated_spans(docs: DataFrame) -> DataFrame:
    """doc_id and ``span`` (256 * start + length - LENGTH) of bytes that an earlier place also has; spans may overlap."""
    spark = docs.sparkSession
    ship_package(spark)
    sorted_ = find_stretches(docs).repartition("anchor").sortWithinPartitions("anchor", "stretch", "doc_id", "span")
    settled = staged(map_batches(sorted_, settle, "anchor long, doc_id long, span long, kind long"), "repeats-stretches")
    crowds = settled.where(F.col("kind") == CROWD).select("anchor", F.lit(True).alias("crowded"))
    bucket = F.when(F.col("crowded"), F.xxhash64("anchor", F.expr(f"kind div {CROWD}"))).otherwise(
        F.pmod(F.xxhash64("anchor"), F.lit(4 * partitions(spark)))
    )
    first = settled.where("kind >= 0").join(crowds, "anchor", "left").select(
        "doc_id", F.struct("anchor", "span", F.coalesce("crowded", F.lit(False)).alias("crowded"), bucket.alias("bucket")).alias("s")
    )
    lists = first.groupBy("doc_id").agg(F.collect_list("s").alias("s"))
    cut = F.expr(
        "transform(s, x -> struct(x.anchor, x.span, x.crowded, x.bucket,"
        f" substring(text, int(shiftright(x.span, 8)) + 1, int(x.span % 256) + {LENGTH}) as text))"
    )
    met = docs.join(lists, "doc_id", "left").select("doc_id", F.explode(cut).alias("s")).select("doc_id", "s.*")
    compared = met.groupBy("bucket").applyInArrow(compare_buckets, "doc_id long, span long, passage long")
    # Passages of crowded anchors: all but the first place of each.
    key = Window.partitionBy(F.coalesce("passage", F.xxhash64("doc_id", "span")))
    earliest = F.min(F.when(F.col("passage").isNotNull(), F.struct("doc_id", "span"))).over(key)
    later = compared.withColumn("earliest", earliest).where("passage is null or earliest != struct(doc_id, span)")
    return later.select("doc_id", "span").unionByName(settled.where("kind < 0").select("doc_id", "span"))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """doc_id, n_bytes, ``removed`` (start and end of each removed run of bytes) and the ``kept`` bytes.

    A byte is removed if it lies in a string of LENGTH bytes that also starts at
    an earlier place: in a document with a smaller doc_id, or earlier in the same
    one. Strings are judged on the input, so overlaps count. A null text is
    empty; texts under LENGTH bytes stay whole, as do documents without a
    doc_id. Rows that repeat a document are the same place. Other columns are
    ignored.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, removed = [], []
            for text, spans in zip(batch.column(1), batch.column(2)):
                text, at, parts, runs = text.as_py(), 0, [], []
                if spans.is_valid:
                    spans = np.unique(spans.values.to_numpy())
                    starts, ends = spans >> 8, np.maximum.accumulate((spans >> 8) + spans % 256 + LENGTH)
                    new = np.flatnonzero(np.concatenate([[True], starts[1:] > ends[:-1]]))
                    runs = [*zip(starts[new].tolist(), ends[np.append(new[1:] - 1, len(ends) - 1)].tolist())]
                for a, b in runs:
                    parts.append(text[at:a])
                    at = b
                kept.append(b"".join([*parts, text[at:]]))
                removed.append([{"start": a, "end": b} for a, b in runs])
            kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            sizes = pa.array([len(t) for t in batch.column(1).to_pylist()], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), sizes, pa.array(removed, kind), pa.array(kept, pa.binary())], ["doc_id", "n_bytes", "removed", "kept"]
            )

    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    spans = repeated_spans(texts.where("doc_id is not null")).groupBy("doc_id").agg(F.collect_list("span").alias("spans"))
    return map_batches(
        texts.join(spans, "doc_id", "left").select("doc_id", "text", "spans"), cut,
        "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary",
    )


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What stays of each document when every long passage is kept only where it first occurs."""
    return remove_repeats(read(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        F.aggregate("removed", F.lit(0).cast("long"), lambda n, r: n + r["end"] - r["start"]).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
