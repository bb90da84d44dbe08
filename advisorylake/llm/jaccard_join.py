"""Similarity join of documents on the Jaccard measure of their word shingles.

A forest of prefix tries over MinHash signatures finds the candidates. Each tree
orders the signature from another place on, and documents meet where their paths in
a tree share a prefix. Full prefixes are shortened to the length at which pairs at the
threshold meet in some tree with the wanted recall.
Those that meet are compared by their signatures, and only the pairs that may reach the
threshold lead on.

The forest misses a few similar pairs, and leaves out prefixes that very many documents
share, which mostly have a notice in common and no more. So all documents also meet at
their rarest shingles, one of which any two similar documents share. Only places that
bring together what the forest left apart are looked at. What all these links join is
then compared exactly.

Texts with the same words in the same order are one class from the start, so
copies are counted and never paired.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from advisorylake.llm.common import map_batches, read, staged
from advisorylake.llm.components import components
from advisorylake.session import ship_package

SHINGLE_WORDS = 5
TREES = 16
DEPTH = 8
RECALL = 0.999
#: Documents that are compared where they meet; more of them meet again at their rarest shingles.
CROWD = 2048
#: Standard deviations by which a signature may underrate a pair at the threshold.
DEVIATIONS = 4
#: The same for crowds: a similar pair fails this with a chance below one in a billion.
SURE_DEVIATIONS = 8
#: Documents compared at once; a larger group is compared block by block.
BLOCK = 1024
CHUNK_BYTES = 1 << 18
#: Shingles are counted by the first bits of their hash, to tell common ones from rare ones.
COUNTED_BITS = 18
LINKS = pa.schema([("id", pa.int64()), ("links", pa.int64()), ("reached", pa.int64())])

_ODD = np.random.default_rng(20_240_117).integers(1, 1 << 63, (4, 512), np.uint64) * np.uint64(2) + np.uint64(1)
_MIX = np.uint64(0xD6E8FEB86659FD93)


def prefix_depth(threshold: float, recall: float = RECALL, trees: int = TREES, depth: int = DEPTH) -> int:
    """The longest prefix, shortened from ``depth``, at which a pair at ``threshold`` meets with ``recall``.

    A low threshold gets 1, and less than ``recall``: below about 0.35 with the default values.
    """
    while depth > 1 and 1 - (1 - threshold**depth) ** trees < recall:
        depth -= 1
    return depth


def mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * _MIX
    x = (x ^ (x >> np.uint64(32))) * _MIX
    return x ^ (x >> np.uint64(32))


def shingles(texts: list[bytes], n: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashed shingles of ``n`` words of all texts in a row, and how many each text has.

    Words are runs of bytes other than blanks. A text with fewer than ``n``
    words has one shingle of all its words; one without words has none.
    """
    codes = np.frombuffer(b" ".join([*texts, b""]), np.uint8)
    solid = (codes != 32) & ((codes < 9) | (codes > 13))
    edges = np.flatnonzero(np.diff(np.concatenate([[False], solid, [False]]).astype(np.int8)))
    starts, ends = edges[::2], edges[1::2]
    sizes = np.fromiter((len(t) + 1 for t in texts), np.int64, len(texts))
    words = np.diff(np.searchsorted(starts, np.concatenate([[0], np.cumsum(sizes)])))
    if not len(starts):
        return np.zeros(0, np.uint64), words
    # A word's hash sums its bytes times powers of an odd number, counted from the word's start.
    word = np.zeros(len(codes), np.int64)
    word[starts[1:]] = 1
    place = np.maximum(np.arange(len(codes)) - starts[np.cumsum(word)], 0)
    powers = np.cumprod(np.full(int((ends - starts).max()) + 1, _MIX), dtype=np.uint64)
    terms = np.where(solid, _BYTE[codes] * powers[np.minimum(place, len(powers) - 1)], np.uint64(0))
    hashed = mix(np.add.reduceat(terms, starts))
    grams = np.maximum(words - n + 1, np.minimum(words, 1))
    first = np.repeat(np.cumsum(words) - words, grams) + (np.arange(grams.sum()) - np.repeat(np.cumsum(grams) - grams, grams))
    last = np.repeat(np.cumsum(words), grams)
    out = np.zeros(len(first), np.uint64)
    for k in range(n):
        at = first + k
        out = out * _MIX + np.where(at < last, hashed[np.minimum(at, len(hashed) - 1)], np.uint64(k + 1))
    return mix(out), grams


_BYTE = mix(np.arange(1, 257, dtype=np.uint64))


def runs(texts: list[bytes]) -> Iterator[tuple[int, int]]:
    """Ranges of ``texts`` of about CHUNK_BYTES each."""
    start, size = 0, 0
    for i, text in enumerate(texts):
        if i > start and size + len(text) > CHUNK_BYTES:
            yield start, i
            start, size = i, 0
        size += len(text)
    if start < len(texts):
        yield start, len(texts)


def sign(texts: list[bytes], depth: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Two hashes of each text's shingles in order, its prefix in each tree, and a byte of each signature value."""
    grams, counts = shingles(texts)
    same, prefixes = np.zeros((len(texts), 2), np.uint64), np.zeros((len(texts), TREES), np.uint64)
    sketch = np.zeros((len(texts), TREES * depth), np.uint8)
    full = np.flatnonzero(counts)
    if len(full):
        starts = (np.cumsum(counts) - counts)[full]
        place = (np.arange(len(grams)) - np.repeat(starts, counts[full])).astype(np.uint64)
        for k in range(2):
            same[full, k] = np.add.reduceat(mix(grams * _ODD[3, k] + place), starts)
        for tree in range(TREES):
            path = np.zeros(len(full), np.uint64)
            for level in range(depth):
                k = tree * DEPTH + level
                value = np.minimum.reduceat((grams ^ (grams >> np.uint64(29))) * _ODD[0, k] + _ODD[1, k], starts)
                path = path * _MIX + value
                sketch[full, tree * depth + level] = mix(value) & np.uint64(255)
            prefixes[full, tree] = mix(path + np.uint64(tree))
    return same, prefixes, sketch


def signatures(docs: DataFrame, depth: int) -> DataFrame:
    """doc_id, the hashes ``same_a`` and ``same_b``, the ``prefixes`` and the ``sketch`` of each document."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).to_pylist()
            for a, b in runs(texts):
                same, prefixes, sketch = sign(texts[a:b], depth)
                lists = pa.ListArray.from_arrays(
                    np.arange(b - a + 1, dtype=np.int32) * TREES, prefixes.ravel().view(np.int64)
                )
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(a, b - a), pa.array(same[:, 0].view(np.int64)), pa.array(same[:, 1].view(np.int64)), lists,
                     pa.array([row.tobytes() for row in sketch], pa.binary())],
                    ["doc_id", "same_a", "same_b", "prefixes", "sketch"],
                )

    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    return map_batches(rows, compute, "doc_id long, same_a long, same_b long, prefixes array<long>, sketch binary")


def places(now: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows of ``now`` (id, place) where two to CROWD documents meet, and the ids of those in larger crowds."""
    sizes = staged(now.groupBy("place").agg(F.count("*").alias("n")).where("n > 1"), "join-places")
    met = now.join(sizes.where(F.col("n") <= CROWD), "place", "left_semi")
    return met, now.join(sizes.where(F.col("n") > CROWD), "place", "left_semi").select("id").distinct()


def ties(met: DataFrame, classes: DataFrame, threshold: float, depth: int, deviations: float) -> DataFrame:
    """Pairs (a, b) that lead from every document to those that it met and that its signature says may be similar.

    In each place a document is tied to the lowest one that it reaches, so there
    are never more pairs than documents in a place.
    """
    values = TREES * depth
    least = values * (threshold - deviations * (threshold * (1 - threshold) / values) ** 0.5)

    def tie(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for i in range(batch.num_rows):
                members = batch.column(0)[i].values
                ids = members.field("id").to_numpy()
                sketches = np.frombuffer(b"".join(members.field("sketch").to_pylist()), np.uint8).reshape(len(ids), -1)
                alike = np.concatenate([
                    (sketches[at:at + 64, None] == sketches).sum(2, dtype=np.uint16) for at in range(0, len(ids), 64)
                ]) >= least
                low = lowest_linked(alike, ids, ids)[0]
                found.append(np.stack([ids, low])[:, low < ids])
            a, b = np.concatenate(found, 1) if found else np.zeros((2, 0), np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    together = met.join(classes.select("id", "sketch"), "id").groupBy("place").agg(
        F.collect_list(F.struct("id", "sketch")).alias("members")
    )
    return map_batches(together.select("members"), tie, "a long, b long")


def likely_links(classes: DataFrame, threshold: float, depth: int) -> DataFrame:
    """The ``ties`` of documents that meet in the forest outside of crowds."""
    met, _ = places(classes.select("id", F.explode("prefixes").alias("place")))
    return ties(met, classes, threshold, depth, DEVIATIONS)


def shingle_rows(docs: DataFrame) -> DataFrame:
    """id, ``place`` and ``size`` for each different shingle of each document (id, text): its hash, and their number."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = batch.column(0).to_numpy(), batch.column(1).to_pylist()
            for a, b in runs(texts):
                grams, counts = shingles(texts[a:b])
                sets = list(map(np.unique, np.split(grams, np.cumsum(counts)[:-1])))
                sizes = np.fromiter(map(len, sets), np.int64, len(sets))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(ids[a:b], sizes)), pa.array(np.concatenate(sets).view(np.int64)), pa.array(np.repeat(sizes, sizes))],
                    ["id", "place", "size"],
                )

    return map_batches(docs.select("id", F.coalesce("text", F.lit("")).cast("binary").alias("text")), compute, "id long, place long, size long")


def crowd_links(crowd: DataFrame, classes: DataFrame, threshold: float, depth: int) -> DataFrame:
    """Pairs (a, b) that lead from every document of ``crowd`` (id, text) to all those in it that are similar.

    Similar documents share at least ``threshold`` of the shingles of each. So if all
    shingles are ordered from rare to common, they share one of the rarest, of which a document
    has one more than it may lack. Documents meet at those, which a notice that
    many share is not among. Where more than CROWD meet at one, most of their
    shingles are as common, and all of them are tied to the lowest.
    """
    held = staged(shingle_rows(crowd), "join-shingles")
    shared = held.groupBy("place").agg(F.count("*").alias("n")).where("n > 1")
    # Shingles of one document only are the rarest: leaving them out changes no place counted from the common end.
    common_first = Window.partitionBy("id").orderBy(F.desc("n"), F.desc("place"))
    rare = held.join(shared, "place").withColumn("at", F.row_number().over(common_first)).where(
        F.col("at") >= F.ceil(threshold * F.col("size") - 1e-6)
    )
    met = staged(rare.select("id", "place"), "join-rare-shingles")
    sizes = staged(met.groupBy("place").agg(F.count("*").alias("n"), F.min("id").alias("b")).where("n > 1"), "join-places")
    few = met.join(sizes.where(F.col("n") <= CROWD), "place", "left_semi")
    many = met.join(sizes.where(F.col("n") > CROWD), "place").where("id > b").select(F.col("id").alias("a"), "b").distinct()
    return ties(few, classes, threshold, depth, SURE_DEVIATIONS).unionByName(many)


def shingle_counts(docs: DataFrame) -> np.ndarray:
    """How many shingles of all texts have a hash that begins with each number of COUNTED_BITS bits."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << COUNTED_BITS, np.int64)
        for batch in batches:
            texts = batch.column(0).to_pylist()
            for a, b in runs(texts):
                total += np.bincount(first_bits(shingles(texts[a:b])[0]), minlength=len(total))
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bits", "n"])

    rows = docs.select(F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    found = map_batches(rows, count, "bits long, n long").groupBy("bits").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(1 << COUNTED_BITS, np.float32)
    counts[found["bits"].to_numpy()] = found["n"].to_numpy()
    return counts


def first_bits(grams: np.ndarray) -> np.ndarray:
    return (grams >> np.uint64(64 - COUNTED_BITS)).astype(np.int64)


def rarest(texts: list[bytes], counts: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """The rarest different shingles of all texts in a row, one more than a similar text may lack, and how many each has."""
    grams, sizes = shingles(texts)
    text = np.repeat(np.arange(len(texts)), sizes)
    order = np.lexsort((grams, counts[first_bits(grams)], text))
    grams, text = grams[order], text[order]
    new = np.ones(len(grams), bool)
    new[1:] = (grams[1:] != grams[:-1]) | (text[1:] != text[:-1])
    grams, text = grams[new], text[new]
    sizes = np.bincount(text, minlength=len(texts))
    at = np.arange(len(text)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    rare = at <= (sizes - np.ceil(threshold * sizes - 1e-6))[text]
    return grams[rare], np.bincount(text[rare], minlength=len(texts))


def rare_shingles(docs: DataFrame, threshold: float) -> DataFrame:
    """doc_id and ``places``, the hashes of its ``rarest`` shingles, of each document.

    Any order of all shingles would do for similar documents to share one of
    these. With rare ones first, few others do.
    """
    counts = shingle_counts(docs)

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).to_pylist()
            for a, b in runs(texts):
                grams, kept = rarest(texts[a:b], counts, threshold)
                ends = np.concatenate([[0], np.cumsum(kept)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(a, b - a), pa.ListArray.from_arrays(ends, grams.view(np.int64))], ["doc_id", "places"]
                )

    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    return map_batches(rows, compute, "doc_id long, places array<long>")


def missed_links(docs: DataFrame, classes: DataFrame, met: DataFrame, threshold: float, depth: int) -> DataFrame:
    """Pairs (a, b) that join all similar documents of ``classes`` that ``met`` (node, component) leaves apart.

    Similar documents share one of their rarest shingles. A place whose
    documents are all in one component already has nothing to add.
    """
    component = F.coalesce("component", "id").alias("component")
    known = classes.select("id").join(met.withColumnRenamed("node", "id"), "id", "left").select("id", component)
    rare = rare_shingles(docs, threshold).withColumnRenamed("doc_id", "id").join(known, "id")
    there = Window.partitionBy("place")
    apart = rare.select("id", "component", F.explode("places").alias("place")).withColumns(
        {"low": F.min("component").over(there), "high": F.max("component").over(there)}
    ).where("low < high")
    few, crowded = places(staged(apart.select("id", "place"), "join-rare-shingles"))
    links = ties(few, classes, threshold, depth, SURE_DEVIATIONS)
    crowded = staged(crowded, "join-crowds")
    if crowded.isEmpty():
        return links
    crowd = docs.select(F.col("doc_id").alias("id"), "text").join(crowded, "id", "left_semi")
    return links.unionByName(crowd_links(crowd, classes, threshold, depth))


def overlaps(sets: list[np.ndarray], left: int) -> np.ndarray:
    """Shared shingles of the first ``left`` sets with all ``sets``.

    Only shingles that two sets share are looked at, in slices of bounded size.
    """
    sizes = np.fromiter(map(len, sets), np.int64, len(sets))
    values, column = np.unique(np.concatenate(sets), return_inverse=True)
    row = np.repeat(np.arange(len(sets)), sizes)
    shared = np.flatnonzero(np.bincount(column, minlength=len(values)) > 1)
    number = np.full(len(values), -1)
    number[shared] = np.arange(len(shared))
    column = number[column]
    row, column = row[column >= 0], column[column >= 0]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    total = np.zeros((left, len(sets)), np.float32)
    width = max(1, min(4096, (1 << 23) // len(sets)))
    for at in range(0, len(shared), width):
        a, b = np.searchsorted(column, [at, at + width])
        part = np.zeros((len(sets), width), np.float32)
        part[row[a:b], column[a:b] - at] = 1
        total += part[:left] @ part.T
    return total


def lowest_linked(linked: np.ndarray, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The lowest id that each row (``left``) and column (``right``) of ``linked`` reaches through links."""
    top = np.iinfo(np.int64).max
    while linked.size:
        new_right = np.minimum(right, np.where(linked, left[:, None], top).min(0))
        new_left = np.minimum(left, np.where(linked, new_right, top).min(1))
        if (new_left == left).all() and (new_right == right).all():
            break
        left, right = new_left, new_right
    return left, right


def compare(ids: np.ndarray, copies: np.ndarray, sets: list[np.ndarray], left: int, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Compare the first ``left`` documents with the others, or all with each other if there are no others.

    Gives the number of documents (copies counted) that each one links to, and
    the lowest id that it reaches through the links found here.
    """
    sizes = np.fromiter(map(len, sets), np.float64, len(sets))
    both = overlaps(sets, left)
    linked = both >= threshold * (sizes[:left, None] + sizes - both) - 1e-6
    if left == len(ids):
        np.fill_diagonal(linked, False)
        return linked @ copies, lowest_linked(linked, ids, ids)[0]
    linked = linked[:, left:]
    return (np.concatenate([linked @ copies[left:], copies[:left] @ linked]),
            np.concatenate(lowest_linked(linked, ids[:left], ids[left:])))


def verified_links(members: DataFrame, threshold: float) -> DataFrame:
    """id, links and reached of each member, once for every comparison it takes part in.

    ``members`` has id, copies, text, and the group of documents that it met
    with that group's size. A group is cut into blocks, and every pair of blocks
    is one comparison, so no task holds more than two blocks.
    """

    def verify(key: tuple, table: pa.Table) -> pa.Table:
        block, low, high = table["block"].to_numpy(), key[1].as_py(), key[2].as_py()
        ids, first = np.unique(table["id"].to_numpy(), return_index=True)
        order = first[np.argsort(block[first], kind="stable")]
        left = int((block[order] == low).sum())
        if low < high and left in (0, len(order)):
            return pa.table({"id": [], "links": [], "reached": []}, schema=LINKS)
        table = table.take(order)
        texts = table["text"].to_pylist()
        sets: list[np.ndarray] = []
        for a, b in runs(texts):
            grams, counts = shingles(texts[a:b])
            sets += map(np.unique, np.split(grams, np.cumsum(counts)[:-1]))
        ids = table["id"].to_numpy()
        links, reached = compare(ids, table["copies"].to_numpy(), sets, left, threshold)
        return pa.table([pa.array(c, pa.int64()) for c in (ids, links, reached)], schema=LINKS)

    blocks = F.ceil(F.col("group_size") / BLOCK)
    placed = members.withColumn("block", F.pmod(F.xxhash64("id"), blocks)).withColumn(
        "other", F.explode(F.sequence(F.lit(0), blocks - 1))
    )
    pairs = placed.select(
        "id", "copies", F.col("text").cast("binary").alias("text"), "block", "group",
        F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
    )
    return pairs.groupBy("group", "low", "high").applyInArrow(verify, "id long, links long, reached long")


def similar_documents(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """One row per document: doc_id, class_id, n_links and copy_of.

    Two documents are linked if the Jaccard measure of their sets of five-word
    shingles is at least ``threshold``. ``n_links`` counts the other documents a
    document is linked to, copies included. ``class_id`` is the lowest doc_id
    that links lead to, and ``copy_of`` the lowest one with the same words in
    the same order. Texts of fewer than five words are linked to equal texts
    only; null texts and texts without words to none. Other columns are ignored.

    A doc_id names one text, so rows that repeat it repeat the document. A
    document without an id belongs to the class of the documents with the same
    words, and to none (null) if they have no id either.
    """
    ship_package(docs.sparkSession)
    depth = prefix_depth(threshold)
    signed = staged(signatures(docs, depth), "join-signatures")
    same = ["same_a", "same_b"]
    classes = staged(
        signed.where("same_a != 0 or same_b != 0").groupBy(*same)
        .agg(F.min("doc_id").alias("id"), F.count("*").alias("copies"), F.first("prefixes").alias("prefixes"), F.first("sketch").alias("sketch")),
        "join-classes",
    )
    named = classes.where("id is not null")
    met = components(likely_links(named, threshold, depth))
    missed = missed_links(docs, named, met, threshold, depth)
    met = components(met.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(missed))
    sizes = met.groupBy("component").agg(F.count("*").alias("group_size"))
    grouped = met.join(sizes, "component").select(F.col("node").alias("id"), F.col("component").alias("group"), "group_size")
    members = grouped.join(classes.select("id", "copies"), "id").join(
        docs.select(F.col("doc_id").alias("id"), "text"), "id"
    )
    links = staged(verified_links(members, threshold), "join-links")
    counts = links.groupBy("id").agg(F.sum("links").alias("links"))
    reached = components(links.select(F.col("id").alias("a"), F.col("reached").alias("b")))
    found = classes.select(*same, "id", "copies").join(counts, "id", "left").join(
        reached.withColumnRenamed("node", "id"), "id", "left"
    )
    return signed.select("doc_id", *same).join(found, same, "left").select(
        "doc_id",
        F.coalesce("component", "id", "doc_id").alias("class_id"),
        F.coalesce(F.col("copies") - 1 + F.coalesce("links", F.lit(0)), F.lit(0)).alias("n_links"),
        F.coalesce("id", "doc_id").alias("copy_of"),
    )


def document_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-copies among all documents: each one's class and number of similar documents."""
    return similar_documents(read(spark, data_dir, "documents"))
