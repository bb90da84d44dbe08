"""How far the sources of a language differ in the words they use.

Each source's share of every common term is compared with that of every other
source of its language, and with the whole language. Common terms are numbered
in blocks. A source's counts in a block are a short sorted array of (term id,
count), so a pair of sources is compared by merging small arrays, block by
block, however large the vocabulary or the source.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from advisorylake.llm.common import map_batches, read, staged

# Shares are whole numbers of this many parts, so that sums are exact.
PARTS = 1_000_000_000
#: Added to every count, so that unseen terms have a share too.
SMOOTHING = 5
# Expected common terms of a block; keeps the arrays of a pair small.
BLOCK_TERMS = 8192
# Sources on one side of the pairs that a task forms.
TILE_SOURCES = 32
# Distinct terms that a task counts before it hands them on.
HELD_TERMS = 1 << 18

# Every byte that can't be part of a term becomes a space, capitals A to Z become small.
_TERM_BYTES = bytes(
    b | 0x20 if 0x41 <= b <= 0x5A else b if 0x61 <= b <= 0x7A or b >= 0x80 else 0x20 for b in range(256)
)


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (lang, source, text) as (lang, source, term, n, docs), summed within the task.

    Each group also gives one row without a term, so that none is lost.
    """
    held: dict[tuple[str, str], tuple[Counter, Counter]] = {}
    size = 0

    def rows() -> Iterator[pa.RecordBatch]:
        for (lang, source), (counts, docs) in held.items():
            terms = [None, *counts]
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(terms), pa.string()), pa.array([source] * len(terms), pa.string()),
                 pa.array(terms, pa.binary()).cast(pa.string()),
                 pa.array([0, *counts.values()], pa.int64()), pa.array([0, *map(docs.__getitem__, counts)], pa.int64())],
                ["lang", "source", "term", "n", "docs"],
            )

    for batch in batches:
        langs, sources = batch.column(0).to_pylist(), batch.column(1).to_pylist()
        for i, key in enumerate(zip(langs, sources)):
            if key not in held:
                held[key] = (Counter(), Counter())
                size += 1
            counts, docs = held[key]
            size -= len(counts)
            terms = (batch.column(2)[i].as_py() or "").encode().translate(_TERM_BYTES).split()
            counts.update(terms)
            docs.update(set(terms))
            size += len(counts)
            if size > HELD_TERMS:
                yield from rows()
                held, size = {}, 0
    yield from rows()


def term_counts(docs: DataFrame) -> DataFrame:
    """lang, source, term, n (occurrences), docs (documents that hold it); a null term for each group."""
    texts = docs.select(F.coalesce("lang", F.lit("")).alias("lang"), F.coalesce("source", F.lit("")).alias("source"), "text")
    counted = map_batches(texts, _count_terms, "lang string, source string, term string, n long, docs long")
    return counted.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def common_terms(counts: DataFrame, min_docs: int) -> DataFrame:
    """The terms in at least ``min_docs`` documents of a language: lang, block, id, term, lang_n.

    Ids count up from 0 within each block of a language.
    """
    kept = (
        counts.where("term is not null").groupBy("lang", "term")
        .agg(F.sum("n").alias("lang_n"), F.sum("docs").alias("docs")).where(F.col("docs") >= min_docs)
    )
    kept = staged(kept.select("lang", "term", "lang_n"), "common-terms")
    blocks = kept.count() // BLOCK_TERMS + 1
    by_block = kept.withColumn("block", F.pmod(F.xxhash64("term"), F.lit(blocks)).cast("int"))
    grouped = by_block.groupBy("lang", "block").agg(F.sort_array(F.collect_list(F.struct("term", "lang_n"))).alias("terms"))
    return grouped.select("lang", "block", F.posexplode("terms").alias("id", "t")).select("lang", "block", "id", "t.*")


def share(count: Column, total: Column, terms: Column) -> Column:
    """1 + the smoothed share of ``count`` in ``total``, in whole parts; ``terms`` is the number of common terms."""
    scaled = (count + SMOOTHING).cast("decimal(20,0)") * F.lit(PARTS).cast("decimal(10,0)")
    whole = (total + SMOOTHING * terms).cast("decimal(20,0)")
    return F.lit(1) + F.call_function("div", scaled, whole)


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each row, the summed differences of two sources' shares over one block's terms.

    Columns: lang, a, b, terms of the block, then ids, shares and the share of an
    absent term of a and of b.
    """
    for batch in batches:
        sums = []
        for i in range(batch.num_rows):
            terms = batch.column(3)[i].as_py()
            sides = []
            for at in (4, 7):
                ids, shares = batch.column(at)[i].values, batch.column(at + 1)[i].values
                sides.append((
                    np.zeros(0, np.int64) if ids is None else ids.to_numpy(),
                    np.zeros(0, np.int64) if shares is None else shares.to_numpy(),
                    batch.column(at + 2)[i].as_py(),
                ))
            sums.append(difference(*sorted(sides, key=lambda s: len(s[0])), terms))
        yield pa.RecordBatch.from_arrays(
            [*batch.columns[:3], pa.array(sums, pa.int64())], ["lang", "a", "b", "value"]
        )


def difference(short: tuple, long: tuple, terms: int) -> int:
    """Summed differences of the shares in two sparse arrays over ``terms`` terms.

    Each side has its sorted term ids, their shares, and its share of any absent
    term. The shorter side's ids are looked up in the longer one, so a small
    source doesn't pay for a large one's terms, other than those it lacks.
    """
    (ids, shares, absent), (other_ids, other_shares, other_absent) = short, long
    at = np.searchsorted(other_ids, ids)
    both = at < len(other_ids)
    both[both] = other_ids[at[both]] == ids[both]
    overlap = np.abs(shares[both] - other_shares[at[both]]).sum()
    only_short = np.abs(shares[~both] - other_absent).sum()
    # One-sided terms of the longer side: all of them without those that met.
    only_long = np.abs(other_shares - absent).sum() - np.abs(other_shares[at[both]] - absent).sum()
    neither = terms - len(ids) - len(other_ids) + int(both.sum())
    return int(overlap + only_short + only_long) + neither * abs(absent - other_absent)


def source_divergence(docs: DataFrame, min_docs: int = 30, top_terms: int = 50) -> DataFrame:
    """How each source of a language differs from the others, and by which terms it stands out.

    ``docs`` has text, lang and source (null: empty); other columns are ignored,
    repeated rows count. Terms are runs of letters A to Z, made small, and of any
    characters beyond ASCII; a language's common terms are those in at least
    ``min_docs`` of its documents. A group's share of a term is smoothed (see
    ``share``). Returns lang, source, part, item, value, rank:

    - part ``pair``: for each other source (item) of the language the summed
      difference of their shares over all common terms, all ranks. Groups without
      any term take part; without common terms every value is 0.
    - part ``term``: the common terms (item) that the source uses more than its
      language does, with the difference of the shares, up to rank ``top_terms``.

    Equal values are ranked by item. An empty table gives no rows.
    """
    counts = staged(term_counts(docs), "term-counts")
    terms = staged(common_terms(counts, min_docs), "numbered-terms")
    langs = terms.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_n").alias("lang_total"))
    used = counts.where("n > 0").select("lang", "source", "term", "n").join(terms, ["lang", "term"])
    used = staged(used, "source-terms")
    totals = used.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = counts.where("term is null").select("lang", "source").join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
    groups = staged(groups.na.fill(0, ["total", "terms", "lang_total"]), "sources")

    priced = used.join(groups, ["lang", "source"]).select(
        "lang", "source", "block", "id", "term",
        share(F.col("n"), F.col("total"), F.col("terms")).alias("share"),
        share(F.col("lang_n"), F.col("lang_total"), F.col("terms")).alias("lang_share"),
    )
    marked = priced.where("share > lang_share").select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), (F.col("share") - F.col("lang_share")).alias("value")
    )
    return _ranked(marked).where(F.col("rank") <= top_terms).unionByName(_ranked(_pairs(groups, terms, priced)))


def _ranked(rows: DataFrame) -> DataFrame:
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    return rows.withColumn("rank", F.row_number().over(order))


def _pairs(groups: DataFrame, terms: DataFrame, priced: DataFrame) -> DataFrame:
    """Both directions of every unordered pair of a language's sources with their difference."""
    blocks = terms.groupBy("lang", "block").agg(F.count("*").alias("block_terms"))
    arrays = priced.groupBy("lang", "source", "block").agg(F.sort_array(F.collect_list(F.struct("id", "share"))).alias("terms"))
    # Every source has every block of its language, empty ones too, as absent terms count as well.
    absent = share(F.lit(0).cast("long"), F.col("total"), F.col("terms")).alias("absent")
    filled = groups.where("terms > 0").select("lang", "source", absent).join(blocks, "lang").join(
        arrays, ["lang", "source", "block"], "left"
    )
    sides = staged(
        filled.select("lang", "source", "block", "block_terms", F.col("terms.id").alias("ids"), F.col("terms.share").alias("shares"), "absent"),
        "source-arrays",
    )
    # One side is dealt into tiles and the other goes to each of them, so that many sources make many tasks.
    tiles = groups.count() // TILE_SOURCES + 1
    tile = {"a": F.pmod(F.xxhash64("source"), F.lit(tiles)), "b": F.explode(F.sequence(F.lit(0).cast("long"), F.lit(tiles - 1)))}
    columns = ("source", "block_terms", "ids", "shares", "absent")
    a, b = (
        sides.select("lang", "block", tile[side].alias("tile"), *[F.col(c).alias(f"{c}_{side}") for c in columns])
        for side in "ab"
    )
    tasks = a.join(b, ["lang", "block", "tile"]).where("source_a < source_b").select(
        "lang", F.col("source_a").alias("a"), F.col("source_b").alias("b"), F.col("block_terms_a").alias("terms"),
        "ids_a", "shares_a", "absent_a", "ids_b", "shares_b", "absent_b",
    )
    merged = map_batches(tasks, _merge, "lang string, a string, b string, value long")
    # Languages without common terms have no block; their pairs differ by 0.
    bare = groups.where("terms = 0").select("lang", "source")
    none = bare.withColumnRenamed("source", "a").join(bare.withColumnRenamed("source", "b"), "lang").where("a < b")
    summed = merged.unionByName(none.withColumn("value", F.lit(0).cast("long"))).groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))
    ways = F.array(*[F.struct(F.col(x).alias("source"), F.col(y).alias("item")) for x, y in ("ab", "ba")])
    return summed.select("lang", F.explode(ways).alias("way"), "value").select(
        "lang", "way.source", F.lit("pair").alias("part"), "way.item", "value"
    )


def document_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which sources of the documents resemble each other, and the words that mark each one."""
    return source_divergence(read(spark, data_dir, "documents"))
