"""Mixing sources to target weights by entropy balancing.

Each document gets a rate, its expected number of copies. Of all rates between
0 and the highest allowed that reach a source's target in words, entropy
balancing takes those closest to one copy each: an exponential tilt in the
document's size, ``highest * e / (1 + e)`` with ``e = exp(lambda * size)``. The
dual has one number lambda for each source. Newton steps find all of them at
once from sums over the distinct sizes of each source. The rates are then rounded
to whole copies, passing on what rounding changes.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from advisorylake.llm.common import read, staged
from advisorylake.session import ship_package

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (3.0, 1.0, 2.0)
HIGHEST = 2
STEPS = 24
#: Copies of one source and size are dealt out in groups of about this many documents.
GROUP = 5_000


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float) -> DataFrame:
    """source, source_size and target of each source.

    The sources, by code point with null last, take ``weights`` in turn and
    share ``share`` times all words. A target stops at HIGHEST times its
    source's size; the excess goes to the others by weight until none is above.

    With sources ordered by size over weight, those that stop are the first
    ones: a source stops if its level ``HIGHEST * size / weight`` is at most the
    level that what is left gives all from there on. The first one that doesn't
    stop sees the highest such level among the rest; that is the common one. The
    ordering runs over one row per source.
    """
    total = sizes.groupBy("source").agg(F.coalesce(F.sum(F.col("size") * F.col("n")), F.lit(0)).alias("source_size"))
    order = Window.partitionBy(F.lit(0)).orderBy(F.col("source").asc_nulls_last())
    nth = (F.row_number().over(order) - 1) % len(weights)
    ranked = total.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (nth + 1).cast("int")))
    level = HIGHEST * F.col("source_size") / F.col("weight")
    rising = Window.partitionBy(F.lit(0)).orderBy("level", F.col("source").asc_nulls_last())
    before, onward = rising.rowsBetween(Window.unboundedPreceding, -1), rising.rowsBetween(0, Window.unboundedFollowing)
    everything = F.sum("source_size").over(Window.partitionBy(F.lit(0)))
    left = share * everything - HIGHEST * F.coalesce(F.sum("source_size").over(before), F.lit(0))
    shared = ranked.withColumn("level", level).withColumn("fair", left / F.sum("weight").over(onward))
    stops = F.col("level") <= F.col("fair")
    water = F.max(F.when(~stops, F.col("fair"))).over(Window.partitionBy(F.lit(0)))
    target = F.when(stops | water.isNull(), HIGHEST * F.col("source_size")).otherwise(water * F.col("weight"))
    return shared.select("source", "source_size", target.cast("double").alias("target"))


def rate(tilt: Column, size: Column) -> Column:
    """Expected copies of a document under its source's lambda."""
    return HIGHEST / (1 + F.exp(-F.greatest(F.lit(-700.0), F.least(F.lit(700.0), tilt * size))))


def balance(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """``targets`` with the ``tilt`` (lambda per mean size) that reaches each target.

    The dual's slope rises with lambda, so every step also narrows an interval
    around the solution; a Newton step that leaves it is replaced by its middle.
    """
    used = sizes.where("size > 0")
    mean = used.groupBy("source").agg((F.sum(F.col("size") * F.col("n")) / F.sum("n")).alias("mean_size"))
    state = targets.join(mean, targets["source"].eqNullSafe(mean["source"]), "left").select(
        targets["*"], F.coalesce("mean_size", F.lit(1.0)).alias("mean_size"),
        F.lit(0.0).alias("tilt"), F.lit(-64.0).alias("low"), F.lit(64.0).alias("high"),
    )
    state = staged(state, "mixing-state")
    open_ = F.col("target") < HIGHEST * F.col("source_size")
    for _ in range(STEPS):
        x = F.col("size") / F.col("mean_size")
        r = rate(F.col("tilt"), x)
        s = state.alias("s")
        sums = (
            used.withColumnRenamed("source", "of").join(s, F.col("of").eqNullSafe(F.col("s.source")))
            .groupBy("of")
            .agg(F.sum(F.col("n") * F.col("size") * r).alias("reached"),
                 F.sum(F.col("n") * F.col("size") * x * r * (1 - r / HIGHEST)).alias("slope"))
        )
        gap = F.col("reached") - F.col("target")
        low = F.when(gap < 0, F.col("tilt")).otherwise(F.col("low"))
        high = F.when(gap >= 0, F.col("tilt")).otherwise(F.col("high"))
        newton = F.col("tilt") - gap / F.when(F.col("slope") > 0, F.col("slope"))
        inside = (newton > F.col("new_low")) & (newton < F.col("new_high"))
        moved = (
            s.join(sums, F.col("of").eqNullSafe(F.col("s.source")), "left")
            .withColumn("new_low", low).withColumn("new_high", high)
            .withColumn("off", F.coalesce(F.abs(gap), F.lit(0.0)) > 1e-6 * F.col("target") + 1e-3)
            .select("s.source", "source_size", "target", "mean_size",
                    F.when(~F.col("off") | ~open_, F.col("tilt")).when(inside, newton)
                    .otherwise((F.col("new_low") + F.col("new_high")) / 2).alias("tilt"),
                    F.col("new_low").alias("low"), F.col("new_high").alias("high"), (F.col("off") & open_).alias("off"))
        )
        moved = staged(moved, "mixing-state")
        state = moved.drop("off")
        if moved.where("off").isEmpty():
            break
    return state.withColumn("tilt", F.when(open_, F.col("tilt")).otherwise(F.lit(float("inf")))).drop("low", "high")


def deal_copies(sizes: pd.DataFrame) -> pd.DataFrame:
    """Round one source's rates to whole copies for each of its sizes (source, size, n, rate).

    What rounding adds or leaves out in words is made up for by the next smaller
    documents, so the source ends within a few words of its target.
    """
    sizes = sizes.sort_values("size", ascending=False, ignore_index=True)
    dealt, owed = [], 0.0
    for size, n, expected in zip(sizes["size"], sizes["n"], sizes["rate"]):
        owed += n * expected * size
        taken = min(HIGHEST * n, max(0, round(owed / size))) if size else n
        owed -= taken * size
        dealt.append(taken)
    return sizes.assign(dealt=dealt)[["source", "size", "n", "dealt"]]


def copies(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = 1.5) -> DataFrame:
    """How often the mix takes each document: doc_id, size, source_size, target, copies.

    ``docs`` has doc_id, text and source; other columns are ignored. A null text
    has size 0, and documents of size 0 are taken once. A null source is a
    source. Repeated rows are documents of their own. No document is taken more
    than HIGHEST times.

    Documents of one source and size share a rate and its copies; which of them
    get one more is decided by a hash. Large groups are split first, so equal
    documents never meet in one task.
    """
    ship_package(docs.sparkSession)
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    counted = staged(docs.select("doc_id", "source", size.alias("size")), "mixing-sizes")
    sizes = staged(counted.groupBy("source", "size").agg(F.count("*").alias("n")), "mixing-histogram")
    state = balance(sizes, source_targets(sizes, weights, share))
    z, s = sizes.alias("z"), state.alias("s")
    expected = F.when(F.col("tilt") == float("inf"), F.lit(float(HIGHEST))).otherwise(
        rate(F.col("tilt"), F.col("size") / F.col("mean_size"))
    )
    rates = z.join(s, F.col("z.source").eqNullSafe(F.col("s.source"))).select("z.*", expected.alias("rate"))
    dealt = rates.groupBy("source").applyInPandas(deal_copies, f"{source_type(sizes)}, size long, n long, dealt long")
    d = staged(dealt, "mixing-copies").alias("d")
    grouped = counted.alias("c").join(
        d, F.col("c.source").eqNullSafe(F.col("d.source")) & (F.col("c.size") == F.col("d.size"))
    ).select("doc_id", "c.source", "c.size", "n", "dealt", F.pmod(F.xxhash64("doc_id"), F.ceil(F.col("n") / GROUP)).alias("part"))
    per_part = grouped.groupBy("source", "size", "part").agg(
        F.count("*").alias("members"), F.first("n").alias("n"), F.first("dealt").alias("dealt")
    )
    upto = F.sum("members").over(Window.partitionBy("source", "size").orderBy("part"))
    given = F.expr("(dealt * upto) div n - (dealt * (upto - members)) div n")
    p = per_part.withColumn("upto", upto).select("source", "size", "part", "members", given.alias("given")).alias("p")
    g = grouped.alias("g")
    same = F.col("g.source").eqNullSafe(F.col("p.source")) & (F.col("g.size") == F.col("p.size")) & (F.col("g.part") == F.col("p.part"))
    order = Window.partitionBy("g.source", "g.size", "g.part").orderBy(F.xxhash64("doc_id", F.lit(1)), "doc_id")
    each = F.expr("given div members") + (F.row_number().over(order) <= F.expr("given % members")).cast("long")
    taken = g.join(p, same).select("doc_id", "g.source", "g.size", each.alias("copies")).alias("t")
    return taken.join(s, F.col("t.source").eqNullSafe(F.col("s.source"))).select(
        "doc_id", "size", "source_size", "target", "copies"
    )


def source_type(df: DataFrame) -> str:
    return f"source {df.schema['source'].dataType.simpleString()}"


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The words that a mix of one and a half times the corpus takes from each document."""
    mixed = copies(read(spark, data_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
