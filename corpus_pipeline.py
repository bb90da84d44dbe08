"""Turns a raw corpus into a training mix, one stage after another.

Every stage reads the documents that the one before kept and writes its own as
Parquet, so a lost executor costs only the work of the running stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from advisorylake.llm import jaccard_join, language, mixing, personal_data, piece_codec
from advisorylake.llm.common import read, staged, tokenizer_file

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a letter in their text; fill in missing languages.

    The classifier learns from the documents that state their language. Its
    predictions and scores reject no document: only null texts and texts without
    a letter go. If no document states a language, missing ones become 'und'.
    """
    found = language.predict(docs.where(F.col("text").rlike(r"\p{L}")), language.train(docs), *COLUMNS)
    return found.select(*(F.coalesce("lang", "lang_pred").alias("lang") if c == "lang" else c for c in COLUMNS))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document, the one with the lowest id, of each group of similar ones.

    Of rows that repeat an id only one takes part: the one whose text sorts last.
    Documents without an id can't be chosen by it, so all of them stay.
    """
    named = docs.where("doc_id is not null").select(*COLUMNS)
    if not named.groupBy("doc_id").count().where("count > 1").isEmpty():
        rest = [c for c in COLUMNS if c != "doc_id"]
        one = named.groupBy("doc_id").agg(F.max(F.struct("text", *(c for c in rest if c != "text"))).alias("row"))
        named = staged(one.select("doc_id", *(F.col(f"row.{c}").alias(c) for c in rest)).select(*COLUMNS), "pipeline-unique-ids")
    classes = jaccard_join.similar_documents(named).select(F.col("doc_id").alias("kept_id")).where("class_id = doc_id")
    kept = named.join(classes, F.col("doc_id") == F.col("kept_id"), "left_semi").select(*COLUMNS)
    return kept.unionByName(docs.where("doc_id is null").select(*COLUMNS))


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in all texts by its kind; every document stays."""
    clean = personal_data.redact(docs.select(*COLUMNS), personal_data.learn(docs))
    return clean.withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out or repeat documents so that each source reaches its share of words.

    Documents without an id are told apart by their contents.
    """
    named = docs.withColumn("name", F.coalesce("doc_id", F.xxhash64("text", "lang", "source")))
    copies = mixing.copies(named.select(F.col("name").alias("doc_id"), "text", "source"))
    taken = copies.dropDuplicates(["doc_id"]).select(F.col("doc_id").alias("name"), "copies")
    mixed = named.join(taken, "name").where("copies > 0")
    return mixed.select(*COLUMNS, F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))).drop("col")


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids to train on, one row per document of the mix."""
    return piece_codec.encode_texts(docs, tokenizer_file("piece_bpe_32k.model"))


STAGES = [
    ("language", identify_languages),
    ("near copies", drop_near_copies),
    ("personal data", redact_personal_data),
    ("mixing", mix_sources),
    ("pieces", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table of ``sf_dir``."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
