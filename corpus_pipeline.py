"""Prepares a corpus for training: quality, language, near-duplicates, source mix, tokens.

``run(spark, data_dir)`` applies the stages to the ``documents`` table of ``data_dir``.  Every
stage takes ``(spark, docs, data_dir)``, works on all that the stage before it kept, and returns
documents with the columns they came with; the last one returns their tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from livegate.llm import bpe, language, mixing, near_duplicates, quality
from livegate.llm.common import saved, table, tokenizer_file
from livegate.llm.jobs import SOURCE_WEIGHTS


def good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose labelled neighbours are mostly good."""
    model = quality.learn_quality(docs, table(spark, data_dir, "labels"))
    scored = quality.score_quality(docs, model, score="_quality")
    return scored.where("_quality >= 0.5").select(docs.columns)


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that have text in a language known from the corpus."""
    pieces = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    found = language.identify(docs, language.learn_languages(docs, pieces), pieces, lang="_language", score="_certainty")
    return found.where(F.col("_language") != language.UNKNOWN).select(docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates; of rows that repeat an id and a text, one stays."""
    kept = near_duplicates.near_duplicates(docs).where("kept AND doc_id IS NOT NULL").select("doc_id")
    with_id = docs.join(kept, "doc_id", "left_semi").withColumn("_text_hash", F.xxhash64("text"))
    with_id = with_id.dropDuplicates(["doc_id", "_text_hash"]).select(docs.columns)
    return with_id.unionByName(docs.where("doc_id IS NULL")).select(docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as a mix of the sources takes them, from not at all to three times."""
    keyed = docs.withColumn("_key", F.xxhash64("doc_id", "source", "text"))  # never null, unlike doc_id
    sized = keyed.select(F.col("_key").alias("doc_id"), mixing.word_count(F.col("text")).alias("size"), F.array("source").alias("sources"))
    mix = mixing.mix(sized, SOURCE_WEIGHTS).where("taken > 0")
    times = mix.groupBy(F.col("doc_id").alias("_key")).agg(F.max(F.col("taken") / F.col("size")).cast("int").alias("_times"))
    repeated = keyed.join(times, "_key").withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_times"))))
    return repeated.select(docs.columns)


def tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each document, with a mark where they decode to the text they came from."""
    original = docs.withColumn("_text_hash", F.xxhash64(F.coalesce("text", F.lit(""))))
    encoded = bpe.encode_and_decode(original, tokenizer_file("byte_bpe_50k.json"), decoded="_decoded")
    exact = F.xxhash64("_decoded") == F.col("_text_hash")
    return encoded.withColumn("n_tokens", F.size("ids")).withColumn("exact", exact).drop("_text_hash", "_decoded")


STAGES = [
    ("quality", good_quality),
    ("language", known_language),
    ("near duplicates", without_near_duplicates),
    ("source mix", mixed_sources),
    ("tokens", tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents, each saved before the next one reads it."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
