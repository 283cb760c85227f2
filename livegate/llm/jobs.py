"""Named jobs of the corpus operators: each reads its tables and digests the whole result.

Every job takes ``(spark, data_dir)``, where ``data_dir`` holds the tables as
``<name>.parquet``.  Tokenizer files are found in the folder TOKENIZER_DIR names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from livegate.llm import (
    bpe,
    embedding_links,
    exact_duplicates,
    filter_audit,
    html_text,
    language,
    mixing,
    near_duplicates,
    quality,
    token_counts,
)
from livegate.llm.common import fold, table, tokenizer_file

MAX_TOKENS = 2048
SOURCE_WEIGHTS = (5.0, 2.0, 1.0)


def byte_pair_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of ids and decoded text for every document."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    encoded = bpe.encode_and_decode(docs, tokenizer_file("byte_bpe_50k.json"))
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 2,048 tokens."""
    docs = table(spark, data_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    docs = docs.withColumn("n_bytes", F.octet_length("text").cast("long"))
    counted = token_counts.count_tokens(docs, tokenizer_file("word_bpe_49k.json"))
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > MAX_TOKENS).alias("over_limit"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of all documents' sources at weights 5, 2 and 1 takes from each document."""
    docs = table(spark, data_dir, "documents")
    sized = docs.select("doc_id", mixing.word_count(F.col("text")).alias("size"), F.array("source").alias("sources"))
    return mixing.mix(sized, SOURCE_WEIGHTS)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shingle count and near-duplicate component of every document."""
    return near_duplicates.near_duplicates(table(spark, data_dir, "documents"))


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and component of every embedding among those of its label."""
    return embedding_links.embedding_links(table(spark, data_dir, "embeddings"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; one of four folds is held out from learning."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    pieces = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    held_out = fold("doc_id", 4) == 2
    models = language.learn_languages(docs.where(~held_out), pieces)
    found = language.identify(docs.select("doc_id", "text"), models, pieces)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document; one of three folds is held out from learning."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = fold("doc_id", 3) == 1
    labels = table(spark, data_dir, "labels").select("doc_id", "quality").where(~held_out)
    scored = quality.score_quality(docs, quality.learn_quality(docs, labels))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page and its length."""
    pages = table(spark, data_dir, "pages").select("page_id", "url", "html")
    return html_text.main_text(pages).withColumn("n_chars", F.length("text").cast("long"))


def exact_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The document that stays of each group of equal texts, for every document."""
    found = exact_duplicates.exact_duplicates(spark, f"{data_dir}/documents.parquet")
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five document filters remove in each of their 120 orders, for every language."""
    return filter_audit.audit_filters(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))
