"""Queries that apply the corpus operators to a data directory. Each takes (spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    col,
    concat,
    crc32,
    exists,
    length,
    octet_length,
    sha2,
    size,
    sort_array,
    zeroifnull,
)

from pitchdex.functions.text import null_to_empty
from pitchdex.llm.decontamination import find_leaks
from pitchdex.llm.embedding_dedup import find_near_duplicate_vectors
from pitchdex.llm.language import identify_language, train_language_model
from pitchdex.llm.license_rules import MENTION_RULES, RULES
from pitchdex.llm.licenses import scan_licenses
from pitchdex.llm.line_dedup import remove_repeated_units
from pitchdex.llm.main_text import extract_main_text
from pitchdex.llm.mixing import mix_sources
from pitchdex.llm.suffix_dedup import remove_repeated_passages


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the `documents`, `pages`, `embeddings` or `benchmark` table with all its columns."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _format_labels(labels: Column) -> Column:
    return array_join(sort_array(array_distinct(labels)), ",")


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text and its length in code points."""
    articles = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return articles.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. The 20% flagged `held_out` are excluded from training."""
    held_out = crc32(col("doc_id").cast("string").cast("binary")) % 5 == 0
    docs = read_corpus_table(spark, data_dir, "documents").withColumn(
        "held_out", held_out
    )
    predictions = identify_language(
        docs, train_language_model(docs.where(~col("held_out")))
    )
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "entropy")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license labels and match positions for the three base phrases.

    `labels` always includes the labels of matched base phrases. `licenses` excludes matches
    suppressed by a more specific notice.
    """
    base_rule_indices = [RULES.index(rule) for rule in MENTION_RULES]
    base_detections = F.filter(
        "detections", lambda d: d["rule"].isin(base_rule_indices)
    )
    return scan_licenses(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        size(base_detections).cast("long").alias("n_base"),
        array_min(base_detections["start"]).alias("first_word"),
        array_max(base_detections["start"]).alias("last_word"),
        _format_labels(base_detections["label"]).alias("base_labels"),
        _format_labels(concat(base_detections["label"], "licenses")).alias("labels"),
        "score",
        _format_labels(col("licenses")).alias("licenses"),
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one shuffled epoch, weighting each source by the square root of its size."""
    return mix_sources(read_corpus_table(spark, data_dir, "documents"))


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's links at cosine similarity >= 0.95, duplicate group and keep flag."""
    return find_near_duplicate_vectors(
        read_corpus_table(spark, data_dir, "embeddings"), threshold=0.95
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matched benchmark items and maximum coverage."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_leaks(docs, benchmark).select(
        "doc_id",
        "contaminated",
        size("leaks").cast("long").alias("n_items"),
        array_join(col("leaks.item_id").cast("array<string>"), ",").alias("items"),
        zeroifnull(array_max("leaks.coverage")).alias("coverage"),
        exists("leaks", lambda leak: leak["n_changed"] > 0).alias("reparameterised"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes in 50-byte substrings seen in earlier documents, and hash the rest."""
    docs = read_corpus_table(spark, data_dir, "documents")
    docs_with_size = docs.withColumn(
        "n_bytes", octet_length(null_to_empty(col("text"))).cast("long")
    )
    return remove_repeated_passages(
        docs_with_size, min_bytes=50, whole_characters=False
    ).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("removed").cast("long").alias("n_spans"),
        sha2(null_to_empty(col("text")).cast("binary"), 256).alias("kept_sha256"),
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines and passages of 50 or more words, returning the text and removed spans."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return remove_repeated_units(docs, passage_words=50).select(
        "doc_id",
        "text",
        "n_removed",
        size("removed").cast("long").alias("n_spans"),
        "removed",
    )
