"""Queries on the corpus's fields and vocabulary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pitchdex.functions.text import prefix_snippet, sentence_snippet
from pitchdex.index import documents, postings
from pitchdex.operators import sketches
from pitchdex.queries import inputs
from pitchdex.sources.tables import read_table


def document_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's stored fields, with defaults applied and lists flattened."""
    docs = documents.to_documents(read_table(spark, data_dir, "corpus_docs"))
    return documents.document_fields(docs).withColumn(
        "analysed", col("field") != documents.URL
    )


def document_snippets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return two snippets per document: its leading characters and its leading sentences."""
    content = col("content")
    return read_table(spark, data_dir, "corpus_docs").select(
        "doc_id",
        prefix_snippet(content).alias("prefix_snippet"),
        sentence_snippet(content).alias("sentence_snippet"),
    )


def tokenize_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lowercase tokens and their positions for all text fields, excluding stop words."""
    return postings.tokenize(
        documents.document_fields(inputs.load_documents(spark, data_dir))
    )


def stem_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stem and frequency of every word in the corpus."""
    return postings.stem_vocabulary(tokenize_corpus(spark, data_dir))


def approx_vocabulary_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the vocabulary size by day, for index capacity planning."""
    return sketches.estimate_vocabulary_growth(inputs.load_documents(spark, data_dir))


def approx_frequent_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent bigrams, as candidates for query suggestions and fact patterns."""
    return sketches.find_frequent_bigrams(inputs.load_documents(spark, data_dir))
