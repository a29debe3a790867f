"""Queries for search analytics and ranking evaluation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pitchdex.parallel import run_concurrently
from pitchdex.queries import inputs
from pitchdex.search import evaluation, insights, similar
from pitchdex.search.clauses import match_terms
from pitchdex.sources.tables import read_table


def _load_index_and_grades(spark: SparkSession, data_dir: str) -> list:
    return run_concurrently(
        spark,
        lambda: inputs.build_content_index(spark, data_dir),
        lambda: inputs.load_grades(spark, data_dir),
    )


def search_facets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each saved keyword clause's matches by tournament, stadium and captain."""
    clauses = inputs.load_keyword_clauses(spark, data_dir)
    matches = match_terms(inputs.build_content_index(spark, data_dir), clauses)
    counts = insights.count_facets(matches, read_table(spark, data_dir, "corpus_docs"))
    return counts.select("clause_id", "facet", "rank", "value", "n_docs")


def zero_hit_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find logged queries with no hits, which indicate gaps in the corpus."""
    index = inputs.build_content_index(spark, data_dir)
    return insights.find_zero_hit_queries(index, inputs.load_requests(spark, data_dir))


def spelling_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the closest indexed term for each out-of-vocabulary query term."""
    index = inputs.build_content_index(spark, data_dir)
    return insights.suggest_spellings(index, inputs.load_requests(spark, data_dir))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find five similar documents for each document, based on its most distinctive terms."""
    return similar.similar_documents(inputs.build_content_index(spark, data_dir))


def ranking_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the top five hits of each graded query against the relevance judgments."""
    metrics = evaluation.evaluate_ranking(*_load_index_and_grades(spark, data_dir))
    precision = col("precision").alias("precision_at_5")
    return metrics.select("query_text", "ndcg", precision, "reciprocal_rank")


def tune_bm25(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate twelve BM25 parameter settings on training and test queries and flag the best."""
    return evaluation.tune_bm25(*_load_index_and_grades(spark, data_dir))
