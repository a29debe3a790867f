"""Queries that run the saved searches and the logged requests against the corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from pitchdex.index.documents import CONTENT
from pitchdex.index.postings import build_temporary_index
from pitchdex.operators.graph import build_page_graph
from pitchdex.parallel import run_concurrently
from pitchdex.queries import inputs
from pitchdex.search import keywords, links, pruning, syntax
from pitchdex.search.boolean import match_searches
from pitchdex.search.clauses import (
    match_terms,
    search_clauses,
    search_patterns,
    search_ranges,
)
from pitchdex.search.hits import top_hits_with_count, top_hits


def _search_clauses_by_kind(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    index = inputs.build_full_index(spark, data_dir, positions=kind != "fuzzy")
    return search_clauses(index, inputs.load_clauses(spark, data_dir, kind))


def search_bm25(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top BM25 hits for each saved keyword clause on the content field."""
    index = inputs.build_content_index(spark, data_dir)
    return top_hits_with_count(
        match_terms(index, inputs.load_keyword_clauses(spark, data_dir)), "clause_id"
    )


def search_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top BM25 hits for keyword clauses on non-content fields, e.g. stadiums or URL."""
    clauses = inputs.load_clauses(spark, data_dir, "terms").where(
        col("field") != CONTENT
    )
    docs = inputs.load_documents(spark, data_dir).withColumn(CONTENT, lit(""))
    return top_hits_with_count(
        match_terms(build_temporary_index(docs, positions=False), clauses), "clause_id"
    )


def search_phrase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top hits for each saved phrase clause."""
    return _search_clauses_by_kind(spark, data_dir, "phrase")


def search_near(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top hits for each saved proximity clause."""
    return _search_clauses_by_kind(spark, data_dir, "near")


def search_fuzzy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top hits for each saved fuzzy clause."""
    return _search_clauses_by_kind(spark, data_dir, "fuzzy")


def search_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first documents with a term in each saved range."""
    clauses = inputs.load_clauses(spark, data_dir, "range")
    return search_ranges(
        inputs.build_full_index(spark, data_dir, positions=False), clauses
    )


def search_wildcard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first documents with a term matching each saved wildcard pattern."""
    clauses = inputs.load_clauses(spark, data_dir, "wildcard")
    return search_patterns(
        inputs.build_full_index(spark, data_dir, positions=False), clauses
    )


def search_regex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first documents with a term matching each saved regular expression."""
    clauses = inputs.load_clauses(spark, data_dir, "regex")
    return search_patterns(
        inputs.build_full_index(spark, data_dir, positions=False), clauses
    )


def search_boolean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top hits for each saved Boolean search, including nested and boosted clauses."""
    matches = match_searches(
        inputs.build_full_index(spark, data_dir), inputs.load_clauses(spark, data_dir)
    )
    return top_hits_with_count(matches, "query_id")


def search_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five hits per logged request from a stored index, with URL and snippet."""
    index = inputs.build_stored_index(spark, data_dir)
    hits = keywords.search_batch(index, inputs.load_requests(spark, data_dir))
    return hits.select("request_id", "rank", "doc_id", "url", "score", "snippet")


def search_boosted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top hits per logged query across all fields, boosting the title most."""
    index = inputs.build_full_index(spark, data_dir, positions=False)
    hits = keywords.search_boosted(index, inputs.load_query_texts(spark, data_dir))
    return hits.select("query_text", "rank", "doc_id", "score", "n_fields")


def search_query_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run each logged query, parsing +/-, fields, phrases, wildcards, fuzziness and boosts."""
    index = inputs.build_full_index(spark, data_dir)
    query_texts = inputs.load_query_texts(spark, data_dir)
    return syntax.search_typed(index, query_texts, syntax.SHORT_SYNTAX, fetch=False)


def search_full_syntax(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run each logged query, also parsing AND, OR, NOT, groups, ranges, regexes and escapes."""
    index = inputs.build_full_index(spark, data_dir)
    query_texts = inputs.load_query_texts(spark, data_dir)
    hits = syntax.search_typed(index, query_texts)
    return hits.select("query_text", "rank", "doc_id", "url", "score", "snippet")


def search_anchor_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top crawled pages, scored on their content and inbound anchor text."""
    index = links.build_anchor_index(inputs.fetches(spark, data_dir))
    hits = links.search_anchor_text(index, inputs.load_keyword_clauses(spark, data_dir))
    return hits.select(
        "clause_id", "rank", "url", "content_score", "anchor_score", "score"
    )


def search_with_page_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top hits by combined text relevance and PageRank score."""
    clauses = inputs.load_keyword_clauses(spark, data_dir)
    matches, link_scores = run_concurrently(
        spark,
        lambda: match_terms(inputs.build_content_index(spark, data_dir), clauses),
        lambda: links.compute_link_scores(
            build_page_graph(inputs.fetches(spark, data_dir))
        ),
    )
    rescored_matches = links.add_link_scores(
        matches, inputs.load_documents(spark, data_dir), link_scores
    )
    return top_hits(rescored_matches, ["clause_id"]).select(
        "clause_id", "doc_id", "rank", "text_score", "link_score", "score"
    )


def approx_top_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top hits per logged query from a stored, pruned index, with its posting count."""
    pruned_index = pruning.prune_index(inputs.build_content_index(spark, data_dir))
    stored_index = inputs.new_index_store(spark).save(pruned_index)
    hits = keywords.rank_requests(
        stored_index, inputs.load_query_texts(spark, data_dir)
    )
    n_postings = lit(stored_index.postings.count()).cast("long")
    return hits.select("query_text", "doc_id", "rank", n_postings.alias("n_postings"))
