"""Search analytics: facet counts, zero-hit queries and spelling suggestions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    count_distinct,
    desc,
    explode,
    lit,
    struct,
    transform,
    when,
)

from pitchdex.functions.analysis import terms
from pitchdex.functions.text import normalise, null_to_empty, strip
from pitchdex.index.documents import CONTENT
from pitchdex.index.postings import TERM_KEY, Index
from pitchdex.operators.ordering import top_k
from pitchdex.search.expansion import DEFAULT_EDITS, find_fuzzy_terms
from pitchdex.search.keywords import with_hit_flag
from pitchdex.sources.scratch import materialize

FACETS = ("match_details", "stadiums", "team_captains")


def count_facets(
    matches: DataFrame, corpus: DataFrame, facets: Sequence[str] = FACETS, k: int = 10
) -> DataFrame:
    """Return the top `k` values from `extra_fields` per clause and facet, by match count."""
    distinct_values = array_distinct(
        transform(col("extra_fields")[col("facet")], strip)
    )
    facet_values = (
        corpus.select(
            "doc_id", "extra_fields", explode(lit(list(facets))).alias("facet")
        )
        .select("doc_id", "facet", explode(distinct_values).alias("value"))
        .where(col("value") != "")
    )
    counts = (
        matches.join(facet_values, "doc_id")
        .groupBy("clause_id", "facet", "value")
        .agg(count("*").alias("n_docs"))
    )
    return top_k(counts, ["clause_id", "facet"], [desc("n_docs"), "value"], k)


def find_zero_hit_queries(index: Index, requests: DataFrame) -> DataFrame:
    """Return the normalized queries that have no hits, with the reason and request counts.

    `requests` must already be deduplicated.
    """
    normalized_text = normalise(null_to_empty(col("query_text")))
    query_stats = requests.groupBy(normalized_text.alias("query_text")).agg(
        count("*").alias("n_requests"),
        count_distinct("user_id").alias("n_users"),
        F.max("asked_at").alias("last_asked_at"),
    )
    zero_hit_queries = with_hit_flag(index, materialize(query_stats)).where(
        ~col("has_hit")
    )
    return zero_hit_queries.select(
        col("query_text").alias("query"),
        when(col("has_terms"), "unknown_terms").otherwise("no_terms").alias("reason"),
        "n_requests",
        "n_users",
        "last_asked_at",
    )


def suggest_spellings(
    index: Index, requests: DataFrame, max_edits: int = DEFAULT_EDITS
) -> DataFrame:
    """Suggest a correction for each query term that is missing from the content vocabulary.

    Picks the term with the smallest edit distance, breaking ties by highest document frequency.
    """
    vocabulary = index.term_stats.where(col("field") == CONTENT).select(*TERM_KEY, "df")
    query_term_counts = (
        requests.select(explode(array_distinct(terms(col("query_text")))).alias("term"))
        .groupBy("term")
        .agg(count("*").alias("n_requests"))
    )
    unknown_terms = materialize(query_term_counts.join(vocabulary, "term", "left_anti"))
    words = unknown_terms.select(
        lit(CONTENT).alias("field"),
        col("term").alias("word"),
        lit(max_edits).alias("max_edits"),
    )
    candidate = struct("edits", -col("df"), col("term").alias("suggestion"), "df")
    suggestions = (
        find_fuzzy_terms(vocabulary, words)
        .groupBy("word")
        .agg(F.min(candidate).alias("best"))
    )
    return unknown_terms.join(suggestions, col("term") == col("word"), "left").select(
        "term", "n_requests", "best.suggestion", "best.edits", "best.df"
    )
