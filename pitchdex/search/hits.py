"""Ranking of scored matches into top-k hits."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, rint

from pitchdex.functions.text import prefix_snippet
from pitchdex.operators.joins import skew_aware_join, measure_with_pushdown_filter
from pitchdex.operators.ordering import top_k

DEFAULT_TOP_K = 5


def quantize_score(score: Column) -> Column:
    """Quantize a score to six decimals so that floating-point summation order can't break ties."""
    # Spark's `round` converts via a decimal string, which would cost more than the scoring itself.
    return rint(score * 1e6)


def ranking_order() -> list[Column]:
    """Return the ranking sort keys: score descending, then document insertion order."""
    return [quantize_score(col("score")).desc(), col("doc_id")]


def top_hits(
    matches: DataFrame, keys: Sequence[str], k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return the top `k` matches per query, with their `rank`."""
    return top_k(matches, keys, ranking_order(), k)


def top_hits_with_count(
    matches: DataFrame, key: str, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return (key, rank, doc_id, score, n_hits), where `n_hits` is the query's total match count."""
    # Counting the scores makes both branches need the same columns, so Spark reuses the shuffle.
    hit_counts = matches.groupBy(key).agg(count("score").alias("n_hits"))
    hits = top_hits(matches, [key], k).join(hit_counts, key)
    return hits.select(key, "rank", "doc_id", "score", "n_hits")


def fetch_hit_details(hits: DataFrame, docs: DataFrame) -> DataFrame:
    """Add the url, source and snippet of each hit. Document content is read only after ranking."""
    hit_table, doc_filter = measure_with_pushdown_filter(hits, "doc_id")
    snippet = prefix_snippet(col("content")).alias("snippet")
    details = docs.where(doc_filter).select("doc_id", "url", "source", snippet)
    return skew_aware_join(details, hit_table, "doc_id").select(
        *hits.columns, "url", "source", "snippet"
    )
