"""BM25 scoring and the joins between query terms and postings shared by all search types.

A *query terms* DataFrame has the columns that identify a query, plus field, term and weight. It may
also override the BM25 parameters per row with k1 and b columns.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit

from pitchdex.index.postings import TERM_KEY, Index
from pitchdex.operators.joins import skew_aware_join, measure_with_pushdown_filter
from pitchdex.parallel import run_concurrently
from pitchdex.sources.scratch import MaterializedTable, measure

# Standard BM25 parameters: term frequency saturation and document length normalisation.
K1 = 1.2
B = 0.75

_PAIRS_PER_TASK = 2_000_000
_MAX_TASKS = 100_000


def idf() -> Column:
    """Return a term's inverse document frequency, computed from `df` and its field's `n_docs`."""
    return expr("ln(1 + (n_docs - df + 0.5D) / (df + 0.5D))")


def tf_saturation(tf: str = "tf") -> Column:
    """Return the saturated term frequency, from 0 to 1. Requires columns dl, avgdl, k1 and b."""
    return expr(f"{tf} / ({tf} + k1 * (1 - b + b * dl / avgdl))")


def with_field_statistics(index: Index, df: DataFrame) -> DataFrame:
    """Add the statistics of each row's `field` and the parameters used by `tf_saturation`."""
    defaults = {
        name: lit(value)
        for name, value in (("k1", K1), ("b", B))
        if name not in df.columns
    }
    joined = skew_aware_join(df, index.measured_field_stats, "field")
    return joined.withColumns({"avgdl": col("sum_dl") / col("n_docs"), **defaults})


def with_idf(index: Index, terms: DataFrame) -> DataFrame:
    """Add field statistics and `idf`. Requires the document frequency column, `df`."""
    return with_field_statistics(index, terms).withColumn("idf", idf())


def filter_index(index: Index, predicate: Column) -> Index:
    """Filter the index's postings and term statistics by a predicate on field and term."""
    postings = index.postings.where(predicate)
    term_stats = index.term_stats.where(predicate)
    return replace(index, postings=postings, term_stats=term_stats)


def look_up_terms(index: Index, query_terms: DataFrame) -> tuple[DataFrame, Index]:
    """Return the query terms found in the index, with their statistics, and the filtered index."""
    (measured_terms, predicate), _ = run_concurrently(
        query_terms.sparkSession,
        lambda: measure_with_pushdown_filter(query_terms, *TERM_KEY),
        index.ready,
    )
    filtered_index = filter_index(index, predicate)
    matched_terms = with_idf(
        index, skew_aware_join(filtered_index.term_stats, measured_terms, TERM_KEY)
    )
    return matched_terms.drop("total_tf", "n_docs", "sum_dl"), filtered_index


def measure_terms(terms: DataFrame) -> MaterializedTable:
    """Materialize looked-up query terms. Metric: `n_pairs`, the row count of their postings join."""
    return measure(terms, n_pairs=coalesce(F.sum(col("df").cast("double")), lit(0.0)))


def with_postings(
    index: Index, terms: DataFrame | MaterializedTable, how: str = "inner"
) -> DataFrame:
    """Join the postings with `terms`, using the term statistics to detect skewed join keys."""
    counts = index.term_stats.select(*TERM_KEY, "df")
    return skew_aware_join(index.postings, terms, TERM_KEY, how, counts=counts)


def _filter_postings_by_terms(index: Index, terms: MaterializedTable) -> DataFrame:
    distinct_terms = terms.narrow(lambda df: df.select(*TERM_KEY).distinct())
    return with_postings(
        index, terms if terms.is_small else distinct_terms, "left_semi"
    )


def joined_postings(index: Index, terms: MaterializedTable) -> DataFrame:
    """Join the output of `measure_terms` with all matching postings.

    The join output is far larger than its inputs when many queries share terms. If the terms can
    be broadcast, their postings are first repartitioned by document, with the partition count based
    on the join size. Each task then aggregates and ranks locally, so the output is never shuffled.
    """
    if not terms.is_small:
        return with_postings(index, terms)
    n_cores = terms.df.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(n_cores, int(terms.metrics["n_pairs"] / _PAIRS_PER_TASK))
    postings = _filter_postings_by_terms(index, terms).repartition(
        min(n_partitions, _MAX_TASKS), "doc_id"
    )
    return skew_aware_join(postings, terms, TERM_KEY)


def join_candidate_postings(
    index: Index, terms: MaterializedTable, keys: Sequence[str]
) -> DataFrame:
    """Join query terms with postings, restricted to documents containing a term marked `leads`.

    When a query's rare terms lead, its frequent terms are probed only in those few candidate
    documents, which avoids reading their full posting lists for every query.
    """
    lead_terms = terms.narrow(lambda df: df.where("leads").select(*keys, *TERM_KEY))
    candidates = with_postings(index, lead_terms).select(*keys, "doc_id").distinct()
    probes = skew_aware_join(candidates, terms, keys, costly=True)
    return probes.join(_filter_postings_by_terms(index, terms), ["doc_id", *TERM_KEY])


def sum_scores(matches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate query terms joined with their postings into (keys, doc_id, score)."""
    score = F.sum(col("weight") * col("idf") * tf_saturation())
    return matches.groupBy(*keys, "doc_id").agg(score.alias("score"))


def score_all(index: Index, query_terms: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return (keys, doc_id, score) for every document that contains any term of a query."""
    terms, filtered_index = look_up_terms(index, query_terms)
    return sum_scores(joined_postings(filtered_index, measure_terms(terms)), keys)


def get_postings_with_stats(index: Index) -> DataFrame:
    """Return all postings joined with their term statistics."""
    return with_idf(index, with_postings(index, index.term_stats))
