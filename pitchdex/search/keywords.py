"""Keyword search: top-k retrieval for batches of plain-text requests.

Requests are deduplicated by their *bag* of terms, so each distinct bag is evaluated only once.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_set,
    explode,
    inline,
    lit,
    size,
    sort_array,
    split,
    when,
)

from pitchdex.functions.analysis import group_positions_by_term, terms
from pitchdex.index.documents import CONTENT, URL
from pitchdex.index.postings import TERM_KEY, Index
from pitchdex.operators.joins import skew_aware_join
from pitchdex.search.hits import DEFAULT_TOP_K, fetch_hit_details, top_hits
from pitchdex.search.ranked import ranked_matches
from pitchdex.search.scoring import (
    joined_postings,
    look_up_terms,
    measure_terms,
    sum_scores,
)
from pitchdex.search.tails import tail_matches
from pitchdex.sources.scratch import materialize, measure
from pitchdex.sources.tables import create_dataframe

# A batch that joins to more postings than this prunes those that can't reach the top k.
DIRECT_JOIN_SETTING = "spark.pitchdex.directJoinRows"
DEFAULT_DIRECT_JOIN_ROWS = 8_000_000

# Per-field boosts for multi-field search.
FIELD_WEIGHTS = {CONTENT: 1.0, "title": 3.0}
OTHER_FIELDS_WEIGHT = 2.0


def get_direct_join_threshold(spark: SparkSession) -> int:
    """Return the maximum number of joined postings for which a batch is scored without pruning."""
    return max(
        int(spark.conf.get(DIRECT_JOIN_SETTING, str(DEFAULT_DIRECT_JOIN_ROWS))), 0
    )


def term_bag(text: Column) -> Column:
    """Return a text's sorted, space-separated terms as a canonical key for equivalent queries."""
    return array_join(sort_array(terms(text)), " ")


def with_bag(requests: DataFrame) -> DataFrame:
    """Add the `bag` of each `query_text`; it is empty for a null text."""
    return requests.withColumn("bag", coalesce(term_bag(col("query_text")), lit("")))


def explode_term_bags(bags: DataFrame, key: str = "bag") -> DataFrame:
    """Explode each distinct key's `bag` into content-field query terms, weighted by frequency."""
    term_positions = bags.dropDuplicates([key]).select(
        key, inline(group_positions_by_term(split("bag", " ")))
    )
    weight = size("positions").cast("double")
    return term_positions.select(
        key, lit(CONTENT).alias("field"), "term", weight.alias("weight")
    )


def find_top_matches(
    index: Index, query_terms: DataFrame, keys: Sequence[str], k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return the exact top `k` as (keys, doc_id, score, rank). Term weights must be non-negative."""
    known_terms, filtered_index = look_up_terms(index, query_terms)
    term_table = measure_terms(known_terms)
    if term_table.metrics["n_pairs"] <= get_direct_join_threshold(
        known_terms.sparkSession
    ):
        matches = sum_scores(joined_postings(filtered_index, term_table), keys)
    elif (matches := tail_matches(filtered_index, term_table, keys, k)) is None:
        matches = ranked_matches(filtered_index, term_table, keys, k)
    return top_hits(matches, keys, k)


def join_results_to_requests(requests: DataFrame, results: DataFrame) -> DataFrame:
    """Join each request to the results for its `bag`."""
    return skew_aware_join(with_bag(requests), results, "bag").drop("bag")


def get_request_terms(requests: DataFrame) -> DataFrame:
    """Return the query terms for each distinct bag in the requests' `query_text`."""
    return explode_term_bags(with_bag(requests.select("query_text")))


def rank_requests(
    index: Index, requests: DataFrame, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return each request with the rank, doc_id and score of every hit for its `query_text`."""
    return join_results_to_requests(
        requests, find_top_matches(index, get_request_terms(requests), ["bag"], k)
    )


def search_batch(
    index: Index, requests: DataFrame, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Like `rank_requests`, but also return the url, source and snippet of every hit."""
    hits = find_top_matches(index, get_request_terms(requests), ["bag"], k)
    return join_results_to_requests(requests, fetch_hit_details(hits, index.docs))


def search(index: Index, text: str, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Run a single keyword query and return (rank, doc_id, url, score, snippet)."""
    request = create_dataframe(index.docs.sparkSession, [(text,)], "query_text string")
    hits = fetch_hit_details(
        find_top_matches(index, get_request_terms(request), ["bag"], k), index.docs
    )
    return (
        hits.select("rank", "doc_id", "url", "score", "snippet")
        .orderBy("rank")
        .limit(k)
    )


def _with_field_count(index: Index, hits: DataFrame) -> DataFrame:
    """Add `n_fields`, the number of each hit's analyzed fields that contain a term of its `bag`."""
    join_keys = ["term", "doc_id"]
    hit_terms = hits.withColumn("term", explode(array_distinct(split("bag", " "))))
    analyzed_postings = index.postings.where(col("field") != URL).select(
        "field", *join_keys
    )
    matched = analyzed_postings.join(
        measure(hit_terms.select(*join_keys).distinct()).join_side,
        join_keys,
        "left_semi",
    )
    n_fields = size(collect_set("field")).alias("n_fields")
    return (
        skew_aware_join(hit_terms, matched, join_keys)
        .groupBy(*hits.columns)
        .agg(n_fields)
    )


def search_boosted(
    index: Index,
    requests: DataFrame,
    weights: Mapping[str, float] = FIELD_WEIGHTS,
    other_weight: float = OTHER_FIELDS_WEIGHT,
    k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Like `rank_requests`, but search all analyzed fields with per-field boosts.

    `n_fields` is the number of fields that match in each hit.
    """
    vocabulary = index.term_stats.where(col("field") != URL).select(*TERM_KEY)
    boosts = [
        when(col("field") == name, float(weight)) for name, weight in weights.items()
    ]
    boost = coalesce(*boosts, lit(float(other_weight)))
    field_terms = skew_aware_join(
        vocabulary, get_request_terms(requests).drop("field"), "term"
    )
    hits = find_top_matches(
        index, field_terms.withColumn("weight", col("weight") * boost), ["bag"], k
    )
    return join_results_to_requests(
        requests, _with_field_count(index, materialize(hits))
    )


def with_hit_flag(index: Index, requests: DataFrame) -> DataFrame:
    """Add `has_terms` and `has_hit` to each request, using only the vocabulary."""
    vocabulary = index.term_stats.where(col("field") == CONTENT)
    known_terms = skew_aware_join(vocabulary, get_request_terms(requests), TERM_KEY)
    bags_with_hits = known_terms.select("bag", lit(True).alias("has_hit")).distinct()
    flagged = skew_aware_join(with_bag(requests), bags_with_hits, "bag", "left").fillna(
        False, "has_hit"
    )
    return flagged.withColumn("has_terms", col("bag") != "").drop("bag")
