"""Matching and scoring of clauses, the individual conditions that make up a query.

A clause table has clause_id, kind, field_name (null for the content field) and argument. Range
clauses also have upper_bound and inclusive; near and fuzzy clauses have a distance. Every `match_`
function takes a clause table processed by `fill_clause_defaults` and returns
(clause_id, doc_id, score) for all matches.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    inline,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    when,
)

from pitchdex.functions.analysis import group_positions_by_term
from pitchdex.index.documents import CONTENT
from pitchdex.index.postings import TERM_KEY, Index, analyze_field
from pitchdex.operators.joins import (
    skew_aware_join,
    measure_with_pushdown_filter,
    get_shuffle_partitions,
)
from pitchdex.parallel import run_concurrently
from pitchdex.search.expansion import fitting_terms, fuzzy_terms
from pitchdex.search.hits import DEFAULT_TOP_K, top_hits_with_count
from pitchdex.search.phrases import match_phrases
from pitchdex.search.scoring import filter_index, score_all, with_postings
from pitchdex.sources.scratch import MaterializedTable, measure

# Clause kinds grouped by matching strategy.
_CLAUSE_FAMILIES = {
    "terms": ["terms"],
    "fuzzy": ["fuzzy"],
    "patterns": ["wildcard", "regex", "range"],
    "phrases": ["phrase", "near"],
    "all": ["all"],
}


def fill_clause_defaults(clauses: DataFrame) -> DataFrame:
    """Fill in a clause table's defaults. A range with no field or bounds gets the kind `all`."""
    is_unbounded = coalesce("field_name", "argument", "upper_bound").isNull()
    inclusive = coalesce("inclusive", lit(True))
    kind = col("kind")
    return clauses.withColumns(
        {
            "kind": when((kind == "range") & is_unbounded, "all").when(
                kind != "all", kind
            ),
            "field": coalesce("field_name", lit(CONTENT)),
            "with_lower": inclusive,
            "with_upper": inclusive,
        }
    ).drop("field_name", "inclusive")


def _constant_score(matches: DataFrame) -> DataFrame:
    return matches.select("clause_id", "doc_id", lit(1.0).alias("score"))


def clause_terms(clauses: DataFrame, keep: Sequence[str] = ("clause_id",)) -> DataFrame:
    """Return the query terms for `terms` clauses, weighted by their frequency in the clause."""
    term_positions = inline(
        group_positions_by_term(analyze_field(col("field"), col("argument")))
    )
    weight = size("positions").cast("double")
    return clauses.select(*keep, "field", term_positions).select(
        *keep, *TERM_KEY, weight.alias("weight")
    )


def match_terms(index: Index, clauses: DataFrame) -> DataFrame:
    """Match documents that contain any term of the argument and score them with BM25."""
    return score_all(index, clause_terms(clauses), ["clause_id"])


def _match_docs_with_terms(
    index: Index, terms: MaterializedTable, term_filter: Column
) -> DataFrame:
    return _constant_score(
        with_postings(filter_index(index, term_filter), terms)
    ).distinct()


def match_patterns(index: Index, clauses: DataFrame) -> DataFrame:
    """Match documents with a term that satisfies a wildcard, regex or range. All scores are 1."""
    return _match_docs_with_terms(
        index,
        *measure_with_pushdown_filter(
            fitting_terms(index.term_stats, clauses), *TERM_KEY
        ),
    )


def match_all(index: Index, clauses: DataFrame) -> DataFrame:
    """Match every document, even those without terms, by replicating clauses across doc shards."""
    n_shards = get_shuffle_partitions(clauses.sparkSession)
    docs = index.docs.select(
        "doc_id", pmod(F.hash("doc_id"), lit(n_shards)).alias("shard")
    )
    shards = explode(sequence(lit(0), lit(n_shards - 1))).alias("shard")
    return _constant_score(
        skew_aware_join(docs, clauses.select("clause_id", shards), "shard")
    )


def _match_expanded(index: Index, families: Mapping[str, DataFrame]) -> DataFrame:
    """Expand clauses into sets of terms and match them in one pass over the postings.

    Fuzzy terms are weighted by similarity. Pattern terms have no weight, so their clauses score 1.
    """
    expanders = {
        "terms": clause_terms,
        "fuzzy": partial(fuzzy_terms, index.term_stats),
        "patterns": partial(fitting_terms, index.term_stats),
    }
    expanded = run_concurrently(
        index.docs.sparkSession,
        *(partial(expanders[name], df) for name, df in families.items()),
    )
    terms = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), expanded
    )
    if "weight" not in terms.columns:
        return _match_docs_with_terms(
            index, *measure_with_pushdown_filter(terms, *TERM_KEY)
        )
    return score_all(index, terms, ["clause_id"]).fillna(1.0, "score")


def measure_clauses(clauses: DataFrame, **metrics: Column) -> MaterializedTable:
    """Materialize a clause table with the per-family counts that `match_clauses` needs."""
    counts = {
        name: count_if(col("kind").isin(kinds))
        for name, kinds in _CLAUSE_FAMILIES.items()
    }
    return measure(clauses, **counts, **metrics)


def match_clauses(index: Index, clauses: MaterializedTable) -> DataFrame:
    """Return the matches for any mix of clause kinds. Unknown kinds match nothing."""
    by_family = {
        name: clauses.df.where(col("kind").isin(kinds))
        for name, kinds in _CLAUSE_FAMILIES.items()
    }
    non_empty = {name: df for name, df in by_family.items() if clauses.metrics[name]}
    matchers = [
        partial(matcher, index, non_empty.pop(name))
        for name, matcher in (("phrases", match_phrases), ("all", match_all))
        if name in non_empty
    ]
    if non_empty:
        matchers.append(partial(_match_expanded, index, non_empty))
    if not matchers:
        return match_all(index, by_family["all"])
    return reduce(
        DataFrame.unionByName, run_concurrently(index.docs.sparkSession, *matchers)
    )


def search_clauses(
    index: Index, clauses: DataFrame, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Run each clause as its own query and return (clause_id, rank, doc_id, score, n_hits)."""
    clause_table, _ = run_concurrently(
        clauses.sparkSession, lambda: measure_clauses(clauses), index.ready
    )
    return top_hits_with_count(match_clauses(index, clause_table), "clause_id", k)


def search_ranges(
    index: Index, clauses: DataFrame, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Like `search_clauses`, for ranges. Match-all clauses need only a count and the lowest ids."""
    is_match_all = col("kind") == "all"
    doc_ids = index.docs.select("doc_id")
    lowest_ids = (
        doc_ids.orderBy("doc_id")
        .limit(k)
        .agg(sort_array(collect_list("doc_id")))
        .scalar()
    )
    match_all_clauses = clauses.where(is_match_all).select(
        "clause_id",
        lowest_ids.alias("lowest"),
        doc_ids.agg(count("*")).scalar().alias("n_hits"),
    )
    match_all_hits = match_all_clauses.select(
        "*", posexplode("lowest").alias("at", "doc_id")
    ).selectExpr("clause_id", "at + 1 AS rank", "doc_id", "1D AS score", "n_hits")
    matches = match_patterns(index, clauses.where(~is_match_all))
    return top_hits_with_count(matches, "clause_id", k).unionByName(match_all_hits)


def search_patterns(
    index: Index, clauses: DataFrame, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Like `search_clauses`, for wildcards, regexes and ranges. Also counts the matching terms."""
    terms, term_filter = measure_with_pushdown_filter(
        fitting_terms(index.term_stats, clauses), *TERM_KEY
    )
    term_counts = terms.df.groupBy("clause_id").agg(count("*").alias("n_terms"))
    hits = top_hits_with_count(
        _match_docs_with_terms(index, terms, term_filter), "clause_id", k
    )
    return hits.join(term_counts, "clause_id")
