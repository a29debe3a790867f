"""Boolean searches that combine clauses with AND, OR and NOT in arbitrarily nested groups.

In addition to the prepared clause columns, each row has query_id, parent_id (null at the root),
occur (must, should or must_not) and boost. Clause trees are evaluated bottom-up, with one
aggregation per level across all searches. Identical clauses are deduplicated before matching.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bool_and,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    isnotnull,
    isnull,
    lit,
    map_contains_key,
    map_from_entries,
    map_keys,
    size,
    struct,
    to_json,
    when,
    xxhash64,
)

from pitchdex.index.postings import Index
from pitchdex.operators.joins import skew_aware_join
from pitchdex.operators.ordering import first_per_key
from pitchdex.parallel import run_concurrently
from pitchdex.search.clauses import clause_terms, match_clauses, measure_clauses
from pitchdex.search.hits import DEFAULT_TOP_K, top_hits
from pitchdex.search.keywords import find_top_matches, get_direct_join_threshold
from pitchdex.sources.scratch import MaterializedTable, materialize, measure

_LEVELS_PER_CHECKPOINT = 6
_CONDITION_COLUMNS = (
    "kind field argument distance upper_bound with_lower with_upper".split()
)


def _group_key(id_col: str) -> Column:
    return xxhash64(col(id_col).cast("long"))


def _match_key() -> Column:
    """Return the join key for a clause's matches. Identical conditions share a key."""
    condition_hash = xxhash64(to_json(struct(*_CONDITION_COLUMNS)))
    return when(col("kind") == "group", _group_key("clause_id")).otherwise(
        condition_hash
    )


def _build_clause_tree(clauses: DataFrame) -> DataFrame:
    """Return the clauses reachable from each search's root, with `depth` and their group's `n_must`.

    `path` lists a clause's ancestor groups, from the root (null) down to its parent.
    """
    query_window = Window.partitionBy("query_id")
    group_entry = when(col("kind") == "group", struct("clause_id", "parent_id"))
    parents = col("parents")

    def prepend_parent(path: Column, _: Column) -> Column:
        extended_path = concat(array(parents[path[0]]), path)
        return when(map_contains_key(parents, path[0]), extended_path).otherwise(path)

    # The group count bounds the depth. Paths with a cycle or missing parent never reach the null root.
    path = aggregate(map_keys(parents), array("parent_id"), prepend_parent)
    depth = (size("path") - 1).alias("depth")
    n_must = count_if(col("occur") == "must").over(
        Window.partitionBy("query_id", "parent_id")
    )
    return (
        clauses.withColumn(
            "parents", map_from_entries(collect_list(group_entry).over(query_window))
        )
        .withColumns({"path": path, "n_must": n_must})
        .where(col("path")[0].isNull())
        .select(*clauses.columns, "path", depth, "n_must", _match_key().alias("key"))
    )


def _match_groups(matches: DataFrame, tree: MaterializedTable, depth: int) -> DataFrame:
    """Aggregate the clause matches at `depth` into matches for their parent groups."""
    group_col = "parent_id" if depth else "query_id"
    child_clauses = tree.narrow(
        lambda df: df.where(col("depth") == depth).select(
            "key", group_col, "occur", "boost", "n_must"
        )
    )
    child_matches = skew_aware_join(matches, child_clauses, "key", costly=True)
    group_stats = child_matches.groupBy(group_col, "doc_id", "n_must").agg(
        count_if(col("occur") == "must").alias("n_met"),
        bool_or(col("occur") == "must_not").alias("excluded"),
        F.sum(col("score") * coalesce("boost", lit(1.0))).alias("score"),
    )
    return group_stats.where("n_met = n_must AND NOT excluded").select(
        group_col, "doc_id", "score"
    )


def _prune_by_required_clauses(matches: DataFrame, tree: DataFrame) -> DataFrame:
    """Expand shared matches to (clause_id, doc_id, score), pruning rows that can't affect results.

    A group can only match documents that satisfy its `must` conditions, so each condition is
    restricted to the documents of the most selective `must` in any enclosing group. This avoids
    processing every match of `cup` for `+rare +cup` or `final OR rare AND cup`.
    """
    leaves = tree.where(col("kind") != "group")
    # Wrapping the IDs in a struct makes the join null-safe for the root's null parent_id.
    group = struct("query_id", "parent_id").alias("group")
    selectivity_order = ["count", "key"]
    must_clauses = leaves.where("occur = 'must'").select(group, "key")
    must_counts = skew_aware_join(
        must_clauses, matches.groupBy("key").count(), "key", "left"
    )
    ancestors = leaves.withColumn("parent_id", explode("path")).select(
        "clause_id", group
    )
    candidate_leads = ancestors.join(
        first_per_key(must_counts, ["group"], selectivity_order), "group"
    )
    leads = first_per_key(candidate_leads, ["clause_id"], selectivity_order).selectExpr(
        "clause_id", "key AS lead"
    )
    leaves = materialize(
        leaves.join(leads, "clause_id", "left").select("clause_id", "key", "lead")
    )
    candidate_docs = matches.selectExpr("key AS lead", "doc_id")
    probes = skew_aware_join(candidate_docs, leaves.where(isnotnull("lead")), "lead")
    unconstrained_matches = skew_aware_join(
        matches, leaves.where(isnull("lead")), "key"
    )
    clause_matches = probes.join(matches, ["key", "doc_id"]).unionByName(
        unconstrained_matches
    )
    return clause_matches.select("clause_id", "doc_id", "score")


def match_leaf_clauses(
    index: Index, clauses: DataFrame
) -> tuple[MaterializedTable, DataFrame]:
    """Return the clause trees and the (key, doc_id, score) matches of their leaf clauses."""
    spark = clauses.sparkSession
    max_depth = coalesce(F.max("depth"), lit(0))
    condition_counts = clauses.groupBy(
        _match_key().alias("clause_id"), *_CONDITION_COLUMNS
    ).count()
    tree, conditions, _ = run_concurrently(
        spark,
        lambda: measure(_build_clause_tree(clauses), deepest=max_depth),
        lambda: measure_clauses(
            condition_counts, most_uses=coalesce(F.max("count"), lit(0))
        ),
        index.ready,
    )
    leaf_matches = measure(
        match_clauses(index, conditions).toDF("key", "doc_id", "score")
    )
    if leaf_matches.n_rows * conditions.metrics[
        "most_uses"
    ] <= get_direct_join_threshold(spark):
        return tree, leaf_matches.df
    clause_key = {"key": _group_key("clause_id")}
    pruned = materialize(
        _prune_by_required_clauses(leaf_matches.df, tree.df)
        .withColumns(clause_key)
        .drop("clause_id")
    )
    return tree.narrow(lambda df: df.withColumns(clause_key)), pruned


def match_searches(index: Index, clauses: DataFrame) -> DataFrame:
    """Return (query_id, doc_id, score) for all matches of each search.

    A group matches when all its `must` clauses match, none of its `must_not` clauses match, and at
    least one clause matches. Its score is the sum of the matching clauses' boosted scores.
    """
    tree, leaf_matches = match_leaf_clauses(index, clauses)
    matches = leaf_matches
    for depth in range(tree.metrics["deepest"], 0, -1):
        groups = _match_groups(matches, tree, depth)
        groups = groups.withColumn("key", _group_key("parent_id")).drop("parent_id")
        matches = leaf_matches.unionByName(
            groups if depth % _LEVELS_PER_CHECKPOINT else materialize(groups)
        )
    return _match_groups(matches, tree, 0)


def rank_searches(
    index: Index, clauses: DataFrame, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return (query_id, rank, doc_id, score) for the top `k` `match_searches` results per search.

    Most searches contain only optional terms. These are routed to keyword search, which can find
    the top hits without scoring every match.
    """
    boost = coalesce("boost", lit(1.0))
    is_optional_terms = (
        (col("kind") == "terms") & (col("occur") == "should") & (boost >= 0)
    )
    is_keyword_clause = coalesce(
        is_optional_terms & col("parent_id").isNull(), lit(False)
    )
    is_keyword_query = bool_and(is_keyword_clause).over(Window.partitionBy("query_id"))
    flagged_clauses = materialize(clauses.withColumn("plain", is_keyword_query))
    terms = clause_terms(flagged_clauses.where("plain"), ["query_id", "boost"])
    terms = terms.withColumn("weight", col("weight") * boost).drop("boost")
    keyword_hits, boolean_hits = run_concurrently(
        clauses.sparkSession,
        lambda: find_top_matches(index, terms, ["query_id"], k),
        lambda: top_hits(
            match_searches(index, flagged_clauses.where("NOT plain")), ["query_id"], k
        ),
    )
    return keyword_hits.unionByName(boolean_hits).select(
        "query_id", "rank", "doc_id", "score"
    )
