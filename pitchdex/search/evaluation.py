"""Ranking evaluation against relevance judgments, and BM25 parameter tuning."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    inline,
    least,
    lit,
    log2,
    min_by,
    struct,
    when,
)

from pitchdex.index.postings import Index
from pitchdex.operators.joins import skew_aware_join
from pitchdex.operators.ordering import top_k
from pitchdex.search.hits import DEFAULT_TOP_K
from pitchdex.search.keywords import (
    explode_term_bags,
    find_top_matches,
    rank_requests,
    with_bag,
)
from pitchdex.sources.scratch import materialize

MAX_GRADE = 3
RELEVANT_GRADE = 2

K1_CHOICES = (0.6, 1.2, 2.0)
B_CHOICES = (0.25, 0.5, 0.75, 1.0)


def build_relevance_judgments(labels: DataFrame, docs: DataFrame) -> DataFrame:
    """Return (query_text, doc_id, grade, is_test) with each pair's highest valid grade.

    Documents missing from `docs` are dropped. A query belongs to the test set if any of its labels
    is held out, even an invalid one.
    """
    test_flags = labels.groupBy("query_text").agg(bool_or("held_out").alias("is_test"))
    judgments = (
        labels.where(col("grade").between(0, MAX_GRADE))
        .groupBy("query_text", "doc_id")
        .agg(F.max("grade").alias("grade"))
    )
    judgments = skew_aware_join(judgments, test_flags, "query_text")
    return materialize(skew_aware_join(docs.select("doc_id"), judgments, "doc_id"))


def _dcg() -> Column:
    return F.sum((F.pow(2, "grade") - 1) / log2(col("rank") + 1))


def compute_ideal_dcg(judgments: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Return the ideal DCG@k as (query_text, is_test, ideal) for queries with a positive grade."""
    ideal_ranking = top_k(
        judgments.where(col("grade") > 0), ["query_text"], [desc("grade")], k
    )
    return ideal_ranking.groupBy("query_text", "is_test").agg(_dcg().alias("ideal"))


def compute_ranking_metrics(
    hits: DataFrame, judgments: DataFrame, queries: DataFrame, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Add ndcg, precision and reciprocal_rank to the output of `compute_ideal_dcg`.

    Any columns shared by `hits` and `queries` besides query_text identify separate rankings.
    """
    keys = [column for column in queries.columns if column in hits.columns]
    relevant_rank = when(col("grade") >= RELEVANT_GRADE, col("rank"))
    top_k_hits = hits.select(*keys, "doc_id", "rank").where(col("rank") <= k)
    metrics = (
        top_k_hits.join(judgments.drop("is_test"), ["query_text", "doc_id"])
        .groupBy(*keys)
        .agg(
            _dcg().alias("gain"),
            (count(relevant_rank) / k).alias("precision"),
            (1 / F.min(relevant_rank)).alias("reciprocal_rank"),
        )
    )
    return (
        queries.join(metrics, keys, "left")
        .fillna(0.0, ["gain", "precision", "reciprocal_rank"])
        .withColumn("ndcg", least(col("gain") / col("ideal"), lit(1.0)))
        .drop("gain", "ideal")
    )


def evaluate_ranking(
    index: Index, judgments: DataFrame, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Run a keyword search for every graded query and compute its ranking metrics."""
    queries = materialize(compute_ideal_dcg(judgments, k))
    return compute_ranking_metrics(
        rank_requests(index, queries.select("query_text"), k), judgments, queries, k
    )


def tune_bm25(
    index: Index,
    judgments: DataFrame,
    k1_choices: Sequence[float] = K1_CHOICES,
    b_choices: Sequence[float] = B_CHOICES,
) -> DataFrame:
    """Grid-search k1 and b, returning the mean training and test NDCG of each combination.

    `chosen` flags the combination with the best training NDCG. The whole grid is evaluated in one
    pass over the postings.
    """

    def explode_param_grid(df: DataFrame) -> DataFrame:
        with_k1 = df.withColumn("k1", explode(lit([float(k1) for k1 in k1_choices])))
        return with_k1.withColumn("b", explode(lit([float(b) for b in b_choices])))

    queries = materialize(with_bag(compute_ideal_dcg(judgments)))
    top_matches = find_top_matches(
        index, explode_param_grid(explode_term_bags(queries)), ["bag", "k1", "b"]
    )
    hits = skew_aware_join(queries.select("query_text", "bag"), top_matches, "bag")
    metrics = compute_ranking_metrics(hits, judgments, explode_param_grid(queries))

    # Emit a row for every parameter combination, even if there are no queries.
    param_grid = explode_param_grid(judgments.sparkSession.range(1, numPartitions=1))
    mean_ndcg = (
        metrics.unionByName(param_grid, allowMissingColumns=True)
        .groupBy("k1", "b")
        .agg(
            avg(when(~col("is_test"), col("ndcg"))).alias("train_ndcg"),
            avg(when(col("is_test"), col("ndcg"))).alias("test_ndcg"),
        )
    )
    loss = -coalesce(F.round("train_ndcg", 6), lit(0.0))
    grid_summary = mean_ndcg.agg(
        collect_list(struct(*mean_ndcg.columns)).alias("rows"),
        min_by(struct("k1", "b"), struct(loss, "k1", "b")).alias("best"),
    )
    results = grid_summary.select(inline("rows"), "best")
    return results.select(
        *mean_ndcg.columns, (struct("k1", "b") == col("best")).alias("chosen")
    )
