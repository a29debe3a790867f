"""Find similar documents for every document by querying with its top tf-idf keywords.

Scoring every pair of documents that share a keyword would be quadratic in that keyword's document
frequency. Instead, candidates come from each keyword's *champion list*, its highest-impact
postings, and are scored exactly. Every other document's score has an upper bound (`ceiling`): the
sum of each keyword's best excluded posting. These bounds guarantee how close the result is to
optimal. If it isn't close enough, the queries that fall short are rerun against all postings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    expr,
    greatest,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
)

from pitchdex.index.documents import CONTENT
from pitchdex.index.postings import Index
from pitchdex.operators.joins import skew_aware_join, get_shuffle_partitions
from pitchdex.operators.ordering import top_k
from pitchdex.search.hits import DEFAULT_TOP_K, quantize_score, top_hits
from pitchdex.search.ranked import contenders
from pitchdex.search.scoring import tf_saturation, with_field_statistics, with_idf
from pitchdex.sources.scratch import MaterializedTable, materialize, measure

_POSTINGS_PER_TASK = 1_000_000


def _get_impact_postings(index: Index, terms: MaterializedTable) -> DataFrame:
    """Return the content postings for `terms`, with their `impact` and the columns of `terms`."""
    is_content = col("field") == CONTENT
    postings = with_field_statistics(index, index.postings.where(is_content))
    scored = postings.select("term", "doc_id", "tf", tf_saturation().alias("impact"))
    counts = index.term_stats.where(is_content).select("term", "df")
    return skew_aware_join(scored, terms, "term", counts=counts)


def _build_keyword_bags(
    postings: DataFrame, n_postings: int, n_keywords: int
) -> DataFrame:
    """Return (asker, bag): each document's id and the ids of its top terms by tf-idf."""
    n_partitions = max(
        n_postings // _POSTINGS_PER_TASK, get_shuffle_partitions(postings.sparkSession)
    )
    negated_tfidf = (-quantize_score(col("tf") * col("idf"))).alias("loss")
    ranked_terms = sort_array(collect_list(struct("loss", "term", "term_id")))
    return (
        postings.select(col("doc_id").alias("asker"), negated_tfidf, "term", "term_id")
        .repartition(n_partitions, "asker")
        .groupBy("asker")
        .agg(sort_array(F.slice(ranked_terms["term_id"], 1, n_keywords)).alias("bag"))
    )


def _explode_keywords(queries: DataFrame, terms: MaterializedTable) -> DataFrame:
    """Return one row per query and keyword, joined with `terms`."""
    keywords = queries.select("search", explode("bag").alias("term_id"))
    return skew_aware_join(keywords, terms, "term_id")


def _get_keyword_terms(
    queries: DataFrame, terms: MaterializedTable
) -> MaterializedTable:
    """Return the terms used as a keyword by any query. Metric: `n_postings`."""
    keyword_ids = queries.select(explode("bag").alias("term_id")).distinct()
    return _measure_terms(terms.df.join(keyword_ids, "term_id", "left_semi"))


def _measure_terms(terms: DataFrame) -> MaterializedTable:
    return measure(terms, n_postings=coalesce(F.sum("df"), lit(0)))


def _get_champion_cutoffs(postings: DataFrame, depth: int) -> MaterializedTable:
    """Return (term_id, edge, edge_id): each frequent term's best non-champion score and doc id."""
    frequent = postings.where(col("df") > depth).select(
        "term_id",
        (col("idf") * col("impact")).alias("edge"),
        col("doc_id").alias("edge_id"),
    )
    top_postings = top_k(frequent, ["term_id"], [desc("edge"), "edge_id"], depth + 1)
    return measure(materialize(top_postings).where(col("rank") > depth).drop("rank"))


def similar_documents(
    index: Index,
    n_keywords: int = 5,
    k: int = DEFAULT_TOP_K,
    share: float = 0.96,
    depth: int = 80,
) -> DataFrame:
    """Return (doc_id, similar_id, rank, score), with a total score of at least `share` of optimal.

    A `share` of 1 gives the optimal scores. Keywords are content terms that occur in more than one
    document. Duplicate documents have the same keywords, so they share a single query.
    """
    index = index.with_written_terms()
    shared_terms = with_idf(
        index, index.term_stats.where(col("field") == CONTENT).where("df > 1")
    )
    term_id = monotonically_increasing_id().alias("term_id")
    terms = _measure_terms(shared_terms.select("term", "df", "idf", term_id))
    bags = materialize(
        _build_keyword_bags(
            _get_impact_postings(index, terms), terms.metrics["n_postings"], n_keywords
        )
    )
    queries = measure(bags.groupBy("bag").agg(F.min("asker").alias("search")))
    keyword_terms = _get_keyword_terms(queries.df, terms)
    postings = _get_impact_postings(index, keyword_terms)
    cutoffs = _get_champion_cutoffs(postings, max(depth, k + 1))
    upper_bounds = (
        _explode_keywords(queries.df, cutoffs)
        .groupBy("search")
        .agg(F.sum("edge").alias("ceiling"))
    )
    queries_with_bounds = queries.df.join(upper_bounds, "search", "left").fillna(
        0.0, "ceiling"
    )
    source_docs = measure(skew_aware_join(bags, queries_with_bounds, "bag").drop("bag"))

    def rank_similar(
        batch: MaterializedTable,
        batch_terms: MaterializedTable,
        batch_postings: DataFrame,
    ) -> DataFrame:
        scoring_cols = {"weight": col("idf"), "leads": lit(True)}
        keywords = _explode_keywords(batch.df, batch_terms).withColumns(scoring_cols)
        n_terms = batch.n_rows * n_keywords
        n_postings = batch_terms.metrics["n_postings"]
        hits = contenders(
            keywords, n_terms, batch_postings, n_postings, ["search"], k + 1
        )
        non_self_hits = skew_aware_join(hits, source_docs, "search", costly=True).where(
            "asker != doc_id"
        )
        return top_hits(non_self_hits, ["asker"], k)

    is_champion = expr(
        "edge IS NULL OR idf * impact > edge OR idf * impact = edge AND doc_id < edge_id"
    )
    flagged_postings = skew_aware_join(postings, cutoffs, "term_id", "left").withColumn(
        "leads", is_champion
    )
    margin = col("score") - share * greatest("score", "ceiling")
    approx_hits = measure(
        rank_similar(queries, keyword_terms, flagged_postings), margin=F.sum(margin)
    )
    results = approx_hits.df
    if (approx_hits.metrics["margin"] or 0) < 0:
        rerun_ids = measure(results.where(margin < 0).select("search").distinct())
        rerun_queries = measure(
            queries.df.join(rerun_ids.join_side, "search", "left_semi")
        )
        keyword_terms = _get_keyword_terms(rerun_queries.df, keyword_terms)
        exact_hits = rank_similar(
            rerun_queries,
            keyword_terms,
            _get_impact_postings(index, keyword_terms).withColumn("leads", lit(True)),
        )
        results = skew_aware_join(
            results, rerun_ids, "search", "left_anti"
        ).unionByName(exact_hits)
    return results.select(
        col("asker").alias("doc_id"), col("doc_id").alias("similar_id"), "rank", "score"
    )
