"""Rankings that use the link graph as well as a page's own text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, log1p, when

from pitchdex.functions.analysis import terms
from pitchdex.functions.urls import FOOTBALL_WIKI, Site
from pitchdex.index.documents import CONTENT, document_fields
from pitchdex.index.postings import TERM_KEY, Index, build_postings
from pitchdex.operators.graph import PageGraph, page_rank
from pitchdex.operators.joins import skew_aware_join
from pitchdex.operators.links import get_site_links
from pitchdex.operators.pages import drop_failed_pages, get_latest_texts
from pitchdex.parallel import run_concurrently
from pitchdex.search.clauses import clause_terms
from pitchdex.search.hits import DEFAULT_TOP_K
from pitchdex.search.keywords import find_top_matches
from pitchdex.search.scoring import look_up_terms, sum_scores
from pitchdex.sources.scratch import materialize

ANCHORS = "anchors"


def _build_anchor_postings(fetches: DataFrame, site: Site) -> DataFrame:
    """Build postings, without positions, from the anchor text of each stored page's inbound links.

    A popular page's anchor text is unbounded, so it is counted per term and never concatenated.
    """
    links = get_site_links(fetches, site).where(col("src") != col("dst"))
    term_counts = materialize(
        links.select(
            col("dst").alias("doc_id"), explode(terms(col("anchor"))).alias("term")
        )
        .groupBy("doc_id", "term")
        .agg(count("*").alias("tf"))
    )
    stored_ids = (
        drop_failed_pages(fetches).select(col("url").alias("doc_id")).distinct()
    )
    page_stats = term_counts.groupBy("doc_id").agg(
        F.sum("tf").alias("dl"), F.min("term").alias("first")
    )
    is_first = col("term") == col("first")
    return (
        skew_aware_join(term_counts, page_stats.join(stored_ids, "doc_id"), "doc_id")
        .withColumns({"field": lit(ANCHORS), "is_first": is_first})
        .drop("first")
    )


def build_anchor_index(fetches: DataFrame, site: Site = FOOTBALL_WIKI) -> Index:
    """Index the content and anchors fields of the stored pages, using URLs as document ids."""
    docs = get_latest_texts(fetches).withColumn("doc_id", col("url"))
    content_postings, anchor_postings = run_concurrently(
        fetches.sparkSession,
        lambda: materialize(
            build_postings(document_fields(docs, [CONTENT])).drop("positions")
        ),
        lambda: _build_anchor_postings(fetches, site),
    )
    return Index.over(docs, content_postings.unionByName(anchor_postings))


def search_anchor_text(
    index: Index, clauses: DataFrame, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Rank pages for `terms` clauses by content_score plus anchor_score.

    `index` comes from `build_anchor_index`. Per-field scores are computed only for the top hits, so
    no task has to hold both scores for all its matches.
    """
    index = index.with_written_terms()
    query_terms = clause_terms(clauses).withColumn(
        "field", explode(lit([CONTENT, ANCHORS]))
    )
    hits = find_top_matches(index, query_terms, ["clause_id"], k).drop("score")
    known_terms, filtered_index = look_up_terms(index, query_terms)
    hit_terms = skew_aware_join(hits, known_terms, "clause_id", costly=True)
    # The join key is unique in the postings, so pass empty counts to skip hot-key detection.
    empty_counts = filtered_index.postings.select(*TERM_KEY, "doc_id", lit(1)).limit(0)
    matched = skew_aware_join(
        filtered_index.postings, hit_terms, [*TERM_KEY, "doc_id"], counts=empty_counts
    )
    field_scores = sum_scores(matched, ["clause_id", "rank", "field"])
    content_score, anchor_score = (
        F.sum(when(col("field") == field, col("score")).otherwise(0.0))
        for field in (CONTENT, ANCHORS)
    )
    scores = field_scores.groupBy("clause_id", col("doc_id").alias("url"), "rank").agg(
        content_score.alias("content_score"),
        anchor_score.alias("anchor_score"),
        (content_score + anchor_score).alias("score"),
    )
    return scores.select(
        "clause_id", "url", "content_score", "anchor_score", "score", "rank"
    )


def compute_link_scores(graph: PageGraph) -> DataFrame:
    """Return (url, link_score), where link_score is ln(1 + PageRank / mean PageRank)."""
    score = log1p(col("importance") * graph.pages.n_rows)
    return page_rank(graph).select("url", score.alias("link_score"))


def add_link_scores(
    matches: DataFrame, docs: DataFrame, link_scores: DataFrame
) -> DataFrame:
    """Set each match's score to its `text_score` plus its URL's `link_score` (0 if missing)."""
    doc_urls = docs.select("doc_id", "url").where(col("url") != "")
    doc_link_scores = skew_aware_join(doc_urls, link_scores, "url").drop("url")
    return (
        matches.withColumnRenamed("score", "text_score")
        .join(doc_link_scores, "doc_id", "left")
        .fillna(0.0, "link_score")
        .withColumn("score", col("text_score") + col("link_score"))
    )
