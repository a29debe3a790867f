"""Queries that replay a table through a streaming job and return the job's output table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pitchdex.functions.facts import count_facts
from pitchdex.queries import inputs
from pitchdex.sources.tables import read_table
from pitchdex.streaming.crawl import CleanPages, CrawlProgress, LinkDiscovery
from pitchdex.streaming.documents import LiveIndex, PhraseAlerts
from pitchdex.streaming.replay import replay
from pitchdex.streaming.searches import SearchAnswers, SearchSessions
from pitchdex.streaming.wiki import EnrichedWiki, RefetchLag


def stream_clean_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the latest cleaned text for each URL as fetches arrive."""
    pages = replay(CleanPages(inputs.new_store(spark)), data_dir, "page_fetches")
    return pages.select("url", "fetch_id", "fetched_at", col("content").alias("text"))


def stream_crawl_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate a running crawl's fetches, failures and content volume by hour."""
    return replay(CrawlProgress(inputs.new_store(spark)), data_dir, "page_fetches")


def stream_link_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track discovered football URLs and whether each has been fetched."""
    return replay(LinkDiscovery(inputs.new_store(spark)), data_dir, "page_fetches")


def stream_enrich_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the enriched wiki dump incrementally as edits arrive."""
    job = EnrichedWiki(
        inputs.new_store(spark), read_table(spark, data_dir, "corpus_docs")
    )
    job.load_dump(inputs.wiki_pages(spark, data_dir))
    return replay(job, data_dir, "wiki_edits").select(
        "id",
        "title",
        col("revision.id").alias("revision_id"),
        "clean_content",
        count_facts(col("extracted_details")).alias("n_facts"),
    )


def stream_refetch_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lag between a page edit and its refetch, for refetches within one day."""
    return replay(
        RefetchLag(inputs.new_store(spark)), data_dir, "wiki_edits", "page_fetches"
    )


def stream_index_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index incoming documents in micro-batches and return the indexed terms."""
    return replay(LiveIndex(inputs.new_store(spark)), data_dir, "corpus_docs")


def stream_query_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert for each incoming document that matches a saved phrase."""
    job = PhraseAlerts(
        inputs.new_store(spark), inputs.load_clauses(spark, data_dir, "phrase")
    )
    return replay(job, data_dir, "corpus_docs")


def stream_search_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Produce one response per incoming search request from a stored index."""
    job = SearchAnswers(
        inputs.new_store(spark), inputs.build_stored_index(spark, data_dir)
    )
    return replay(job, data_dir, "search_log")


def stream_search_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's searches and flag sessions that ended without a hit."""
    index = inputs.build_content_index(spark, data_dir).with_written_terms()
    return replay(
        SearchSessions(inputs.new_store(spark), index), data_dir, "search_log"
    )
