"""Queries on fetched pages and their links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pitchdex.operators import graph, links, pages, sketches
from pitchdex.plans import pages as page_jobs
from pitchdex.queries import inputs
from pitchdex.sources.tables import read_table


def store_latest_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the latest successful fetch per URL and return it with the URL's attempt counts."""
    fetches = read_table(spark, data_dir, "page_fetches")
    latest_pages = page_jobs.store_latest_pages(fetches, inputs.new_store(spark)).read(
        "pages"
    )
    page_sizes = latest_pages.select(
        "url", "fetch_id", "fetched_at", pages.content_size().alias("n_chars")
    )
    return page_sizes.join(pages.count_fetches(fetches), "url")


def paragraph_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the paragraph text from each fetch."""
    cleaned_pages = pages.clean_pages(inputs.fetches(spark, data_dir))
    return cleaned_pages.select(
        "fetch_id", "url", col("content").alias("text")
    ).distinct()


def page_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count HTML and text changes per page to help prioritize recrawls."""
    return pages.count_page_changes(inputs.fetches(spark, data_dir))


def extract_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each stored page's links with their position in the document and anchor text."""
    page_links = links.extract_latest_links(inputs.fetches(spark, data_dir))
    return page_links.select("src", "pos", "href", "anchor")


def resolve_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve internal article links to absolute URLs and flag the football-related ones."""
    site_links = links.get_site_links(inputs.fetches(spark, data_dir))
    return site_links.select("src", "pos", "dst", "on_topic")


def topic_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw links that pass the namespace and football filters, regardless of host."""
    on_topic_links = links.filter_topic_links(
        links.extract_latest_links(inputs.fetches(spark, data_dir))
    )
    return on_topic_links.select("src", "pos", "href", "anchor")


def backlink_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count inbound and outbound links per URL, flagging broken targets and orphan pages."""
    return links.count_backlinks(inputs.fetches(spark, data_dir))


def link_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the football link graph's connected components and flag those with a seed URL."""
    topic_graph = graph.build_page_graph(inputs.fetches(spark, data_dir), on_topic=True)
    return graph.find_link_components(
        topic_graph, read_table(spark, data_dir, "start_urls")
    )


def page_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the PageRank of each stored page."""
    return graph.page_rank(graph.build_page_graph(inputs.fetches(spark, data_dir)))


def approx_page_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate page and text size percentiles for setting crawl budgets."""
    percentiles = sketches.compute_page_size_percentiles(
        inputs.fetches(spark, data_dir)
    )
    return percentiles.select("measure", "percentile", "n_pages", "n_chars")


def approx_unseen_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unvisited link targets using a stored probabilistic filter of visited URLs."""
    store = inputs.new_store(spark)
    page_jobs.store_visited_filter(read_table(spark, data_dir, "page_fetches"), store)
    return page_jobs.find_unvisited_links(inputs.fetches(spark, data_dir), store)
