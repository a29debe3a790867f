"""Queries on the focused crawl."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchdex.operators import crawl, links
from pitchdex.operators.pages import content_size, get_latest_pages
from pitchdex.plans.crawl import Crawler
from pitchdex.plans.pages import clean_page_files
from pitchdex.queries import inputs
from pitchdex.sources.scratch import measure
from pitchdex.sources.tables import read_table


def _create_crawler(spark: SparkSession, data_dir: str) -> Crawler:
    return Crawler(inputs.fetches(spark, data_dir), inputs.new_store(spark))


def focused_crawl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crawl football links breadth-first within the budget and return the visited pages."""
    snapshot = _create_crawler(spark, data_dir).run(
        read_table(spark, data_dir, "start_urls")
    )
    return snapshot.read("visited").drop("run_no")


def clean_crawled_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a crawl, clean its output and return the paragraph text of every visited page."""
    snapshot = _create_crawler(spark, data_dir).run(
        read_table(spark, data_dir, "start_urls")
    )
    return clean_page_files(snapshot.store.path, inputs.new_store(spark)).select(
        "url", "content"
    )


def resume_crawl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crawl a tenth of the total content size, then finish in a second run from the saved state."""
    crawler = _create_crawler(spark, data_dir)
    start_urls = read_table(spark, data_dir, "start_urls")
    crawler.run(start_urls, budget=crawler.graph.metrics["n_chars"] // 10)
    visited = crawler.run(start_urls, budget=None).read("visited")
    return visited.select("url", "run_no", "visit_order", "parent_url", "depth")


def crawl_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the focused crawl's page count, content size and failure count by depth."""
    graph = crawl.build_crawl_graph(inputs.fetches(spark, data_dir))
    queue = crawl.build_seed_queue(read_table(spark, data_dir, "start_urls"))
    return crawl.summarize_crawl(crawl.run_focused_crawl(graph, queue))


def next_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the football URLs that are linked but not yet downloaded, in fetch priority order."""
    return links.get_next_frontier(read_table(spark, data_dir, "page_fetches"))


def size_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select pages in fetch order, up to the lesser of the crawl budget and half the total size."""
    latest_pages = get_latest_pages(
        read_table(spark, data_dir, "page_fetches"), n_chars=content_size()
    )
    sizes = measure(latest_pages, total=F.sum("n_chars"))
    budget = min(crawl.CRAWL_BUDGET, (sizes.metrics["total"] or 0) // 2)
    admitted = crawl.size_budget(sizes.df, ["fetched_at", "fetch_id"], budget)
    return admitted.select("url", "admit_order", "n_chars", "chars_before")
