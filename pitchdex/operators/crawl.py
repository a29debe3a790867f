"""A focused breadth-first crawl over stored pages.

The result matches a sequential FIFO crawl, but each iteration (`wave`) processes the entire
frontier at once. URLs within a frontier are ordered by `path`: the ancestor's position in the
initial queue, followed by the position of each link traversed. Sorting by (wave, path) reproduces
the queue order, so the crawl needs only one distributed sort, at the end.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    count,
    count_if,
    lit,
    posexplode,
    struct,
)

from pitchdex.functions.urls import FOOTBALL_WIKI, Site
from pitchdex.operators.links import link_targets
from pitchdex.operators.ordering import with_preceding_aggregates
from pitchdex.operators.pages import content_size, get_latest_pages
from pitchdex.operators.traversal import breadth_first_search
from pitchdex.sources.scratch import MaterializedTable, materialize, measure

# The default crawl budget, in code points of HTML.
CRAWL_BUDGET = 1000 * 1024 * 1024


@dataclass(frozen=True)
class CrawlResult:
    """The URLs encountered in one crawl run, split by outcome."""

    visited: DataFrame  # url, visit_order, parent_url, depth, n_chars, fetch_id
    failed: DataFrame  # url, parent_url, depth
    waiting: DataFrame  # url, parent_url, depth, place: the queue for the next run


def build_crawl_graph(
    fetches: DataFrame, site: Site = FOOTBALL_WIKI
) -> MaterializedTable:
    """Build the link graph (url, fetch_id, n_chars, targets), with total `n_chars` as a metric."""
    targets = array_distinct(link_targets(col("content"), site, on_topic=True))
    pages = get_latest_pages(fetches, n_chars=content_size(), targets=targets)
    total_chars = coalesce(F.sum("n_chars"), lit(0))
    return measure(
        pages.select("url", "fetch_id", "n_chars", "targets"), n_chars=total_chars
    )


def build_seed_queue(start_urls: DataFrame) -> DataFrame:
    """Build the initial queue from (start_id, url). Duplicate URLs keep their earliest position."""
    return start_urls.groupBy("url").agg(
        lit(None).cast("string").alias("parent_url"),
        lit(0).alias("depth"),
        F.min("start_id").cast("long").alias("place"),
    )


def lookup_pages(frontier: MaterializedTable, pages: DataFrame) -> DataFrame:
    """Inner-join the frontier to the stored pages to simulate fetching them."""
    return pages.join(frontier.join_side, "url")


def discover_urls(pages: DataFrame) -> DataFrame:
    """Build queue entries from the frontier pages' `targets`, keeping the earliest link per URL."""
    targets = posexplode("targets").alias("pos", "url")
    links = pages.select(col("url").alias("parent_url"), "depth", "path", targets)
    entry = struct(
        concat("path", array(col("pos").cast("long"))).alias("path"),
        "parent_url",
        (col("depth") + 1).alias("depth"),
    )
    return (
        links.groupBy("url").agg(F.min(entry).alias("first")).select("url", "first.*")
    )


def _apply_budget(queued: DataFrame, budget: int | None) -> CrawlResult:
    """Sort the queue entries and split them after the one that exhausts the budget."""
    has_page = col("n_chars").isNotNull()
    totals = {
        "place": lit(1),
        "pages_before": has_page.cast("int"),
        "spent": col("n_chars"),
    }
    entries = materialize(
        with_preceding_aggregates(queued, [], ["wave", "path"], sums=totals).drop(
            "path"
        )
    )

    within_budget = lit(True) if budget is None else col("spent") < budget
    # The last frontier was expanded in full, so drop entries whose parent was never visited.
    unvisited = entries.where(~within_budget).select(col("url").alias("parent_url"))
    pending = entries.where(~within_budget).join(unvisited, "parent_url", "left_anti")
    visit_order = (col("pages_before") + 1).alias("visit_order")
    visited = entries.where(within_budget & has_page)
    return CrawlResult(
        visited.select(
            "url", visit_order, "parent_url", "depth", "n_chars", "fetch_id"
        ),
        entries.where(within_budget & ~has_page).select("url", "parent_url", "depth"),
        pending.select("url", "parent_url", "depth", "place"),
    )


def run_focused_crawl(
    graph: MaterializedTable,
    queue: DataFrame,
    budget: int | None = CRAWL_BUDGET,
    max_depth: int | None = None,
    processed_urls: DataFrame | None = None,
) -> CrawlResult:
    """Crawl a graph from `build_crawl_graph` until the queue is empty or the budget is exhausted.

    The page that crosses the budget is included. URLs without a stored page fail and use no budget.
    Links aren't followed beyond `max_depth` or to `processed_urls`, which earlier runs handled.
    """
    if budget is not None and budget > graph.metrics["n_chars"]:
        budget = None
    chars_crawled = 0

    def expand_frontier(frontier: MaterializedTable) -> DataFrame | None:
        nonlocal chars_crawled
        pages = lookup_pages(frontier, graph.df)
        if budget is not None:
            if chars_crawled >= budget:
                return None
            chars_crawled += pages.agg(F.sum("n_chars")).first()[0] or 0
        if max_depth is not None:
            pages = pages.where(col("depth") < max_depth)
        discovered = discover_urls(pages)
        return (
            discovered
            if processed_urls is None
            else discovered.join(processed_urls, "url", "left_anti")
        )

    seeds = queue.select("url", "parent_url", "depth", array("place").alias("path"))
    queued = breadth_first_search(seeds, "url", expand_frontier).join(
        graph.df.drop("targets"), "url", "left"
    )
    return _apply_budget(queued, budget)


def summarize_crawl(crawl: CrawlResult) -> DataFrame:
    """Count the pages, code points and failed URLs at each depth."""
    attempted = crawl.visited.unionByName(crawl.failed, allowMissingColumns=True)
    return attempted.groupBy("depth").agg(
        count("n_chars").alias("n_pages"),
        coalesce(F.sum("n_chars"), lit(0)).alias("n_chars"),
        count_if(col("n_chars").isNull()).alias("n_failed"),
    )


def size_budget(
    pages: DataFrame, order_by: Sequence[str], budget: int = CRAWL_BUDGET
) -> DataFrame:
    """Keep rows in sort order while the total `n_chars` of preceding rows is below `budget`."""
    totals = {"admit_order": lit(1), "chars_before": col("n_chars")}
    admitted = with_preceding_aggregates(pages, [], order_by, sums=totals).where(
        col("chars_before") < budget
    )
    return admitted.withColumn("admit_order", col("admit_order") + 1)
