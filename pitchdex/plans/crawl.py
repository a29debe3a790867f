"""A crawl job that stops when its budget is exhausted and can resume in a later run."""

from __future__ import annotations

import logging
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from pitchdex.functions.urls import FOOTBALL_WIKI, Site
from pitchdex.operators.crawl import (
    CRAWL_BUDGET,
    build_crawl_graph,
    run_focused_crawl,
    build_seed_queue,
)
from pitchdex.operators.joins import skew_aware_join
from pitchdex.operators.ordering import first_per_key
from pitchdex.parallel import run_concurrently
from pitchdex.sources.scratch import MaterializedTable, measure
from pitchdex.sources.store import Snapshot, Store

log = logging.getLogger(__name__)


class Crawler:
    """Crawls a table of fetches and writes the results to a store.

    Each run writes four tables in one commit: `pages` (JSON records of url and content), `visited`,
    `failed`, and `waiting`, the queue that the next run resumes from.
    """

    def __init__(self, fetches: DataFrame, store: Store, site: Site = FOOTBALL_WIKI):
        self.fetches = fetches
        self.store = store
        self.site = site

    @cached_property
    def graph(self) -> MaterializedTable:
        """The crawl graph of page sizes and links, cached across runs of this crawler."""
        return build_crawl_graph(self.fetches, self.site)

    def run(
        self,
        start_urls: DataFrame,
        budget: int | None = CRAWL_BUDGET,
        max_depth: int | None = None,
    ) -> Snapshot:
        """Crawl from the saved queue, or `start_urls` on the first run. `budget` is in code points."""
        draft = self.store.draft()
        if draft.number:
            queue = draft.read("waiting")
            processed_urls = (
                draft.read("visited")
                .select("url")
                .union(draft.read("failed").select("url"))
            )
        else:
            queue = build_seed_queue(start_urls)
            processed_urls = None
        crawl = run_focused_crawl(self.graph, queue, budget, max_depth, processed_urls)

        visit_offset = draft.marks.get("n_visited", 0)
        visited = crawl.visited.withColumns(
            {
                "visit_order": col("visit_order") + visit_offset,
                "run_no": lit(draft.number + 1),
            }
        )
        visited_ids = measure(visited.select("fetch_id"))
        visited_fetches = skew_aware_join(
            self.fetches, visited_ids, "fetch_id", "left_semi"
        )
        pages = first_per_key(visited_fetches, ["fetch_id"], ["fetched_at"])
        run_concurrently(
            self.store.spark,
            lambda: draft.append("pages", pages.select("url", "content"), "json"),
            lambda: draft.append("visited", visited.drop("fetch_id")),
            lambda: draft.append("failed", crawl.failed),
            lambda: draft.replace("waiting", crawl.waiting),
        )
        log.info(
            "visited %d pages, %d in all runs",
            visited_ids.n_rows,
            visit_offset + visited_ids.n_rows,
        )
        return draft.commit(n_visited=visit_offset + visited_ids.n_rows)
