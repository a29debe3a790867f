"""Streaming jobs that process page fetches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    coalesce,
    col,
    concat,
    lit,
    posexplode,
    struct,
    when,
)

from pitchdex.functions.times import utc_hour
from pitchdex.functions.urls import FOOTBALL_WIKI, Site
from pitchdex.operators.links import link_targets
from pitchdex.operators.pages import (
    clean_pages,
    content_size,
    drop_failed_pages,
    get_failed_fetches,
    newest_per_url,
)
from pitchdex.parallel import run_concurrently
from pitchdex.sources.store import Draft, Store
from pitchdex.streaming.job import StreamJob, deduplicate_batch


class CleanPages(StreamJob):
    """Maintains the paragraph text of each URL's latest fetch and stores failures separately."""

    def apply(self, batch_df: DataFrame, draft: Draft) -> None:
        run_concurrently(
            self.store.spark,
            lambda: draft.merge(
                "pages", clean_pages(drop_failed_pages(batch_df)), newest_per_url
            ),
            lambda: draft.merge(
                "failed", get_failed_fetches(batch_df), DataFrame.distinct
            ),
        )

    def result(self) -> DataFrame:
        return self.store.latest().read("pages", newest_per_url)

    def failures(self) -> DataFrame:
        """Return the deduplicated failed fetches."""
        return self.store.latest().read("failed", DataFrame.distinct)


def _aggregate_hourly_totals(rows: DataFrame) -> DataFrame:
    sums = (F.sum(name).alias(name) for name in ("n_fetches", "n_failed", "n_chars"))
    return rows.groupBy("hour_start").agg(*sums, F.max("max_chars").alias("max_chars"))


class CrawlProgress(StreamJob):
    """Maintains hourly fetch counts, failure counts and content size, deduplicated by fetch ID."""

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        size = coalesce(content_size(), lit(0))
        return stream_df.select(
            "fetch_id",
            utc_hour(col("fetched_at")).alias("hour_start"),
            lit(1).alias("n_fetches"),
            (size == 0).cast("int").alias("n_failed"),
            size.alias("n_chars"),
            size.alias("max_chars"),
        )

    def apply(self, batch_df: DataFrame, draft: Draft) -> None:
        new_fetches = deduplicate_batch(batch_df, "fetch_id", draft, "counted")
        run_concurrently(
            self.store.spark,
            lambda: draft.append("counted", new_fetches.select("fetch_id")),
            lambda: draft.merge("hours", new_fetches, _aggregate_hourly_totals),
        )

    def result(self) -> DataFrame:
        return self.store.latest().read("hours", _aggregate_hourly_totals)


def _aggregate_first_seen(rows: DataFrame) -> DataFrame:
    return rows.groupBy("url").agg(
        F.min("sighting").alias("sighting"), bool_or("fetched").alias("fetched")
    )


class LinkDiscovery(StreamJob):
    """Tracks when and where each on-topic URL was first linked, and whether it was fetched."""

    def __init__(self, store: Store, site: Site = FOOTBALL_WIKI):
        super().__init__(store)
        self.site = site

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        # Emit the fetched page's own URL at position 0, since a link to it may only arrive later.
        targets = array_distinct(link_targets(col("content"), self.site, on_topic=True))
        exploded_urls = drop_failed_pages(stream_df).select(
            struct("fetched_at", "fetch_id", col("url").alias("src")).alias("fetch"),
            posexplode(concat(array("url"), targets)).alias("i", "mentioned"),
        )
        return exploded_urls.select(
            col("mentioned").alias("url"),
            when(col("i") > 0, col("fetch")).alias("sighting"),
            (col("i") == 0).alias("fetched"),
        )

    def apply(self, batch_df: DataFrame, draft: Draft) -> None:
        draft.merge("urls", batch_df, _aggregate_first_seen)

    def result(self) -> DataFrame:
        urls = self.store.latest().read("urls", _aggregate_first_seen)
        return urls.where(col("sighting").isNotNull()).select(
            "url",
            col("sighting.fetched_at").alias("first_seen_at"),
            "sighting.src",
            "fetched",
        )
