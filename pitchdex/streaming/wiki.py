"""Streaming jobs that process wiki edits."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    explode,
    floor,
    sequence,
    struct,
    unix_micros,
    when,
)

from pitchdex.functions.facts import FOOTBALL_FACT_PATTERNS
from pitchdex.functions.times import (
    MICROS_PER_DAY,
    MICROS_PER_SECOND,
    periods_since_epoch,
)
from pitchdex.functions.urls import title_slug, url_slug
from pitchdex.operators.joins import skew_aware_join
from pitchdex.operators.ordering import with_preceding_aggregates
from pitchdex.operators.pages import drop_failed_pages
from pitchdex.operators.titles import count_urls_by_slug, with_slug
from pitchdex.operators.versions import to_version_schema, current_versions
from pitchdex.operators.wiki import enrich
from pitchdex.parallel import run_concurrently
from pitchdex.sources.scratch import measure
from pitchdex.sources.store import Draft, Store
from pitchdex.streaming.job import StreamJob


class EnrichedWiki(StreamJob):
    """Maintains the latest version of each page matching an indexed URL, cleaned and enriched.

    Unmatched pages keep a row without text to track their version, so that a stale edit can't
    restore a page that no longer matches after a rename.
    """

    def __init__(
        self,
        store: Store,
        urls: DataFrame,
        patterns: Mapping[str, str] = FOOTBALL_FACT_PATTERNS,
    ):
        super().__init__(store)
        self.slugs = measure(count_urls_by_slug(urls))
        self.patterns = patterns

    def load_dump(self, dump_df: DataFrame) -> None:
        """Load and enrich the initial wiki dump, unless a previous run already loaded it."""
        draft = self.store.draft()
        if not draft.marks.get("dump_loaded"):
            self.apply(dump_df, draft)
            draft.commit(dump_loaded=True)

    def apply(self, batch_df: DataFrame, draft: Draft) -> None:
        pages = skew_aware_join(
            with_slug(to_version_schema(batch_df)), self.slugs, "slug", "left"
        )
        is_indexed = col("n_urls").isNotNull()
        revision = col("revision").withField(
            "text", when(is_indexed, col("revision.text"))
        )
        pages = pages.withColumns({"wanted": is_indexed, "revision": revision}).drop(
            "slug", "n_urls"
        )
        draft.merge(
            "pages", enrich(pages, self.patterns).drop("text"), current_versions
        )

    def result(self) -> DataFrame:
        return (
            self.store.latest()
            .read("pages", current_versions)
            .where("wanted")
            .drop("wanted")
        )


def _get_earliest_refetches(rows: DataFrame) -> DataFrame:
    return rows.groupBy("edit_id", "id").agg(F.min("refetch").alias("refetch"))


def find_next_fetches(events: DataFrame, max_lag_micros: int) -> DataFrame:
    """Return (edit_id, id, refetch) per edit, using a forward as-of join that forms no row pairs.

    With a page's events in reverse time order, an edit's next fetch is the last one preceding it.
    On timestamp ties, fetches sort before edits, with the lowest fetch ID last.
    """
    events_with_sort_keys = events.withColumns(
        {
            "ago": -col("at"),
            "is_edit": col("edit_id").isNotNull(),
            "tie": coalesce("edit_id", bitwise_not("fetch_id")),
        }
    )
    fetch = when(~col("is_edit"), struct("at", "fetch_id"))
    events_with_next = with_preceding_aggregates(
        events_with_sort_keys,
        ["slug"],
        ["ago", "is_edit", "tie"],
        lasts={"next": fetch},
    )
    lag = col("next.at") - col("at")
    refetch = when(lag <= max_lag_micros, struct(lag.alias("lag"), "next.fetch_id"))
    return events_with_next.where("is_edit").select(
        "edit_id", "id", refetch.alias("refetch")
    )


class RefetchLag(StreamJob):
    """Joins edits with fetches to measure the lag between an edit and the page's next fetch.

    Each batch reprocesses only the stored events for its pages in the same or adjacent time buckets.
    The result for an edit is the earliest refetch found across all batches.
    """

    def __init__(self, store: Store, max_lag_micros: int = MICROS_PER_DAY):
        super().__init__(store)
        self.within = max_lag_micros

    def prepare(self, edits: DataFrame, fetches: DataFrame) -> DataFrame:
        def to_events(
            rows: DataFrame, slug: Column, event_time: Column, *id_cols: str
        ) -> DataFrame:
            period = periods_since_epoch(event_time, self.within).alias("period")
            return rows.select(
                slug.alias("slug"),
                unix_micros(event_time).alias("at"),
                period,
                *id_cols,
            )

        edit_events = to_events(
            edits, title_slug(col("title")), col("received_at"), "edit_id", "id"
        )
        pages = drop_failed_pages(fetches)
        fetch_events = to_events(
            pages, url_slug(col("url")), col("fetched_at"), "fetch_id"
        )
        return edit_events.unionByName(fetch_events.dropna(), allowMissingColumns=True)

    def apply(self, batch_df: DataFrame, draft: Draft) -> None:
        new_events = measure(
            batch_df, first=F.min("period") - 1, last=F.max("period") + 1
        )
        events = new_events.df
        if "events" in draft.tables:
            period = col("period")
            lookup_periods = explode(sequence(period - 1, period + 1)).alias("period")
            lookup_keys = events.select("slug", lookup_periods)
            in_range = period.between(
                new_events.metrics["first"], new_events.metrics["last"]
            )
            stored_events = draft.read("events").where(in_range)
            related_events = skew_aware_join(
                stored_events, lookup_keys.distinct(), ["slug", "period"], "left_semi"
            )
            events = events.unionByName(related_events)
        run_concurrently(
            self.store.spark,
            lambda: draft.append("events", new_events.df),
            lambda: draft.merge(
                "lags", find_next_fetches(events, self.within), _get_earliest_refetches
            ),
        )

    def result(self) -> DataFrame:
        lag_seconds = floor(col("refetch.lag") / MICROS_PER_SECOND).alias("lag_seconds")
        lags = self.store.latest().read("lags", _get_earliest_refetches)
        return lags.select("edit_id", "id", "refetch.fetch_id", lag_seconds)
