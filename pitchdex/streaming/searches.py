"""Streaming jobs that process search requests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count_if,
    get,
    lit,
    size,
    sort_array,
    struct,
    unix_micros,
)

from pitchdex.functions.times import MICROS_PER_MINUTE, periods_since_epoch
from pitchdex.index.postings import Index
from pitchdex.parallel import run_concurrently
from pitchdex.search.hits import DEFAULT_TOP_K
from pitchdex.search.keywords import search_batch, with_hit_flag
from pitchdex.sources.store import Draft, Store
from pitchdex.streaming.job import StreamJob, deduplicate_batch

SESSION_GAP = 30 * MICROS_PER_MINUTE


class SearchAnswers(StreamJob):
    """Runs each search request against an index once and appends the results to a table."""

    def __init__(self, store: Store, index: Index, k: int = DEFAULT_TOP_K):
        super().__init__(store)
        self.index, self.k = index.ready(), k

    def apply(self, batch_df: DataFrame, draft: Draft) -> None:
        new_requests = deduplicate_batch(batch_df, "request_id", draft, "answers")
        hit = struct("rank", "doc_id", "url", "score")
        hits_by_request = (
            search_batch(self.index, new_requests, self.k)
            .groupBy("request_id")
            .agg(sort_array(collect_list(hit)).alias("hits"))
        )
        urls = coalesce("hits.url", array())
        top_hit = get("hits", 0)
        answers = new_requests.join(hits_by_request, "request_id", "left").select(
            "request_id",
            "asked_at",
            size(urls).alias("n_returned"),
            urls.alias("urls"),
            top_hit.doc_id.alias("top_doc_id"),
            top_hit.score.alias("top_score"),
        )
        draft.append("answers", answers)

    def result(self) -> DataFrame:
        return self.store.latest().read("answers")


def _merge_span_groups(spans: DataFrame, group_key: Column) -> DataFrame:
    merged_spans = spans.groupBy("user_id", group_key.alias("group")).agg(
        F.min("started_at").alias("started_at"),
        F.max("last").alias("last"),
        F.sum("n_requests").alias("n_requests"),
        F.sum("n_missed").alias("n_missed"),
    )
    return merged_spans.drop("group")


def merge_spans(spans: DataFrame, gap_micros: int = SESSION_GAP) -> DataFrame:
    """Sessionize each user's activity by merging spans that are at most `gap_micros` apart.

    Spans that start in the same time bucket of that length always share a session, so they are
    pre-aggregated before the shuffle. The window then sees at most one row per bucket, even for bots.
    """
    bucketed_spans = _merge_span_groups(
        spans, periods_since_epoch(col("started_at"), gap_micros)
    )
    user_window = Window.partitionBy("user_id").orderBy("started_at")
    prev_end = F.max("last.asked_at").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    idle_micros = unix_micros("started_at") - unix_micros(prev_end)
    flagged_spans = bucketed_spans.withColumn("opens", idle_micros > gap_micros)
    return _merge_span_groups(
        flagged_spans.withColumn("session", count_if("opens").over(user_window)),
        col("session"),
    )


class SearchSessions(StreamJob):
    """Tracks each user's search sessions and whether they ended without a hit.

    Each batch stores its own activity spans. Since `merge_spans` is order-independent, a
    late-arriving request can merge the sessions before and after it.
    """

    def __init__(self, store: Store, index: Index, gap_micros: int = SESSION_GAP):
        super().__init__(store)
        self.index, self.gap = index, gap_micros

    def _join(self, spans: DataFrame) -> DataFrame:
        return merge_spans(spans, self.gap)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.where(col("user_id").isNotNull())

    def apply(self, batch_df: DataFrame, draft: Draft) -> None:
        new_requests = deduplicate_batch(batch_df, "request_id", draft, "counted")
        has_no_hits = ~col("has_hit")
        spans = with_hit_flag(self.index, new_requests).select(
            "user_id",
            col("asked_at").alias("started_at"),
            struct("asked_at", "request_id", has_no_hits.alias("missed")).alias("last"),
            lit(1).alias("n_requests"),
            has_no_hits.cast("int").alias("n_missed"),
        )
        run_concurrently(
            self.store.spark,
            lambda: draft.append("counted", new_requests.select("request_id")),
            lambda: draft.merge("sessions", spans, self._join),
        )

    def result(self) -> DataFrame:
        sessions = self.store.latest().read("sessions", self._join)
        return sessions.select(
            "user_id",
            "started_at",
            col("last.asked_at").alias("ended_at"),
            "n_requests",
            "n_missed",
            col("last.missed").alias("gave_up"),
        )
