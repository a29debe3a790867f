"""Test that streaming jobs neither lose nor duplicate rows across failures and restarts."""

from datetime import datetime, timedelta, timezone

import pytest
from pyspark.errors import StreamingQueryException

from pitchdex.index.documents import to_documents
from pitchdex.index.postings import build_temporary_index
from pitchdex.queries.catalog import all_queries
from pitchdex.sources.store import Draft
from pitchdex.streaming import replay
from pitchdex.streaming.crawl import CrawlProgress
from pitchdex.streaming.replay import read_stream
from pitchdex.streaming.searches import SearchSessions
from pitchdex.streaming.wiki import EnrichedWiki
from tests.helpers import assert_same_rows, create_input_df, collect_rows, write_rows

NOON = datetime(2024, 3, 1, 12, tzinfo=timezone.utc)


@pytest.fixture
def deliver(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()

    def run_job(job, table, *rows):
        if rows:
            write_rows(
                input_dir / f"{len(list(input_dir.iterdir()))}.parquet", table, rows
            )
        job.start(read_stream(spark, str(input_dir), table)).awaitTermination()
        return sorted(collect_rows(job.result()))

    return run_job


@pytest.mark.parametrize("after_commit", [False, True])
def test_interrupted_batch_is_counted_exactly_once(
    store, deliver, monkeypatch, after_commit
):
    original_commit = Draft.commit

    def failing_commit(draft, **kwargs):
        if after_commit:
            original_commit(draft, **kwargs)
        raise InterruptedError

    first_row = (1, "a", "abc", NOON)
    second_row = (2, "b", None, NOON)
    deliver(CrawlProgress(store), "page_fetches", first_row)
    with monkeypatch.context() as patched, pytest.raises(StreamingQueryException):
        patched.setattr(Draft, "commit", failing_commit)
        deliver(CrawlProgress(store), "page_fetches", first_row, second_row)
    assert CrawlProgress(store).result().first().n_fetches == (2 if after_commit else 1)
    assert deliver(CrawlProgress(store), "page_fetches") == [(NOON, 2, 1, 3, 3)]


def test_late_request_merges_two_sessions(spark, store, deliver):
    index = build_temporary_index(
        to_documents(create_input_df(spark, "corpus_docs", [(1, "u", "cup")]))
    )
    job = SearchSessions(store, index)
    half_hour = timedelta(minutes=30)
    hour = timedelta(hours=1)
    assert (
        len(deliver(job, "search_log", (1, 7, NOON, "cup"), (2, 7, NOON + hour, "x")))
        == 2
    )
    assert deliver(job, "search_log", (3, 7, NOON + half_hour, None)) == [
        (7, NOON, NOON + hour, 3, 2, True)
    ]


def test_stale_edit_does_not_restore_renamed_page(spark, store, deliver):
    job = EnrichedWiki(
        store, create_input_df(spark, "corpus_docs", [(1, "/wiki/Old_name")])
    )
    job.load_dump(
        create_input_df(spark, "wiki_pages", [(5, 0, "Old name", None, {"id": 1})])
    )
    assert job.result().count() == 1
    assert (
        deliver(job, "wiki_edits", (1, NOON, 5, 0, "New name", None, {"id": 3})) == []
    )
    assert (
        deliver(job, "wiki_edits", (2, NOON, 5, 0, "Old name", None, {"id": 2})) == []
    )


# Streaming queries with at-least-once sources. Documents are delivered only once.
REDELIVERY_QUERIES = """
    stream_clean_pages stream_link_discovery stream_enrich_edits stream_refetch_lag
    stream_search_requests stream_search_sessions
""".split()


@pytest.mark.parametrize("name", REDELIVERY_QUERIES)
def test_redelivery_after_restart_is_idempotent(spark, run, tables, monkeypatch, name):
    def build_batches_with_duplicates(spark, data_dir, table, count):
        first_batch, second_batch = original_deliveries(spark, data_dir, table, 2)
        return [first_batch, second_batch.union(first_batch)]

    expected = run(name)
    original_deliveries = replay.deliveries
    monkeypatch.setattr(replay, "deliveries", build_batches_with_duplicates)
    assert_same_rows(collect_rows(all_queries()[name](spark, tables.folder)), expected)
