"""Jobs that load documents into a stored index."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit, timestamp_micros, unix_date

from pitchdex.functions.times import MICROS_PER_DAY, utc_week
from pitchdex.functions.urls import FOOTBALL_WIKI, Site
from pitchdex.index.documents import to_documents, build_wiki_documents
from pitchdex.index.postings import Index
from pitchdex.index.store import IndexStore, read_index, write_documents
from pitchdex.operators.pages import clean_pages
from pitchdex.sources.json_lines import write_json_lines
from pitchdex.sources.page_files import BAD_FILE, read_page_files
from pitchdex.sources.record_files import read_record_files
from pitchdex.sources.scratch import materialize, temporary_tables
from pitchdex.sources.store import Store
from pitchdex.sources.tables import create_dataframe
from pitchdex.sources.text_files import get_valid_records, get_rejected_records


@temporary_tables()
def index_record_files(
    folder: str, target: IndexStore, quarantine_folder: str
) -> Index:
    """Index each record in a folder of JSON Lines files as a document. Quarantine invalid lines."""
    records = materialize(read_record_files(target.store.spark, folder))
    write_json_lines(get_rejected_records(records), quarantine_folder)
    return target.append_numbered(to_documents(get_valid_records(records), "record"))


@temporary_tables()
def index_text_files(folder: str, target: IndexStore, quarantine_folder: str) -> Index:
    """Index the records in JSON page files whose content is already plain text.

    A missing url or content is treated as empty. Unreadable files are quarantined.
    """
    records = materialize(read_page_files(target.store.spark, folder))
    is_unreadable = col("status") == BAD_FILE
    write_json_lines(
        get_rejected_records(records.where(is_unreadable)), quarantine_folder
    )
    return target.append_numbered(to_documents(records.where(~is_unreadable), "page"))


@temporary_tables()
def index_corpus(
    pages: DataFrame,
    enriched: DataFrame,
    target: IndexStore,
    site: Site = FOOTBALL_WIKI,
) -> Index:
    """Index cleaned pages and enriched dump pages as separate documents in one corpus.

    IDs are assigned deterministically: cleaned pages first, ordered by any existing `doc_id` and
    then by URL, followed by dump pages ordered by page ID.
    """
    docs = materialize(
        to_documents(pages, "page").unionByName(build_wiki_documents(enriched, site))
    )
    return target.append_numbered(docs, ["source", "doc_id", "url"])


def refresh_from_crawl(crawl_store: Store, target: IndexStore) -> DataFrame:
    """Sync an index's pages with a stored crawl and return (url, action) for each page."""
    pages = materialize(
        to_documents(clean_pages(crawl_store.latest().read("pages")), "page")
    )
    return target.synchronise(pages, "page")


def iter_pending_weeks(
    docs: DataFrame, target: IndexStore
) -> Iterator[tuple[date, DataFrame]]:
    """Yield (Monday's date, documents) for each week after the last committed one, oldest first."""
    last_committed_week = target.store.latest().marks.get("week", "")
    weeks = docs.select(utc_week(col("added_at"))).distinct().collect()
    for (week_start,) in sorted(weeks):
        if week_start.isoformat() > last_committed_week:
            start_micros = unix_date(lit(week_start)).cast("long") * MICROS_PER_DAY
            start = timestamp_micros(start_micros)
            end = timestamp_micros(start_micros + 7 * MICROS_PER_DAY - 1)
            yield week_start, docs.where(col("added_at").between(start, end))


def _get_field_sizes(index: Index) -> DataFrame:
    term_counts = index.term_stats.groupBy("field").agg(count("*").alias("n_terms"))
    return index.field_stats.join(term_counts, "field")


def load_weekly(docs: DataFrame, target: IndexStore, until: date = date.max) -> None:
    """Index each week that starts before `until` in its own commit. Reruns skip committed weeks.

    Each commit also appends the updated field sizes to the `growth` table.
    """
    for week_start, batch in iter_pending_weeks(docs, target):
        if week_start < until:
            draft = target.store.draft()
            write_documents(draft, batch)
            sizes = _get_field_sizes(read_index(draft))
            draft.append(
                "growth", sizes.select(lit(week_start).alias("week_start"), "*")
            )
            draft.commit(week=week_start.isoformat())


def read_weekly_growth(target: IndexStore) -> DataFrame:
    """Return the size of each field as of every `load_weekly` commit."""
    if target.exists():
        return target.store.latest().read("growth")
    schema = "week_start date, field string, n_docs long, sum_dl long, n_terms long"
    return create_dataframe(target.store.spark, [], schema)
