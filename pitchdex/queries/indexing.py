"""Queries that build and update stored indexes."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from pitchdex.index.documents import CONTENT
from pitchdex.index.postings import TERM_KEY, Index
from pitchdex.index.store import IndexStore, write_documents
from pitchdex.operators.pages import (
    drop_failed_pages,
    get_unavailable_urls,
    get_latest_texts,
)
from pitchdex.operators.titles import match_titles
from pitchdex.operators.wiki import enrich
from pitchdex.parallel import run_concurrently
from pitchdex.plans import indexing
from pitchdex.plans.crawl import Crawler
from pitchdex.queries import inputs
from pitchdex.search.scoring import with_field_statistics, with_idf
from pitchdex.sources.scratch import new_scratch_path
from pitchdex.sources.tables import read_table

# Queries that update an index treat documents added at or after this time as the new batch.
BATCH_START = datetime(2024, 3, 22, tzinfo=timezone.utc)


def _prepare_index_and_batch(
    spark: SparkSession, data_dir: str
) -> tuple[IndexStore, DataFrame]:
    docs = inputs.load_documents(spark, data_dir)
    is_new = col("added_at") >= BATCH_START
    target = inputs.new_index_store(spark)
    target.append(docs.where(~is_new))
    return target, docs.where(is_new)


def _get_prior_doc_frequencies(index: Index) -> DataFrame:
    return index.term_stats.select(*TERM_KEY, col("df").alias("df_before"))


def index_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the corpus and return the postings read back from the stored index."""
    return inputs.build_stored_index(spark, data_dir).postings.drop("is_first")


def index_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the term and field statistics used for ranking."""
    index = inputs.build_full_index(spark, data_dir, positions=False)
    terms_with_idf = with_idf(index, index.term_stats)
    return terms_with_idf.select(*TERM_KEY, "df", "total_tf", "n_docs", "sum_dl", "idf")


def index_record_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index a folder of processed records with one field per fact and return term statistics."""
    index = indexing.index_record_files(
        inputs.unpack_archive(spark, data_dir, "record_files"),
        inputs.new_index_store(spark),
        new_scratch_path(spark, "quarantine"),
    )
    return with_field_statistics(index, index.term_stats).select(
        *TERM_KEY, "df", "total_tf", "n_docs"
    )


def index_text_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index JSON page files without cleaning and return term statistics and the document count."""
    index = indexing.index_text_files(
        inputs.unpack_archive(spark, data_dir, "page_files"),
        inputs.new_index_store(spark),
        new_scratch_path(spark, "quarantine"),
    )
    n_stored = lit(index.docs.count()).cast("long").alias("n_stored")
    terms = with_field_statistics(index, index.term_stats)
    return terms.select(*TERM_KEY, "df", "total_tf", "n_docs", n_stored)


def refresh_index_from_crawl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index a crawl, refresh from a later one, and return each page's action and current size."""
    fetches = inputs.fetches(spark, data_dir)
    start_urls = read_table(spark, data_dir, "start_urls")
    earlier_fetches = fetches.where(col("fetched_at") < BATCH_START)
    old_crawl, new_crawl = run_concurrently(
        spark,
        lambda: Crawler(earlier_fetches, inputs.new_store(spark)).run(start_urls).store,
        lambda: Crawler(fetches, inputs.new_store(spark)).run(start_urls).store,
    )
    target = inputs.new_index_store(spark)
    indexing.refresh_from_crawl(old_crawl, target)
    actions = indexing.refresh_from_crawl(new_crawl, target)
    index = target.open()
    sizes = (
        index.postings.where(col("field") == CONTENT)
        .groupBy("doc_id")
        .agg(F.max("dl").alias("dl"), count("*").cast("int").alias("n_terms"))
        .join(index.docs.select("doc_id", "url"), "doc_id")
    )
    return actions.join(sizes.drop("doc_id"), "url", "left").fillna(0)


def index_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index crawled pages with their dump pages and return document frequencies by term and source."""
    successful_fetches = drop_failed_pages(read_table(spark, data_dir, "page_fetches"))
    enriched = enrich(
        match_titles(inputs.wiki_pages(spark, data_dir), successful_fetches)
    )
    pages = get_latest_texts(inputs.fetches(spark, data_dir))
    index = indexing.index_corpus(pages, enriched, inputs.new_index_store(spark))
    # Crawled pages get the lowest IDs, so a posting's doc_id identifies its source without a join.
    is_page = col("doc_id") <= index.docs.where(col("source") == "page").count()
    return index.postings.groupBy(*TERM_KEY).agg(
        count_if(is_page).alias("df_pages"),
        count_if(~is_page).alias("df_wiki"),
        F.sum("tf").alias("total_tf"),
    )


def append_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the new batch to a stored index and return document frequencies before and after."""
    target, batch = _prepare_index_and_batch(spark, data_dir)
    before = target.open()
    after = target.append(batch)
    terms = after.term_stats.join(
        _get_prior_doc_frequencies(before), list(TERM_KEY), "left"
    ).fillna(0, "df_before")
    return with_field_statistics(after, terms).select(
        *TERM_KEY, "df_before", "df", "total_tf", "n_docs"
    )


def append_unseen_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the new batch twice, skipping URLs already indexed, and return the indexed documents."""
    target, batch = _prepare_index_and_batch(spark, data_dir)
    target.append_unseen(batch)
    index = target.append_unseen(batch)
    doc_lengths = index.postings.where(col("is_first") & (col("field") == CONTENT))
    is_new = (col("added_at") >= BATCH_START).alias("is_new")
    docs = index.docs.join(doc_lengths, "doc_id", "left").select(
        "doc_id", "url", is_new, "dl"
    )
    return docs.fillna(0, "dl")


def upsert_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the new batch by URL and return the resulting term statistics."""
    target, batch = _prepare_index_and_batch(spark, data_dir)
    index = target.upsert(batch)
    last_doc_ids = index.postings.groupBy(*TERM_KEY).agg(
        F.max("doc_id").alias("last_doc_id")
    )
    return index.term_stats.join(last_doc_ids, list(TERM_KEY))


def delete_gone_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete documents whose URLs are no longer available and return the affected terms."""
    target = inputs.new_index_store(spark)
    before = target.append(inputs.load_documents(spark, data_dir))
    after = target.delete_urls(
        get_unavailable_urls(read_table(spark, data_dir, "page_fetches"))
    )
    stats_after = after.term_stats.toDF(*TERM_KEY, "df_after", "total_tf_after")
    return (
        _get_prior_doc_frequencies(before)
        .join(stats_after, list(TERM_KEY), "left")
        .fillna(0)
        .where("df_after < df_before")
    )


def resume_index_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt and resume a weekly corpus load, and return the index size after each commit.

    The first run ends with the last week written but not committed; the second finishes the load.
    """
    docs = inputs.load_documents(spark, data_dir)
    target = inputs.new_index_store(spark)
    if weeks := list(indexing.iter_pending_weeks(docs, target)):
        last_week_start, last_batch = weeks[-1]
        indexing.load_weekly(docs, target, until=last_week_start)
        write_documents(target.store.draft(), last_batch)
    indexing.load_weekly(docs, target)
    return indexing.read_weekly_growth(target)
