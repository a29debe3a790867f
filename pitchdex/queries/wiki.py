"""Queries on the parsed wiki dump and its edits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, when

from pitchdex.operators import redirects, titles, wiki
from pitchdex.operators.pages import drop_failed_pages
from pitchdex.plans.dumps import merge_versions
from pitchdex.queries import inputs
from pitchdex.sources.tables import read_table

ROOT_CATEGORY = "Category:Football"


def _load_dump_and_corpus(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        read_table(spark, data_dir, table) for table in ("wiki_pages", "corpus_docs")
    ]


def validate_wiki_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report dump pages with missing text, a wrong size, a duplicate title or a redirect mismatch."""
    return wiki.validate_pages(read_table(spark, data_dir, "wiki_pages"))


def wiki_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the title, URL slug and markup of each dump page."""
    pages = titles.with_slug(read_table(spark, data_dir, "wiki_pages"))
    return pages.select("id", "title", "slug", wiki.markup().alias("text"))


def clean_wikitext(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each dump page's markup to plain text."""
    return inputs.wiki_pages(spark, data_dir).select(
        "id", wiki.plain_text().alias("clean_content")
    )


def infobox_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's infobox fields, which stripping the markup would discard."""
    return wiki.extract_infobox_fields(inputs.wiki_pages(spark, data_dir))


def wiki_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's links to pages, categories and media, with their target IDs."""
    return wiki.wiki_links(inputs.wiki_pages(spark, data_dir))


def category_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all pages in the football category tree, including those that URL filters would miss."""
    return wiki.compute_category_closure(
        inputs.wiki_pages(spark, data_dir), ROOT_CATEGORY
    )


def resolve_redirects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each redirect to its final target, or flag it as broken or a loop."""
    return redirects.resolve_redirects(read_table(spark, data_dir, "wiki_pages"))


def indexed_url_suffixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each corpus URL with its last path segment and the corresponding page slug."""
    return titles.get_indexed_urls(
        read_table(spark, data_dir, "corpus_docs").select("doc_id", "url")
    )


def match_titles_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dump pages whose slug exactly matches that of a corpus URL."""
    matched_pages = titles.match_titles(*_load_dump_and_corpus(spark, data_dir))
    return matched_pages.select("id", "title", col("n_urls").alias("n_docs"))


def match_titles_contains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dump pages whose title contains the last path segment of any corpus URL."""
    return titles.match_titles_containing(
        *_load_dump_and_corpus(spark, data_dir)
    ).select("id", "title")


def match_titles_via_redirects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match corpus URLs to their canonical articles, directly or through redirects."""
    return titles.match_titles_via_redirects(*_load_dump_and_corpus(spark, data_dir))


def crawl_dump_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each page appears in the crawl, the dump or both."""
    crawled_urls = (
        drop_failed_pages(read_table(spark, data_dir, "page_fetches"))
        .select("url")
        .distinct()
    )
    return titles.compute_title_coverage(
        read_table(spark, data_dir, "wiki_pages"), crawled_urls
    )


def merge_wiki_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the dump, upsert the edits into it and report the merge action for each page."""
    store = inputs.new_store(spark)
    dump_pages = merge_versions(read_table(spark, data_dir, "wiki_pages"), store)
    merged_pages = merge_versions(read_table(spark, data_dir, "wiki_edits"), store)
    action = (
        when(col("in_dump").isNull(), "inserted")
        .when(col("edit_id").isNull(), "kept")
        .otherwise("updated")
    )
    current_versions = merged_pages.select(
        "id",
        "title",
        col("revision.id").alias("revision_id"),
        col("revision.timestamp").alias("revised_at"),
        length(wiki.BODY).cast("long").alias("n_chars"),
        "edit_id",
    )
    joined = current_versions.join(
        dump_pages.select("id", lit(True).alias("in_dump")), "id", "left"
    )
    return joined.withColumn("action", action).drop("edit_id", "in_dump")
