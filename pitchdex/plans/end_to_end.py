"""Multi-stage pipelines. Each persisted stage ends in a commit and is skipped on reruns."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from pitchdex.functions.text import prefix_snippet
from pitchdex.functions.urls import FOOTBALL_WIKI, Site
from pitchdex.index.documents import CONTENT, to_documents, build_wiki_documents
from pitchdex.index.postings import Index, build_temporary_index
from pitchdex.index.store import IndexStore
from pitchdex.operators.crawl import CRAWL_BUDGET
from pitchdex.operators.pages import clean_pages
from pitchdex.operators.titles import match_titles
from pitchdex.operators.wiki import enrich
from pitchdex.parallel import run_concurrently
from pitchdex.plans.crawl import Crawler
from pitchdex.plans.dumps import enrich_dump
from pitchdex.plans.indexing import index_corpus
from pitchdex.plans.pages import clean_page_files
from pitchdex.search.hits import DEFAULT_TOP_K
from pitchdex.search.keywords import search
from pitchdex.sources.filesystem import Location
from pitchdex.sources.scratch import materialize, temporary_tables
from pitchdex.sources.store import Store


def search_pages(pages: DataFrame, text: str, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Return the top `k` hits in raw (doc_id, url, content) HTML pages, using a temporary index."""
    docs = materialize(to_documents(clean_pages(pages), "page"))
    return search(build_temporary_index(docs, [CONTENT], positions=False), text, k)


@temporary_tables()
def crawl_to_index(
    start_urls: DataFrame,
    fetches: DataFrame,
    wiki: DataFrame,
    folder: str,
    site: Site = FOOTBALL_WIKI,
    budget: int | None = CRAWL_BUDGET,
) -> Index:
    """Crawl, clean, enrich and index, writing each stage to a store of that name under `folder`."""
    spark = fetches.sparkSession
    crawl_store, clean_store, enrich_store = (
        Store(spark, f"{folder}/{stage}") for stage in ("crawl", "clean", "enrich")
    )
    target = IndexStore(spark, f"{folder}/index")

    if not crawl_store.exists():
        Crawler(fetches, crawl_store, site).run(start_urls, budget)
    crawl_snapshot = crawl_store.latest()
    visited = crawl_snapshot.read("visited").select(
        "url", col("visit_order").alias("doc_id")
    )

    def run_clean_stage() -> None:
        if not clean_store.exists():
            clean_store.publish(
                "json", clean_pages=clean_pages(crawl_snapshot.read("pages"))
            )

    def run_enrich_stage() -> None:
        if not enrich_store.exists():
            enrich_store.publish(
                "json", enriched=enrich(match_titles(wiki, visited).drop("n_urls"))
            )

    run_concurrently(spark, run_clean_stage, run_enrich_stage)
    if target.exists():
        return target.open()
    pages = clean_store.latest().read("clean_pages").join(visited, "url")
    return index_corpus(pages, enrich_store.latest().read("enriched"), target, site)


def _add_unloaded_sources(
    target: IndexStore, docs_by_path: Mapping[str, DataFrame]
) -> Index:
    """Append, in one commit, the documents from source folders that the index hasn't loaded yet."""
    loaded_paths = target.store.latest().marks.get("loaded", [])
    sources = {
        Location(target.store.spark, path).qualified: docs
        for path, docs in docs_by_path.items()
    }
    new_sources = {
        path: docs for path, docs in sources.items() if path not in loaded_paths
    }
    if not new_sources:
        return target.open()
    sort_keys = ["source", "url", prefix_snippet(col("content")), "doc_id"]
    docs = reduce(DataFrame.unionByName, new_sources.values())
    return target.append_numbered(
        docs, sort_keys, gapless=False, loaded=[*loaded_paths, *new_sources]
    )


@temporary_tables()
def update_index(
    target: IndexStore,
    work_folder: str,
    dump_folder: str | None = None,
    page_folder: str | None = None,
    index_processed: bool = True,
    site: Site = FOOTBALL_WIKI,
) -> Index:
    """Ingest one batch of new data into an index and return the committed index.

    If `dump_folder` is given, dump pages matching the index's URLs are enriched into `work_folder`.
    A `page_folder` of page files or crawl output is cleaned and indexed. With `index_processed`,
    the enriched pages from this or an earlier run are indexed. Use one work folder per batch:
    completed stages are skipped, so reruns are idempotent.
    """
    spark = target.store.spark
    clean_store, processed_store = (
        Store(spark, f"{work_folder}/{stage}") for stage in ("clean", "processed")
    )

    def run_enrich_stage() -> None:
        if dump_folder and not processed_store.exists():
            enriched, rejected = enrich_dump(dump_folder, target.open().docs)
            processed_store.publish("json", enriched=enriched, bad_records=rejected)

    def run_clean_stage() -> None:
        if page_folder and not clean_store.exists():
            clean_page_files(page_folder, clean_store)

    run_concurrently(spark, run_enrich_stage, run_clean_stage)
    docs_by_path = {}
    if page_folder:
        docs_by_path[clean_store.path] = to_documents(
            clean_store.latest().read("clean_pages"), "page"
        )
    if index_processed and processed_store.exists():
        docs_by_path[processed_store.path] = build_wiki_documents(
            processed_store.latest().read("enriched"), site
        )
    return _add_unloaded_sources(target, docs_by_path)
