"""End-to-end queries, from raw input to search results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_position, col, lit

from pitchdex.parallel import run_concurrently
from pitchdex.plans.end_to_end import crawl_to_index, search_pages, update_index
from pitchdex.queries import inputs
from pitchdex.search.keywords import search_batch
from pitchdex.sources.scratch import new_scratch_path
from pitchdex.sources.tables import read_table, read_texts

RAW_PAGES_QUERY = "thou thor anea"

# Document sources in the order `update_index` adds them. Each is encoded as its list index.
SOURCES = ["corpus", "page", "wiki"]


def search_raw_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five raw web pages for `RAW_PAGES_QUERY`."""
    pages = read_texts(spark, data_dir, "pages").toDF("doc_id", "url", "content")
    return search_pages(pages, RAW_PAGES_QUERY)


def crawl_to_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crawl from the start URLs, clean, enrich and index, then run every logged search query."""
    index = crawl_to_index(
        read_table(spark, data_dir, "start_urls"),
        inputs.fetches(spark, data_dir),
        inputs.wiki_pages(spark, data_dir),
        new_scratch_path(spark, "stages"),
    )
    hits = search_batch(index, inputs.load_query_texts(spark, data_dir))
    return hits.select("query_text", "rank", "source", "url", "score", "snippet")


def process_index_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add new page files and a new dump to the corpus index, then run every logged search query."""
    target = inputs.new_index_store(spark)
    dump_folder, page_folder, _ = run_concurrently(
        spark,
        lambda: inputs.unpack_archive(spark, data_dir, "dump_files"),
        lambda: inputs.unpack_archive(spark, data_dir, "page_files"),
        lambda: target.append(inputs.load_documents(spark, data_dir)),
    )
    index = update_index(
        target, new_scratch_path(spark, "delivery"), dump_folder, page_folder
    )
    hits = search_batch(index, inputs.load_query_texts(spark, data_dir))
    source_id = (array_position(lit(SOURCES), col("source")) - 1).cast("int")
    return hits.select(
        "query_text", "rank", source_id.alias("source"), "url", "score", "snippet"
    )
