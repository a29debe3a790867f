"""Jobs that store and clean downloaded pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    approx_count_distinct,
    array_distinct,
    col,
    count,
    explode,
    lit,
)

from pitchdex.functions.urls import FOOTBALL_WIKI, Site
from pitchdex.operators import sketches
from pitchdex.operators.links import link_targets
from pitchdex.operators.pages import (
    clean_pages,
    drop_failed_pages,
    get_failed_fetches,
    get_latest_pages,
)
from pitchdex.sources.page_files import read_page_files
from pitchdex.sources.scratch import materialize, temporary_tables
from pitchdex.sources.store import Snapshot, Store
from pitchdex.sources.text_files import OK, get_valid_records, get_rejected_records


def store_latest_pages(fetches: DataFrame, store: Store) -> Snapshot:
    """Commit each URL's latest successful fetch as `pages`, and the failed fetches as `failed`."""
    return store.publish(
        pages=get_latest_pages(fetches), failed=get_failed_fetches(fetches)
    )


def _read_raw_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Read page files, a crawl store or its `pages` folder as `read_page_files` records."""
    for path in dict.fromkeys([folder, folder.rstrip("/").removesuffix("/pages")]):
        snapshot = Store(spark, path).latest()
        if "pages" in snapshot.tables:
            defaults = {"file_name": "pages", "status": OK, "raw": None}
            columns = {
                name: lit(value).cast("string") for name, value in defaults.items()
            }
            return snapshot.read("pages").select("url", "content").withColumns(columns)
    return read_page_files(spark, folder)


@temporary_tables()
def clean_page_files(folder: str, store: Store) -> DataFrame:
    """Extract text from page files or a stored crawl and return (file_name, url, content) rows.

    The rows are committed as the JSON table `clean_pages`, overwriting any previous output.
    Rejected files and records are written to `bad_pages`.
    """
    records = materialize(clean_pages(_read_raw_pages(store.spark, folder)))
    snapshot = store.publish(
        "json",
        clean_pages=get_valid_records(records),
        bad_pages=get_rejected_records(records),
    )
    return snapshot.read("clean_pages")


def store_visited_filter(fetches: DataFrame, store: Store) -> None:
    """Commit a Bloom filter of the successfully fetched URLs, using about 2.5 bytes per URL."""
    visited = drop_failed_pages(fetches).select("url")
    n_blocks = sketches.required_bloom_blocks(
        visited.agg(approx_count_distinct("url")).first()[0]
    )
    draft = store.draft()
    draft.replace("visited_filter", sketches.build_url_bloom_filter(visited, n_blocks))
    draft.commit(n_blocks=n_blocks)


def find_unvisited_links(
    fetches: DataFrame, store: Store, site: Site = FOOTBALL_WIKI
) -> DataFrame:
    """Return (url, n_sources) for linked URLs definitely absent from the visited Bloom filter."""
    targets = array_distinct(link_targets(col("content"), site))
    linked_urls = (
        get_latest_pages(fetches, targets=targets)
        .select(explode("targets").alias("url"))
        .groupBy("url")
        .agg(count("*").alias("n_sources"))
    )
    snapshot = store.latest()
    return sketches.filter_definitely_absent(
        linked_urls, snapshot.read("visited_filter"), snapshot.marks["n_blocks"]
    )
