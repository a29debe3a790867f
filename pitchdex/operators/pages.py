"""Transformations on fetches (fetch_id, url, content, fetched_at) and pages (url, content)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    length,
    sha2,
    struct,
    unhex,
    when,
)

from pitchdex.functions.html import paragraph_text
from pitchdex.operators.ordering import first_per_key, with_preceding_aggregates


def is_successful_fetch() -> Column:
    """Return whether a fetch has non-null, non-empty content."""
    return col("content").isNotNull() & (col("content") != "")


def content_size() -> Column:
    """Return the length of a page's content in code points."""
    return length("content").cast("long")


def drop_failed_pages(pages: DataFrame) -> DataFrame:
    """Drop the rows with null or empty content."""
    return pages.where(is_successful_fetch())


def get_failed_fetches(fetches: DataFrame) -> DataFrame:
    """Return the distinct (fetch_id, url, fetched_at) of fetches with null or empty content."""
    return (
        fetches.where(~is_successful_fetch())
        .select("fetch_id", "url", "fetched_at")
        .distinct()
    )


def newest_per_url(fetches: DataFrame) -> DataFrame:
    """Return the latest fetch per URL by `fetched_at`, breaking ties by arrival order."""
    return first_per_key(fetches, ["url"], [desc("fetched_at"), desc("fetch_id")])


def get_latest_pages(fetches: DataFrame, **derived: Column) -> DataFrame:
    """Return the latest successful fetch per URL.

    Any `derived` columns replace the content. They are computed before the shuffle to avoid
    shuffling the HTML, which is most of the data.
    """
    value_cols = [column.alias(name) for name, column in derived.items()] or ["content"]
    return newest_per_url(
        drop_failed_pages(fetches).select("url", "fetch_id", "fetched_at", *value_cols)
    )


def get_latest_texts(fetches: DataFrame) -> DataFrame:
    """Return `get_latest_pages` with the paragraph text as content."""
    return get_latest_pages(fetches, content=paragraph_text(col("content")))


def clean_pages(pages: DataFrame) -> DataFrame:
    """Replace each page's HTML with its paragraph text. Pages without paragraph text are kept."""
    return pages.withColumn("content", paragraph_text(col("content")))


def count_fetches(fetches: DataFrame) -> DataFrame:
    """Return (url, n_fetches, n_failed) after deduplicating redelivered fetches."""
    outcomes = fetches.select(
        "fetch_id", "url", is_successful_fetch().alias("ok")
    ).distinct()
    return outcomes.groupBy("url").agg(
        count("*").alias("n_fetches"), count_if(~col("ok")).alias("n_failed")
    )


def get_unavailable_urls(fetches: DataFrame) -> DataFrame:
    """Return the URLs whose latest fetch failed."""
    outcomes = fetches.select(
        "url", "fetch_id", "fetched_at", is_successful_fetch().alias("ok")
    )
    return newest_per_url(outcomes).where(~col("ok")).select("url")


def count_page_changes(fetches: DataFrame) -> DataFrame:
    """Count HTML and text changes between consecutive successful fetches of each URL.

    Versions are compared by their SHA-256 digests, so only those are shuffled.
    """
    digests = struct(
        unhex(sha2("content", 256)).alias("html"),
        unhex(sha2(paragraph_text(col("content")), 256)).alias("text"),
    )
    versions = drop_failed_pages(fetches).select(
        "url", "fetched_at", "fetch_id", digests.alias("now")
    )
    with_previous = with_preceding_aggregates(
        versions.distinct(),
        ["url"],
        ["fetched_at", "fetch_id"],
        lasts={"before": col("now")},
    )
    text_changed = col("now.text") != col("before.text")
    return with_previous.groupBy("url").agg(
        count("*").alias("n_versions"),
        count_if(col("now.html") != col("before.html")).alias("n_html_changes"),
        count_if(text_changed).alias("n_text_changes"),
        F.max(when(text_changed, col("fetched_at"))).alias("last_text_change_at"),
    )
