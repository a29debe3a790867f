"""Extract, resolve and count the links between crawled pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_compact,
    array_distinct,
    array_remove,
    coalesce,
    col,
    count,
    count_if,
    get,
    inline,
    lit,
    posexplode_outer,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from pitchdex.functions.binding import with_pushdown_barrier
from pitchdex.functions.html import extract_anchor_text, link_elements, link_href
from pitchdex.functions.urls import FOOTBALL_WIKI, Site
from pitchdex.operators.ordering import number_rows
from pitchdex.operators.pages import count_fetches, get_latest_pages


def _explode_links(pages: DataFrame) -> DataFrame:
    """Explode the `elements` column, produced by `link_elements`, into one row per link."""
    exploded = pages.select("*", posexplode_outer("elements").alias("pos", "element"))
    element = col("element")
    return (
        with_pushdown_barrier(
            exploded.where(element.isNotNull()), "href", link_href(element)
        )
        .withColumn("anchor", extract_anchor_text(element))
        .withColumnRenamed("url", "src")
        .drop("elements", "element")
    )


def extract_links(pages: DataFrame) -> DataFrame:
    """Return (src, pos, href, anchor) per link in (url, content) pages, preserving other columns."""
    return _explode_links(
        pages.withColumn("elements", link_elements(col("content"))).drop("content")
    )


def extract_latest_links(fetches: DataFrame) -> DataFrame:
    """Extract the links of each URL's latest page. Only the links are shuffled, not the HTML."""
    return _explode_links(
        get_latest_pages(fetches, elements=link_elements(col("content")))
    )


def drop_non_article_links(links: DataFrame, site: Site = FOOTBALL_WIKI) -> DataFrame:
    """Drop links to non-article pages, such as talk and file pages."""
    return links.where(site.is_article(col("href")))


def filter_topic_links(links: DataFrame, site: Site = FOOTBALL_WIKI) -> DataFrame:
    """Keep the article links whose href matches one of the site's topics."""
    return drop_non_article_links(links, site).where(site.is_on_topic(col("href")))


def resolve_links(links: DataFrame, site: Site = FOOTBALL_WIKI) -> DataFrame:
    """Keep internal article links, adding the absolute URL `dst` and an `on_topic` flag."""
    href = col("href")
    resolved = with_pushdown_barrier(links, "dst", site.resolve(href))
    return resolved.where(col("dst").isNotNull()).withColumn(
        "on_topic", site.is_on_topic(href)
    )


def link_targets(
    html: Column, site: Site = FOOTBALL_WIKI, on_topic: bool = False
) -> Column:
    """Return a page's resolved links as an array in document order, optionally on-topic only.

    Jobs that don't need anchor text use this form to count and deduplicate within the row.
    """
    hrefs = transform(link_elements(html), link_href)
    selected_hrefs = F.filter(hrefs, site.is_on_topic) if on_topic else hrefs
    return array_compact(transform(selected_hrefs, site.resolve))


def get_site_links(fetches: DataFrame, site: Site = FOOTBALL_WIKI) -> DataFrame:
    """Return the resolved links of each URL's latest page."""
    return resolve_links(extract_latest_links(fetches), site)


def count_backlinks(fetches: DataFrame, site: Site = FOOTBALL_WIKI) -> DataFrame:
    """Count inbound and outbound links per URL, excluding self-links, and flag broken or orphan URLs."""
    targets = array_remove(link_targets(col("content"), site), col("url"))
    pages = get_latest_pages(fetches, targets=sort_array(targets))

    def build_record(
        url: Column, is_new_source: Column, n_targets: Column | None = None
    ) -> Column:
        fields = struct(url, is_new_source, lit(n_targets))
        return fields.cast("struct<url: string, new_source: boolean, n_targets: int>")

    # Emit one record for the page itself and one per link, so one aggregation yields all counts.
    page_record = build_record(col("url"), lit(False), size(array_distinct("targets")))
    link_records = transform(
        "targets",
        lambda target, i: build_record(
            target, ~target.eqNullSafe(get("targets", i - 1))
        ),
    )
    is_stored = count("n_targets") > 0
    n_links_in = count_if(col("n_targets").isNull())
    status = (
        when(~is_stored, "broken").when(n_links_in == 0, "orphan").otherwise("linked")
    )
    return (
        pages.select(inline(array_append(link_records, page_record)))
        .groupBy("url")
        .agg(
            n_links_in.alias("n_links_in"),
            count_if("new_source").alias("n_sources"),
            coalesce(F.sum("n_targets"), lit(0)).alias("n_targets"),
            status.alias("status"),
        )
    )


def get_next_frontier(fetches: DataFrame, site: Site = FOOTBALL_WIKI) -> DataFrame:
    """Return the on-topic URLs without a stored page, numbered in discovery order."""
    first_links = (
        get_site_links(fetches, site)
        .where("on_topic")
        .groupBy(col("dst").alias("url"))
        .agg(F.min(struct("fetched_at", "fetch_id", "pos", "src")).alias("first"))
    )
    pending_urls = first_links.join(count_fetches(fetches), "url", "left").where(
        col("n_fetches").eqNullSafe(col("n_failed"))
    )
    return number_rows(pending_urls, ["first"], "queue_order").select(
        "url",
        "queue_order",
        "first.src",
        "first.pos",
        coalesce("n_failed", lit(0)).alias("n_failed"),
    )
