"""Match dump pages to URLs by title. `urls` is any DataFrame with a `url` column."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    collect_set,
    count,
    explode,
    left,
    lit,
    sequence,
    substr,
    when,
)

from pitchdex.functions.urls import title_slug, url_slug, url_suffix
from pitchdex.operators.joins import skew_aware_join
from pitchdex.operators.redirects import resolve_redirects
from pitchdex.sources.scratch import measure

# Each URL suffix is looked up by its first 1, 4 or 16 characters, using the longest that fits.
_PREFIX_LENGTHS = [1, 4, 16]


def get_indexed_urls(docs: DataFrame) -> DataFrame:
    """Keep the rows with a non-empty URL, adding its last segment as `suffix` and its `slug`."""
    url = col("url")
    return docs.where(url != "").withColumns(
        {"suffix": url_suffix(url), "slug": url_slug(url)}
    )


def count_urls_by_slug(urls: DataFrame) -> DataFrame:
    """Return (slug, n_urls), the number of URL rows per slug."""
    slugs = get_indexed_urls(urls.select("url")).where(col("slug").isNotNull())
    return slugs.groupBy("slug").agg(count("*").alias("n_urls"))


def with_slug(wiki: DataFrame) -> DataFrame:
    """Add the `slug` of each title."""
    return wiki.withColumn("slug", title_slug(col("title")))


def match_titles(wiki: DataFrame, urls: DataFrame) -> DataFrame:
    """Return one row per page whose slug exactly matches a URL's, with the match count `n_urls`."""
    return skew_aware_join(with_slug(wiki), count_urls_by_slug(urls), "slug").drop(
        "slug"
    )


def match_titles_containing(wiki: DataFrame, urls: DataFrame) -> DataFrame:
    """Return the pages whose title contains any URL's raw suffix, even inside a word.

    Testing every title against every suffix would be quadratic, so this uses two equi-joins. The
    first joins on prefixes to find candidate positions and lengths in each title. The second
    matches the substrings of exactly those lengths against the suffixes.
    """
    suffixes = measure(
        get_indexed_urls(urls).select("suffix").where(col("suffix") != "").distinct()
    )
    length = F.length("suffix")
    prefix_lengths = lit(_PREFIX_LENGTHS)
    prefix = left("suffix", array_max(F.filter(prefix_lengths, lambda n: n <= length)))
    prefix_index = suffixes.df.groupBy(prefix.alias("head")).agg(
        collect_set(length).alias("lengths")
    )

    title_ngrams = (
        wiki.select(
            "id", "title", explode(sequence(lit(1), F.length("title"))).alias("at")
        )
        .withColumn("n", explode(prefix_lengths))
        .where(col("at") + col("n") <= F.length("title") + 1)
        .select("id", "title", "at", substr("title", "at", "n").alias("head"))
    )
    substrings = (
        skew_aware_join(title_ngrams, prefix_index, "head")
        .withColumn("n", explode("lengths"))
        .select("id", substr("title", "at", "n").alias("suffix"))
    )
    matched_ids = skew_aware_join(substrings, suffixes, "suffix", "left_semi").select(
        "id"
    )
    return wiki.join(matched_ids, "id", "left_semi")


def match_titles_via_redirects(wiki: DataFrame, urls: DataFrame) -> DataFrame:
    """Return (id, title, n_direct, n_redirected) for articles that URLs match directly or via redirects."""
    articles = wiki.where(col("redirect._title").isNull()).select("id", "title")
    direct = with_slug(articles).withColumn("direct", lit(True))
    resolved = with_slug(resolve_redirects(wiki)).where(col("status") == "resolved")
    # Deduplicate redirects with the same slug and final page to avoid counting a URL twice.
    redirected = resolved.select(
        "final_id", "final_title", "slug", lit(False)
    ).distinct()
    matched = skew_aware_join(
        direct.union(redirected), count_urls_by_slug(urls), "slug"
    )
    return matched.groupBy("id", "title").agg(
        F.sum(when(col("direct"), col("n_urls")).otherwise(0)).alias("n_direct"),
        F.sum(when(~col("direct"), col("n_urls")).otherwise(0)).alias("n_redirected"),
    )


def compute_title_coverage(wiki: DataFrame, urls: DataFrame) -> DataFrame:
    """Classify each slug as present in the URLs, the dump, or both."""
    dump_counts = (
        with_slug(wiki)
        .groupBy("slug")
        .agg(count("*").alias("n_dump_pages"), F.min("id").alias("first_id"))
    )
    status = (
        when(col("n_urls").isNull(), "dump_only")
        .when(col("n_dump_pages").isNull(), "crawl_only")
        .otherwise("both")
    )
    coverage = (
        count_urls_by_slug(urls)
        .join(dump_counts, "slug", "full")
        .withColumn("status", status)
    )
    return coverage.fillna(0, ["n_urls", "n_dump_pages"])
