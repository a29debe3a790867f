"""Approximate queries using mergeable sketches, where exact results would need a large shuffle."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_remove,
    bitmap_construct_agg,
    call_function,
    coalesce,
    col,
    concat_ws,
    conv,
    count,
    count_if,
    explode,
    forall,
    get,
    getbit,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    length,
    lit,
    map_from_arrays,
    percentile_approx,
    pmod,
    posexplode_outer,
    shiftright,
    spark_partition_id,
    substr,
    transform,
    when,
    xxhash64,
)

from pitchdex.functions.analysis import token_slots
from pitchdex.functions.binding import let
from pitchdex.functions.html import paragraph_text
from pitchdex.functions.times import utc_date
from pitchdex.operators.joins import skew_aware_join, get_shuffle_partitions
from pitchdex.operators.pages import content_size, drop_failed_pages

PERCENTILES = (10, 25, 50, 75, 90, 99)

# The URL Bloom filter uses Spark's 4 KB bitmaps as blocks, sized for about 0.02% false positives.
_BLOCK_BITS = 32768
_BITS_PER_URL = 20
_NUM_HASHES = 8


def estimate_vocabulary_growth(docs: DataFrame, precision: int = 14) -> DataFrame:
    """Count documents and tokens per `added_at` day, and estimate daily and cumulative vocabulary size.

    Each day has one HyperLogLog sketch of `2 ** precision` registers, with 0.8% standard error by
    default. Only those sketches are shuffled, and the cumulative window has one row per day.
    """
    tokens = docs.select(
        utc_date(col("added_at")).alias("added_on"),
        posexplode_outer(array_remove(token_slots(col("content")), "")).alias(
            "i", "token"
        ),
    )
    daily_stats = tokens.groupBy("added_on").agg(
        count_if(coalesce("i", lit(0)) == 0).alias("n_docs"),
        count("token").alias("n_tokens"),
        hll_sketch_agg("token", precision).alias("sketch"),
    )
    cumulative_sketch = hll_union_agg("sketch", True).over(Window.orderBy("added_on"))
    return daily_stats.select(
        "added_on",
        "n_docs",
        "n_tokens",
        hll_sketch_estimate("sketch").alias("distinct_day"),
        hll_sketch_estimate(cumulative_sketch).alias("distinct_so_far"),
    )


def _bigrams(slots: Column) -> Column:
    def build_bigram(word: Column, i: Column) -> Column:
        next_word = get(slots, i + 1)
        return when((word != "") & (next_word != ""), concat_ws(" ", word, next_word))

    return array_compact(transform(slots, build_bigram))


def find_frequent_bigrams(docs: DataFrame, inverse_support: int = 5000) -> DataFrame:
    """Return (phrase, n_estimate, n_total) for bigrams with relative frequency >= 1 / `inverse_support`.

    Bigrams below half that threshold are never reported. Each task keeps one frequent-items
    sketch, whose error is guaranteed to stay under a quarter of the threshold, and the sketches are
    merged in a two-level tree aggregation. The long tail of rare bigrams is never shuffled.
    """
    max_items_tracked = 32 * inverse_support
    bigrams = docs.select(
        explode(let(token_slots(col("content")), _bigrams)).alias("phrase")
    )
    merge_aggs = [
        call_function(
            "approx_top_k_combine", col("sketch"), lit(max_items_tracked)
        ).alias("sketch"),
        F.sum("n_total").alias("n_total"),
    ]
    sketch = call_function(
        "approx_top_k_accumulate", col("phrase"), lit(max_items_tracked)
    )
    n_branches = math.isqrt(get_shuffle_partitions(docs.sparkSession))
    merged = (
        bigrams.withColumn("branch", pmod(spark_partition_id(), lit(n_branches)))
        .groupBy("branch")
        .agg(sketch.alias("sketch"), count("*").alias("n_total"))
        # Group by a constant so a corpus without bigrams yields no rows instead of an empty sketch.
        .groupBy(lit("all"))
        .agg(*merge_aggs)
    )
    top_items = call_function(
        "approx_top_k_estimate", col("sketch"), lit(2 * inverse_support)
    )
    estimates = merged.select(
        inline(top_items).alias("phrase", "n_estimate"), "n_total"
    )
    return estimates.where(
        col("n_estimate") >= col("n_total") * (0.75 / inverse_support)
    )


def compute_page_size_percentiles(
    fetches: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate percentiles of HTML and text length in code points, within 0.01% rank error."""
    sizes = drop_failed_pages(fetches).select(
        "fetch_id",
        content_size().alias("html"),
        length(paragraph_text(col("content"))).cast("long").alias("text"),
    )
    quantiles = [percentile / 100 for percentile in percentiles]
    size_stats = (
        sizes.distinct()
        .unpivot([], ["html", "text"], "measure", "n_chars")
        .groupBy("measure")
        .agg(
            count("*").alias("n_pages"),
            percentile_approx("n_chars", quantiles).alias("sizes"),
        )
    )
    size_by_percentile = map_from_arrays(lit(list(percentiles)), "sizes")
    return size_stats.select(
        "measure", "n_pages", explode(size_by_percentile).alias("percentile", "n_chars")
    )


def _bloom_block_id(url: Column, n_blocks: int) -> Column:
    return pmod(xxhash64(url), lit(n_blocks))


def _bloom_bit_positions(url: Column) -> Column:
    hashes = (xxhash64(lit(seed), url) for seed in range(_NUM_HASHES))
    return array(*(pmod(value, lit(_BLOCK_BITS)) for value in hashes))


def required_bloom_blocks(n_urls: int) -> int:
    """Return the number of blocks that `build_url_bloom_filter` needs for `n_urls` URLs."""
    return n_urls * _BITS_PER_URL // _BLOCK_BITS + 1


def build_url_bloom_filter(urls: DataFrame, n_blocks: int) -> DataFrame:
    """Build a blocked Bloom filter over the `url` column, as a table of (block, bits).

    All bits for a URL are in one block, so the filter is built with an aggregation, probed with a
    join, and never has to fit on one machine.
    """
    url = col("url")
    bit_positions = urls.select(
        _bloom_block_id(url, n_blocks).alias("block"),
        explode(_bloom_bit_positions(url)).alias("at"),
    )
    return bit_positions.groupBy("block").agg(bitmap_construct_agg("at").alias("bits"))


def filter_definitely_absent(
    candidates: DataFrame, bloom_filter: DataFrame, n_blocks: int
) -> DataFrame:
    """Keep the candidates whose `url` is definitely not in a `build_url_bloom_filter` table."""

    def is_bit_set(position: Column) -> Column:
        byte = conv(F.hex(substr("bits", shiftright(position, 3) + 1, lit(1))), 16, 10)
        return getbit(byte.cast("int"), pmod(position, lit(8))) == 1

    url = col("url")
    probed = candidates.withColumn("block", _bloom_block_id(url, n_blocks))
    probed = skew_aware_join(probed, bloom_filter, "block", "left", costly=True)
    is_absent = col("bits").isNull() | ~forall(_bloom_bit_positions(url), is_bit_set)
    return probed.where(is_absent).select(candidates.columns)
