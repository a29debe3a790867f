"""Static index pruning: build a smaller index that returns nearly the same top hits."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, xxhash64

from pitchdex.index.postings import TERM_KEY, Index
from pitchdex.operators.joins import skew_aware_join
from pitchdex.operators.ordering import top_k
from pitchdex.search.hits import DEFAULT_TOP_K
from pitchdex.search.scoring import tf_saturation, with_field_statistics
from pitchdex.sources.scratch import materialize


def prune_index(
    index: Index, keep_fraction: float = 0.78, min_per_term: int = 4 * DEFAULT_TOP_K
) -> Index:
    """Prune the index to `keep_fraction` of its postings, independently of any queries.

    Postings with the lowest saturated term frequency are dropped first. Each term's top
    `min_per_term` postings are always retained, so rare terms are unaffected and an index made
    mostly of such postings may exceed `keep_fraction`. The full index's statistics are preserved,
    so the remaining postings score as before.
    """
    sort_key = struct((-tf_saturation()).alias("score"), "doc_id")
    scored = with_field_statistics(index, index.postings)
    scored = scored.select(*index.postings.columns, sort_key.alias("weakness"))
    term_thresholds = (
        top_k(
            scored.select(*TERM_KEY, "weakness"), TERM_KEY, ["weakness"], min_per_term
        )
        .groupBy(*TERM_KEY)
        .agg(F.max("weakness").alias("floor"))
    )
    # A tiny deterministic jitter lets the cutoff fall inside a large group of tied postings.
    jitter = xxhash64(*TERM_KEY, "doc_id") / 2.0**93
    priority = (
        (col("weakness") <= col("floor")).cast("int") - col("weakness.score") + jitter
    )
    with_priority = materialize(
        skew_aware_join(scored, term_thresholds, TERM_KEY).select(
            *index.postings.columns, priority.alias("merit")
        )
    )
    cutoff = min(
        [*with_priority.approxQuantile("merit", [1 - keep_fraction], 0.001), 1.0]
    )
    return replace(
        index, postings=with_priority.where(col("merit") >= cutoff).drop("merit")
    )
