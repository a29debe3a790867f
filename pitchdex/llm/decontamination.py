"""Detect benchmark contamination in a corpus, even with substituted numbers, names and units.

Items and documents are split into word windows (n-grams), each hashed twice: verbatim, and as a
template with typed slots. The two sides are joined on hash. Matches with the same offset between an
item and a document form an alignment. Its verbatim matches always count; words matched only by
template count only if the alignment's slot substitutions are consistent.

A common phrase may occur in thousands of items and millions of documents. If it is too short to be
a leak by itself, it is joined only for pairs that share another window, with no loss of recall.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_min,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    explode,
    expr,
    flatten,
    isnotnull,
    least,
    lit,
    make_valid_utf8,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from pitchdex.llm import arrays
from pitchdex.llm.results import (
    ROW_KEY,
    materialize_job,
    select_keyed_texts,
    join_results,
)
from pitchdex.llm.templates import CONTENT, NUMBER, Tokens, tokenize
from pitchdex.operators.joins import skew_aware_join
from pitchdex.sources.scratch import MaterializedTable, materialize, measure

# Benchmark hashes go into a bitmap filter of 2^26 bits (8 MiB), regardless of benchmark size.
_FILTER_SHIFT = 64 - 26
# Windows with more benchmark occurrences than this are common phrases. Does not affect results.
_COMMON_PHRASE_THRESHOLD = 8
_ITEM_KEY = ("item_id", "item_hash")
_LEAKS_SCHEMA = """array<struct<item_id: long, n_words: int, coverage: double, n_changed: int,
    first_word: long>>"""


def _tokenize_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, Tokens]]:
    for batch in batches:
        for chunk in arrays.chunk_by_bytes(batch["text"]):
            yield batch[chunk].drop_columns("text"), tokenize(batch["text"][chunk])


def _build_window_batch(
    metadata: pa.RecordBatch,
    tokens: Tokens,
    keys: np.ndarray,
    starts: np.ndarray,
    width: int,
) -> pa.RecordBatch:
    """Return the metadata columns and (key, at, words) for each given window that fits its text."""
    rows = arrays.positions_to_rows(starts, tokens.offsets)
    in_bounds = starts + width <= tokens.offsets[rows + 1]
    starts, rows = starts[in_bounds], rows[in_bounds]
    words = tokens.values[starts[:, None] + np.arange(width)].ravel().view(np.int64)
    return (
        metadata.take(rows)
        .append_column("key", pa.array(keys[starts].view(np.int64)))
        .append_column("at", pa.array(starts - tokens.offsets[rows]))
        .append_column(
            "words", arrays.to_list_array(words, width * np.arange(len(starts) + 1))
        )
    )


def _build_benchmark_windows(
    benchmark: DataFrame, window: int, min_width: int
) -> DataFrame:
    """Return all verbatim windows of the items, plus template windows with enough fixed words."""

    def generate_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for items, tokens in _tokenize_batches(batches):
            lengths = np.diff(tokens.offsets)
            items = items.append_column("length", pa.array(lengths))
            widths = np.repeat(np.minimum(lengths, window), lengths)
            cum_fixed = arrays.lengths_to_offsets(tokens.types < NUMBER)
            cum_content = arrays.lengths_to_offsets(tokens.types == CONTENT)
            for width in np.unique(widths[widths >= min_width]).tolist():
                starts = np.flatnonzero(widths[: len(widths) - width + 1] == width)
                n_fixed = cum_fixed[starts + width] - cum_fixed[starts]
                is_selective = (cum_content[starts + width] > cum_content[starts]) & (
                    3 * n_fixed >= width
                )
                template_starts = starts[is_selective & (n_fixed < width)]
                for view, view_starts in (
                    (tokens.values, starts),
                    (tokens.template(), template_starts),
                ):
                    keys = arrays.hash_windows(view, width)
                    yield _build_window_batch(items, tokens, keys, view_starts, width)

    items = benchmark.select(
        col("item_id").cast("long"),
        xxhash64("text").alias("item_hash"),
        make_valid_utf8("text").alias("text"),
    )
    schema = "item_id long, item_hash long, length long, key long, at long, words array<long>"
    renames = {"at": "item_at", "words": "item_words"}
    return (
        items.mapInArrow(generate_windows, schema)
        .withColumnsRenamed(renames)
        .distinct()
    )


def _flag_seed_windows(windows: DataFrame, min_words: int) -> DataFrame:
    """Add the seed flag `leads`: false for common phrases, unless they alone can leak the item."""
    common_phrases = (
        windows.groupBy("key").count().where(col("count") > _COMMON_PHRASE_THRESHOLD)
    )
    is_common = isnotnull("count")
    pos = col("item_at")
    by_item = Window.partitionBy(*_ITEM_KEY)
    preceding = by_item.orderBy(pos, "key").rowsBetween(Window.unboundedPreceding, -1)
    n_added = least(
        size("item_words"), pos - F.max(when(is_common, pos)).over(preceding)
    )
    meets_threshold = F.sum("n_added").over(by_item) >= least("length", lit(min_words))
    return (
        skew_aware_join(windows, common_phrases, "key", "left")
        .withColumn("n_added", when(is_common, n_added))
        .select(*windows.columns, (~is_common | meets_threshold).alias("leads"))
    )


def _build_bitmap_filter(windows: DataFrame) -> np.ndarray:
    """Build a bitmap with one bit set per window, indexed by the high bits of its key."""
    bit_indices = windows.select(shiftrightunsigned("key", _FILTER_SHIFT).alias("bit"))
    bitmasks = bit_indices.groupBy(shiftright("bit", 6).alias("at")).agg(
        expr("bit_or(shiftleft(1L, int(bit % 64))) AS bits")
    )
    bitmasks = bitmasks.toArrow()
    bitmap = np.zeros(1 << (64 - _FILTER_SHIFT - 6), "<i8")
    bitmap[bitmasks["at"].to_numpy()] = bitmasks["bits"].to_numpy()
    return bitmap.view(np.uint8)


def _find_candidate_windows(
    docs: DataFrame, bitmap: np.ndarray, widths: Sequence[int]
) -> DataFrame:
    """Return document windows that pass the bitmap filter. The rest are never emitted as rows."""
    broadcast_bitmap = docs.sparkSession.sparkContext.broadcast(bitmap)

    def probe_bitmap(keys: np.ndarray) -> np.ndarray:
        bits = (keys >> np.uint64(_FILTER_SHIFT)).view(np.int64)
        return np.flatnonzero(
            broadcast_bitmap.value[bits >> 3] >> (bits.astype(np.uint8) & 7) & 1
        )

    def generate_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for metadata, tokens in _tokenize_batches(batches):
            views = (tokens.values, tokens.template())
            for width in widths:
                verbatim_keys, template_keys = (
                    arrays.hash_windows(view, width) for view in views
                )
                yield _build_window_batch(
                    metadata, tokens, verbatim_keys, probe_bitmap(verbatim_keys), width
                )
                starts = probe_bitmap(template_keys)
                starts = starts[template_keys[starts] != verbatim_keys[starts]]
                yield _build_window_batch(
                    metadata, tokens, template_keys, starts, width
                )

    texts = select_keyed_texts(docs).withColumn("text", make_valid_utf8("text"))
    schema = "doc_id long, text_hash long, key long, at long, words array<long>"
    return texts.mapInArrow(generate_windows, schema)


def find_matching_windows(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int,
    min_words: int,
    shortest_item: int,
) -> DataFrame:
    """Return matching windows for every document-item pair that could share `min_words` words."""
    windows = materialize(
        _build_benchmark_windows(benchmark, window, min(shortest_item, window))
    )
    items = measure(
        _flag_seed_windows(windows, min_words),
        widths=collect_set(size("item_words")),
        n_stock=count_if(~col("leads")),
    )
    candidates = _find_candidate_windows(
        docs, _build_bitmap_filter(items.df), list(items.metrics["widths"])
    )
    if not items.metrics["n_stock"]:
        return skew_aware_join(candidates, items, "key", costly=True)
    # Wrap the row key in a struct to make the join null-safe.
    candidates = materialize(candidates).withColumn("doc", struct(*ROW_KEY))
    seed_matches = skew_aware_join(
        candidates, items.narrow(lambda df: df.where("leads")), "key"
    )
    pairs = seed_matches.select("doc", "item_hash")
    common_phrases = items.narrow(lambda df: df.where("NOT leads"))
    probes = skew_aware_join(pairs.distinct(), common_phrases, "item_hash", costly=True)
    return seed_matches.unionByName(skew_aware_join(candidates, probes, ["doc", "key"]))


def _aggregate_leaks(matches: DataFrame, min_words: int, tolerance: float) -> DataFrame:
    """Aggregate matching windows into (doc_id, text_hash, leaks)."""
    pair_key = (*ROW_KEY, *_ITEM_KEY, "length")
    shift = (col("at") - col("item_at")).alias("shift")
    align_sql = """transform(words, (word, i) ->
        named_struct('at', item_at + i, 'old', item_words[i], 'new', word))"""
    is_verbatim = (col("words") == col("item_words")).alias("is_verbatim")
    changed = expr("filter(words, it -> it.old != it.new)")
    alignments = (
        matches.select(
            *pair_key, shift, is_verbatim, explode(expr(align_sql)).alias("word")
        )
        .groupBy(*pair_key, "shift")
        .agg(
            collect_set("word").alias("words"),
            collect_set(when(col("is_verbatim"), col("word"))).alias("verbatim"),
        )
        .withColumn("changed", changed)
        .withColumn(
            "slots", expr("filter(words, it -> array_contains(changed.old, it.old))")
        )
    )
    # A one-to-one substitution has equal distinct counts of old values, new values and pairs.
    n_old, n_new, n_pairs = (
        size(array_distinct(expr(values)))
        for values in (
            "slots.old",
            "slots.new",
            "transform(slots, it -> xxhash64(it.old, it.new))",
        )
    )
    is_consistent = 2 * n_pairs - n_old - n_new <= tolerance * n_pairs
    covered = when(is_consistent, col("words")).otherwise(col("verbatim"))
    validated = alignments.withColumn("words", covered).withColumn("changed", changed)

    def count_distinct_positions(words_col: str):
        return size(array_distinct(flatten(collect_set(sort_array(f"{words_col}.at")))))

    pair_stats = validated.groupBy(*pair_key).agg(
        count_distinct_positions("words").alias("n_words"),
        count_distinct_positions("changed").alias("n_changed"),
        F.min(col("shift") + array_min("words.at")).alias("first_word"),
    )
    coverage = (col("n_words") / col("length")).alias("coverage")
    leak = struct("item_id", "n_words", coverage, "n_changed", "first_word")
    return (
        pair_stats.where(col("n_words") >= least("length", lit(min_words)))
        .groupBy(*ROW_KEY)
        .agg(sort_array(collect_list(leak)).alias("leaks"))
    )


def _materialize_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 8,
    min_words: int = 13,
    shortest_item: int = 5,
    tolerance: float = 0.2,
) -> MaterializedTable:
    def compute_leaks() -> DataFrame:
        matches = find_matching_windows(
            docs, benchmark, window, min_words, shortest_item
        )
        return _aggregate_leaks(matches, min_words, tolerance)

    return materialize_job(docs.sparkSession, compute_leaks)


def find_leaks(docs: DataFrame, benchmark: DataFrame, **options: float) -> DataFrame:
    """Add `contaminated` and `leaks`, the items of `benchmark` (item_id, text) found in `text`.

    An item leaks if matching windows of `window` words (default 8) cover `min_words` (default 13)
    of its words, or all of a shorter item. Matching ignores case and punctuation. Slot
    substitutions must be one-to-one; a fraction `tolerance` (default 0.2) of conflicts is allowed,
    since two numbers can be equal by chance. Verbatim matches count regardless of conflicts. Each
    leak reports the number of matched item words, their `coverage` of the item, how many were
    substituted, and the zero-based position of the first matched word in the document.

    All rows are returned, and texts are not truncated. Null and empty texts are never contaminated.
    Null items never match, nor do items under `shortest_item` words (default 5), which would match
    by chance. Rows with null or duplicate ids are evaluated on their own text; a duplicate item is
    reported once.
    """
    joined = join_results(docs, _materialize_leaks(docs, benchmark, **options))
    leaks = coalesce("leaks", array().cast(_LEAKS_SCHEMA))
    return joined.withColumns({"contaminated": isnotnull("leaks"), "leaks": leaks})


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: float
) -> DataFrame:
    """Return the rows of `docs`, unchanged, for which `find_leaks` reports no leaks."""
    leaks = _materialize_leaks(docs, benchmark, **options)
    return join_results(docs, leaks.narrow(lambda df: df.select(*ROW_KEY)), "anti")
