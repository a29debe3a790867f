"""Remove passages that also occur in an earlier document, using a distributed suffix sort.

Sorting all suffixes would shuffle dozens of times the corpus size, so this uses a sparse suffix
array that still finds every match. Each window of `min_bytes` is anchored at its seed (minimizer):
the half-window within it that has the lowest hash. Equal windows have equal seeds at equal offsets,
and adjacent windows usually share an anchor. Only suffixes that start at an anchor whose seed
occurs more than once are sorted.

1. Each shard sorts its suffixes and emits them as front-coded runs, partitioned by seed hash.
2. Each bucket merges its runs with a loser tree, which also yields longest common prefix (LCP)
   lengths. Two windows are equal if enough bytes match both after and before their anchors.
3. Each shard merges the duplicate spans returned by the buckets.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from pitchdex.llm import arrays
from pitchdex.llm.results import ROW_KEY, SPANS_SCHEMA, materialize_job, remove_spans
from pitchdex.llm.shards import (
    CountLookup,
    Shards,
    hash_to_bucket,
    unpack_field,
    compress_fields,
    group_by_bucket,
    decompress_fields,
    get_message_sizes,
    pack_messages,
    with_sender,
)
from pitchdex.llm.suffix_runs import common_prefix_lengths, front_code, merge_runs

_WINDOWS_PER_BLOCK = 1 << 15
_POSITION_MASK = np.uint64(0xFFFF)
_RUN_SUFFIXES = 1 << 18

_SPAN_MESSAGE_SCHEMA = "bucket int, starts binary, ends binary"
_RUN_FIELDS = (
    "shared",
    "tails",
    "before",
    "least",
    "most",
    "docs",
    "n_places",
    "places",
)
_TEXT_FIELDS = ("tails", "before")
_RUN_MESSAGE_SCHEMA = ", ".join(
    [_SPAN_MESSAGE_SCHEMA, *(f"{name} binary" for name in _RUN_FIELDS), "sender int"]
)


class _Anchors(NamedTuple):
    """A shard's sampled suffixes. Each anchors windows starting `least` to `most` bytes earlier."""

    at: np.ndarray
    least: np.ndarray
    most: np.ndarray
    key: np.ndarray

    @staticmethod
    def joined(parts: list[tuple]) -> _Anchors:
        return _Anchors(*map(np.concatenate, zip(*parts)))

    def take(self, indexer: np.ndarray | slice) -> _Anchors:
        return _Anchors(*(field[indexer] for field in self))

    @property
    def n_windows(self) -> np.ndarray:
        return self.most.astype(np.int64) - self.least + 1


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def _merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans and return them in sorted order."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = starts[1:] > ends[:-1]
    return starts[is_boundary[:-1]], ends[is_boundary[1:]]


def _pack_span_messages(
    shard_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Table:
    """Merge each shard's spans and pack them into one message per shard."""
    base = shard_ids.astype(np.int64) << 32
    starts, ends = _merge_spans(base + starts, base + ends)
    return pack_messages(
        starts >> 32, starts=starts.astype(np.uint32), ends=ends.astype(np.uint32)
    )


@dataclass(frozen=True)
class _SuffixSort:
    """Executor-side stages of the suffix sort, for windows of `width` bytes."""

    width: int
    hot_count: int
    whole_characters: bool

    @property
    def reach(self) -> int:
        """The maximum distance in bytes from a window's start to its anchor."""
        return self.width // 2

    def anchors(self, data: np.ndarray, offsets: np.ndarray) -> _Anchors:
        """Find the anchors of all windows contained in a single text, keyed by seed hash."""
        seed_bytes = self.width - self.reach
        steps = [*range(0, seed_bytes - 8, 8), seed_bytes - 8]
        factors = arrays.mix(
            np.array(steps, np.uint64) + arrays.GOLDEN_RATIO_64
        ) | np.uint64(1)
        n_crossing = np.minimum(np.diff(offsets), self.width)
        crosses_boundary = np.zeros(len(data), bool)
        crosses_boundary[arrays.concat_ranges(offsets[1:] - n_crossing, n_crossing)] = (
            True
        )
        words64 = arrays.sliding_uint64(np.pad(data, (0, self.width)))
        parts = []
        for block_start in range(0, len(data), _WINDOWS_PER_BLOCK):
            is_crossing = crosses_boundary[
                block_start : block_start + _WINDOWS_PER_BLOCK
            ]
            n_seeds = len(is_crossing) + self.reach
            block = words64[block_start : block_start + n_seeds + steps[-1]].copy()
            seeds = sum(
                block[step : step + n_seeds] * factor
                for step, factor in zip(steps, factors)
            )
            # Store the position in the low bits so that ties resolve to the leftmost seed.
            sort_keys = seeds & ~_POSITION_MASK | np.arange(n_seeds, dtype=np.uint64)
            minimizers = _sliding_minimum(sort_keys, self.reach + 1).astype(np.uint16)
            boundaries = arrays.run_offsets(minimizers, is_crossing)
            is_valid = ~is_crossing[boundaries[:-1]]
            first = boundaries[:-1][is_valid]
            last = boundaries[1:][is_valid] - 1
            positions = minimizers[first].astype(np.int64)
            min_offsets = (positions - last).astype(np.uint8)
            max_offsets = (positions - first).astype(np.uint8)
            parts.append(
                (
                    block_start + positions,
                    min_offsets,
                    max_offsets,
                    arrays.mix(seeds[positions]),
                )
            )
        return _Anchors.joined(parts)

    def seeds(self, shard: pa.Table) -> np.ndarray:
        return self.anchors(*arrays.encode_texts(shard["text"])).key

    def _sorted(
        self, anchors: _Anchors, context_windows: np.ndarray
    ) -> tuple[_Anchors, np.ndarray, np.ndarray]:
        """Return anchors sorted by suffix, offsets of equal-anchor groups, and each group's bytes.

        The bytes are the suffix followed by its reversed left context, zeroed where no window
        covers them.
        """
        context = context_windows[anchors.at]
        prefix_masks = np.tri(self.width + 1, self.width, -1, np.uint8)
        suffixes = context[:, self.reach :] * prefix_masks[self.width - anchors.least]
        left_context = (
            context[:, self.reach - 1 :: -1] * prefix_masks[anchors.most, : self.reach]
        )
        rows = np.column_stack([suffixes, left_context, anchors.least, anchors.most])
        sort_keys = np.ascontiguousarray(rows).view(f"S{rows.shape[1]}").ravel()
        order = np.argsort(sort_keys, kind="stable")
        boundaries = arrays.run_offsets(sort_keys[order])
        return anchors.take(order), boundaries, rows[order[boundaries[:-1]], :-2]

    def _one_per_window(self, anchors: _Anchors, data: np.ndarray) -> _Anchors:
        """Expand to one suffix per window, keyed by the window's hash to reduce hot-seed skew."""
        offsets = arrays.concat_ranges(
            anchors.least.astype(np.int64), anchors.n_windows
        )
        starts = np.repeat(anchors.at, anchors.n_windows) - offsets
        zeros = np.zeros(len(starts), np.uint8)
        return _Anchors(
            starts, zeros, zeros, arrays.hash_spans(data, starts, starts + self.width)
        )

    def _run_parcels(
        self,
        anchors: _Anchors,
        n_places: np.ndarray,
        rows: np.ndarray,
        docs: np.ndarray,
        n: int,
    ) -> pa.Table:
        """Pack sorted distinct suffixes into front-coded run messages for `n` buckets.

        Each suffix includes its `n_places` positions within a single document.
        """
        group_starts = arrays.lengths_to_offsets(n_places)[:-1]
        buckets = hash_to_bucket(anchors.key[group_starts], n)
        order = np.argsort(buckets, kind="stable")
        buckets = buckets[order]
        group_starts = group_starts[order]
        n_places = n_places[order]
        rows = rows[order]
        prefix_lengths, tails = front_code(
            rows[:, : self.width], arrays.run_offsets(buckets)[:-1]
        )
        positions = anchors.at[arrays.concat_ranges(group_starts, n_places)].astype(
            np.uint32
        )
        max_offsets = anchors.most[group_starts]
        left_context = rows[:, self.width :][
            np.arange(self.reach) < max_offsets[:, None]
        ]
        return pack_messages(
            buckets,
            shared=prefix_lengths.astype(np.uint8),
            tails=(tails, arrays.lengths_to_offsets(self.width - prefix_lengths)),
            before=(left_context, arrays.lengths_to_offsets(max_offsets)),
            least=anchors.least[group_starts],
            most=max_offsets,
            docs=docs[order],
            n_places=n_places.astype(np.uint32),
            places=(positions, arrays.lengths_to_offsets(n_places)),
        )

    def runs(
        self, shard: pa.Table, lookup_counts: CountLookup, n_buckets: int
    ) -> pa.Table:
        """Return a shard's sorted runs and the duplicate spans that it can detect locally.

        Equal suffixes are sent only for the earliest document, so duplicates don't skew a bucket.
        """
        data, offsets = arrays.encode_texts(shard["text"])
        doc_ids = shard["doc_id"].to_numpy()
        padded = np.pad(data, (self.reach, self.width))
        context_windows = sliding_window_view(padded, self.reach + self.width)
        anchors = self.anchors(data, offsets)
        counts = lookup_counts(anchors.key)
        anchors = anchors.take(counts > 1)
        is_hot = counts[counts > 1] > self.hot_count
        duplicates, runs = [anchors.take(slice(0))], []

        def deduplicate(
            batch: _Anchors,
        ) -> tuple[_Anchors, np.ndarray, np.ndarray, np.ndarray]:
            batch, boundaries, rows = self._sorted(batch, context_windows)
            batch_doc_ids = doc_ids[arrays.positions_to_rows(batch.at, offsets)]
            min_doc_ids = np.minimum.reduceat(batch_doc_ids, boundaries[:-1])
            is_first = batch_doc_ids == np.repeat(min_doc_ids, np.diff(boundaries))
            duplicates.append(batch.take(~is_first))
            return (
                batch.take(is_first),
                arrays.row_sums(is_first, boundaries),
                rows,
                min_doc_ids,
            )

        for chunk in arrays.chunk_by_weight(
            np.where(is_hot, anchors.n_windows, 1), _RUN_SUFFIXES
        ):
            batch = anchors.take(chunk)
            if is_hot[chunk].any():
                rare = batch.take(~is_hot[chunk])
                frequent = deduplicate(batch.take(is_hot[chunk]))[0]
                batch = _Anchors.joined([rare, self._one_per_window(frequent, data)])
            runs.append(
                compress_fields(
                    self._run_parcels(*deduplicate(batch), n_buckets), *_TEXT_FIELDS
                )
            )
        positions, min_offsets, max_offsets, _ = _Anchors.joined(duplicates)
        local_spans = _pack_span_messages(
            shard["shard"].to_numpy()[:1],
            positions - max_offsets,
            positions - min_offsets + self.width,
        )
        for name in _RUN_FIELDS:
            local_spans = local_spans.append_column(
                name, pa.nulls(len(local_spans), pa.binary())
            )
        return with_sender(
            pa.concat_tables([local_spans, *runs], promote_options="default"), shard
        )

    def _repeated_offsets(
        self, runs: pa.Table, order: np.ndarray, lcps: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each merged suffix's min and max duplicate-window offset (max is -1 if none)."""
        max_offsets = unpack_field(runs, "most", np.uint8)
        left_context = np.zeros((len(max_offsets), self.reach), np.uint8)
        left_context[np.arange(self.reach) < max_offsets[:, None]] = unpack_field(
            runs, "before", np.uint8
        )
        left_context = left_context[order]
        max_offsets = max_offsets[order]
        min_offsets = unpack_field(runs, "least", np.uint8)[order]
        doc_ids = unpack_field(runs, "docs", np.int64)[order]
        left_order = np.argsort(left_context.view(f"S{self.reach}").ravel())
        left_lcps = common_prefix_lengths(left_context[left_order])
        left_rank = np.argsort(left_order)
        min_dup_offsets = np.full(len(order), self.reach)
        max_dup_offsets = np.full(len(order), -1)
        for offset in range(self.reach + 1):
            candidates = np.flatnonzero(
                (min_offsets <= offset) & (offset <= max_offsets)
            )
            right_groups = np.cumsum(lcps < self.width - offset)[candidates]
            left_groups = np.cumsum(left_lcps < offset)[left_rank[candidates]]
            window_ids = arrays.dense_ids(right_groups * (len(order) + 1) + left_groups)
            min_doc_ids = np.full(len(candidates), np.iinfo(np.int64).max)
            np.minimum.at(min_doc_ids, window_ids, doc_ids[candidates])
            duplicates = candidates[doc_ids[candidates] > min_doc_ids[window_ids]]
            min_dup_offsets[duplicates] = np.minimum(
                min_dup_offsets[duplicates], offset
            )
            max_dup_offsets[duplicates] = offset
        return min_dup_offsets, max_dup_offsets

    def merge(self, messages: pa.Table) -> pa.Table:
        """Merge a bucket's runs and send the spans of duplicate windows back to their shards."""
        sizes = get_message_sizes(messages, "shared", np.uint8)
        runs = decompress_fields(messages.filter(sizes > 0), *_TEXT_FIELDS)
        local_spans = messages.filter(sizes == 0)
        sizes = sizes[sizes > 0]
        tails = arrays.get_binary_buffers(runs["tails"])[0]
        order, lcps = merge_runs(
            sizes, unpack_field(runs, "shared", np.uint8), tails, self.width
        )
        min_dup_offsets, max_dup_offsets = self._repeated_offsets(runs, order, lcps)
        suffix_ids = np.repeat(
            np.arange(len(order)), unpack_field(runs, "n_places", np.uint32)
        )
        rank = np.argsort(order)[suffix_ids]
        is_duplicate = max_dup_offsets[rank] >= 0
        positions = unpack_field(runs, "places", np.uint32)[is_duplicate]
        rank = rank[is_duplicate]
        senders = np.repeat(runs["sender"].to_numpy(), sizes)[suffix_ids[is_duplicate]]
        spans = _pack_span_messages(
            senders,
            positions - max_dup_offsets[rank],
            positions - min_dup_offsets[rank] + self.width,
        )
        return pa.concat_tables(
            [spans, local_spans.select(spans.column_names).cast(spans.schema)]
        )

    def spans(self, shard: pa.Table, messages: pa.Table) -> pa.Table:
        """Return the merged spans to remove from each affected text in a shard."""
        data, offsets = arrays.encode_texts(shard["text"])
        endpoints = (
            unpack_field(messages, name, np.uint32).astype(np.int64)
            for name in ("starts", "ends")
        )
        starts, ends = _merge_spans(*endpoints)
        if self.whole_characters:
            for _ in range(3):
                starts += data[starts] >> 6 == 0b10
                ends -= data[ends] >> 6 == 0b10
        rows = arrays.positions_to_rows(starts, offsets)
        boundaries = arrays.run_offsets(rows)
        doc_spans = [
            (positions - offsets[rows]).astype(np.int32) for positions in (starts, ends)
        ]
        removed = arrays.to_list_array(
            pa.StructArray.from_arrays(doc_spans, ["start", "end"]), boundaries
        )
        return (
            shard.select(ROW_KEY)
            .take(rows[boundaries[:-1]])
            .append_column("removed", removed)
        )


def remove_repeated_passages(
    docs: DataFrame,
    min_bytes: int = 50,
    whole_characters: bool = True,
    hot_count: int = 4096,
) -> DataFrame:
    """Remove substrings of at least `min_bytes` from `text` that also occur in a lower `doc_id`.

    Matches are found on the UTF-8 bytes of the original input and never cross document boundaries.
    Adds `removed`, the merged removed spans as byte offsets into the original text, and
    `n_removed`. With `whole_characters`, partially covered characters are kept so that the text
    remains valid UTF-8. Seeds that occur more than `hot_count` times are spread across tasks to
    reduce skew; this doesn't affect the results.

    All rows are returned. Null, empty and short texts are unchanged, and long texts are processed
    in full. Duplicates within a document are kept. Rows with the same ID aren't deduplicated
    against each other, and rows with a null ID are excluded from matching.
    """
    if not 16 <= min_bytes <= 255:
        raise ValueError("min_bytes must be between 16 and 255")
    sorter = _SuffixSort(min_bytes, hot_count, whole_characters)

    def find_duplicate_spans() -> DataFrame:
        shards = Shards(docs.where(col("doc_id").isNotNull()))
        n_buckets = shards.count
        runs = shards.with_counts(
            sorter.seeds,
            lambda shard, lookup: sorter.runs(shard, lookup, n_buckets),
            _RUN_MESSAGE_SCHEMA,
        )
        duplicates = group_by_bucket(runs).applyInArrow(
            lambda messages: sorter.merge(messages), _SPAN_MESSAGE_SCHEMA
        )
        schema = f"doc_id long, text_hash long, removed {SPANS_SCHEMA}"
        return shards.with_replies(duplicates, sorter.spans, schema)

    return remove_spans(docs, materialize_job(docs.sparkSession, find_duplicate_spans))
