"""Vectorized NumPy helpers for processing a batch of texts as a single buffer.

A ragged array is a flat array of values with `offsets`: row i is `values[offsets[i]:offsets[i+1]]`.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Texts = pa.Array | pa.ChunkedArray

SPACE = ord(" ")
# Odd constants of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_HASH_MIX_STEPS = (
    (30, np.uint64(0xBF58476D1CE4E5B9)),
    (27, np.uint64(0x94D049BB133111EB)),
)
# Chunk size: large enough to amortize NumPy's call overhead, small enough to fit in the CPU cache.
_CHUNK_BYTES = 1 << 19


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit values."""
    for shift, multiplier in _HASH_MIX_STEPS:
        values = (values ^ (values >> np.uint64(shift))) * multiplier
    return values ^ (values >> np.uint64(31))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to ragged array offsets."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def positions_to_rows(positions: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Map flat positions in a ragged array to row indices."""
    return np.searchsorted(offsets, positions, side="right") - 1


def row_sums(values: np.ndarray, offsets: np.ndarray, dtype=np.int64) -> np.ndarray:
    """Sum each row of a ragged array. Empty rows sum to 0."""
    sums = np.zeros(len(offsets) - 1, dtype)
    is_nonempty = offsets[:-1] < offsets[1:]
    sums[is_nonempty] = np.add.reduceat(values, offsets[:-1][is_nonempty], dtype=dtype)
    return sums


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows that are equal in all columns."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def chunk_by_weight(weights: np.ndarray, capacity: int) -> Iterator[slice]:
    """Return consecutive slices that each exceed `capacity` by at most their last item's weight."""
    boundaries = run_offsets(lengths_to_offsets(weights)[:-1] // capacity)
    return (slice(start, end) for start, end in pairwise(boundaries.tolist()))


def chunk_by_bytes(texts: Texts, n_bytes: int = _CHUNK_BYTES) -> Iterator[slice]:
    """Return slices of about `n_bytes` each, without splitting any text."""
    return chunk_by_weight(pc.binary_length(texts).fill_null(0).to_numpy() + 1, n_bytes)


def get_binary_buffers(column: Texts) -> tuple[bytes, np.ndarray]:
    """Return the bytes and offsets of a string or binary column, treating nulls as empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    return data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


def encode_texts(
    texts: Texts, translation: bytes | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return UTF-8 bytes and offsets with a space after each text, treating nulls as empty."""
    data, offsets = get_binary_buffers(texts)
    data = np.frombuffer(data.translate(translation) if translation else data, np.uint8)
    return np.insert(data, offsets[1:], SPACE), offsets + np.arange(len(offsets))


def collapse_spaces(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Collapse spaces in `encode_texts` output, keeping only the first one after each word."""
    is_redundant = data == SPACE
    is_redundant[1:] &= data[:-1] == SPACE
    return data[~is_redundant], offsets - np.searchsorted(
        np.flatnonzero(is_redundant), offsets
    )


def find_word_spans(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end of each run of non-space bytes. The last byte must be a space."""
    boundaries = np.flatnonzero(np.diff(data != SPACE, prepend=False))
    return boundaries[0::2], boundaries[1::2]


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read the eight bytes at each position as a little-endian uint64, zero-padding the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=1)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each non-empty byte span."""
    blocks = sliding_uint64(data)

    def hash_blocks(positions: np.ndarray, n_remaining: np.ndarray) -> np.ndarray:
        n_remaining = n_remaining.astype(np.uint64)
        excess_bits = (
            np.uint64(8) - np.minimum(n_remaining, np.uint64(8))
        ) * np.uint64(8)
        return mix((blocks[positions] << excess_bits) + n_remaining * GOLDEN_RATIO_64)

    lengths = ends - starts
    hashes = hash_blocks(starts, lengths)
    long_spans = np.flatnonzero(lengths > 8)
    n_extra_blocks = (lengths[long_spans] - 1) // 8
    block_starts = np.repeat(starts[long_spans], n_extra_blocks) + 8 * concat_ranges(
        1, n_extra_blocks
    )
    block_hashes = hash_blocks(
        block_starts, np.repeat(ends[long_spans], n_extra_blocks) - block_starts
    )
    hashes[long_spans] += row_sums(
        block_hashes, lengths_to_offsets(n_extra_blocks), np.uint64
    )
    return hashes


def hash_windows(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Hash the sliding window of `window_size` hashes at each position, zero-padding the end."""
    multipliers = mix(np.arange(1, window_size + 1, dtype=np.uint64)) | np.uint64(1)
    window_hashes = hashes * multipliers[0]
    for offset in range(1, window_size):
        window_hashes[:-offset] += hashes[offset:] * multipliers[offset]
    return window_hashes


def dense_ids(values: np.ndarray) -> np.ndarray:
    """Dictionary-encode values as consecutive zero-based ids."""
    return pa.array(values).dictionary_encode().indices.to_numpy()


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Convert a ragged array to an Arrow binary array."""
    values = np.ascontiguousarray(values)
    item_bytes = values.itemsize * int(np.prod(values.shape[1:]))
    flat_bytes = values.reshape(-1).view(np.uint8)
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * item_bytes),
        pa.py_buffer(flat_bytes),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Convert a ragged array to an Arrow list array."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
