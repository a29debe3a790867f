"""Corpus-wide shingle and seed counts that shuffle only a few bytes per key.

One row per occurrence would be many times the size of the text. Instead, texts are partitioned into
bounded-size shards, and tasks exchange messages: rows whose binary columns hold packed arrays.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length, pmod, xxhash64

from pitchdex.llm.arrays import (
    to_binary_array,
    get_binary_buffers,
    dense_ids,
    run_offsets,
)
from pitchdex.llm.results import ROW_KEY, select_keyed_texts
from pitchdex.operators.joins import get_shuffle_partitions

SHARD_BYTES = 6 << 20
_RAW_DEFLATE_WBITS = -15

CountLookup = Callable[[np.ndarray], np.ndarray]
Ragged = tuple[np.ndarray, np.ndarray]


def pack_messages(buckets: np.ndarray, **fields: np.ndarray | Ragged) -> pa.Table:
    """Pack each run of equal `buckets` into a message. Fields hold one value or row per record."""
    boundaries = run_offsets(buckets)
    columns = {"bucket": pa.array(buckets[boundaries[:-1]].astype(np.int32))}
    for name, field in fields.items():
        if isinstance(field, tuple):
            values, offsets = field
            columns[name] = to_binary_array(values, offsets[boundaries])
        else:
            columns[name] = to_binary_array(field, boundaries)
    return pa.table(columns)


def with_sender(messages: pa.Table, shard: pa.Table) -> pa.Table:
    """Add the shard ID as a `sender` column so that replies can be routed back."""
    return messages.append_column("sender", pa.repeat(shard["shard"][0], len(messages)))


def unpack_field(messages: pa.Table, field: str, dtype) -> np.ndarray:
    """Unpack one field of all messages into a flat array."""
    return np.frombuffer(get_binary_buffers(messages[field])[0], dtype)


def compress_fields(messages: pa.Table, *fields: str) -> pa.Table:
    """Huffman-encode the given fields. The shuffle codec is less effective on text fragments."""

    def deflate(value: bytes) -> bytes:
        compressor = zlib.compressobj(
            wbits=_RAW_DEFLATE_WBITS, strategy=zlib.Z_HUFFMAN_ONLY
        )
        return compressor.compress(value) + compressor.flush()

    for field in fields:
        column = pa.array(map(deflate, messages[field].to_pylist()), pa.binary())
        messages = messages.set_column(
            messages.column_names.index(field), field, column
        )
    return messages


def decompress_fields(messages: pa.Table, *fields: str) -> pa.Table:
    """Decompress fields encoded by `compress_fields`."""
    for field in fields:
        values = [
            zlib.decompress(blob, _RAW_DEFLATE_WBITS)
            for blob in messages[field].to_pylist()
        ]
        column = pa.array(values, pa.binary())
        messages = messages.set_column(
            messages.column_names.index(field), field, column
        )
    return messages


def get_message_sizes(messages: pa.Table, field: str, dtype) -> np.ndarray:
    """Return the number of values in `field` for each message."""
    return (
        pc.binary_length(messages[field]).fill_null(0).to_numpy()
        // np.dtype(dtype).itemsize
    )


def group_by_bucket(df: DataFrame, key: str = "bucket") -> GroupedData:
    """Group by bucket ID. Unlike hash partitioning, this assigns buckets evenly to tasks."""
    return df.repartitionById(get_shuffle_partitions(df.sparkSession), key).groupBy(key)


def hash_to_bucket(hashes: np.ndarray, n_buckets: int) -> np.ndarray:
    """Map 64-bit hashes uniformly to buckets using their upper 32 bits."""
    return ((hashes >> np.uint64(32)) * np.uint64(n_buckets)) >> np.uint64(32)


def _truncate_keys(keys: np.ndarray, n_buckets: int) -> np.ndarray:
    """Keep the lower 32 bits of each key and replace the upper 32 with its bucket ID."""
    return hash_to_bucket(keys, n_buckets) << np.uint64(32) | keys.astype(np.uint32)


def _deduplicate_shard(shard: pa.Table) -> pa.Table:
    """Sort by `ROW_KEY` for a deterministic order and deduplicate, counting rows in `n_rows`."""
    order = pc.sort_indices(shard, [(name, "ascending") for name in ROW_KEY]).to_numpy()
    doc_ids = shard["doc_id"]
    keys = (doc_ids.is_null(), doc_ids.fill_null(0), shard["text_hash"])
    boundaries = run_offsets(*(key.to_numpy()[order] for key in keys))
    return shard.take(order[boundaries[:-1]]).append_column(
        "n_rows", pa.array(np.diff(boundaries))
    )


def _aggregate_bucket_counts(tallies: pa.Table) -> pa.Table:
    """Sum a bucket's partial counts and reply to each sender with its non-unique keys' totals."""
    keys = unpack_field(tallies, "keys", np.uint32)
    key_ids = dense_ids(keys)
    totals = np.bincount(key_ids, unpack_field(tallies, "counts", np.uint32))[key_ids]
    senders = np.repeat(
        tallies["sender"].to_numpy(), get_message_sizes(tallies, "keys", np.uint32)
    )
    is_repeated = totals > 1
    bucket_prefix = np.uint64(tallies["bucket"][0].as_py() << 32)
    return pack_messages(
        senders[is_repeated],
        keys=keys[is_repeated].astype(np.uint64) | bucket_prefix,
        counts=np.minimum(totals[is_repeated], np.iinfo(np.uint32).max).astype(
            np.uint32
        ),
    )


class Shards:
    """The texts of `docs` in shards of about `SHARD_BYTES`, hashed by row key to spread duplicates.

    Callbacks receive a shard as a table (doc_id, text_hash, text, shard, n_rows), sorted by ID. All
    passes within one query reuse the same shuffle of the texts.
    """

    def __init__(self, docs: DataFrame):
        n_bytes = docs.agg(F.sum(octet_length("text") + 64)).first()[0] or 1
        n_tasks = get_shuffle_partitions(docs.sparkSession)
        self.count = n_tasks * math.ceil(n_bytes / SHARD_BYTES / n_tasks)
        shard_id = pmod(xxhash64(*ROW_KEY), lit(self.count)).cast("int")
        self._groups = group_by_bucket(
            select_keyed_texts(docs).withColumn("shard", shard_id), "shard"
        )

    def with_replies(
        self,
        replies: DataFrame,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Apply `func` to each shard and the messages addressed to it."""
        cogrouped = self._groups.cogroup(group_by_bucket(replies))
        return cogrouped.applyInArrow(
            lambda shard, messages: func(_deduplicate_shard(shard), messages), schema
        )

    def with_counts(
        self,
        extract_keys: Callable[[pa.Table], np.ndarray],
        func: Callable[[pa.Table, CountLookup], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Count 64-bit keys across all shards, then apply `func` to each shard and a count lookup.

        The lookup returns corpus-wide counts for the shard's keys, as given by `extract_keys`. Keys
        are truncated for the shuffle, so rare collisions can inflate a count. Counts are never too
        low and are consistent across shards. Each shard pre-aggregates its keys, so frequent keys
        don't cause skew.
        """
        n_buckets = self.count

        def count_shard_keys(shard: pa.Table) -> pa.Table:
            keys = _truncate_keys(extract_keys(_deduplicate_shard(shard)), n_buckets)
            keys, counts = np.unique(keys, return_counts=True)
            fields = {
                "keys": keys.astype(np.uint32),
                "counts": counts.astype(np.uint32),
            }
            return with_sender(pack_messages(keys >> np.uint64(32), **fields), shard)

        def apply_with_lookup(shard: pa.Table, replies: pa.Table) -> pa.Table:
            repeated_keys = pa.array(unpack_field(replies, "keys", np.uint64))
            counts = np.append(unpack_field(replies, "counts", np.uint32), np.uint32(1))

            def lookup_counts(keys: np.ndarray) -> np.ndarray:
                indices = pc.index_in(_truncate_keys(keys, n_buckets), repeated_keys)
                return counts[indices.fill_null(len(repeated_keys)).to_numpy()]

            return func(shard, lookup_counts)

        message_schema = "bucket int, keys binary, counts binary"
        partial_counts = self._groups.applyInArrow(
            count_shard_keys, f"{message_schema}, sender int"
        )
        totals = group_by_bucket(partial_counts).applyInArrow(
            _aggregate_bucket_counts, message_schema
        )
        return self.with_replies(totals, apply_with_lookup, schema)
