"""Partition the pairwise comparisons within arbitrarily large groups into bounded-size tasks.

Each member has a `settled` bitmask. A pair whose masks share a set bit is resolved and can be
skipped: it is either compared elsewhere or its result is already known. Each step that splits a
group shifts two more bits into the mask.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    explode,
    flatten,
    greatest,
    least,
    lit,
    map_from_entries,
    map_keys,
    pmod,
    sequence,
    shiftleft,
    struct,
    transform,
    when,
    xxhash64,
)

from pitchdex.operators.joins import skew_aware_join

_ROWS_PER_BATCH = 256


def assign_tiles(members: DataFrame, capacity: int) -> DataFrame:
    """Assign (group, node, weight, settled) rows to tiles, returning (tile, node, settled).

    Each group is partitioned by the lowest two mask bits, then hashed into blocks with a total
    weight of about `capacity`. A tile covers one or two blocks and is created only if they contain
    an unresolved pair. Each such pair remains unresolved in exactly one tile.
    """
    members = members.withColumn("kind", col("settled").bitwiseAND(3))
    n_blocks = least(count("*"), ceil(F.sum("weight") / capacity))
    block_counts = (
        members.groupBy("group", "kind")
        .agg(n_blocks.alias("n"))
        .groupBy("group")
        .agg(map_from_entries(collect_list(struct("kind", "n"))).alias("blocks"))
    )
    kind, blocks, own_block, other_block = map(col, ("kind", "blocks", "own", "other"))
    unresolved_kinds = F.filter(map_keys(blocks), lambda k: k.bitwiseAND(kind) == 0)
    candidate_blocks = transform(
        unresolved_kinds, lambda k: sequence(k, 4 * blocks[k] - 1, lit(4))
    )
    side_bits = (
        when(own_block < other_block, 1).when(own_block > other_block, 2).otherwise(0)
    )
    return (
        skew_aware_join(members, block_counts, "group")
        .withColumn("own", 4 * pmod(xxhash64("node"), blocks[kind]) + kind)
        .withColumn("other", explode(flatten(candidate_blocks)))
        .select(
            xxhash64(
                "group", least(own_block, other_block), greatest(own_block, other_block)
            ).alias("tile"),
            "node",
            shiftleft("settled", 2).bitwiseOR(side_bits).alias("settled"),
        )
    )


def iter_unresolved_pairs(
    masks: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (rows, columns, pair mask) batches that select each unresolved pair exactly once."""
    for mask in np.unique(masks):
        same_mask = np.flatnonzero(masks == mask)
        disjoint = np.flatnonzero((masks & mask == 0) & (masks > mask))
        for start in range(0, len(same_mask), _ROWS_PER_BATCH):
            rows = same_mask[start : start + _ROWS_PER_BATCH]
            columns = (
                disjoint if mask else np.concatenate([same_mask[start + 1 :], disjoint])
            )
            if len(columns):
                yield rows, columns, (rows[:, None] < columns) | (
                    masks[columns] != mask
                )
