"""Ranking, row numbering and running aggregates that avoid shuffling a whole group to one task."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    expr,
    last,
    lit,
    max_by,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from pitchdex.sources.scratch import materialize

Columns = Sequence[str | Column]


def top_k(
    df: DataFrame, keys: Columns, order_by: Columns, k: int, rank_col: str = "rank"
) -> DataFrame:
    """Return the first `k` rows per key, with their 1-based rank.

    Spark applies the limit in every task before the shuffle, so even a hot key shuffles only `k`
    rows per task.
    """
    ranked = df.withColumn(
        rank_col, row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.where(col(rank_col) <= k)


def first_per_key(df: DataFrame, keys: Columns, order_by: Columns) -> DataFrame:
    """Return the first row per key."""
    return top_k(df, keys, order_by, 1, "_rank").drop("_rank")


def number_rows(
    df: DataFrame, order_by: Columns, output_col: str, start: int = 1
) -> DataFrame:
    """Assign consecutive row numbers in the given order.

    Rows are range-partitioned, then sorted and numbered within each partition. Only per-partition
    statistics are collected, to offset each partition by the row count of those before it.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    local_ids = {
        "_slice": spark_partition_id(),
        output_col: monotonically_increasing_id(),
    }
    numbered = materialize(sorted_df.withColumns(local_ids))
    partition_stats = sorted(
        numbered.groupBy("_slice").agg(F.min(output_col), count("*")).collect()
    )
    starts = accumulate((size for _, _, size in partition_stats), initial=start)
    offsets = {
        part_id: part_start - min_id
        for (part_id, min_id, _), part_start in zip(partition_stats, starts)
    }
    offsets_sql = ", ".join(
        f"{offsets.get(part_id, 0)}L" for part_id in range(max(offsets, default=0) + 1)
    )
    return numbered.withColumn(
        output_col, col(output_col) + expr(f"array({offsets_sql})[_slice]")
    ).drop("_slice")


def _preceding_window_exprs(
    keys: Sequence[str],
    order_by: Sequence[str],
    sums: Iterable[str],
    lasts: Iterable[str],
) -> dict[str, Column]:
    """Build window expressions for the sum or last non-null value over the preceding rows."""
    window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    totals = {name: coalesce(F.sum(name).over(window), lit(0)) for name in sums}
    return totals | {name: last(name, ignorenulls=True).over(window) for name in lasts}


def _compute_partition_offsets(
    partitioned: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    sums: Iterable[str],
    lasts: Iterable[str],
) -> DataFrame:
    """Return (_part, _carry): each key's aggregates over preceding partitions, if it is in any."""

    def last_non_null(name: str) -> Column:
        return max_by(name, when(col(name).isNotNull(), struct(*order_by))).alias(name)

    partial_aggs = partitioned.groupBy(*keys, "_slice").agg(
        count("*").alias("_n"),
        *(F.sum(name).alias(name) for name in sums),
        *map(last_non_null, lasts),
    )
    offsets = partial_aggs.withColumns(
        _preceding_window_exprs(keys, ["_slice"], ["_n", *sums], lasts)
    ).where("_n > 0")
    return offsets.select(
        struct(*keys, "_slice").alias("_part"), struct(*sums, *lasts).alias("_carry")
    )


def with_preceding_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    sums: Mapping[str, Column] | None = None,
    lasts: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add aggregates over the preceding rows with the same key, sorted ascending by `order_by`.

    Each of `sums` becomes a total over the preceding rows, 0 for the first. Each of `lasts` becomes
    the last preceding non-null value. Without keys the whole table is one group.

    A plain window would send all of a key's rows to one task. Instead, the table is evenly
    range-partitioned by (keys, order_by), regardless of skew. The window runs within a partition,
    and keys that span partitions are combined with their aggregates from the preceding ones. At
    most one key crosses each boundary, so there are fewer rows to broadcast than partitions.
    """
    if not keys:
        single_group = df.withColumn("_all", lit(True))
        return with_preceding_aggregates(
            single_group, ["_all"], order_by, sums, lasts
        ).drop("_all")
    sums, lasts = sums or {}, lasts or {}
    partitioned = materialize(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "_slice", spark_partition_id()
        )
    ).withColumns({**sums, **lasts})
    local_aggs = partitioned.withColumns(
        _preceding_window_exprs([*keys, "_slice"], order_by, sums, lasts)
    )
    offsets = broadcast(
        _compute_partition_offsets(partitioned, keys, order_by, sums, lasts)
    )
    offset = col("_carry")
    return (
        local_aggs.join(offsets, struct(*keys, "_slice") == col("_part"), "left")
        .withColumns(
            {name: col(name) + coalesce(offset[name], lit(0)) for name in sums}
        )
        .withColumns({name: coalesce(name, offset[name]) for name in lasts})
        .drop("_slice", "_part", "_carry")
    )
