"""Joins that handle skewed keys by broadcasting or salting."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    ceil,
    coalesce,
    collect_set,
    count_if,
    explode_outer,
    greatest,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import AtomicType

from pitchdex.sources.scratch import MaterializedTable, materialize, measure

_MAX_PUSHDOWN_VALUES = 256
# Salt buckets are hash-partitioned, so several small ones per task balance better than one large one.
_SALT_BUCKETS_PER_TASK = 4


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def measure_with_pushdown_filter(
    df: DataFrame, *columns: str
) -> tuple[MaterializedTable, Column]:
    """Measure `df` and build a pushdown filter so Parquet scans can skip rows that can't join it.

    The filter has an IN predicate for each low-cardinality column in `columns`, regardless of the
    table's row count.
    """
    aggs = {"n": approx_count_distinct, "min": F.min, "max": F.max}
    table = measure(
        df,
        **{f"{stat}_{col}": agg(col) for col in columns for stat, agg in aggs.items()},
    )
    stats = table.metrics
    values = {
        col: [stats[f"min_{col}"]]
        for col in columns
        if stats[f"n_{col}"] <= _MAX_PUSHDOWN_VALUES
    }
    if non_constant_cols := [
        col for col in values if stats[f"min_{col}"] != stats[f"max_{col}"]
    ]:
        source_df = table.df.coalesce(1) if table.is_small else table.df
        values.update(
            zip(
                non_constant_cols,
                source_df.agg(*map(collect_set, non_constant_cols)).first(),
            )
        )
    predicates = (
        F.col(col).isin(sorted(col_values)) for col, col_values in values.items()
    )
    return table, reduce(and_, predicates, lit(True))


def skew_aware_join(
    left: DataFrame,
    right: DataFrame | MaterializedTable,
    on: str | Sequence[str],
    how: str = "inner",
    costly: bool = False,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Run an inner, left, semi or anti join without concentrating a hot key in one task.

    `right`, the side expected to be smaller, is materialized and measured first. If it fits the
    broadcast threshold, it is broadcast and `left` isn't shuffled. Otherwise, hot keys are salted.
    Detecting them takes an extra scan of the join keys of `left`, so set `costly` to materialize
    `left` first when its keys are expensive to compute. Pass `counts`, a table of the keys and
    their row counts, to skip that scan.
    """
    keys = [on] if isinstance(on, str) else list(on)
    right = right if isinstance(right, MaterializedTable) else measure(right)
    if right.is_small:
        return left.join(broadcast(right.df), keys, how)
    return salted_join(
        materialize(left) if costly else left, right.df, keys, how, counts
    )


def _find_hot_keys(
    counts: DataFrame, right: DataFrame, keys: list[str], how: str
) -> DataFrame | None:
    """Return the keys whose join load exceeds one salt bucket and the buckets each needs, or None.

    The total bucket count depends only on the shuffle partition count, which bounds the result size.
    """
    both_sides = counts.union(right.select(*keys, lit(0))).toDF(*keys, "_n_left")
    n_left = F.sum("_n_left")
    n_right = count_if(F.col("_n_left") == 0)
    n_pairs = n_left.cast("double") * (n_right if how in ("inner", "left") else 0)
    key_loads = measure(
        both_sides.groupBy(*keys).agg(
            greatest(n_pairs, n_left, n_right).alias("_load"),
            ((n_left >= n_right) | lit(how != "inner")).alias("_split_left"),
        ),
        total=F.sum("_load"),
        greatest=F.max("_load"),
    )
    n_buckets = _SALT_BUCKETS_PER_TASK * get_shuffle_partitions(right.sparkSession)
    target_load = max((key_loads.metrics["total"] or 0) / n_buckets, 1)
    if (key_loads.metrics["greatest"] or 0) <= target_load:
        return None
    return key_loads.df.where(F.col("_load") > target_load).select(
        struct(*keys).alias("_key"),
        "_split_left",
        ceil(F.col("_load") / target_load).alias("_shares"),
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    how: str,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Run a shuffle join that splits each hot key's larger side across several salt buckets.

    Non-inner joins always split the left side. Only that key's rows on the other side are
    replicated to each bucket. Other keys add no overhead, and the result equals the unsalted join.
    """
    hot_keys = _find_hot_keys(
        left.select(*keys, lit(1)) if counts is None else counts, right, keys, how
    )
    if hot_keys is None:
        return left.join(right, keys, how)

    def add_salt(df: DataFrame, is_split: Column) -> DataFrame:
        # A hot key's row matches once on the split side, and once per bucket on the replicated side.
        replica_ids = when(~is_split, sequence(lit(0), F.col("_shares") - 1))
        salt_lookup = broadcast(
            hot_keys.withColumn("_copy", explode_outer(replica_ids))
        )
        atomic_cols = [
            field.name for field in df.schema if isinstance(field.dataType, AtomicType)
        ]
        salt = coalesce("_copy", pmod(xxhash64(*atomic_cols), "_shares"), lit(0))
        joined = df.join(salt_lookup, struct(*keys) == F.col("_key"), "left")
        return joined.select(*df.columns, salt.alias("_salt"))

    split_left = F.col("_split_left")
    joined = add_salt(left, split_left).join(
        add_salt(right, ~split_left), [*keys, "_salt"], how
    )
    return joined.drop("_salt")
