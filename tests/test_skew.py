"""Test that skew-aware joins and running aggregates match native Spark and distribute hot keys."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    last,
    lit,
    spark_partition_id,
    when,
)

from pitchdex.operators.joins import skew_aware_join
from pitchdex.operators.ordering import number_rows, top_k, with_preceding_aggregates
from tests.helpers import assert_same_rows, get_executed_plan, collect_rows


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which half of the rows have key 0 and a sixth have a null key."""
    key_expr = "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 3 > 0 THEN id % 101 END AS key"
    return spark.range(4000).selectExpr(
        "id", key_expr, "nullif(hash(id) % 4, 0) AS value"
    )


def largest_partition_fraction(df):
    partition_sizes = [n for _, n in df.groupBy(spark_partition_id()).count().collect()]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_native_join(spark, as_if_huge, skewed, how):
    lookup = spark.range(120).selectExpr("id % 60 AS key", "id AS other")
    joined = skew_aware_join(skewed, lookup, "key", how)
    assert_same_rows(
        collect_rows(joined), collect_rows(skewed.join(lookup, "key", how))
    )


def test_hot_key_is_salted_on_either_join_side(spark, as_if_huge, skewed):
    lookup = spark.range(101).toDF("key")
    assert largest_partition_fraction(skewed.join(lookup, "key")) > 0.5
    assert largest_partition_fraction(skew_aware_join(skewed, lookup, "key")) < 0.3
    assert largest_partition_fraction(skew_aware_join(lookup, skewed, "key")) < 0.3


def test_precomputed_counts_detect_hot_key_without_scanning_input(
    spark, as_if_huge, skewed
):
    lookup = spark.range(101).toDF("key")
    counts = skewed.groupBy("key").count()
    assert (
        largest_partition_fraction(
            skew_aware_join(skewed, lookup, "key", counts=counts)
        )
        < 0.3
    )
    skew_aware_join(
        skewed.where("assert_true(id < 0) IS NULL"), lookup, "key", counts=counts
    )


def test_small_table_is_broadcast(spark, skewed):
    plan = get_executed_plan(skew_aware_join(skewed, spark.range(5).toDF("key"), "key"))
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_top_k_applies_partial_limit_before_shuffle(skewed):
    assert "row_number(), 3, Partial" in get_executed_plan(
        top_k(skewed, ["key"], ["id"], 3)
    )


@pytest.mark.parametrize("keys", [[], ["key"]])
def test_preceding_aggregates_match_window_functions(as_if_huge, skewed, keys):
    value = col("value")
    sparse_value = when(col("id") == 6, "once")
    actual = with_preceding_aggregates(
        skewed, keys, ["id"], {"total": value}, {"last": value, "rare": sparse_value}
    )
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected = skewed.select(
        "id",
        coalesce(F.sum(value).over(preceding_window), lit(0)).alias("total"),
        last(value, True).over(preceding_window).alias("last"),
        last(sparse_value, True).over(preceding_window).alias("rare"),
    )
    assert_same_rows(
        collect_rows(actual.select(expected.columns)), collect_rows(expected)
    )


def test_rows_are_numbered_across_range_partitions(as_if_huge, skewed):
    numbered = number_rows(skewed, [desc("id")], "number", start=10)
    assert sorted(collect_rows(numbered.select("id", "number"))) == [
        (n, 4009 - n) for n in range(4000)
    ]
