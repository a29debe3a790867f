"""Helpers to evaluate an expensive expression once, as the optimizer would inline it at each use."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode, transform


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once no matter how often `body` references it."""
    return transform(array(value), lambda bound: body(bound))[0]


def with_pushdown_barrier(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column like `withColumn`, using a generator to block pushdown of filters on it."""
    return df.withColumn(name, explode(array(value)))
