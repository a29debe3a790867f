"""Breadth-first search using iterative joins, one level at a time."""

from __future__ import annotations

from collections.abc import Callable
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from pitchdex.sources.scratch import MaterializedTable, measure

_MAX_UNION_PARTS = 24


def breadth_first_search(
    start: DataFrame, key: str, expand: Callable[[MaterializedTable], DataFrame | None]
) -> DataFrame:
    """Return all rows reachable from `start`, with each key's minimum depth in the `wave` column.

    `expand` returns a frontier's successors, one row per key and with the columns of `start`, or
    None to stop early. Each frontier is materialized, so query plans don't grow with depth.
    """
    frontier = visited = measure(start.withColumn("wave", lit(0)))
    for depth in count(1):
        successors = expand(frontier) if frontier.n_rows else None
        if successors is None:
            break
        visited_keys = visited.narrow(lambda df: df.select(key))
        unvisited = successors.join(visited_keys.join_side, key, "left_anti")
        frontier = measure(unvisited.select(*start.columns, lit(depth).alias("wave")))
        visited = visited.union(frontier)
        if len(visited.paths) > _MAX_UNION_PARTS:
            visited = measure(visited.df)
    return visited.df
