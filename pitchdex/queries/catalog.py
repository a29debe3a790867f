"""Lookup of built-in queries by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from pitchdex.queries import (
    crawl,
    documents,
    end_to_end,
    facts,
    files,
    indexing,
    insights,
    learning,
    pages,
    search,
    streams,
    wiki,
)

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return the public functions defined in the query modules, keyed by name."""
    modules = (files, pages, crawl, wiki, facts, documents, indexing, search, insights)
    return {
        name: function
        for module in (*modules, learning, streams, end_to_end)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
