"""Materialize the results of corpus-wide jobs and join them back to the documents."""

from __future__ import annotations

from collections.abc import Callable
from contextvars import copy_context

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    concat,
    length,
    lit,
    size,
    when,
    xxhash64,
    zip_with,
)

from pitchdex.functions.binding import let
from pitchdex.sources.scratch import MaterializedTable, measure, temporary_tables

SPANS_SCHEMA = "array<struct<start: int, end: int>>"
# Composite key that identifies a row even when ids repeat. Rows with equal keys get the same results.
ROW_KEY = ("doc_id", "text_hash")

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def materialize_job(
    spark: SparkSession, job: Callable[[], DataFrame]
) -> MaterializedTable:
    """Run a multi-step job and keep only its final result, as a table in the shared directory.

    Each step writes a table, so its shuffle files are cleaned up immediately. Peak disk usage is
    therefore that of the largest step rather than the sum of all steps.
    """
    outer_context = copy_context()
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        with temporary_tables():
            return outer_context.run(measure, job())
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)


def select_keyed_texts(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select (doc_id, text_hash, text) and `extra_cols`, dropping all other columns."""
    doc_id = col("doc_id").cast("long").alias("doc_id")
    return docs.select(doc_id, xxhash64("text").alias("text_hash"), "text", *extra_cols)


def join_results(
    docs: DataFrame, results: MaterializedTable, how: str = "left"
) -> DataFrame:
    """Join `docs` to a table with at most one row per `ROW_KEY`, adding its non-key columns."""
    results_df = results.join_side
    added_cols = [name for name in results_df.columns if name not in ROW_KEY]
    docs = docs.drop(*added_cols)
    same_id = docs["doc_id"].eqNullSafe(results_df["doc_id"])
    joined = docs.join(
        results_df, same_id & (xxhash64(docs["text"]) == results_df["text_hash"]), how
    )
    return joined.drop(*(results_df[name] for name in ROW_KEY))


def with_struct_fields(
    df: DataFrame, struct_col: Column, *field_names: str
) -> DataFrame:
    """Add struct fields as columns. If the struct comes from a Python UDF, Spark evaluates it once."""
    return df.withColumns({name: struct_col[name] for name in field_names})


def remove_spans(docs: DataFrame, spans: MaterializedTable) -> DataFrame:
    """Remove the sorted, non-overlapping byte ranges in `removed` from each document's `text`.

    Adds `removed`, with offsets into the original text, and `n_removed`, the number of bytes removed.
    """
    empty_spans = array().cast(SPANS_SCHEMA)
    removed = col("removed")
    docs_with_spans = join_results(docs, spans).withColumn(
        "removed", coalesce(removed, empty_spans)
    )

    def build_remaining_text(text_bytes: Column) -> Column:
        starts = concat(array(lit(0)), removed["end"])
        ends = concat(removed["start"], array(length(text_bytes)))
        segments = zip_with(
            starts,
            ends,
            lambda start, end: text_bytes.substr(start + 1, end - start).cast("string"),
        )
        return array_join(segments, "")

    text, zero = col("text"), lit(0).cast("long")
    return docs_with_spans.withColumns(
        {
            "text": when(size(removed) == 0, text).otherwise(
                let(text.cast("binary"), build_remaining_text)
            ),
            "n_removed": aggregate(
                removed, zero, lambda acc, span: acc + span["end"] - span["start"]
            ),
        }
    )
