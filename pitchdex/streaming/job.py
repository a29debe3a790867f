"""Base class and helpers for streaming jobs. Each micro-batch produces exactly one store commit.

Arbitrarily late rows must still be processed, which rules out watermarks, and without a watermark
Spark's streaming state would grow unbounded on the executors. State is therefore kept in the stored
tables themselves. Each batch appends a small delta and never modifies existing data.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from pitchdex.sources.scratch import measure, temporary_tables
from pitchdex.sources.store import Draft, Store


class StreamJob(ABC):
    """A job that incrementally updates a store from a stream, checkpointing in the store folder."""

    def __init__(self, store: Store):
        self.store = store

    @abstractmethod
    def apply(self, batch_df: DataFrame, draft: Draft) -> None:
        """Write one micro-batch's changes to the draft."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output table as of the last committed batch."""

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply stateless transformations to the stream. Multi-input jobs union streams here."""
        return stream_df

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Commit a batch idempotently, skipping it if it was already committed before a restart."""
        draft = self.store.draft()
        if batch_id > draft.marks.get("batch_id", -1):
            with temporary_tables():
                self.apply(batch_df, draft)
            draft.commit(batch_id=batch_id)

    def start(self, *streams: DataFrame, **trigger: Any) -> StreamingQuery:
        """Start or resume the query. The default `availableNow` trigger stops it once caught up."""
        return (
            self.prepare(*streams)
            .writeStream.foreachBatch(self.process)
            .option("checkpointLocation", f"{self.store.path}/_stream")
            .trigger(**(trigger or {"availableNow": True}))
            .start()
        )


def deduplicate_batch(
    batch_df: DataFrame, key: str, draft: Draft, state_table: str
) -> DataFrame:
    """Deduplicate the batch by `key` and drop keys already present in `state_table`.

    Keys increase in arrival order, so filtering on the batch's key range skips most of the table.
    """
    deduped = measure(batch_df.dropDuplicates([key]), low=F.min(key), high=F.max(key))
    if state_table not in draft.tables:
        return deduped.df
    in_range = col(key).between(deduped.metrics["low"], deduped.metrics["high"])
    return deduped.df.join(
        draft.read(state_table).where(in_range).select(key), key, "left_anti"
    )
