"""Streaming jobs that process new documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from pitchdex.index.documents import to_documents, document_fields
from pitchdex.index.postings import TERM_KEY, Index, build_postings
from pitchdex.index.store import read_index, write_documents
from pitchdex.operators.joins import skew_aware_join
from pitchdex.search.phrases import (
    measure_phrases,
    compute_phrase_frequencies,
    build_phrase_terms,
)
from pitchdex.sources.scratch import materialize
from pitchdex.sources.store import Draft, Store
from pitchdex.streaming.job import StreamJob


class LiveIndex(StreamJob):
    """Indexes documents as they arrive. The store uses the standard `IndexStore` layout."""

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return to_documents(stream_df)

    def apply(self, batch_df: DataFrame, draft: Draft) -> None:
        write_documents(draft, batch_df)

    def index(self) -> Index:
        """Return the index as of the last committed batch."""
        return read_index(self.store.latest())

    def result(self) -> DataFrame:
        """Return the term statistics, including the time each term was first added."""
        index = self.index()
        first_added_times = (
            index.postings.join(index.docs.select("doc_id", "added_at"), "doc_id")
            .groupBy(*TERM_KEY)
            .agg(F.min("added_at").alias("first_added_at"))
        )
        return index.term_stats.join(first_added_times, list(TERM_KEY))


class PhraseAlerts(StreamJob):
    """Appends an alert whenever a new document matches a monitored phrase clause."""

    def __init__(self, store: Store, clauses: DataFrame):
        super().__init__(store)
        self.terms = measure_phrases(build_phrase_terms(clauses))

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return to_documents(stream_df)

    def _watched(self, df: DataFrame, *join_keys: str) -> DataFrame:
        monitored_keys = self.terms.narrow(
            lambda terms: terms.select(*join_keys).distinct()
        )
        return skew_aware_join(df, monitored_keys, join_keys, "left_semi")

    def apply(self, batch_df: DataFrame, draft: Draft) -> None:
        postings = build_postings(self._watched(document_fields(batch_df), "field"))
        batch_index = Index.over(
            batch_df, materialize(self._watched(postings, *TERM_KEY))
        )
        matches = compute_phrase_frequencies(batch_index, self.terms)
        alerts = matches.join(
            batch_df.select("doc_id", "url", "added_at"), "doc_id"
        ).select(
            "clause_id",
            "doc_id",
            "url",
            "added_at",
            col("tf").cast("int").alias("n_occurrences"),
        )
        draft.append("alerts", alerts)

    def result(self) -> DataFrame:
        return self.store.latest().read("alerts")
