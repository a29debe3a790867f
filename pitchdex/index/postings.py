"""Inverted index construction.

Postings are partitioned by document, not by term. Building them needs no shuffle, frequent terms
don't cause skew, and deleting a document touches one file. Each file is sorted by term, so searches
can skip most of it using Parquet's min/max statistics.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    col,
    count,
    posexplode,
    size,
    when,
)

from pitchdex.functions.analysis import (
    STOP_WORDS,
    group_positions_by_term,
    terms_by_position,
    token_slots,
)
from pitchdex.functions.stemming import stem_words
from pitchdex.index.documents import URL, document_fields
from pitchdex.sources.scratch import MaterializedTable, materialize, measure

TERM_KEY = ("field", "term")


@dataclass(frozen=True)
class Index:
    """The four tables of an inverted index."""

    docs: DataFrame
    postings: DataFrame  # field, term, doc_id, tf, positions, dl, is_first
    term_stats: DataFrame  # field, term, df, total_tf
    field_stats: DataFrame  # field, n_docs, sum_dl

    @cached_property
    def measured_field_stats(self) -> MaterializedTable:
        """Field statistics with size metrics, materialized once and reused across joins."""
        return measure(self.field_stats)

    def ready(self) -> Index:
        """Materialize the field statistics now so they outlive later `temporary_tables` blocks."""
        _ = self.measured_field_stats
        return self

    def with_written_terms(self) -> Index:
        """Return a copy with materialized term statistics, for searches that reuse them."""
        return replace(self, term_stats=materialize(self.term_stats))

    @staticmethod
    def over(docs: DataFrame, postings: DataFrame) -> Index:
        """Create an index from documents and postings, with lazily computed statistics."""
        return Index(
            docs, postings, compute_term_stats(postings), compute_field_stats(postings)
        )


def analyze_field(field: Column, text: Column) -> Column:
    """Return the text's terms by position. The URL field is indexed as a single term."""
    return when(field == URL, array(text)).otherwise(terms_by_position(text))


def tokenize(fields: DataFrame, stop_words: Sequence[str] = STOP_WORDS) -> DataFrame:
    """Return (doc_id, field, pos, token) for the non-URL fields from `document_fields`."""
    tokens = posexplode(token_slots(col("value"), stop_words)).alias("pos", "token")
    text_fields = fields.where((col("field") != URL) & (col("value") != ""))
    return text_fields.select("doc_id", "field", tokens).where(col("token") != "")


def stem_vocabulary(tokens: DataFrame) -> DataFrame:
    """Stem each distinct token and return (token, term, n_occurrences)."""
    token_counts = tokens.groupBy("token").agg(count("*").alias("n_occurrences"))
    return token_counts.select(
        "token", stem_words(col("token")).alias("term"), "n_occurrences"
    )


def build_postings(fields: DataFrame) -> DataFrame:
    """Build one posting per field, term and document from `document_fields` output.

    `dl` is the number of terms in the document's field. `is_first` flags one posting per document
    and field, so that documents can be counted without a distinct.
    """
    positional_terms = analyze_field(col("field"), col("value"))
    analyzed = fields.where(col("value") != "").select(
        "doc_id", "field", positional_terms.alias("slots")
    )
    postings = analyzed.withColumn("dl", size(array_remove("slots", ""))).select(
        "doc_id",
        "field",
        "dl",
        posexplode(group_positions_by_term(col("slots"))).alias("i", "posting"),
    )
    return postings.select(
        "field",
        "posting.term",
        "doc_id",
        size("posting.positions").alias("tf"),
        "posting.positions",
        "dl",
        (col("i") == 0).alias("is_first"),
    )


def compute_term_stats(postings: DataFrame, sign: int = 1) -> DataFrame:
    """Compute document frequency and total term frequency. Use `sign=-1` for removed postings."""
    return postings.groupBy(*TERM_KEY).agg(
        (count("*") * sign).alias("df"), (F.sum("tf") * sign).alias("total_tf")
    )


def compute_field_stats(postings: DataFrame, sign: int = 1) -> DataFrame:
    """Count the documents with at least one term and the total term occurrences per field."""
    return (
        postings.where("is_first")
        .groupBy("field")
        .agg((count("*") * sign).alias("n_docs"), (F.sum("dl") * sign).alias("sum_dl"))
    )


def build_temporary_index(
    docs: DataFrame, fields: Sequence[str] | None = None, positions: bool = True
) -> Index:
    """Index all or selected fields into a scratch table. Only phrase queries need `positions`."""
    postings = build_postings(document_fields(docs, fields))
    return Index.over(
        docs, materialize(postings if positions else postings.drop("positions"))
    )
