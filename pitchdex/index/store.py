"""A persistent index, updated incrementally through atomic commits.

Updates never rewrite the whole index. New documents are appended as files, statistics are stored as
signed deltas that are summed on read, and deletions are recorded as tombstones applied on read.
"""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    first,
    isnull,
    lit,
    monotonically_increasing_id,
    sha2,
    unhex,
    when,
)

from pitchdex.index.documents import document_fields
from pitchdex.index.postings import (
    TERM_KEY,
    Index,
    build_postings,
    compute_field_stats,
    compute_term_stats,
)
from pitchdex.operators.joins import skew_aware_join
from pitchdex.operators.ordering import Columns, first_per_key, number_rows
from pitchdex.parallel import repartition_small_input, run_concurrently
from pitchdex.sources.filesystem import input_bytes
from pitchdex.sources.scratch import materialize, measure, temporary_tables
from pitchdex.sources.store import Draft, Snapshot, Store


def _sort_by_term(rows: DataFrame) -> DataFrame:
    return rows.sortWithinPartitions("term", "field")


def _sum_term_stats(increments: DataFrame) -> DataFrame:
    totals = increments.groupBy(*TERM_KEY).agg(
        F.sum("df").alias("df"), F.sum("total_tf").alias("total_tf")
    )
    return _sort_by_term(totals.where("df != 0 OR total_tf != 0"))


def _sum_field_stats(increments: DataFrame) -> DataFrame:
    totals = increments.groupBy("field").agg(
        F.sum("n_docs").alias("n_docs"), F.sum("sum_dl").alias("sum_dl")
    )
    return totals.where("n_docs != 0 OR sum_dl != 0")


def read_index(snapshot: Snapshot) -> Index:
    """Read the index as of the given snapshot."""
    return Index(
        snapshot.read("docs"),
        snapshot.read("postings"),
        snapshot.read("term_stats", _sum_term_stats),
        snapshot.read("field_stats", _sum_field_stats),
    )


def _count(draft: Draft, postings: DataFrame, sign: int) -> None:
    """Update term and field statistics for added (`sign=1`) or removed (`sign=-1`) postings."""
    run_concurrently(
        postings.sparkSession,
        lambda: draft.merge(
            "term_stats", compute_term_stats(postings, sign), _sum_term_stats
        ),
        lambda: draft.merge(
            "field_stats", compute_field_stats(postings, sign), _sum_field_stats
        ),
    )


def write_documents(draft: Draft, docs: DataFrame) -> None:
    """Write documents with their postings and statistics. Readers see them after the commit."""
    written_docs = draft.append("docs", docs)
    fields = document_fields(
        repartition_small_input(written_docs, input_bytes(written_docs))
    )
    postings = draft.append("postings", build_postings(fields), arrange=_sort_by_term)
    _count(draft, postings, +1)


def remove_documents(draft: Draft, doc_ids: DataFrame) -> None:
    """Delete documents and their postings, and subtract them from the statistics."""
    ids = measure(doc_ids.select("doc_id"))
    if not ids.n_rows:
        return

    def select_rows_to_delete(rows: DataFrame) -> DataFrame:
        return rows.join(ids.join_side, "doc_id", "left_semi")

    postings = draft.read("postings")
    run_concurrently(
        doc_ids.sparkSession,
        lambda: _count(draft, select_rows_to_delete(postings), -1),
        lambda: draft.delete("postings", "doc_id", select_rows_to_delete),
        lambda: draft.delete("docs", "doc_id", select_rows_to_delete),
    )


class IndexStore:
    """An index stored in a directory. Methods expect documents in the `to_documents` schema."""

    def __init__(self, spark: SparkSession, path: str):
        self.store = Store(spark, path)

    def open(self) -> Index:
        """Return the latest committed snapshot of the index. Later commits don't affect it."""
        return read_index(self.store.latest())

    def append(self, docs: DataFrame, **marks: Any) -> Index:
        """Append documents with preassigned, unused ids. Nothing is replaced or deduplicated."""
        draft = self.store.draft()
        write_documents(draft, docs)
        return read_index(draft.commit(**marks))

    @temporary_tables()
    def append_numbered(
        self,
        docs: DataFrame,
        order_by: Columns = (),
        gapless: bool = True,
        **marks: Any,
    ) -> Index:
        """Append documents with generated ids above the current maximum.

        Score ties are broken by id, so `order_by` makes rankings deterministic. Combined with
        `gapless`, it makes the ids deterministic too, at the cost of an extra write of the
        documents. Without `order_by`, documents aren't sorted and `gapless` is ignored.
        """
        start_id = self._next_id()
        if order_by and gapless:
            numbered = number_rows(docs, order_by, "new_id", start_id)
        else:
            partitioned = (
                docs.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
                if order_by
                else docs
            )
            numbered = partitioned.withColumn(
                "new_id", monotonically_increasing_id() + start_id
            )
        return self.append(
            numbered.withColumn("doc_id", col("new_id")).drop("new_id"), **marks
        )

    @temporary_tables()
    def append_unseen(self, docs: DataFrame) -> Index:
        """Append the first document for each URL that isn't indexed yet. Idempotent."""
        unseen = first_per_key(docs.where(col("url") != ""), ["url"], ["doc_id"])
        if self.exists():
            unseen = unseen.join(
                self.open().docs.select("url").distinct(), "url", "left_anti"
            )
        new_docs = measure(unseen.select(docs.columns))
        return (
            self.open()
            if self.exists() and not new_docs.n_rows
            else self.append(new_docs.df)
        )

    @temporary_tables()
    def upsert(self, docs: DataFrame) -> Index:
        """Upsert by URL, keeping only the latest incoming document for each. Idempotent.

        Documents without a URL are all added, replacing only those with the same id.
        """
        has_url = col("url") != ""
        latest_docs = first_per_key(
            docs.where(has_url), ["url"], [desc("added_at"), desc("doc_id")]
        )
        batch = materialize(latest_docs.unionByName(docs.where(~has_url)))
        draft = self.store.draft()
        if draft.number:
            existing = draft.read("docs").select("doc_id", "url")
            url_matches = skew_aware_join(
                existing, batch.where(has_url).select("url"), "url", "left_semi"
            )
            remove_documents(
                draft,
                url_matches.unionByName(existing.join(batch, "doc_id", "left_semi")),
            )
        write_documents(draft, batch)
        return read_index(draft.commit())

    @temporary_tables()
    def delete_urls(self, urls: DataFrame) -> Index:
        """Delete every document whose URL is in the `url` column of `urls`. Idempotent."""
        draft = self.store.draft()
        existing = draft.read("docs").select("doc_id", "url").where(col("url") != "")
        remove_documents(
            draft, skew_aware_join(existing, urls.select("url"), "url", "left_semi")
        )
        return read_index(draft.commit())

    def synchronise(self, docs: DataFrame, source: str) -> DataFrame:
        """Sync the documents of `source` to match `docs`, whose URLs must be unique. Idempotent.

        Returns (url, action): `added`, `removed`, `replaced` or `kept`. Changes are detected by
        content hash, and only added or replaced documents are indexed. The commit is skipped if an
        existing index is unchanged.
        """
        draft = self.store.draft()
        content_hash = unhex(sha2("content", 256))
        existing = draft.read("docs") if draft.number else docs.limit(0)
        existing = existing.where(col("source") == source)
        # A URL with duplicate stored documents gets a null hash, so none of them is kept.
        existing_hashes = existing.groupBy("url").agg(
            when(count("*") == 1, first(content_hash)).alias("old")
        )
        action = (
            when(isnull("was_stored"), "added")
            .when(isnull("new"), "removed")
            .when(col("old") == col("new"), "kept")
            .otherwise("replaced")
        )
        joined_hashes = existing_hashes.withColumn("was_stored", lit(True)).join(
            docs.select("url", content_hash.alias("new")), "url", "full"
        )
        is_changed = col("action") != "kept"
        actions = measure(
            joined_hashes.select("url", action.alias("action")), n=count_if(is_changed)
        )
        if actions.metrics["n"] or not draft.number:
            changed_urls = actions.narrow(
                lambda rows: rows.where(is_changed).select("url")
            )
            stale_docs = skew_aware_join(
                existing.select("url", "doc_id"), changed_urls, "url", "semi"
            )
            remove_documents(draft, stale_docs)
            new_docs = skew_aware_join(docs, changed_urls, "url", "semi").select(
                docs.columns
            )
            new_id = monotonically_increasing_id() + self._next_id()
            write_documents(
                draft, new_docs.withColumns({"doc_id": new_id, "source": lit(source)})
            )
            draft.commit()
        return actions.df

    def save(self, index: Index) -> Index:
        """Overwrite the stored index with a prebuilt one."""
        draft = self.store.draft()
        run_concurrently(
            self.store.spark,
            lambda: draft.replace("docs", index.docs),
            lambda: draft.replace("postings", _sort_by_term(index.postings)),
            lambda: draft.replace("term_stats", _sort_by_term(index.term_stats)),
            lambda: draft.replace("field_stats", index.field_stats),
        )
        return read_index(draft.commit())

    def _next_id(self) -> int:
        max_id = (
            self.open().docs.agg(F.max("doc_id")).first()[0] if self.exists() else None
        )
        return 1 if max_id is None else max_id + 1

    def exists(self) -> bool:
        """Return whether the store has at least one commit."""
        return self.store.exists()
