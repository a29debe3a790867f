"""Shared input loaders and index builders for the queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pitchdex.index.documents import CONTENT, to_documents
from pitchdex.index.postings import Index, build_temporary_index
from pitchdex.index.store import IndexStore
from pitchdex.search.clauses import fill_clause_defaults
from pitchdex.search.evaluation import build_relevance_judgments
from pitchdex.sources.archive import unpack
from pitchdex.sources.scratch import new_scratch_path
from pitchdex.sources.store import Store
from pitchdex.sources.tables import read_table, read_texts


def new_store(spark: SparkSession) -> Store:
    """Create an empty store in the scratch directory."""
    return Store(spark, new_scratch_path(spark, "store"))


def new_index_store(spark: SparkSession) -> IndexStore:
    """Create an empty index store in the scratch directory."""
    return IndexStore(spark, new_scratch_path(spark, "index"))


def unpack_archive(spark: SparkSession, data_dir: str, archive_table: str) -> str:
    """Extract an archive table's files into a scratch directory and return its path."""
    return unpack(
        read_table(spark, data_dir, archive_table),
        new_scratch_path(spark, archive_table),
    )


def fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all page fetch attempts."""
    return read_texts(spark, data_dir, "page_fetches")


def wiki_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the parsed wiki dump."""
    return read_texts(spark, data_dir, "wiki_pages")


def load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the corpus as search documents."""
    return to_documents(read_texts(spark, data_dir, "corpus_docs"))


def build_stored_index(spark: SparkSession, data_dir: str) -> Index:
    """Index the corpus, write the index to storage and read it back."""
    return new_index_store(spark).append(load_documents(spark, data_dir))


def build_full_index(
    spark: SparkSession, data_dir: str, positions: bool = True
) -> Index:
    """Build a temporary index of all corpus fields. Only phrase queries need `positions`."""
    return build_temporary_index(
        load_documents(spark, data_dir), positions=positions
    ).with_written_terms()


def build_content_index(spark: SparkSession, data_dir: str) -> Index:
    """Build a temporary index of the corpus's content field for keyword search."""
    return build_temporary_index(
        load_documents(spark, data_dir), [CONTENT], positions=False
    )


def load_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the deduplicated requests from the search log."""
    return read_table(spark, data_dir, "search_log").distinct()


def load_query_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the distinct, non-null query texts from the search log."""
    return (
        read_table(spark, data_dir, "search_log")
        .select("query_text")
        .dropna()
        .distinct()
    )


def load_clauses(spark: SparkSession, data_dir: str, *kinds: str) -> DataFrame:
    """Load the saved search clauses, optionally filtered to the given kinds."""
    clauses = read_table(spark, data_dir, "query_clauses")
    return fill_clause_defaults(
        clauses.where(col("kind").isin(*kinds)) if kinds else clauses
    )


def load_keyword_clauses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the saved keyword clauses that target the content field."""
    return load_clauses(spark, data_dir, "terms").where(col("field") == CONTENT)


def load_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the relevance grade for each rated pair of query and corpus document."""
    labels = read_table(spark, data_dir, "relevance_labels")
    return build_relevance_judgments(labels, read_table(spark, data_dir, "corpus_docs"))
