"""Input tables and their declared schemas. Each is stored as `<name>.parquet` in a data folder."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pitchdex.parallel import repartition_small_input
from pitchdex.sources.filesystem import Location

WIKI_PAGE_SCHEMA = """
    id bigint, ns bigint, title string, redirect struct<_title: string>,
    revision struct<
        id: bigint, parentid: bigint, timestamp: timestamp,
        contributor: struct<id: bigint, username: string>,
        comment: struct<_VALUE: string>,
        minor: string, model: string, format: string, sha1: string,
        text: struct<_VALUE: string, _bytes: bigint, `_xml:space`: string>>
"""
_FILE_SCHEMA = "file_name string, body string"

SCHEMAS = {
    "page_fetches": "fetch_id bigint, url string, content string, fetched_at timestamp",
    "start_urls": "start_id bigint, url string",
    "pages": "page_id bigint, url string, html string",
    "page_files": _FILE_SCHEMA,
    "dump_files": _FILE_SCHEMA,
    "record_files": _FILE_SCHEMA,
    "wiki_pages": WIKI_PAGE_SCHEMA,
    "wiki_edits": f"edit_id bigint, received_at timestamp, {WIKI_PAGE_SCHEMA}",
    "corpus_docs": """
        doc_id bigint, url string, content string, extra_fields map<string, array<string>>,
        added_at timestamp
    """,
    "search_log": "request_id bigint, user_id bigint, asked_at timestamp, query_text string",
    "query_clauses": """
        clause_id bigint, query_id bigint, parent_id bigint, occur string, kind string,
        field_name string, argument string, upper_bound string, inclusive boolean, distance int,
        boost double
    """,
    "relevance_labels": """
        label_id bigint, query_text string, doc_id bigint, grade int, held_out boolean
    """,
    "page_labels": "url string, page_kind string, is_football boolean, held_out boolean",
    "word_pairs": "pair_id bigint, word_a string, word_b string",
}


def _table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(_table_path(data_dir, name))


def read_texts(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table for expensive per-row processing; see `repartition_small_input`."""
    n_bytes = Location(spark, _table_path(data_dir, name)).size()
    return repartition_small_input(read_table(spark, data_dir, name), n_bytes)


def create_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from local rows via Arrow, so reading it needs no Python worker."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )
