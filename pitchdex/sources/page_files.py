"""Read crawler output files, each containing one JSON object {url, content} or an array of them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    forall,
    from_json,
    inline_outer,
    isnotnull,
    size,
    struct,
    to_json,
    when,
)

from pitchdex.functions.binding import let, with_pushdown_barrier
from pitchdex.sources.folders import read_folder
from pitchdex.sources.text_files import OK, is_json, quote_json_floats

PAGE_RECORD_SCHEMA = "struct<url: string, content: string>"

BAD_FILE = "bad_file"
BAD_RECORD = "bad_record"


def _parse_page_records(body: Column) -> Column:
    """Parse a file's records. Return null unless it is a single JSON object or array of objects."""
    parsed = from_json(quote_json_floats(body), f"array<{PAGE_RECORD_SCHEMA}>")
    parsed = when(is_json(body), parsed)
    return let(parsed, lambda records: when(forall(records, isnotnull), records))


def parse_page_files(files: DataFrame) -> DataFrame:
    """Parse (file_name, raw) into (file_name, status, url, content, raw), one row per record.

    A record missing url or content is a `bad_record`. A file that fails to parse produces a single
    `bad_file` row. In both cases, `raw` keeps the text for quarantine.
    """
    parsed = with_pushdown_barrier(files, "parsed", _parse_page_records(col("raw")))
    is_malformed = col("parsed").isNull()
    records = parsed.where(is_malformed | (size("parsed") > 0)).select(
        "file_name", when(is_malformed, col("raw")).alias("raw"), "parsed"
    )
    records = records.select("file_name", "raw", inline_outer("parsed"))
    is_incomplete = col("url").isNull() | col("content").isNull()
    status = when(col("raw").isNotNull(), BAD_FILE).when(is_incomplete, BAD_RECORD)
    return records.select(
        "file_name",
        status.otherwise(OK).alias("status"),
        "url",
        "content",
        coalesce("raw", when(is_incomplete, to_json(struct("url", "content")))).alias(
            "raw"
        ),
    )


def read_page_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read and validate every file under a folder; see `parse_page_files`."""
    return parse_page_files(read_folder(spark, folder).fillna("", "raw"))
