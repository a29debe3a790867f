"""Read processed records for indexing: JSON Lines with url, content and extracted_details."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    from_json,
    lit,
    map_entries,
    map_from_entries,
    map_values,
    regexp_replace,
    reverse,
    rtrim,
    struct,
    when,
    zip_with,
)

from pitchdex.functions.binding import let, with_pushdown_barrier
from pitchdex.functions.text import SPACE_CHARS, null_to_empty
from pitchdex.sources.folders import read_folder
from pitchdex.sources.text_files import (
    OK,
    STRING_TAIL_PATTERN,
    is_json,
    quote_json_floats,
)

MISSING_URL = "empty"

# A detail value is an array or a scalar. Spark reads both as strings.
RECORD_SCHEMA = (
    "struct<url: string, content: string, extracted_details: map<string, string>>"
)
_UNDERSCORE_DETAILS_SCHEMA = "struct<_extracted_details: map<string, string>>"


def _parse_record(line: Column) -> Column:
    """Parse a line into a record. Return null unless the whole line is a single JSON object."""
    is_object = line.rlike(r"\A\s*+\{") & is_json(line)
    return when(is_object, from_json(quote_json_floats(line), RECORD_SCHEMA))


def _parse_detail_lists(line: Column, details: Column) -> Column:
    """Parse the details into a map of arrays, keeping the last value for duplicate keys."""
    # Prefix every JSON string with an underscore, so only actual arrays start with a bracket.
    prefixed_line = regexp_replace(line, f'"({STRING_TAIL_PATTERN})', '"_$1')
    prefixed_values = map_values(
        from_json(prefixed_line, _UNDERSCORE_DETAILS_SCHEMA)["_extracted_details"]
    )

    def to_array_entry(entry: Column, prefixed_value: Column) -> Column:
        items = when(
            prefixed_value.startswith("["), from_json(entry.value, "array<string>")
        )
        return struct(entry.key.alias("key"), coalesce(items, array(entry.value)))

    def deduplicate_by_key(entries: Column) -> Column:
        return F.filter(
            entries, lambda entry, i: array_position(entries.key, entry.key) == i + 1
        )

    entries = zip_with(
        map_entries(details), coalesce(prefixed_values, array()), to_array_entry
    )
    return map_from_entries(let(reverse(entries), deduplicate_by_key))


def parse_record_lines(lines: DataFrame) -> DataFrame:
    """Parse (file_name, raw) into (file_name, status, url, content, extra_fields, raw).

    Blank lines are skipped. A line that isn't a JSON object is `bad` and keeps its text in `raw`.
    """
    non_blank_lines = lines.where(col("raw").rlike(f"[^{SPACE_CHARS}]"))
    line, record = col("raw"), col("parsed")
    is_valid = record.isNotNull()
    return with_pushdown_barrier(non_blank_lines, "parsed", _parse_record(line)).select(
        "file_name",
        when(is_valid, OK).otherwise("bad").alias("status"),
        when(is_valid, coalesce(record.url, lit(MISSING_URL))).alias("url"),
        when(is_valid, null_to_empty(record.content)).alias("content"),
        when(is_valid, _parse_detail_lists(line, record.extracted_details)).alias(
            "extra_fields"
        ),
        when(~is_valid, rtrim(line, lit("\n"))).alias("raw"),
    )


def read_record_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the folder's `*.json` files non-recursively; see `parse_record_lines`."""
    return parse_record_lines(
        read_folder(spark, folder, "\n", ending=".json", recursive=False)
    )
