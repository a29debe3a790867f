"""Shared file reader helpers: strict JSON handling and separating valid from rejected records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, json_array_length, lit, regexp_replace

OK = "ok"

# Matches text in which all strings are double-quoted and have no unescaped control characters.
_STRICT_STRINGS_PATTERN = r"""\A(?:[^"']++|"(?:[^"\\\x00-\x1f]++|\\[^'])*+")*+\z"""
# Matches the rest of a string in well-formed JSON, after its opening quote.
STRING_TAIL_PATTERN = r'(?:[^"\\]++|\\.)*+"'
_NEXT_FLOAT_PATTERN = rf'\G((?:[^"0-9-]++|"{STRING_TAIL_PATTERN}|-?[0-9]++(?![.eE]))*+)(-?[0-9][0-9.eE+-]*+)'


def is_json(text: Column) -> Column:
    """Check whether `text` is exactly one well-formed JSON value.

    `from_json` skips malformed content inside a value and ignores trailing text. Instead, wrap the
    text in an array, both alone and followed by a sentinel value, and check both array lengths.
    """
    length, length_with_sentinel = (
        json_array_length(concat(lit("["), text, lit(suffix)))
        for suffix in ("]", ",0]")
    )
    return (
        length.eqNullSafe(1)
        & length_with_sentinel.eqNullSafe(2)
        & text.rlike(_STRICT_STRINGS_PATTERN)
    )


def quote_json_floats(text: Column) -> Column:
    """Quote the floats in well-formed JSON so that parsing doesn't turn 1.50 into 1.5."""
    return regexp_replace(text, _NEXT_FLOAT_PATTERN, '$1"$2"')


def get_valid_records(records: DataFrame) -> DataFrame:
    """Return the valid records from a reader's output."""
    return records.where(col("status") == OK).drop("status", "raw")


def get_rejected_records(records: DataFrame) -> DataFrame:
    """Return the rejected records to quarantine, as (file_name, status, raw)."""
    return records.where(col("status") != OK).select("file_name", "status", "raw")
