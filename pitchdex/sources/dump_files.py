"""Read wiki XML dumps into one typed, nested row per page.

Spark's XML source reads each file in a single task and drops the rest of it after a parse error.
This reader extracts records as text and parses them individually, so a large dump is split across
many tasks and a corrupt record doesn't affect the others.
"""

from __future__ import annotations

import operator
import re
from collections.abc import Iterator
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    from_xml,
    lit,
    nullif,
    regexp_extract_all,
    struct,
    when,
    xpath_string,
)
from pyspark.sql.types import (
    DataType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from pitchdex.functions.binding import with_pushdown_barrier
from pitchdex.functions.text import apply_regex_rules
from pitchdex.sources.folders import read_folder
from pitchdex.sources.tables import WIKI_PAGE_SCHEMA
from pitchdex.sources.text_files import OK

_MALFORMED = "_malformed"
_XML_OPTIONS = {
    "ignoreSurroundingSpaces": "false",
    "columnNameOfCorruptRecord": _MALFORMED,
}
# XML forbids these two code points, but Spark's parser accepts them.
_UNICODE_NONCHARACTERS = ("\ufffe", "\uffff")

_ISO_8601 = (
    r"\A\d{4}(-?)\d\d\1\d\d"
    r"(?:T\d\d(?:(:?)\d\d(?:\2\d\d(?:[.,]\d+)?)?)?(?:Z|[+-]\d\d(?::?\d\d)?)?)?\z"
)
# Normalise timestamps by filling in omitted separators, time components and time zone (UTC).
_TIME_DEFAULTS = (
    (r"\A(\d{4})(\d\d)", "$1-$2-"),
    (r"\A[^T]++\z", "$0T00"),
    (r"T\d\d(?![\d:])", "$0:00"),
    (r"T\d\d:?\d\d(?![\d:])", "$0:00"),
    (r"T(\d\d):?(\d\d):?", "T$1:$2:"),
    (",", "."),
    (r"T[\d:.]++\z", "$0Z"),
)

# Free-text elements: maps each parsed column path to its XPath within the record.
_TEXT_ELEMENTS = {
    "parsed.title": "title",
    "parsed.revision.contributor.username": "revision[last()]/contributor/username",
    "parsed.revision.text._VALUE": "revision[last()]/text",
}
# Matches an element that is blank or contains comments, CDATA sections or child elements.
_IRREGULAR = r"<{0}(?:\s[^>]*+)?(?<!/)>(?:(?:\s|&#\w++;)++<|[^<]*+<(?!/{0}))"


def _to_string_schema(data_type: DataType) -> DataType:
    """Convert all leaf types to strings, so missing and malformed numbers can be distinguished."""
    if isinstance(data_type, StructType):
        return StructType(
            [
                StructField(field.name, _to_string_schema(field.dataType))
                for field in data_type
            ]
        )
    return StringType()


def _cast_to_type(path: str, data_type: DataType) -> Column:
    """Cast a value parsed with `_to_string_schema(data_type)`. Invalid values become null."""
    value = col(path)
    if isinstance(data_type, StructType):
        fields = (
            _cast_to_type(f"{path}.{field.name}", field.dataType).alias(field.name)
            for field in data_type
        )
        return when(value.isNotNull(), struct(*fields))
    if path in _TEXT_ELEMENTS:
        text = _extract_full_text(col("raw"), value, _TEXT_ELEMENTS[path])
        return nullif(text, lit("")) if path.endswith("._VALUE") else text
    if isinstance(data_type, TimestampType):
        return when(
            value.rlike(_ISO_8601),
            apply_regex_rules(value, _TIME_DEFAULTS).try_cast("timestamp"),
        )
    return value.try_cast("long") if isinstance(data_type, LongType) else value


def _conversion_errors(path: str, data_type: DataType) -> Iterator[Column]:
    if isinstance(data_type, StructType):
        for field in data_type:
            yield from _conversion_errors(f"{path}.{field.name}", field.dataType)
    elif not isinstance(data_type, StringType):
        yield col(path).isNotNull() & _cast_to_type(path, data_type).isNull()


def _extract_full_text(record: Column, parsed: Column, xpath: str) -> Column:
    """Return an element's text, falling back to slower XPath where Spark's parser truncates it."""
    full_text = xpath_string(record, lit(f"/*/{xpath}"))
    is_irregular = record.rlike(_IRREGULAR.format(xpath.rpartition("/")[2]))
    return when(is_irregular, full_text).otherwise(parsed)


def parse_dump_text(chunks: DataFrame, record_tag: str = "page") -> DataFrame:
    """Parse (file_name, raw) into file_name, status, the wiki page columns, and raw.

    A record is `bad` if it is malformed or truncated, lacks a title or id, or has an invalid number
    or timestamp. Only its text is kept, in `raw`. A null chunk produces one bad record.
    """
    tag = re.escape(record_tag)
    schema = StructType.fromDDL(WIKI_PAGE_SCHEMA)
    record_pattern = lit(rf"<{tag}>(?:[^<]++|<(?!/{tag}>))*+(?:</{tag}>)?")
    matches = coalesce(regexp_extract_all("raw", record_pattern, 0), array(lit("")))
    records = chunks.withColumn("raw", explode(matches))
    string_schema = _to_string_schema(schema).add(_MALFORMED, "string")
    records = with_pushdown_barrier(
        records, "parsed", from_xml("raw", string_schema, _XML_OPTIONS)
    )

    page = col("parsed")
    error_conditions = [
        ~col("raw").endswith(f"</{record_tag}>"),
        # The parser would stop at a closing tag with whitespace and silently drop the rest.
        col("raw").rlike(rf"</{tag}\s"),
        page[_MALFORMED].isNotNull(),
        *map(col("raw").contains, _UNICODE_NONCHARACTERS),
        page.title.isNull(),
        page.id.isNull(),
        *_conversion_errors("parsed", schema),
    ]
    is_bad = col("bad")
    return records.withColumn("bad", reduce(operator.or_, error_conditions)).select(
        "file_name",
        when(is_bad, "bad").otherwise(OK).alias("status"),
        *(
            when(~is_bad, _cast_to_type(f"parsed.{field.name}", field.dataType)).alias(
                field.name
            )
            for field in schema
        ),
        when(is_bad, col("raw")).alias("raw"),
    )


def read_dump_files(
    spark: SparkSession, folder: str, record_tag: str = "page"
) -> DataFrame:
    """Read every dump under a folder, split on the closing record tag; see `parse_dump_text`."""
    return parse_dump_text(read_folder(spark, folder, f"</{record_tag}>"), record_tag)
