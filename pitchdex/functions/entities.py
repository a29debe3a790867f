"""Decode named and numeric HTML entities according to the HTML standard."""

from __future__ import annotations

import json
from collections.abc import Iterable
from html.entities import html5, name2codepoint

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    conv,
    decode,
    from_json,
    length,
    lit,
    lpad,
    regexp_extract,
    regexp_replace,
    split,
    substr,
    substring,
    transform,
    translate,
    unhex,
    when,
)

from pitchdex.functions.binding import let
from pitchdex.functions.text import build_alternation

# Spark map lookups are linear scans, so put the common HTML 4 entities first.
_ENTITY_NAMES = sorted(
    (name for name in html5 if name.endswith(";")),
    key=lambda name: (name[:-1] not in name2codepoint, html5[name]),
)
# Legacy entities that are valid without a semicolon. The longest match takes precedence.
_LEGACY_ENTITY_NAMES = sorted(
    (name for name in html5 if not name.endswith(";")), key=len, reverse=True
)

# Numeric entities 128 to 159 map to Windows-1252 characters rather than control codes.
_WINDOWS_1252 = {
    chr(code): char
    for code in range(128, 160)
    if (char := bytes([code]).decode("cp1252", errors="ignore"))
}

_NUMERIC_ENTITY_PATTERN = r"\A#(?:0*([0-9]+)|[xX]0*([0-9a-fA-F]+));?"


def _decode_code_point(code: Column) -> Column:
    is_valid = code.between(1, 0x10FFFF) & ~code.between(0xD800, 0xDFFF)
    char = decode(unhex(lpad(F.hex(code), 8, "0")), "UTF-32")
    remapped = translate(char, "".join(_WINDOWS_1252), "".join(_WINDOWS_1252.values()))
    return when(is_valid, remapped).otherwise("\ufffd")


def _decode_numeric_entity(segment: Column) -> Column:
    # Truncate to eight hex digits: that is already out of range, and more would overflow.
    hex_value = conv(
        substring(regexp_extract(segment, _NUMERIC_ENTITY_PATTERN, 2), 1, 8), 16, 10
    )
    code = coalesce(
        regexp_extract(segment, _NUMERIC_ENTITY_PATTERN, 1).try_cast("long"),
        hex_value.try_cast("long"),
    )
    remainder = regexp_replace(segment, _NUMERIC_ENTITY_PATTERN, "")
    return when(
        segment.rlike(_NUMERIC_ENTITY_PATTERN),
        concat(let(code, _decode_code_point), remainder),
    )


def _decode_named_entity(segment: Column, pattern: str, names: Iterable[str]) -> Column:
    entity_json = json.dumps({name: html5[name] for name in names})
    entity_map = from_json(lit(entity_json), "map<string,string>")
    return let(
        regexp_extract(segment, rf"\A{pattern}", 0),
        lambda name: when(
            name != "", concat(entity_map[name], substr(segment, length(name) + 1))
        ),
    )


def decode_entities(text: Column, in_attribute: bool = False) -> Column:
    """Decode each HTML entity once, leaving unknown entities unchanged.

    In an attribute value, `&copy=1` is treated as part of a URL query string, not as an entity.
    """
    legacy_pattern = build_alternation(_LEGACY_ENTITY_NAMES) + (
        "(?![A-Za-z0-9=])" if in_attribute else ""
    )

    def decode_segment(segment: Column) -> Column:
        return coalesce(
            _decode_named_entity(segment, "[A-Za-z][A-Za-z0-9]*+;", _ENTITY_NAMES),
            _decode_numeric_entity(segment),
            _decode_named_entity(segment, legacy_pattern, _LEGACY_ENTITY_NAMES),
            concat(lit("&"), segment),
        )

    segments = transform(
        split(text, "&"),
        lambda segment, i: when(i == 0, segment).otherwise(decode_segment(segment)),
    )
    return array_join(segments, "")
