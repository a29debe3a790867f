"""Extract facts from plain text using named regex patterns."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    flatten,
    lit,
    map_from_arrays,
    map_values,
    regexp_extract_all,
    size,
    sort_array,
    transform,
    transform_values,
)

from pitchdex.functions.text import normalise, null_to_empty, to_unicode_pattern

# Football fact patterns, keyed by fact name. The first capture group holds the value.
FOOTBALL_FACT_PATTERNS = {
    "match_details": r"(\d{4} FIFA World Cup)",
    "founding_dates": r"(?i)founded in (\d{4})",
    "top_scorers": r"(?i)top scorers?[:|=]?\s*([\w\s]+)",
    "team_captains": r"(?i)captain[:|=]?\s*([\w\s]+)",
    "championship_wins": r"(?i)championships?[:|=]?\s*([\w\s]+)",
    "famous_players": r"([\w\s]+)\s*\([fF]amous [pP]layer\)",
    "stadiums": r"([\w\s]+) [sS]tadium",
}


def _optimize_pattern(pattern: str) -> Column:
    """Anchor a pattern that begins with a word sequence to the start of that sequence.

    Retrying at every later offset would take quadratic time without finding more matches.
    """
    anchor = r"(?:\G|(?<![\w\s]))" if pattern.startswith(r"([\w\s]+)") else ""
    return lit(to_unicode_pattern(anchor + pattern))


def find_facts(
    text: Column, patterns: Mapping[str, str] = FOOTBALL_FACT_PATTERNS
) -> Column:
    """Map each pattern name to its extracted values, in order. Null text yields empty arrays."""
    text = null_to_empty(text)
    values = [
        regexp_extract_all(text, _optimize_pattern(pattern), 1)
        for pattern in patterns.values()
    ]
    return map_from_arrays(lit(list(patterns)), array(*values))


def normalize_facts(facts: Column) -> Column:
    """Normalize, deduplicate and sort each `find_facts` array for comparison, dropping blanks."""

    def normalize_values(_: Column, values: Column) -> Column:
        return sort_array(
            array_distinct(array_remove(transform(values, normalise), ""))
        )

    return transform_values(facts, normalize_values)


def count_facts(facts: Column) -> Column:
    """Count the values across all arrays in a fact map."""
    return size(flatten(map_values(facts))).cast("long")
