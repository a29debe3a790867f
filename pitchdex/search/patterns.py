"""Matching terms against user-supplied patterns in time linear in the term length.

Java's regex engine backtracks and uses stack space for every repetition of a group, so a single
valid pattern could hang or crash an executor. RE2, which ships with PyArrow, does neither.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, lit, regexp_replace, replace, translate

# Also matches escapes and character classes, so braces in them aren't mistaken for quantifiers.
_COUNTED_QUANTIFIER = re.compile(
    r"(?s)\\.|\[\^?+\]?+(?:\\.|[^\]\\])*+\]|(\{[0-9]++(?:,[0-9]*+)?\})"
)


def wildcard_as_regex(wildcard: Column) -> Column:
    """Convert a wildcard pattern to a regex: `*` matches any text and `?` any single character."""
    escaped = regexp_replace(wildcard, r"[\p{Punct}&&[^*?]]", r"\\$0")
    return replace(translate(escaped, "?", "."), lit("*"), lit(".*"))


def is_full_match(term: Column, pattern: Column) -> Column:
    """Return whether the pattern matches the entire term. Null or malformed patterns never match.

    Each pattern is compiled once per batch. Lookarounds and backreferences are treated as
    malformed. Repetition counts too large for RE2 are capped at the term length plus one, which
    doesn't change the result. Python's engine is used as a fallback only if they remain too large.
    """

    def match_with_re2(terms: pa.Array, pattern: str) -> np.ndarray | None:
        """Return a boolean mask of full matches, or None if the pattern is too large for RE2."""
        try:
            # Validate the pattern on its own first: `a)(b` would parse once wrapped in a group.
            pc.match_substring_regex(terms[:1], pattern)
            mask = pc.match_substring_regex(terms, rf"(?s)\A(?:{pattern})\z")
            return mask.to_numpy(zero_copy_only=False)
        except pa.ArrowInvalid as error:
            too_large = re.search("repetition size|too large", str(error))
            return None if too_large else np.zeros(len(terms), bool)

    def cap_quantifiers(pattern: str, max_count: int) -> str:
        def cap_count(number: re.Match) -> str:
            return str(min(int(number[0]), max_count))

        return _COUNTED_QUANTIFIER.sub(
            lambda m: re.sub(r"\d+", cap_count, m[1]) if m[1] else m[0], pattern
        )

    def match_pattern(terms: pa.Array, pattern: str) -> np.ndarray:
        if (mask := match_with_re2(terms, pattern)) is not None:
            return mask
        mask = np.zeros(len(terms), bool)
        lengths = pc.utf8_length(terms).to_numpy()
        try:
            python_fullmatch = re.compile(pattern, re.DOTALL).fullmatch
        except (re.error, OverflowError):
            return mask
        for length in np.unique(lengths).tolist():
            same_length_terms = terms.filter(lengths == length)
            if (
                group_mask := match_with_re2(
                    same_length_terms, cap_quantifiers(pattern, length + 1)
                )
            ) is None:
                group_mask = [
                    bool(python_fullmatch(text))
                    for text in same_length_terms.to_pylist()
                ]
            mask[lengths == length] = group_mask
        return mask

    @arrow_udf("boolean")
    def full_match_udf(terms: pa.Array, patterns: pa.Array) -> pa.Array:
        mask = np.zeros(len(terms), bool)
        rows = pa.table({"pattern": patterns, "row": np.arange(len(terms))}).drop_null()
        grouped = rows.group_by("pattern", use_threads=False).aggregate(
            [("row", "list")]
        )
        for regex, row_indices in zip(
            grouped["pattern"].to_pylist(), grouped["row_list"]
        ):
            mask[row_indices.values.to_numpy()] = match_pattern(
                terms.take(row_indices.values), regex
            )
        return pa.array(mask)

    return full_match_udf(term, pattern)
