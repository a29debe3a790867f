"""Plain-text helpers for whitespace, chained regex replacements and search result snippets."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    lit,
    lower,
    regexp_replace,
    split,
    substring,
    trim,
    when,
)

# Unicode whitespace. Java's \s is ASCII-only and would miss the non-breaking space.
SPACE_CHARS = r" \t\n\x0b\f\r\x1c\x1d\x1e\x1f\x85\p{Z}"
SPACE = f"[{SPACE_CHARS}]"

SNIPPET_LENGTH = 400


def to_unicode_pattern(pattern: str) -> str:
    r"""Rewrite a pattern so \w, \s and \d are Unicode-aware and `.` excludes only \n.

    This matches Python's semantics. Spark uses Java regexes, where these match fewer characters.
    """
    char_classes = {r"\w": r"[\p{L}\p{N}_]", r"\s": SPACE, r"\d": r"\p{Nd}"}
    return "(?du)" + re.sub(
        r"\\.", lambda escape: char_classes.get(escape[0], escape[0]), pattern
    )


def apply_regex_rules(text: Column, rules: Iterable[tuple[str, str]]) -> Column:
    """Apply (pattern, replacement) rules in order, each replacing all its matches in one pass."""
    for pattern, replacement in rules:
        text = regexp_replace(text, pattern, replacement)
    return text


def build_alternation(patterns: Iterable[str]) -> str:
    """Build an alternation of `patterns`, grouped by first letter to reduce the branches tried."""
    patterns = list(patterns)
    by_first_letter = defaultdict(list)
    if len(patterns) == 1:
        return patterns[0]
    for pattern in patterns:
        letter = pattern[0] if pattern[:1].isalpha() else ""
        by_first_letter[letter].append(pattern.removeprefix(letter))
    groups = (
        f"{letter}(?:{'|'.join(suffixes)})"
        for letter, suffixes in by_first_letter.items()
    )
    return f"(?:{'|'.join(groups)})"


def null_to_empty(text: Column) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def strip(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return regexp_replace(text, rf"\A{SPACE}++|{SPACE}(?<!{SPACE}{{2}}){SPACE}*+\z", "")


def collapse_whitespace(text: Column) -> Column:
    """Collapse consecutive Unicode whitespace into a single space and trim both ends."""
    # A single ASCII space needs no change; skipping it saves one replacement per word.
    return trim(regexp_replace(text, rf"{SPACE}(?:{SPACE}++|(?<! ))", " "))


def normalise(text: Column) -> Column:
    """Normalize free text for comparison by lowercasing it and collapsing whitespace."""
    return collapse_whitespace(lower(text))


def prefix_snippet(text: Column, length: int = SNIPPET_LENGTH) -> Column:
    """Return a snippet of the first `length` code points."""
    return substring(text, 1, length)


def sentence_snippet(text: Column, sentences: int = 2) -> Column:
    """Return a snippet of the leading sentences, always appending a period."""
    if sentences <= 0:
        return when(text.isNotNull(), "")
    leading_sentences = F.slice(split(text, r"\. ", sentences + 1), 1, sentences)
    return concat(array_join(leading_sentences, ". "), lit("."))
