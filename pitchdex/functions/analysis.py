"""English text analysis shared by documents and queries.

Text is split into words and lowercased, then possessives and stop words are removed to produce
*tokens*. Stemming the tokens produces *terms*. Both are returned as an array of *slots*, one per
word, so the array index is the word position. A stop word's slot holds an empty string.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    coalesce,
    concat,
    get,
    lit,
    lower,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
)

from pitchdex.functions.binding import let
from pitchdex.functions.stemming import stem_words
from pitchdex.functions.text import build_alternation, apply_regex_rules

# English words too common to be worth indexing.
STOP_WORDS = tuple(
    "a an and are as at be but by for if in into is it no not of on or such "
    "that the their then there these they this to was will with".split()
)

WORD_CHARS = r"\p{L}\p{M}\p{N}_"
# Sequences of word characters, joined by single apostrophes or periods.
WORD_PATTERN = rf"[{WORD_CHARS}]++(?:['’.][{WORD_CHARS}]++)*+"


def _space_delimited_tokens(text: Column, stop_words: Sequence[str]) -> Column:
    words = lower(array_join(regexp_extract_all(text, lit(WORD_PATTERN), 0), " "))
    stop_word_pattern = build_alternation(map(re.escape, stop_words))
    rules = [("['’]s(?![^ ])", ""), (f" {stop_word_pattern}(?![^ ])", " ")]
    return substr(apply_regex_rules(concat(lit(" "), words), rules), lit(2))


def token_slots(text: Column, stop_words: Sequence[str] = STOP_WORDS) -> Column:
    """Return the unstemmed token at each word position, with '' for stop words."""
    return split(_space_delimited_tokens(text, stop_words), " ")


def terms_by_position(text: Column, stop_words: Sequence[str] = STOP_WORDS) -> Column:
    """Return the stemmed term at each word position, with '' for stop words."""
    return split(stem_words(_space_delimited_tokens(text, stop_words)), " ")


def terms(text: Column) -> Column:
    """Return the terms of a text in order, including duplicates."""
    return array_remove(terms_by_position(text), "")


def to_term_positions(slots: Column) -> Column:
    """Convert the non-empty slots to an array of (term, pos) structs."""
    pairs = transform(
        slots, lambda term, pos: struct(term.alias("term"), pos.alias("pos"))
    )
    return F.filter(pairs, lambda pair: pair.term != "")


def group_positions_by_term(slots: Column) -> Column:
    """Group slots into an array of (term, positions) structs, sorted by term.

    All occurrences of a term in a text are in the same row, so grouping needs no shuffle.
    """

    def build_groups(pairs: Column, sorted_terms: Column) -> Column:
        def build_group(ends: Column, end: Column, i: Column) -> Column:
            indices = sequence(coalesce(get(ends, i - 1) + 1, lit(0)), end)
            positions = transform(indices, lambda index: pairs[index].pos)
            return struct(sorted_terms[end].alias("term"), positions.alias("positions"))

        def is_group_end(i: Column) -> Column:
            return ~get(sorted_terms, i).eqNullSafe(get(sorted_terms, i + 1))

        group_ends = F.filter(sequence(lit(0), size(sorted_terms)), is_group_end)
        return let(
            group_ends,
            lambda ends: transform(ends, lambda end, i: build_group(ends, end, i)),
        )

    sorted_pairs = sort_array(to_term_positions(slots))
    return let(
        sorted_pairs,
        lambda pairs: let(
            pairs.term, lambda sorted_terms: build_groups(pairs, sorted_terms)
        ),
    )
