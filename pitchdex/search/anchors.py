"""Anchors: join keys that pair wildcard, regex and range clauses with candidate terms.

An anchor is the part of a term selected by `place`: a prefix length, a negated suffix length, or
one of the special values below. Every term that matches a clause has exactly one of the clause's
anchors. At place 0 the anchor is the empty string, which all terms share.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat,
    conv,
    explode,
    greatest,
    left,
    length,
    lit,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    right,
    sequence,
    struct,
    substring,
    transform,
    when,
)

from pitchdex.functions.binding import let, with_pushdown_barrier

# Literal prefixes and suffixes are truncated to these lengths to limit the join keys per term.
_ANCHOR_LENGTHS = [0, 1, 2, 3, 4, 6, 8, 12, 16, 24, 32, 48, 64]
# Place `_INSIDE + n` selects character n-grams, for patterns with no literal prefix or suffix.
_INSIDE, _INSIDE_LENGTHS = 1000, (3, 2, 1)
# Selects the first byte, for ranges whose bounds have no common prefix. Such a range gets an
# anchor for every byte value from the lower bound's first byte to the upper bound's.
_FIRST_BYTE_POSITION = 2000

_LITERAL = r"[\p{L}\p{N}_:/]"
_NOT_OPTIONAL = r"(?!\+?[*?{])"
_ATOM = r"\\.|\[\^?+\]?+(?:\\.|\[:\^?\w++:\]|[^\]\\])*+\]|[^\\()\[|]"
_BRANCH = rf"(?:{_ATOM}|\((?:{_ATOM}|\||\((?:{_ATOM}|\|)*+\))*+\))*+"
_LEADING_GROUP = (
    rf"\A\((?:\?:)?+({_BRANCH}(?:\|{_BRANCH})*+)\){_NOT_OPTIONAL}{_BRANCH}\z"
)
_LEADING_CLASS = rf"\A\[({_LITERAL}++)\]{_NOT_OPTIONAL}{_BRANCH}\z"
# Inline flags and quoting change how the characters that follow are interpreted.
_MODE_MODIFIERS = r"\(\?(?!:)|\\Q"


def _prefix_or_suffix(text: Column, place: Column) -> Column:
    return when(place >= 0, left(text, place)).otherwise(right(text, -place))


def _first_byte(text: Column) -> Column:
    return conv(F.hex(substring(text.cast("binary"), 1, 1)), 16, 10).try_cast("int")


def term_anchors(term: Column, place: Column) -> Column:
    """Return an array of the term's anchors for the given `place`."""
    anchors = when(
        place == _FIRST_BYTE_POSITION, array(_first_byte(term).cast("string"))
    )
    for n in _INSIDE_LENGTHS:
        ngrams = regexp_extract_all(term, lit(f"(?s)(?=(.{{{n}}}))"), 1)
        anchors = anchors.when(place == _INSIDE + n, array_distinct(ngrams))
    return anchors.otherwise(array(_prefix_or_suffix(term, place)))


def _extract_branch_literals(regex: Column, literal_pattern: str) -> Column:
    """Extract `literal_pattern` from each top-level regex branch; return null if parsing fails."""

    def extract_literals(branches: Column) -> Column:
        literals = transform(
            branches, lambda branch: regexp_extract(branch, literal_pattern, 1)
        )
        return when(array_join(branches, "|") == regex, literals)

    split_branches = regexp_extract_all(
        concat(regex, lit("|")), lit(rf"\G({_BRANCH})\|"), 1
    )
    return let(
        when(regex.contains("|"), split_branches).otherwise(array(regex)),
        extract_literals,
    )


def _extract_required_literals(kind: Column, text: Column, upper: Column) -> Column:
    """Return a (starts, ends, middle) struct of the literals that a clause requires.

    A matching term has a prefix in `starts`, has a suffix in `ends` and contains `middle`.
    """

    def extract(pattern: str, source: Column = text) -> Column:
        return coalesce(regexp_extract(source, pattern, 1), lit(""))

    def build_struct(prefixes: Column, suffixes: Column, infix: Column) -> Column:
        prefixes, suffixes = (
            coalesce(affixes, default_affixes) for affixes in (prefixes, suffixes)
        )
        return struct(
            prefixes.alias("starts"), suffixes.alias("ends"), infix.alias("middle")
        )

    default_affixes = array(lit(""))
    empty = lit("")
    wildcard_literals = build_struct(
        array(extract(r"\A([^*?]*+)")),
        array(extract(r"(?<![^*?])([^*?]*+)\z")),
        coalesce(
            *(nullif(extract(f"([^*?]{{{n}}})"), empty) for n in _INSIDE_LENGTHS), empty
        ),
    )
    # A leading character class such as `[abc]` yields the same prefixes as `a|b|c`.
    class_alternation = array_join(
        regexp_extract_all(extract(_LEADING_CLASS), lit("."), 0), "|"
    )
    prefix_regex = coalesce(
        nullif(class_alternation, empty), regexp_replace(text, _LEADING_GROUP, "$1")
    )
    regex_literals = build_struct(
        _extract_branch_literals(prefix_regex, rf"\A((?:{_LITERAL}{_NOT_OPTIONAL})*+)"),
        when(
            ~text.contains("\\"),
            _extract_branch_literals(text, rf"(?<!{_LITERAL})({_LITERAL}*+)\z"),
        ),
        extract(rf"\A(?:\.[*+?]?+)++({_LITERAL}{{1,3}}){_NOT_OPTIONAL}[^|]*+\z"),
    )
    common_prefix = extract(r"\A(.*).*\n\1.*\z", concat(text, lit("\n"), upper))
    return (
        when(kind == "wildcard", wildcard_literals)
        .when(
            kind == "range", build_struct(array(common_prefix), default_affixes, empty)
        )
        .when(~text.rlike(_MODE_MODIFIERS), regex_literals)
        .otherwise(build_struct(default_affixes, default_affixes, empty))
    )


def with_anchors(clauses: DataFrame) -> DataFrame:
    """Explode each (kind, lower, upper) clause into one row per `anchor`, with its `place`.

    Wildcard and regex clauses store their pattern in `lower`.
    """
    kind, lower, upper, place = map(col, ("kind", "lower", "upper", "place"))
    prefixes, suffixes, infix = (
        col("literals")[field] for field in ("starts", "ends", "middle")
    )

    def get_anchor_length(literals: Column) -> Column:
        min_length = array_min(transform(literals, lambda literal: length(literal)))
        return array_max(F.filter(lit(_ANCHOR_LENGTHS), lambda n: n <= min_length))

    prefix_length = get_anchor_length(prefixes)
    suffix_length = get_anchor_length(suffixes)
    best_place = (
        when(suffix_length > prefix_length, -suffix_length)
        .when(prefix_length > 0, prefix_length)
        .when(infix != "", _INSIDE + length(infix))
        .when(
            (kind == "range") & coalesce(lower, upper).isNotNull(), _FIRST_BYTE_POSITION
        )
        .otherwise(0)
    )
    min_byte = coalesce(_first_byte(lower), lit(0))
    max_byte = greatest(coalesce(_first_byte(upper), lit(255)), min_byte)
    affixes = transform(
        when(place < 0, suffixes).otherwise(prefixes),
        lambda x: _prefix_or_suffix(x, place),
    )
    anchors = (
        when(
            place == _FIRST_BYTE_POSITION,
            sequence(min_byte, max_byte).cast("array<string>"),
        )
        .when(place > _INSIDE, array(infix))
        .otherwise(array_distinct(affixes))
    )
    return (
        with_pushdown_barrier(
            clauses, "literals", _extract_required_literals(kind, lower, upper)
        )
        .withColumn("place", best_place)
        .withColumn("anchor", explode(anchors))
        .drop("literals")
    )
