"""Term expansion: finding the indexed terms that match wildcard, regex, range and fuzzy clauses.

Comparing every clause with every term would be quadratic. Instead, clauses and terms are
equi-joined on a blocking key that any match must share, and only those candidate pairs are tested.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    from_json,
    greatest,
    least,
    levenshtein,
    lit,
    lower,
    overlay,
    sequence,
    substring,
    try_divide,
    when,
)

from pitchdex.index.documents import URL
from pitchdex.index.postings import TERM_KEY
from pitchdex.operators.joins import skew_aware_join
from pitchdex.operators.ordering import top_k
from pitchdex.search.anchors import term_anchors, with_anchors
from pitchdex.search.patterns import is_full_match, wildcard_as_regex
from pitchdex.sources.scratch import measure

DEFAULT_EDITS = 2
FUZZY_EXPANSIONS = 50

_VARIANT_LENGTH = 8
_VARIANT_EDITS = 2
# A term has up to 37 deletion variants, so direct comparison is cheaper for fewer words than that.
_MAX_WORDS_FOR_LENGTH_JOIN = 32


def normalize_case_for_field(column: str) -> Column:
    """Lowercase a clause argument to match the index, except for the case-sensitive URL field."""
    return when(col("field") == URL, col(column)).otherwise(lower(column))


def find_candidate_terms(
    vocabulary: DataFrame, clauses: DataFrame
) -> tuple[DataFrame, bool]:
    """Return the clause-term pairs that share an anchor, and whether any clause has a `pattern`."""
    kind, text = col("kind"), col("lower")
    pattern = when(kind == "wildcard", wildcard_as_regex(text)).when(
        kind == "regex", text
    )
    bounds = {
        "lower": normalize_case_for_field("argument"),
        "upper": normalize_case_for_field("upper_bound"),
    }
    anchored_clauses = with_anchors(
        clauses.withColumns(bounds).drop("argument", "upper_bound")
    )
    clause_table = measure(
        anchored_clauses.withColumn("pattern", pattern),
        places=collect_set("place").cast("string"),
        n_patterns=count("pattern"),
    )
    anchor_positions = from_json(lit(clause_table.metrics["places"]), "array<int>")
    anchored_terms = vocabulary.select(
        *TERM_KEY, explode(anchor_positions).alias("place")
    )
    anchored_terms = anchored_terms.withColumn(
        "anchor", explode(term_anchors(col("term"), col("place")))
    )
    candidates = skew_aware_join(
        anchored_terms, clause_table, ["field", "place", "anchor"]
    )
    return candidates, clause_table.metrics["n_patterns"] > 0


def fitting_terms(vocabulary: DataFrame, clauses: DataFrame) -> DataFrame:
    """Return (clause_id, field, term) for terms that match wildcard, regex and range clauses.

    A malformed regex matches nothing. A clause with no literal to anchor on gets the empty
    anchor and is tested against every term in its field.
    """
    candidates, has_patterns = find_candidate_terms(vocabulary, clauses)
    in_range = """
        coalesce(term > lower OR with_lower AND term = lower, true)
        AND coalesce(term < upper OR with_upper AND term = upper, true)
    """
    is_range = col("kind") == "range"
    matches_pattern = (
        is_full_match(col("term"), col("pattern")) if has_patterns else False
    )
    matches = candidates.where(~is_range | expr(in_range)).where(
        is_range | matches_pattern
    )
    return matches.select("clause_id", *TERM_KEY)


def _with_deletion_variants(
    df: DataFrame, column: str, max_deletions: Column
) -> DataFrame:
    """Emit one row per `variant`: the word's prefix with up to `max_deletions` characters removed."""
    df = df.withColumns(
        {"variant": substring(column, 1, _VARIANT_LENGTH), "at": lit(1)}
    )
    for step in range(_VARIANT_EDITS):
        past_end = F.length("variant") + 1
        start_pos = when(max_deletions > step, least("at", past_end)).otherwise(
            past_end
        )
        df = df.withColumn("at", explode(sequence(start_pos, past_end)))
        df = df.withColumn("variant", overlay("variant", lit(""), "at", 1))
    return df.drop("at")


def _join_terms_by_length(vocabulary: DataFrame, words: DataFrame) -> DataFrame:
    """Join each word to the terms in its field whose length differs by at most `max_edits`."""
    length = F.length("word")
    tolerance = greatest("max_edits", lit(0))
    words_by_length = words.withColumn(
        "length", explode(sequence(length - tolerance, length + tolerance))
    )
    terms = vocabulary.withColumn("length", F.length("term"))
    return skew_aware_join(terms, words_by_length, ["field", "length"]).drop("length")


def find_fuzzy_terms(vocabulary: DataFrame, words: DataFrame) -> DataFrame:
    """Join distinct (field, word, max_edits) rows to the terms within that many `edits`.

    If two words are within edit distance d, deleting at most d characters from each one's prefix
    yields a common variant. Joining on those variants therefore misses no pair. Candidates are then
    verified using the Levenshtein distance between the full words.
    """
    word_table = measure(words, most=F.max("max_edits"))
    if word_table.n_rows <= _MAX_WORDS_FOR_LENGTH_JOIN:
        candidates = _join_terms_by_length(vocabulary, word_table.df)
    else:
        can_use_variants = col("max_edits") <= _VARIANT_EDITS
        candidates = skew_aware_join(
            _with_deletion_variants(
                vocabulary, "term", lit(word_table.metrics["most"])
            ),
            _with_deletion_variants(
                word_table.df.where(can_use_variants), "word", col("max_edits")
            ),
            ["field", "variant"],
        ).drop("variant")
        if word_table.metrics["most"] > _VARIANT_EDITS:
            candidates = candidates.unionByName(
                _join_terms_by_length(
                    vocabulary, word_table.df.where(~can_use_variants)
                )
            )
    length_filtered = candidates.where(
        F.abs(F.length("word") - F.length("term")) <= col("max_edits")
    )
    with_distance = length_filtered.withColumn("edits", levenshtein("word", "term"))
    return with_distance.where(col("edits") <= col("max_edits")).distinct()


def fuzzy_terms(vocabulary: DataFrame, clauses: DataFrame) -> DataFrame:
    """Expand fuzzy clauses into the closest terms by edit distance, weighted by similarity."""
    word = normalize_case_for_field("argument")
    # A term whose edit distance reaches the word's length cannot have a positive weight.
    max_edits = least(coalesce("distance", lit(DEFAULT_EDITS)), F.length(word) - 1)
    words = clauses.where(word != "").select(
        "clause_id", "field", word.alias("word"), max_edits.alias("max_edits")
    )
    weight = 1 - try_divide("edits", least(F.length("word"), F.length("term")))
    candidates = find_fuzzy_terms(vocabulary.select(*TERM_KEY), words).withColumn(
        "weight", weight
    )
    closest_terms = top_k(
        candidates.where("weight > 0"),
        ["clause_id"],
        ["edits", "term"],
        FUZZY_EXPANSIONS,
    )
    return closest_terms.select("clause_id", *TERM_KEY, "weight")
