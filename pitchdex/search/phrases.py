"""Phrase and proximity search over positional postings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_intersect,
    array_min,
    array_remove,
    array_union,
    col,
    collect_list,
    element_at,
    explode,
    flatten,
    get,
    greatest,
    inline,
    least,
    lit,
    row_number,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from pitchdex.functions.analysis import group_positions_by_term, to_term_positions
from pitchdex.functions.binding import let
from pitchdex.index.postings import TERM_KEY, Index, analyze_field
from pitchdex.operators.joins import skew_aware_join
from pitchdex.search.scoring import (
    join_candidate_postings,
    look_up_terms,
    tf_saturation,
)
from pitchdex.sources.scratch import MaterializedTable, measure

_MATCH_COLUMNS = ("clause_id", "doc_id", "dl")


def _min_spread(
    anchor_pos: Column, other_words: Column, nearby_tokens: Column
) -> Column:
    """Return the minimum spread of a phrase match whose first word is at `anchor_pos`.

    A word at `pos` implies that the phrase starts at `pos - offset`; the spread is the range of
    these starts. For each candidate minimum start, every word is greedily assigned its earliest
    unused position that respects that minimum. `other_words` is sorted by term, so a repeated term
    resumes after its previously assigned position.
    """

    def compute_spread(min_start: Column) -> Column:
        def assign_position(acc: Column, word: Column) -> Column:
            def is_available(token: Column) -> Column:
                is_unused = (acc.term != word.term) | (token.pos > acc.pos)
                return (
                    (token.term == word.term)
                    & (token.pos - word.offset >= min_start)
                    & is_unused
                )

            def update_state(pos: Column) -> Column:
                max_start = greatest(acc.high, pos - word.offset)
                return when(
                    acc.isNotNull() & pos.isNotNull(),
                    make_state(word.term, pos, max_start),
                )

            return let(get(F.filter(nearby_tokens, is_available), 0).pos, update_state)

        return (
            aggregate(
                other_words,
                make_state(lit(""), anchor_pos, anchor_pos),
                assign_position,
            ).high
            - min_start
        )

    def make_state(term: Column, pos: Column, max_start: Column) -> Column:
        return struct(term, pos, max_start).cast(
            "struct<term: string, pos: int, high: int>"
        )

    def get_candidate_starts(word: Column) -> Column:
        occurrences = F.filter(nearby_tokens, lambda token: token.term == word.term)
        return transform(
            occurrences, lambda token: least(token.pos - word.offset, anchor_pos)
        )

    candidate_starts = array_union(
        flatten(transform(other_words, get_candidate_starts)), array(anchor_pos)
    )
    return array_min(transform(candidate_starts, compute_spread))


def _sloppy_frequency(words: Column, postings: Column, slop: Column) -> Column:
    """Sum 1 / (1 + spread) over the first word's occurrences whose spread is within `slop`."""

    def to_tokens(posting: Column) -> Column:
        term = posting.term.alias("term")
        return transform(posting.positions, lambda pos: struct(pos.alias("pos"), term))

    other_words = sort_array(F.slice(words, 2, size(words)))
    max_distance = slop.cast("long") + element_at(words, -1).offset

    def sum_weights(tokens: Column) -> Column:
        def compute_weight(token: Column, i: Column) -> Column:
            # Positions are distinct, so all tokens within `max_distance` lie in a slice around `i`.
            radius = least(max_distance, size(tokens)).cast("int")
            window = F.slice(tokens, greatest(i - radius, lit(0)) + 1, 2 * radius + 1)
            nearby_tokens = F.filter(
                window,
                lambda other: F.abs(other.pos - token.pos).between(1, max_distance),
            )
            spread = let(
                nearby_tokens,
                lambda nearby: _min_spread(token.pos, other_words, nearby),
            )
            weight = let(
                spread,
                lambda min_spread: when(min_spread <= slop, 1 / (1 + min_spread)),
            )
            return when(token.term == words[0].term, weight)

        weights = array_compact(transform(tokens, compute_weight))
        return aggregate(weights, lit(0.0), lambda acc, weight: acc + weight)

    return let(sort_array(flatten(transform(postings, to_tokens))), sum_weights)


def _exact_frequency(words: Column, postings: Column) -> Column:
    """Count exact phrase occurrences by intersecting the start positions implied by each word."""

    def get_starts(word: Column) -> Column:
        word_posting = get(
            F.filter(postings, lambda posting: posting.term == word.term), 0
        )
        return transform(word_posting.positions, lambda pos: pos - word.offset)

    def intersect_starts(acc: Column, word: Column) -> Column:
        return array_intersect(acc, get_starts(word))

    return size(
        aggregate(
            F.slice(words, 2, size(words)), get_starts(words[0]), intersect_starts
        )
    )


def build_phrase_terms(clauses: DataFrame) -> DataFrame:
    """Build the query terms for phrase and near clauses, flagging the first term with `leads`.

    Every row contains its clause's `slop`. The first term's row also contains all the clause's
    `words` as an array of (term, offset), with offsets relative to the first word.
    """
    tokens = analyze_field(col("field"), col("argument"))
    slop = when(col("kind") == "near", greatest("distance", lit(0))).otherwise(0)
    analyzed = clauses.withColumn("slots", tokens).withColumn(
        "words", to_term_positions(col("slots"))
    )
    first_word = col("words")[0]
    is_lead_term = col("term") == first_word.term

    def to_relative_offset(word: Column) -> Column:
        return struct(
            word.term.alias("term"), (word.pos - first_word.pos).alias("offset")
        )

    return analyzed.select("*", inline(group_positions_by_term(col("slots")))).select(
        "clause_id",
        *TERM_KEY,
        size("positions").alias("weight"),
        is_lead_term.alias("leads"),
        slop.alias("slop"),
        when(is_lead_term, transform("words", to_relative_offset)).alias("words"),
    )


def compute_phrase_frequencies(
    index: Index, terms: MaterializedTable, *extra_cols: str
) -> DataFrame:
    """Return (clause_id, doc_id, dl, tf) for each phrase match, plus `extra_cols` from `terms`.

    The positions of a clause's terms are collected into one row per document, so exact and sloppy
    phrases share one pass over the postings.
    """
    candidates = (
        join_candidate_postings(index, terms, ["clause_id"])
        .groupBy(*_MATCH_COLUMNS)
        .agg(
            collect_list(struct("term", "positions")).alias("held"),
            F.sum("weight").alias("n_held"),
        )
    )
    words, postings, slop = map(col, ("words", "held", "slop"))
    phrases = terms.narrow(lambda df: df.where(words.isNotNull()))
    with_all_terms = skew_aware_join(
        candidates, phrases, "clause_id", costly=True
    ).where("n_held = size(words)")
    tf = _exact_frequency(words, postings).cast("double")
    if terms.metrics["most_slop"]:
        tf = when(slop > 0, _sloppy_frequency(words, postings, slop)).otherwise(tf)
    return with_all_terms.select(
        *_MATCH_COLUMNS, explode(array_remove(array(tf), 0.0)).alias("tf"), *extra_cols
    )


def measure_phrases(terms: DataFrame) -> MaterializedTable:
    """Materialize `build_phrase_terms` output with its max slop for `compute_phrase_frequencies`."""
    return measure(terms, most_slop=F.max("slop"))


def match_phrases(index: Index, clauses: DataFrame) -> DataFrame:
    """Return (clause_id, doc_id, score) for phrase and near clauses, each scored as one BM25 term."""
    terms, filtered_index = look_up_terms(index, build_phrase_terms(clauses))
    clause_window = Window.partitionBy("clause_id")
    with_rarest_lead = terms.withColumns(
        {
            "idf": F.sum(col("weight") * col("idf")).over(clause_window),
            "leads": row_number().over(clause_window.orderBy("df", "term")) == 1,
        }
    )
    matches = compute_phrase_frequencies(
        filtered_index, measure_phrases(with_rarest_lead), "idf", "avgdl", "k1", "b"
    )
    return matches.select(
        "clause_id", "doc_id", (col("idf") * tf_saturation()).alias("score")
    )
