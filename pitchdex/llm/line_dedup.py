"""Removing repeated lines or paragraphs across a corpus, in built-in expressions alone.

A passage quoted in the middle of a line makes no line repeat. An optional second step finds those.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    decode,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    lower,
    md5,
    octet_length,
    posexplode,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    reverse,
    sort_array,
    struct,
    transform,
    trim,
    unhex,
    when,
)

from pitchdex.functions.binding import let, with_pushdown_barrier
from pitchdex.llm.results import (
    ROW_KEY,
    materialize_job,
    select_keyed_texts,
    remove_spans,
)
from pitchdex.llm.suffix_dedup import remove_repeated_passages
from pitchdex.operators.joins import skew_aware_join
from pitchdex.sources.scratch import materialize

# A unit owns the line breaks that end it, so the units of a text add up to the text.
UNIT_PATTERNS = {
    "line": r"[^\n]*+\n|[^\n]++",
    "paragraph": r"(?s).+?(?:\n(?:[ \t\r]*+\n)++|\z)",
}
_NON_WORD_CHAR = r"[^\p{L}\p{M}\p{N}]"


def normalize_unit(unit: Column) -> Column:
    """A unit's words in lower case, with single spaces and without punctuation.

    A unit without words, such as a row of dashes, keeps its marks. Only a blank one becomes empty.
    """
    # A lone space is already right; not matching it saves one replacement per word.
    words = trim(
        regexp_replace(
            lower(unit), f"{_NON_WORD_CHAR}(?:{_NON_WORD_CHAR}++|(?<! ))", " "
        )
    )
    marks = trim(regexp_replace(unit, r"(?U)\s++", " "))
    return when(unit.rlike(rf"\A{_NON_WORD_CHAR}*+\z"), marks).otherwise(words)


def _extract_unit_occurrences(
    docs: DataFrame, unit: str, min_chars: int, rank: Column
) -> DataFrame:
    """(doc_id, text_hash, digest, start, end, place) of each unit that is long enough to count."""
    pieces = posexplode(regexp_extract_all("text", lit(UNIT_PATTERNS[unit]), 0)).alias(
        "at", "unit"
    )
    units = select_keyed_texts(docs, rank.alias("rank")).select(
        *ROW_KEY, "rank", pieces
    )
    words = col("words")
    digests = with_pushdown_barrier(units, "words", normalize_unit(col("unit"))).select(
        *ROW_KEY,
        "rank",
        "at",
        octet_length("unit").alias("n_bytes"),
        when(length(words) >= max(min_chars, 1), unhex(md5(words))).alias("digest"),
    )
    distinct = digests.groupBy(*ROW_KEY, "at", "n_bytes", "digest").agg(
        F.min("rank").alias("rank")
    )
    end = F.sum("n_bytes").over(Window.partitionBy(*ROW_KEY).orderBy("at")).cast("int")
    place = struct(isnull("rank"), "rank", isnull("doc_id"), *ROW_KEY, "at")
    return distinct.select(
        *ROW_KEY,
        "digest",
        (end - col("n_bytes")).alias("start"),
        end.alias("end"),
        place.alias("place"),
    ).where(isnotnull("digest"))


def _trim_to_word_boundaries(padded: Column, span: Column) -> Column:
    """(start, end, n_words) of a span's whole words, given its text's bytes between two spaces."""
    # With a byte to spare on either side, and decoded so that each byte is one character.
    piece = decode(
        padded.substr(span.start + 1, span.end - span.start + 2), "ISO-8859-1"
    )
    both_ways = piece, reverse(piece)
    head, tail = (length(regexp_extract(it, r"\S*+\s*+", 0)) for it in both_ways)
    return struct(
        (span.start - 1 + head).alias("start"),
        (span.end + 1 - tail).alias("end"),
        (regexp_count(piece, lit(r"\s++")) - 1).alias("n_words"),
    )


def _find_duplicate_passages(docs: DataFrame, n_words: int) -> DataFrame:
    """(doc_id, text_hash, start, end) of the runs of `n_words` or more from earlier documents."""
    texts = select_keyed_texts(docs, concat(lit(" "), "text", lit(" ")).alias("padded"))
    found = remove_repeated_passages(texts, min_bytes=min(2 * n_words - 1, 255))
    spans = let(
        col("padded").cast("binary"),
        lambda padded: transform(
            "removed", lambda span: _trim_to_word_boundaries(padded, span)
        ),
    )
    runs = found.select(*ROW_KEY, inline(spans))
    return runs.where(col("n_words") >= n_words).drop("n_words")


def _merge_overlapping_spans(spans: DataFrame) -> DataFrame:
    """Make one span of those that overlap. Those that only touch stay apart."""
    in_order = Window.partitionBy(*ROW_KEY).orderBy("start", "end")
    reached = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    return (
        spans.withColumn("is_new", col("start") >= coalesce(reached, lit(0)))
        .withColumn("run", count_if("is_new").over(in_order))
        .groupBy(*ROW_KEY, "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
    )


def remove_repeated_units(
    docs: DataFrame,
    unit: str = "line",
    min_chars: int = 1,
    rank: Column | None = None,
    passage_words: int | None = None,
) -> DataFrame:
    """Keep the earliest occurrence of each line or paragraph, and cut the others from `text`.

    Units are equal if they are `normalised` alike. All but blank ones count, unless `min_chars` is
    raised to spare those of fewer normalised characters. Earliest means the lowest `rank`, if one
    is given, then the lowest `doc_id`, then the first in the text; nulls come last.

    With `passage_words`, a run that `remove_repeated_passages` finds in earlier documents is also
    cut, from its first whole word to its last, if it has that many. It may begin and end anywhere
    in a line. Such runs are compared as written and go by `doc_id`, so they exclude a `rank`.

    Adds `removed`, the cut units with their line breaks as byte offsets into the original text, and
    `n_removed`. Every row is returned. Null and empty texts stay as they are, and long ones are
    read whole. Rows with the same id and text count as one and get the same result; other ties in
    id are broken by a hash of the text.
    """
    if unit not in UNIT_PATTERNS:
        raise ValueError(f"unit must be one of {', '.join(UNIT_PATTERNS)}")
    if passage_words is not None and (passage_words < 9 or rank is not None):
        raise ValueError(
            "passage_words must be at least 9, and can't be combined with a rank"
        )

    def spans() -> DataFrame:
        passages = (
            _find_duplicate_passages(docs, passage_words) if passage_words else None
        )
        units = materialize(
            _extract_unit_occurrences(
                docs, unit, min_chars, lit(0) if rank is None else rank
            )
        )
        repeated = (
            units.groupBy("digest")
            .agg(F.min("place").alias("earliest"), count("*").alias("n"))
            .where("n > 1")
        )
        cut = skew_aware_join(units, repeated, "digest").where(
            col("place") != col("earliest")
        )
        if passages is not None:
            cut = _merge_overlapping_spans(cut.select(passages.columns).union(passages))
        removed = sort_array(collect_list(struct("start", "end"))).alias("removed")
        return cut.groupBy(*ROW_KEY).agg(removed)

    return remove_spans(docs, materialize_job(docs.sparkSession, spans))
