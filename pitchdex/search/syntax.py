"""Parse query strings into clause tables in Spark, so a whole query log runs as one batch.

A single regular expression tokenizes each query into items, one per row. For the full syntax,
window functions then match each query's parentheses and apply AND to its adjacent clauses.

Short syntax:  +must  -never  field:word  wild*rd  fuzy~1  "a phrase"  "near words"~3  word^2.5
Full syntax:   the above, plus  a AND b  a OR b  NOT a  (groups)  field:(a b)  [a TO b}  /regex/
               *:*  and backslash escapes
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    exists,
    lag,
    lead,
    length,
    lit,
    monotonically_increasing_id,
    posexplode_outer,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    size,
    struct,
    substr,
    transform,
    when,
)

from pitchdex.functions.analysis import WORD_CHARS
from pitchdex.functions.text import SPACE, SPACE_CHARS
from pitchdex.index.documents import CONTENT
from pitchdex.index.postings import Index, analyze_field
from pitchdex.search.boolean import rank_searches
from pitchdex.search.hits import DEFAULT_TOP_K, fetch_hit_details
from pitchdex.sources.scratch import materialize

_CLAUSE_COLUMNS = (
    "query_id clause_id parent_id occur kind field argument distance "
    "upper_bound with_lower with_upper"
).split()

_OPTIONAL_SPACE = f"{SPACE}*+"
_NUMBER = r"[0-9]++(?:\.[0-9]++)?"
_BOOST = rf"(?:\^(?<boost>{_NUMBER}))?"
_MAX_INT = 2**31 - 1

_LETTER = f"[{WORD_CHARS}.'’]"
_ITEM_END = f"(?![^{SPACE_CHARS}])"
_SHORT_BODIES = (
    r'(?<quoted>"[^"]*+")(?:~(?<slop>[0-9]++))?',
    rf"(?<word>{_LETTER}++)(?:(?<wild>[*?][{_LETTER}*?]*+)|(?<tilde>~[0-9]?))?",
)
_SHORT_ITEM = (
    rf"(?!(?:AND|OR|NOT){_ITEM_END})"
    r"(?<sign>[+-]?)"
    rf"(?:(?<field>{_LETTER}++):)?"
    rf"(?:{'|'.join(_SHORT_BODIES)})"
    rf"{_BOOST}{_ITEM_END}"
)

_TERM_START = rf'(?:\\.|[^{SPACE_CHARS}+\-!():^\[\]"{{}}~\\/])'
_TERM_END = rf"(?!{_TERM_START}|[+\-])"
_TERM = rf"(?!(?:AND|OR|NOT|&&|\|\|){_TERM_END}){_TERM_START}(?:{_TERM_START}|[+\-])*+"
_QUOTED = r'"(?:\\.|[^"\\])*+"'
_BOUND = rf"{_QUOTED}|[^{SPACE_CHARS}\]}}]++"
_BOUNDS = rf"{_OPTIONAL_SPACE}(?<lower>{_BOUND}){SPACE}++TO{SPACE}++(?<upper>{_BOUND}){_OPTIONAL_SPACE}"
_FULL_BODIES = (
    r"(?<open>\((?![~^]))",
    rf"(?<quoted>{_QUOTED})",
    r"(?<regex>/(?:\\.|[^/\\])*+/)",
    rf"(?<word>{_TERM})",
    rf"(?<from>[\[{{]){_BOUNDS}(?<to>[\]}}])",
)
_FULL_CLAUSE = (
    rf"(?:(?<conjunction>AND|OR|&&|\|\|){_TERM_END}{_OPTIONAL_SPACE})?"
    rf"(?:(?<sign>[+\-!]|NOT{_TERM_END}){_OPTIONAL_SPACE})?"
    rf"(?:(?<field>{_TERM}){_OPTIONAL_SPACE}:{_OPTIONAL_SPACE})?"
    rf"(?:{'|'.join(_FULL_BODIES)})"
)
# A closing parenthesis is a separate item, and carries its group's boost.
_FULL_ITEM = rf"(?:(?<close>\))|{_FULL_CLAUSE})(?<tilde>~(?:{_NUMBER})?)?{_BOOST}"


def _is_present(col_name: str) -> Column:
    return col(col_name) != ""


def _strip_delimiters(col_name: str) -> Column:
    """Remove the first and last character from a string column."""
    return substr(col_name, lit(2), length(col_name) - 2)


def _parse_tilde_value() -> Column:
    return substr("tilde", lit(2)).try_cast("double")


def _clamp_to_int(number: Column) -> Column:
    return when(number > _MAX_INT, _MAX_INT).otherwise(number).cast("int")


def _parse_short_clauses(items: DataFrame) -> DataFrame:
    kind = (
        when(_is_present("slop"), "near")
        .when(_is_present("quoted"), "phrase")
        .when(_is_present("wild"), "wildcard")
        .when(_is_present("tilde"), "fuzzy")
        .otherwise("terms")
    )
    sign = col("sign")
    return items.withColumns(
        {
            "parent_id": lit(None).cast("long"),
            "occur": when(sign == "+", "must")
            .when(sign == "-", "must_not")
            .otherwise("should"),
            "kind": kind,
            "field": when(_is_present("field"), col("field")).otherwise(CONTENT),
            "argument": concat(_strip_delimiters("quoted"), "word", "wild"),
            "distance": _clamp_to_int(
                coalesce(col("slop").try_cast("double"), _parse_tilde_value())
            ),
            "upper_bound": lit(None).cast("string"),
            "with_lower": lit(True),
            "with_upper": lit(True),
        }
    )


def _unescape(text: Column) -> Column:
    return regexp_replace(text, r"(?s)\\(.)", "$1")


def _resolve_nesting(items: DataFrame) -> DataFrame:
    """Resolve each item's parent_id, occur and field, and flag queries with invalid nesting."""
    query_window = Window.partitionBy("query_id")
    ordered_window = query_window.orderBy("clause_id")
    opens = _is_present("open").cast("int")
    closes = _is_present("close").cast("int")
    # Parentheses belong to the enclosing level, so matching pairs are adjacent within that level.
    items = items.withColumn(
        "level", F.sum(opens - closes).over(ordered_window) - opens
    )
    level_window = Window.partitionBy("query_id", "level").orderBy("clause_id")

    is_and = col("conjunction").isin("AND", "&&")
    precedes_and = when(
        _is_present("open"), lead(is_and, 2).over(level_window)
    ).otherwise(lead(is_and).over(level_window))
    occur = (
        when(col("sign").isin("-", "!", "NOT"), "must_not")
        .when((col("sign") == "+") | is_and | precedes_and, "must")
        .otherwise("should")
    )
    is_first_in_group = lag(_is_present("open"), 1, True).over(ordered_window)
    items = items.withColumns(
        {
            "occur": occur,
            "boost": when(
                _is_present("open"), lead("boost").over(level_window)
            ).otherwise(col("boost")),
            "closed_at": when(
                _is_present("open"), lead("clause_id").over(level_window)
            ),
            "misplaced": (col("level") < 0)
            | (is_first_in_group & (_is_present("conjunction") | _is_present("close"))),
        }
    )

    group = when(_is_present("open"), struct("clause_id", "closed_at", "field"))
    clause_id = col("clause_id")
    ancestors = F.filter(
        "groups", lambda g: (g.clause_id < clause_id) & (clause_id < g.closed_at)
    )
    inherited_field = array_max(F.filter(ancestors, lambda g: g.field != "")).field
    field = coalesce(
        when(_is_present("field"), col("field")), inherited_field, lit(CONTENT)
    )
    is_well_formed = (F.sum(opens - closes).over(query_window) == 0) & ~bool_or(
        "misplaced"
    ).over(query_window)
    return items.withColumn(
        "groups", collect_list(group).over(query_window)
    ).withColumns(
        {
            "parent_id": array_max(ancestors).clause_id,
            "field": _unescape(field),
            "readable": col("readable") & is_well_formed,
        }
    )


def _drop_empty_items(items: DataFrame) -> DataFrame:
    """Drop closing parentheses, items containing only stop words, and groups left empty.

    These items can never match, so `cup AND the` would otherwise return no results.
    """
    kind = col("kind")
    query_window = Window.partitionBy("query_id").orderBy("clause_id")
    has_terms = exists(
        analyze_field(col("field"), col("argument")), lambda term: term != ""
    )
    is_searchable = when(kind.isin("terms", "near"), has_terms).otherwise(
        kind != "group"
    )
    flagged = items.withColumn("searches", is_searchable)
    counted = flagged.withColumn("n", count_if("searches").over(query_window))
    count_at_close = lead("n").over(
        Window.partitionBy("query_id", "level").orderBy("clause_id")
    )
    is_non_empty = when(kind == "group", count_at_close > col("n")).otherwise(
        col("searches")
    )
    return counted.withColumn("needed", is_non_empty).where("needed OR NOT readable")


def _wildcard_as_regex(word: Column) -> Column:
    """Convert a wildcard pattern to a regex, since wildcard clauses don't support escapes."""

    def translate_token(token: Column) -> Column:
        literal = regexp_replace(_unescape(token), r"\p{Punct}", r"\\$0")
        return when(token == "*", ".*").when(token == "?", ".").otherwise(literal)

    return array_join(
        transform(regexp_extract_all(word, lit(r"\\?."), 0), translate_token), ""
    )


def _parse_range_bound(col_name: str) -> Column:
    unquoted = when(
        col(col_name).rlike(f"^{_QUOTED}$"), _strip_delimiters(col_name)
    ).otherwise(col(col_name))
    return when(_is_present(col_name) & (col(col_name) != "*"), _unescape(unquoted))


def _parse_full_clauses(items: DataFrame) -> DataFrame:
    word = col("word")
    is_wildcard = word.rlike(r"\A(?:\\.|[^\\*?])*+[*?]")
    is_wildcard_with_escapes = is_wildcard & word.contains("\\")
    kind = (
        when(_is_present("open"), "group")
        .when(_is_present("quoted"), "near")
        .when(_is_present("from"), "range")
        .when((col("field") == "*") & (word == "*"), "all")
        .when(_is_present("regex") | is_wildcard_with_escapes, "regex")
        .when(is_wildcard, "wildcard")
        .when(
            _is_present("word"), when(_is_present("tilde"), "fuzzy").otherwise("terms")
        )
    )
    argument = (
        when(_is_present("from"), _parse_range_bound("lower"))
        .when(_is_present("regex"), _strip_delimiters("regex"))
        .when(is_wildcard_with_escapes, _wildcard_as_regex(word))
        .otherwise(_unescape(concat(_strip_delimiters("quoted"), word)))
    )
    # For a fuzzy term, a value between 0 and 1 is a minimum similarity; convert to edit distance.
    tilde_value = _parse_tilde_value()
    max_edits = when(
        (tilde_value > 0) & (tilde_value < 1), (1 - tilde_value) * length(word) + 1e-9
    )
    max_edits = max_edits.otherwise(tilde_value)
    clauses = _resolve_nesting(items).withColumns(
        {
            "kind": kind,
            "argument": argument,
            "distance": _clamp_to_int(
                when(_is_present("word"), max_edits).otherwise(tilde_value)
            ),
            "upper_bound": _parse_range_bound("upper"),
            "with_lower": col("from") == "[",
            "with_upper": col("to") == "]",
        }
    )
    return materialize(_drop_empty_items(clauses))


@dataclass(frozen=True)
class QuerySyntax:
    """A regex matching one query item, and a function converting its named groups to clauses."""

    item: str
    interpret: Callable[[DataFrame], DataFrame]

    def read(self, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return each distinct `query_text` with a generated `query_id`, and the parsed clauses.

        Clauses of a query with a syntax error have `readable` set to false.
        """
        text = col("query_text")
        item_pattern = rf"\G{_OPTIONAL_SPACE}(?:{self.item})"
        matches = regexp_extract_all(text, lit(item_pattern), 0)
        remainder = substr(text, length(array_join("items", "")) + 1)
        is_valid = (size("items") > 0) & remainder.rlike(rf"\A{_OPTIONAL_SPACE}\z")
        queries = requests.select(text).dropna().distinct().withColumn("items", matches)
        items = queries.withColumn("readable", is_valid).select(
            text, "readable", posexplode_outer("items").alias("at", "item")
        )
        capture_cols = {
            name: regexp_extract("item", item_pattern, group_index)
            for group_index, name in enumerate(
                re.findall(r"\(\?<(\w+)>", item_pattern), start=1
            )
        }
        # A query's items stay together in one partition, so their ids are consecutive.
        position = coalesce("at", lit(0))
        id_cols = {
            "clause_id": monotonically_increasing_id(),
            "query_text": when(position == 0, text),
        }
        items = materialize(items.withColumns({**id_cols, **capture_cols}))
        items = items.withColumn("query_id", col("clause_id") - position)
        boost = col("boost").try_cast("double").alias("boost")
        clauses = self.interpret(items.drop(text)).select(
            *_CLAUSE_COLUMNS, boost, "readable"
        )
        return items.select("query_id", text).dropna(), clauses


SHORT_SYNTAX = QuerySyntax(_SHORT_ITEM, _parse_short_clauses)
FULL_SYNTAX = QuerySyntax(_FULL_ITEM, _parse_full_clauses)


def search_typed(
    index: Index,
    requests: DataFrame,
    syntax: QuerySyntax = FULL_SYNTAX,
    k: int = DEFAULT_TOP_K,
    fetch: bool = True,
) -> DataFrame:
    """Return (query_text, rank, doc_id, score) per distinct query, plus hit details if `fetch`.

    A query that fails to parse produces a single row with rank 0.
    """
    queries, clauses = syntax.read(requests)
    is_valid = col("readable")
    hits = rank_searches(index, clauses.where(is_valid), k)
    hits = fetch_hit_details(hits, index.docs) if fetch else hits
    invalid_queries = (
        clauses.where(~is_valid).select("query_id", lit(0).alias("rank")).distinct()
    )
    results = hits.unionByName(invalid_queries, allowMissingColumns=True)
    return queries.join(results, "query_id").drop("query_id")
