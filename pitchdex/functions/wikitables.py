"""Parse wikitext tables and extract match histories from them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_min,
    array_position,
    array_remove,
    concat,
    flatten,
    get,
    isnotnull,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    split,
    struct,
    transform,
    when,
)

from pitchdex.functions.binding import let
from pitchdex.functions.text import strip
from pitchdex.functions.wikitext import clean_wikitext

MATCH_COLUMNS = ("year", "rival", "score")

# These patterns expect trimmed lines, each preceded by a newline.
_TABLE_BODY = r"\n\{\|[^\n]*+((?:\n(?!\{\||\|\})[^\n]*+)*+)"
_NON_CELL_LINE = r"\n(?:\|\+|(?![!|]))[^\n]*+"
_ROW_DELIMITER = r"\n\|-[^\n]*+"
_CELL_DELIMITER = r"\n[!|]|!!|\|\|"

_YEAR = r"\A[0-9]{4}\z"
_SCORE = r"\A([0-9]{1,3})[-–]([0-9]{1,3})\z"


def _drop_first(items: Column) -> Column:
    return F.filter(items, lambda _, i: i > 0)


def extract_table_rows(markup: Column) -> Column:
    """Extract the markup of each table's rows that have cells. A nested table ends its parent."""
    lines = transform(split(markup, "\n"), strip)
    text = concat(lit("\n"), array_join(lines, "\n"))
    return transform(
        regexp_extract_all(text, lit(_TABLE_BODY), 1),
        lambda table: array_remove(
            split(regexp_replace(table, _NON_CELL_LINE, ""), _ROW_DELIMITER), ""
        ),
    )


def extract_row_cells(row: Column) -> Column:
    """Extract the markup of each cell in a row returned by `extract_table_rows`."""
    return _drop_first(split(row, _CELL_DELIMITER))


def _parse_match(values: Column) -> Column:
    year, rival, score = (values[i] for i in range(len(MATCH_COLUMNS)))
    goals = (regexp_extract(score, _SCORE, group).cast("int") for group in (1, 2))
    fields = zip(
        (year.cast("int"), rival, *goals),
        ("year", "rival", "goals_for", "goals_against"),
    )
    is_valid = year.rlike(_YEAR) & (rival != "") & score.rlike(_SCORE)
    return when(is_valid, struct(*(value.alias(name) for value, name in fields)))


def _extract_table_matches(rows: Column) -> Column:
    def find_column_positions(header: Column) -> Column:
        return array(
            *(array_position(header, name).cast("int") for name in MATCH_COLUMNS)
        )

    def parse_row(row: Column, positions: Column) -> Column:
        values = transform(
            positions, lambda pos: clean_wikitext(get(extract_row_cells(row), pos - 1))
        )
        return let(values, _parse_match)

    def parse_rows(positions: Column) -> Column:
        parsed_rows = transform(
            _drop_first(rows), lambda row: parse_row(row, positions)
        )
        return when(array_min(positions) > 0, F.filter(parsed_rows, isnotnull))

    header = transform(
        extract_row_cells(get(rows, 0)), lambda cell: lower(clean_wikitext(cell))
    )
    return let(let(header, find_column_positions), parse_rows)


def match_history(markup: Column) -> Column:
    """Extract an array of (year, rival, goals_for, goals_against) structs in page order.

    A table is parsed if its header row contains all `MATCH_COLUMNS`, in any case and order. A data
    row is kept if its cleaned cells hold a four-digit year, a rival, and a score such as `2-1`
    (with a hyphen or an en dash).
    """
    return flatten(
        F.filter(
            transform(extract_table_rows(markup), _extract_table_matches), isnotnull
        )
    )
