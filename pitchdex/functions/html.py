"""Extract paragraph text and links from HTML pages.

Crawled pages contain unclosed paragraphs, markup inside scripts and `>` inside attribute values, so
these patterns consume whole tags. Repeated groups are possessive to avoid stack overflows on long
pages. Unterminated markup is treated as plain text and is not repeatedly rescanned.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    substr,
    when,
)

from pitchdex.functions.binding import let
from pitchdex.functions.entities import decode_entities
from pitchdex.functions.text import collapse_whitespace, apply_regex_rules

# Closing any of these elements also ends an open paragraph.
PARAGRAPH_END_TAGS = ("p", "article", "section", "div", "td", "li", "body", "html")

_TAG_NAME_END = r"(?=[\s/>])"
_VALUE = r"""(?:"[^"]*+"|'[^']*+'|(?!["'])[^\s>]*+)"""
_ATTR_VALUE_WITH_TAG = r"""(?:"[^"]*?|'[^']*?|(?!["'])[^\s>]*?)</?[A-Za-z]"""
_TAG_REST = rf"(?:[^>=]++|=\s*+{_VALUE})*+>"
_TAG_BODY = rf"/?[A-Za-z]{_TAG_REST}"
# After an unterminated tag, no tag can end until an attribute value contains another tag's start.
_UNCLOSED_TAG = (
    rf"""/?[A-Za-z](?:[^>]*+\z|(?:[^>=]++|=\s*+(?!{_ATTR_VALUE_WITH_TAG}){_VALUE})*+)"""
)
_TEXT_BEFORE_TAG = rf"\G((?:[^<]++|<(?!{_TAG_BODY})(?:{_UNCLOSED_TAG})?+)*+)"

_INVISIBLE = rf"(?is)<(?:!--.*?-->|(script|style){_TAG_NAME_END}.*?</\1\s*>)"
_INVISIBLE_OR_UNCLOSED = (
    rf"(?is)<(?:!--.*?(?:-->|\z)|(script|style){_TAG_NAME_END}.*?(?:</\1\s*>|\z))"
)
# Rules keyed by closing delimiter. They entity-encode one character of the opening delimiter so
# that it is parsed as plain text.
_OPENER_ESCAPE_RULES = {
    "-->": [("<!--", "&#60;!--")],
    r"</script\s*>": [
        (f"(<[sS]){char}(?=(?i:ript))", f"$1&#{ord(char)};") for char in "cC"
    ],
    r"</style\s*>": [
        (f"(<[sS]){char}(?=(?i:yle))", f"$1&#{ord(char)};") for char in "tT"
    ],
}


def _pattern_up_to(tag: str) -> str:
    """Build a pattern matching all text and tags up to the next `tag` or the end of the page."""
    return rf"(?:[^<]++|(?!{tag})<(?:{_TAG_BODY}|{_UNCLOSED_TAG})?+)*+"


_OPEN_PARAGRAPH = rf"<[pP]{_TAG_NAME_END}{_TAG_REST}"
_BETWEEN_PARAGRAPHS = (
    rf"/(?i:{'|'.join(PARAGRAPH_END_TAGS)}){_TAG_NAME_END}{_TAG_REST}"
    rf"{_pattern_up_to(_OPEN_PARAGRAPH)}(?:{_OPEN_PARAGRAPH})?+"
)

_HREF = r"(?i:href)(?=[\s/>=])"
_UP_TO_HREF = (
    rf"<[aA]{_TAG_NAME_END}(?:[\s/]++|(?!{_HREF})[^\s/>=]++|=\s*+{_VALUE})*+{_HREF}"
)
_OPEN_LINK = _UP_TO_HREF + _TAG_REST
_ANY_A_TAG = rf"</?[aA]{_TAG_NAME_END}{_TAG_REST}"
_NEXT_LINK = (
    rf"\G{_pattern_up_to(_OPEN_LINK)}({_OPEN_LINK}{_pattern_up_to(_ANY_A_TAG)})"
)
_HREF_VALUE = rf"""\A{_UP_TO_HREF}\s*+=\s*+["']?+((?<=")[^"]*+|(?<=')[^']*+|[^\s>]*+)"""


def _escape_unclosed_openers(html: Column, closer: str) -> Column:
    """Escape opening delimiters after the last `closer` so they are treated as plain text."""

    def escape_tail(page: Column) -> Column:
        head = regexp_extract(page, rf"(?is)\A.*{closer}", 0)
        return concat(
            head,
            apply_regex_rules(
                substr(page, length(head) + 1), _OPENER_ESCAPE_RULES[closer]
            ),
        )

    return let(html, escape_tail)


def _strip_invisible(html: Column) -> Column:
    """Replace each comment, script and style element with a space."""
    # On the fast path, an unclosed element consumes the rest of the page, including the appended
    # sentinel newline. A missing sentinel triggers the fallback.
    fast_path = regexp_replace(concat(html, lit("\n")), _INVISIBLE_OR_UNCLOSED, " ")
    fallback = regexp_replace(
        reduce(_escape_unclosed_openers, _OPENER_ESCAPE_RULES, html), _INVISIBLE, " "
    )
    return let(
        fast_path, lambda page: when(page.endswith("\n"), page).otherwise(fallback)
    )


def paragraph_text(html: Column) -> Column:
    """Extract all paragraph text, replacing each tag with a space. Null input returns null."""
    # Prepend a closing tag so content before the first paragraph is dropped like content between
    # paragraphs.
    page = concat(lit("</p>"), _strip_invisible(html))
    markup_pattern = f"{_TEXT_BEFORE_TAG}<(?:{_BETWEEN_PARAGRAPHS}|{_TAG_BODY})"
    return collapse_whitespace(
        decode_entities(regexp_replace(page, markup_pattern, "$1 "))
    )


def link_elements(html: Column) -> Column:
    """Extract each link's markup (an `a` tag with an href, plus its content) in document order."""
    return regexp_extract_all(_strip_invisible(html), lit(_NEXT_LINK), 1)


def link_href(element: Column) -> Column:
    """Extract the href from an element returned by `link_elements`."""
    return decode_entities(regexp_extract(element, _HREF_VALUE, 1), in_attribute=True)


def extract_anchor_text(element: Column) -> Column:
    """Extract the visible text from an element returned by `link_elements`."""
    text = regexp_replace(element, f"{_TEXT_BEFORE_TAG}<{_TAG_BODY}", "$1 ")
    return collapse_whitespace(decode_entities(text))
