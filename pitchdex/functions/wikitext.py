"""Extract plain text, links and infobox entries from wikitext."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    struct,
    substr,
    substring_index,
    transform,
    upper,
    when,
)

from pitchdex.functions.binding import let
from pitchdex.functions.text import SPACE, apply_regex_rules, strip, to_unicode_pattern


class RewriteRule(NamedTuple):
    """A regex pattern and its replacement.

    If `opener` matches but the full pattern fails, `futile` matches the following span in which the
    pattern would also fail at every other opener. That span is skipped in one step, so unclosed
    markup is processed in linear time.
    """

    pattern: str
    replacement: str = ""
    opener: str = ""
    futile: str = ""

    def compiled(self) -> tuple[str, str]:
        """Return the (pattern, replacement) pair for `apply_regex_rules`."""
        if not self.opener:
            return to_unicode_pattern(self.pattern), self.replacement
        skip_pattern = f"(?<=(?<opener>{self.opener}))(?<futile>{self.futile})"
        pattern = (
            f"{self.opener}(?:{self.pattern.removeprefix(self.opener)}|{skip_pattern})"
        )
        return to_unicode_pattern(pattern), self.replacement + "${opener}${futile}"


# Markup patterns and their replacements. Rule order affects the output, including residual markup.
MARKUP_RULES = (
    RewriteRule(r"\{\{.*?\}\}", "", r"\{\{", ".*"),  # single-line templates
    RewriteRule(r"\[\[File:.*?\]\]", "", r"\[\[File:", ".*"),
    RewriteRule(r"\[\[Image:.*?\]\]", "", r"\[\[Image:", ".*"),
    RewriteRule(
        r"<ref[^>]*/>", "", "<ref", "[^>]*"
    ),  # self-closing refs, which aren't opening tags
    RewriteRule(r"<ref[^>]*>.*?</ref>", "", "<ref", "[^>]*+(?:.*>)?"),
    RewriteRule(r"\[http[^\]]*\]", "", r"\[http", r"[^\]]*"),  # external links
    RewriteRule(
        r"\[\[(?:[^\]|]*\|)?([^\]]+)\]\]", "$1", r"\[\[", r"[^\]]*"
    ),  # keep link labels
    RewriteRule(r"<!--.*?-->", "", "<!--", ".*"),
    RewriteRule(r"<style[^>]*>(?s:.*?)</style>", "", "<style", "(?s:.*)"),
    RewriteRule(r"<script[^>]*>(?s:.*?)</script>", "", "<script", "(?s:.*)"),
    RewriteRule(r"<[^>]+>", "", "<", "[^>]*"),
    RewriteRule(r"'{2,}"),  # bold and italics
    RewriteRule(r"[\r\n\t]+", " "),  # later rules operate on a single line
    RewriteRule(r"\s{2,}", " "),
    RewriteRule(r"==.*?=="),  # headings
    RewriteRule(r"\{\|.*?\|\}", "", r"\{\|", ".*"),  # tables
    RewriteRule(
        r"\[\[:?[^\]|]+\|", "", r"\[\[", r"[^\]|]*"
    ),  # residual markup from nested links
    RewriteRule(r"\[\[:?[^\]]+\]\]", "", r"\[\[", r"[^\]]*"),
    RewriteRule(r"\(\s*\)"),  # empty parentheses
    RewriteRule(r"\[[^\]]*\]", "", r"\[", r"[^\]]*"),
)

# Multiline template names, in removal order; '' matches any remaining template.
TEMPLATE_NAMES = (
    "lang",
    "IPA",
    "coord",
    "cite",
    "convert",
    "main",
    "clarify",
    "Infobox",
    "",
)

# Entities to decode, in order. Other named entities are removed.
ENTITIES = {
    "nbsp": " ",
    "ndash": "-",
    "mdash": "—",
    "amp": "&",
    "quot": '"',
    "lt": "<",
    "gt": ">",
    "hellip": "…",
    "rsquo": "’",
    "lsquo": "‘",
    "ldquo": "“",
    "rdquo": "”",
    "bull": "•",
    "trade": "™",
    "reg": "®",
    "copy": "©",
}

_MARKUP_RULES = [rule.compiled() for rule in MARKUP_RULES]
_TEMPLATE_RULES = [
    RewriteRule(r"\{\{" + name + r"[^}]*\}\}", "", r"\{\{" + name, "[^}]*").compiled()
    for name in TEMPLATE_NAMES
]
_COMMENT_RULE = RewriteRule("<!--(?s:.*?)-->", "", "<!--", "(?s:.*)").compiled()
_ENTITY_RULES = [
    *((f"&{name};", char) for name, char in ENTITIES.items()),
    ("&[a-zA-Z]+;", ""),
]

_LINE_START = rf"(?dm:^)[{SPACE}&&[^\n]]*+"
_INFOBOX = rf"(?is){_LINE_START}\{{\{{Infobox[^\n]*+(.*?)(?:{_LINE_START}\}}\}}|\z)"
_INFOBOX_LINE = rf"{_LINE_START}\|([^\n=]*+=[^\n]*+)"
_LINK_TARGET = r"\[\[([^\[\]|#]*+)[^\[\]]*+\]\]"


def strip_text_wrapper(body: Column) -> Column:
    """Remove the `text` element that wraps a revision's markup in some dumps."""
    return regexp_replace(body, r"(?s)\A<text(?: [^>]*+)?>(.*)</text>\z", "$1")


def _apply_rules_if_present(
    text: Column, marker: str, rules: list[tuple[str, str]]
) -> Column:
    """Apply `rules` only if the text contains `marker`, which every rule needs in order to match."""
    return let(
        text,
        lambda value: when(
            value.contains(marker), apply_regex_rules(value, rules)
        ).otherwise(value),
    )


def clean_wikitext(markup: Column) -> Column:
    """Strip templates, media, footnotes, tags, headings and tables, and decode or drop entities."""
    text = _apply_rules_if_present(
        apply_regex_rules(markup, _MARKUP_RULES), "{{", _TEMPLATE_RULES
    )
    return strip(_apply_rules_if_present(text, "&", _ENTITY_RULES))


def extract_infobox_entries(markup: Column) -> Column:
    """Parse the first infobox's `| name = value` lines into an array of (name, raw_value)."""
    lines = regexp_extract_all(
        regexp_extract(markup, _INFOBOX, 1), lit(_INFOBOX_LINE), 1
    )
    return transform(
        lines,
        lambda line: struct(
            lower(strip(substring_index(line, "=", 1))).alias("name"),
            strip(split(line, "=", 2)[1]).alias("raw_value"),
        ),
    )


def _parse_link(written: Column) -> Column:
    # A leading colon marks a regular link to a category or file page.
    has_leading_colon = written.startswith(":")
    start = when(has_leading_colon, 2).otherwise(1)
    title = concat(upper(substr(written, start, lit(1))), substr(written, start + 1))

    def classify_link(target: Column) -> Column:
        kind = (
            when(has_leading_colon, "page")
            .when(target.startswith("Category:"), "category")
            .when(target.startswith("File:") | target.startswith("Image:"), "media")
            .otherwise("page")
        )
        return struct(kind.alias("kind"), target.alias("target"))

    return let(title, classify_link)


def typed_links(markup: Column) -> Column:
    """Extract the `[[links]]` outside comments as an array of (kind, target title)."""
    without_comments = apply_regex_rules(markup, [_COMMENT_RULE])
    normalized = replace(without_comments, lit("_"), lit(" "))
    raw_targets = transform(regexp_extract_all(normalized, lit(_LINK_TARGET), 1), strip)
    return F.filter(transform(raw_targets, _parse_link), lambda link: link.target != "")
