"""Helpers for URLs, page slugs and the crawler's link filtering rules."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    replace,
    substring_index,
    try_url_decode,
    when,
)

BASE_URL = "https://wiki.example.org"
ARTICLE_PATH = "/wiki/"

# Markers that identify non-article wiki namespaces.
EXCLUDED_MARKERS = (
    "Special:",
    "Talk:",
    "File:",
    "Category:",
    "Template_talk:",
    "User:",
    "User_talk:",
    "Help:",
    "Portal:",
    "Draft:",
    "Template:",
)
# A link is about football if its href contains one of these.
FOOTBALL_TOPICS = ("FIFA_World_Cup", "national_football_team")


def _contains_any(text: Column, substrings: Sequence[str]) -> Column:
    return reduce(operator.or_, map(text.contains, substrings), lit(False))


@dataclass(frozen=True)
class Site:
    """A wiki's base URL and link filtering rules. Markers match anywhere in an href."""

    base_url: str = BASE_URL
    article_path: str = ARTICLE_PATH
    excluded_markers: Sequence[str] = EXCLUDED_MARKERS
    topics: Sequence[str] = FOOTBALL_TOPICS

    def is_article(self, href: Column) -> Column:
        """Check whether an href contains the article path and no excluded marker."""
        return href.contains(self.article_path) & ~_contains_any(
            href, self.excluded_markers
        )

    def is_on_topic(self, href: Column) -> Column:
        """Check whether an href contains one of the topics."""
        return _contains_any(href, self.topics)

    def resolve(self, href: Column) -> Column:
        """Return the absolute URL, without fragment, for an article on this site; otherwise null."""
        scheme, host = self.base_url.split("//", 1)
        absolute_url = (
            when(href.startswith(f"{self.base_url}/"), href)
            .when(href.startswith(f"//{host}/"), concat(lit(scheme), href))
            .when(href.startswith("//"), None)
            .when(href.startswith("/"), concat(lit(self.base_url), href))
        )
        return when(self.is_article(href), substring_index(absolute_url, "#", 1))

    def article_url(self, title: Column) -> Column:
        """Build the URL under which a dump page is indexed."""
        return concat(lit(self.base_url + self.article_path), title_slug(title))


FOOTBALL_WIKI = Site()


def title_slug(title: Column) -> Column:
    """Convert a page title to a URL slug by replacing spaces with underscores."""
    return replace(title, lit(" "), lit("_"))


def url_suffix(url: Column) -> Column:
    """Return everything after the last slash, including the query string and fragment."""
    return substring_index(url, "/", -1)


def url_slug(url: Column) -> Column:
    """Extract a URL's page slug, comparable with `title_slug`, or null if there is none.

    Percent escapes are decoded unless any is malformed. Plus signs are not decoded as spaces.
    """
    segment = substring_index(substring_index(url_suffix(url), "#", 1), "?", 1)
    decoded = try_url_decode(replace(segment, lit("+"), lit("%2B")))
    return when(segment.rlike("%(?![0-9A-Fa-f]{2})"), segment).when(
        segment != "", decoded
    )
