"""Validation, cleaning, enrichment, and link and category extraction for wiki dump pages."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    explode,
    inline,
    lit,
    octet_length,
    posexplode,
    struct,
    when,
)

from pitchdex.functions.facts import FOOTBALL_FACT_PATTERNS, find_facts
from pitchdex.functions.wikitables import match_history
from pitchdex.functions.wikitext import (
    clean_wikitext,
    extract_infobox_entries,
    typed_links,
    strip_text_wrapper,
)
from pitchdex.operators.joins import skew_aware_join
from pitchdex.operators.traversal import breadth_first_search
from pitchdex.sources.scratch import MaterializedTable, materialize

BODY = "revision.text._VALUE"
CATEGORY_NAMESPACE = 14


def markup() -> Column:
    """Return a dump page's wiki markup."""
    return strip_text_wrapper(col(BODY))


def plain_text() -> Column:
    """Return a dump page's text with the markup removed."""
    return clean_wikitext(markup())


def enrich(
    wiki: DataFrame, patterns: Mapping[str, str] = FOOTBALL_FACT_PATTERNS
) -> DataFrame:
    """Add `text` (markup), `clean_content` (plain text) and `extracted_details` (facts) columns."""
    return (
        wiki.withColumn("text", markup())
        .withColumn("clean_content", clean_wikitext(col("text")))
        .withColumn("extracted_details", find_facts(col("clean_content"), patterns))
    )


def fact_columns(names: Iterable[str] = FOOTBALL_FACT_PATTERNS) -> list[Column]:
    """Return one array column per fact name from an enriched page's `extracted_details`."""
    return [col("extracted_details")[name].alias(name) for name in names]


def extract_played_matches(wiki: DataFrame) -> DataFrame:
    """Return (id, pos, year, rival, goals_for, goals_against) per match in the pages' tables."""
    matches = posexplode(match_history(markup())).alias("pos", "match")
    pages_with_tables = wiki.where(col(BODY).contains("{|"))
    return pages_with_tables.select("id", matches).select("id", "pos", "match.*")


def validate_pages(wiki: DataFrame) -> DataFrame:
    """Return one (id, problem, title) row for each validation check that a page fails."""
    body = col(BODY)
    has_redirect_marker = body.rlike("(?i)^#redirect")
    flags = wiki.select(
        "id",
        "title",
        (body.isNull() | (body == "")).alias("no_text"),
        (octet_length(body) != col("revision.text._bytes")).alias("wrong_size"),
        (has_redirect_marker != col("redirect._title").isNotNull()).alias(
            "redirect_mismatch"
        ),
    )
    titles = wiki.groupBy("title").agg((count("*") > 1).alias("repeated_title"))
    flags = skew_aware_join(flags, titles.where("repeated_title"), "title", "left")
    problems = [
        when(col(problem), problem) for problem in flags.drop("id", "title").columns
    ]
    return flags.select(
        "id", explode(array_compact(array(*problems))).alias("problem"), "title"
    )


def extract_infobox_fields(wiki: DataFrame) -> DataFrame:
    """Return (id, pos, name, raw_value, value) for each entry in a page's first infobox."""
    entries = wiki.select(
        "id", posexplode(extract_infobox_entries(markup())).alias("pos", "entry")
    )
    value = clean_wikitext(col("entry.raw_value"))
    return entries.select(
        "id", "pos", "entry.name", "entry.raw_value", value.alias("value")
    )


def wiki_links(wiki: DataFrame) -> DataFrame:
    """Return (id, kind, target, n_links, target_id) link counts, resolving targets by title."""
    links = (
        wiki.select("id", inline(typed_links(markup())))
        .groupBy("id", "kind", "target")
        .agg(count("*").alias("n_links"))
    )
    target_ids = wiki.groupBy(col("title").alias("target")).agg(
        F.min("id").alias("target_id")
    )
    resolved = skew_aware_join(links, target_ids, "target", "left", costly=True)
    return resolved.select(*links.columns, "target_id")


def compute_category_closure(wiki: DataFrame, root: str) -> DataFrame:
    """Return (id, ns, title, depth, via) for every page in category `root` or its descendants.

    The traversal covers only category pages. All other pages are joined once, afterwards.
    """
    links = wiki.select("id", "ns", "title", inline(typed_links(markup())))
    memberships = materialize(
        links.where(col("kind") == "category").select(
            "id", "ns", "title", col("target").alias("via")
        )
    )
    subcategories = materialize(
        memberships.where(col("ns") == CATEGORY_NAMESPACE)
        .select("via", "title")
        .distinct()
    )

    def get_child_categories(frontier: MaterializedTable) -> DataFrame:
        children = skew_aware_join(subcategories, frontier, "via", "left_semi")
        return children.select(col("title").alias("via")).distinct()

    start = wiki.sparkSession.range(1, numPartitions=1).select(lit(root).alias("via"))
    reachable = skew_aware_join(
        memberships, breadth_first_search(start, "via", get_child_categories), "via"
    )
    nearest = F.min(struct((col("wave") + 1).alias("depth"), "via"))
    return (
        reachable.groupBy("id", "ns", "title")
        .agg(nearest.alias("nearest"))
        .select("id", "ns", "title", "nearest.*")
    )
