"""Fact extraction, team profiles, value statistics, source conflicts and change history."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_remove,
    col,
    count,
    explode,
    get,
    inline,
    lit,
    map_values,
    map_zip_with,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    transform_values,
)

from pitchdex.functions.binding import let
from pitchdex.functions.facts import (
    FOOTBALL_FACT_PATTERNS,
    count_facts,
    normalize_facts,
    find_facts,
)
from pitchdex.functions.text import normalise, strip
from pitchdex.functions.urls import url_slug
from pitchdex.operators.joins import skew_aware_join
from pitchdex.operators.ordering import with_preceding_aggregates
from pitchdex.operators.titles import with_slug
from pitchdex.operators.versions import VERSION_ORDER
from pitchdex.operators.wiki import plain_text
from pitchdex.sources.scratch import measure

Patterns = Mapping[str, str]

NATIONAL_TEAM = "national football team"


def _extract_page_facts(patterns: Patterns) -> Column:
    return let(plain_text(), lambda text: find_facts(text, patterns))


def _normalize_facts(facts: Column, normalizer: Callable[[Column], Column]) -> Column:
    """Apply `normalizer` to every value of a fact map and drop empty results."""
    return transform_values(
        facts, lambda _, values: array_remove(transform(values, normalizer), "")
    )


def _diff_fact_sets(first: Column, second: Column) -> Column:
    """Return an array of (fact, first, second) where two `normalize_facts` maps differ."""
    paired = map_zip_with(
        first,
        second,
        lambda fact, a, b: struct(
            fact.alias("fact"), a.alias("first"), b.alias("second")
        ),
    )
    return F.filter(map_values(paired), lambda pair: pair["first"] != pair["second"])


def extract_facts(
    wiki: DataFrame, patterns: Patterns = FOOTBALL_FACT_PATTERNS
) -> DataFrame:
    """Return (id, fact, pos, value) for every pattern match in each page's plain text."""
    fact_arrays = wiki.select(
        "id", explode(_extract_page_facts(patterns)).alias("fact", "values")
    )
    return fact_arrays.select("id", "fact", posexplode("values").alias("pos", "value"))


def build_team_profiles(
    wiki: DataFrame, title_suffix: str = NATIONAL_TEAM
) -> DataFrame:
    """Build one profile row per team article.

    Each row has the first founding year, captain, top scorer and stadium found, along with the
    distinct tournaments and the fact count.
    """
    is_article = (col("ns") == 0) & col("redirect._title").isNull()
    teams = wiki.where(is_article & col("title").endswith(title_suffix))
    facts = col("facts")
    return teams.withColumn(
        "facts", _normalize_facts(_extract_page_facts(FOOTBALL_FACT_PATTERNS), strip)
    ).select(
        "id",
        "title",
        get(facts["founding_dates"], 0).alias("founded"),
        get(facts["team_captains"], 0).alias("captain"),
        get(facts["top_scorers"], 0).alias("top_scorer"),
        get(facts["stadiums"], 0).alias("stadium"),
        sort_array(array_distinct(facts["match_details"])).alias("tournaments"),
        count_facts(facts).alias("n_facts"),
    )


def build_fact_directory(
    wiki: DataFrame, patterns: Patterns = FOOTBALL_FACT_PATTERNS
) -> DataFrame:
    """Count mentions and pages per normalised fact value, and find the page mentioning it most."""
    facts = _normalize_facts(_extract_page_facts(patterns), normalise)
    mentions_per_page = (
        wiki.select("id", "title", explode(facts).alias("fact", "values"))
        .select("id", "title", "fact", explode("values").alias("value"))
        .groupBy("fact", "value", "id", "title")
        .agg(count("*").alias("n"))
    )
    top_page = F.min(struct(-col("n"), "id", "title"))
    return mentions_per_page.groupBy("fact", "value").agg(
        F.sum("n").alias("n_mentions"),
        count("*").alias("n_pages"),
        top_page["id"].alias("top_id"),
        top_page["title"].alias("top_title"),
    )


def find_fact_conflicts(
    texts: DataFrame, wiki: DataFrame, patterns: Patterns = FOOTBALL_FACT_PATTERNS
) -> DataFrame:
    """Find facts present in both a cleaned (url, content) page and its dump page that differ."""
    page_facts = normalize_facts(find_facts(col("content"), patterns))
    pages = measure(
        texts.select(
            "url", url_slug(col("url")).alias("slug"), page_facts.alias("page")
        )
    )
    # Semi-join first so markup is stripped only from crawled dump pages, and only once per page.
    crawled_slugs = pages.narrow(lambda df: df.select("slug").distinct())
    dump_facts = skew_aware_join(
        with_slug(wiki), crawled_slugs, "slug", "left_semi"
    ).select("id", "slug", normalize_facts(_extract_page_facts(patterns)).alias("dump"))
    differences = skew_aware_join(dump_facts, pages, "slug").select(
        "url", "id", inline(_diff_fact_sets(col("page"), col("dump")))
    )
    return differences.where((size("first") > 0) & (size("second") > 0)).select(
        "url",
        "id",
        "fact",
        array_except("first", "second").alias("only_page"),
        array_except("second", "first").alias("only_dump"),
    )


def build_fact_history(
    versions: DataFrame, patterns: Patterns = FOOTBALL_FACT_PATTERNS
) -> DataFrame:
    """Return the fact values added and removed between consecutive versions of each page."""
    edited_ids = versions.where(col("edit_id").isNotNull()).select("id").distinct()
    version_facts = skew_aware_join(versions, edited_ids, "id", "left_semi").select(
        "id",
        struct(*VERSION_ORDER).alias("version"),
        normalize_facts(_extract_page_facts(patterns)).alias("facts"),
    )
    with_previous = with_preceding_aggregates(
        version_facts.dropDuplicates(["id", "version"]),
        ["id"],
        ["version"],
        sums={"n_earlier": lit(1)},
        lasts={"before": col("facts")},
    )
    changes = with_previous.select(
        "id",
        "n_earlier",
        "version",
        inline(_diff_fact_sets(col("facts"), col("before"))),
    )
    return changes.select(
        "id",
        (col("n_earlier") + 1).cast("int").alias("version_no"),
        "fact",
        col("version.timestamp").alias("revised_at"),
        array_except("first", "second").alias("added"),
        array_except("second", "first").alias("removed"),
    )
