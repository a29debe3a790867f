"""Queries on the football facts extracted from pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitchdex.operators import facts
from pitchdex.operators.pages import get_latest_texts
from pitchdex.operators.titles import match_titles
from pitchdex.operators.versions import to_version_schema
from pitchdex.operators.wiki import enrich, fact_columns, extract_played_matches
from pitchdex.queries import inputs
from pitchdex.sources.tables import read_table, read_texts


def extract_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the dump's tournaments, founding years, scorers, captains, titles, players and stadiums."""
    return facts.extract_facts(inputs.wiki_pages(spark, data_dir))


def extract_match_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the year, opponent and score of every match listed in the dump pages' tables."""
    return extract_played_matches(inputs.wiki_pages(spark, data_dir))


def enrich_wiki(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the plain text and fact lists of the parsed dump pages that match a corpus URL."""
    urls = read_table(spark, data_dir, "corpus_docs")
    enriched = enrich(match_titles(inputs.wiki_pages(spark, data_dir), urls))
    return enriched.select("id", "title", "clean_content", *fact_columns())


def team_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one profile per national team from the facts on its page."""
    return facts.build_team_profiles(inputs.wiki_pages(spark, data_dir))


def fact_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fact value with its mention counts and the page that mentions it most."""
    return facts.build_fact_directory(inputs.wiki_pages(spark, data_dir))


def fact_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the facts that differ between a crawled page and its dump page."""
    texts = get_latest_texts(inputs.fetches(spark, data_dir))
    return facts.find_fact_conflicts(texts, inputs.wiki_pages(spark, data_dir))


def fact_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changes to each page's facts between consecutive versions."""
    edits = to_version_schema(read_texts(spark, data_dir, "wiki_edits"))
    return facts.build_fact_history(
        to_version_schema(inputs.wiki_pages(spark, data_dir)).unionByName(edits)
    )
