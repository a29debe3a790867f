"""Jobs that parse and enrich wiki dump files and upsert changes into a stored dump."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pitchdex.functions.facts import FOOTBALL_FACT_PATTERNS
from pitchdex.operators.joins import skew_aware_join
from pitchdex.operators.titles import count_urls_by_slug, with_slug
from pitchdex.operators.versions import to_version_schema, current_versions
from pitchdex.operators.wiki import enrich
from pitchdex.parallel import run_concurrently
from pitchdex.sources.dump_files import read_dump_files
from pitchdex.sources.filesystem import Location
from pitchdex.sources.json_lines import write_json_lines
from pitchdex.sources.scratch import materialize, temporary_tables
from pitchdex.sources.store import Store
from pitchdex.sources.text_files import OK, get_valid_records, get_rejected_records


def parse_dump(
    spark: SparkSession,
    dump_folder: str,
    quarantine_folder: str,
    record_tag: str = "page",
) -> DataFrame:
    """Parse a dump once, quarantine rejected records in a new folder, and return all records."""
    records = materialize(read_dump_files(spark, dump_folder, record_tag))
    write_json_lines(get_rejected_records(records), quarantine_folder)
    return records


def enrich_dump(
    dump_folder: str,
    urls: DataFrame,
    patterns: Mapping[str, str] = FOOTBALL_FACT_PATTERNS,
) -> tuple[DataFrame, DataFrame]:
    """Return the enriched dump pages that match `urls` by slug, and the rejected records.

    The XML is parsed once for both outputs. Unmatched pages are dropped before materialization.
    """
    records = read_dump_files(urls.sparkSession, dump_folder)
    joined = skew_aware_join(
        with_slug(records), count_urls_by_slug(urls), "slug", "left", costly=True
    )
    matched_or_rejected = joined.where(
        col("n_urls").isNotNull() | (col("status") != OK)
    )
    materialized = materialize(matched_or_rejected.select(records.columns))
    return enrich(get_valid_records(materialized), patterns), get_rejected_records(
        materialized
    )


@temporary_tables()
def enrich_dump_files(
    dump_folder: str,
    urls: DataFrame,
    output_folder: str,
    quarantine_folder: str,
    patterns: Mapping[str, str] = FOOTBALL_FACT_PATTERNS,
) -> DataFrame:
    """Write both `enrich_dump` outputs to new folders as JSON Lines and return the written pages."""
    for folder in (output_folder, quarantine_folder):
        if Location(urls.sparkSession, folder).exists():
            raise FileExistsError(folder)
    enriched, rejected = enrich_dump(dump_folder, urls, patterns)
    written_pages, _ = run_concurrently(
        urls.sparkSession,
        lambda: write_json_lines(enriched, output_folder),
        lambda: write_json_lines(rejected, quarantine_folder),
    )
    return written_pages


def merge_versions(pages: DataFrame, store: Store) -> DataFrame:
    """Upsert dump rows or edits into the `wiki` table and return each page's current version."""
    draft = store.draft()
    draft.merge("wiki", to_version_schema(pages), current_versions)
    return draft.commit().read("wiki", current_versions)
