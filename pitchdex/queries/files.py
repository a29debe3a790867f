"""Queries on folders of raw files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, map_entries, sort_array, when

from pitchdex.index.documents import flatten_fields
from pitchdex.operators.joins import skew_aware_join
from pitchdex.operators.wiki import fact_columns
from pitchdex.plans import dumps, pages
from pitchdex.queries import inputs
from pitchdex.sources import page_files, record_files
from pitchdex.sources.archive import unpacked_name
from pitchdex.sources.scratch import new_scratch_path
from pitchdex.sources.tables import read_table
from pitchdex.sources.text_files import OK


def _with_archive_file_names(
    records: DataFrame, data_dir: str, archive: str
) -> DataFrame:
    """Replace each record's unpacked `file_name` with the file's original name in the archive."""
    file_name = col("file_name")
    files = read_table(records.sparkSession, data_dir, archive)
    name_lookup = files.select(file_name, unpacked_name(file_name).alias("on_disk"))
    return skew_aware_join(
        records.withColumnRenamed("file_name", "on_disk"), name_lookup, "on_disk"
    )


def _null_unless_ok(value: Column) -> Column:
    return when(col("status") == OK, value)


def read_page_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every record in the crawler's JSON files, flagging invalid records and files."""
    records = page_files.read_page_files(
        spark, inputs.unpack_archive(spark, data_dir, "page_files")
    )
    records = _with_archive_file_names(records, data_dir, "page_files")
    return records.select("file_name", "status", "url", "content")


def clean_page_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and read back the paragraph text of every valid record in the crawler's files."""
    folder = inputs.unpack_archive(spark, data_dir, "page_files")
    cleaned = pages.clean_page_files(folder, inputs.new_store(spark))
    return _with_archive_file_names(cleaned, data_dir, "page_files").select(
        "file_name", "url", "content"
    )


def read_dump_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a flattened row for every page record in the XML dumps, flagging unparseable ones."""
    folder = inputs.unpack_archive(spark, data_dir, "dump_files")
    records = dumps.parse_dump(spark, folder, new_scratch_path(spark, "quarantine"))
    return _with_archive_file_names(records, data_dir, "dump_files").select(
        "file_name",
        "status",
        "id",
        "ns",
        "title",
        col("redirect._title").alias("redirect_title"),
        col("revision.id").alias("revision_id"),
        col("revision.timestamp").alias("revised_at"),
        "revision.contributor.username",
        _null_unless_ok(col("revision.minor").isNotNull()).alias("minor"),
        col("revision.text._VALUE").alias("text"),
        col("revision.text._bytes").alias("n_bytes"),
    )


def enrich_dump_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the plain text and facts of the dump pages that match a corpus URL."""
    enriched = dumps.enrich_dump_files(
        inputs.unpack_archive(spark, data_dir, "dump_files"),
        read_table(spark, data_dir, "corpus_docs"),
        new_scratch_path(spark, "enriched"),
        new_scratch_path(spark, "quarantine"),
    )
    return _with_archive_file_names(enriched, data_dir, "dump_files").select(
        "file_name",
        "id",
        "title",
        col("revision.id").alias("revision_id"),
        "clean_content",
        *fact_columns(),
    )


def read_record_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line of the processed record files, with defaults applied and fact lists flattened."""
    folder = inputs.unpack_archive(spark, data_dir, "record_files")
    fields = _null_unless_ok(
        sort_array(map_entries(flatten_fields(col("extra_fields"))))
    )
    return (
        _with_archive_file_names(
            record_files.read_record_files(spark, folder), data_dir, "record_files"
        )
        .withColumn("fields", fields)
        .select(
            "file_name",
            "status",
            "url",
            "content",
            col("fields.key").alias("field_names"),
            col("fields.value").alias("field_values"),
        )
    )
