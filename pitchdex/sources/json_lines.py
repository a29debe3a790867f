"""Write folders of UTF-8 JSON Lines, the interchange format for pages and records."""

from __future__ import annotations

from pyspark.sql import DataFrame

# The default format would truncate timestamps to milliseconds.
JSON_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX"}


def write_json_lines(records: DataFrame, folder: str) -> DataFrame:
    """Write to a folder that must not exist yet, and return the records as read back from it."""
    records.write.mode("errorifexists").options(**JSON_OPTIONS).json(folder)
    return (
        records.sparkSession.read.schema(records.schema)
        .options(**JSON_OPTIONS)
        .json(folder)
    )
