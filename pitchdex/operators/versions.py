"""Wiki page versions, combining dump rows with edits received later.

A version is a full nested page record with an `edit_id`, which is null for rows from the dump.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc_nulls_last, lit

from pitchdex.operators.ordering import first_per_key

# Oldest first, nulls first. Arrival time does not affect the order.
VERSION_ORDER = ("revision.timestamp", "revision.id", "edit_id")


def to_version_schema(pages: DataFrame) -> DataFrame:
    """Project dump rows or edits onto the common version schema."""
    edit_id = col("edit_id") if "edit_id" in pages.columns else lit(None).cast("long")
    return pages.select(
        "id", "ns", "title", "redirect", "revision", edit_id.alias("edit_id")
    )


def current_versions(versions: DataFrame) -> DataFrame:
    """Return the latest version of each page, regardless of stale, late or duplicate versions."""
    return first_per_key(
        versions, ["id"], [desc_nulls_last(column) for column in VERSION_ORDER]
    )
