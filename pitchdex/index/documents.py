"""Search documents with a common schema: (doc_id, url, content, fields, source, added_at)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    create_map,
    explode,
    lit,
    map_concat,
    map_filter,
    map_from_arrays,
    transform_values,
)

from pitchdex.functions.text import null_to_empty
from pitchdex.functions.urls import FOOTBALL_WIKI, Site

# Reserved fields present in every document. `url` is one exact term; all other fields are analyzed.
URL = "url"
CONTENT = "content"

LIST_SEPARATOR = ", "


def flatten_fields(field_map: Column) -> Column:
    """Join a map's array values into strings, dropping reserved keys and treating null as empty."""
    extra_fields = map_filter(field_map, lambda name, _: ~name.isin(URL, CONTENT))
    flattened = transform_values(
        extra_fields,
        lambda _, values: null_to_empty(array_join(values, LIST_SEPARATOR)),
    )
    return coalesce(flattened, create_map().cast("map<string,string>"))


def to_documents(df: DataFrame, source: str = "corpus") -> DataFrame:
    """Convert rows with url, content and optional doc_id, extra_fields and added_at to documents.

    Null url, content and fields become empty. A missing `doc_id` is assigned at indexing time.
    """

    def col_or_null(name: str, data_type: str) -> Column:
        return col(name) if name in df.columns else lit(None).cast(data_type)

    return df.select(
        col_or_null("doc_id", "long").alias("doc_id"),
        null_to_empty(col("url")).alias("url"),
        null_to_empty(col("content")).alias("content"),
        flatten_fields(col_or_null("extra_fields", "map<string,array<string>>")).alias(
            "fields"
        ),
        lit(source).alias("source"),
        col_or_null("added_at", "timestamp").alias("added_at"),
    )


def build_wiki_documents(
    enriched_pages: DataFrame, site: Site = FOOTBALL_WIKI
) -> DataFrame:
    """Convert enriched dump pages to documents keyed by page id, one field per extracted detail."""
    pages = enriched_pages.select(
        col("id").alias("doc_id"),
        site.article_url(col("title")).alias("url"),
        col("clean_content").alias("content"),
        col("extracted_details").alias("extra_fields"),
    )
    return to_documents(pages, "wiki")


def document_fields(
    docs: DataFrame, field_names: Sequence[str] | None = None
) -> DataFrame:
    """Return (doc_id, field, value) for each document field, limited to `field_names` if given."""

    def build_field_map(names: Sequence[str]) -> Column:
        values = [
            col(name) if name in (URL, CONTENT) else col("fields")[name]
            for name in names
        ]
        return map_from_arrays(lit(list(names)), array(*values))

    fields = (
        build_field_map(field_names)
        if field_names
        else map_concat(build_field_map([URL, CONTENT]), "fields")
    )
    return docs.select("doc_id", explode(fields).alias("field", "value"))
