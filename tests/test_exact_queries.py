"""Test that every exact query matches its brute-force reference implementation."""

import re

import duckdb
import pytest

from pitchdex.queries import sql
from pitchdex.queries.catalog import all_queries
from pitchdex.sources.tables import SCHEMAS
from tests.brute import corpus, files, pages, search, wiki
from tests.helpers import assert_same_rows, collect_rows

BRUTE_FORCE_REFERENCES = {
    name: getattr(module, name)
    for module in (files, pages, wiki, corpus, search)
    for name in all_queries()
    if hasattr(module, name)
}
SQL_REFERENCES = {
    "store_latest_pages": sql.LATEST_PAGES,
    "size_budget": sql.PAGES_WITHIN_BUDGET,
    "stream_crawl_progress": sql.HOURLY_DOWNLOADS,
    "wiki_text": sql.WIKI_MARKUP,
    "validate_wiki_pages": sql.WIKI_PAGE_FAULTS,
    "wiki_links": sql.WIKI_LINKS,
    "resolve_redirects": sql.REDIRECT_ENDS,
    "match_titles_contains": sql.TITLES_CONTAINING_A_SUFFIX,
    "merge_wiki_edits": sql.CURRENT_WIKI_VERSIONS,
    "document_fields": sql.DOCUMENT_FIELDS,
    "document_snippets": sql.DOCUMENT_SNIPPETS,
    "tokenize_corpus": sql.CORPUS_TOKENS,
}

# These have no single correct result. Their error bounds and invariants are tested separately.
APPROXIMATE_QUERIES = """
    approx_frequent_phrases approx_page_sizes approx_top_hits approx_unseen_links
    approx_vocabulary_growth page_rank search_with_page_rank similar_documents
    classify_pages cluster_pages learn_link_priority learn_ranking learn_related_terms
    search_related_terms search_full_syntax
""".split()
JOIN_HEAVY_QUERIES = """
    search_boolean search_batch focused_crawl enrich_dump_files upsert_documents link_components
""".split()


def test_all_queries_are_covered():
    assert sorted(all_queries()) == sorted(
        [*BRUTE_FORCE_REFERENCES, *APPROXIMATE_QUERIES]
    )


def test_full_syntax_matches_basic_syntax_on_simple_queries(run):
    def filter_simple_queries(rows):
        term_pattern = r"[+-]?(?:\w+:)?\w{6,}(?:\*|~1|\^2)?|[+-]?cup|-final|world"
        return [
            row
            for row in rows
            if re.fullmatch(rf"(?:(?:{term_pattern})(?: |$))+", row[0])
        ]

    full_syntax_rows = [
        (text, rank, doc_id, score)
        for text, rank, doc_id, _, score, _ in run("search_full_syntax")
    ]
    assert_same_rows(
        filter_simple_queries(full_syntax_rows),
        filter_simple_queries(run("search_query_strings")),
    )


@pytest.mark.parametrize("name", BRUTE_FORCE_REFERENCES)
def test_query_matches_brute_force(run, tables, name):
    assert_same_rows(run(name), BRUTE_FORCE_REFERENCES[name](tables))


@pytest.mark.parametrize("name", JOIN_HEAVY_QUERIES)
def test_query_matches_brute_force_with_large_table_plan(
    spark, tables, as_if_huge, name
):
    assert_same_rows(
        collect_rows(all_queries()[name](spark, tables.folder)),
        BRUTE_FORCE_REFERENCES[name](tables),
    )


@pytest.mark.parametrize("name", SQL_REFERENCES)
def test_query_matches_reference_sql(run, tables, name):
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.read_parquet(f"{tables.folder}/{table}.parquet").create_view(
                table
            )
        assert_same_rows(run(name), connection.sql(SQL_REFERENCES[name]).fetchall())
