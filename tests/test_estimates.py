"""Test that approximate queries match brute-force results within their stated error bounds."""

import math
from collections import Counter
from statistics import mean

import pytest

from pitchdex.queries.inputs import build_content_index
from pitchdex.queries.search import approx_top_hits
from pitchdex.search.similar import similar_documents
from tests.brute import pages, search, text
from tests.brute.corpus import whole
from tests.brute.tables import group_by_key
from tests.helpers import assert_same_rows, collect_rows


def test_page_rank(run, tables):
    exact = pages.exact_page_rank(tables)
    expected = [
        (url, pytest.approx(rank, rel=0.01), n)
        for url, (rank, n) in sorted(exact.items())
    ]
    assert sorted(run("page_rank")) == expected
    assert sum(row[1] for row in run("page_rank")) == pytest.approx(1 if exact else 0)


def test_search_with_page_rank(run, tables):
    index = whole(tables)
    ranks = pages.exact_page_rank(tables)
    hits_by_clause = group_by_key(run("search_with_page_rank"), lambda row: row[0])

    def compute_link_score(doc_id):
        return math.log1p(len(ranks) * ranks.get(index.docs[doc_id]["url"], [0])[0])

    for clause in search.get_keyword_clauses(tables):
        scores = index.bm25(clause.argument)
        expected = search.best(
            {
                doc_id: score + compute_link_score(doc_id)
                for doc_id, score in scores.items()
            }
        )
        hits = sorted(hits_by_clause.get(clause.clause_id, []), key=lambda row: row[2])
        assert [hit[5] for hit in hits] == pytest.approx(
            [hit[2] for hit in expected], abs=0.01
        )
        for _, doc_id, _, text_score, link_score, _ in hits:
            assert text_score == pytest.approx(scores[doc_id])
            assert link_score == pytest.approx(compute_link_score(doc_id), abs=0.01)


def test_vocabulary_growth(run, tables):
    expected, vocabulary = [], set()
    for day, docs in sorted(
        group_by_key(tables.corpus_docs, lambda doc: doc.added_at.date()).items()
    ):
        tokens = [token for doc in docs for _, token in text.tokenize(doc.content)]
        vocabulary.update(tokens)
        sizes = (
            pytest.approx(len(terms), rel=0.05) for terms in (set(tokens), vocabulary)
        )
        expected.append((day, len(docs), len(tokens), *sizes))
    assert sorted(run("approx_vocabulary_growth")) == expected


def test_frequent_phrases(run, tables):
    counts = Counter()
    for doc in tables.corpus_docs:
        tokens = dict(text.tokenize(doc.content))
        counts.update(
            f"{tokens[pos]} {tokens[pos + 1]}" for pos in tokens if pos + 1 in tokens
        )
    total = counts.total()
    rows = run("approx_frequent_phrases")
    assert {row[0] for row in rows} >= {
        phrase for phrase in counts if counts[phrase] >= total / 5000
    }
    for phrase, estimate, n_total in rows:
        assert n_total == total
        assert abs(estimate - counts[phrase]) <= total / 10000 <= counts[phrase]


def test_page_sizes(run, tables):
    contents = [fetch.content for fetch in pages.get_successful_fetches(tables)]
    measures = {"html": contents, "text": list(map(text.paragraphs, contents))}
    assert len(run("approx_page_sizes")) == (12 if contents else 0)
    for measure, percentile, n_pages, n_chars in run("approx_page_sizes"):
        sizes = list(map(len, measures[measure]))
        assert n_pages == len(sizes) and n_chars in sizes
        assert mean(size <= n_chars for size in sizes) >= percentile / 100 - 0.005
        assert mean(size < n_chars for size in sizes) <= percentile / 100 + 0.005


def test_unseen_links(run, tables):
    in_degrees = Counter(
        dst for _, dst in {(link.src, link.dst) for link in pages.all_links(tables)}
    )
    unseen = {
        (url, n) for url, n in in_degrees.items() if url not in pages.stored(tables)
    }
    actual = set(run("approx_unseen_links"))
    assert actual <= unseen and len(actual) >= 0.98 * len(unseen)


def check_similar_documents(rows, tables, share):
    exact = search.compute_similarities(tables)
    for doc_id, hits in group_by_key(rows, lambda row: row[0]).items():
        expected = search.best(
            {other_id: exact[doc_id][other_id] for _, other_id, *_ in hits}
        )
        assert_same_rows(
            [(rank, other_id, score) for _, other_id, rank, score in hits], expected
        )
    optimal_total = sum(
        score for scores in exact.values() for *_, score in search.best(scores)
    )
    assert sum(score for *_, score in rows) >= share * optimal_total - 1e-6


def test_similar_documents(run, tables):
    check_similar_documents(run("similar_documents"), tables, share=0.96)


def test_similar_documents_compensates_for_short_champion_lists(spark, tables):
    result_df = similar_documents(
        build_content_index(spark, tables.folder), share=1.0, depth=6
    )
    check_similar_documents(collect_rows(result_df), tables, share=1.0)


def check_top_hits(rows, tables):
    index = whole(tables)
    hits_by_query = group_by_key(rows, lambda row: row[0])
    ratios = []
    for query in search.texts(tables):
        scores, hits = index.bm25(query), hits_by_query.get(query, [])
        assert all(hit[1] in scores for hit in hits)
        assert sorted(hit[2] for hit in hits) == list(range(1, len(hits) + 1))
        if scores:
            ratios.append(
                sum(scores[hit[1]] for hit in hits)
                / sum(hit[2] for hit in search.best(scores))
            )
    assert not ratios or mean(ratios) >= 0.97


def test_top_hits(run, tables):
    check_top_hits(run("approx_top_hits"), tables)


def test_index_of_600_documents_is_pruned(spark, load_tables):
    tables = load_tables("sf0.01")
    rows = collect_rows(approx_top_hits(spark, tables.folder))
    check_top_hits(rows, tables)
    index = whole(tables)
    assert rows[0][3] <= 0.8 * sum(
        index.counts("content", term)[0] for term in index.vocabulary("content")
    )
