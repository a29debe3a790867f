"""Test the invariants of trained models and their accuracy on held-out labels."""

import numpy as np
import pytest

from pitchdex.index.documents import to_documents
from pitchdex.learning import page_kinds, ranking
from pitchdex.learning.link_priority import compute_roc_auc
from pitchdex.sources.tables import create_dataframe
from tests.brute import pages, search, text
from tests.brute.tables import group_by_key
from tests.helpers import create_input_df, collect_rows


@pytest.fixture
def large(load_tables):
    return load_tables("sf0.1")


def group_by_page_text(rows, tables):
    assert sorted(row[0] for row in rows) == sorted(pages.stored(tables))
    return group_by_key(
        rows, lambda row: text.paragraphs(pages.stored(tables)[row[0]].content)
    )


def test_single_training_class_is_predicted_for_all_pages(spark, store):
    texts = create_dataframe(
        spark, [("a", "cup"), ("b", "")], "url string, content string"
    )
    labels = create_input_df(
        spark, "page_labels", [("a", "team", True, False), ("b", "club", True, True)]
    )
    rows = collect_rows(page_kinds.classify_pages(texts, labels, store))
    assert sorted(rows) == [("a", "team", 1.0, True), ("b", "team", 1.0, False)]
    assert store.latest().marks["report"] == {"n_held_out": 1, "accuracy": 0.0}


def test_roc_auc_counts_ties_as_half(spark):
    rows = [(0.9, True), (0.5, True), (0.5, False), (0.7, False)]
    predictions = create_dataframe(spark, rows, "priority double, is_football boolean")
    assert collect_rows(compute_roc_auc(predictions)) == [(2.5 / 4,)]


def test_ranking_model_learns_from_any_field_without_test_label_leakage(spark, store):
    def train_and_score(test_grades):
        grades = [(f"q{n // 2}", n, 3 * (n % 2), False) for n in range(20)]
        grades += [("q10", 20 + n, grade, True) for n, grade in enumerate(test_grades)]
        schema = "query_text string, doc_id long, grade int, is_test boolean"
        ranked = ranking.train_ranking_model(
            index, create_dataframe(spark, grades, schema), store
        )
        return dict(ranked.select("doc_id", "score").collect())

    def make_fields(doc_id):
        field_names = [f"common{i}" for i in range(40)] + ["title"] * (doc_id % 2)
        return {name: [f"q{doc_id // 2}"] for name in field_names}

    docs = create_input_df(
        spark, "corpus_docs", [(n, None, "", make_fields(n)) for n in range(22)]
    )
    index = ranking.build_ranking_index(to_documents(docs))
    scores = train_and_score([0, 3])
    assert scores[21] > scores[20] + 2 and train_and_score([3, 0]) == scores
