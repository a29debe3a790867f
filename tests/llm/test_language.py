import random
import zlib

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, when

from pitchdex.llm import queries
from pitchdex.llm.language import (
    identify_language,
    filter_by_language,
    train_language_model,
)
from pitchdex.llm.suffix_automaton import PADDING, count_phrases, build_suffix_automaton
from tests.helpers import assert_same_rows, collect_rows
from tests.llm import corpora

# Synthetic languages. The first two share an alphabet.
SYLLABLES = {
    "ka": ("ka", "ti", "mo", "ru", "sen"),
    "ak": ("ak", "it", "orm", "us", "ne"),
    "ya": ("я", "до", "щи", "ну"),
}


def create_labelled_df(spark, rows):
    return corpora.create_documents_df(spark, rows, "text string, lang string")


def generate_samples(seed, n_per_language, n_words):
    rng = random.Random(seed)
    return [
        (corpora.generate_text(rng, n_words, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for _ in range(n_per_language)
    ]


@pytest.fixture(scope="module")
def model(spark):
    edge_cases = [(None, "ka"), ("123", "digits"), ("unlabelled", None), ("zq", "tiny")]
    return train_language_model(
        create_labelled_df(
            spark,
            generate_samples(1, 30, 80) + generate_samples(2, 1, 9) * 300 + edge_cases,
        )
    )


@given(
    st.text("abc", max_size=30).map(str.encode),
    st.text("abcd", max_size=30).map(str.encode),
)
def test_automaton_phrase_count_matches_substring_search(reference, text):
    expected, remaining = 0, text
    while remaining:
        match_length = max(
            n for n in range(len(remaining) + 1) if remaining[:n] in reference
        )
        expected, remaining = expected + 1, remaining[max(match_length, 1) :]
    padded = np.frombuffer(text.ljust(32, bytes([PADDING])), np.uint8)[:, None]
    assert count_phrases(build_suffix_automaton(reference), padded).tolist() == [
        expected
    ]


def test_identifies_language_of_unseen_short_texts(spark, model):
    predictions = identify_language(
        create_labelled_df(spark, generate_samples(3, 100, 5)), model
    ).collect()
    assert model.languages == ("ak", "ka", "tiny", "ya")
    assert sum(row.lang_pred == row.lang for row in predictions) >= 297
    assert all(0 <= row.score <= 1 for row in predictions)


def test_handles_edge_cases_and_does_not_truncate_long_texts(spark, model):
    rng = random.Random(4)
    long_text = corpora.generate_text(
        rng, 50_000, SYLLABLES["ka"]
    ) + corpora.generate_text(rng, 90_000, SYLLABLES["ak"])
    texts = [None, "", " 12 € — 3! ", "KATIMO, RUSEN!", "KATIMO, RUSEN!", long_text]
    docs_df = corpora.with_conflicting_columns(
        corpora.create_documents_df(spark, list(enumerate(texts)))
    )
    result_df = identify_language(docs_df, model)
    actual = collect_rows(
        result_df.orderBy("doc_id").select("lang_pred", "score", "entropy")
    )
    assert actual[:3] == [("und", 0.0, None)] * 3 and actual[3] == actual[4]
    assert [row[0] for row in actual[4:]] == ["ka", "ak"]
    corpora.assert_passed_through(result_df, "lang_pred", "score")
    filtered_df = filter_by_language(docs_df, model, ["ka"])
    assert sorted(row.doc_id for row in filtered_df.collect()) == [3, 4]
    corpora.assert_passed_through(filtered_df)


def test_breaks_ties_alphabetically_with_zero_score(spark):
    tied_df = create_labelled_df(spark, [("same words", "b"), ("same words", "a")])
    result_df = identify_language(tied_df, train_language_model(tied_df)).select(
        "lang_pred", "score"
    )
    assert collect_rows(result_df) == [("a", 0.0)] * 2


def test_empty_tables(spark, model):
    empty_df = create_labelled_df(spark, [])
    single_row_df = create_labelled_df(spark, [("kati", None)])
    assert collect_rows(identify_language(empty_df, model)) == []
    result_df = identify_language(single_row_df, train_language_model(empty_df))
    assert collect_rows(result_df) == [("kati", None, "und", 0.0, None)]


def test_query_is_accurate_without_leaking_held_out_labels(
    spark, data_dir, stored, tmp_path
):
    labels = dict(stored("documents", "doc_id", "lang"))
    held_out = [
        doc_id for doc_id in labels if zlib.crc32(str(doc_id).encode()) % 5 == 0
    ]
    actual = collect_rows(queries.document_languages(spark, data_dir))
    assert sorted(row[0] for row in actual if row[1]) == sorted(held_out)
    assert sum(row[2] == labels[row[0]] for row in actual if row[1]) >= 0.95 * len(
        held_out
    )

    corrupted_lang = when(col("doc_id").isin(held_out), "wrong").otherwise(col("lang"))
    docs_df = queries.read_corpus_table(spark, data_dir, "documents").withColumn(
        "lang", corrupted_lang
    )
    docs_df.repartition(5).write.parquet(f"{tmp_path}/documents.parquet")
    assert_same_rows(
        collect_rows(queries.document_languages(spark, str(tmp_path))), actual
    )
