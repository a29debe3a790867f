import random

import pytest

import corpus_pipeline
from pitchdex.sources.scratch import materialize
from tests.helpers import collect_rows
from tests.llm import corpora

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def generate_english_like_text(rng, n_words):
    return corpora.generate_text(
        rng, n_words, ("th", "er", "ing", "on", "a", "st", "ble")
    )


@pytest.fixture
def folder(spark, tmp_path):
    def write_input_tables(docs_df, questions):
        docs_df.write.parquet(f"{tmp_path}/documents.parquet")
        benchmark_df = corpora.create_documents_df(
            spark, list(enumerate(questions)), "item_id long, text string"
        )
        benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")
        return str(tmp_path)

    return write_input_tables


def test_each_stage_removes_only_expected_documents(spark, folder):
    rng = random.Random(1)
    clean_texts = {
        i: (
            generate_english_like_text(rng, 150)
            if i % 2
            else corpora.generate_text(rng, 150)
        )
        for i in range(40)
    }
    question = generate_english_like_text(rng, 30)
    unique_text = generate_english_like_text(rng, 100)
    passage = clean_texts[1][100:600]
    dirty_texts = {
        **{100: None, 101: "", 102: "12345 !!!"},
        **{110: clean_texts[3], 111: clean_texts[5] + " more"},
        **{120: f"{unique_text}<{passage}>", 121: clean_texts[7][:300]},
        130: f"{generate_english_like_text(rng, 50)} {question.upper()} {generate_english_like_text(rng, 50)}",
    }
    rows = [
        (doc_id, text, "en" if doc_id % 2 else "xx", f"s{doc_id % 3}", 7)
        for doc_id, text in clean_texts.items()
    ]
    rows += [
        rows[0],
        *((doc_id, text, None, None, None) for doc_id, text in dirty_texts.items()),
    ]
    docs_df = corpora.with_conflicting_columns(
        corpora.create_documents_df(spark, rows, SCHEMA)
    )
    data_dir = folder(docs_df, [question])
    input_dtypes = docs_df.dtypes

    remaining_ids = clean_texts.keys() | dirty_texts.keys()
    dropped_ids_by_stage = [{100, 101, 102}, {110, 111}, {121}, {130}]
    for (_, stage), dropped_ids in zip(corpus_pipeline.STAGES, dropped_ids_by_stage):
        docs_df, remaining_ids = (
            materialize(stage(spark, docs_df, data_dir)),
            remaining_ids - dropped_ids,
        )
        assert {
            row.doc_id for row in docs_df.collect()
        } == remaining_ids and docs_df.dtypes == input_dtypes
    actual = sorted((row.doc_id, row.text, row.n_chars) for row in docs_df.collect())
    assert actual == [
        *((*item, 7) for item in clean_texts.items()),
        (120, f"{unique_text}<>", len(unique_text) + 2),
    ]
    corpora.assert_passed_through(docs_df)

    mixed_rows = corpus_pipeline.STAGES[-1][1](spark, docs_df, data_dir).collect()
    assert (
        mixed_rows
        and mixed_rows
        == corpus_pipeline.run(spark, data_dir).orderBy("shuffle_key").collect()
    )


def test_empty_input_returns_empty_mixture(spark, folder):
    assert (
        corpus_pipeline.run(
            spark, folder(corpora.create_documents_df(spark, [], SCHEMA), [])
        ).count()
        == 0
    )


def test_interrupted_run_resumes_from_last_checkpoint(
    spark, folder, tmp_path, monkeypatch, capsys
):
    def raise_interrupted(*_):
        raise InterruptedError

    rows = [(1, "some words", "en", "web", 10), (2, "123", None, "web", 3)]
    data_dir = folder(corpora.create_documents_df(spark, rows, SCHEMA), [])
    output_dir = str(tmp_path / "out")
    first_stage = corpus_pipeline.STAGES[0]
    second_stage = corpus_pipeline.STAGES[3]
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [first_stage, (second_stage[0], raise_interrupted)]
    )
    with pytest.raises(InterruptedError):
        corpus_pipeline.run_with_checkpoints(spark, data_dir, output_dir)
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(first_stage[0], raise_interrupted), second_stage]
    )
    monkeypatch.setattr(corpus_pipeline, "build_session", lambda: spark)
    corpus_pipeline.main([data_dir, output_dir])
    assert second_stage[0] in capsys.readouterr().out
    assert (
        collect_rows(corpus_pipeline.run_with_checkpoints(spark, data_dir, output_dir))
        == rows[:1]
    )
    expected_sizes = [
        (0, "input", 2, 13),
        (1, first_stage[0], 1, 10),
        (2, second_stage[0], 1, 10),
    ]
    assert (
        collect_rows(corpus_pipeline.compute_stage_sizes(spark, data_dir, output_dir))
        == expected_sizes
    )
