import random

from pyspark.sql.functions import col

from pitchdex.llm import queries
from pitchdex.llm.line_dedup import remove_repeated_units
from tests.helpers import assert_same_rows, get_executed_plan, collect_rows
from tests.llm import brute, corpora

NOTICE = "This site uses cookies to keep the café open."


def run_line_dedup(docs_df, **options):
    return collect_rows(
        remove_repeated_units(docs_df, **options).select("doc_id", "text", "removed")
    )


def test_matches_brute_force_with_hot_key_and_very_long_text(spark, as_if_huge):
    rng = random.Random(1)
    variants = [NOTICE, NOTICE.upper(), f"  {NOTICE}!\r", NOTICE.replace(" ", ",\t")]
    texts = [
        f"{text}\n{rng.choice(variants)}" if text and rng.random() < 0.5 else text
        for text in corpora.generate_overlapping_texts(1)
    ]
    rows = list(
        enumerate([*texts, "\n".join([NOTICE, "short", "", "é" * 40] * 10_000)])
    )
    docs_df = corpora.create_documents_df(spark, rows)
    assert_same_rows(
        run_line_dedup(docs_df), list(brute.remove_repeated_lines(rows, 1))
    )
    assert_same_rows(
        run_line_dedup(docs_df, min_chars=30),
        list(brute.remove_repeated_lines(rows, 30)),
    )


def test_removes_short_duplicate_lines_but_keeps_blank_lines(spark):
    rows = [
        (1, "Read more\nx\n\n* * *\n \n"),
        (2, "READ MORE!\n\nx\n*  * *\r\n---\n \nNew"),
    ]
    actual = sorted(
        row[:2] for row in run_line_dedup(corpora.create_documents_df(spark, rows))
    )
    assert actual == [rows[0], (2, "\n---\n \nNew")]


def test_keeps_first_occurrence_by_rank_then_id_with_nulls_last(spark):
    rows = [
        (1, NOTICE, None),
        (2, NOTICE, 5),
        (3, NOTICE, 4),
        (3, NOTICE, 9),
        (None, NOTICE, 4),
    ]
    docs_df = corpora.create_documents_df(
        spark, rows, "doc_id long, text string, age int"
    )
    result_df = remove_repeated_units(
        corpora.with_conflicting_columns(docs_df), rank=col("age")
    )
    expected = [(1, ""), (2, ""), (3, NOTICE), (3, NOTICE), (None, "")]
    assert_same_rows(collect_rows(result_df.select("doc_id", "text")), expected)
    corpora.assert_passed_through(result_df, "removed", "n_removed")
    assert "Python" not in get_executed_plan(result_df)


def test_keeps_line_in_exactly_one_of_two_texts_with_same_id(spark):
    actual = run_line_dedup(
        corpora.create_documents_df(spark, [(1, f"a\n{NOTICE}"), (1, f"b\n{NOTICE}")])
    )
    assert sorted(NOTICE in text for _, text, _ in actual) == [False, True]


def test_paragraph_dedup_ignores_line_wrapping(spark):
    wrapped = NOTICE.replace(" to ", "\nto ")
    rows = [(1, f"{NOTICE}\n\nFirst."), (2, f"Top.\n \n{wrapped}\n\n\nEnd.\n{NOTICE}")]
    span = {"start": 7, "end": 10 + len(wrapped.encode())}
    assert sorted(
        run_line_dedup(corpora.create_documents_df(spark, rows), unit="paragraph")
    ) == [
        (*rows[0], []),
        (2, f"Top.\n \nEnd.\n{NOTICE}", [span]),
    ]


def test_removes_mid_line_passages_only_at_or_above_min_length(spark, as_if_huge):
    passage, short_passage = (
        " ".join(f"é{n}" for n in range(size)) for size in (50, 49)
    )
    rows = [
        (1, f"{NOTICE}\nCafé {passage} écrit."),
        (2, f"Thé {passage} éteint.\n{NOTICE}"),
        (3, f"Only {short_passage} here."),
        (4, f"{NOTICE}\nCafé {passage}"),
        (5, None),
    ]
    actual = sorted(
        run_line_dedup(corpora.create_documents_df(spark, rows), passage_words=50)
    )
    assert [text for _, text, _ in actual] == [
        rows[0][1],
        "Thé  éteint.\n",
        rows[2][1],
        "",
        None,
    ]
    assert actual == list(brute.remove_repeated_lines_and_passages(rows, 50))


def test_empty_input_returns_no_rows(spark):
    assert run_line_dedup(corpora.create_documents_df(spark, [])) == []


def test_query_matches_brute_force(spark, data_dir, stored):
    result_df = queries.repeated_lines(spark, data_dir).select(
        "doc_id", "text", "removed"
    )
    expected = brute.remove_repeated_lines_and_passages(
        stored("documents", "doc_id", "text"), 50
    )
    assert_same_rows(collect_rows(result_df), list(expected))
