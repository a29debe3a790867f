import random

import pytest

from pitchdex.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    classify_urls,
    train_url_model,
)
from tests.helpers import assert_same_rows, collect_rows
from tests.llm import corpora

WORDS_BY_LABEL = {
    True: ("casino", "pills", "jackpot", "freespins", "loans"),
    False: ("library", "garden", "museum", "recipes", "school"),
}


def create_labelled_df(spark, rows):
    return corpora.create_documents_df(spark, rows, "url string, blocked boolean")


def generate_urls(seed, n_urls):
    """Yield labelled URLs with one predictive word appended to a random host or path."""
    rng = random.Random(seed)
    for _ in range(n_urls):
        blocked = rng.random() < 0.2
        parts = ["".join(rng.choices("abcdefghijklmnop", k=5)) for _ in range(2)]
        parts[rng.randrange(2)] += rng.choice(WORDS_BY_LABEL[blocked])
        yield "https://{}.example/{}".format(*parts), blocked


@pytest.fixture(scope="module")
def model(spark):
    edge_cases = [(None, True), ("no scheme", True), ("https://a.example/", None)]
    conflicting_labels = [("https://b.example/", True), ("https://b.example/", False)]
    return train_url_model(
        create_labelled_df(
            spark, [*generate_urls(1, 600), *edge_cases, *conflicting_labels * 2]
        )
    )


def test_classifies_unseen_urls_accurately(spark, model):
    predictions = classify_urls(
        create_labelled_df(spark, generate_urls(2, 1000)), model
    ).collect()
    assert sum((row.verdict == BLOCK) == row.blocked for row in predictions) >= 980
    assert all(0 <= row.block_score <= 1 and row.rule is None for row in predictions)


def test_longest_matching_rule_overrides_model(spark, model):
    rules = [
        UrlRule(ALLOW, "org"),
        UrlRule(BLOCK, "a.org", "/es/"),
        UrlRule(ALLOW, "b.a.org", "/e"),
        UrlRule(BLOCK, "com", "/de/"),
    ]
    expected = [
        ("http://Casino.ORG/pills?x#y", "casino.org", "/pills", "org/", ALLOW),
        ("http://b.a.org/es/1", "b.a.org", "/es/1", "a.org/es/", BLOCK),
        ("http://b.a.org/en/1", "b.a.org", "/en/1", "b.a.org/e", ALLOW),
        ("http://ba.org/es/", "ba.org", "/es/", "org/", ALLOW),
        ("x://com/de/\nmuseum", "com", "/de/\nmuseum", "com/de/", BLOCK),
        ("http://casino.org", "casino.org", "", None, BLOCK),
        ("http://museumÉ.com?u=http://a.com/de/", "museumÉ.com", "", None, ALLOW),
        ("http://museum.com:80/de/", "museum.com:80", "/de/", None, ALLOW),
    ]
    result_df = classify_urls(
        create_labelled_df(spark, [(row[0],) for row in expected]), model, rules
    )
    assert_same_rows(
        collect_rows(result_df.select("url", "host", "path", "rule", "verdict")),
        expected,
    )


def test_handles_edge_cases_and_does_not_truncate_long_urls(spark, model):
    long_url = "http://a.example/" + "garden" * 1000 + "casino" * 100_000
    pages_df = create_labelled_df(
        spark, [(None,), (None,), ("",), ("org/page",), (long_url,)]
    )
    result_df = classify_urls(
        corpora.with_conflicting_columns(pages_df), model, [UrlRule(BLOCK, "org")]
    )
    actual = collect_rows(result_df.select("host", "rule", "verdict"))
    assert_same_rows(actual, [("", None, ALLOW)] * 4 + [("a.example", None, BLOCK)])
    corpora.assert_passed_through(result_df, "host", "rule")


def test_empty_tables(spark, model):
    empty_df = create_labelled_df(spark, [])
    single_row_df = create_labelled_df(spark, [("http://casino.example/",)])
    assert collect_rows(classify_urls(empty_df, model)) == []
    result_df = classify_urls(single_row_df, train_url_model(empty_df))
    assert collect_rows(result_df.select("block_score", "verdict")) == [(0.5, ALLOW)]
