import math
import re
from collections import Counter

import pytest

from pitchdex.llm import queries
from pitchdex.llm.mixing import mix_sources, compute_sampling_rates
from tests.helpers import assert_same_rows, get_executed_plan, collect_rows
from tests.llm import corpora


def create_documents_with_source(spark, rows):
    return corpora.create_documents_df(
        spark, rows, "doc_id long, text string, source string"
    )


@pytest.fixture(scope="module")
def docs(spark):
    sources = ["web"] * 12_000 + ["books"] * 2_000 + [None] * 4_000 + ["spam"] * 2_000
    return create_documents_with_source(
        spark, [(i, "ten bytes.", source) for i, source in enumerate(sources)]
    )


def test_matches_target_proportions_with_poisson_copy_counts(docs):
    rows = mix_sources(docs, {"web": 5, "books": 3, None: 2, "absent": 9}).collect()
    proportions = {
        source: n / 20_000 for source, n in Counter(row.source for row in rows).items()
    }
    assert proportions == pytest.approx(
        {"web": 0.5, "books": 0.3, None: 0.2}, abs=0.015
    )
    copy_counts = Counter(row.doc_id for row in rows if row.source == "books")
    for k, n in sorted(Counter(copy_counts.values()).items())[:7]:
        assert n / 2_000 == pytest.approx(
            math.exp(-3) * 3**k / math.factorial(k), abs=0.03
        )
    assert all(
        row.copy < row.n_copies == copy_counts.get(row.doc_id, row.n_copies)
        for row in rows
    )


def test_global_shuffle_order_depends_only_on_seed(docs, as_if_huge):
    mixed_df = mix_sources(docs, seed=1)
    rows = mixed_df.collect()
    assert [row.shuffle_key for row in rows] == sorted(row.shuffle_key for row in rows)
    assert len({row.source for row in rows[:100]}) == 4
    assert rows == mix_sources(docs.repartition(7), seed=1).collect()
    assert rows[:50] != mix_sources(docs, seed=2).take(50)
    assert not re.search("Python|Arrow|Pandas", get_executed_plan(mixed_df))


def test_oversamples_tiny_source_at_very_high_rate(spark):
    rows = [(1, "x", "tiny"), (2, "y" * 99_999, "large")]
    copy_indices = [
        row.copy
        for row in mix_sources(
            create_documents_with_source(spark, rows), {"tiny": 1}
        ).collect()
    ]
    assert len(copy_indices) == pytest.approx(100_000, abs=1_500)
    assert sorted(copy_indices) == list(range(len(copy_indices)))


def test_computes_rates_for_edge_cases_and_preserves_extra_columns(spark):
    rows = [(1, None, "blank"), (2, "", "blank"), (None, "four", "a"), (3, None, "a")]
    edge_cases_df = create_documents_with_source(
        spark, rows + [(4, "12345678", None)] * 2
    )
    expected = [
        ("blank", 2, 0, 0.0, 0.0),
        ("a", 2, 4, 1 / 3, 50.0),
        (None, 2, 16, 2 / 3, 25.0),
    ]
    assert_same_rows(
        collect_rows(compute_sampling_rates(edge_cases_df, epochs=30)), expected
    )
    mixed_df = mix_sources(corpora.with_conflicting_columns(edge_cases_df), epochs=30)
    counts = Counter(row.doc_id for row in mixed_df.collect())
    assert counts.keys() == {None, 3, 4} and counts[4] % 2 == 0
    corpora.assert_passed_through(mixed_df, "copy")


def test_empty_input_or_weights_return_empty_mixture(spark, docs):
    assert (
        mix_sources(create_documents_with_source(spark, [])).count()
        == mix_sources(docs, {}).count()
        == 0
    )


def test_query_samples_stored_documents(spark, data_dir, stored):
    rows = collect_rows(
        queries.source_mixture(spark, data_dir).select("doc_id", "text")
    )
    assert rows and set(rows) <= set(stored("documents", "doc_id", "text"))
