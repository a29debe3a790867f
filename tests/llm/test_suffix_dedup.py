import hashlib
import os.path
import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import coalesce, col, lit

from pitchdex.llm import queries, shards, suffix_dedup
from pitchdex.llm.suffix_dedup import remove_repeated_passages
from pitchdex.llm.suffix_runs import front_code, merge_runs
from tests.helpers import assert_same_rows, collect_rows
from tests.llm import brute, corpora

byte_strings = st.lists(st.sampled_from([0, 1, 255]), min_size=4, max_size=4).map(bytes)


def run_suffix_dedup(docs_df, **options):
    result_df = remove_repeated_passages(docs_df, whole_characters=False, **options)
    remaining_bytes = coalesce(col("text").cast("binary"), lit(b""))
    return collect_rows(result_df.select("doc_id", remaining_bytes, "removed"))


@given(
    st.lists(
        st.lists(byte_strings, min_size=1, max_size=9).map(sorted),
        min_size=1,
        max_size=11,
    )
)
def test_loser_tree_merges_front_coded_runs_and_returns_lcp_array(runs):
    keys = [key for run in runs for key in run]
    lengths = np.array([len(run) for run in runs])
    matrix = np.frombuffer(b"".join(keys), np.uint8).reshape(-1, 4)
    prefix_lengths, tails = front_code(matrix, np.cumsum(lengths) - lengths)
    order, lcp = merge_runs(lengths, prefix_lengths, tails.tobytes(), 4)
    merged = [keys[i] for i in order]
    assert merged == sorted(keys) and sorted(order) == list(range(len(keys)))
    assert list(lcp) == [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *merged], merged)
    ]


@pytest.mark.parametrize(
    "seed, min_bytes, hot_count", [(1, 50, 4096), (2, 50, 3), (3, 17, 10)]
)
def test_matches_brute_force_on_edge_case_rows(spark, seed, min_bytes, hot_count):
    rows = corpora.with_edge_case_ids(corpora.generate_overlapping_texts(seed))
    actual = run_suffix_dedup(
        corpora.create_documents_df(spark, rows),
        min_bytes=min_bytes,
        hot_count=hot_count,
    )
    assert_same_rows(actual, list(brute.repeated_passages(rows, min_bytes)))


def test_matches_brute_force_with_many_shards_and_runs_without_broadcast(
    spark, as_if_huge, monkeypatch
):
    monkeypatch.setattr(shards, "SHARD_BYTES", 3000)
    monkeypatch.setattr(suffix_dedup, "_RUN_SUFFIXES", 40)
    rows = corpora.with_edge_case_ids(corpora.generate_overlapping_texts(4))
    actual = run_suffix_dedup(corpora.create_documents_df(spark, rows), hot_count=20)
    assert_same_rows(actual, list(brute.repeated_passages(rows, 50)))


def test_does_not_truncate_very_long_or_periodic_texts(spark):
    rng = random.Random(5)
    long_text = corpora.generate_text(rng, 60_000)
    texts = [
        long_text,
        corpora.apply_random_edits(rng, long_text, 300),
        "word " * 100_000,
        "x" * 200_000,
        "x" * 50,
    ]
    rows = list(enumerate([*texts, "y" * 49, "y" * 49, "word " * 11 + long_text[-40:]]))
    assert_same_rows(
        run_suffix_dedup(corpora.create_documents_df(spark, rows)),
        list(brute.repeated_passages(rows, 50)),
    )


def test_preserves_partially_matched_multibyte_characters_and_extra_columns(spark):
    passage = corpora.generate_text(random.Random(6), 20)
    docs_df = corpora.create_documents_df(
        spark, [(1, f"é{passage}語"), (2, f"©{passage}誠")]
    )
    result_df = remove_repeated_passages(corpora.with_conflicting_columns(docs_df))
    assert collect_rows(result_df.where("doc_id = 2").select("text", "n_removed")) == [
        ("©誠", len(passage.encode()))
    ]
    corpora.assert_passed_through(result_df, "removed", "n_removed")


def test_empty_input_returns_no_rows(spark):
    assert run_suffix_dedup(corpora.create_documents_df(spark, [])) == []


def test_query_returns_digest_of_remaining_bytes(spark, data_dir, stored):
    expected = []
    for doc_id, remaining, spans in brute.repeated_passages(
        stored("documents", "doc_id", "text"), 50
    ):
        n_removed = sum(span["end"] - span["start"] for span in spans)
        digest = hashlib.sha256(remaining).hexdigest()
        expected.append(
            (doc_id, len(remaining) + n_removed, n_removed, len(spans), digest)
        )
    assert_same_rows(collect_rows(queries.repeated_passages(spark, data_dir)), expected)
