"""A synthetic corpus containing only high-frequency terms."""

import random

from pitchdex.index.documents import to_documents
from pitchdex.index.postings import build_temporary_index
from tests.helpers import create_input_df, collect_rows, run_with_stage_metrics

WORDS = [f"w{n}" for n in range(24)]


def texts(n_texts, max_words, seed):
    rng = random.Random(seed)
    sizes = (rng.randint(2, max_words) for _ in range(n_texts))
    return [" ".join(rng.choices(WORDS, k=size)) for size in sizes]


def indexed(spark, rows):
    return build_temporary_index(
        to_documents(create_input_df(spark, "corpus_docs", rows)), positions=False
    )


def collect_with_max_shuffle_records(spark, query_fn):
    rows, stages = run_with_stage_metrics(spark, lambda: collect_rows(query_fn()))
    return rows, max(stage.shuffleWriteRecords() for stage in stages)
