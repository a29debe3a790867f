from collections import Counter

from pitchdex.search.links import search_anchor_text
from pitchdex.sources.tables import create_dataframe
from tests.batches.corpus import indexed, collect_with_max_shuffle_records, texts
from tests.brute.corpus import Corpus
from tests.brute.search import best
from tests.helpers import assert_same_rows


def test_computes_per_field_scores_only_for_top_hits(spark, as_if_huge):
    pages = dict(enumerate(zip(texts(400, 9, seed=4), texts(400, 3, seed=5))))
    index = indexed(
        spark,
        [
            (n, None, content, {"anchors": [anchor]})
            for n, (content, anchor) in pages.items()
        ],
    )
    reference_index = Corpus(
        {
            n: {"content": content, "anchors": anchor}
            for n, (content, anchor) in pages.items()
        }
    )
    rows = [(n, "content", query) for n, query in enumerate(texts(100, 3, seed=6))]
    expected = []
    for clause_id, _, query_text in rows:
        content_scores, anchor_scores = (
            Counter(reference_index.weighted(field, Counter(query_text.split())))
            for field in ("content", "anchors")
        )
        expected += [
            (
                clause_id,
                doc_id,
                float(content_scores[doc_id]),
                float(anchor_scores[doc_id]),
                score,
                rank,
            )
            for rank, doc_id, score in best(content_scores + anchor_scores)
        ]

    clauses_df = create_dataframe(
        spark, rows, "clause_id long, field string, argument string"
    )
    hits, max_shuffle_records = collect_with_max_shuffle_records(
        spark, lambda: search_anchor_text(index, clauses_df)
    )
    assert_same_rows(hits, expected)
    assert max_shuffle_records <= index.postings.count()
