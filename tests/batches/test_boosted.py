from collections import Counter

from pitchdex.search.keywords import search_boosted
from pitchdex.sources.tables import create_dataframe
from tests.batches.corpus import indexed, collect_with_max_shuffle_records, texts
from tests.brute.corpus import Corpus
from tests.brute.search import best
from tests.helpers import assert_same_rows

FIELD_WEIGHTS = {"content": 1, "title": 3, "stadiums": 2, "team_captains": 2}


def test_boosted_search_does_not_shuffle_matches(spark, as_if_huge):
    field_values = zip(*(texts(400, 5, seed=field) for field in FIELD_WEIGHTS))
    docs = {
        n: dict(zip(FIELD_WEIGHTS, values)) for n, values in enumerate(field_values)
    }
    rows = [
        (
            n,
            "w1",
            doc["content"],
            {name: [value] for name, value in doc.items() if name != "content"},
        )
        for n, doc in docs.items()
    ]
    index = indexed(spark, rows)
    reference_index = Corpus(docs)
    expected = []
    queries = set(texts(300, 3, seed=2))
    for query in queries:
        scores, n_fields = Counter(), Counter()
        for field, weight in FIELD_WEIGHTS.items():
            field_scores = reference_index.weighted(
                field, Counter(query.split() * weight)
            )
            scores.update(field_scores)
            n_fields.update(field_scores.keys())
        expected += [(query, *hit, n_fields[hit[1]]) for hit in best(scores)]

    requests_df = create_dataframe(spark, zip(queries), "query_text string")
    columns = ["query_text", "rank", "doc_id", "score", "n_fields"]
    hits, max_shuffle_records = collect_with_max_shuffle_records(
        spark, lambda: search_boosted(index, requests_df).select(columns)
    )
    assert_same_rows(hits, expected)
    assert max_shuffle_records <= index.postings.count()
