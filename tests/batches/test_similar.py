from pitchdex.queries.inputs import build_content_index
from pitchdex.search.similar import similar_documents
from tests.batches.corpus import collect_with_max_shuffle_records, texts
from tests.helpers import write_tables
from tests.test_estimates import check_similar_documents


def test_frequent_keywords_do_not_shuffle_document_pairs(spark, as_if_huge, tmp_path):
    docs = [(n, None, content) for n, content in enumerate(texts(500, 14, seed=3))]
    tables = write_tables(tmp_path, corpus_docs=docs)
    index = build_content_index(spark, tables.folder)
    rows, max_shuffle_records = collect_with_max_shuffle_records(
        spark, lambda: similar_documents(index, share=1.0)
    )
    check_similar_documents(rows, tables, share=1.0)
    assert max_shuffle_records < 15 * len(docs)
