"""Test search on a stored index: hand-computed scores, full query syntax, and plan scalability."""

import random
import re
from itertools import product

import pytest

from pitchdex.index.documents import to_documents
from pitchdex.index.postings import build_temporary_index
from pitchdex.index.store import IndexStore
from pitchdex.search.boolean import match_leaf_clauses, match_searches
from pitchdex.search.clauses import match_terms, fill_clause_defaults
from pitchdex.search.expansion import (
    find_fuzzy_terms,
    fitting_terms,
    find_candidate_terms,
)
from pitchdex.search.keywords import rank_requests, search
from pitchdex.search.syntax import FULL_SYNTAX, SHORT_SYNTAX, search_typed
from pitchdex.sources.tables import create_dataframe
from tests.brute.corpus import Corpus
from tests.brute.search import best
from tests.brute.tables import group_by_key
from tests.brute.text import edit_distance
from tests.helpers import (
    assert_same_rows,
    get_executed_plan,
    create_input_df,
    collect_rows,
    settings,
)

DOCS = [
    (1, "http://a/One", "The World Cup final", {"title": ["Big match"]}),
    (2, "http://a/Two*", "Cup winners and cup hosts", {"title": ["Hosts"]}),
    (3, "http://a/Two2", "A national team"),
    (4, None, ""),
]

# Matching document ids for each query (one digit per id), or None if the query fails to parse.
EXPECTED_MATCHES = {
    "cup team": "123",
    "cup AND final": "1",
    "cup && !final": "2",
    "team OR cup AND hosts": "2",
    "(world OR team) AND NOT final": "3",
    "(world) (cup AND (hosts OR (team)))": "12",
    "team (world) AND cup": "1",
    "cup -(winners hosts)": "1",
    "NOT cup": "",
    "cup AND the": "12",
    "cup AND (the (of))": "12",
    "ANDY ORB NOTE": "",
    "title:(big (hosts) content:team)": "123",
    "title : hosts": "2",
    '"world cup"': "1",
    '"winners cup"': "",
    '"winners cup"~1': "2",
    "[final TO host]": "12",
    "{final TO host]": "2",
    '["final" TO host}': "1",
    "[t TO *] -cup": "3",
    "/t.am/ win*": "23",
    "teem~1": "3",
    "wrold~": "1",
    "natxxx~3": "3",
    "natxxx~2": "",
    "*inn*": "2",
    "/(.*a){20}b/ /a)(b/ team": "3",
    "wrold~0.8": "",
    "*:*": "1234",
    "*:* -cup": "34",
    r"url:http\:\/\/a\/Two\*": "2",
    r"url:http\:\/\/a\/Two*": "23",
    'url:"http://a/One"': "1",
    "world-team": "13",
    **dict.fromkeys(
        ["", "(cup", "cup)", ")cup(", "()", "AND cup", "cup OR", "(OR cup)", '"cup']
    ),
    **dict.fromkeys(["title:", "[a TO", "cup^", "cup AND AND team", "/cup", "cup\\"]),
}


def create_documents_df(spark, rows):
    return to_documents(create_input_df(spark, "corpus_docs", rows))


def create_requests_df(spark, queries):
    return create_dataframe(spark, zip(queries), "query_text string")


@pytest.fixture(scope="module")
def index(spark, tmp_path_factory):
    index_path = tmp_path_factory.mktemp("index")
    IndexStore(spark, index_path).append(create_documents_df(spark, DOCS))
    return IndexStore(spark, index_path).open()


def test_bm25_scores(index):
    assert collect_rows(search(index, "the CUPS")) == [
        (
            1,
            2,
            "http://a/Two*",
            pytest.approx(0.268574, abs=1e-6),
            "Cup winners and cup hosts",
        ),
        (
            2,
            1,
            "http://a/One",
            pytest.approx(0.213638, abs=1e-6),
            "The World Cup final",
        ),
    ]


def test_full_query_syntax(spark, index):
    rows = search_typed(
        index, create_requests_df(spark, [*EXPECTED_MATCHES, '("world cup"^2)^1.5'])
    ).collect()
    hits_by_query = group_by_key(rows, lambda row: row.query_text)

    def get_matched_ids(query):
        hits = hits_by_query.get(query, [])
        parse_failed = [hit.rank for hit in hits] == [0]
        return (
            None if parse_failed else "".join(sorted(str(hit.doc_id) for hit in hits))
        )

    assert {
        query: get_matched_ids(query) for query in EXPECTED_MATCHES
    } == EXPECTED_MATCHES
    assert hits_by_query['"world cup"'][0].score == pytest.approx(0.659469, abs=1e-6)
    assert hits_by_query['("world cup"^2)^1.5'][0].score == pytest.approx(
        3 * 0.659469, abs=1e-5
    )


def test_deeply_nested_groups(spark, index):
    groups = [
        (n, 1, n - 1 if n else None, "must", "group", *[None] * 5, 2.0)
        for n in range(8)
    ]
    leaf = (8, 1, 7, "should", "wildcard", None, "te*")
    clauses = fill_clause_defaults(
        create_input_df(spark, "query_clauses", [*groups, leaf])
    )
    assert collect_rows(match_searches(index, clauses)) == [(1, 3, 256.0)]


def test_small_term_filter_is_pushed_down(spark, index):
    clause = (1, 1, None, "should", "terms", None, "cups teams")
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_executed_plan(
            match_terms(
                index,
                fill_clause_defaults(create_input_df(spark, "query_clauses", [clause])),
            )
        )
    assert "In(term, [cup,team])" in plan
    assert "positions" not in plan and "Python" not in plan


@pytest.mark.parametrize(
    "word, pushed", [("teams", "In(term, [cup,team])"), ("n{}", "")]
)
def test_large_batch_pushes_down_field_filter_and_small_term_filter(
    spark, index, word, pushed
):
    rows = [
        (n, n, None, "should", "terms", None, f"cups {word.format(n)}")
        for n in range(600)
    ]
    clauses = fill_clause_defaults(create_input_df(spark, "query_clauses", rows))
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_executed_plan(match_terms(index, clauses))
    assert "EqualTo(field,content)" in plan and pushed in plan


def test_hit_ids_are_pushed_down_to_document_scan(spark, index):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        assert "In(doc_id, [1,2])" in get_executed_plan(search(index, "cup"))


def test_queries_sharing_frequent_terms_match_reference_ranking(
    spark, as_if_huge, monkeypatch
):
    monkeypatch.delattr("pitchdex.search.keywords.joined_postings")
    rng = random.Random(3)
    frequent_terms = ["stadium"] * 4 + ["cup"] * 3 + ["old", "park"]
    contents = [
        " ".join(rng.choices(frequent_terms, k=rng.randint(1, 6))) for _ in range(400)
    ]
    contents = [f"{content} n{rng.randint(0, 150)}" for content in contents]
    queries = [
        f"n{n} {rng.choice(['stadium', 'cup stadium cup', 'n7'])}" for n in range(160)
    ]
    index = build_temporary_index(
        create_documents_df(spark, [(n, None, text) for n, text in enumerate(contents)])
    )
    reference = Corpus({n: {"content": content} for n, content in enumerate(contents)})
    hits = rank_requests(index, create_requests_df(spark, queries)).select(
        "query_text", "rank", "doc_id", "score"
    )
    expected = [
        (query, *hit) for query in queries for hit in best(reference.bm25(query))
    ]
    assert_same_rows(collect_rows(hits), expected)


def test_fuzzy_join_finds_all_terms_within_edit_distance(spark):
    rng = random.Random(4)
    terms, words = (
        {"".join(rng.choices("ab𝐜", k=rng.randint(1, 11))) for _ in range(size)}
        for size in (600, 120)
    )
    queries = [("f", word, rng.choice([-1, 0, 1, 2, 2, 3])) for word in sorted(words)]
    matches = find_fuzzy_terms(
        create_dataframe(
            spark, [("f", term) for term in terms], "field string, term string"
        ),
        create_dataframe(spark, queries, "field string, word string, max_edits int"),
    )
    expected = [
        (word, term, edits)
        for _, word, max_edits in queries
        for term in terms
        if (edits := edit_distance(word, term)) <= max_edits
    ]
    assert_same_rows(collect_rows(matches.select("word", "term", "edits")), expected)


def test_pathological_patterns_do_not_hang_or_fail_tasks(spark):
    terms = [("content", "ab" * 50_000), ("content", "a" * 2000), ("content", "c")]
    vocabulary = create_dataframe(spark, terms, "field string, term string")
    patterns = ["(a|b)*", "(.*a){20}c", "a{2000}", "(", "c|x"]
    rows = [
        (n, n, None, "must", "regex", None, pattern)
        for n, pattern in enumerate(patterns)
    ]
    rows.append((5, 5, None, "must", "wildcard", None, "*a" * 30 + "*c*"))
    matches = fitting_terms(
        vocabulary, fill_clause_defaults(create_input_df(spark, "query_clauses", rows))
    )
    lengths = sorted((row.clause_id, len(row.term)) for row in matches.collect())
    assert lengths == [(0, 2000), (0, 100_000), (2, 2000), (4, 1)]


def test_large_quantifiers_avoid_backtracking_on_short_terms(spark):
    terms = ["a" * 80, "a" * 80 + "b", "a{5000}", "5", "c"]
    vocabulary = create_dataframe(
        spark, product(["url"], terms), "field string, term string"
    )
    patterns = ["(a*a*){5000}b", "a{81,5000}", r"a{1,5000}\{5000}", "[{5000}]{1,5000}"]
    patterns += ["(c?){5000,2000}", "((c?){900}){900}", "(a|aa){40,5000}"]
    rows = [
        (n, n, None, "must", "regex", "url", pattern)
        for n, pattern in enumerate(patterns)
    ]
    matches = fitting_terms(
        vocabulary, fill_clause_defaults(create_input_df(spark, "query_clauses", rows))
    )
    expected = [(0, terms[1]), (2, "a{5000}"), (3, "5"), (5, "c"), (6, terms[0])]
    assert sorted(collect_rows(matches.select("clause_id", "term"))) == expected


def test_literal_prefilter_keeps_all_matches_and_prunes_most_candidates(spark):
    terms = [
        "".join(chars) for n in range(1, 5) for chars in product("abcdé𝐜", repeat=n)
    ] + ["|", "a|"]
    selective_patterns = [
        "ab.*|cd",
        "(ab|c)d*",
        "a(b|cd)?",
        ".*bc|.*𝐜",
        ".+abc.*",
        "(?:é|a(b|c))+d",
        "a[|b]",
    ]
    selective_patterns += [".*ab.*", ".?.+𝐜é+.", "[a𝐜].*", "[bb]+(c|d)"]
    unselective_patterns = [
        "(a|b)*c",
        "(a|)b.",
        "a|.",
        "(a|b)c|d.*",
        r"\||a",
        "[]|a]b?",
        r".\x61",
        r"ab\Q\E*",
    ]
    unselective_patterns += [
        ".*a.*",
        ".*ab?.",
        ".*a{0,2}.",
        "[ab]*c.",
        "[ab]c.|d.",
        "[^a].",
        "[a-c].",
    ]
    rng = random.Random(5)
    tokens = [
        "a",
        "b",
        "cd",
        "|",
        "(a|bc)",
        "(b|(c|d)a)?",
        ".*",
        "[a|]",
        "é+",
        "b{0,2}",
        "(d)",
    ]
    tokens += ["[ab]", "[cd]?", ".", ".?"]
    random_patterns = [
        "".join(rng.choices(tokens, k=rng.randint(1, 5))) for _ in range(300)
    ]
    patterns = [*selective_patterns, *unselective_patterns, *random_patterns]
    ranges = [("ad", "bb"), ("é", None), (None, "ac"), ("c", "a"), ("", "a")]
    rows = [
        (n, n, None, "must", "regex", "url", pattern)
        for n, pattern in enumerate(patterns)
    ]
    rows += [
        (~n, n, None, "must", "range", "url", *bounds)
        for n, bounds in enumerate(ranges)
    ]
    clauses = fill_clause_defaults(create_input_df(spark, "query_clauses", rows))
    vocabulary = create_dataframe(
        spark, product(["url"], terms), "field string, term string"
    )

    matchers = [
        re.compile(pattern.replace(r"\Q\E", "")).fullmatch for pattern in patterns
    ]
    expected = [
        (n, term)
        for n, matcher in enumerate(matchers)
        for term in terms
        if matcher(term)
    ]
    for n, (lower, upper) in enumerate(ranges):
        expected += [
            (~n, term) for term in terms if (lower or term) <= term <= (upper or term)
        ]
    matches = fitting_terms(vocabulary, clauses).select("clause_id", "term")
    assert sorted(collect_rows(matches)) == sorted(expected)
    candidate_counts = dict(
        collect_rows(
            find_candidate_terms(vocabulary, clauses)[0].groupBy("clause_id").count()
        )
    )
    assert all(
        candidate_counts[n] < 0.4 * len(terms)
        for n in range(-len(ranges), len(selective_patterns))
    )


def test_wildcard_candidates_are_prefiltered_by_short_infix_literals(spark):
    terms = [
        "".join(chars) for n in range(1, 5) for chars in product("abcdé𝐜", repeat=n)
    ]
    literal_by_pattern = {
        "*a*": "a",
        "*𝐜é*": "𝐜é",
        "?b*cd?": "cd",
        "*a?bcd*": "bcd",
        "?*?": "",
    }
    rows = [
        (n, n, None, "must", "wildcard", "url", pattern)
        for n, pattern in enumerate(literal_by_pattern)
    ]
    clauses = fill_clause_defaults(create_input_df(spark, "query_clauses", rows))
    vocabulary = create_dataframe(
        spark, product(["url"], terms), "field string, term string"
    )
    candidates = collect_rows(
        find_candidate_terms(vocabulary, clauses)[0].select("clause_id", "term")
    )
    expected = [
        (n, term)
        for n, literal in enumerate(literal_by_pattern.values())
        for term in terms
        if literal in term
    ]
    assert sorted(candidates) == sorted(expected)


def test_non_contiguous_ids_preserve_order_and_follow_existing_ids(
    spark, tmp_path, as_if_huge
):
    urls = [f"http://b/{n:03}" for n in range(200)]
    index_store = IndexStore(spark, tmp_path)
    index_store.append(create_documents_df(spark, DOCS[:1]))
    docs = create_documents_df(
        spark, [(0, url, "cup") for url in urls[::-1] * 2]
    ).repartition(5)
    stored_docs = index_store.append_numbered(docs, ["url"], gapless=False).docs
    url_by_id = dict(collect_rows(stored_docs.select("doc_id", "url")))
    assert [url_by_id[doc_id] for doc_id in sorted(url_by_id)] == [
        DOCS[0][1],
        *sorted(urls * 2),
    ]


def test_selective_must_clause_prunes_matches_in_nested_groups(spark):
    rows = [(n, None, f"cup rare{n} {'odd' * (n % 2)}") for n in range(200)]
    index = build_temporary_index(create_documents_df(spark, rows))
    queries = [f"rare{n + 1} OR (rare{n} AND (cup AND NOT odd))" for n in range(200)]
    clauses = FULL_SYNTAX.read(create_requests_df(spark, queries))[1]
    expected = collect_rows(match_searches(index, clauses))
    with settings(spark, {"spark.pitchdex.directJoinRows": "0"}):
        tree, matches = match_leaf_clauses(index, clauses)
        assert_same_rows(collect_rows(match_searches(index, clauses)), expected)
    assert len(expected) == 299 and matches.join(tree.df, "key").count() == 699


def test_selective_must_clause_prunes_frequent_term_matches(spark):
    rows = [(n, None, f"cup rare{n}") for n in range(1000)]
    index = build_temporary_index(
        to_documents(create_input_df(spark, "corpus_docs", rows))
    )
    queries = create_dataframe(
        spark, [(f"+rare{n} +cup",) for n in range(1000)], "query_text string"
    )
    with settings(spark, {"spark.pitchdex.directJoinRows": "100000"}):
        tree, matches = match_leaf_clauses(index, SHORT_SYNTAX.read(queries)[1])
    assert matches.join(tree.df, "key").count() == 2000
