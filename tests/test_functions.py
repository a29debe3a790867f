"""Test column functions against hand-computed cases and a Python reference on random input."""

import html as python_html
import random
import time
from html.entities import html5

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, split, transform

from pitchdex.functions import analysis, html, text, urls, wikitables, wikitext
from pitchdex.functions.entities import decode_entities
from pitchdex.functions.facts import find_facts
from pitchdex.functions.stemming import stem_words
from tests.awkward import EdgeCaseGenerator
from tests.brute import text as brute
from tests.brute.wiki import parse_match_rows
from tests.helpers import evaluate_column_function


@pytest.fixture
def check(spark):
    def assert_cases(function, cases):
        assert (
            dict(zip(cases, evaluate_column_function(spark, function, cases))) == cases
        )

    return assert_cases


def links(page):
    elements = html.link_elements(page)
    return transform(
        elements,
        lambda link: array(html.link_href(link), html.extract_anchor_text(link)),
    )


def test_paragraph_text(check):
    cases = {
        "<html><body><p>Another paragraph with <a href='x'>link</a>.</p></body></html>": (
            "Another paragraph with link ."
        ),
        "<h1>x</h1><p>a<b>b</b>c</p>": "a b c",
        "<script>'<p>x</p>'</script><P id=1>y</P>": "y",
        "<pre>x</pre>": "",
        "<p>&lt;b&gt;&nbsp;&amp;lt;</p>": "<b> &lt;",
        "<div><p>a<p>b</p></div>c": "a b",
        "<p>1 < 2<i title='</p>'>3 <b x='open": "1 < 2 3 <b x='open",
        "": "",
        None: None,
    }
    check(html.paragraph_text, cases)


def test_links(check):
    cases = {
        "<A\nclass=x HREF = '/a?b=1&amp;c&copy=2'> <i>x</i>&#33;</A>y": [
            ["/a?b=1&c&copy=2", "x !"]
        ],
        '<a data-href="no" title="href=no >" href=yes>a<a name=n>b': [["yes", "a"]],
        '<!-- <a href="no"> --><img alt="<a href=no>"><a href="">to the end': [
            ["", "to the end"]
        ],
        "<abbr href=no>": [],
    }
    check(links, cases)


def test_decodes_all_html5_entities(check):
    edge_cases = [
        "&#0;",
        "&#xD800;",
        "&#1114112;",
        "&#" + "9" * 30,
        "&#x" + "f" * 30,
        "&#x00041",
        "&#;",
    ]
    texts = [
        *(f"a&{name} b" for name in html5),
        *edge_cases,
        "&notit;",
        "&#150;&&amp;amp;",
        "&",
    ]
    check(
        decode_entities, {encoded: python_html.unescape(encoded) for encoded in texts}
    )


def test_url_slugs(check):
    cases = {
        "https://h/wiki/A_b#c?d": "A_b",
        "https://h/wiki/C++%21?x": "C++!",
        "https://h/%C3%A9%2525": "é%25",
        "100%_%41": "100%_%41",
        "%+1%41": "%+1%41",
        "x/%FF": "�",
        "https://h/wiki/": None,
        None: None,
    }
    check(urls.url_slug, cases)


def test_resolves_urls_with_custom_site_rules(check):
    site = urls.Site("http://docs.test", "/page/", ["Old:"], ["Spark"])
    cases = {
        "/page/A#b": "http://docs.test/page/A",
        "//docs.test/page/A": "http://docs.test/page/A",
        "http://docs.test.evil/page/A": None,
        "/page/Old:A": None,
        "/wiki/A": None,
    }
    check(site.resolve, cases)


def test_snippets(check):
    check(
        text.sentence_snippet,
        {"A. B. C.": "A. B.", "A. B.": "A. B..", "": ".", None: None},
    )
    check(lambda col: text.sentence_snippet(col, 0), {"A. B.": ""})
    check(text.prefix_snippet, {"🏆" * 401: "🏆" * 400})


def test_clean_wikitext(check):
    cases = {
        "'''A''' [[B|c]] [[D]]": "A c D",
        "a {{x|{{y}}}} b": "a }} b",
        "{{Infobox t\n| k = v\n}}\nBody": "Body",
        "a\n==H==\nb": "a  b",
        "a\n===H===\nb": "a = b",
        "a{|\n| cell\n|}b": "ab",
        "a[http://h label]b[1]c( )d": "abcd",
        "#REDIRECT [[X]]": "#REDIRECT X",
        "1&ndash;2 &amp;lt; &euro;&#65;": "1-2 < &#65;",
        "a<ref name=n/> b<ref>c</ref> d": "a b d",
        "{{a\rb}}\xa0c\xa0d\xa0": "c\xa0d",
        None: None,
    }
    check(wikitext.clean_wikitext, cases)


@pytest.mark.parametrize(
    ("fact", "cases"),
    {
        "match_details": {
            "1998 FIFA World Cup, 2002 fifa world cup": ["1998 FIFA World Cup"]
        },
        "founding_dates": {"Founded in 19045": ["1904"], None: []},
        "top_scorers": {"Top scorers: Ana Núñez and Bo, then Cy": ["Ana Núñez and Bo"]},
        "team_captains": {
            "captained by Bo Lind.": ["ed by Bo Lind"],
            "captain = Bo": [" "],
        },
        "championship_wins": {
            "Championships=3 titles.": ["3 titles"],
            "two championships.": ["s"],
        },
        "famous_players": {"Yes, Ana Ruiz (Famous player)": [" Ana Ruiz "]},
        "stadiums": {"Old Stadium and New stadium.": ["Old Stadium and New"]},
    }.items(),
)
def test_find_facts(check, fact, cases):
    check(lambda col: find_facts(col)[fact], cases)


def test_find_facts_accepts_custom_patterns(check):
    check(
        lambda col: find_facts(col, {"seats": r"(\d+) seats"}),
        {"9 seats": [("seats", ["9"])]},
    )


def test_tokenization_preserves_stop_word_positions(check):
    cases = {
        "The team's F.C. 1,000": ["", "team", "f.c", "1", "000"],
        "it’s a..b": ["", "", "b"],
    }
    check(analysis.token_slots, cases)
    check(
        lambda col: analysis.token_slots(col, ["b", "c.d"]), {"a b c.d": ["a", "", ""]}
    )


def test_stems_known_words(check):
    words = "caresses ponies agreed hopping filing happy sky relational generalizations us ay"
    check(stem_words, {words: "caress poni agre hop file happi sky relat gener us ay"})


def test_stemming_matches_reference_on_random_words(check):
    rng = random.Random(1)
    suffixes = [*brute.STEP_2_SUFFIXES, *brute.STEP_3_SUFFIXES, *brute.STEP_4_SUFFIXES]
    suffixes += "s ss sses ies eed ed ing y e ll at bl iz".split() * 4

    def generate_word():
        prefix = rng.choices("aeiouyyybcllsstwxzé1𝐚", k=rng.randint(0, 6))
        return "".join(prefix + rng.choices(suffixes, k=rng.randint(0, 3)))

    check(
        stem_words,
        {word: brute.stem(word) for word in (generate_word() for _ in range(60_000))},
    )


def test_parsing_matches_reference_on_random_html_and_wikitext(check):
    generator = EdgeCaseGenerator(seed=2)
    pages = [generator.html() for _ in range(1500)]
    markups = [generator.markup() for _ in range(3000)]
    check(html.paragraph_text, {page: brute.paragraphs(page) for page in pages})
    check(links, {page: list(map(list, brute.links(page))) for page in pages})
    check(wikitext.clean_wikitext, {markup: brute.plain(markup) for markup in markups})
    check(find_facts, {markup: list(brute.facts(markup).items()) for markup in markups})


@pytest.mark.parametrize(
    ("function", "piece", "ending", "size"),
    [
        (
            lambda col: split(html.paragraph_text(col), " "),
            "<i a='b'>",
            "<p>last words",
            2,
        ),
        (html.link_elements, "<i a=b>x", "<a href=last>", 1),
        (lambda col: find_facts(col)["stadiums"], "word ", ". Last Stadium", 1),
        (analysis.terms, "a.", "b last", 2),
        (
            lambda col: analysis.group_positions_by_term(
                analysis.terms_by_position(col)
            ),
            "cups ",
            "last",
            2,
        ),
    ],
)
def test_long_texts_are_not_truncated(spark, function, piece, ending, size):
    assert evaluate_column_function(
        spark, lambda col: F.size(function(col)), [piece * 200_000 + ending]
    ) == [size]


UNCLOSED_HTML = [
    "<!--",
    "a<b ",
    "<script ",
    "<!--<STYLE ",
    "<a ",
    '<b x="',
    "<a=",
    "<p <!--></p ",
]
UNCLOSED_WIKI = "[[a |,{{,<ref,<ref>,[http,[[File:,<!--,<style>,{|,{{cite,[,<".split(
    ","
)


@pytest.mark.parametrize(
    ("function", "pieces"),
    [
        (html.paragraph_text, UNCLOSED_HTML),
        (html.link_elements, UNCLOSED_HTML),
        (wikitext.clean_wikitext, UNCLOSED_WIKI),
        (wikitext.typed_links, UNCLOSED_WIKI),
    ],
)
def test_unclosed_markup_takes_linear_time(spark, function, pieces):
    start = time.perf_counter()
    evaluate_column_function(
        spark, function, ["<p>" + piece * (1_000_000 // len(piece)) for piece in pieces]
    )
    assert time.perf_counter() - start < 60


def generate_fuzz_inputs(tokens, count, max_tokens):
    rng = random.Random(1)
    return [
        "".join(rng.choices(tokens, k=rng.randint(1, max_tokens))) for _ in range(count)
    ]


def test_parsing_matches_reference_on_unclosed_markup(check):
    html_tokens = [
        *UNCLOSED_HTML,
        "-->",
        "</script>",
        "</style>",
        "<p>",
        "<p>",
        ">",
        '"',
        "=",
        "x",
        " ",
    ]
    check(
        html.paragraph_text,
        {
            page: brute.paragraphs(page)
            for page in generate_fuzz_inputs(html_tokens, 4000, 14)
        },
    )
    wiki_tokens = [
        *UNCLOSED_WIKI,
        *"]] ] }} } </ref> /> > --> </style> |} x [[".split(),
        "\n",
    ]
    check(
        wikitext.clean_wikitext,
        {
            page: brute.plain(page)
            for page in generate_fuzz_inputs(wiki_tokens, 4000, 14)
        },
    )


def test_match_history_agrees_with_reference(spark):
    lines = [
        *[
            "{| class=x",
            " |}",
            "|-",
            "|-",
            "|-",
            "|+ 1990 || Cap || 1-1",
            "text",
            "|",
            "| 2–0",
        ],
        *["{|\n! Year !! RIVAL !! ''Score''\n|-", "{|\n!score||year\n!rival!!year\n|-"]
        * 2,
        *[
            "| 1998 || [[A|B]] || 3-12",
            " |2002||C",
            "| 0-0 || 1954 || D \r",
            "|98||E||1-1",
        ],
    ]
    pages = [None, *generate_fuzz_inputs([f"{line}\n" for line in lines], 600, 12)]
    actual = evaluate_column_function(spark, wikitables.match_history, pages)
    expected = [list(parse_match_rows(page)) for page in pages]
    assert [[tuple(row.values()) for row in rows or []] for rows in actual] == expected
    assert sum(map(len, expected)) > 50
