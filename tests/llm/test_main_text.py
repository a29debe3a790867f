import html
import re
import time

import pytest

from pitchdex.llm import queries
from pitchdex.llm.main_text import extract_main_text, main_text, find_content_range
from tests.helpers import assert_same_rows, get_executed_plan, collect_rows
from tests.llm import corpora

FIRST_PARAGRAPH = (
    "The harbour reopened on Monday after a week of storms. " * 4
    + "Boats left at dawn."
)
SECOND_PARAGRAPH = (
    "Repairs to the northern pier will go on until the spring, the council said. " * 2
    + "So."
)
ARTICLE_HTML = f"<h1>Harbour news</h1><p>{FIRST_PARAGRAPH}</p><h2>Next</h2><p>{SECOND_PARAGRAPH}<p>The end."
ARTICLE_TEXT = f"Harbour news\n{FIRST_PARAGRAPH}\nNext\n{SECOND_PARAGRAPH}\nThe end."
LINKS_HTML = (
    "<ul>"
    + '<li><a href="/more">Another story that you may like to read</a>' * 9
    + "</ul>"
)
COMMENT_TEXT = "I have lived here for years and never saw such a storm. " * 12

PAGES = {
    "semantic tags": f"""<header><h1>Site</h1></header><nav>{LINKS_HTML}</nav><main><article>{ARTICLE_HTML}
        <aside>{COMMENT_TEXT}</aside><footer>Filed under sea</footer></article>
        <section id="comments"><article><p>{COMMENT_TEXT}</article></section></main>
        <footer>{COMMENT_TEXT}</footer>""",
    "class names": f"""<div class="cookieNotice">{COMMENT_TEXT}</div><div class="wrap has-sidebar">
        <div class="post">{ARTICLE_HTML}<div class="ad-slot">Buy now</div></div>
        <div id=sidebar><p>About us</div></div><form><p>Your name <input></form>""",
    "no hints": f"""<div>We use cookies on this site.</div><div><div>{LINKS_HTML}</div><div>{ARTICLE_HTML}</div>
        <div><div><p>Ann</p><p>Nice story, thanks.</p></div></div></div><div>Imprint</div>""",
    "table layout": f"<table><tr><td>{LINKS_HTML}<td>{ARTICLE_HTML}<tr><td><p>Write to us</table>",
    "scripts and comments": f"""<TITLE>Tab</TITLE><script>var a = "</p><p>{COMMENT_TEXT}";</SCRIPT>
        <!-- <p>{COMMENT_TEXT} --><style>p > a {{}}</style><div title="a > b">{ARTICLE_HTML}</div>
        <div hidden>{COMMENT_TEXT}</div><div style="display: none">{COMMENT_TEXT}""",
    "teasers": f"<article><p>Short teaser</article><article>{ARTICLE_HTML}</article>",
    "a body outside a title-only article": "<article>"
    + ARTICLE_HTML.replace("</h1>", "</h1></article>"),
    "a link list inside the article": f"<article>{ARTICLE_HTML}{LINKS_HTML}</article>",
    "a stray line after the article": f"<article>{ARTICLE_HTML}</article><p>Imprint",
}


@pytest.mark.parametrize("layout", PAGES)
def test_extracts_only_article_text(layout):
    assert main_text(PAGES[layout]) == ARTICLE_TEXT


@pytest.mark.parametrize(
    "source, text",
    [
        ("<p> a\n\t b&nbsp;c </p><p></p><p>d<br>e", "a b c\nd\ne"),
        ("<p>un<b>broken</b>, <a href=x>linked</a>.", "unbroken, linked."),
        (
            "<p>&lt;b&gt; &amp;amp; &#233;&#xE9; &#150; &none; 1 < 2",
            "<b> &amp; éé – &none; 1 < 2",
        ),
        ("<p>&#" + "0" * 5000 + "65; &#" + "9" * 5000, "A \ufffd"),
        (
            f"<div><p>{FIRST_PARAGRAPH}<table><tr><td>1<td>2<tr><td>3</table></div>",
            f"{FIRST_PARAGRAPH}\n1\n2\n3",
        ),
        (
            f"<div><div>{FIRST_PARAGRAPH}</div><div>Bye.</div></div>",
            f"{FIRST_PARAGRAPH}\nBye.",
        ),
        (
            "<nav>Home</nav><article><p>Hi.</article><footer>A longer footer</footer>",
            "Hi.",
        ),
        ("plain text", "plain text"),
        (f"<nav>{LINKS_HTML}</nav><div class=comments><p>{COMMENT_TEXT}</div>", ""),
    ],
)
def test_handles_block_elements_entities_and_whitespace(source, text):
    assert main_text(source) == text


def test_content_range_spans_first_rising_edge_to_last_falling_edge():
    lengths = [9, 0, 0, 5, 90, 80, 0, 0, 7, 0, 0, 90, 80, 3, 0, 0, 20]
    assert lengths[find_content_range(lengths, 2, 0.5)] == lengths[3:15]
    assert (
        find_content_range([0, 0], 2, 0.5)
        == find_content_range([], 2, 0.5)
        == slice(0, 0)
    )


@pytest.mark.parametrize(
    "piece",
    ["<!--", "a<b ", '<a b="', "<script ", "<div>x", "<b></i>", "<li><ul>", "&#1", "<"],
)
def test_parses_malformed_html_in_linear_time(piece):
    start = time.process_time()
    main_text(piece * (400_000 // len(piece)))
    assert time.process_time() - start < 10


def test_handles_edge_case_rows_and_preserves_extra_columns(spark):
    long_html = f"<p>{FIRST_PARAGRAPH}" * 10_000
    rows = [
        (1, None),
        (2, ""),
        (None, ARTICLE_HTML),
        (3, ARTICLE_HTML),
        (3, ARTICLE_HTML),
        (4, long_html),
    ]
    pages_df = corpora.create_documents_df(spark, rows, "page_id long, html string")
    result_df = extract_main_text(corpora.with_conflicting_columns(pages_df))
    texts = [
        "",
        "",
        ARTICLE_TEXT,
        ARTICLE_TEXT,
        ARTICLE_TEXT,
        "\n".join([FIRST_PARAGRAPH] * 10_000),
    ]
    expected = [(row[0], text) for row, text in zip(rows, texts)]
    assert_same_rows(collect_rows(result_df.select("page_id", "text")), expected)
    corpora.assert_passed_through(result_df)
    assert collect_rows(extract_main_text(pages_df.limit(0))) == []


def test_query_extracts_each_stored_article_without_shuffle(spark, data_dir, stored):
    expected = []
    for page_id, url, page_html in stored("pages", "page_id", "url", "html"):
        blocks = re.split(
            r"<[^>]*>", re.search(r"(?s)<article>(.*)</article>", page_html)[1]
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )
        expected.append((page_id, url, text, len(text)))
    articles_df = queries.page_articles(spark, data_dir)
    assert_same_rows(collect_rows(articles_df), expected)
    assert "Exchange" not in get_executed_plan(articles_df)
