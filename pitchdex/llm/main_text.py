"""Extract a page's main text using its line-block distribution.

With markup stripped, an article is a dense run of long lines, while the rest of the page has short,
sparse lines. Text density is the sum of line lengths over a sliding window. The article starts
where density rises sharply and ends where it drops to zero. An <article> or <main> element acts as
a hint: the extracted range covers it but may extend beyond it.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from pitchdex.llm.page_lines import HEADINGS, Element, Line, extract_page_lines

_PROSE_TAGS = HEADINGS | {"p"}


def _get_main_element_lines(lines: list[Line]) -> list[Line]:
    """Return the lines in the page's <article> or <main> element, if it has a plausible one."""
    n_chars = sum(line.n_plain for line in lines)
    article_lines = [line for line in lines if line.block.article]
    if titled_article_lines := [
        line for line in article_lines if line.block.article.n_titles
    ]:
        return titled_article_lines
    if article_lines and 4 * sum(line.n_plain for line in article_lines) >= n_chars:
        return article_lines
    return [line for line in lines if line.block.in_main]


def _get_container(block: Element) -> Element:
    """Return a block's container. A <td> that holds text directly is a data cell, not a container."""
    return block.parent.container if block.name == "td" else block.container


def _count_container_boundaries(prev_block: Element, block: Element) -> int:
    """Count the containers that open or close between two blocks, or 0 within the same article."""
    if (
        prev_block.parent is block.parent
        or prev_block.article
        and prev_block.article is block.article
    ):
        return 0
    containers = [_get_container(prev_block), _get_container(block)]
    n_boundaries = 0
    while containers[0] is not containers[1]:
        deeper_index = containers[0].depth < containers[1].depth
        containers[deeper_index] = containers[deeper_index].parent.container
        n_boundaries += 1
    return n_boundaries


def _is_menu(line: Line) -> bool:
    """Check for a non-prose line that is mostly links or, in an article, a link-only list item."""
    if line.block.article:
        return line.block.name == "li" and not line.n_plain
    return line.block.name not in _PROSE_TAGS and 2 * line.n_plain <= len(line.text)


def _layout_lines(lines: list[Line], window: int) -> tuple[list[str], list[int]]:
    """Return lines padded with blanks at container boundaries, and the main element's line indices.

    Two or more boundaries, or an edge of the main element, insert a full window of blank lines so
    that density drops to zero. Menu lines are excluded.
    """
    main_blocks = {line.block for line in _get_main_element_lines(lines)}
    rows, hints, prev_block = [], [], None
    for line in lines:
        if not _is_menu(line):
            n_boundaries = (
                _count_container_boundaries(prev_block, line.block) if prev_block else 0
            )
            is_main_boundary = (prev_block in main_blocks) != (
                line.block in main_blocks
            )
            rows += [""] * (
                window
                if is_main_boundary or n_boundaries > 1
                else n_boundaries * (window // 2)
            )
            if line.block in main_blocks:
                hints.append(len(rows))
            rows.append(line.text)
            prev_block = line.block
    return rows, hints


def find_content_range(
    lengths: Sequence[int],
    window: int,
    threshold_ratio: float,
    hints: Sequence[int] = (),
) -> slice:
    """Return the slice covering all dense lines, extended both ways until density drops to zero.

    The density at line i is the total length of the `window` lines ending at i. A line counts as
    dense if its density is at least `threshold_ratio` times the peak, or its index is in `hints`.
    """
    prefix_sums = [0] * window + list(accumulate(lengths))
    densities = [
        after - before for before, after in zip(prefix_sums, prefix_sums[window:])
    ]
    if not any(densities):
        return slice(0, 0)
    threshold = threshold_ratio * max(densities)
    dense_indices = [
        i for i, density in enumerate(densities) if density >= threshold
    ] + list(hints)
    start = min(dense_indices)
    end = max(dense_indices)
    while start and densities[start - 1]:
        start -= 1
    while end < len(densities) and densities[end]:
        end += 1
    return slice(start, end)


def main_text(html: str, window: int = 3, threshold_ratio: float = 0.5) -> str:
    """Return the main text of a single page; see `extract_main_text`."""
    rows, hints = _layout_lines(extract_page_lines(html), window)
    return "\n".join(
        filter(
            None,
            rows[find_content_range([*map(len, rows)], window, threshold_ratio, hints)],
        )
    )


def extract_main_text(
    pages: DataFrame, window: int = 3, surge: float = 0.5
) -> DataFrame:
    """Add `text`, the article extracted from each row's full `html`, with one line per block.

    Menus, headers, footers, sidebars, notices, ads, forms, scripts, styles and user comments are
    excluded. Character references are decoded, and whitespace within a block is collapsed. `surge`
    is the density threshold as a fraction of the page's own peak, so short articles are also found.

    Rows are processed independently, without a shuffle, so duplicates are preserved. Null, empty or
    boilerplate-only HTML yields an empty string. Runtime is linear in page length, even for
    malformed markup. All regions that tie for the peak density are kept.
    """
    if window < 1 or not 0 < surge <= 1:
        raise ValueError("window must be positive, and surge above 0 and at most 1")

    @arrow_udf("string")
    def extract(html_batch: pa.Array) -> pa.Array:
        texts = (main_text(html.as_py() or "", window, surge) for html in html_batch)
        return pa.array(texts, pa.string(), size=len(html_batch))

    return pages.withColumn("text", extract(make_valid_utf8("html")))
