"""Reference implementations of the page, link and crawl queries. The crawl uses a FIFO queue."""

import math
from collections import Counter, deque, namedtuple
from functools import cache

from tests.brute import text
from tests.brute.tables import group_by_key

Link = namedtuple("Link", "src pos dst on_topic anchor")
Taken = namedtuple("Taken", "url visit_order parent_url depth n_chars")


def _fetch_sort_key(fetch):
    return fetch.fetched_at, fetch.fetch_id


def get_successful_fetches(tables):
    return sorted(
        (fetch for fetch in tables.page_fetches if fetch.content), key=_fetch_sort_key
    )


@cache
def stored(tables):
    return {fetch.url: fetch for fetch in get_successful_fetches(tables)}


def extract_page_links(page):
    for pos, (href, anchor) in enumerate(text.links(page.content)):
        if resolved := text.resolve(href):
            yield Link(page.url, pos, *resolved, anchor)


@cache
def all_links(tables):
    return [
        link
        for page in sorted(stored(tables).values(), key=_fetch_sort_key)
        for link in extract_page_links(page)
    ]


def store_latest_pages(tables):
    fetches_by_url = group_by_key(tables.page_fetches, lambda fetch: fetch.url)
    for url, page in stored(tables).items():
        n_failed = sum(not fetch.content for fetch in fetches_by_url[url])
        yield url, page.fetch_id, page.fetched_at, len(page.content), len(
            fetches_by_url[url]
        ), n_failed


def paragraph_text(tables):
    return [
        (fetch.fetch_id, fetch.url, text.paragraphs(fetch.content))
        for fetch in tables.page_fetches
    ]


def page_changes(tables):
    for url, versions in group_by_key(
        get_successful_fetches(tables), lambda fetch: fetch.url
    ).items():
        transitions = [
            (prev.content, curr.content, curr.fetched_at)
            for prev, curr in zip(versions, versions[1:])
        ]
        text_change_times = [
            fetched_at
            for prev, curr, fetched_at in transitions
            if text.paragraphs(prev) != text.paragraphs(curr)
        ]
        n_html_changes = sum(prev != curr for prev, curr, _ in transitions)
        yield url, len(versions), n_html_changes, len(text_change_times), max(
            text_change_times, default=None
        )


def extract_links(tables):
    for url, page in stored(tables).items():
        for pos, link in enumerate(text.links(page.content)):
            yield url, pos, *link


def topic_links(tables):
    return [
        link
        for link in extract_links(tables)
        if text.is_article(link[2]) and text.is_on_topic(link[2])
    ]


def resolve_links(tables):
    return [link[:4] for link in all_links(tables)]


def backlink_counts(tables):
    edges = [(link.src, link.dst) for link in all_links(tables) if link.src != link.dst]
    incoming_counts = Counter(dst for _, dst in edges)
    in_degrees, out_degrees = (
        Counter(edge[endpoint] for edge in set(edges)) for endpoint in (1, 0)
    )
    for url in {*stored(tables), *incoming_counts}:
        status = (
            "broken"
            if url not in stored(tables)
            else "linked" if incoming_counts[url] else "orphan"
        )
        yield url, incoming_counts[url], in_degrees[url], out_degrees[url], status


def next_frontier(tables):
    frontier_links = [
        link
        for link in all_links(tables)
        if link.on_topic and link.dst not in stored(tables)
    ]
    attempt_counts = Counter(fetch.url for fetch in tables.page_fetches)
    for position, (url, links) in enumerate(
        group_by_key(frontier_links, lambda link: link.dst).items(), start=1
    ):
        yield url, position, links[0].src, links[0].pos, attempt_counts[url]


def _total_content_length(tables):
    return sum(len(page.content) for page in stored(tables).values())


def size_budget(tables):
    cumulative_chars = 0
    budget = _total_content_length(tables) // 2
    for position, page in enumerate(
        sorted(stored(tables).values(), key=_fetch_sort_key), start=1
    ):
        if cumulative_chars < budget:
            yield page.url, position, len(page.content), cumulative_chars
        cumulative_chars += len(page.content)


def crawl(tables, budget=math.inf):
    """Crawl breadth-first and return (dequeued, pending) entries. Failed URLs have no visit order."""
    seed_urls = dict.fromkeys(
        seed.url for seed in sorted(tables.start_urls, key=lambda seed: seed.start_id)
    )
    queue = deque((url, None, 0) for url in seed_urls)
    seen_urls = set(seed_urls)
    dequeued, n_visited = [], 0
    while queue and budget > 0:
        url, parent_url, depth = queue.popleft()
        if (page := stored(tables).get(url)) is None:
            dequeued.append(Taken(url, None, parent_url, depth, 0))
            continue
        n_visited = n_visited + 1
        budget = budget - len(page.content)
        dequeued.append(Taken(url, n_visited, parent_url, depth, len(page.content)))
        for link in extract_page_links(page):
            if link.on_topic and link.dst not in seen_urls:
                seen_urls.add(link.dst)
                queue.append((link.dst, url, depth + 1))
    return dequeued, list(queue)


def focused_crawl(tables):
    return [page for page in crawl(tables)[0] if page.visit_order]


def clean_crawled_pages(tables):
    visited_urls = (page.url for page in focused_crawl(tables))
    return [(url, text.paragraphs(stored(tables)[url].content)) for url in visited_urls]


def resume_crawl(tables):
    first_run_urls = {
        page.url for page in crawl(tables, _total_content_length(tables) // 10)[0]
    }
    return [
        (page.url, 1 if page.url in first_run_urls else 2, *page[1:4])
        for page in focused_crawl(tables)
    ]


def crawl_summary(tables):
    for depth, entries in group_by_key(
        crawl(tables)[0], lambda entry: entry.depth
    ).items():
        n_failed = sum(entry.visit_order is None for entry in entries)
        yield depth, len(entries) - n_failed, sum(
            entry.n_chars for entry in entries
        ), n_failed


def link_components(tables):
    components = {url: {url} for url in stored(tables)}
    for link in all_links(tables):
        if (
            link.on_topic
            and link.dst in components
            and link.dst not in components[link.src]
        ):
            merged = components[link.src] | components[link.dst]
            components.update(dict.fromkeys(merged, merged))
    seed_urls = {seed.url for seed in tables.start_urls}
    return [
        (url, min(component), len(component), bool(component & seed_urls))
        for url, component in components.items()
    ]


@cache
def exact_page_rank(tables):
    """Return a mapping of URL to (PageRank score, out-degree), computed by power iteration."""
    adjacency = {url: set() for url in stored(tables)}
    for link in all_links(tables):
        if link.dst in adjacency and link.dst != link.src:
            adjacency[link.src].add(link.dst)
    n_pages = len(adjacency)
    ranks = {url: 1 / n_pages for url in adjacency}
    for _ in range(150):
        dangling_mass = sum(ranks[url] for url in adjacency if not adjacency[url])
        previous_ranks, ranks = ranks, {
            url: (0.15 + 0.85 * dangling_mass) / n_pages for url in adjacency
        }
        for url, outlinks in adjacency.items():
            for target in outlinks:
                ranks[target] += 0.85 * previous_ranks[url] / len(outlinks)
    return {url: (ranks[url], len(adjacency[url])) for url in adjacency}


def stream_clean_pages(tables):
    for url, page in stored(tables).items():
        yield url, page.fetch_id, page.fetched_at, text.paragraphs(page.content)


def stream_crawl_progress(tables):
    def get_fetch_hour(fetch):
        return fetch.fetched_at.replace(minute=0, second=0, microsecond=0)

    for window_start, fetches in group_by_key(
        tables.page_fetches, get_fetch_hour
    ).items():
        sizes = [len(fetch.content or "") for fetch in fetches]
        yield window_start, len(sizes), sizes.count(0), sum(sizes), max(sizes)


def stream_link_discovery(tables):
    first_fetch_by_target = {}
    for fetch in get_successful_fetches(tables):
        for link in extract_page_links(fetch):
            if link.on_topic:
                first_fetch_by_target.setdefault(link.dst, fetch)
    return [
        (url, first_fetch.fetched_at, first_fetch.url, url in stored(tables))
        for url, first_fetch in first_fetch_by_target.items()
    ]
