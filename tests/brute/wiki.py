"""Reference implementations of the wiki dump, edit and fact extraction queries."""

import re
from collections import Counter
from datetime import timedelta

from tests.brute import pages, text
from tests.brute.tables import group_by_key, get_nested


def _get_revision_text(page):
    return get_nested(page.revision, "text", "_VALUE")


def _get_wikitext(page):
    return text.unwrap_body(_get_revision_text(page))


def clean(page):
    return text.plain(_get_wikitext(page))


def slug(page):
    return page.title.replace(" ", "_")


def _index_pages_by_title(tables):
    return {
        page.title: page
        for page in sorted(tables.wiki_pages, key=lambda page: -page.id)
    }


def _count_corpus_slugs(tables):
    return Counter(text.slug(doc.url) for doc in tables.corpus_docs)


def validate_wiki_pages(tables):
    title_counts = Counter(page.title for page in tables.wiki_pages)
    for page in tables.wiki_pages:
        body = _get_revision_text(page)
        size = get_nested(page.revision, "text", "_bytes")
        has_redirect_target = get_nested(page.redirect, "_title") is not None
        has_redirect_marker = (body or "").lower().startswith("#redirect")
        checks = {
            "no_text": not body,
            "wrong_size": None not in (body, size) and len(body.encode()) != size,
            "repeated_title": title_counts[page.title] > 1,
            "redirect_mismatch": body is not None
            and has_redirect_marker != has_redirect_target,
        }
        yield from (
            (page.id, name, page.title) for name, failed in checks.items() if failed
        )


def wiki_text(tables):
    return [
        (page.id, page.title, slug(page), _get_wikitext(page))
        for page in tables.wiki_pages
    ]


def clean_wikitext(tables):
    return [(page.id, clean(page)) for page in tables.wiki_pages]


def infobox_fields(tables):
    for page in tables.wiki_pages:
        in_infobox, pos = False, 0
        for line in map(str.strip, (_get_wikitext(page) or "").split("\n")):
            if not in_infobox:
                in_infobox = line.lower().startswith("{{infobox")
            elif line.startswith("}}"):
                break
            elif line.startswith("|") and "=" in line:
                name, raw_value = map(str.strip, line[1:].split("=", 1))
                yield page.id, pos, name.lower(), raw_value, text.plain(raw_value)
                pos += 1


def _extract_wikilinks(page):
    visible_markup = re.sub("(?s)<!--.*?-->", "", _get_wikitext(page) or "")
    for link_body in re.findall(r"\[\[([^\[\]]*)\]\]", visible_markup):
        raw_target = re.split("[|#]", link_body)[0].replace("_", " ").strip()
        if target := raw_target.removeprefix(":"):
            target = target[0].upper() + target[1:]
            namespace = (
                "" if raw_target[0] == ":" else "".join(target.partition(":")[:2])
            )
            kinds = {"Category:": "category", "File:": "media", "Image:": "media"}
            yield kinds.get(namespace, "page"), target


def wiki_links(tables):
    id_by_title = {
        title: page.id for title, page in _index_pages_by_title(tables).items()
    }
    for page in tables.wiki_pages:
        for (kind, target), count in Counter(_extract_wikilinks(page)).items():
            yield page.id, kind, target, count, id_by_title.get(target)


def category_closure(tables):
    memberships = {
        page.id: {
            target for kind, target in _extract_wikilinks(page) if kind == "category"
        }
        for page in tables.wiki_pages
    }
    visited, categories, depth = set(), {"Category:Football"}, 1
    while categories:
        frontier = [
            page
            for page in tables.wiki_pages
            if page.id not in visited and memberships[page.id] & categories
        ]
        for page in frontier:
            visited.add(page.id)
            yield page.id, page.ns, page.title, depth, min(
                memberships[page.id] & categories
            )
        categories, depth = {
            page.title for page in frontier if page.ns == 14
        }, depth + 1


def resolve_redirects(tables):
    by_title = _index_pages_by_title(tables)
    for source in tables.wiki_pages:
        page, visited = source, set()
        while (
            page
            and get_nested(page.redirect, "_title") is not None
            and page.id not in visited
        ):
            visited.add(page.id)
            page = by_title.get(page.redirect["_title"])
        if page is None or page.id in visited:
            yield source.id, source.title, (
                "loop" if page else "broken"
            ), None, None, None
        elif visited:
            yield source.id, source.title, "resolved", page.id, page.title, len(visited)


def indexed_url_suffixes(tables):
    for doc in tables.corpus_docs:
        if doc.url:
            yield doc.doc_id, doc.url, doc.url.split("/")[-1], text.slug(doc.url)


def match_titles_exact(tables):
    slug_counts = _count_corpus_slugs(tables)
    return [
        (page.id, page.title, slug_counts[slug(page)])
        for page in tables.wiki_pages
        if slug_counts[slug(page)]
    ]


def match_titles_contains(tables):
    suffixes = {suffix for _, _, suffix, _ in indexed_url_suffixes(tables) if suffix}
    return [
        (page.id, page.title)
        for page in tables.wiki_pages
        if any(suffix in page.title for suffix in suffixes)
    ]


def match_titles_via_redirects(tables):
    slug_counts = _count_corpus_slugs(tables)
    redirects = group_by_key(resolve_redirects(tables), lambda row: row[3])
    for page in tables.wiki_pages:
        aliases = {row[1].replace(" ", "_") for row in redirects.get(page.id, [])}
        counts = slug_counts[slug(page)], sum(slug_counts[alias] for alias in aliases)
        if get_nested(page.redirect, "_title") is None and any(counts):
            yield page.id, page.title, *counts


def crawl_dump_coverage(tables):
    crawl_counts = Counter(map(text.slug, pages.stored(tables)))
    dump_pages = group_by_key(tables.wiki_pages, slug)
    for page_slug in {*crawl_counts, *dump_pages} - {None}:
        page_ids = [page.id for page in dump_pages.get(page_slug, [])]
        status = (
            "crawl_only"
            if not page_ids
            else "both" if crawl_counts[page_slug] else "dump_only"
        )
        yield page_slug, crawl_counts[page_slug], len(page_ids), min(
            page_ids, default=None
        ), status


def _get_revision_histories(tables):
    def sort_key(version):
        revision = [
            get_nested(version.revision, field) for field in ("timestamp", "id")
        ]
        return [
            (value is not None, value)
            for value in (*revision, getattr(version, "edit_id", None))
        ]

    return group_by_key(
        sorted(tables.wiki_pages + tables.wiki_edits, key=sort_key),
        lambda page: page.id,
    )


def merge_wiki_edits(tables):
    for page_id, versions in _get_revision_histories(tables).items():
        latest, edit_flags = versions[-1], [
            hasattr(version, "edit_id") for version in versions
        ]
        action = (
            "inserted" if all(edit_flags) else "updated" if edit_flags[-1] else "kept"
        )
        size = (
            None
            if _get_revision_text(latest) is None
            else len(_get_revision_text(latest))
        )
        revision = (get_nested(latest.revision, field) for field in ("id", "timestamp"))
        yield page_id, latest.title, *revision, size, action


def extract_facts(tables):
    for page in tables.wiki_pages:
        for fact, values in text.facts(clean(page)).items():
            yield from ((page.id, fact, pos, value) for pos, value in enumerate(values))


def parse_wikitext_tables(markup):
    parsed_tables, in_table = [], False
    for line in map(str.strip, (markup or "").split("\n")):
        if line.startswith(("{|", "|}")):
            in_table = line[0] == "{"
            parsed_tables.append([[]])
        elif in_table and line.startswith("|-"):
            parsed_tables[-1].append([])
        elif in_table and line.startswith(("!", "|")) and not line.startswith("|+"):
            parsed_tables[-1][-1] += map(text.plain, re.split(r"!!|\|\|", line[1:]))
    return [[row for row in rows if row] for rows in parsed_tables if any(rows)]


def parse_match_rows(markup):
    for header, *rows in parse_wikitext_tables(markup):
        for row in rows:
            cells = dict(
                reversed([(name.lower(), cell) for name, cell in zip(header, row)])
            )
            year, rival, score = (
                cells.get(name, "") for name in ("year", "rival", "score")
            )
            goals = re.fullmatch("([0-9]{1,3})[-–]([0-9]{1,3})", score)
            if re.fullmatch("[0-9]{4}", year) and rival and goals:
                yield int(year), rival, int(goals[1]), int(goals[2])


def extract_match_history(tables):
    for page in tables.wiki_pages:
        yield from (
            (page.id, pos, *row)
            for pos, row in enumerate(parse_match_rows(_get_wikitext(page)))
        )


def enrich_wiki(tables):
    slug_counts = _count_corpus_slugs(tables)
    for page in tables.wiki_pages:
        if slug_counts[slug(page)]:
            yield page.id, page.title, clean(page), *text.facts(clean(page)).values()


def team_profiles(tables):
    for page in tables.wiki_pages:
        is_article = page.ns == 0 and get_nested(page.redirect, "_title") is None
        if is_article and page.title.endswith("national football team"):
            facts = {
                fact: [value.strip() for value in values if value.strip()]
                for fact, values in text.facts(clean(page)).items()
            }
            fact_names = ("founding_dates", "team_captains", "top_scorers", "stadiums")
            first_values = (next(iter(facts[name]), None) for name in fact_names)
            world_cups = sorted(set(facts["match_details"]))
            yield page.id, page.title, *first_values, world_cups, sum(
                map(len, facts.values())
            )


def fact_directory(tables):
    titles = {page.id: page.title for page in tables.wiki_pages}
    mentions = group_by_key(
        extract_facts(tables),
        lambda row: (row[1], text.normalize_whitespace(row[3].lower())),
    )
    for (fact, value), rows in mentions.items():
        counts = Counter(row[0] for row in rows)
        top_page_id = max(sorted(counts), key=counts.get)
        if value:
            yield fact, value, len(rows), len(counts), top_page_id, titles[top_page_id]


def fact_conflicts(tables):
    dump_pages = group_by_key(tables.wiki_pages, slug)
    for url, fetch in pages.stored(tables).items():
        for page in dump_pages.get(text.slug(url), []):
            crawl_facts = text.extract_fact_sets(text.paragraphs(fetch.content))
            dump_facts = text.extract_fact_sets(clean(page))
            for fact, crawl_values, dump_values in zip(
                crawl_facts, crawl_facts.values(), dump_facts.values()
            ):
                if crawl_values and dump_values and crawl_values != dump_values:
                    yield url, page.id, fact, sorted(
                        crawl_values - dump_values
                    ), sorted(dump_values - crawl_values)


def fact_history(tables):
    for page_id, versions in _get_revision_histories(tables).items():
        for version_number, (previous, current) in enumerate(
            zip(versions, versions[1:]), start=2
        ):
            old_facts = text.extract_fact_sets(clean(previous))
            new_facts = text.extract_fact_sets(clean(current))
            revised_at = get_nested(current.revision, "timestamp")
            for fact, old, new in zip(
                old_facts, old_facts.values(), new_facts.values()
            ):
                if old != new:
                    yield page_id, version_number, fact, revised_at, sorted(
                        new - old
                    ), sorted(old - new)


def stream_enrich_edits(tables):
    slug_counts = _count_corpus_slugs(tables)
    for *_, page in _get_revision_histories(tables).values():
        if slug_counts[slug(page)]:
            n_facts = sum(map(len, text.facts(clean(page)).values()))
            yield page.id, page.title, get_nested(page.revision, "id"), clean(
                page
            ), n_facts


def stream_refetch_lag(tables):
    fetches = group_by_key(
        pages.get_successful_fetches(tables), lambda fetch: text.slug(fetch.url)
    )
    for edit in tables.wiki_edits:
        lags = [
            (fetch.fetched_at - edit.received_at, fetch.fetch_id)
            for fetch in fetches.get(slug(edit), [])
        ]
        lags_in_window = [
            pair for pair in lags if timedelta(0) <= pair[0] <= timedelta(days=1)
        ]
        if lags_in_window:
            lag, fetch_id = min(lags_in_window)
            yield edit.edit_id, edit.id, fetch_id, lag // timedelta(seconds=1)
        else:
            yield edit.edit_id, edit.id, None, None
