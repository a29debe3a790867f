"""Dictionary-based reference implementations of the document and index queries."""

import math
from collections import Counter, defaultdict
from datetime import datetime, timedelta, timezone
from functools import cache

from tests.brute import files, pages, text, wiki
from tests.brute.tables import Tables, group_by_key

BATCH_START = datetime(2024, 3, 22, tzinfo=timezone.utc)


class Corpus:
    """An in-memory inverted index of `docs`, a mapping of sortable IDs to {field: text}."""

    def __init__(self, docs):
        self.docs = docs
        self.postings = {}
        self.lengths = defaultdict(Counter)
        for doc_id, fields in docs.items():
            for field, value in fields.items():
                for pos, term in text.analyse(value, field):
                    self.postings.setdefault((field, term), {}).setdefault(
                        doc_id, []
                    ).append(pos)
                    self.lengths[field][doc_id] += 1
        self.totals = {
            field: lengths.total() for field, lengths in self.lengths.items()
        }

    def holders(self, field, term):
        return self.postings.get((field, term), {})

    def vocabulary(self, field):
        return [term for name, term in self.postings if name == field]

    def counts(self, field, term):
        """Return the document frequency (df) and total term frequency (total_tf)."""
        postings = self.holders(field, term)
        return len(postings), sum(map(len, postings.values()))

    def idf(self, field, term):
        doc_freq = len(self.holders(field, term))
        return math.log(
            1 + (len(self.lengths[field]) - doc_freq + 0.5) / (doc_freq + 0.5)
        )

    def strength(self, field, doc_id, tf, k1=1.2, b=0.75):
        avg_length = self.totals[field] / len(self.lengths[field])
        return tf / (tf + k1 * (1 - b + b * self.lengths[field][doc_id] / avg_length))

    def weighted(self, field, weights, **bm25_params):
        scores = Counter()
        for term, weight in weights.items():
            for doc_id, positions in self.holders(field, term).items():
                tf_norm = self.strength(field, doc_id, len(positions), **bm25_params)
                scores[doc_id] += weight * self.idf(field, term) * tf_norm
        return scores

    def bm25(self, query, field="content", **bm25_params):
        weights = Counter(term for _, term in text.analyse(query, field))
        return self.weighted(field, weights, **bm25_params)


def get_document_fields(doc):
    extra_fields = {
        name: ", ".join(item for item in items or [] if item is not None)
        for name, items in doc.extra_fields or []
    }
    return extra_fields | {"url": doc.url or "", "content": doc.content or ""}


def get_wiki_fields(title, clean_text):
    facts = {fact: ", ".join(values) for fact, values in text.facts(clean_text).items()}
    url = "https://wiki.example.org/wiki/" + title.replace(" ", "_")
    return facts | {"url": url, "content": clean_text or ""}


def build_document_index(docs):
    return Corpus({doc.doc_id: get_document_fields(doc) for doc in docs})


@cache
def whole(tables):
    return build_document_index(tables.corpus_docs)


def build_page_index(tables, urls):
    """Index the stored pages for `urls` and their matching dump pages, keyed by (source, number)."""
    docs = {
        ("page", position): {
            "url": url,
            "content": text.paragraphs(pages.stored(tables)[url].content),
        }
        for position, url in enumerate(urls)
    }
    slugs = set(map(text.slug, urls))
    for page in tables.wiki_pages:
        if wiki.slug(page) in slugs:
            docs["wiki", page.id] = get_wiki_fields(page.title, wiki.clean(page))
    return Corpus(docs)


def document_fields(tables):
    for doc_id, fields in whole(tables).docs.items():
        yield from (
            (doc_id, name, value, name != "url") for name, value in fields.items()
        )


def document_snippets(tables):
    for doc in tables.corpus_docs:
        if doc.content is None:
            yield doc.doc_id, None, None
        else:
            yield doc.doc_id, doc.content[:400], ". ".join(
                doc.content.split(". ")[:2]
            ) + "."


def tokenize_corpus(tables):
    for doc_id, field, value, is_analysed in document_fields(tables):
        yield from (
            (doc_id, field, *token) for token in text.tokenize(value) if is_analysed
        )


def stem_vocabulary(tables):
    counts = Counter(row[3] for row in tokenize_corpus(tables))
    return [(token, text.stem(token), n) for token, n in counts.items()]


def index_documents(tables):
    index = whole(tables)
    for (field, term), postings in index.postings.items():
        for doc_id, positions in postings.items():
            yield field, term, doc_id, len(positions), positions, index.lengths[field][
                doc_id
            ]


def index_stats(tables):
    index = whole(tables)
    for field, term in index.postings:
        field_stats = len(index.lengths[field]), index.totals[field]
        yield field, term, *index.counts(field, term), *field_stats, index.idf(
            field, term
        )


def index_record_files(tables):
    records = [
        {"url": url, "content": content, **dict(zip(names, values))}
        for _, status, url, content, names, values in files.read_record_files(tables)
        if status == "ok"
    ]
    index = Corpus(dict(enumerate(records)))
    return [
        (*key, *index.counts(*key), len(index.lengths[key[0]]))
        for key in index.postings
    ]


def index_text_files(tables):
    records = [
        {"url": url or "", "content": content or ""}
        for _, status, url, content in files.read_page_files(tables)
        if status != "bad_file"
    ]
    index = Corpus(dict(enumerate(records)))
    for key in index.postings:
        yield *key, *index.counts(*key), len(index.lengths[key[0]]), len(records)


def refresh_index_from_crawl(tables):
    previous_tables = Tables(tables.folder)
    previous_tables.page_fetches = [
        fetch for fetch in tables.page_fetches if fetch.fetched_at < BATCH_START
    ]
    old_pages, new_pages = (
        dict(pages.clean_crawled_pages(snapshot))
        for snapshot in (previous_tables, tables)
    )
    for url in old_pages | new_pages:
        matched_action = (
            "kept" if old_pages.get(url) == new_pages.get(url) else "replaced"
        )
        action = (
            "added"
            if url not in old_pages
            else "removed" if url not in new_pages else matched_action
        )
        terms = [term for _, term in text.analyse(new_pages.get(url, ""))]
        yield url, action, len(terms), len(set(terms))


def index_corpus(tables):
    index = build_page_index(tables, list(pages.stored(tables)))
    for key, postings in index.postings.items():
        source_counts = Counter(source for source, _ in postings)
        yield *key, source_counts["page"], source_counts["wiki"], index.counts(*key)[1]


def _split_at_batch_start(tables):
    groups = group_by_key(tables.corpus_docs, lambda doc: doc.added_at >= BATCH_START)
    return groups.get(False, []), groups.get(True, [])


def append_documents(tables):
    before = build_document_index(_split_at_batch_start(tables)[0])
    after = whole(tables)
    for key in after.postings:
        yield *key, before.counts(*key)[0], *after.counts(*key), len(
            after.lengths[key[0]]
        )


def append_unseen_urls(tables):
    docs, batch = _split_at_batch_start(tables)
    for new_doc in sorted(batch, key=lambda doc: doc.doc_id):
        if new_doc.url and all(doc.url != new_doc.url for doc in docs):
            docs.append(new_doc)
    for doc in docs:
        yield doc.doc_id, doc.url or "", doc.added_at >= BATCH_START, len(
            text.tokenize(doc.content)
        )


def upsert_documents(tables):
    docs, batch = _split_at_batch_start(tables)
    for new_doc in sorted(batch, key=lambda doc: (doc.added_at, doc.doc_id)):
        docs = [doc for doc in docs if not new_doc.url or doc.url != new_doc.url] + [
            new_doc
        ]
    index = build_document_index(docs)
    return [
        (*key, *index.counts(*key), max(postings))
        for key, postings in index.postings.items()
    ]


def delete_gone_documents(tables):
    fetches = sorted(
        tables.page_fetches, key=lambda fetch: (fetch.fetched_at, fetch.fetch_id)
    )
    last_fetch_succeeded = {fetch.url: bool(fetch.content) for fetch in fetches}
    before = whole(tables)
    after = build_document_index(
        doc for doc in tables.corpus_docs if last_fetch_succeeded.get(doc.url, True)
    )
    for key in before.postings:
        if before.counts(*key) != after.counts(*key):
            yield *key, before.counts(*key)[0], *after.counts(*key)


def resume_index_build(tables):
    def get_week_start(doc):
        return doc.added_at.date() - timedelta(days=doc.added_at.weekday())

    for week in set(map(get_week_start, tables.corpus_docs)):
        index = build_document_index(
            doc for doc in tables.corpus_docs if get_week_start(doc) <= week
        )
        for field, total in index.totals.items():
            yield week, field, len(index.lengths[field]), total, len(
                index.vocabulary(field)
            )
