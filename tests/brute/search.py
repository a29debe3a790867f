"""Brute-force reference implementations of search over all terms, documents and positions."""

import math
import re
from collections import Counter
from itertools import product
from statistics import mean
from types import SimpleNamespace

import regex

from tests.brute import corpus, files, pages, text
from tests.brute.corpus import Corpus, whole
from tests.brute.tables import group_by_key


def best(scores, k=5):
    """Return (rank, doc_id, score) for the top k matches."""
    ranked_ids = sorted(scores, key=lambda doc_id: (-round(scores[doc_id], 6), doc_id))
    return [
        (rank, doc_id, scores[doc_id])
        for rank, doc_id in enumerate(ranked_ids[:k], start=1)
    ]


def _get_field_name(clause):
    return "content" if clause.field_name is None else clause.field_name


def _normalize_case(clause, value):
    return value if value is None or _get_field_name(clause) == "url" else value.lower()


def get_match_frequencies(index, clause):
    tokens = text.analyse(clause.argument, _get_field_name(clause))
    slop = max(clause.distance or 0, 0) if clause.kind == "near" else 0
    postings = [index.holders(_get_field_name(clause), term) for _, term in tokens]
    frequencies = Counter()
    for doc_id, start_positions in postings[0].items() if tokens else ():
        for start in start_positions:
            max_offset = slop + tokens[-1][0]
            candidates = [
                [p for p in docs.get(doc_id, []) if abs(p - start) <= max_offset]
                for docs in postings
            ]
            alignments = (
                combo
                for combo in product([start], *candidates[1:])
                if len(set(combo)) == len(combo)
            )
            alignment_offsets = (
                [doc_pos - pos for doc_pos, (pos, _) in zip(combo, tokens)]
                for combo in alignments
            )
            distance = min(
                (max(offsets) - min(offsets) for offsets in alignment_offsets),
                default=math.inf,
            )
            if distance <= slop:
                frequencies[doc_id] += 1 / (1 + distance)
    return frequencies


def find_matching_terms(index, clause):
    terms, argument = index.vocabulary(_get_field_name(clause)), _normalize_case(
        clause, clause.argument
    )
    if clause.kind == "range":
        upper = _normalize_case(clause, clause.upper_bound)
        excluded_bounds = [argument, upper] if clause.inclusive is False else []
        in_range = (
            term
            for term in terms
            if (argument or "") <= term and (upper is None or term <= upper)
        )
        return [term for term in in_range if term not in excluded_bounds]
    if argument is None:
        return []
    if clause.kind == "wildcard":
        argument = "".join(
            {"*": ".*", "?": "."}.get(char, re.escape(char)) for char in argument
        )
    try:
        return [term for term in terms if re.fullmatch(argument, term, re.S)]
    except re.error:
        return []


def _find_fuzzy_terms(terms, word, most):
    similar_length = (term for term in terms if abs(len(term) - len(word)) <= most)
    candidates = (term for term in similar_length if len(set(term) - set(word)) <= most)
    return [
        (edits, term)
        for term in candidates
        if (edits := text.edit_distance(word, term)) <= most
    ]


def match(index, clause):
    """Return a doc_id -> score mapping for a single non-group clause."""
    field = _get_field_name(clause)
    if clause.kind == "terms":
        return index.bm25(clause.argument, field)
    if clause.kind in ("phrase", "near"):
        idf = sum(
            index.idf(field, term) for _, term in text.analyse(clause.argument, field)
        )
        frequencies = get_match_frequencies(index, clause)
        return {
            doc_id: idf * index.strength(field, doc_id, tf)
            for doc_id, tf in frequencies.items()
        }
    if clause.kind == "fuzzy" and (word := _normalize_case(clause, clause.argument)):
        fuzzy_terms = _find_fuzzy_terms(
            index.vocabulary(field),
            word,
            2 if clause.distance is None else clause.distance,
        )
        weights = [
            (term, 1 - edits / min(len(term), len(word)))
            for edits, term in sorted(fuzzy_terms)
        ]
        return index.weighted(
            field, dict([pair for pair in weights if pair[1] > 0][:50])
        )
    unbounded = (
        clause.kind == "range"
        and clause.argument is None
        and clause.upper_bound is None
    )
    if unbounded and clause.field_name is None:
        return dict.fromkeys(index.docs, 1.0)
    if clause.kind in ("wildcard", "regex", "range"):
        return {
            doc_id: 1.0
            for term in find_matching_terms(index, clause)
            for doc_id in index.holders(field, term)
        }
    return {}


def match_group(index, clauses, parent_id=None):
    children = [
        (
            clause,
            (
                match_group(index, clauses, clause.clause_id)
                if clause.kind == "group"
                else match(index, clause)
            ),
        )
        for clause in clauses
        if clause.parent_id == parent_id
    ]
    scores = {}
    for doc_id in {doc_id for _, matches in children for doc_id in matches}:
        clause_results = {
            (clause.occur, doc_id in matches) for clause, matches in children
        }
        if not clause_results & {("must", False), ("must_not", True)}:
            scores[doc_id] = sum(
                matches.get(doc_id, 0) * (1 if clause.boost is None else clause.boost)
                for clause, matches in children
            )
    return scores


def _search_single_clauses(tables, kind, wanted=lambda field: True, count_terms=False):
    for clause in tables.query_clauses:
        if clause.kind == kind and wanted(_get_field_name(clause)):
            scores = match(whole(tables), clause)
            n_terms = (
                [len(find_matching_terms(whole(tables), clause))] if count_terms else []
            )
            yield from (
                (clause.clause_id, *hit, len(scores), *n_terms) for hit in best(scores)
            )


def search_bm25(tables):
    return _search_single_clauses(tables, "terms", lambda field: field == "content")


def search_field(tables):
    return _search_single_clauses(tables, "terms", lambda field: field != "content")


def search_phrase(tables):
    return _search_single_clauses(tables, "phrase")


def search_near(tables):
    return _search_single_clauses(tables, "near")


def search_fuzzy(tables):
    return _search_single_clauses(tables, "fuzzy")


def search_range(tables):
    return _search_single_clauses(tables, "range")


def search_wildcard(tables):
    return _search_single_clauses(tables, "wildcard", count_terms=True)


def search_regex(tables):
    return _search_single_clauses(tables, "regex", count_terms=True)


def search_boolean(tables):
    for query_id, clauses in group_by_key(
        tables.query_clauses, lambda clause: clause.query_id
    ).items():
        scores = match_group(whole(tables), clauses)
        yield from ((query_id, *hit, len(scores)) for hit in best(scores))


def texts(tables):
    return {request.query_text for request in tables.search_log} - {None}


def hits(index, query):
    """Yield (rank, doc_id, url, score, snippet) for the top BM25 matches."""
    for rank, doc_id, score in best(index.bm25(query)):
        yield rank, doc_id, index.docs[doc_id]["url"], score, index.docs[doc_id][
            "content"
        ][:400]


def search_batch(tables):
    for request in tables.search_log:
        yield from (
            (request.request_id, *hit)
            for hit in hits(whole(tables), request.query_text)
        )


def search_boosted(tables):
    index = whole(tables)
    for query in texts(tables):
        scores, n_fields = Counter(), Counter()
        for field in set(index.totals) - {"url"}:
            for doc_id, score in index.bm25(query, field).items():
                scores[doc_id] += score * {"content": 1, "title": 3}.get(field, 2)
                n_fields[doc_id] += 1
        yield from ((query, *hit, n_fields[hit[1]]) for hit in best(scores))


def _parse_short_syntax_item(item):
    """Parse one item of the short query syntax into a clause, or return None if unsupported."""
    word_char = r"[\p{L}\p{M}\p{N}_.'’]"
    item_match = regex.fullmatch(
        rf"(?s)([+-]?)(?:({word_char}+):)?(.*?)(?:\^(\d+(?:\.\d+)?))?", item
    )
    sign, field, body, boost = item_match.groups()
    body_patterns = {
        "terms": rf"({word_char}+)()",
        "wildcard": rf"({word_char}(?:{word_char}|[*?])+)()",
        "fuzzy": rf"({word_char}+)~(\d?)",
        "phrase": r'"([^"]*)"()',
        "near": r'"([^"]*)"~(\d+)',
    }
    for kind, pattern in body_patterns.items():
        if item not in ("AND", "OR", "NOT") and (
            body_match := regex.fullmatch(pattern, body)
        ):
            return SimpleNamespace(
                parent_id=None,
                occur={"+": "must", "-": "must_not", "": "should"}[sign],
                kind=kind,
                field_name=field,
                argument=body_match[1],
                distance=int(body_match[2]) if body_match[2] else None,
                boost=float(boost) if boost else None,
            )
    return None


def search_query_strings(tables):
    for query in texts(tables):
        clauses = [
            _parse_short_syntax_item(item)
            for item in re.findall(r'(?:"[^"]*"|\S)+', query)
        ]
        if clauses and all(clauses):
            yield from (
                (query, *hit) for hit in best(match_group(whole(tables), clauses))
            )
        else:
            yield query, 0, None, None


def get_keyword_clauses(tables):
    return [
        row
        for row in tables.query_clauses
        if row.kind == "terms" and _get_field_name(row) == "content"
    ]


def search_anchor_text(tables):
    inbound_links = group_by_key(
        (link for link in pages.all_links(tables) if link.src != link.dst),
        lambda link: link.dst,
    )
    docs = {
        url: {
            "content": text.paragraphs(page.content),
            "anchors": " ".join(link.anchor for link in inbound_links.get(url, [])),
        }
        for url, page in pages.stored(tables).items()
    }
    index = Corpus(docs)
    for clause in get_keyword_clauses(tables):
        content_scores = index.bm25(clause.argument)
        anchor_scores = index.bm25(clause.argument, "anchors")
        for rank, url, score in best(content_scores + anchor_scores):
            yield clause.clause_id, rank, url, float(content_scores[url]), float(
                anchor_scores[url]
            ), score


def search_facets(tables):
    fields_by_doc = {
        doc.doc_id: dict(doc.extra_fields or []) for doc in tables.corpus_docs
    }
    for clause in get_keyword_clauses(tables):
        matches = whole(tables).bm25(clause.argument)
        for facet in ("match_details", "stadiums", "team_captains"):
            counts = Counter()
            for doc_id in matches:
                counts.update(
                    {
                        (value or "").strip()
                        for value in fields_by_doc[doc_id].get(facet) or []
                    }
                    - {""}
                )
            yield from ((clause.clause_id, facet, *value) for value in best(counts, 10))


def zero_hit_queries(tables):
    by_query = group_by_key(
        tables.search_log,
        lambda row: text.normalize_whitespace((row.query_text or "").lower()),
    )
    for query, requests in by_query.items():
        if not whole(tables).bm25(query):
            reason = "unknown_terms" if text.tokenize(query) else "no_terms"
            users = {request.user_id for request in requests} - {None}
            yield query, reason, len(requests), len(users), max(
                request.asked_at for request in requests
            )


def spelling_suggestions(tables):
    index, search_counts = whole(tables), Counter()
    vocabulary = index.vocabulary("content")
    for request in tables.search_log:
        search_counts.update({term for _, term in text.analyse(request.query_text)})
    for word in set(search_counts) - set(vocabulary):
        candidates = [
            (term, edits, index.counts("content", term)[0])
            for edits, term in _find_fuzzy_terms(vocabulary, word, 2)
        ]
        suggestion = min(
            candidates, key=lambda row: (row[1], -row[2], row[0]), default=[None] * 3
        )
        yield word, search_counts[word], *suggestion


def compute_similarities(tables):
    """Map each doc_id to the scores of all other documents containing any of its keywords."""
    index, similarities = whole(tables), {}
    for doc_id, fields in index.docs.items():
        counts = Counter(term for _, term in text.analyse(fields["content"]))
        shared_terms = [
            term for term in counts if len(index.holders("content", term)) > 1
        ]
        keywords = best(
            {term: counts[term] * index.idf("content", term) for term in shared_terms}
        )
        similarities[doc_id] = index.weighted(
            "content", {term: 1 for _, term, _ in keywords}
        )
        del similarities[doc_id][doc_id]
    return similarities


def get_relevance_grades(tables):
    """Return a query_text -> doc_id -> grade mapping, keeping the highest valid grade."""
    grades_by_query = {}
    for label in tables.relevance_labels:
        if label.grade in (0, 1, 2, 3) and label.doc_id in whole(tables).docs:
            grades = grades_by_query.setdefault(label.query_text, {})
            grades[label.doc_id] = max(label.grade, grades.get(label.doc_id, 0))
    return grades_by_query


def get_held_out_queries(tables):
    return {label.query_text for label in tables.relevance_labels if label.held_out}


def ndcg(ranked_ids, grades):
    def dcg(values):
        return sum(
            (2**grade - 1) / math.log2(i + 2) for i, grade in enumerate(values[:5])
        )

    return dcg([grades.get(doc_id, 0) for doc_id in ranked_ids]) / dcg(
        sorted(grades.values(), reverse=True)
    )


def ranking_quality(tables, **bm25_params):
    for query, grades in get_relevance_grades(tables).items():
        if any(grades.values()):
            ranked_ids = [
                doc_id
                for _, doc_id, _ in best(whole(tables).bm25(query, **bm25_params))
            ]
            relevant_ranks = [
                rank
                for rank, doc_id in enumerate(ranked_ids, start=1)
                if grades.get(doc_id, 0) >= 2
            ]
            yield query, ndcg(ranked_ids, grades), len(relevant_ranks) / 5, 1 / min(
                relevant_ranks, default=math.inf
            )


def tune_bm25(tables):
    rows = []
    held_out_queries = get_held_out_queries(tables)
    for k1, b in product((0.6, 1.2, 2.0), (0.25, 0.5, 0.75, 1.0)):
        splits = group_by_key(
            ranking_quality(tables, k1=k1, b=b), lambda row: row[0] in held_out_queries
        )
        mean_ndcgs = (
            mean(row[1] for row in splits[held_out]) if held_out in splits else None
            for held_out in (False, True)
        )
        rows.append((k1, b, *mean_ndcgs))
    best_row = max(rows, key=lambda row: round(row[2] or 0, 6))
    return [(*row, row is best_row) for row in rows]


def search_raw_pages(tables):
    docs = {
        page.page_id: {
            "url": page.url or "",
            "content": text.paragraphs(page.html) or "",
        }
        for page in tables.pages
    }
    return hits(Corpus(docs), "thou thor anea")


def _hits_by_source(tables, index):
    for query in texts(tables):
        yield from (
            (query, rank, doc_id[0], *rest)
            for rank, doc_id, *rest in hits(index, query)
        )


def crawl_to_search(tables):
    urls = [page.url for page in pages.focused_crawl(tables)]
    return _hits_by_source(tables, corpus.build_page_index(tables, urls))


def process_index_search(tables):
    docs = {(0, doc_id): fields for doc_id, fields in whole(tables).docs.items()}
    new_docs = [
        (1, {"url": url, "content": content})
        for _, url, content in files.clean_page_files(tables)
    ]
    new_docs += [
        (2, corpus.get_wiki_fields(row[2], row[4]))
        for row in files.enrich_dump_files(tables)
    ]
    for i, (source, fields) in enumerate(new_docs):
        docs[source, fields["url"], fields["content"][:400], i] = fields
    return _hits_by_source(tables, Corpus(docs))


def stream_index_documents(tables):
    index = whole(tables)
    added_at_by_doc = {doc.doc_id: doc.added_at for doc in tables.corpus_docs}
    for key, postings in index.postings.items():
        yield *key, *index.counts(*key), min(map(added_at_by_doc.get, postings))


def stream_query_alerts(tables):
    docs = {doc.doc_id: doc for doc in tables.corpus_docs}
    for clause in tables.query_clauses:
        frequencies = (
            get_match_frequencies(whole(tables), clause)
            if clause.kind == "phrase"
            else {}
        )
        for doc_id, tf in frequencies.items():
            yield clause.clause_id, doc_id, docs[doc_id].url or "", docs[
                doc_id
            ].added_at, int(tf)


def stream_search_requests(tables):
    for request in tables.search_log:
        results = list(hits(whole(tables), request.query_text))
        top_hit = (results[0][1], results[0][3]) if results else (None, None)
        yield request.request_id, request.asked_at, len(results), [
            hit[2] for hit in results
        ], *top_hit


def stream_search_sessions(tables):
    user_requests = (
        request for request in tables.search_log if request.user_id is not None
    )
    sorted_requests = sorted(
        user_requests, key=lambda row: (row.asked_at, row.request_id)
    )
    for user_id, requests in group_by_key(
        sorted_requests, lambda row: row.user_id
    ).items():
        sessions = [[requests[0]]]
        for previous, request in zip(requests, requests[1:]):
            if (request.asked_at - previous.asked_at).total_seconds() > 1800:
                sessions.append([])
            sessions[-1].append(request)
        for session in sessions:
            zero_hits = [
                not whole(tables).bm25(request.query_text) for request in session
            ]
            yield user_id, session[0].asked_at, session[-1].asked_at, len(session), sum(
                zero_hits
            ), zero_hits[-1]
