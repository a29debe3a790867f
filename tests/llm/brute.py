"""Plain Python reference implementations of the corpus operators, based on their definitions."""

import math
import re
from itertools import combinations, groupby


def ascii_lower(text):
    return (text or "").encode().lower().decode()


def find_component_ids(ids, edges):
    """Return the smallest id in each row's connected component. Edges are row index pairs."""
    components = [{row} for row in range(len(ids))]
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            for row in merged:
                components[row] = merged
    member_ids = (
        [ids[row] for row in members if ids[row] is not None] for members in components
    )
    return [min(members, default=None) for members in member_ids]


def repeated_passages(rows, min_bytes):
    """Yield (doc_id, remaining bytes, removed spans) for each (doc_id, text) row."""
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_doc_ids = {}
    for doc_id, data in sorted(row for row in encoded if row[0] is not None):
        for offset in range(len(data) - min_bytes + 1):
            first_doc_ids.setdefault(data[offset : offset + min_bytes], doc_id)
    for doc_id, data in encoded:
        mask = [False] * len(data)
        for offset in range(0 if doc_id is None else len(data) - min_bytes + 1):
            if first_doc_ids[data[offset : offset + min_bytes]] < doc_id:
                mask[offset : offset + min_bytes] = [True] * min_bytes
        runs = [
            list(run)
            for masked, run in groupby(range(len(data)), mask.__getitem__)
            if masked
        ]
        remaining = bytes(byte for byte, masked in zip(data, mask) if not masked)
        yield doc_id, remaining, [{"start": run[0], "end": run[-1] + 1} for run in runs]


def shingles(text, shingle_size):
    words = re.findall(r"[^ \t-\r]+", ascii_lower(text))
    starts = range(max(len(words) - shingle_size + 1, bool(words)))
    return frozenset(tuple(words[start : start + shingle_size]) for start in starts)


def find_jaccard_pairs(sets, threshold_pct):
    return [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(sets), 2)
        if (overlap := len(a & b))
        and 100 * overlap >= threshold_pct * (len(a) + len(b) - overlap)
    ]


def cluster_by_jaccard(rows, shingle_size, threshold_pct):
    """Return (doc_id, n_shingles, component_id) for each (doc_id, text) row."""
    ids = [row[0] for row in rows]
    sets = [shingles(row[1], shingle_size) for row in rows]
    return list(
        zip(
            ids,
            map(len, sets),
            find_component_ids(ids, find_jaccard_pairs(sets, threshold_pct)),
        )
    )


def remove_repeated_lines(rows, min_chars):
    """Yield (doc_id, remaining text, removed spans) for (doc_id, text) rows with distinct ids."""
    seen = set()
    for doc_id, text in sorted(rows):
        kept_lines, removed_spans, start = [], [], 0
        for line in re.split(r"(?<=\n)", text or ""):
            normalized = " ".join(re.findall(r"[^\W_]+", line.lower()) or line.split())
            end = start + len(line.encode())
            if len(normalized) >= min_chars and normalized in seen:
                removed_spans.append({"start": start, "end": end})
            else:
                kept_lines.append(line)
            seen.add(normalized)
            start = end
        yield doc_id, text and "".join(kept_lines), removed_spans


def remove_repeated_lines_and_passages(rows, min_words):
    """Like `remove_repeated_lines`, but also drop repeats of at least `min_words` whole words."""
    passages = {
        doc_id: spans for doc_id, _, spans in repeated_passages(rows, 2 * min_words - 1)
    }
    for (doc_id, text), (_, _, line_spans) in zip(
        sorted(rows), remove_repeated_lines(rows, 1)
    ):
        data, spans, removed = (
            (text or "").encode(),
            [tuple(s.values()) for s in line_spans],
            [],
        )
        word_spans = [word.span() for word in re.finditer(rb"\S+", data)]
        for passage in passages[doc_id]:
            covered = [
                s
                for s in word_spans
                if passage["start"] <= s[0] and s[1] <= passage["end"]
            ]
            if len(covered) >= min_words:
                spans.append((covered[0][0], covered[-1][1]))
        for start, end in sorted(spans):
            if removed and start < removed[-1]["end"]:
                removed[-1]["end"] = max(end, removed[-1]["end"])
            else:
                removed.append({"start": start, "end": end})
        for span in reversed(removed):
            data = data[: span["start"]] + data[span["end"] :]
        yield doc_id, text and data.decode(), removed


def cluster_vectors(rows, threshold):
    """Return (vec_id, n_links, component_id, kept) for each (vec_id, embedding) row."""
    valid_vectors = [
        (row, vector, math.hypot(*vector))
        for row, (_, vector) in enumerate(rows)
        if vector
        and None not in vector
        and all(map(math.isfinite, vector))
        and any(vector)
    ]
    edges = [
        (i, j)
        for (i, a, norm_a), (j, b, norm_b) in combinations(valid_vectors, 2)
        if len(a) == len(b)
        and sum(x * y for x, y in zip(a, b)) / (norm_a * norm_b) >= threshold
    ]
    ids = [row[0] for row in rows]
    degrees = [0] * len(rows)
    for edge in edges:
        for row in edge:
            degrees[row] += 1
    components = find_component_ids(ids, edges)
    return [
        (*row, row[0] is not None and row[0] == row[2])
        for row in zip(ids, degrees, components)
    ]


def base_phrases(text):
    """Return (n_words, n_base, first_word, last_word, base_labels) for a text."""
    phrases = {
        "cc by": "cc-by",
        "general public license": "gpl",
        "all rights reserved": "reserved",
    }
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))
    matches = [
        (pos, label)
        for phrase, label in phrases.items()
        for pos in range(len(words))
        if words[pos : pos + phrase.count(" ") + 1] == phrase.split()
    ]
    starts = [pos for pos, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )
