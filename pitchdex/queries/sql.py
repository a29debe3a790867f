"""DuckDB SQL reference implementations of selected queries, run against the input tables."""

_SPACE = r"[\t-\r\x1c-\x1f\x{85}\p{Z}]"


def _strip(expr: str) -> str:
    return f"regexp_replace({expr}, '^{_SPACE}+|{_SPACE}+$', '', 'g')"


_FETCHES = """
    fetches AS (SELECT DISTINCT *, coalesce(length(content), 0) AS n_chars FROM page_fetches),
    stored AS (
        SELECT * FROM fetches WHERE n_chars > 0
        QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, fetch_id DESC) = 1
    )
"""

LATEST_PAGES = f"""
    WITH {_FETCHES}, attempts AS (
        SELECT url, count(*) AS n_fetches, count(*) FILTER (n_chars = 0) AS n_failed
        FROM fetches GROUP BY url
    )
    SELECT url, fetch_id, fetched_at, n_chars, n_fetches, n_failed
    FROM stored JOIN attempts USING (url)
"""

PAGES_WITHIN_BUDGET = f"""
    WITH {_FETCHES}
    SELECT url, row_number() OVER arrival AS admit_order, n_chars,
        (sum(n_chars) OVER arrival - n_chars)::BIGINT AS chars_before
    FROM stored
    WINDOW arrival AS (ORDER BY fetched_at, fetch_id)
    QUALIFY chars_before < least(1048576000, sum(n_chars) OVER () // 2)
"""

HOURLY_DOWNLOADS = f"""
    WITH {_FETCHES}
    SELECT time_bucket(INTERVAL 1 HOUR, fetched_at) AS hour_start, count(*) AS n_fetches,
        count(*) FILTER (n_chars = 0) AS n_failed, sum(n_chars)::BIGINT AS n_chars,
        max(n_chars) AS max_chars
    FROM fetches GROUP BY hour_start
"""

WIKI_MARKUP = r"""
    SELECT id, title, replace(title, ' ', '_') AS slug,
        regexp_replace(revision.text._VALUE, '(?s)^<text(?: [^>]*)?>(.*)</text>$', '\1') AS text
    FROM wiki_pages
"""

WIKI_PAGE_FAULTS = """
    WITH checked AS (
        SELECT id, title, [
            CASE WHEN coalesce(body, '') = '' THEN 'no_text' END,
            CASE WHEN strlen(body) <> revision.text._bytes THEN 'wrong_size' END,
            CASE WHEN count(*) OVER (PARTITION BY title) > 1 THEN 'repeated_title' END,
            CASE WHEN (body ILIKE '#redirect%') <> (redirect._title IS NOT NULL)
                THEN 'redirect_mismatch' END
        ] AS problems
        FROM (SELECT *, revision.text._VALUE AS body FROM wiki_pages)
    )
    SELECT * FROM (SELECT id, unnest(problems) AS problem, title FROM checked)
    WHERE problem IS NOT NULL
"""

_LINK_TITLE = _strip("replace(regexp_extract(link, '^[^|#]*'), '_', ' ')")

WIKI_LINKS = rf"""
    WITH links AS (
        SELECT id, unnest(regexp_extract_all(
            regexp_replace(text, '(?s)<!--.*?-->', '', 'g'), '\[\[([^\[\]]*)\]\]', 1)) AS link
        FROM ({WIKI_MARKUP})
    ), targets AS (
        SELECT id, {_LINK_TITLE} AS written, regexp_replace(written, '^:', '') AS bare,
            replace(upper(bare[1]), 'ẞ', 'SS') || bare[2:] AS target,
            CASE WHEN written LIKE ':%' THEN 'page'
                WHEN target LIKE 'Category:%' THEN 'category'
                WHEN target LIKE 'File:%' OR target LIKE 'Image:%' THEN 'media'
                ELSE 'page' END AS kind
        FROM links
    )
    SELECT id, kind, target, count(*) AS n_links,
        (SELECT min(id) FROM wiki_pages WHERE title = target) AS target_id
    FROM targets WHERE target <> '' GROUP BY id, kind, target
"""

REDIRECT_ENDS = """
    WITH RECURSIVE named AS (
        SELECT id, title, redirect._title AS target FROM wiki_pages
        QUALIFY id = min(id) OVER (PARTITION BY title)
    ), walks AS (
        SELECT id, title, id AS at_id, title AS at_title, redirect._title AS target, [id] AS path
        FROM wiki_pages WHERE redirect._title IS NOT NULL
        UNION ALL
        SELECT walks.id, walks.title, named.id, named.title, named.target, path || [named.id]
        FROM walks JOIN named ON named.title = walks.target
        WHERE NOT list_contains(path, named.id)
    )
    SELECT id, title,
        CASE WHEN target IS NULL THEN 'resolved'
            WHEN target IN (SELECT title FROM named) THEN 'loop' ELSE 'broken' END AS status,
        CASE WHEN target IS NULL THEN at_id END AS final_id,
        CASE WHEN target IS NULL THEN at_title END AS final_title,
        CASE WHEN target IS NULL THEN (len(path) - 1)::INTEGER END AS hops
    FROM walks QUALIFY len(path) = max(len(path)) OVER (PARTITION BY id)
"""

TITLES_CONTAINING_A_SUFFIX = """
    WITH keys AS (SELECT DISTINCT string_split(url, '/')[-1] AS suffix FROM corpus_docs)
    SELECT id, title FROM wiki_pages
    WHERE EXISTS (SELECT 1 FROM keys WHERE suffix <> '' AND contains(title, suffix))
"""

CURRENT_WIKI_VERSIONS = """
    WITH versions AS (
        SELECT id, title, revision, NULL AS edit_id FROM wiki_pages
        UNION ALL SELECT id, title, revision, edit_id FROM wiki_edits
    )
    SELECT id, title, revision.id AS revision_id, revision.timestamp AS revised_at,
        length(revision.text._VALUE) AS n_chars,
        CASE WHEN id NOT IN (SELECT id FROM wiki_pages) THEN 'inserted'
            WHEN edit_id IS NULL THEN 'kept' ELSE 'updated' END AS action
    FROM versions
    QUALIFY row_number() OVER (
        PARTITION BY id
        ORDER BY revised_at DESC NULLS LAST, revision_id DESC NULLS LAST, edit_id DESC NULLS LAST
    ) = 1
"""

DOCUMENT_FIELDS = """
    WITH entries AS (SELECT doc_id, unnest(map_entries(extra_fields)) AS entry FROM corpus_docs)
    SELECT doc_id, 'url' AS field, coalesce(url, '') AS value, false AS analysed FROM corpus_docs
    UNION ALL SELECT doc_id, 'content', coalesce(content, ''), true FROM corpus_docs
    UNION ALL SELECT doc_id, entry.key, coalesce(array_to_string(entry.value, ', '), ''), true
    FROM entries WHERE entry.key NOT IN ('url', 'content')
"""

DOCUMENT_SNIPPETS = """
    SELECT doc_id, left(content, 400) AS prefix_snippet,
        array_to_string(string_split(content, '. ')[1:2], '. ') || '.' AS sentence_snippet
    FROM corpus_docs
"""

_WORD = r"[\pL\pM\pN_]+(?:[''’.][\pL\pM\pN_]+)*"

CORPUS_TOKENS = f"""
    WITH split AS (
        SELECT doc_id, field, regexp_extract_all(value, '{_WORD}') AS words
        FROM ({DOCUMENT_FIELDS}) WHERE analysed
    ), tokens AS (
        SELECT doc_id, field, unnest(range(len(words)))::INTEGER AS pos,
            regexp_replace(lower(unnest(words)), '[''’]s$', '') AS token
        FROM split
    )
    SELECT * FROM tokens WHERE token NOT IN (
        'a', 'an', 'and', 'are', 'as', 'at', 'be', 'but', 'by', 'for', 'if', 'in', 'into', 'is',
        'it', 'no', 'not', 'of', 'on', 'or', 'such', 'that', 'the', 'their', 'then', 'there',
        'these', 'they', 'this', 'to', 'was', 'will', 'with'
    )
"""
