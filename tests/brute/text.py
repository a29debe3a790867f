"""Reference text processing, using character-by-character parsing or Python libraries."""

import html
import re
from functools import cache
from urllib.parse import unquote

import regex

# English stop words and the suffix tables for steps 2 to 4 of the Porter stemmer.
STOP_WORDS = set(
    "a an and are as at be but by for if in into is it no not of on or such "
    "that the their then there these they this to was will with".split()
)
STEP_2_SUFFIXES = dict(pair.split(">") for pair in """
    ational>ate tional>tion enci>ence anci>ance izer>ize bli>ble alli>al entli>ent eli>e ousli>ous
    ization>ize ation>ate ator>ate alism>al iveness>ive fulness>ful ousness>ous aliti>al iviti>ive
    biliti>ble logi>log
    """.split())
STEP_3_SUFFIXES = dict(
    pair.split(">")
    for pair in "icate>ic ative> alize>al iciti>ic ical>ic ful> ness>".split()
)
STEP_4_SUFFIXES = "al ance ence er ic able ible ant ement ment ent ion ou ism ate iti ous ive ize".split()


def _consonant_vowel_pattern(word):
    pattern = ""
    for letter in word:
        pattern += (
            "v"
            if letter in "aeiou" or (letter == "y" and pattern.endswith("c"))
            else "c"
        )
    return pattern


def _measure(word):
    return _consonant_vowel_pattern(word).count("vc")


def _ends_with_cvc(word):
    return _consonant_vowel_pattern(word).endswith("cvc") and word[-1] not in "wxy"


def _replace_longest_suffix(word, rules, condition):
    suffix = max(
        (ending for ending in rules if word.endswith(ending)), key=len, default=None
    )
    if suffix and condition(word.removesuffix(suffix), suffix):
        return word.removesuffix(suffix) + rules[suffix]
    return word


def _strip_ed_or_ing(word):
    if word.endswith("eed"):
        return word[:-1] if _measure(word[:-3]) else word
    base = re.sub("(ed|ing)$", "", word)
    if base == word or "v" not in _consonant_vowel_pattern(base):
        return word
    if base.endswith(("at", "bl", "iz")):
        return base + "e"
    if base[-2:] == 2 * base[-1] and _consonant_vowel_pattern(base).endswith("c"):
        return base if base[-1] in "lsz" else base[:-1]
    return base + "e" if _measure(base) == 1 and _ends_with_cvc(base) else base


@cache
def stem(word):
    if len(word) <= 2:
        return word
    word = _replace_longest_suffix(
        word, {"sses": "ss", "ies": "i", "ss": "ss", "s": ""}, lambda *_: True
    )
    word = _strip_ed_or_ing(word)
    if word.endswith("y") and "v" in _consonant_vowel_pattern(word[:-1]):
        word = word[:-1] + "i"
    for rules in (STEP_2_SUFFIXES, STEP_3_SUFFIXES):
        word = _replace_longest_suffix(word, rules, lambda base, _: _measure(base) > 0)
    word = _replace_longest_suffix(
        word,
        dict.fromkeys(STEP_4_SUFFIXES, ""),
        lambda base, suffix: _measure(base) > 1
        and (suffix != "ion" or base[-1] in "st"),
    )
    base = word[:-1]
    if word.endswith("e") and (
        _measure(base) > 1 or (_measure(base) and not _ends_with_cvc(base))
    ):
        word = base
    return word[:-1] if word.endswith("ll") and _measure(word) > 1 else word


def tokenize(text):
    """Return (pos, token) pairs, lowercased and without possessive suffixes or stop words."""
    words = regex.findall(
        r"[\p{L}\p{M}\p{N}_]+(?:['’.][\p{L}\p{M}\p{N}_]+)*", text or ""
    )
    tokens = (re.sub("['’]s$", "", word.lower()) for word in words)
    return [(pos, token) for pos, token in enumerate(tokens) if token not in STOP_WORDS]


def analyse(text, field="content"):
    """Return stemmed (pos, term) pairs. The url field is kept verbatim as a single term."""
    if field == "url":
        return [(0, text)] if text else []
    return [(pos, stem(token)) for pos, token in tokenize(text)]


def normalize_whitespace(text):
    return " ".join(text.split())


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a):
        prev_row, row = row, [i + 1]
        for j, char_b in enumerate(b):
            row.append(
                min(prev_row[j] + (char_a != char_b), prev_row[j + 1] + 1, row[j] + 1)
            )
    return row[-1]


def _find_tag_end(page, start):
    """Return the index after the closing `>` of the tag at `start`, or None if unterminated."""
    state = "names"
    for i in range(start, len(page)):
        char = page[i]
        if state in "\"'":
            state = "names" if char == state else state
        elif char == ">":
            return i + 1
        elif state == "names" and char == "=":
            state = "before value"
        elif state == "before value" and char not in " \t\r\n\f":
            state = char if char in "\"'" else "bare value"
        elif state == "bare value" and char in " \t\r\n\f":
            state = "names"
    return None


_TAG_START = re.compile(r"<(/?[A-Za-z][^\s/>]*)", re.ASCII)


def _tokenize_html(page):
    """Yield (tag name, tag text) for each tag and (None, char) for each other character."""
    hidden_pattern = (
        r"<!--.*?-->|<script[\s/>].*?</script\s*>|<style[\s/>].*?</style\s*>"
    )
    page = re.sub(hidden_pattern, " ", page, flags=re.I | re.S | re.A)
    pos = 0
    while pos < len(page):
        tag_match = _TAG_START.match(page, pos)
        end = tag_match and _find_tag_end(page, pos)
        yield (tag_match[1].lower(), page[pos:end]) if end else (None, page[pos])
        pos = end or pos + 1


@cache
def paragraphs(page):
    if page is None:
        return None
    in_paragraph, chars = False, []
    for tag, token in _tokenize_html(page):
        if tag == "p":
            in_paragraph = True
        elif tag in (
            "/p",
            "/article",
            "/section",
            "/div",
            "/td",
            "/li",
            "/body",
            "/html",
        ):
            in_paragraph = False
        if in_paragraph:
            chars.append(" " if tag else token)
    return normalize_whitespace(html.unescape("".join(chars)))


@cache
def links(page):
    """Return (href, anchor text) pairs for the links in an HTML page."""
    raw_links, anchor_chars = [], []
    for tag, token in _tokenize_html(page):
        if tag in ("a", "/a"):
            anchor_chars = []
        if tag == "a":
            attribute_pattern = (
                r"""([^\s/>=]*)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]*)))?"""
            )
            attributes = re.findall(attribute_pattern, token[2:], re.ASCII)
            hrefs = [
                "".join(values) for key, *values in attributes if key.lower() == "href"
            ]
            raw_links += [(href, anchor_chars) for href in hrefs[:1]]
        anchor_chars.append(" " if tag else token)
    return [
        (html.unescape(href), normalize_whitespace(html.unescape("".join(chars))))
        for href, chars in raw_links
    ]


# Wiki namespaces for non-article pages.
EXCLUDED_NAMESPACES = (
    "Special:",
    "Talk:",
    "File:",
    "Category:",
    "Template_talk:",
    "User:",
    "User_talk:",
    "Help:",
    "Portal:",
    "Draft:",
    "Template:",
)


def is_article(href):
    return "/wiki/" in href and not any(
        namespace in href for namespace in EXCLUDED_NAMESPACES
    )


def is_on_topic(href):
    return bool(re.search("FIFA_World_Cup|national_football_team", href))


def resolve(href):
    """Resolve an href to (dst, on_topic), or return None if the link isn't followed."""
    path_match = re.fullmatch(
        r"(?s)(?:https:)?//wiki\.example\.org(/.*)|(/(?!/).*)", href
    )
    if not (path_match and is_article(href)):
        return None
    return "https://wiki.example.org" + (path_match[1] or path_match[2]).split("#")[
        0
    ], is_on_topic(href)


def slug(url):
    segment = re.split("[?#]", (url or "").split("/")[-1])[0]
    return (
        segment if re.search("%(?![0-9A-Fa-f]{2})", segment) else unquote(segment)
    ) or None


def unwrap_body(body):
    wrapper_match = body and re.fullmatch(r"(?s)<text(?: [^>]*)?>(.*)</text>", body)
    return wrapper_match[1] if wrapper_match else body


def _remove_patterns(text, *patterns):
    for pattern in patterns:
        text = re.sub(pattern, "", text)
    return text


@cache
def plain(markup):
    """Strip wikitext markup and decode entities in their defined order, using Python's `re`."""
    if markup is None:
        return None
    text = _remove_patterns(
        markup, r"\{\{.*?\}\}", r"\[\[File:.*?\]\]", r"\[\[Image:.*?\]\]"
    )
    text = _remove_patterns(
        text, r"<ref[^>]*/>", r"<ref[^>]*>.*?</ref>", r"\[http[^\]]*\]"
    )
    text = re.sub(r"\[\[(?:[^\]|]*\|)?([^\]]+)\]\]", lambda link: link[1], text)
    block_patterns = (f"(?s)<{tag}.*?>.*?</{tag}>" for tag in ("style", "script"))
    text = _remove_patterns(text, "<!--.*?-->", *block_patterns, "<[^>]+>", "'{2,}")
    text = " ".join(re.split(r"\s{2,}", " ".join(re.split(r"[\r\n\t]+", text))))
    text = _remove_patterns(
        text, "==.*?==", r"\{\|.*?\|\}", r"\[\[:?[^\]|]+\|", r"\[\[:?[^\]]+\]\]"
    )
    templates = [*"lang IPA coord cite convert main clarify Infobox".split(), ""]
    text = _remove_patterns(
        text,
        r"\(\s*\)",
        r"\[[^\]]*\]",
        *("{{" + name + "[^}]*}}" for name in templates),
    )
    text = text.replace("&nbsp;", " ").replace("&ndash;", "-")
    for (
        entity
    ) in "mdash amp quot lt gt hellip rsquo lsquo ldquo rdquo bull trade reg copy".split():
        text = text.replace(f"&{entity};", html.unescape(f"&{entity};"))
    return _remove_patterns(text, "&[a-zA-Z]+;").strip()


# Unoptimized fact extraction patterns, without the performance guards.
FACT_PATTERNS = {
    "match_details": r"(\d{4} FIFA World Cup)",
    "founding_dates": r"(?i)founded in (\d{4})",
    "top_scorers": r"(?i)top scorers?[:|=]?\s*([\w\s]+)",
    "team_captains": r"(?i)captain[:|=]?\s*([\w\s]+)",
    "championship_wins": r"(?i)championships?[:|=]?\s*([\w\s]+)",
    "famous_players": r"([\w\s]+)\s*\([fF]amous [pP]layer\)",
    "stadiums": r"([\w\s]+) [sS]tadium",
}


@cache
def facts(text):
    return {
        name: re.findall(pattern, text or "") for name, pattern in FACT_PATTERNS.items()
    }


def extract_fact_sets(text):
    return {
        name: {normalize_whitespace(value.lower()) for value in values} - {""}
        for name, values in facts(text).items()
    }
