"""Convert an HTML page to one line of text per block in a single linear pass.

Lines follow block elements rather than source line breaks, so minified pages give the same output.
Elements that the markup identifies as boilerplate (navigation, ads, comments) are removed.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape

_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:-->|\Z))
    | <(?P<raw>script|style|title|textarea)(?=[\s/>]).*?(?:</(?P=raw)(?=[\s/>])[^>]*+>?|\Z)
    | <(?P<end>/?)(?P<name>[a-z][^\s/>]*+)
      (?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>?
    | <[!?/][^>]*+>?""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Classes such as "has-sidebar" and "tag-social" describe a state or topic, not the element's role.
_STATE_CLASS = re.compile(r"(?<![a-z])(?:has|with|without|no|tag|category)[-_]\S*")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Python rejects integer strings with thousands of digits. Valid code points have at most seven.
_LONG_NUMBER = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = HEADINGS | frozenset(
    """address article aside blockquote body br caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup hr html legend li main menu nav ol p pre section
    summary table tbody td tfoot th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_CONTAINER_TAGS = frozenset("article div main td".split())
# Elements implicitly closed by the next tag of the same name, unless a nested list or table is open.
_SCOPES = {
    **dict.fromkeys(["li"], frozenset(["ul", "ol", "menu"])),
    **dict.fromkeys(["dd", "dt"], frozenset(["dl"])),
    **dict.fromkeys(["td", "th", "tr"], frozenset(["table"])),
}
_MAX_SCOPE_DEPTH = 16

_BOILERPLATE_TAGS = frozenset(
    """aside audio button canvas datalist dialog footer iframe menu nav noscript object select svg
    template video""".split()
)
_BOILERPLATE_ROLES = frozenset(
    """alert alertdialog banner complementary contentinfo dialog form menu menubar navigation
    search toolbar""".split()
)
# Matched against the words in class names and ids.
_BOILERPLATE_WORDS = frozenset(
    """ad ads adsense advert adverts advertisement advertising aside banner breadcrumb breadcrumbs
    comment comments consent cookie cookies copyright disclaimer disqus foot footer gdpr header
    login masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo
    recommended related replies reply respond share sharing sidebar signup social sponsor sponsored
    subscribe toolbar topbar widget""".split()
)
_ARTICLE_WORDS = frozenset("article entry post story".split())


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element with inherited state, including its nearest ancestor-or-self of each kind."""

    name: str
    parent: Element | None = None
    block: Element | None = None
    container: Element | None = None
    article: Element | None = None
    suspect: Element | None = None
    depth: int = 0
    in_main: bool = False
    in_link: bool = False
    is_furniture: bool = False
    # Subtree counts. Until the element is closed, these hold the negated totals at its start tag.
    n_chars: int = 0
    n_titles: int = 0
    n_landmarks: int = 0


@dataclass(slots=True)
class Line:
    """A block's text and its number of non-link characters."""

    text: str
    n_plain: int
    block: Element


def _classify_element(element: Element, raw_attrs: str) -> None:
    """Flag definite boilerplate, and suspected boilerplate that may still wrap the article."""
    name = element.name
    attrs = {
        key.lower(): "".join(value_groups)
        for key, *value_groups in _ATTRIBUTE.findall(raw_attrs)
    }
    role = attrs.get("role", "").lower()
    element.in_main |= "main" in (name, role)
    element.in_link |= name == "a" and "href" in attrs
    element.is_furniture |= (
        name in _BOILERPLATE_TAGS
        or role in _BOILERPLATE_ROLES
        or "hidden" in attrs
        or attrs.get("aria-hidden") == "true"
        or bool(_INVISIBLE.search(attrs.get("style", "")))
    )
    # Ignore heading ids, which repeat the heading text, and page-level classes, which describe layout.
    class_and_id = (
        attrs.get("class", "") + " " + ("" if name in HEADINGS else attrs.get("id", ""))
    )
    words = {name, *map(str.lower, _WORD.findall(_STATE_CLASS.sub("", class_and_id)))}
    if element.article or element.in_main or words & _ARTICLE_WORDS:
        words.discard("header")
    is_reply = name == "article" and element.article is not None
    if name not in ("html", "body", "main"):
        if name == "form" or is_reply or words & _BOILERPLATE_WORDS:
            element.suspect = element
    if element.article is None and "article" in (name, role):
        element.article = element


class _PageParser:
    """Parser state: the open elements and the text fragments read so far, grouped by block."""

    def __init__(self):
        self.root = Element("")
        self.root.block = self.root.container = self.root
        self.blocks: list[list[tuple[str, Element]]] = [[]]
        self._open, self._n_open = self.root, Counter()
        self._has_article = False

    def add_text(self, raw_text: str) -> None:
        if raw_text and not self._open.is_furniture:
            text = (
                unescape(_LONG_NUMBER.sub(r"&#\1", raw_text))
                if "&" in raw_text
                else raw_text
            )
            self.blocks[-1].append((text, self._open))
            self.root.n_chars += len(text.strip())

    def break_line(self) -> None:
        if self.blocks[-1]:
            self.blocks.append([])

    def _count(self, element: Element, sign: int) -> None:
        element.n_chars += sign * self.root.n_chars
        element.n_titles += sign * self.root.n_titles
        element.n_landmarks += sign * self.root.n_landmarks

    def close(self, name: str | None) -> None:
        """Close the innermost element with this name and its descendants; None closes all elements."""
        while self._open is not self.root and (name is None or self._n_open[name]):
            element, self._open = self._open, self._open.parent
            self._n_open[element.name] -= 1
            self._count(element, 1)
            if element.name == name:
                return

    def _close_sibling(self, name: str) -> None:
        element = self._open
        for _ in range(_MAX_SCOPE_DEPTH):
            if element.name == name:
                self.close(name)
            if (
                element.name == name
                or element.name in _SCOPES[name]
                or element is self.root
            ):
                return
            element = element.parent

    def open(self, name: str, raw_attrs: str) -> None:
        if name in _BLOCK_TAGS and name != "br":
            self.close("p")
        if name in _SCOPES and self._n_open[name]:
            self._close_sibling(name)
        if (
            name in _VOID_TAGS
            or raw_attrs.endswith(('"/', "'/", " /"))
            or raw_attrs == "/"
        ):
            return
        parent = self._open
        element = Element(
            name,
            parent,
            parent.block,
            parent.container,
            parent.article,
            parent.suspect,
            parent.depth,
        )
        element.in_main, element.in_link = parent.in_main, parent.in_link
        element.is_furniture = parent.is_furniture
        _classify_element(element, raw_attrs)
        if name in _BLOCK_TAGS:
            element.block = element
        if name in _CONTAINER_TAGS or name == "section" and not parent.depth:
            element.container, element.depth = element, parent.depth + 1
        self._count(element, -1)
        if not element.is_furniture:
            is_first_article = element.article is element and not self._has_article
            self._has_article |= is_first_article
            self.root.n_titles += name == "h1"
            self.root.n_landmarks += (
                is_first_article or element.in_main and not parent.in_main
            )
        self._open = element
        self._n_open[name] += 1

    def is_content(self, element: Element) -> bool:
        """Return False inside suspected boilerplate, unless two of three content heuristics match."""
        wrapper = element.suspect
        if wrapper is None:
            return True
        has_most_text = 2 * wrapper.n_chars > self.root.n_chars
        return has_most_text + bool(wrapper.n_titles) + bool(wrapper.n_landmarks) >= 2


def extract_page_lines(html: str) -> list[Line]:
    """Return non-empty, non-boilerplate blocks with entities decoded and whitespace collapsed."""
    parser, position = _PageParser(), 0
    for markup in _MARKUP.finditer(html):
        parser.add_text(html[position : markup.start()])
        position = markup.end()
        if name := (markup["name"] or "").lower():
            if name in _BLOCK_TAGS:
                parser.break_line()
            if markup["end"]:
                parser.close(name)
            else:
                parser.open(name, markup["attributes"])
    parser.add_text(html[position:])
    parser.close(None)
    lines = []
    for fragments in parser.blocks:
        fragments = [
            (text, element) for text, element in fragments if parser.is_content(element)
        ]
        if line := " ".join("".join(text for text, _ in fragments).split()):
            n_link_chars = sum(
                len(text.strip()) for text, element in fragments if element.in_link
            )
            lines.append(
                Line(line, max(len(line) - n_link_chars, 0), fragments[0][1].block)
            )
    return lines
