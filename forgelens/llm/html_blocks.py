"""Parse HTML into text blocks and hash the element subtree enclosing each range of blocks."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from itertools import accumulate, compress

from xxhash import xxh3_64, xxh3_64_intdigest


def _word_set(names: str) -> frozenset[str]:
    return frozenset(names.split())


# HTML tags grouped by their role in text extraction.
_VOID_TAGS = _word_set(
    "area base br col embed hr img input link meta param source track wbr"
)
_INVISIBLE_TAGS = _word_set(
    "audio button canvas datalist iframe noscript object script select style svg template "
    "textarea title video"
)
_HEADING_TAGS = _word_set("h1 h2 h3 h4 h5 h6")
_PARAGRAPH_TAGS = _HEADING_TAGS | _word_set(
    "blockquote caption dd dt figcaption li p pre td th"
)
_BOILERPLATE_TAGS = _word_set("aside dialog footer form header menu nav")
_BLOCK_TAGS = (
    _PARAGRAPH_TAGS
    | _BOILERPLATE_TAGS
    | _word_set(
        "address article body center details div dl fieldset figure hgroup hr html main ol "
        "section summary table tbody tfoot thead tr ul"
    )
)
# Maps a start tag to the open elements it implicitly closes when their end tags are omitted.
_IMPLIED_END_TAGS = {
    "li": _word_set("li"),
    "dd": _word_set("dd dt"),
    "dt": _word_set("dd dt"),
    "td": _word_set("td th"),
    "th": _word_set("td th"),
    "tr": _word_set("td th tr"),
}

# Keywords for ads and user comments, which never contain the main article.
_AD_AND_COMMENT_WORDS = _word_set(
    "ad ads adsbygoogle advert advertisement adverts comment comments disqus replies reply "
    "sponsor sponsored"
)
# Keywords for other boilerplate surrounding the article.
_BOILERPLATE_WORDS = _word_set(
    "advertising alert alertdialog banner breadcrumb breadcrumbs complementary consent contentinfo "
    "cookie cookies dialog footer gdpr header masthead menu menubar modal nav navbar navigation "
    "newsletter notice pager pagination popup promo related share sharing sidebar social "
    "subscribe toolbar topbar widget"
)
# Modifiers that only describe an element's position, owner or structure.
_QUALIFIERS = _word_set(
    "area articles bar block body bottom box button buttons container content form global icons "
    "inner item left links list main mobile outer page post posts primary reader right secondary "
    "section signup site slot stories thread top unit user wrap wrapper"
)
_NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_MARKUP_START = re.compile(r"<[A-Za-z/!?]")
# Character references with thousands of digits exceed Python's integer conversion limit.
_OVERLONG_CHAR_REF = re.compile(r"&#[0-9]{100,};?")

_MENU_MIN_LINKS = 3
_MENU_LINK_DENSITY = 0.8


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element spanning the text blocks in ``[first, end)``."""

    tag: str
    first: int
    parent: Element | None = None
    label: str = ""
    furniture: bool = False
    # Whether this element is, or is inside, a type of boilerplate that cannot wrap the article.
    foreign: bool = False
    is_main: bool = False
    unseen: bool = False
    end: int = 0
    hash: int = 0
    characters: int = 0
    link_characters: int = 0
    links: int = 0
    has_headline: bool = False
    # Number of non-link characters in this element's own blocks and its single-block children.
    prose: int = 0


def _find_boilerplate_words(label: str) -> set[str]:
    """Return boilerplate keywords from tokens made up solely of keywords and qualifiers.

    For example, ``top-ad`` matches but ``no-sidebar`` does not.
    """
    keywords = set()
    for token in label.split():
        words = {part.lower() for part in _NAME_PARTS.findall(token)} - _QUALIFIERS
        if words <= _AD_AND_COMMENT_WORDS | _BOILERPLATE_WORDS:
            keywords |= words
    return keywords


class _BlockParser(HTMLParser):
    """Parser that collects visible text ``blocks``, and block-level ``elements`` in post-order."""

    def __init__(self) -> None:
        super().__init__()
        self.blocks: list[str] = []
        self.elements: list[Element] = []
        self.page = Element("", 0)
        self._open = [self.page]
        self._containers = self._open[:]
        self._depths: Counter[str] = Counter()
        self._hashes = [xxh3_64()]
        self._pieces: list[str] = []
        self._unseen = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS and not self._unseen:
            self._end_block()
            tags_to_close = _IMPLIED_END_TAGS.get(tag, ())
            while (
                open_tag := self._containers[-1].tag
            ) == "p" or open_tag in tags_to_close:
                self.handle_endtag(open_tag)
        if tag in _VOID_TAGS:
            if tag == "br":
                self.handle_data(" ")
            return
        element = Element(
            tag, len(self.blocks), self._containers[-1], unseen=tag in _INVISIBLE_TAGS
        )
        element.furniture = tag in _BOILERPLATE_TAGS and not (
            tag == "header" and self._depths["article"]
        )
        element.foreign = element.parent.foreign or element.furniture and tag != "form"
        element.is_main = tag in ("article", "main")
        if attrs:
            self._read_attributes(element, dict(attrs))
        self._open.append(element)
        self._depths[tag] += 1
        self._unseen += element.unseen
        if tag in _BLOCK_TAGS:
            self._containers.append(element)
            self._hashes.append(xxh3_64(f"<{tag} {element.label}>".encode()))
        elif tag == "a":
            self._containers[-1].links += 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        self.handle_endtag(tag)

    def _read_attributes(self, element: Element, attrs: dict[str, str | None]) -> None:
        if element.tag in ("html", "body"):
            return
        element.label = " ".join(filter(None, map(attrs.get, ("class", "id", "role"))))
        is_heading_or_code = (
            element.tag in _HEADING_TAGS or self._depths["pre"] or self._depths["code"]
        )
        if element.label and element.tag in _BLOCK_TAGS and not is_heading_or_code:
            words = _find_boilerplate_words(element.label)
            if self._depths["article"]:
                # Inside an article, ids are usually section titles and headers are part of the content.
                class_role_words = _find_boilerplate_words(
                    f"{attrs.get('class') or ''} {attrs.get('role') or ''}"
                )
                words &= _AD_AND_COMMENT_WORDS | class_role_words - {"header"}
            element.furniture |= bool(words)
            element.foreign |= bool(words & _AD_AND_COMMENT_WORDS)
        element.is_main |= (
            attrs.get("role") == "main" or attrs.get("itemprop") == "articleBody"
        )
        element.unseen |= "hidden" in attrs or attrs.get("aria-hidden") == "true"
        element.unseen |= "style" in attrs and bool(
            _HIDDEN_STYLE.search(attrs["style"] or "")
        )

    def handle_endtag(self, tag: str) -> None:
        if not self._depths[tag]:
            return
        if tag in _BLOCK_TAGS or tag == "a" or self._unseen:
            while self._close().tag != tag:
                pass
        else:
            # A misnested inline end tag must not close the block elements inside it.
            while (
                self._open[-1] is not self._containers[-1] and self._close().tag != tag
            ):
                pass

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![`` as a comment, per the HTML spec, since the base class may raise on it."""
        return self.parse_bogus_comment(i, report)

    def handle_data(self, data: str) -> None:
        if not self._unseen:
            self._pieces.append(data)
            if self._depths["a"]:
                self._containers[-1].link_characters += len(data.strip())
            else:
                self._containers[-1].prose += len(data.strip())

    def _end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                self.blocks.append(text)
                self._hashes[-1].update(text.encode() + b"\0")
                self._containers[-1].characters += len(text)
            self._pieces.clear()

    def _close(self) -> Element:
        element = self._open.pop()
        self._depths[element.tag] -= 1
        self._unseen -= element.unseen
        if element.tag in _BLOCK_TAGS:
            if not (element.unseen or self._unseen):
                self._end_block()
            self._containers.pop()
            digest = self._hashes.pop().digest()
            element.end, element.hash = len(self.blocks), int.from_bytes(
                digest, "big", signed=True
            )
            if element.end > element.first:
                self._add_to_parent(element, digest)
        return element

    def _add_to_parent(self, element: Element, digest: bytes) -> None:
        self.elements.append(element)
        self._hashes[-1].update(digest)
        element.has_headline |= element.tag == "h1"
        parent = self._containers[-1]
        parent.characters += element.characters
        parent.link_characters += element.link_characters
        parent.links += element.links
        parent.has_headline |= element.has_headline
        if element.end == element.first + 1 and not element.furniture:
            parent.prose += element.prose

    def read(self, html: str) -> None:
        self.feed(_OVERLONG_CHAR_REF.sub("\ufffd", html))
        # Don't flush a truncated trailing tag or comment as text.
        if not _MARKUP_START.match(self.rawdata):
            self.close()
        while len(self._open) > 1:
            self._close()
        self._end_block()
        self.page.end = len(self.blocks)


def _outermost(elements: list[Element]) -> list[Element]:
    """Return the elements not nested in any of the others. The input must be in post-order."""
    roots: list[Element] = []
    for element in reversed(elements):
        if not roots or element.end <= roots[-1].first:
            roots.append(element)
    return roots[::-1]


def _coverage_mask(elements: list[Element], size: int) -> list[bool]:
    mask = [False] * size
    for element in _outermost(elements):
        mask[element.first : element.end] = [True] * (element.end - element.first)
    return mask


def _with_ancestors(elements: list[Element]) -> set[Element]:
    visited: set[Element] = set()
    for element in elements:
        while element and element not in visited:
            visited.add(element)
            element = element.parent
    return visited


def _find_boilerplate(elements: list[Element]) -> list[Element]:
    """Return elements marked up as boilerplate, excluding any that contain the article."""
    candidates = [element for element in elements if not element.foreign]
    articles = [e for e in candidates if e.tag == "article"]
    main_elements = [e for e in articles if e.has_headline]
    main_elements += [e for e in elements if e.is_main and e.tag != "article"]
    if not any(e.has_headline and e.tag == "article" for e in main_elements):
        # If no <article> has a headline, the longest is most likely the main one.
        main_elements += sorted(articles, key=lambda e: e.characters)[-1:]
    main_elements = main_elements or [e for e in candidates if e.tag == "h1"]
    main_elements = main_elements or [
        e for e in elements if e.tag == "article" and e.has_headline
    ]
    protected = _with_ancestors(main_elements)
    return [
        element
        for element in elements
        if element.furniture and element not in protected
    ]


def _find_main_content(
    elements: list[Element], keep_mask: list[bool]
) -> Element | None:
    """Return the eligible element with the most direct paragraph text, taking the innermost on ties."""
    prefix_sums = [0, *accumulate(keep_mask)]
    candidates = [
        element
        for element in elements
        if prefix_sums[element.end] > prefix_sums[element.first]
    ]
    return max(candidates, key=lambda element: element.prose, default=None)


def _find_article(parser: _BlockParser) -> tuple[list[bool], list[Element]]:
    """Return a markup-based mask of candidate article blocks, and the article's elements."""
    elements = parser.elements
    size = len(parser.blocks)
    keep_mask = [
        not is_boilerplate
        for is_boilerplate in _coverage_mask(_find_boilerplate(elements), size)
    ]
    prefix_sums = [0, *accumulate(keep_mask)]
    regions = [
        e for e in elements if e.is_main and prefix_sums[e.end] > prefix_sums[e.first]
    ]
    articles = _outermost([e for e in regions if e.tag == "article"])
    headline_articles = [e for e in articles if e.has_headline]
    if _with_ancestors([_find_main_content(elements, keep_mask)]).isdisjoint(articles):
        articles = []
    if (
        selected := headline_articles
        or articles
        or _outermost([e for e in regions if e.tag != "article"])
    ):
        selected_mask = _coverage_mask(selected, size)
        if not any(e.has_headline for e in selected):
            headlines = [
                e for e in elements if e.tag == "h1" and e.end <= selected[0].first
            ]
            selected_mask = list(
                map(max, selected_mask, _coverage_mask(headlines[-1:], size))
            )
        # By HTML convention, nested <article> elements are comments on the outer article.
        nested = [
            e
            for e in regions
            if headline_articles and e.tag == "article" and not e.has_headline
        ]
        keep_mask = [
            a and b and not c
            for a, b, c in zip(keep_mask, selected_mask, _coverage_mask(nested, size))
        ]
    if headline_articles or articles:
        return keep_mask, selected
    main_content = _find_main_content([*elements, parser.page], keep_mask)
    article = (
        [main_content]
        if main_content and main_content.tag not in ("", "html", "body")
        else []
    )
    if not selected:
        article_mask = _coverage_mask(article, size)
        menus = [
            e
            for e in elements
            if e.links >= _MENU_MIN_LINKS
            and e.link_characters >= _MENU_LINK_DENSITY * e.characters
            and not (
                article_mask[e.first]
                or article
                and e.first <= main_content.first < e.end
            )
        ]
        keep_mask = [
            a and not b for a, b in zip(keep_mask, _coverage_mask(menus, size))
        ]
    return keep_mask, article


def outline(html: str) -> dict:
    """Parse a page into text ``blocks``, hashed ``subtrees`` and ``marked`` non-article block indices.

    A subtree is flagged as ``prose`` if it is inside the article or contains it. If the markup does
    not identify an article, the element with the most paragraph text is used. ``content`` hashes
    the unmarked blocks, so it is equal for pages that differ only in marked blocks.
    """
    parser = _BlockParser()
    parser.read(html)
    keep_mask, article = _find_article(parser)
    prefix_sums = [
        0,
        *accumulate(map(min, keep_mask, _coverage_mask(article, len(keep_mask)))),
    ]
    subtrees = [
        (e.hash, e.first, e.end, prefix_sums[e.end] > prefix_sums[e.first])
        for e in parser.elements
    ]
    return {
        "blocks": parser.blocks,
        "subtrees": subtrees,
        "marked": [index for index, keep in enumerate(keep_mask) if not keep],
        "content": xxh3_64_intdigest(
            "\0".join(compress(parser.blocks, keep_mask)).encode()
        )
        >> 1,
    }
