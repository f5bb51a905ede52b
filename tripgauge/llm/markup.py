"""Parse a web page into nested elements and text blocks, tolerating malformed HTML."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape
from itertools import accumulate
from typing import NamedTuple

import xxhash

HEADING_TAGS = frozenset(f"h{level}" for level in range(1, 7))

# Block-level elements, which start a new text block. All others are treated as inline.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup li main menu nav ol p pre "
    "section summary table tbody td tfoot th thead tr ul".split()
)
# Void elements and document-level tags.
_IGNORED_TAGS = frozenset(
    "area base body col embed head html img input link meta param source track wbr".split()
)
# Maps a start tag to the open blocks it implicitly closes, along with their open inline elements.
_IMPLICITLY_CLOSED_TAGS = {
    **dict.fromkeys(HEADING_TAGS, HEADING_TAGS),
    "p": ("p",),
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}
# Tags, ARIA roles, and keywords in a class, id or role that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form header menu nav object select svg video".split()
)
_BOILERPLATE_ROLES = frozenset("alertdialog dialog menubar search toolbar".split())
_BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts alert banner breadcrumb "
    "breadcrumbs comment comments complementary consent contentinfo cookie cookies footer header "
    "masthead menu modal nav navbar navigation newsletter notice pagination popup promo related "
    "replies share sidebar social sponsor sponsored submenu subnav subscribe topbar widget".split()
)
# Maps each keyword and its compound forms, such as "topnav" or "commentlist", to the keyword.
_BOILERPLATE_NAMES = {
    prefix + word + suffix: word
    for prefix in ("", "bottom", "left", "main", "page", "right", "side", "site", "top")
    for suffix in ("", "area", "bar", "box", "form", "list", "section", "slot", "unit")
    for word in _BOILERPLATE_WORDS
}

# Separators between menu links, such as " | ", count as link text.
_SEPARATOR_LENGTH = 3

_ATTRIBUTES_PATTERN = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP_RE = re.compile(
    rf"""<(?:
        !--(?:-?>|.*?(?:--!?>|\Z))
      | (script|style|title|textarea|noscript|template|iframe)(?=[\s/>]){_ATTRIBUTES_PATTERN}
        (?:(?<=/)>|.*?(?:</\1(?=[\s/>])[^>]*+>?|\Z))
      | (/?)([a-z][^\s/>]*+)({_ATTRIBUTES_PATTERN})(?:>|\Z)
      | [!?][^>]*+(?:>|\Z)
    )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_RE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_WORD_RE = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_CONTENT_DESCRIPTOR_RE = re.compile(
    r"\b(?:(?:has|with|no|tag|category)[-_]\S*|(?:article|entry|post|story)[-_]+header)"
)
_HIDDEN_STYLE_RE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


@dataclass
class Element:
    """An HTML element spanning the blocks from ``first`` up to, but excluding, ``end``.

    ``role`` is a hash of its DOM path, which distinguishes different uses of the same tag.
    ``furniture`` flags boilerplate. ``numbered`` flags an unlabeled layout element that differs from
    its siblings only by position.
    """

    tag: str
    label: str
    parent: Element | None
    position: int
    first: int
    furniture: bool
    end: int = 0
    role: int = 0
    numbered: bool = False


class Block(NamedTuple):
    """A run of text with character references decoded and whitespace collapsed.

    ``unlinked`` is the number of characters outside links, or 0 if they are at most a third of it.
    """

    element: Element
    position: int
    text: str
    unlinked: int

    @property
    def token(self) -> int:
        return hash_int64(self.text, self.element.role + 1)


class Page(NamedTuple):
    """Elements and blocks in document order. The first element is the document root."""

    elements: list[Element]
    blocks: list[Block]


def hash_int64(text: str, seed: int = 0) -> int:
    """Return a non-negative hash that fits in a signed 64-bit column."""
    return xxhash.xxh3_64_intdigest(text.encode(), seed) >> 1


def parse_page(html: str) -> Page:
    """Parse HTML, skipping scripts, styles, comments and the title.

    Unclosed elements are closed with their parent.
    """
    parser = _PageParser()
    parts = _MARKUP_RE.split(html.removeprefix("\N{BYTE ORDER MARK}"))
    parser.text(parts[0])
    for closing, tag, attributes, text in zip(
        parts[2::5], parts[3::5], parts[4::5], parts[5::5]
    ):
        if closing:
            parser.close(tag.lower())
        elif tag:
            parser.open(tag.lower(), attributes)
        if text:
            parser.text(text)
    page = parser.finish()
    _unflag_article_wrappers(page)
    _assign_roles(page.elements)
    return page


class _PageParser:
    def __init__(self) -> None:
        self._current = Element("", "", None, 0, 0, False)
        self._page = Page([self._current], [])
        self._open_tags = Counter()
        self._open_blocks = [""]
        self._pieces = []
        self._linked = 0
        self._in_link = False

    def text(self, fragment: str) -> None:
        self._pieces.append(unescape(fragment))
        if self._in_link:
            self._linked += len(self._pieces[-1].strip()) + _SEPARATOR_LENGTH

    def open(self, tag: str, attributes: str) -> None:
        if tag == "a":
            self._in_link = "href" in attributes.lower()
        elif tag in ("br", "hr"):
            self._pieces.append(" ")
        elif tag not in _IGNORED_TAGS:
            label, is_boilerplate = self._describe(tag, attributes)
            if tag in _BLOCK_TAGS:
                while self._current.tag == "p" or self._open_blocks[
                    -1
                ] in _IMPLICITLY_CLOSED_TAGS.get(tag, ()):
                    self._leave()
                self._enter(tag, label, is_boilerplate)
            elif (is_boilerplate or self._open_tags[tag]) and not attributes.endswith(
                "/"
            ):
                self._enter(tag, label, is_boilerplate)

    def close(self, tag: str) -> None:
        if tag in HEADING_TAGS and self._open_blocks[-1] in HEADING_TAGS:
            tag = self._open_blocks[-1]
        if tag == "a":
            self._in_link = False
        elif depth := self._open_tags[tag]:
            while self._open_tags[tag] == depth:
                self._leave()
        elif tag in ("p", "br"):
            self._pieces.append(" ")

    def finish(self) -> Page:
        while self._current is not None:
            self._leave()
        return self._page

    def _describe(self, tag: str, attributes: str) -> tuple[str, bool]:
        """Return a label from the first class, id or role, and whether the element is boilerplate."""
        label, signals = "", {tag} & _BOILERPLATE_TAGS
        if attributes:
            attrs = {
                key.lower(): "".join(value)
                for key, *value in _ATTRIBUTE_RE.findall(attributes)
            }
            if tag in HEADING_TAGS:
                attrs.pop(
                    "id", None
                )  # Heading ids are anchors generated from the heading text.
            names = " ".join(attrs.get(name, "") for name in ("class", "id", "role"))
            label = "".join(_WORD_RE.findall("".join(names.split()[:1])))
            # Inside <pre>, classes such as "comment" are only syntax highlighting.
            if not self._open_tags["pre"]:
                words = map(
                    str.lower, _WORD_RE.findall(_CONTENT_DESCRIPTOR_RE.sub("", names))
                )
                signals |= {
                    _BOILERPLATE_NAMES[word]
                    for word in words
                    if word in _BOILERPLATE_NAMES
                }
            signals |= _BOILERPLATE_ROLES.intersection(
                attrs.get("role", "").lower().split()
            )
            if "hidden" in attrs or _HIDDEN_STYLE_RE.search(attrs.get("style", "")):
                signals.add("hidden")
        if signals and any(
            self._open_tags[ancestor] for ancestor in ("article", "main", "thead")
        ):
            signals.discard("header")
        return label, bool(signals)

    def _enter(self, tag: str, label: str, is_boilerplate: bool) -> None:
        self._end_block()
        elements, blocks = self._page
        position = len(elements) + len(blocks)
        self._current = Element(
            tag, label, self._current, position, len(blocks), is_boilerplate
        )
        elements.append(self._current)
        self._open_tags[tag] += 1
        if tag in _BLOCK_TAGS:
            self._open_blocks.append(tag)

    def _leave(self) -> None:
        self._end_block()
        self._current.end = len(self._page.blocks)
        self._open_tags[self._current.tag] -= 1
        if self._current.tag in _BLOCK_TAGS:
            self._open_blocks.pop()
        self._current, self._in_link = self._current.parent, False

    def _end_block(self) -> None:
        if self._pieces:
            elements, blocks = self._page
            if text := " ".join("".join(self._pieces).split()):
                unlinked = (
                    len(text) - self._linked if 3 * self._linked < 2 * len(text) else 0
                )
                blocks.append(
                    Block(self._current, len(elements) + len(blocks), text, unlinked)
                )
            self._pieces, self._linked = [], 0


def _unflag_article_wrappers(page: Page) -> None:
    """Clear the boilerplate flag on elements that wrap the article, regardless of their markup.

    Wrappers are ``<main>``, an ``<article>`` with a headline, any other element except ``<header>``
    that contains a headline and most of the page's non-link text, and all of their ancestors.
    """
    text_prefix_sums = list(
        accumulate((block.unlinked for block in page.blocks), initial=0)
    )
    with_headline, wrappers = set(), set()
    for element in reversed(page.elements[1:]):
        position, tag = element.position, element.tag
        if tag == "h1" or position in with_headline:
            with_headline.add(element.parent.position)
        has_most_text = (
            2 * (text_prefix_sums[element.end] - text_prefix_sums[element.first])
            > text_prefix_sums[-1]
        )
        is_article = position in with_headline and (
            tag == "article" or has_most_text and tag != "header"
        )
        if position in wrappers or tag == "main" or is_article:
            element.furniture = False
            wrappers.add(element.parent.position)


def _assign_roles(elements: list[Element]) -> None:
    """Hash each element's DOM path and propagate the boilerplate flag from parents to children."""
    unlabeled = (
        node
        for node in elements
        if node.tag in ("div", "table", "tr", "td") and not node.label
    )
    sibling_counts = Counter((node.parent.position, node.tag) for node in unlabeled)
    ordinals = Counter()
    for element in elements[1:]:
        segment = f"{element.tag}.{element.label}"
        key = (element.parent.position, element.tag)
        if not element.label and sibling_counts.get(key, 0) > 1:
            ordinals[key] += 1
            segment, element.numbered = (
                f"{segment} {ordinals[key]} of {sibling_counts[key]}",
                True,
            )
        element.role = hash_int64(segment, element.parent.role)
        element.furniture |= element.parent.furniture
