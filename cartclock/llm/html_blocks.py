"""Segment a web page into leaf blocks: runs of text uninterrupted by block-level tags."""

import html
import re
from collections import Counter
from dataclasses import dataclass, field
from typing import NamedTuple

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# The HTML elements that start a new block of text.
_BLOCK_TAGS = HEADING_TAGS | frozenset(
    """address article aside blockquote button caption center dd details dialog div dl dt fieldset figcaption figure
    footer form header hgroup hr label legend li main menu nav ol option p pre section select summary table td th
    tr ul""".split()
)
# The open elements that each start tag implicitly closes, in addition to <p>.
_IMPLICITLY_CLOSED_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "option": {"option"},
} | dict.fromkeys(HEADING_TAGS, HEADING_TAGS)

# Matches all but page text. Each alternative may stop at end of input, so malformed pages also parse in linear time.
_ATTRIBUTES_PATTERN = r"""(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>=]++|=)*+"""
_MARKUP_RE = re.compile(
    rf"""<(?:
        !--(?:-?>|.*?(?:--!?>|\Z))
      | (?P<opaque>script|style|title|textarea|noscript|template|iframe|svg)(?![\w-]){_ATTRIBUTES_PATTERN}(?<!/)>
        (?P<content>.*?)(?:</(?P=opaque)(?![\w-])[^>]*+>?|\Z)
      | (?P<slash>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>{_ATTRIBUTES_PATTERN})>?
      | [!?/][^>]*+>?
    )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
# An out-of-range decimal character reference may exceed Python's digit limit for int conversion.
_OVERLONG_CHAR_REF_RE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


@dataclass(eq=False)
class Element:
    """A block-level element containing the page's blocks from index ``first`` (inclusive) to ``stop`` (exclusive)."""

    tag: str
    attributes: str
    parent: "Element | None"
    first: int
    stop: int = 0

    def holds(self, other: "Element") -> bool:
        """Return whether this element contains all blocks of ``other``."""
        return self.first <= other.first and other.stop <= self.stop


class Block(NamedTuple):
    """A block's decoded and trimmed text, its link density, and its innermost enclosing element."""

    text: str
    link_share: float
    element: Element


@dataclass
class Page:
    """A page's title, its elements in document order (root first), and its blocks."""

    title: str = ""
    elements: list[Element] = field(
        default_factory=lambda: [Element("body", "", None, 0)]
    )
    blocks: list[Block] = field(default_factory=list)


def parse_page(source: str) -> Page:
    """Parse any text as HTML. Unmatched end tags are ignored and missing ones inferred, much as browsers do."""
    builder, position = _PageBuilder(), 0
    for match in _MARKUP_RE.finditer(source):
        if match.start() > position:
            builder.add_text(source[position : match.start()])
        position = match.end()
        opaque_tag, content, slash, tag, attributes = match.groups()
        if slash:
            builder.end_tag(tag.lower())
        elif tag:
            builder.start_tag(tag.lower(), attributes)
        elif opaque_tag and opaque_tag.lower() == "title" and not builder.page.title:
            builder.page.title = _normalize_text(content)
    builder.add_text(source[position:])
    return builder.finish()


def _normalize_text(raw_text: str) -> str:
    if "&#" in raw_text:
        raw_text = _OVERLONG_CHAR_REF_RE.sub(r"&#\1", raw_text)
    return " ".join(html.unescape(raw_text).split())


class _PageBuilder:
    def __init__(self) -> None:
        self.page = Page()
        self._current = self.page.elements[0]
        self._open_tags: Counter[str] = Counter()
        self._parts: list[str] = []
        self._link_length = 0
        self._link_owner: Element | None = None

    def add_text(self, text: str) -> None:
        self._parts.append(text)
        if self._link_owner:
            self._link_length += len(text.strip())

    def start_tag(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
            while (
                self._current.tag == "p"
                or self._current.tag in _IMPLICITLY_CLOSED_TAGS.get(tag, ())
            ):
                self._close()
            if tag != "hr":
                self._current = Element(
                    tag, attributes, self._current, len(self.page.blocks)
                )
                self.page.elements.append(self._current)
                self._open_tags[tag] += 1
        elif tag == "a":
            self._link_owner = self._current if "href" in attributes.lower() else None
        elif tag == "br":
            self._parts.append(" ")

    def end_tag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
            if self._open_tags[tag]:
                while self._close() != tag:
                    continue
        elif tag == "a":
            self._link_owner = None
        elif tag == "br":
            self._parts.append(" ")

    def finish(self) -> Page:
        self._end_block()
        while self._current:
            self._close()
        return self.page

    def _close(self) -> str:
        closed, self._current = self._current, self._current.parent
        closed.stop = len(self.page.blocks)
        self._open_tags[closed.tag] -= 1
        if self._link_owner is closed:
            self._link_owner = None
        return closed.tag

    def _end_block(self) -> None:
        if self._parts:
            if text := _normalize_text("".join(self._parts)):
                self.page.blocks.append(
                    Block(text, min(1.0, self._link_length / len(text)), self._current)
                )
            self._parts, self._link_length = [], 0
