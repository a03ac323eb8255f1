"""Parse a web page into an outline of layout elements and the text blocks inside each.

Paragraphs, headings and inline markup are not outline elements. Their text belongs to the
enclosing layout element, so that an article is classified as a whole.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html import unescape
from typing import NamedTuple

import xxhash

from tripyard.llm.memo import Memo

# HTML tag categories.
_NON_TEXT_TAGS = (
    "script style title textarea noscript template iframe svg select button".split()
)
_PROSE_TAGS = set(
    "address blockquote caption dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre tr".split()
)
_LAYOUT_TAGS = set("center details div dl figure ol section table td th ul".split())
_CONTENT_TAGS = {"article", "main"}
_BOILERPLATE_TAGS = {"aside", "dialog", "footer", "form", "header", "menu", "nav"}
_BLOCK_TAGS = _PROSE_TAGS | _LAYOUT_TAGS | _CONTENT_TAGS | _BOILERPLATE_TAGS
# Open elements that each start tag implicitly closes; any block tag also closes a paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Class, id and role names that mark the boilerplate around an article.
_BOILERPLATE_NAME_RE = re.compile(
    r"(?:(?:site|page|main|top|bottom|left|right|post|user|reader)[-_])?"
    r"(?:ads?|advert\w*|banner|breadcrumbs?|comments?|complementary|contentinfo|cookies?|footer"
    r"|header|menu|nav|navbar|navigation|newsletter|notice|popup|promo|related|share|sidebar"
    r"|social|sponsor\w*)(?:[-_].*)?"
)
_ATTRIBUTES_PATTERN = r"""(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>=]++|=)*+"""
_MARKUP_RE = re.compile(
    rf"<(?:!--.*?(?:-->|\Z)|[!?][^>]*+>?"
    rf"|({'|'.join(_NON_TEXT_TAGS)})(?=[\s>]){_ATTRIBUTES_PATTERN}(?<!/)>.*?(?:</\1\s*>|\Z)"
    rf"|(/?)([a-z][^\s/>]*+)({_ATTRIBUTES_PATTERN})>?)",
    re.IGNORECASE | re.DOTALL,
)
_NAME_ATTRIBUTE_RE = re.compile(
    r"""(?<![\w-])(?:class|id|role)\s*+=\s*+(?:"([^"]*)|'([^']*)|(\S+))""", re.I
)


@dataclass(eq=False, slots=True)
class Element:
    """A layout element. Corresponding elements across a site's pages share the same ``node`` ID."""

    node: int
    label: str = ""
    parent: Element | None = None
    is_content: bool = False
    is_furniture: bool = False
    texts: list[str] = field(default_factory=list)
    labels_below: dict[str, int] = field(default_factory=dict)


class Outline(NamedTuple):
    """A page's elements, parents before children, and its text blocks in document order."""

    elements: list[Element]
    blocks: list[tuple[Element, str]]


def node_id(parent_id: int, name: str) -> int:
    """Return a non-negative 64-bit ID for a node in a site's tree."""
    return xxhash.xxh3_64_intdigest(name.encode(), parent_id) >> 1


class OutlineParser:
    """Linear-time HTML parser that tolerates unclosed and unmatched tags."""

    def __init__(self) -> None:
        self._names = Memo(_parse_element_names)

    def read(self, host: str, html: str) -> Outline:
        """Parse a page into an outline, decoding HTML entities and collapsing whitespace."""
        self._outline = Outline([Element(node_id(0, host))], [])
        self._open = [("", self._outline.elements[0])]
        self._open_counts = dict.fromkeys(_BLOCK_TAGS, 0)
        parts = _MARKUP_RE.split(html)
        self._pending = [parts[0]]
        for closing, tag, attributes, text in zip(*(parts[n::5] for n in (2, 3, 4, 5))):
            tag = tag and tag.lower()
            if tag in _BLOCK_TAGS:
                self._end_block()
                if closing:
                    self._close(tag)
                else:
                    self._start(tag, attributes)
            elif tag == "hr":
                self._end_block()
            elif tag == "br":
                self._pending.append(" ")
            if text:
                self._pending.append(text)
        self._end_block()
        return self._outline

    def _end_block(self) -> None:
        if self._pending and (
            text := " ".join("".join(map(unescape, self._pending)).split())
        ):
            element = self._open[-1][1]
            element.texts.append(text)
            self._outline.blocks.append((element, text))
        self._pending.clear()

    def _start(self, tag: str, attributes: str) -> None:
        while (
            open_tag := self._open[-1][0]
        ) == "p" or open_tag in _IMPLIED_END_TAGS.get(tag, ()):
            self._close(open_tag)
        element = self._open[-1][1]
        names, has_boilerplate_name = self._names[attributes]
        is_plain = tag in _PROSE_TAGS or (
            tag in _LAYOUT_TAGS and element.is_content and not names
        )
        if has_boilerplate_name or not is_plain:
            element = self._child(element, tag, names, has_boilerplate_name)
        self._open.append((tag, element))
        self._open_counts[tag] += 1

    def _child(
        self, parent: Element, tag: str, names: str, has_boilerplate_name: bool
    ) -> Element:
        label = f"{tag} {names}"
        ordinal = parent.labels_below[label] = parent.labels_below.get(label, 0) + 1
        # A header inside an article holds its title, so it is not boilerplate.
        is_title = parent.is_content and "header" in label
        is_boilerplate = not is_title and (
            has_boilerplate_name or tag in _BOILERPLATE_TAGS
        )
        child = Element(
            node_id(parent.node, f"{label} {ordinal}"),
            label,
            parent,
            is_content=parent.is_content or tag in _CONTENT_TAGS,
            is_furniture=parent.is_furniture or is_boilerplate,
        )
        self._outline.elements.append(child)
        return child

    def _close(self, tag: str) -> None:
        closed_tag = None
        while self._open_counts[tag] and closed_tag != tag:
            closed_tag, _ = self._open.pop()
            self._open_counts[closed_tag] -= 1


def _parse_element_names(attributes: str) -> tuple[str, bool]:
    """Return the class, id and role names without digits, and whether any marks boilerplate."""
    values = " ".join(
        "".join(groups) for groups in _NAME_ATTRIBUTE_RE.findall(attributes)
    )
    names = sorted(set(re.sub(r"\d+", "", values.lower()).split()))
    return " ".join(names), any(map(_BOILERPLATE_NAME_RE.fullmatch, names))
