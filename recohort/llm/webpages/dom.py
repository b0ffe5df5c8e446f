"""Lenient HTML parsing into trees of block elements with text blocks as leaves."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable
from html import unescape
from typing import NamedTuple

import numpy as np

TEXT_TAG = "#text"
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Elements that delimit a text block.
_BLOCK_TAGS = HEADING_TAGS | frozenset(
    """address article aside blockquote caption center dd details dialog dir div dl dt fieldset
    figcaption figure footer form header hgroup legend li main menu nav ol p pre search section
    summary table tbody td tfoot th thead tr ul""".split()
)
# Elements that have no end tag.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements that contain code, controls or fallback content rather than body text.
_IGNORED_TAGS = frozenset(
    """audio button canvas datalist iframe noembed noframes noscript object script select style svg
    template textarea title video""".split()
)
# Open elements that each start tag implicitly closes. Every block also closes an open paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    **dict.fromkeys(["p", *HEADING_TAGS], HEADING_TAGS),
}
_MARKUP_PATTERN = re.compile(
    r"""<!(?=--).*?(?:-->|\Z)
    | <(script|style|textarea)(?=[\s/>]).*?(?:</\1[^>]*>?|\Z)
    | <(?P<closes>/?)(?P<tag>[a-z][^\s/>]*)(?P<rest>(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>?
    | <[!?/][^>]*>?""",
    re.VERBOSE | re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
# References with thousands of digits would exceed Python's integer string conversion limit.
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#\d{99,};?")
_NAME_ATTRIBUTES = ("class", "id", "role", "itemprop")
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


class Node:
    """An element, or a block of ``text``. ``names`` holds its classes, id and role."""

    text, link_chars, index, last = "", 0, None, None

    def __init__(self, tag: str, names: str, parent: Node | None) -> None:
        self.tag = tag
        self.names = names
        self.parent = parent


class _OpenElement(NamedTuple):
    tag: str
    block: Node
    in_link: bool
    unread: bool
    inline_names: str


def _extract_names(attributes: dict[str, str]) -> str:
    names = [
        attributes[name].strip("'\"") for name in _NAME_ATTRIBUTES if name in attributes
    ]
    if "hidden" in attributes or _HIDDEN_STYLE_PATTERN.search(
        attributes.get("style", "")
    ):
        names.append("hidden")
    return " ".join(names)


class _TreeBuilder:
    """Collects a page's ``title`` and the ``nodes`` that contain text, in document order."""

    def __init__(self) -> None:
        root = Node("html", "", None)
        root.index = 0
        self.title, self.nodes = "", [root]
        self._open = [_OpenElement("", root, False, False, "")]
        self._depths = defaultdict(list)
        self._pieces: list[tuple[str, _OpenElement]] = []
        self._after_break = False

    def start_tag(self, tag: str, attrs: dict[str, str]) -> None:
        if tag == "hr" or tag == "br" and self._after_break:
            self.end_block()
        elif tag == "br":
            self.add_text(" ")
            self._after_break = True
        elif tag in _BLOCK_TAGS and not self._open[-1].unread:
            self.end_block()
            while (
                current := self._open[-1].block.tag
            ) == "p" or current in _IMPLIED_END_TAGS.get(tag, ()):
                self._close(current)
            parent = self._open[-1]
            self._push(
                _OpenElement(
                    tag,
                    Node(tag, _extract_names(attrs), parent.block),
                    parent.in_link,
                    False,
                    "",
                )
            )
        elif tag not in _VOID_TAGS and tag not in ("html", "head", "body"):
            parent = self._open[-1]
            names = "label" if tag == "label" else _extract_names(attrs)
            in_link = "href" in attrs if tag == "a" else parent.in_link
            is_ignored = parent.unread or tag in _IGNORED_TAGS
            self._push(
                _OpenElement(
                    tag, parent.block, in_link, is_ignored, parent.inline_names or names
                )
            )

    def end_tag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS and not self._open[-1].unread:
            self.end_block()
        depths = self._depths[tag]
        # An inline element's end tag does not close a block that was opened inside it.
        if depths and (
            tag in _BLOCK_TAGS or self._open[depths[-1]].block is self._open[-1].block
        ):
            self._close(tag)

    def add_text(self, data: str) -> None:
        element = self._open[-1]
        if "&" in data:
            data = unescape(
                _OVERLONG_CHARREF_PATTERN.sub("\N{REPLACEMENT CHARACTER}", data)
            )
        if not element.unread:
            self._pieces.append((data, element))
            self._after_break = self._after_break and data.isspace()
        elif element.tag == "title" and not self.title:
            self.title = " ".join(data.split())

    def end_block(self) -> None:
        fragments, self._pieces, self._after_break = self._pieces, [], False
        non_blank = [(data, element) for data, element in fragments if data.strip()]
        if not non_blank:
            return
        names = {element.inline_names for _, element in non_blank}
        leaf = Node(
            TEXT_TAG, names.pop() if len(names) == 1 else "", non_blank[0][1].block
        )
        leaf.text = " ".join("".join(data for data, _ in fragments).split())
        link_chars = sum(
            len(data.strip()) for data, element in non_blank if element.in_link
        )
        leaf.link_chars = min(link_chars, len(leaf.text))

        new_nodes = [leaf]
        while new_nodes[-1].parent.index is None:
            new_nodes.append(new_nodes[-1].parent)
        for node in reversed(new_nodes):
            node.index = len(self.nodes)
            self.nodes.append(node)

    def _push(self, element: _OpenElement) -> None:
        self._depths[element.tag].append(len(self._open))
        self._open.append(element)

    def _close(self, tag: str) -> None:
        depth = self._depths[tag][-1]
        while len(self._open) > depth:
            self._depths[self._open.pop().tag].pop()


def _parse_html(html: str) -> tuple[str, list[Node]]:
    builder = _TreeBuilder()
    offset = int(html.startswith("\N{BYTE ORDER MARK}"))
    for markup in _MARKUP_PATTERN.finditer(html):
        if markup.start() > offset:
            builder.add_text(html[offset : markup.start()])
        offset = markup.end()
        closing_slash, tag, raw_attrs = markup.group("closes", "tag", "rest")
        if tag and not closing_slash:
            attributes = {
                name.lower(): value
                for name, value in _ATTRIBUTE_PATTERN.findall(raw_attrs)
            }
            builder.start_tag(tag.lower(), attributes)
        if tag and (
            closing_slash or raw_attrs.endswith("/") and tag.lower() in _IGNORED_TAGS
        ):
            builder.end_tag(tag.lower())
    builder.add_text(html[offset:])
    builder.end_block()
    for node in reversed(builder.nodes):
        node.last = node.last or node.index
        if node.parent:
            node.parent.last = node.parent.last or node.last
    return builder.title, builder.nodes


class Forest:
    """The DOM trees of a batch of pages, with all nodes indexed in document order.

    Each array has one entry per node: its ``page``, its ``parent`` (-1 for a root), its ``root``,
    and ``end``, the exclusive end index of its subtree.
    """

    def __init__(self, pages: Iterable[str]) -> None:
        self.titles, trees = zip(*map(_parse_html, pages))
        self.nodes = [node for tree in trees for node in tree]
        sizes = [len(tree) for tree in trees]
        self.roots = np.cumsum([0, *sizes[:-1]])
        self.page = np.repeat(np.arange(len(trees)), sizes)
        self.root = self.roots[self.page]
        self.end = self.root + self.each(lambda node: node.last + 1)
        self.parent = self.root + self.each(
            lambda node: node.parent.index if node.parent else 0
        )
        self.parent[self.roots] = -1
        self.is_text = self.each(lambda node: node.tag == TEXT_TAG)
        self.depth = self.above(np.ones(len(self.nodes), int))

    def each(self, func) -> np.ndarray:
        return np.array([func(node) for node in self.nodes])

    def below(self, counts: np.ndarray) -> np.ndarray:
        """Sum ``counts`` over each node's subtree."""
        prefix_sums = np.append(0, np.cumsum(counts))
        return prefix_sums[self.end] - prefix_sums[:-1]

    def above(self, counts: np.ndarray) -> np.ndarray:
        """Sum ``counts`` over each node and its ancestors."""
        deltas = np.append(counts, 0)
        np.subtract.at(deltas, self.end, counts)
        return np.cumsum(deltas[:-1])

    def largest_child(self, counts: np.ndarray) -> np.ndarray:
        child_max = np.zeros(len(counts) + 1, int)
        np.maximum.at(child_max, self.parent, counts)
        return child_max[:-1]

    def best_of_page(self, scores: np.ndarray) -> np.ndarray:
        """Return a mask of each page's first top-scoring node, if its score is positive."""
        is_max = (scores > 0) & (
            scores == np.maximum.reduceat(scores, self.roots)[self.page]
        )
        preceding_maxima = np.cumsum(is_max) - is_max
        return is_max & (preceding_maxima == preceding_maxima[self.root])

    def levels(self) -> list[np.ndarray]:
        """Return node indices grouped by depth, starting with the roots."""
        by_depth = np.argsort(self.depth, kind="stable")
        return np.split(by_depth, np.flatnonzero(np.diff(self.depth[by_depth])) + 1)
