"""Parse a batch of web pages into DOM trees, stored as flat arrays of elements and visible text."""

import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass
from html import unescape

import numpy as np

TEXT_TAG = "#text"

# HTML tags grouped by parsing and rendering behaviour. All other tags are treated as block-level.
INLINE_TAGS = frozenset(
    """a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q
    rp rt ruby s samp small span strike strong sub sup time tt u var wbr""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
_SKIPPED_TAGS = frozenset(
    "audio button canvas datalist object option select svg template video".split()
)
_IMPLIED_TAGS = frozenset(["html", "head", "body"])
# Maps a start tag to the open elements it implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

_MARKUP_PATTERN = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?"""
    r"|!--(?:-?>|.*?(?:--!?>|\Z))|[!?/][^>]*>?)",
    re.DOTALL,
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*>?", re.IGNORECASE)
    for tag in _RAW_TEXT_TAGS
}
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Eight digits identify a code point or prove it out of range. int() rejects thousands of digits.
_LONG_CHARREF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_RELEVANT_ATTRIBUTE_PATTERN = re.compile(
    "class|id|role|itemprop|style|hidden|data-label", re.IGNORECASE
)


@dataclass(frozen=True)
class NodeKind:
    """A node's tag, `names` (class, id, role and itemprop), `data-label` and visibility."""

    tag: str
    names: str = ""
    label: str = ""
    hidden: bool = False


@dataclass(frozen=True)
class DomForest:
    """DOM nodes in document order. Each page starts with a root node that is its own parent.

    `kind` is each node's index into `kinds`. `leaves` holds the text node indices, and `texts`
    holds their decoded text, with a leading space at the start of each block.
    """

    parent: np.ndarray
    page: np.ndarray
    levels: list[np.ndarray]
    kind: np.ndarray
    kinds: list[NodeKind]
    leaves: np.ndarray
    texts: list[str]

    def sum_upward(self, values: np.ndarray) -> np.ndarray:
        """Sum `values` over each node's subtree, including the node itself."""
        totals = values.astype(np.int64)
        for level in reversed(self.levels[1:]):
            np.add.at(totals, self.parent[level], totals[level])
        return totals

    def inherit(self, values: np.ndarray) -> np.ndarray:
        """Replace each zero with the nearest non-zero ancestor value, if there is one."""
        values = values.astype(np.int64)
        for level in self.levels[1:]:
            values[level] = np.where(
                values[level], values[level], values[self.parent[level]]
            )
        return values


def parse_pages(pages: Iterable[str]) -> DomForest:
    """Parse HTML with browser-like error recovery, skipping scripts, styles and hidden content."""
    parser = _PageParser()
    for page in pages:
        parser.read(page)
    parent, depth, kind = np.array(parser.nodes, np.int64).reshape(-1, 3).T
    order = np.argsort(depth, kind="stable")
    levels = np.split(order, np.cumsum(np.bincount(depth))[:-1])
    page = np.cumsum(depth == 0) - 1
    leaves = np.flatnonzero(kind == 0)
    return DomForest(
        parent, page, levels, kind, list(parser.kinds), leaves, parser.texts
    )


def _parse_node_kind(tag: str, attributes: str) -> NodeKind:
    attrs = {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    names = " ".join(
        attrs[name] for name in ("class", "id", "role", "itemprop") if name in attrs
    )
    hidden = (
        tag in _SKIPPED_TAGS
        or "hidden" in attrs
        or _HIDDEN_STYLE_PATTERN.search(attrs.get("style", ""))
    )
    return NodeKind(
        tag, re.sub("[0-9]+", "", names), attrs.get("data-label", ""), bool(hidden)
    )


class _PageParser:
    def __init__(self):
        self.nodes: list[tuple[int, int, int]] = []
        self.texts: list[str] = []
        self.kinds = {NodeKind(TEXT_TAG): 0, NodeKind("body"): 1}
        self._known: dict[tuple[str, str], tuple[int, bool]] = {}

    def read(self, page: str) -> None:
        # Stack of open elements: (tag, node index, hidden flag, depth of the enclosing block).
        self._open = [("body", len(self.nodes), False, 0)]
        self._open_tags, self._spaced = Counter(), True
        self.nodes.append((len(self.nodes), 0, 1))
        page, position = _LONG_CHARREF_PATTERN.sub(r"&#\1", page), 0
        while match := _MARKUP_PATTERN.search(page, position):
            if match.start() > position:
                self._text(page[position : match.start()])
            closing, tag, attributes = match.groups()
            position, tag = match.end(), tag and tag.lower()
            if not tag or tag in _IMPLIED_TAGS:
                continue
            if closing:
                self._end(tag)
            elif tag in _RAW_TEXT_TAGS:
                end_match = _RAW_TEXT_END_PATTERNS[tag].search(page, position)
                position = end_match.end() if end_match else len(page)
            else:
                self._start(tag, attributes)
        self._text(page[position:])

    def _text(self, raw_text: str) -> None:
        _, parent, hidden, _ = self._open[-1]
        text = "" if hidden else unescape(raw_text)
        if text.isspace():
            self._spaced = True
        elif text:
            self.nodes.append((parent, len(self._open), 0))
            self.texts.append(" " + text if self._spaced else text)
            self._spaced = False

    def _flows(self, tag: str) -> bool:
        """Return whether the tag is treated as inline, so it does not split a text block."""
        return tag in INLINE_TAGS or tag in _SKIPPED_TAGS or self._open_tags["svg"] > 0

    def _start(self, tag: str, attributes: str) -> None:
        inline = self._flows(tag)
        if not inline:
            self._spaced = True
        if tag in _VOID_TAGS or tag in _SKIPPED_TAGS and attributes.endswith("/"):
            return
        while not inline:
            block_depth = self._open[-1][3]
            if self._open[block_depth][0] != "p" and self._open[block_depth][
                0
            ] not in _IMPLIED_END_TAGS.get(tag, ()):
                break
            self._close_to(block_depth)
        key = tag, (
            attributes
            if attributes and _RELEVANT_ATTRIBUTE_PATTERN.search(attributes)
            else ""
        )
        if key not in self._known:
            kind = _parse_node_kind(*key)
            self._known[key] = self.kinds.setdefault(kind, len(self.kinds)), kind.hidden
        (kind_idx, hidden), (_, parent, parent_hidden, block_depth) = (
            self._known[key],
            self._open[-1],
        )
        depth = len(self._open)
        self._open.append(
            (
                tag,
                len(self.nodes),
                hidden or parent_hidden,
                block_depth if inline else depth,
            )
        )
        self._open_tags[tag] += 1
        self.nodes.append((parent, depth, kind_idx))

    def _end(self, tag: str) -> None:
        if not self._flows(tag):
            self._spaced = True
        if self._open_tags[tag]:
            depth = len(self._open) - 1
            while self._open[depth][0] != tag:
                depth -= 1
            self._spaced |= self._open[-1][3] > depth and not self._open[depth][2]
            self._close_to(depth)

    def _close_to(self, depth: int) -> None:
        while len(self._open) > depth:
            self._open_tags[self._open.pop()[0]] -= 1
