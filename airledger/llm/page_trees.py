"""Parse web pages into a forest of block elements, text blocks and inline spans, with features for each node."""

import html
import re
import zlib
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

N_FEATURES = 2**16
LABEL_ATTRIBUTE = "data-main"

# HTML element categories: not rendered as text; void or implicit in every page; inline.
_NON_RENDERED_TAGS = "script style title textarea template noscript iframe".split()
_IGNORED_TAGS = frozenset(
    "area base col embed hr input link meta param track html head body".split()
)
_INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr picture q rp rt ruby s samp small "
    "source span strike strong sub sup time tt u var wbr".split()
)
_VOID_INLINE_TAGS = frozenset("img source wbr".split())
# Open elements that each start tag implicitly closes. Any block tag except a control also closes an open paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS |= {"tr": {"td", "th", "tr"}, "option": {"option"}}
_CONTROL_TAGS = frozenset("button label select svg".split())

_ATTRIBUTES_PATTERN = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP_RE = re.compile(
    rf"<(?:!--.*?(?:-->|\Z)|({'|'.join(_NON_RENDERED_TAGS)})(?=[\s/>]){_ATTRIBUTES_PATTERN}.*?(?:</\1\s*>|\Z)"
    rf"|(/?)([a-z][^\s/>]*+)({_ATTRIBUTES_PATTERN})(?:>|\Z)|[!?/][^>]*+(?:>|\Z))",
    re.DOTALL | re.IGNORECASE,
)
_NAME_ATTRIBUTE_RE = re.compile(
    r"""\b(?:class|id|role|itemprop)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.IGNORECASE
)
_HIDDEN_RE = re.compile(
    r"""(?:^|\s)hidden(?:[\s=/]|$)|aria-hidden\s*=\s*["']?true|display\s*:\s*none""",
    re.IGNORECASE,
)
_BODY_LABEL_RE = re.compile(rf"<body\s++({LABEL_ATTRIBUTE}\s*=\s*\S\S?)")
_LABEL_RE = re.compile(rf"""{LABEL_ATTRIBUTE}\s*=\s*["']?([01])""")
_NAME_WORD_RE = re.compile(r"[A-Z]?[a-z]{2,}|[A-Z]{2,}")
_TEXT, _SPAN = "#text", "#span"


@dataclass(frozen=True)
class Forest:
    """Nodes in document order. A root's ``parent`` is -1, and only text blocks have text, with whitespace preserved.

    An inline element that is hidden or has a class, id, role or itemprop is a child of its text block, and
    ``spans`` holds its offsets within that block. ``levels`` lists the nodes at each depth. ``wrappers`` flags
    nodes that have no siblings and repeat their parent's tag and attributes. ``feature_nodes`` and
    ``features`` are parallel arrays of node and feature indices.
    """

    parent: np.ndarray
    page: np.ndarray
    texts: list[str]
    spans: dict[int, tuple[int, int]]
    labels: np.ndarray
    levels: list[np.ndarray]
    wrappers: np.ndarray
    feature_nodes: np.ndarray
    features: np.ndarray


class _TextBlock:
    """Accumulates a text block and its inline element spans. Unclosed elements extend to the end of the block."""

    def __init__(self):
        self.pieces = []
        self.size = 0
        self.linked = 0
        self.open = {}
        self.spans = []

    def add(self, text: str, in_link: bool = False) -> None:
        self.pieces.append(text)
        self.size += len(text)
        self.linked += in_link * len(text)

    def mark(self, tag: str, attributes: str, is_end_tag: bool) -> None:
        if is_end_tag:
            if self.open.get(tag):
                self.open[tag].pop()[-1] = self.size
        elif tag not in _VOID_INLINE_TAGS and not attributes.endswith((" /", '"/')):
            self.spans.append([f"{tag} {attributes}", self.size, None])
            self.open.setdefault(tag, []).append(self.spans[-1])

    def nodes(self, depth: int) -> Iterator[tuple]:
        text = "".join(self.pieces)
        if n_chars := len(" ".join(text.split())):
            yield depth, _TEXT, "", text, n_chars, min(self.linked, n_chars), None
            for markup, start, end in self.spans:
                if start != end and (
                    _NAME_ATTRIBUTE_RE.search(markup) or _HIDDEN_RE.search(markup)
                ):
                    yield depth + 1, _SPAN, markup, "", 0, 0, (
                        start,
                        self.size if end is None else end,
                    )


def _iter_nodes(page: str) -> Iterator[tuple]:
    """Yield ``(depth, tag, attributes, text, n_chars, n_link_chars, span)`` for each node in pre-order.

    Malformed HTML is repaired during parsing.
    """
    yield 0, "#root", "", "", 0, 0, None
    yield 1, "body", next(iter(_BODY_LABEL_RE.findall(page)), ""), "", 0, 0, None
    stack = []
    open_counts = Counter()
    block = _TextBlock()
    in_link = False
    offset = 0
    for match in [*_MARKUP_RE.finditer(page), None]:
        if text := page[offset : match.start()] if match else page[offset:]:
            block.add(html.unescape(text), in_link)
        offset, closing_slash, tag, attributes = (
            (match.end(), *match.group(2, 3, 4)) if match else (0, "/", "#root", "")
        )
        tag = tag and tag.lower()
        if tag == "br":
            block.add(" ")
        elif tag in _INLINE_TAGS:
            in_link = not closing_slash if tag == "a" else in_link
            block.mark(tag, attributes, bool(closing_slash))
        elif tag:
            yield from block.nodes(len(stack) + 2)
            block = _TextBlock()
            if closing_slash:
                in_link = False
                while open_counts[tag]:
                    open_counts[closed_tag := stack.pop()] -= 1
                    if closed_tag == tag:
                        break
            elif tag not in _IGNORED_TAGS and not attributes.endswith((" /", '"/')):
                while (
                    stack
                    and tag not in _CONTROL_TAGS
                    and (
                        stack[-1] == "p" or stack[-1] in _IMPLIED_END_TAGS.get(tag, ())
                    )
                ):
                    open_counts[stack.pop()] -= 1
                stack.append(tag)
                open_counts[tag] += 1
                yield len(stack) + 1, tag, attributes, "", 0, 0, None


def _hash_markup_features(tag: str, attributes: str) -> list[int]:
    words = {
        word.lower().removesuffix("s")
        for word in _NAME_WORD_RE.findall(
            " ".join(_NAME_ATTRIBUTE_RE.findall(attributes))
        )
    }
    feature_names = [
        f"<{tag}",
        *sorted(words),
        *["!hidden"] * bool(_HIDDEN_RE.search(attributes)),
    ]
    # Use a different hash seed for spans, where names such as "comment" and "link" have a different meaning.
    return [
        zlib.crc32(name.encode(), tag == _SPAN) % (N_FEATURES - 1024) + 1024
        for name in feature_names
    ]


def _compute_structural_features(
    parent: np.ndarray,
    page: np.ndarray,
    levels: list,
    tags: np.ndarray,
    chars: np.ndarray,
    link_chars: np.ndarray,
) -> np.ndarray:
    """Return binned features for each node's subtree: text length, link density, text share and contained tags."""
    tag_indicators = [tags == "h1", np.isin(tags, ["article", "main"]), tags == "p"]
    subtree_totals = np.column_stack([chars, link_chars, *tag_indicators]).astype(
        np.int64
    )
    for level in levels[:0:-1]:
        np.add.at(subtree_totals, parent[level], subtree_totals[level])
    chars, link_chars, headlines, articles, paragraphs = subtree_totals.T
    roots = levels[0][page]
    non_link_chars = chars - link_chars
    bins = [
        np.zeros(len(parent)),
        np.minimum(np.log2(chars + 1) // 1.5, 8),
        np.ceil(4 * link_chars / np.maximum(chars, 1)),
        np.ceil(4 * non_link_chars / np.maximum(non_link_chars[roots], 1)),
        np.ceil(4 * chars / np.maximum(chars[parent], 1)) * (parent >= 0),
        np.sign(headlines) + 2 * np.sign(headlines[roots]),
        np.sign(articles) + 2 * np.sign(articles[roots]),
        np.minimum(paragraphs, 3),
    ]
    # Text blocks, spans and elements use separate feature index ranges.
    node_type_offset = 512 * (tags == _TEXT) + 256 * (tags == _SPAN)
    return (
        np.column_stack(bins).astype(np.int64)
        + 16 * np.arange(len(bins))
        + node_type_offset[:, None]
    )


def parse_pages(pages: Sequence[str]) -> Forest:
    """Parse one or more pages into a forest. Nodes take the nearest enclosing ``data-main`` label, defaulting to 0."""
    parent, rows, labels, markup_cache = [], [], [], {}
    for page_index, page in enumerate(pages):
        path = []
        for depth, tag, attributes, *content in _iter_nodes(page):
            if (tag, attributes) not in markup_cache:
                markup_cache[tag, attributes] = _hash_markup_features(
                    tag, attributes
                ), _LABEL_RE.search(attributes)
            features, label_match = markup_cache[tag, attributes]
            parent.append(path[depth - 1] if depth else -1)
            labels.append(
                int(label_match[1]) if label_match else depth and labels[parent[-1]]
            )
            path[depth:] = [len(rows)]
            rows.append((page_index, depth, tag[:12], *content, features))
    page, depth, tags, texts, chars, link_chars, spans, features = zip(
        *rows, strict=True
    )
    matches_parent = np.array(
        [
            parent_id >= 0 and node_features is features[parent_id]
            for node_features, parent_id in zip(features, parent, strict=True)
        ]
    )
    parent, page, depth = np.array(parent), np.array(page), np.array(depth)
    levels = np.split(
        np.argsort(depth, kind="stable"), np.cumsum(np.bincount(depth))[:-1]
    )
    structural_features = _compute_structural_features(
        parent, page, levels, np.array(tags), np.array(chars), np.array(link_chars)
    )
    nodes = np.arange(len(rows))
    feature_nodes = np.concatenate(
        [
            np.repeat(nodes, list(map(len, features))),
            np.repeat(nodes, structural_features.shape[1]),
        ]
    )
    features = np.concatenate(
        [
            [feature for node_features in features for feature in node_features],
            structural_features.ravel(),
        ]
    )
    wrappers = matches_parent & (np.bincount(parent + 1)[parent + 1] == 1)
    spans = {node: span for node, span in enumerate(spans) if span}
    return Forest(
        parent,
        page,
        list(texts),
        spans,
        np.array(labels),
        levels,
        wrappers,
        feature_nodes,
        features,
    )
