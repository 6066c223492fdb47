"""Parse HTML into a tree of visible blocks and extract features for each node."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser
from operator import add, sub

# Block-level elements, which start a new block of text.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol "
    "p pre section summary table tbody td tfoot th thead tr ul".split()
)
# Void elements, which have no end tag.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements whose content is excluded from the visible text.
_SKIPPED_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title "
    "video".split()
)
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}
# Keywords in class, id and role attributes that indicate boilerplate or main content.
_BOILERPLATE_WORDS = frozenset(
    "ad ads alert aside complementary contentinfo copyright dialog discussion disclaimer foot gdpr "
    "legal login masthead modal pager pagination rail recommended replies reply responses search "
    "sharing side signup tags toolbar topbar trending".split()
)
_BOILERPLATE_PATTERN = re.compile(
    "advert|^adb|banner|breadcrumb|comment(?!ary)|consent|cookie|footer|menu|nav|newsletter|notice|"
    "popup|promo|related|share|sidebar|social|sponsor|subscri|widget"
)
_CONTENT_WORDS = frozenset(
    "article blog body content entry main post prose story text".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
_TAG_GROUPS = (
    {"article", "main"},
    {"header"},
    {"h1"},
    {"h2", "h3", "h4", "h5", "h6"},
    {"p"},
    {"ul", "ol", "dl", "li", "dd", "dt"},
    {"table", "thead", "tbody", "tr", "td", "th"},
    {"blockquote", "pre", "figure", "figcaption"},
    {"div", "section"},
)
_TAG_FLAGS = {
    tag: [tag in group for group in _TAG_GROUPS] for tag in (*_BLOCK_TAGS, "")
}
_ATTRIBUTE_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(eq=False)
class Node:
    """A block element or text run. Counts are aggregated over the subtree; only leaves have text."""

    tag: str
    parent: Node | None
    text: str = ""
    links: int = 0
    elements: int = 0
    clutter_words: int = 0
    content_words: int = 0
    header_word: bool = False
    children: list[Node] = field(default_factory=list)
    index: int = 0
    chars: int = 0
    stops: int = 0
    leaves: int = 0
    landmarks: int = 0


def parse(html: str) -> list[Node]:
    """Return the nodes with visible text in document order, parents first. Accepts malformed HTML."""
    builder = _TreeBuilder()
    # Browsers treat marked sections as comments, but some HTMLParser versions reject them.
    builder.feed(html.replace("<![", "<!-["))
    builder.close()
    builder.end_run()
    for node in reversed(builder.nodes):
        node.children.reverse()
        if len(node.children) == 1 and not node.children[0].tag:
            text_node = node.children.pop()
            node.text, text_node.chars = text_node.text, 0
        node.landmarks += node.tag in ("h1", "main")
        if parent := node.parent:
            parent.elements += node.elements + bool(node.tag)
            if node.chars:
                parent.children.append(node)
                parent.chars += node.chars
                parent.links += node.links
                parent.stops += node.stops
                parent.leaves += node.leaves
                parent.landmarks += node.landmarks
    nodes = [node for node in builder.nodes if node.chars]
    for index, node in enumerate(nodes):
        node.index = index
    return nodes


def features(nodes: list[Node]) -> list[list[float]]:
    """Compute tag, keyword, text density, ancestor, position and sibling features for each node."""
    if not nodes:
        return []
    root = nodes[0]
    ancestor_features = _compute_ancestor_features(nodes)
    content_root = _find_content_root(nodes, ancestor_features)
    positions = _compute_relative_positions(nodes, content_root)
    content_root_counts = ancestor_features[content_root.index]
    titles = (node for node in nodes if node.tag == "h1")
    title = min(titles, key=lambda node: positions[node.index][0], default=content_root)
    title_levels_up = positions[title.index][0]
    rows = [
        [
            *_TAG_FLAGS[node.tag],
            node.tag in _BOILERPLATE_TAGS,
            node.clutter_words,
            node.content_words,
            node.chars,
            node.chars / root.chars,
            node.chars / (node.elements + 1),
            node.chars / node.leaves,
            node.links / node.chars,
            node.stops / node.chars,
            node.leaves,
            node.landmarks,
            *ancestor_counts,
            *map(sub, ancestor_counts, content_root_counts),
            *position,
            position[0] - title_levels_up,
            title_levels_up,
            node.index < title.index,
            content_root.chars / root.chars,
        ]
        for node, ancestor_counts, position in zip(nodes, ancestor_features, positions)
    ]
    for parent, siblings in [
        (root, [root]),
        *((node, node.children) for node in nodes),
    ]:
        tag_counts = Counter(node.tag for node in siblings) if siblings else None
        for i, node in enumerate(siblings):
            next_sibling = siblings[min(i + 1, len(siblings) - 1)]
            rows[node.index] += (
                len(siblings),
                i / len(siblings),
                tag_counts[node.tag] / len(siblings),
                node.chars / parent.chars,
                parent.links / parent.chars,
                next_sibling.links / next_sibling.chars,
            )
    return rows


def _compute_ancestor_features(nodes: list[Node]) -> list[tuple[int, ...]]:
    """Return each node's depth and the boilerplate, content, header and article counts on its path."""
    ancestor_features = [(0, 0, 0, 0, 0)]
    for node in nodes[1:]:
        is_page_wrapper = node.landmarks and 2 * node.chars > nodes[0].chars
        is_boilerplate = (
            bool(node.clutter_words or node.tag in _BOILERPLATE_TAGS)
            and not is_page_wrapper
        )
        is_content = bool(node.content_words or node.tag in ("article", "main"))
        is_header = node.header_word or node.tag == "header"
        increments = (1, is_boilerplate, is_content, is_header, node.tag == "article")
        ancestor_features.append(
            tuple(map(add, ancestor_features[node.parent.index], increments))
        )
    return ancestor_features


def _find_content_root(
    nodes: list[Node], ancestor_features: list[tuple[int, ...]]
) -> Node:
    """Estimate the main content node: the one whose children have the most weighted non-link text."""
    scores = [0.0] * len(nodes)
    for node, (_, boilerplate_count, content_count, *_) in zip(
        nodes[1:], ancestor_features[1:]
    ):
        if node.text:
            weight = (0.01 if boilerplate_count else 1) * (3 if content_count else 1)
            has_title = node.parent.children[0].tag == "h1"
            scores[node.parent.index] += (
                (node.chars - node.links) * weight * (3 if has_title else 1)
            )
    return nodes[scores.index(max(scores))]


def _compute_relative_positions(
    nodes: list[Node], content_root: Node
) -> list[tuple[int, int, int]]:
    """Return each node's path from the content root as (levels up, sibling offset, levels down)."""
    positions: list = [None] * len(nodes)
    node, levels_up = content_root, 0
    positions[node.index] = (0, 0, 0)
    while parent := node.parent:
        levels_up = levels_up + 1
        child_index = parent.children.index(node)
        for i, sibling in enumerate(parent.children):
            if sibling is not node:
                positions[sibling.index] = (levels_up, i - child_index, 1)
        node, positions[parent.index] = parent, (levels_up, 0, 0)
    for node in nodes:
        if positions[node.index] is None:
            levels_up, sibling_offset, levels_down = positions[node.parent.index]
            positions[node.index] = (levels_up, sibling_offset, levels_down + 1)
    return positions


class _TreeBuilder(HTMLParser):
    """Tracks open elements on a stack of (tag, enclosing block, hidden) and infers missing end tags."""

    def __init__(self) -> None:
        super().__init__()
        self.nodes = [Node("", None)]
        self.open = [("", self.nodes[0], False)]
        self.open_tags = Counter()
        self.run, self.links = [], 0

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in ("html", "head", "body"):
            return
        attributes = dict(attrs)
        if tag in _BLOCK_TAGS:
            while self.open[-1][1].tag in ("p", *_IMPLIED_END_TAGS.get(tag, ())):
                self.handle_endtag(self.open[-1][1].tag)
        _, block, hidden = self.open[-1]
        hidden = (
            hidden
            or tag in _SKIPPED_TAGS
            or bool(attributes and _is_hidden(attributes))
        )
        if tag in _BLOCK_TAGS:
            self.end_run()
            block = Node(tag, block)
            self.nodes.append(block)
            if attributes:
                words = _extract_attribute_words(attributes)
                pattern_matches = set(filter(_BOILERPLATE_PATTERN.search, words))
                block.clutter_words = len(words & _BOILERPLATE_WORDS | pattern_matches)
                block.header_word = "header" in words
                block.content_words = len(words & _CONTENT_WORDS)
        elif tag == "br":
            self.handle_data(" ")
        else:
            block.elements += 1
        if tag not in _VOID_TAGS:
            self.open.append((tag, block, hidden))
            self.open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_run()
        closed_tag = None
        while closed_tag != tag and self.open_tags[tag]:
            if self.open[-1][0] in _BLOCK_TAGS and tag not in _BLOCK_TAGS:
                if tag != "a" and not self.open[-1][2]:
                    return
                self.end_run()
            closed_tag = self.open.pop()[0]
            self.open_tags[closed_tag] -= 1

    def handle_data(self, data: str) -> None:
        if not self.open[-1][2]:
            self.run.append(data)
            if self.open_tags["a"]:
                self.links += len(data.strip())

    def end_run(self) -> None:
        if text := " ".join("".join(self.run).split()):
            text_node = Node("", self.open[-1][1], text, min(self.links, len(text)))
            text_node.chars, text_node.stops, text_node.leaves = (
                len(text),
                text.count(".") + text.count(","),
                1,
            )
            self.nodes.append(text_node)
        self.run, self.links = [], 0


def _is_hidden(attributes: dict) -> bool:
    style_match = _HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "")
    return (
        bool(style_match)
        or "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
    )


def _extract_attribute_words(attributes: dict) -> set[str]:
    values = " ".join(
        attributes.get(name) or "" for name in ("class", "id", "role", "itemprop")
    )
    return {word.lower() for word in _ATTRIBUTE_WORD_PATTERN.findall(values)}
