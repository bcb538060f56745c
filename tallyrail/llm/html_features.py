"""Compute language-independent numeric features for each DOM node.

Features cover a node's subtree, siblings and ancestors, and its position relative to two
landmarks: the *title* (the article's top heading) and the *core* (the element that
directly contains the most prose).
"""

from __future__ import annotations

from collections.abc import Sequence

from tallyrail.llm.html_tree import HEADING_TAGS, HINTS, PROSE_TAGS, TEXT_TAG, Node

_TAG_GROUPS = [
    {"p"},
    {"h1"},
    HEADING_TAGS - {"h1"},
    {"ul", "ol", "dl", "li", "dd", "dt"},
    {"table", "tr", "td", "th"},
    {"pre", "blockquote", "figure", "figcaption"},
]
_TAG_FLAGS = {
    tag: tuple(tag in group for group in _TAG_GROUPS)
    for tags in _TAG_GROUPS
    for tag in tags
}
_NO_FLAGS = (False,) * len(_TAG_GROUPS)
_HINT_FLAGS = [
    tuple(hints >> bit & 1 for bit in range(len(HINTS)))
    for hints in range(1 << len(HINTS))
]
_CONTENT, _HEADER = (1 << list(HINTS).index(role) for role in ("content", "header"))
_CONTENT_BONUS, _BOILERPLATE_DISCOUNT = 3, 0.02


def extract_node_features(nodes: Sequence[Node]) -> list[tuple]:
    """Return one feature vector per node."""
    stats = _PageStats(nodes)
    return [
        (
            *stats.tags(i),
            *stats.density(i),
            *stats.roles(i),
            *stats.siblings(i),
            *stats.landmarks(i),
        )
        for i in range(len(nodes))
    ]


class _PageStats:
    """Subtree aggregates and properties inherited from ancestors, stored as lists indexed by node."""

    def __init__(self, nodes: Sequence[Node]):
        self.nodes = nodes
        self._sum_subtrees(nodes)
        self._inherit(nodes)
        self._follow_page_order(nodes)
        self.prose = self._prose_by_container()
        self.core = max(range(len(nodes)), key=self.prose.__getitem__)
        self.title = self._find_title()
        self.meets_core, self.meets_title = self._meeting_points(
            self.core
        ), self._meeting_points(self.title)

    def tags(self, index: int) -> tuple:
        node = self.nodes[index]
        flags = _TAG_FLAGS.get(
            self.nodes[node.parent].tag if node.tag == TEXT_TAG else node.tag, _NO_FLAGS
        )
        return (
            node.tag == TEXT_TAG,
            *flags,
            self.depth[index],
            self.depth[index] - self.depth[self.outermost[index]],
        )

    def density(self, index: int) -> tuple:
        char_count = self.chars[index]
        parent = self.nodes[self.outermost[index]].parent
        return (
            char_count,
            char_count / (self.chars[0] or 1),
            char_count / self.tag_count[index],
            char_count / (self.blocks[index] or 1),
            self._link_density(index),
            self._link_density(parent),
        )

    def roles(self, index: int) -> tuple:
        nearest_boilerplate = self.boilerplate[index]
        return (
            *_HINT_FLAGS[self.inherited[index]],
            self.nodes[index].hints & _CONTENT,
            (
                self.depth[index] - self.depth[nearest_boilerplate]
                if nearest_boilerplate
                else 99
            ),
            self.chars[nearest_boilerplate] / (self.chars[0] or 1),
            self.inherited[self.core] & _CONTENT,
        )

    def siblings(self, index: int) -> tuple:
        index = self.outermost[index]
        parent = self.nodes[index].parent
        position = self.place[index]
        siblings = self.children[parent]
        prev_sibling = (
            siblings[position - 1] if 0 < position <= len(siblings) else index
        )
        next_sibling = siblings[position + 1] if position + 1 < len(siblings) else index
        return (
            len(siblings),
            position / (len(siblings) or 1),
            self.chars[index] / (self.chars[parent] or 1),
            self.chars[parent] / (len(siblings) or 1),
            sum(
                other != index and self.nodes[other].tag == self.nodes[index].tag
                for other in (prev_sibling, next_sibling)
            ),
            self._link_density(prev_sibling),
            self._link_density(next_sibling),
            self.prose[parent] / (self.prose[self.core] or 1),
            self.blocks[index],
            sum(
                other != index and self.blocks[other] == self.blocks[index]
                for other in (prev_sibling, next_sibling)
            ),
        )

    def landmarks(self, index: int) -> tuple:
        return (
            *self._relative(index, self.core, self.meets_core[index]),
            *self._relative(index, self.title, self.meets_title[index]),
            self.meets_core[self.title]
            <= index
            < self.end[self.meets_core[self.title]],
            self.holds_article[index],
            self.heading_level[index],
            abs(self.link_blocks_before[index] - self.link_blocks_before[self.title]),
        )

    def _sum_subtrees(self, nodes: Sequence[Node]) -> None:
        self.chars = [len(node.text) for node in nodes]
        self.link_chars = [node.link_chars for node in nodes]
        self.tag_count = [node.inline_tags + 1 for node in nodes]
        self.blocks = [int(node.tag == TEXT_TAG) for node in nodes]
        self.end = list(range(1, len(nodes) + 1))
        self.holds_article = [node.tag in ("h1", "main") for node in nodes]
        for index in range(len(nodes) - 1, 0, -1):
            parent = nodes[index].parent
            for sums in (self.chars, self.link_chars, self.tag_count, self.blocks):
                sums[parent] += sums[index]
            self.end[parent] = max(self.end[parent], self.end[index])
            self.holds_article[parent] |= self.holds_article[index]

    def _inherit(self, nodes: Sequence[Node]) -> None:
        self.depth, self.inherited, self.boilerplate, self.place = (
            [0] * len(nodes) for _ in range(4)
        )
        self.children: list[list[int]] = [[] for _ in nodes]
        for index, node in enumerate(nodes[1:], start=1):
            hints = node.hints & _CONTENT if self._wraps_page(index) else node.hints
            self.depth[index] = self.depth[node.parent] + 1
            self.inherited[index] = self.inherited[node.parent] | hints
            self.boilerplate[index] = (
                index if hints & ~_CONTENT else self.boilerplate[node.parent]
            )
            self.place[index] = len(self.children[node.parent])
            if self.chars[index]:
                self.children[node.parent].append(index)

        # Map each node to its outermost single-child wrapper, which represents it in sibling comparisons.
        self.outermost = list(range(len(nodes)))
        for index, node in enumerate(nodes):
            if node.parent and self.children[node.parent] == [index]:
                self.outermost[index] = self.outermost[node.parent]

    def _follow_page_order(self, nodes: Sequence[Node]) -> None:
        """Record the heading level at each node's first text block and the number of preceding link-heavy blocks."""
        self.heading_level, self.link_blocks_before = [], []
        level = link_block_count = 0
        for index, node in enumerate(nodes):
            level = int(node.tag[1]) if node.tag in HEADING_TAGS else level
            self.link_blocks_before.append(link_block_count)
            if node.tag == TEXT_TAG or index + 1 == len(nodes):
                self.heading_level += [level] * (index + 1 - len(self.heading_level))
                link_block_count += self._link_density(index) > 0.5

    def _relative(self, index: int, landmark: int, ancestor: int) -> tuple:
        """Return a node's side relative to a landmark, and the distance from each to their lowest common ancestor."""
        side = 0 if ancestor in (index, landmark) else -1 if index < landmark else 1
        return (
            side,
            self.depth[landmark] - self.depth[ancestor],
            self.depth[self.outermost[index]] - self.depth[ancestor],
        )

    def _link_density(self, index: int) -> float:
        return self.link_chars[index] / (self.chars[index] or 1)

    def _wraps_page(self, index: int) -> bool:
        """Return whether an element wraps the article (e.g. a page-wide form), even if it has boilerplate hints."""
        node = self.nodes[index]
        text_ratio = self.chars[index] / (self.chars[0] or 1)
        if not self.holds_article[index]:
            return node.tag == "body" or (text_ratio == 1 and self.blocks[index] > 1)
        return node.tag in ("body", "main", "article") or text_ratio > (
            0.9 if node.hints & _HEADER else 0.5
        )

    def _prose_by_container(self) -> list[float]:
        prose_scores = [0.0] * len(self.nodes)
        for index, node in enumerate(self.nodes):
            if node.tag == TEXT_TAG:
                block = self.outermost[
                    node.parent if self.nodes[node.parent].tag in PROSE_TAGS else index
                ]
                weight = _CONTENT_BONUS if self.inherited[index] & _CONTENT else 1
                weight = _BOILERPLATE_DISCOUNT if self.boilerplate[index] else weight
                prose_scores[self.nodes[block].parent] += weight * (
                    len(node.text) - node.link_chars
                )
        return prose_scores

    def _find_title(self) -> int:
        """Return the last non-boilerplate h1 before the core ends, falling back to a header h1, then to the core."""
        headings = [
            i
            for i in range(self.end[self.core])
            if self.nodes[i].tag == "h1" and self.chars[i]
        ]
        for allowed_hints in (_CONTENT, _CONTENT | _HEADER):
            if candidates := [
                index
                for index in headings
                if not self.inherited[index] & ~allowed_hints
            ]:
                return candidates[-1]
        return self.core

    def _meeting_points(self, landmark: int) -> list[int]:
        """Return the lowest common ancestor of each node and the landmark, which may be the node itself."""
        ancestors = [0] * len(self.nodes)
        for index, node in enumerate(self.nodes):
            ancestors[index] = (
                index if index <= landmark < self.end[index] else ancestors[node.parent]
            )
        return ancestors
