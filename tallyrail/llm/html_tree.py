"""Parse possibly malformed HTML into a tree of block elements with visible text blocks as leaves."""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

TEXT_TAG = "#text"
# Attribute that labels main content elements in training pages.
MAIN_CONTENT_ATTRIBUTE = "data-main"

# Keywords that suggest each role when found in an element's tag name, class, id or role.
HINTS = {
    "content": "article main content post entry story prose text body",
    "navigation": """nav navbar navigation menu menubar breadcrumb breadcrumbs crumbs pagination pager toolbar
        links skip""",
    "header": "header masthead banner topbar top logo brand branding hdr",
    "footer": "footer foot bottom copyright colophon legal contentinfo imprint ftr",
    "sidebar": "aside sidebar side widget widgets rail related recommended popular trending complementary teaser more",
    "advert": "ad ads advert adverts advertisement advertising adsbygoogle adslot sponsor sponsored promo promotion",
    "notice": """cookie cookies consent gdpr notice alert modal popup overlay dialog newsletter subscribe
        paywall disclaimer""",
    "form": "form button label fieldset search login signup",
    "comments": "comment comments commentlist reply replies respond responses discussion disqus thread feedback",
    "details": "byline meta share sharing social tags author dateline",
}

_HINT_BITS = {
    word: 1 << bit for bit, words in enumerate(HINTS.values()) for word in words.split()
}
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_OVERLONG_REFERENCE = re.compile(r"&#(?=[0-9]{20})0*([0-9]{1,8})[0-9]*")
_INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADING_TAGS | frozenset(
    "p pre li dd dt blockquote caption figcaption".split()
)
_BLOCK_TAGS = PROSE_TAGS | frozenset(
    """address article aside body button center details dialog div dl fieldset figure footer form header hgroup
    legend main menu nav ol search section summary table td th tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = frozenset(
    "audio canvas datalist iframe noscript object script select style svg template textarea title video".split()
)
# A start tag implicitly closes a listed open sibling, unless a listed container was opened after that sibling.
_SIBLINGS_AND_CONTAINERS = {
    "li": (("li",), ("ul", "ol", "menu")),
    "dd": (("dd", "dt"), ("dl",)),
    "dt": (("dd", "dt"), ("dl",)),
    "td": (("td", "th"), ("table",)),
    "th": (("td", "th"), ("table",)),
    "tr": (("tr",), ("table",)),
}


@dataclass
class Node:
    """A block element or text block. ``parent`` is a node index, and ``hints`` is a bitmask over ``HINTS``."""

    tag: str
    parent: int
    hints: int = 0
    text: str = ""
    link_chars: int = 0
    inline_tags: int = 0
    marked: bool = False


class _OpenElement(NamedTuple):
    """An open element and the flags its text inherits. ``owner`` is the stack index of its node's element."""

    tag: str
    node: int
    owner: int
    linked: bool
    unseen: bool
    marked: bool


def parse_tree(html: str) -> list[Node]:
    """Parse HTML into nodes in document order, with the root first and parents before their children.

    Character references are decoded, and whitespace in text is collapsed to single spaces.
    """
    builder = _TreeBuilder()
    # The parser fails on references with thousands of digits, and in some versions on unknown marked sections.
    builder.feed(_OVERLONG_REFERENCE.sub(r"&#\1", html).replace("<![", "<! ["))
    builder.close()
    return builder.nodes


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.nodes = [Node("#root", 0)]
        self._stack = [_OpenElement("#root", 0, 0, False, False, False)]
        self._places: dict[str, list[int]] = defaultdict(list)
        self._parts: list[str] = []
        self._link_chars = self._inline_tags = 0
        self._has_words = self._marked = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _VOID_TAGS:
            self._inline_tags += 1
            if tag in ("br", "hr"):
                self._parts.append(" ")
            return
        if tag in _BLOCK_TAGS and not (
            self._stack[-1].unseen and self._stack[-1].tag != tag
        ):
            self._end_implied(tag)
        parent, attributes = self._stack[-1], dict(attrs)
        is_hidden = parent.unseen or tag in _IGNORED_TAGS or _is_hidden(attributes)
        hints = _compute_hint_mask(tag, attributes)
        # Treat an inline element with a role hint (e.g. an ad span) as a block when it appears outside prose.
        is_standalone = (
            hints
            and not self._has_words
            and self.nodes[parent.node].tag not in PROSE_TAGS
        )
        node_index = parent.node
        owner_index = parent.owner
        if not is_hidden and (tag in _BLOCK_TAGS or is_standalone):
            self._end_text()
            node_index = len(self.nodes)
            owner_index = len(self._stack)
            self.nodes.append(Node(tag, parent.node, hints))
        else:
            self._inline_tags += 1
        self._places[tag].append(len(self._stack))
        in_link = parent.linked or (tag == "a" and "href" in attributes)
        self._stack.append(
            _OpenElement(
                tag,
                node_index,
                owner_index,
                in_link,
                is_hidden,
                parent.marked or MAIN_CONTENT_ATTRIBUTE in attributes,
            )
        )

    def handle_endtag(self, tag: str) -> None:
        stack_index = self._innermost((tag,))
        if tag == "br" or (tag in _BLOCK_TAGS and not stack_index):
            self._parts.append(" ")
        elif stack_index and (
            self._stack[stack_index].owner == stack_index
            or stack_index > self._stack[-1].owner
        ):
            self._close(stack_index)

    def handle_data(self, data: str) -> None:
        current = self._stack[-1]
        if not current.unseen:
            self._parts.append(data)
            if visible_chars := len(data.strip()):
                self._has_words, self._marked = True, self._marked or current.marked
                self._link_chars += visible_chars * current.linked

    def close(self) -> None:
        super().close()
        self._end_text()

    def _innermost(self, tags: tuple[str, ...]) -> int:
        return max(
            (self._places[tag][-1] for tag in tags if self._places[tag]), default=0
        )

    def _end_implied(self, tag: str) -> None:
        current = self._stack[-1]
        block_index = len(self._stack) - 1 if current.unseen else current.owner
        if self._stack[block_index].tag == "p" or (
            self._stack[block_index].tag in HEADING_TAGS and tag in PROSE_TAGS
        ):
            self._close(block_index)
        if tag in _SIBLINGS_AND_CONTAINERS:
            sibling_index, container_index = map(
                self._innermost, _SIBLINGS_AND_CONTAINERS[tag]
            )
            if sibling_index > container_index:
                self._close(sibling_index)

    def _close(self, stack_index: int) -> None:
        if stack_index <= self._stack[-1].owner:
            self._end_text()
        while len(self._stack) > stack_index:
            self._places[self._stack.pop().tag].pop()

    def _end_text(self) -> None:
        if self._has_words:
            text = " ".join("".join(self._parts).split())
            link_chars = min(self._link_chars, len(text))
            self.nodes.append(
                Node(
                    TEXT_TAG,
                    self._stack[-1].node,
                    0,
                    text,
                    link_chars,
                    self._inline_tags,
                    self._marked,
                )
            )
        self._parts.clear()
        self._link_chars = self._inline_tags = 0
        self._has_words = self._marked = False


def _compute_hint_mask(tag: str, attributes: dict[str, str | None]) -> int:
    hints = 0 if tag == "body" else _HINT_BITS.get(tag, 0)
    for name in ("class", "id", "role", "itemprop"):
        for word in (
            _NAME_WORD.findall(attributes.get(name) or "") if name in attributes else ()
        ):
            hints |= _HINT_BITS.get(word.lower(), 0)
    return hints


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    style = attributes.get("style")
    return "hidden" in attributes or bool(style and _INVISIBLE_STYLE.search(style))
