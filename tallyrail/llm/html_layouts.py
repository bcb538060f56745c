"""Generate synthetic labeled pages for users without their own training data.

The text is filler because the features depend on structure, not on the words themselves.
Sections are identified by semantic tags, by descriptive class names or not at all. Boilerplate
can be as verbose as article text, can appear inside the article, and is often longer overall.
"""

from __future__ import annotations

from collections.abc import Callable
from random import Random

from tallyrail.llm.html_tree import HINTS, MAIN_CONTENT_ATTRIBUTE

_SEMANTIC_TAGS = {
    "content": "article",
    "navigation": "nav",
    "header": "header",
    "footer": "footer",
    "sidebar": "aside",
    "form": "form",
}
_MISLEADING_CLASSES = (
    "has-sidebar",
    "page menu-closed",
    "comments-open",
    "with-ads",
    "top",
)


def generate_pages(num_pages: int, seed: int = 0) -> list[str]:
    """Generate ``num_pages`` labeled HTML pages, deterministically for a given seed."""
    rng = Random(seed)
    return [_PageGenerator(rng).page() for _ in range(num_pages)]


class _PageGenerator:
    """Generates a single page with a randomly sampled markup style."""

    def __init__(self, rng: Random):
        self._rng = rng
        self._named = rng.choice((1, 1, 1, 0.8, 0.5, 0))
        self._semantic = rng.choice((0, 0.5, 1, 1))
        self._paragraph_tag = rng.choice(("p",) * 10 + ("div", "span"))
        self._link_rich = rng.random() < 0.12
        self._boxed = rng.random() < 0.15
        self._wordiness = rng.choice((1, 1, 1, 3)) if self._named == 1 else 1
        self._paragraph_words = rng.choice(
            (20, 60, 60, 150, 400) + (3, 8) * (self._named == 1)
        )

    def page(self) -> str:
        main_column = self._some(0.15, self._menu, self._advert)
        main_column += self._some(0.94 if self._named == 1 else 1, self._article)
        main_column += self._some(
            0.3, self._related, self._advert, self._form, self._comments
        )
        if self._chance(0.5):
            main_column = (
                f"<main>{main_column}</main>"
                if self._chance(self._semantic * self._named)
                else self._wrap(main_column)
            )
        columns = [
            self._some(0.25, self._sidebar),
            main_column,
            self._some(0.4, self._sidebar),
        ]
        if self._chance(0.1):
            columns = [
                "<table><tr>",
                *(f"<td>{column}</td>" for column in columns),
                "</tr></table>",
            ]
        top = self._some(0.3, self._notice, self._advert) + self._some(
            0.65, self._header, self._menu
        )
        top += self._some(0.2, self._advert, self._notice)
        bottom = self._some(
            0.15, self._comments, self._form, self._advert
        ) + self._some(0.9, self._footer)
        body = self._wrap(
            top + self._wrap("".join(columns)) + bottom + self._some(0.2, self._notice)
        )
        if self._chance(0.1):
            tag = self._rng.choice(("form", "div"))
            body = (
                f'<{tag} class="{self._rng.choice(_MISLEADING_CLASSES)}">{body}</{tag}>'
            )
        return f"<html><body>{self._bare_text() if self._chance(0.04) else body}</body></html>"

    def _bare_text(self) -> str:
        return self._rng.choice(
            (
                f"<span {MAIN_CONTENT_ATTRIBUTE}>{self._prose(80)}</span>",
                self._repeat(4, self._paragraph),
            )
        )

    def _article(self) -> str:
        level = self._rng.choice((1, 1, 1, 1, 2))
        title = (
            f"<h{level} {MAIN_CONTENT_ATTRIBUTE}>{self._words(12)}</h{level}>"
            if self._chance(0.9)
            else ""
        )
        title += self._some(0.25 * self._named, self._details)
        if self._chance(0.2):
            title = self._part("header", title)
        sections = [
            self._section() for _ in range(self._rng.choice((1, 1, 1, 2, 3, 5)))
        ]
        if self._chance(0.25):
            tag = self._rng.choice(("section", "div"))
            sections = [f"<{tag}>{section}</{tag}>" for section in sections]
        boilerplate_builders = (self._advert, self._related, self._form, self._notice)
        body = "".join(
            section + self._some(0.08, *boilerplate_builders) for section in sections
        )
        if self._chance(0.3):
            body = self._part("content", body, semantic=False)
        body += self._some(
            0.12 * self._named,
            self._details,
            self._comments,
            self._footer,
            self._sidebar,
        )
        if self._chance(0.1 * self._named):
            return title + body
        return (
            title + self._part("content", body)
            if self._chance(0.15)
            else self._part("content", title + body)
        )

    def _section(self) -> str:
        heading = (
            f"<h2 {MAIN_CONTENT_ATTRIBUTE}>{self._words(8)}</h2>"
            if self._chance(0.3)
            else ""
        )
        if heading and self._chance(0.1):
            heading = self._part("header", heading)
        max_paragraphs = self._rng.choice((1, 3, 6, 12))
        return heading + self._repeat(
            max_paragraphs, lambda: self._paragraph() + self._some(0.12, self._inset)
        )

    def _paragraph(self) -> str:
        tag = self._paragraph_tag
        text = self._prose(3 if self._chance(0.12) else self._paragraph_words)
        if self._link_rich:
            text = self._repeat(
                8, lambda: f"{self._words(12)} {self._link()} "
            ) + self._words(6)
        paragraph = f"<{tag} {MAIN_CONTENT_ATTRIBUTE}>{text}</{tag}><br>"
        return f"<div>{paragraph}</div>" if self._boxed else paragraph

    def _inset(self) -> str:
        def build_cell() -> str:
            return f"<td>{self._words(4)}</td>"

        tag, inner_html = self._rng.choice(
            (
                ("ul", self._repeat(6, lambda: f"<li>{self._prose(18)}</li>")),
                ("blockquote", f"<p>{self._prose(50)}</p>"),
                ("blockquote", self._prose(50)),
                ("pre", self._words(40)),
                (
                    "dl",
                    self._repeat(
                        3,
                        lambda: f"<dt>{self._words(3)}</dt><dd>{self._prose(25)}</dd>",
                    ),
                ),
                (
                    "div",
                    self._wrap(f"<p>{self._prose(self._paragraph_words)}</p>")
                    * (self._named == 1),
                ),
                ("figure", f"<img><figcaption>{self._words(14)}</figcaption>"),
                (
                    "table",
                    self._repeat(4, lambda: f"<tr>{build_cell()}{build_cell()}</tr>"),
                ),
            )
        )
        return f"<{tag} {MAIN_CONTENT_ATTRIBUTE}>{inner_html}</{tag}>"

    def _header(self) -> str:
        tag = self._rng.choice(("div", "div", "p", "h1", "h2"))
        site_name = (
            f"<{tag}>{self._link(3) if self._chance(0.6) else self._words(3)}</{tag}>"
        )
        return self._part(
            "header",
            site_name
            + self._some(0.35, lambda: self._blurb(14), self._menu, self._form),
        )

    def _menu(self) -> str:
        return self._part("navigation", self._links(2))

    def _related(self) -> str:
        def build_teaser() -> str:
            return f"<div><h3>{self._link(9)}</h3>{self._blurb(30)}</div>"

        heading = self._heading()
        return self._part(
            "sidebar",
            heading
            + (self._links(10) if self._chance(0.7) else self._repeat(4, build_teaser)),
        )

    def _sidebar(self) -> str:
        widget_builders = (
            self._related,
            self._advert,
            lambda: self._links(4),
            lambda: self._heading() + self._blurb(90),
        )
        return self._part(
            "sidebar", self._repeat(3, lambda: self._rng.choice(widget_builders)())
        )

    def _advert(self) -> str:
        inner_html = (
            self._link(14)
            if self._chance(0.3)
            else self._blurb(30) + self._some(0.3, self._link)
        )
        return self._part("advert", inner_html)

    def _notice(self) -> str:
        return self._part(
            "notice", self._blurb(50) + self._some(0.4, self._button, self._link)
        )

    def _form(self) -> str:
        fields = self._repeat(3, lambda: f"<label>{self._words(3)}</label><input>")
        return f"<form>{self._heading()}{self._some(0.4, lambda: self._blurb(30))}{fields}{self._button()}</form>"

    def _details(self) -> str:
        return self._part(
            "details", self._links(2) if self._chance(0.5) else self._words(6)
        )

    def _comments(self) -> str:
        tag = self._rng.choice(("div", "div", "li", "article"))
        max_words = self._rng.choice((15, 60, 150))
        has_author = self._chance(0.7)
        has_reply_link = self._chance(0.4)

        def build_comment() -> str:
            author = f"<div><b>{self._words(3)}</b></div>" * has_author
            return f"<{tag}>{author}<p>{self._prose(max_words)}</p>{self._link(1) * has_reply_link}</{tag}>"

        return self._part(
            "comments",
            self._heading()
            + self._repeat(8, build_comment)
            + self._some(0.3, self._form),
        )

    def _footer(self) -> str:
        return self._part(
            "footer",
            self._some(0.4, lambda: self._links(3))
            + self._repeat(2, lambda: self._blurb(35)),
        )

    def _part(self, role: str, inner_html: str, semantic: bool = True) -> str:
        if not self._chance(self._named):
            return f"<div>{inner_html}</div>"
        if semantic and role in _SEMANTIC_TAGS and self._chance(self._semantic):
            return f"<{_SEMANTIC_TAGS[role]}>{inner_html}</{_SEMANTIC_TAGS[role]}>"
        class_name = self._rng.choice(
            ("", "", "", "site-", "post-", "main-")
        ) + self._rng.choice(HINTS[role].split())
        tag = self._rng.choice(
            ("div", "div", "div", "section") + ("p",) * ("<" not in inner_html)
        )
        return f'<{tag} class="{class_name}">{inner_html}</{tag}>'

    def _wrap(self, inner_html: str) -> str:
        depth = self._rng.choice((0, 0, 1, 1, 2, 4))
        return "<div>" * depth + inner_html + "</div>" * depth

    def _links(self, max_words: int) -> str:
        if self._chance(0.6):
            return f"<ul>{self._repeat(8, lambda: f'<li>{self._link(max_words)}</li>')}</ul>"
        return self._repeat(8, lambda: f"{self._link(max_words)} | ")

    def _link(self, max_words: int = 3) -> str:
        return f'<a href="/">{self._words(max_words)}</a>'

    def _button(self) -> str:
        return f"<button>{self._words(2)}</button>"

    def _heading(self) -> str:
        return self._some(0.6, lambda: f"<h3>{self._words(3)}</h3>")

    def _blurb(self, max_words: int) -> str:
        text = self._prose(max_words * self._wordiness)
        return f"<p>{text}</p>" if self._chance(0.5) else text

    def _prose(self, max_words: int) -> str:
        inline_html = self._some(
            0.15, lambda: f" {self._link(5)} ", lambda: f" <em>{self._words(3)}</em> "
        )
        return self._words(max_words) + inline_html

    def _words(self, max_words: int) -> str:
        return " ".join(
            "x" * length
            for length in self._rng.choices(
                range(1, 11), k=self._rng.randint(1, max_words)
            )
        )

    def _some(self, probability: float, *builders: Callable[[], str]) -> str:
        return "".join(builder() for builder in builders if self._chance(probability))

    def _repeat(self, max_repeats: int, builder: Callable[[], str]) -> str:
        return "".join(builder() for _ in range(self._rng.randint(1, max_repeats)))

    def _chance(self, probability: float) -> bool:
        return self._rng.random() < probability
