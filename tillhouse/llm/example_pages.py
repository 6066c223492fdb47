"""Synthetic HTML pages with labeled main text, used to train the default extractor.

Each page marks up its sections with semantic HTML5 tags, class names, both or neither, so the model
has to learn from text density and position as well as from tag and class names.
"""

from __future__ import annotations

import random
from itertools import product

# Maps each page section to its HTML5 tag and commonly used class names.
_MARKUP = {
    "article": ("article", "post story entry article main-content post-content"),
    "body": ("div", "entry-content article-body text"),
    "main": ("main", "main content container"),
    "header": ("header", "header site-header masthead topbar"),
    "menu": ("nav", "menu navbar main-nav breadcrumbs pagination"),
    "sidebar": ("aside", "sidebar widget side-content related-posts"),
    "footer": ("footer", "footer site-footer legal"),
    "notice": ("div", "ad advert sponsored promo cookie-notice consent alert"),
    "form": ("form", "newsletter subscribe login"),
    "comments": ("section", "comments comment-list responses discussion"),
}
_WORDS = [
    "".join(parts) for parts in product("bdklmst", "aeiou", ["", "n", "rta", "ndelo"])
]


def generate_example_pages(count: int, seed: int = 0) -> list[tuple[str, str]]:
    """Generate ``count`` pairs of ``(html, main_text)``, deterministically for a given seed."""
    rng = random.Random(seed)
    return [_PageGenerator(rng).render() for _ in range(count)]


class _PageGenerator:
    def __init__(self, rng: random.Random) -> None:
        self.chance = rng
        self.style = rng.choice(
            ["elements", "elements", "classes", "classes", "both", "none"]
        )
        self.main_text: list[str] = []
        self.in_article = False
        self.box = "td" if rng.random() < 0.1 else "div"

    def render(self) -> tuple[str, str]:
        main_html = self.article() + self.some(
            0.4, self.comments, self.sidebar, self.notice
        )
        if self.maybe(0.5):
            main_html = self.part(
                "main", self.some(0.2, self.menu, self.notice) + main_html
            )
        main_html = (
            self.some(0.25, self.sidebar)
            + main_html
            + self.some(0.35, self.sidebar, self.form)
        )
        body = (
            self.some(0.6, self.header, self.menu, self.notice)
            + self.wrapped(main_html)
            + self.some(0.8, self.footer)
            + self.some(0.2, self.notice)
        )
        if self.maybe(0.15):
            body = (
                self.chance.choice(["<form>", '<div class="page with-sidebar">']) + body
            )
        return f"<html><body>{self.wrapped(body)}</body></html>", "\n\n".join(
            self.main_text
        )

    def article(self) -> str:
        heading_tag = "h1" if self.maybe(0.85) else "h2"
        title = self.content(heading_tag, 1, 14) if self.maybe(0.9) else ""
        self.in_article = True
        if self.maybe(0.25):
            tag = self.chance.choice(["header", "div"])
            class_name = "entry-header" * self.maybe(0.3)
            title = f'<{tag} class="{class_name}">{title}</{tag}>'
        if self.maybe(0.2):
            body = "".join(
                f"<section>{self.content('h2', 1, 8)}{self.flow()}</section>"
                for _ in range(self.chance.randint(2, 4))
            )
        else:
            body = self.flow()
        if self.maybe(0.35):
            body = self.part("body", body)
        boilerplate = self.some(0.12, self.menu, self.footer, self.comments)
        article, self.in_article = (
            title + body + boilerplate * (self.style != "none"),
            False,
        )
        return article if self.maybe(0.07) else self.part("article", article)

    def flow(self) -> str:
        paragraph_tag = self.chance.choice(["div", "span"]) if self.maybe(0.2) else "p"
        blocks = [self.content(paragraph_tag, 30 if self.style == "none" else 1, 150)]
        for _ in range(self.chance.choice([0, 1, 2, 3, 5, 8, 12, 30])):
            blocks.append(
                self.insert()
                if self.maybe(0.3)
                else self.content(paragraph_tag, 1, 200)
            )
        return "<hr>".join(blocks)

    def insert(self) -> str:
        item_range = range(self.chance.randint(2, 4))
        match self.chance.randrange(8):
            case 0:
                return (
                    f"<ul>{''.join(self.content('li', 1, 20) for _ in item_range)}</ul>"
                )
            case 1:
                rows = (
                    "<tr>" + "".join(self.content("td", 1, 5) for _ in item_range)
                    for _ in item_range
                )
                return f"<table>{''.join(rows)}</table>"
            case 2:
                return f"<blockquote>{self.content('p', 3, 50)}</blockquote>"
            case 3:
                return f"<figure><img>{self.content('figcaption', 2, 15)}</figure>"
            case 4 | 5 if self.style != "none":
                return self.chance.choice(
                    [self.notice, self.notice, self.sidebar, self.form]
                )()
            case 4:
                return self.menu()
        return self.content(
            self.chance.choice(["h2", "h3", "pre", "blockquote"]), 1, 12
        )

    def content(self, tag: str, min_words: int, max_words: int) -> str:
        text = self.prose(min_words, max_words)
        self.main_text.append(text)
        words = text.split()
        if self.maybe(0.3):
            start = self.chance.randrange(len(words))
            inline_tag = self.chance.choice(["a", "a", "b"])
            words[start : start + 3] = [
                f"<{inline_tag}>{' '.join(words[start : start + 3])}</{inline_tag}>"
            ]
        return f"<{tag}>{' '.join(words)}</{tag}>"

    def header(self) -> str:
        site_name = self.text(self.chance.choice(["h1", "div", "a"]), 1, 4)
        return self.part(
            "header",
            site_name + self.some(0.5, lambda: self.text("p", 2, 12), self.menu),
        )

    def menu(self) -> str:
        return self.part("menu", self.links())

    def sidebar(self) -> str:
        widgets = self.some(
            0.6, self.links, lambda: self.text("p", 5, 80)
        ) or self.text("p", 5, 40)
        return self.part("sidebar", self.text("h3", 1, 3) * self.maybe(0.7) + widgets)

    def footer(self) -> str:
        text = self.text(self.chance.choice(["p", "span"]), 2, 40)
        return self.part("footer", self.some(0.4, self.links) + text)

    def notice(self) -> str:
        text = self.text(self.chance.choice(["p", "span", "span", "a"]), 1, 50)
        return self.part("notice", text + self.text("a", 1, 2) * self.maybe(0.3))

    def form(self) -> str:
        return self.part(
            "form", self.text("p", 3, 25) + self.text("label", 1, 3) + "<input>"
        )

    def comments(self) -> str:
        tag = self.chance.choice(["div", "li"] + ["article"] * (self.style != "none"))
        posts = (
            f"<{tag}>{self.text('a', 1, 2) * self.maybe(0.8)}{self.text('p', 3, 150)}</{tag}>"
            for _ in range(self.chance.randint(1, 7))
        )
        return self.part(
            "comments", self.text("h3", 1, 3) * self.maybe(0.7) + "".join(posts)
        )

    def links(self) -> str:
        max_words = self.chance.choice([1, 2, 9])
        links = [self.text("a", 1, max_words) for _ in range(self.chance.randint(2, 7))]
        return (
            f"<ul><li>{'<li>'.join(links)}</ul>"
            if self.maybe(0.7)
            else " | ".join(links)
        )

    def part(self, section: str, inner_html: str) -> str:
        tag, classes = _MARKUP[section]
        style = self.style if self.in_article or self.maybe(0.85) else "none"
        has_class = (
            tag in ("div", "section") if style == "elements" else style != "none"
        )
        tag = tag if style in ("elements", "both") else self.box
        element = f'<{tag} class="{self.chance.choice(classes.split()) * has_class}">{inner_html}</{tag}>'
        return f"<table><tr>{element}</table>" if tag == "td" else element

    def wrapped(self, inner_html: str) -> str:
        depth = self.chance.choice([0, 0, 0, 1, 1, 3])
        return "<div>" * depth + inner_html + "</div>" * depth

    def text(self, tag: str, min_words: int, max_words: int) -> str:
        return f"<{tag}>{self.prose(min_words, max_words)}</{tag}>"

    def prose(self, min_words: int, max_words: int) -> str:
        num_words = round(
            min_words * (max_words / min_words) ** self.chance.random() ** 0.6
        )
        words = self.chance.choices(_WORDS, k=num_words)
        punctuation = self.chance.choices(["", ",", "."], [12, 1, 1], k=num_words)
        return " ".join(map(str.__add__, words, punctuation)) + "." * (
            max_words > 14 and self.maybe(0.8)
        )

    def some(self, probability: float, *renderers) -> str:
        return "".join(renderer() for renderer in renderers if self.maybe(probability))

    def maybe(self, probability: float) -> bool:
        return self.chance.random() < probability
