"""Labelled practice pages for the block labeller.

No page comes with labels, so practice pages are laid out by rule from the text
of real ones: an article somewhere in the page, and around and inside it the
furniture that sites put there.  Which words stand where is random, so only
structure, length, links and neighbours can tell article from furniture.
"""

from __future__ import annotations

import random

from spendlens.llm.page_blocks import Block, Path

#: Elements, with class words, that hold an article.
ARTICLE = ["article", "main", "main article", "div.content", "div.main.content article", "div.post", "div.entry.content",
           "section.story", "div.article.body", "div", "main div.text", "div.page article.post"]
#: Elements, with class words, that hold something else.
FURNITURE = [
    "nav", "nav.menu", "header", "header nav", "div.header", "div.menu", "div.navbar", "div.nav", "div.breadcrumb", "ul.menu",
    "footer", "div.footer", "aside", "aside.sidebar", "div.sidebar", "div.widget", "div.ad", "div.ads", "div.advert",
    "div.advertisement", "div.sponsored", "div.promo", "div.banner", "div.cookie", "div.cookie.notice", "div.cookie.banner",
    "div.consent", "div.notice", "div.popup", "div.modal", "div.newsletter", "div.subscribe", "form", "form.search", "div.login",
    "div.related", "div.recommended", "div.share", "div.social", "div.tags", "div.copyright", "div.legal",
]
COMMENTS = ["section.comments", "div.comments", "div.comment", "div.comments ol.comment.list", "section.discussion", "div.replies",
            "div.reader.comments", "div.disqus"]


def _path(spec: str) -> tuple[str, ...]:
    return tuple(part if k == 0 else f".{part}" for element in spec.split() for k, part in enumerate(element.split(".")))


def _block(text: str, path: tuple[str, ...], linked: float) -> Block:
    return Block(text, Path().below(*path), linked)


def _text(rng: random.Random, words: list[str], low: int, high: int) -> str:
    n = int(low * (high / low) ** rng.random())
    return " ".join(rng.choices(words, k=n))


def practice_page(rng: random.Random, words: list[str]) -> list[tuple[Block, int]]:
    """Blocks with their labels: 1 for the article's text, 0 for the rest."""
    root = ("html", "body", *rng.choice([(), ("div",), ("div", ".wrapper"), ("div", ".container", "div", ".row")]))

    def furniture(spec, base):
        path, linked = base + _path(spec), rng.random() < 0.5
        if linked:
            return [(_block(_text(rng, words, 1, 4), (*path, "ul", "li"), 1.0), 0) for _ in range(rng.randint(1, 8))]
        leaf = rng.choice([(), ("p",), ("div",), ("span",), ("h3",)])
        return [(_block(_text(rng, words, 2, 60), path + leaf, rng.choice([0.0, 0.0, 0.3])), 0) for _ in range(rng.randint(1, 3))]

    def remarks(base):
        path = base + _path(rng.choice(COMMENTS))
        return [(_block(_text(rng, words, 2, 60), (*path, rng.choice(["p", "div", "li"])), 0.0), 0) for _ in range(rng.randint(1, 5))]

    base = root + _path(rng.choice(ARTICLE))
    article = [(_block(_text(rng, words, 2, 12), (*base, *rng.choice([(), ("header",)]), "h1"), 0.0), 1)] if rng.random() < 0.9 else []
    for _ in range(int(40 ** rng.random())):
        leaf = rng.choice([("p",)] * 8 + [("h2",), ("h3",), ("ul", "li"), ("blockquote",), ("blockquote", "p"), ("pre",), ("table", "tr", "td"), ("div",), ("figure", "figcaption")])
        article.append((_block(_text(rng, words, 1, 150), base + leaf, 0.0 if rng.random() < 0.9 else 0.2), 1))
        if rng.random() < 0.05:
            article += furniture(rng.choice(FURNITURE), base)
    if rng.random() < 0.3:
        article += remarks(base)
    before = [b for _ in range(rng.randint(0, 4)) for b in furniture(rng.choice(FURNITURE), root)]
    after = [b for _ in range(rng.randint(0, 4)) for b in furniture(rng.choice(FURNITURE), root)]
    return before + article + (remarks(root) if rng.random() < 0.3 else []) + after
