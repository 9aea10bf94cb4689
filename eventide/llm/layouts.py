"""Labelled pages for training the block labeller, composed from common page layouts.

The pages are made up: their words are random letters, apart from the few that mark page
furniture in practice. What they teach is how articles and the parts around them are built.
"""

from __future__ import annotations

import random
import re
from typing import NamedTuple


class Block(NamedTuple):
    """A text block of a page, with the elements around it from the root down."""
    path: tuple[str, ...]
    text: str


# Elements that hold articles, and those that hold each kind of page furniture, written as an
# element name followed by its classes, id or role.
ARTICLES = ("article", "article", "article post", "main", "main content", "section article", "div content", "div main",
            "div post", "div entry content", "div article body", "div story", "div text", "div post content")
FURNITURE = {
    "menu": ("nav", "nav", "nav navbar", "div menu", "div nav", "div navigation", "ul menu", "div breadcrumbs",
             "div pagination", "div tags", "div toc"),
    "header": ("header", "header", "header site header", "div header", "div masthead", "div banner", "div logo",
               "div topbar"),
    "footer": ("footer", "footer", "footer", "div footer", "div copyright", "div legal", "div bottom"),
    "sidebar": ("aside", "aside", "aside sidebar", "div sidebar", "div widget", "div related", "div recommended",
                "div trending", "section related", "div author bio"),
    "notice": ("div notice", "div cookie banner", "div cookies", "div consent", "div alert", "div message", "div popup",
               "div modal", "div disclaimer", "div warning", "aside notice", "p notice"),
    "advert": ("div ad", "div ad", "div ads", "div advert", "div advertisement", "div sponsored", "div promo",
               "aside ad", "p ad", "div banner ad"),
    "form": ("form", "form", "form search", "div newsletter", "div subscribe", "div signup", "div login", "fieldset"),
    "comments": ("section comments", "div comments", "div comments", "div comment", "ol commentlist", "ul comments",
                 "div replies", "div discussion", "div responses"),
    "share": ("div share", "div social", "ul share", "div follow"),
}
_PLAIN = ("html body div p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table tr td th thead tbody blockquote pre figure figcaption "
          "title page wrapper container row comment comments body")
TELLING_NAMES = frozenset(re.findall("[a-z]+[1-6]?", " ".join(
    [_PLAIN, *ARTICLES, *(place for places in FURNITURE.values() for place in places)])))
FURNITURE_WORDS = {
    "menu": "home about contact news products services archive next previous".split(),
    "header": "welcome search login menu".split(),
    "footer": "© copyright rights reserved privacy terms imprint contact ·".split(),
    "sidebar": "related popular latest more read also about author".split(),
    "notice": "cookies accept policy we use this site notice consent agree".split(),
    "advert": "advertisement sponsored buy now offer sale free deal".split(),
    "form": "email subscribe name password search send submit sign".split(),
    "comments": "comments reply says wrote ago anonymous posted thanks".split(),
    "share": "share tweet follow print".split(),
}
LETTERS = "aaabcdeeeefghiiijklmnooopqrrssttuuvwxyzäéñöß"


class _Language:
    """Words of one page: a few very common ones, often signs among them, and many rare ones."""

    def __init__(self, source: random.Random) -> None:
        self.source = source
        self.common = [self.word(1, 4) for _ in range(12)] + source.choices(("|", "-", "·", "%", "2024", "a@b.example"), k=2)
        self.commonness = source.choice((0.0, 0.3, 0.6))
        self.ending = source.choice((".", ".", ".", ".", "", "!!", "|"))

    def word(self, least: int, most: int) -> str:
        return "".join(self.source.choices(LETTERS, k=self.source.randint(least, most)))

    def text(self, count: int, marks: tuple[str, ...] | list[str] = ()) -> str:
        """``count`` words, up to three of them from ``marks``."""
        source = self.source
        words = [source.choice(self.common) if source.random() < self.commonness else self.word(1, 11)
                 for _ in range(count)]
        for _ in range(source.randint(0, 3) if marks else 0):
            words[source.randrange(count)] = source.choice(marks)
        return " ".join(words).capitalize() + (self.ending if count > 3 or source.random() < 0.4 else "")


def _container(source: random.Random) -> tuple[str, ...]:
    """Elements around an article: half of them tell what they hold, the others have no class,
    or are missing altogether. Classes made by a program read like none."""
    if source.random() < 0.5:
        return (source.choice(ARTICLES),)
    return tuple(source.choice(("div", "div", "section")) for _ in range(source.choice((0, 1, 1, 2, 2, 3))))


def _article(source: random.Random, language: _Language, path: tuple[str, ...]) -> list[tuple[Block, int]]:
    """A heading, then paragraphs, subheadings, lists, quotes and cells, some of them very short."""
    inner = source.choice(((), (), (), ("div",), ("div body",), ("section",)))
    heading = source.choice((("h1",), ("h1",), ("h1 title",), ("header", "h1"), ("h2",)))
    blocks = [(Block(path + heading, language.text(source.randint(1, 14))), 1)] if source.random() < 0.9 else []
    plain = source.random() < 0.6
    for _ in range(source.choice((1, 1, 2, 3, 4, 6, 9, 14))):
        kind = ("p",) if plain else source.choice((("p",),) * 8 + (
            ("h2",), ("h3",), ("ul", "li"), ("ol", "li"), ("blockquote", "p"), ("blockquote",), ("pre",), (),
            ("table", "tr", "td"), ("figure", "figcaption"), ("div",)))
        length = source.choice((1, 3, 6, 12, 30, 60, 120))
        for _ in range(source.randint(2, 5) if kind[-1:] in (("li",), ("td",)) else 1):
            blocks.append((Block(path + inner + kind, language.text(length)), 1))
    return blocks


def _furniture(source: random.Random, language: _Language, kind: str,
               path: tuple[str, ...]) -> list[tuple[Block, int]]:
    """A menu is many short blocks; other kinds run from a word to whole paragraphs."""
    path += (source.choice(FURNITURE[kind]),)
    if kind in ("menu", "share"):
        path += source.choice((("ul", "li"), ("ul", "li"), ("li",), ()))
        count, lengths = source.randint(1, 9), (1, 1, 2, 3)
    elif kind == "comments":
        path += source.choice(((), ("div comment",), ("li comment",), ("article comment",), ("div",)))
        count, lengths = source.randint(1, 6), (2, 8, 20, 50, 90)
    else:
        count, lengths = source.randint(1, 3), (1, 3, 7, 12, 25, 45)
    leaves = ((), ("p",), ("p",), ("div",), ("h3",)) if kind not in ("menu", "share") else ((),)
    return [(Block(path + source.choice(leaves), language.text(source.choice(lengths), FURNITURE_WORDS[kind])), 0)
            for _ in range(count)]


def training_pages(count: int, seed: int = 0) -> list[list[tuple[Block, int]]]:
    """``count`` pages as blocks with label 1 for article text and 0 for everything else."""
    source = random.Random(seed)
    pages = []
    for _ in range(count):
        language = _Language(source)
        root = ("html", "body", *source.choice(((), (), ("div",), ("div page",), ("div wrapper", "div container"))))
        some = lambda kinds, share: [kind for kind in kinds if source.random() < share]
        before = some(("notice", "header", "menu", "menu", "advert", "form", "sidebar"), 0.4)
        after = some(("share", "form", "advert", "comments", "sidebar", "notice", "menu"), 0.35)
        path = root + source.choice(((), (), ("main",), ("div row",), ("form",))) + _container(source)
        article = _article(source, language, path)
        for kind in some(("advert", "share", "sidebar", "form", "comments", "notice", "menu"), 0.12):
            at = source.randint(1, len(article))
            article[at:at] = _furniture(source, language, kind, path)
        page = [block for kind in before for block in _furniture(source, language, kind, root)] + article
        page += [block for kind in after for block in _furniture(source, language, kind, root)]
        pages.append(page + (_furniture(source, language, "footer", root) if source.random() < 0.8 else []))
    return pages
