"""Synthetic labelled pages for training an extractor before hand-labelled data is available.

Each page is generated from random site components around an article whose text blocks are
therefore known. Some pages use semantic tags, some descriptive class names, and some neither.
The text is filler, since the model does not depend on vocabulary.
"""

from __future__ import annotations

from random import Random
from string import ascii_lowercase

from pyspark.sql import DataFrame, SparkSession

from recohort.llm.tasks import apply_row_udf
from recohort.llm.webpages.features import HINTS

_SEMANTIC_TAGS = {
    "article": "article",
    "main": "main",
    "menu": "nav",
    "header": "header",
    "footer": "footer",
    "sidebar": "aside",
    "comments": "section",
}

# Probabilities that a site gives a component (a semantic tag, a descriptive class name).
_STYLES = ((1, 0), (1, 0.5), (0.8, 0.9), (0.4, 0.8), (0, 1), (0, 0.6), (0, 0), (0, 0))


def _render_element(start_tag: str, *children: str) -> str:
    return f"<{start_tag}>{''.join(children)}</{start_tag.split()[0]}>"


class _PageGenerator:
    """Generates one page and records its article's text blocks."""

    def __init__(self, seed: int) -> None:
        self.random = Random(seed)
        self.semantic, self.named = self.random.choice(_STYLES)
        self.paragraph_tag = self.random.choice(["p"] * 5 + ["div"])
        self.longest = self.random.choice([4, 10, 30, 80, 80, 200])
        self.headline = self.words(1, 12) + self.random.choice(["", "", "."])
        self.blocks: list[str] = []

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability

    def maybe(self, probability: float, *renderers) -> str:
        """Call each renderer with the given probability and join the results in random order."""
        selected = [render for render in renderers if self.chance(probability)]
        return "".join(
            render() for render in self.random.sample(selected, len(selected))
        )

    def several(self, min_count: int, max_count: int, render) -> str:
        return " ".join(
            render() for _ in range(self.random.randint(min_count, max_count))
        )

    def word(self) -> str:
        return "".join(
            self.random.choices(ascii_lowercase, k=self.random.randint(4, 8))
        )

    def words(self, min_words: int, max_words: int) -> str:
        return " ".join([self.word()] * self.random.randint(min_words, max_words))

    def sentences(self, max_words: int) -> str:
        return self.words(2, max_words) + "."

    def line(self, max_words: int = 30) -> str:
        return _render_element(
            self.random.choice(["p", "p", "div", "span"]), self.sentences(max_words)
        )

    def label(self) -> str:
        return _render_element(
            self.random.choice(["h2", "h3", "h4", "div"]), self.words(1, 3)
        )

    def link(self, max_words: int = 2) -> str:
        return _render_element('a href="/"', self.words(1, max_words))

    def links(self, max_words: int = 2) -> str:
        if self.chance(0.3):
            return self.several(
                2, 8, lambda: self.link(max_words) + self.maybe(0.3, lambda: " |")
            )
        return _render_element(
            "ul",
            self.several(2, 8, lambda: _render_element("li", self.link(max_words))),
        )

    def box(self, kind: str | None, *children: str) -> str:
        tag = _SEMANTIC_TAGS.get(kind, "div") if self.chance(self.semantic) else "div"
        class_names = self.maybe(0.7, self.word)
        hint_probability = (
            self.named if kind in _SEMANTIC_TAGS else self.named + self.semantic
        )
        if kind and self.chance(hint_probability):
            class_names += " " + self.random.choice(HINTS[kind].split())
        inner_html = (
            _render_element("div", *children)
            if self.chance(0.12)
            else "".join(children)
        )
        return _render_element(f'{tag} class="{class_names}"', inner_html)

    def menu(self) -> str:
        return self.box("menu", self.links())

    def masthead(self) -> str:
        site_name = self.link() if self.chance(0.7) else self.words(1, 3)
        logo = _render_element(self.random.choice(["div", "div", "h1"]), site_name)
        return self.box(
            "header", logo, self.maybe(0.4, self.menu, lambda: self.line(12))
        )

    def notice(self) -> str:
        return self.box("notice", self.line(60), self.maybe(0.4, self.link, self.line))

    def advert(self) -> str:
        return self.box("advert", self.maybe(0.3, self.label, self.link), self.line())

    def form(self) -> str:
        form = _render_element(
            "form",
            self.maybe(0.6, self.label, self.line),
            _render_element("label", self.words(1, 3)),
        )
        return self.box("form", form) if self.chance(0.4) else form

    def social(self) -> str:
        return self.box("social", self.maybe(0.3, self.label), self.links())

    def byline(self) -> str:
        return self.box("byline", self.words(1, 3), " ", self.maybe(0.6, self.link))

    def hidden(self) -> str:
        tag = self.random.choice(["div hidden", 'p style="display:none"'])
        return _render_element(tag, self.sentences(40))

    def sidebar(self) -> str:
        def render_teaser() -> str:
            return _render_element(
                "div", _render_element("h4", self.link(8)), self.line()
            )

        renderers = (
            lambda: self.links(8),
            lambda: self.several(2, 4, render_teaser),
            lambda: self.line(90),
        )
        return self.box(
            "sidebar", self.maybe(0.7, self.label), self.maybe(0.55, *renderers)
        )

    def comments(self) -> str:
        item_tag = self.random.choice(["div", "div", "li", "article"])
        max_words = self.random.randint(9, 150)
        class_name = "comment" if self.chance(self.named) else self.word()
        author_tag = self.random.choice(["div", "p", "b", "span", 'a href="/"'])

        def render_comment() -> str:
            body = self.several(
                1, 2, lambda: _render_element("p", self.sentences(max_words))
            )
            return _render_element(
                f'{item_tag} class="{class_name}"',
                _render_element(author_tag, self.words(1, 3)),
                body,
            )

        thread = self.several(1, 7, render_comment)
        thread = _render_element("ol", thread) if item_tag == "li" else thread
        return self.box(
            "comments", self.maybe(0.7, self.label), thread, self.maybe(0.3, self.form)
        )

    def footer(self) -> str:
        tag = self.random.choice(["p", "span"])
        copyright_notice = _render_element(
            tag, "© " * self.chance(0.7), self.sentences(25)
        )
        return self.box(
            "footer",
            self.maybe(0.4, self.links, lambda: self.line(60)),
            copyright_notice,
        )

    def block(self, tag: str, text: str) -> str:
        self.blocks.append(text)
        first, _, rest = text.partition(" ")
        has_link = len(rest) > 2 * len(first) and self.chance(0.25)
        return _render_element(
            tag, f'<a href="/">{first}</a> {rest}' if has_link else text
        )

    def paragraph(self) -> str:
        text = (
            self.sentences(self.longest)
            if self.chance(0.9)
            else self.words(1, self.longest)
        )
        return self.block(self.paragraph_tag, text)

    def subheading(self) -> str:
        return self.block(self.random.choice(["h2", "h3"]), self.words(1, 8))

    def bullets(self) -> str:
        suffix = self.random.choice(["", "."])
        return _render_element(
            "ul",
            self.several(2, 6, lambda: self.block("li", self.words(1, 14) + suffix)),
        )

    def table(self) -> str:
        def render_row() -> str:
            return _render_element(
                "tr", self.several(2, 3, lambda: self.block("td", self.words(1, 4)))
            )

        return _render_element("table", self.several(2, 4, render_row))

    def inset(self) -> str:
        outer_tag, inner_tag = self.random.choice(
            [
                ("blockquote", "p"),
                ("i", "blockquote"),
                ("i", "pre"),
                ("figure", "figcaption"),
            ]
        )
        return _render_element(
            outer_tag,
            self.block(inner_tag, self.words(3, 30) + self.random.choice(["", "."])),
        )

    def passage(self) -> str:
        boilerplate_renderers = (
            self.advert,
            self.advert,
            self.sidebar,
            self.form,
            self.notice,
            self.hidden,
        )
        boilerplate_probability = 0.035 if self.named + self.semantic >= 1 else 0
        return (
            self.paragraph()
            + self.maybe(0.06, self.subheading, self.bullets, self.table, self.inset)
            + self.maybe(boilerplate_probability, *boilerplate_renderers)
            + self.maybe(0.02, self.social, self.menu, self.form)
        )

    def section(self) -> str:
        tag = "section" if self.semantic else "div"
        return _render_element(
            tag, self.maybe(0.7, self.subheading), self.several(1, 3, self.passage)
        )

    def title(self) -> str:
        self.blocks.append(self.headline)
        title = _render_element(
            self.random.choice(["h1"] * 6 + ["h2", "div"]), self.headline
        )
        title += self.maybe(0.15, self.byline, self.social)
        return (
            self.box(self.random.choice(["header", None]), title)
            if self.chance(0.2)
            else title
        )

    def story(self) -> str:
        title = self.maybe(0.92, self.title)
        if self.chance(0.2):
            body = self.several(2, 4, self.section)
        else:
            body = self.several(1, self.random.choice([1, 4, 10]), self.passage)
        body = self.box("main", body) if self.chance(0.3) else body
        body += self.maybe(0.1, self.social, self.comments, self.form)
        body += self.maybe(
            0.1 * (self.named + self.semantic), self.sidebar, self.footer
        )
        if self.chance(0.1):
            return title + self.box("article", body)
        return self.box(self.random.choice(["article"] * 5 + ["main"]), title, body)

    def body(self) -> str:
        if self.chance(0.05):
            return self.maybe(0.5, self.title) + self.several(1, 3, self.paragraph)
        if self.chance(0.02):
            return self.block("span", self.words(1, 40) + self.random.choice(["", "."]))
        boilerplate_probability = self.random.choice([0.1, 0.3, 0.5, 0.7])
        main_column = self.maybe(
            boilerplate_probability / 2, self.menu, self.advert, self.notice
        )
        main_column += self.maybe(0.96, self.story)
        main_column += self.maybe(
            boilerplate_probability,
            self.comments,
            self.sidebar,
            self.advert,
            self.form,
            self.social,
        )
        columns = [self.box("main", main_column) if self.chance(0.6) else main_column]
        columns.insert(
            self.random.randint(0, 1),
            self.maybe(boilerplate_probability, self.sidebar, self.sidebar),
        )
        if self.chance(0.1):
            columns = [
                _render_element(
                    "table",
                    _render_element(
                        "tr", *[_render_element("td", column) for column in columns]
                    ),
                )
            ]
        elif self.chance(0.4):
            columns = [
                self.box(self.random.choice([None, "main", "main", "byline"]), *columns)
            ]
        page = self.maybe(0.7, self.masthead, self.menu)
        page += self.maybe(boilerplate_probability, self.notice, self.advert)
        page += (
            "".join(columns)
            + self.maybe(0.9, self.footer)
            + self.maybe(boilerplate_probability / 2, self.notice)
        )
        return _render_element(
            self.random.choice(["span"] * 6 + ["div"] * 3 + ["form"]), page
        )


def compose_page(seed: int) -> tuple[str, str]:
    """Generate a page from ``seed`` and return its HTML and main text."""
    generator = _PageGenerator(seed)
    title = generator.random.choice(
        [
            generator.headline,
            f"{generator.headline} | {generator.word()}",
            generator.word(),
        ]
    )
    html = _render_element(
        "html",
        _render_element("head", _render_element("title", title)),
        _render_element("body", generator.body()),
    )
    return html, "\n".join(generator.blocks)


def generate_synthetic_pages(spark: SparkSession, num_pages: int = 1500) -> DataFrame:
    """Generate labelled ``html`` and ``text`` rows that can be unioned with hand-labelled pages."""
    page = apply_row_udf(compose_page, "html string, text string", "id")
    return spark.range(num_pages).select(page.alias("page")).select("page.*")
