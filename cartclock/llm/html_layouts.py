"""Synthetic labelled pages in common layouts, for training an extractor when no labelled data is available.

The pages contain placeholder text. Each marks up its sections in one of three ways: HTML5 semantic tags,
descriptive class names, or opaque class names, which force the model to learn from text and structure too.
"""

import random
import string
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cartclock.llm.html_features import ROLE_KEYWORDS
from cartclock.sources.tables import create_small_df

_SEMANTIC_TAGS = {
    "content": ("article", "article", "main"),
    "menu": ("nav",),
    "header": ("header",),
    "footer": ("footer",),
    "sidebar": ("aside",),
    "form": ("form",),
}
_PARAGRAPH_TEMPLATES = (
    '<p class="text">{}</p>',
    "<div>{}</div>",
    '<div class="para">{}</div>',
    '<div class="text">{}</div>',
    '<div class="block"><p>{}</p></div>',
    "<section><p>{}</p></section>",
)
_BOILERPLATE_PHRASES = {
    "notice": ("We use cookies.", "Read our privacy policy."),
    "advert": ("Advertisement", "Sponsored:"),
    "footer": ("&copy; 2020", "All rights reserved."),
    "form": ("Subscribe to our newsletter.", "Log in"),
    "byline": ("Posted by",),
}


def generate_synthetic_pages(
    spark: SparkSession, count: int = 1_000, seed: int = 0
) -> DataFrame:
    """Return ``count`` synthetic pages with columns ``html`` and ``main_text``."""
    return create_small_df(
        spark,
        (generate_synthetic_page(seed, index) for index in range(count)),
        "html string, main_text string",
    )


def generate_synthetic_page(seed: int, index: int) -> tuple[str, str]:
    """Return the HTML and main text of one synthetic page."""
    builder = _SyntheticPageBuilder(random.Random(f"{seed}:{index}"))
    return builder.page(), "\n\n".join(builder.main_blocks)


class _SyntheticPageBuilder:
    def __init__(self, rng: random.Random) -> None:
        self.main_blocks: list[str] = []
        self._draw = rng
        self._naming = rng.choice(("tags", "tags", "classes", "classes", "none"))
        self._title = self._words(2, 10)
        self._paragraph_form = (
            rng.choice(_PARAGRAPH_TEMPLATES) if self._chance(0.35) else "<p>{}</p>"
        )

    def page(self) -> str:
        leading_boilerplate = self._some(
            0.6, self._notice, self._header, self._menu, self._advert
        )
        content = self._article() if self._chance(0.95) else ""
        content += self._some(
            0.35, self._advert, self._teasers, self._comments, self._form
        )
        columns = [
            self._wrap(content) if self._chance(0.5) else content,
            self._some(0.5, self._sidebar),
        ]
        self._draw.shuffle(columns)
        if self._naming != "tags" and self._chance(0.15):
            columns = [
                "<table><tr>",
                *(f"<td>{column}</td>" for column in columns),
                "</tr></table>",
            ]
        body = (
            leading_boilerplate
            + "".join(columns)
            + self._some(0.9, self._footer)
            + self._some(0.2, self._notice)
        )
        if self._chance(0.15):
            class_suffix = self._draw.choice(
                ("sidebar", "comments", "ads", "menu", "header", "footer")
            )
            body = (
                f"<form>{body}</form>"
                if self._chance(0.2)
                else f'<div class="page has-{class_suffix}">{body}</div>'
            )
        title = self._draw.choice(
            (self._title, f"{self._title} | {self._words(1, 2)}", self._words(1, 4))
        )
        return f"<html><head><title>{title}</title></head><body>{body}</body></html>"

    def _article(self) -> str:
        heading = (
            self._main(self._draw.choice(("h1",) * 5 + ("h2",)), self._title)
            if self._chance(0.8)
            else ""
        )
        heading += self._some(
            0.25 * (self._naming != "none"), lambda: self._remark("byline", 2, 6)
        )
        if self._chance(0.25):
            heading = self._part("header", heading)
        if self._chance(0.12):
            tag = "section" if self._naming == "tags" else "div"
            body = self._repeat(
                2,
                4,
                lambda: f"<{tag}>{self._subheading()}{self._repeat(1, 3, self._passage)}</{tag}>",
            )
        else:
            body = self._paragraph() + self._repeat(
                0, self._draw.choice((2, 6, 14)), self._passage
            )
        if self._chance(0.3):
            body = self._named("div", "content", body)
        article = (
            heading
            + body
            + self._some(0.12, self._teasers, self._footer, self._comments)
        )
        return self._part("content", article) if self._chance(0.93) else article

    def _passage(self) -> str:
        renderers = (
            self._subheading,
            self._list,
            self._quote,
            self._table,
            self._inset,
            self._inset,
        )
        return (
            self._draw.choice(renderers)() if self._chance(0.35) else ""
        ) + self._some(0.9, self._paragraph)

    def _paragraph(self) -> str:
        words = (
            self._sentences(1, self._draw.choice((4, 30, 60, 150)))
            + self._some(0.03, self._stock_phrase)
        ).split()
        self.main_blocks.append(" ".join(words))
        if len(words) > 3 and self._chance(0.3):
            link_start = self._draw.randrange(len(words) - 1)
            words[link_start : link_start + 2] = [
                f'<a href="/">{words[link_start]} {words[link_start + 1]}</a>'
            ]
        return self._paragraph_form.format(" ".join(words))

    def _stock_phrase(self) -> str:
        return f" {self._draw.choice(_BOILERPLATE_PHRASES['notice'])}"

    def _subheading(self) -> str:
        return self._main(
            self._draw.choice(("h2", "h2", "h3", "h4")), self._words(1, 8)
        )

    def _list(self) -> str:
        list_tag, item_tag = self._draw.choice(
            (("ul", "li"), ("ul", "li"), ("ol", "li"), ("dl", "dd"))
        )
        return f"<{list_tag}>{self._repeat(2, 5, lambda: self._main(item_tag, self._sentences(1, 14)))}</{list_tag}>"

    def _quote(self) -> str:
        tag_pairs = (
            ("blockquote", "p"),
            ("figure", "figcaption"),
            ("", "blockquote"),
            ("", "pre"),
        )
        outer_tag, inner_tag = self._draw.choice(tag_pairs)
        quote = self._main(inner_tag, self._sentences(3, 40))
        return f"<{outer_tag}>{quote}</{outer_tag}>" if outer_tag else quote

    def _table(self) -> str:
        def render_row(cell_tag: str) -> str:
            return f"<tr>{self._repeat(2, 3, lambda: self._main(cell_tag, self._words(1, 4)))}</tr>"

        return f"<table>{render_row('th')}{self._repeat(1, 2, lambda: render_row('td'))}</table>"

    def _inset(self) -> str:
        if self._naming == "none":
            return self._draw.choice((self._teasers, self._form, self._hidden))()
        return self._draw.choice(
            (
                self._advert,
                self._advert,
                self._teasers,
                self._form,
                self._notice,
                self._sidebar,
            )
        )()

    def _hidden(self) -> str:
        return f'<div style="display:none">{self._sentences(3, 30)}</div>'

    def _header(self) -> str:
        tag = self._draw.choice(("div", "div", "p", "h1"))
        site_name = self._words(1, 3)
        logo = f"<{tag}>{self._link(1, 3) if self._chance(0.6) else site_name}</{tag}>"
        return self._part(
            "header", logo + self._some(0.4, lambda: self._text(3, 14), self._menu)
        )

    def _menu(self) -> str:
        return self._part("menu", self._links(1, 2))

    def _teasers(self) -> str:
        card_tag = self._draw.choice(("div", "article"))
        heading_tag = self._draw.choice(("h2", "h3"))

        def render_card() -> str:
            return f"<{card_tag}><{heading_tag}>{self._link(3, 9)}</{heading_tag}>{self._text(8, 30)}</{card_tag}>"

        entries = (
            self._repeat(2, 4, render_card) if self._chance(0.35) else self._links(1, 9)
        )
        entries = self._some(0.6, self._caption) + entries
        return (
            self._part("teasers", entries)
            if self._chance(0.7)
            else f"<div>{entries}</div>"
        )

    def _sidebar(self) -> str:
        widgets = self._some(
            0.5, self._caption, lambda: self._text(8, 60), self._teasers, self._advert
        )
        return self._part(
            "sidebar", widgets + self._some(0.6, lambda: self._links(1, 6))
        )

    def _comments(self) -> str:
        tag = self._draw.choice(
            ("div", "div", "li", "article" if self._naming == "tags" else "div")
        )
        opening_tag = (
            self._named(tag, "comments", "").removesuffix(f"</{tag}>")
            if self._chance(0.6)
            else f"<{tag}>"
        )
        has_authors = self._chance(0.7)
        has_reply_links = self._chance(0.4)

        def render_comment() -> str:
            author = (
                f"<div>{self._words(1, 3)}{self._draw.choice(('', ' says:'))}</div>"
                if has_authors
                else ""
            )
            reply_link = '<div><a href="#">Reply</a></div>' if has_reply_links else ""
            return f"{opening_tag}{author}<p>{self._sentences(3, 70)}</p>{reply_link}</{tag}>"

        heading = self._draw.choice(
            ("", "<h2>Comments</h2>", "<h3>3 replies</h3>", self._caption())
        )
        entries = self._repeat(1, 6, render_comment)
        return self._part(
            "comments", heading + (f"<ol>{entries}</ol>" if tag == "li" else entries)
        )

    def _form(self) -> str:
        fields = f"<label>{self._words(1, 4)}</label><input><button>{self._words(1, 2)}</button>"
        return (
            f"<form>{self._some(0.5, lambda: self._text(4, 25, 'form'))}{fields}</form>"
        )

    def _footer(self) -> str:
        return self._part(
            "footer",
            self._some(0.4, lambda: self._links(1, 3)) + self._text(2, 30, "footer"),
        )

    def _notice(self) -> str:
        return self._part(
            "notice",
            self._text(5, 40, "notice")
            + self._some(0.5, lambda: "<button>OK</button>"),
        )

    def _advert(self) -> str:
        return (
            self._part("advert", self._link(3, 12))
            if self._chance(0.3)
            else self._remark("advert", 2, 30)
        )

    def _remark(self, role: str, min_words: int, max_words: int) -> str:
        return self._part(role, self._text(min_words, max_words, role))

    def _caption(self) -> str:
        tag = self._draw.choice(("h2", "h3", "h4"))
        return f"<{tag}>{self._words(1, 3)}</{tag}>"

    def _links(self, min_words: int, max_words: int) -> str:
        if self._chance(0.3):
            return self._repeat(2, 6, lambda: f"{self._link(min_words, max_words)} | ")
        return f"<ul>{self._repeat(2, 6, lambda: f'<li>{self._link(min_words, max_words)}</li>')}</ul>"

    def _link(self, min_words: int, max_words: int) -> str:
        return f'<a href="/">{self._words(min_words, max_words)}</a>'

    def _text(self, min_words: int, max_words: int, role: str | None = None) -> str:
        text = self._sentences(min_words, max_words)
        if role and self._chance(0.5):
            text = f"{self._draw.choice(_BOILERPLATE_PHRASES[role])} {text}"
        return f"<p>{text}</p>" if self._chance(0.6) else text

    def _part(self, role: str, inner_html: str) -> str:
        if self._naming == "tags" and role in _SEMANTIC_TAGS and self._chance(0.9):
            tag = self._draw.choice(_SEMANTIC_TAGS[role])
            return f"<{tag}>{inner_html}</{tag}>"
        return self._named(
            "section" if self._naming == "tags" and self._chance(0.3) else "div",
            role,
            inner_html,
        )

    def _named(self, tag: str, role: str, inner_html: str) -> str:
        if self._naming == "none" or self._chance(0.05):
            return f'<{tag} class="c{self._draw.randrange(1000)}">{inner_html}</{tag}>'
        return f'<{tag} class="{self._draw.choice(ROLE_KEYWORDS[role].split())}">{inner_html}</{tag}>'

    def _wrap(self, inner_html: str) -> str:
        return (
            f"<main>{inner_html}</main>"
            if self._naming == "tags"
            else self._named("div", "content", inner_html)
        )

    def _main(self, tag: str, text: str) -> str:
        self.main_blocks.append(text)
        return f"<{tag}>{text}</{tag}>"

    def _sentences(self, min_words: int, max_words: int) -> str:
        return self._words(min_words, max_words) + ("." if self._chance(0.85) else "")

    def _words(self, min_words: int, max_words: int) -> str:
        starts = self._draw.choices(
            range(20), k=self._draw.randint(min_words, max_words)
        )
        return " ".join(
            string.ascii_lowercase[start : start + 2 + start % 7] for start in starts
        ).capitalize()

    def _repeat(self, min_count: int, max_count: int, render: Callable[[], str]) -> str:
        return "".join(
            render() for _ in range(self._draw.randint(min_count, max_count))
        )

    def _some(self, probability: float, *renderers: Callable[[], str]) -> str:
        return "".join(render() for render in renderers if self._chance(probability))

    def _chance(self, probability: float) -> bool:
        return self._draw.random() < probability
