"""Synthetic labelled pages based on common site layouts, for bootstrapping a model.

The model uses structure rather than vocabulary, so the text is random. Pages range from semantic
markup, through containers with descriptive classes and ids, to containers with uninformative or
misleading ones. Hand-labelled pages from the target sites are better training data, and can
supplement or replace these.
"""

import random
import string
from collections.abc import Callable

from kioskflow.llm.extraction.naming_habits import SiteNamingConvention

SEMANTIC_TAGS = {
    "content": ("article", "article", "main"),
    "menu": ("nav",),
    "header": ("header",),
    "footer": ("footer",),
    "sidebar": ("aside",),
}


def generate_labelled_pages(count: int, seed: int = 0) -> list[tuple[str, str]]:
    """Generate `count` synthetic (HTML, main text) pairs."""
    rng = random.Random(seed)
    return [_PageGenerator(rng).page() for _ in range(count)]


class _BoilerplateGenerator:
    """Generates the boilerplate around an article, following a single site's conventions."""

    def __init__(self, rng: random.Random) -> None:
        self._rng = rng
        self._names = SiteNamingConvention(rng)
        self._semantic = rng.choice((0, 0, 0.5, 1, 1))

    def _menu(self) -> str:
        if self._chance(0.2 * self._names.telling):
            return _render_tag("ul", self._link_items(2), self._names.revealing("menu"))
        return self._box("menu", self._links(2) + self._some(self._teasers, chance=0.1))

    def _teasers(self) -> str:
        max_count = self._rng.choice((4, 4, 20))
        return self._repeat(
            1, max_count, lambda: _render_tag("p", self._prose(10, 90, 0.9))
        )

    def _cards(self) -> str:
        tag = self._rng.choice(("div", "li", "article"))
        return self._repeat(
            1,
            4,
            lambda: _render_tag(tag, _render_tag("h3", self._link(9)) + self._remark()),
        )

    def _header(self) -> str:
        site_name = self._link(3) if self._chance(0.6) else self._words(1, 3)
        brand = _render_tag(self._rng.choice(("h1", "div", "div")), site_name)
        return self._box("header", brand + self._some(self._remark, self._menu))

    def _footer(self) -> str:
        return self._box("footer", self._some(lambda: self._links(3)) + self._remark())

    def _sidebar(self) -> str:
        inner_html = self._some(
            self._label, lambda: self._links(9), self._remark, chance=0.6
        )
        inner_html += self._some(self._teasers, self._cards, chance=0.15)
        return self._box("sidebar", inner_html or self._links(9))

    def _notice(self) -> str:
        if self._chance(0.2 * self._names.telling):
            return _render_tag("p", self._prose(3, 40), self._names.revealing("notice"))
        return self._box("notice", self._remark() + self._some(lambda: self._link(2)))

    def _advert(self) -> str:
        if self._chance(0.4 * self._names.telling):
            tag = self._rng.choice(("p", "span", "ins", "a"))
            return _render_tag(tag, self._prose(3, 40), self._names.revealing("advert"))
        ad_text = self._remark()
        return self._box(
            "advert", _render_tag("a", ad_text) if self._chance(0.4) else ad_text
        )

    def _form(self) -> str:
        if self._chance(0.35):
            return self._box("form", self._links(1))
        introduction = self._some(self._label, self._remark)
        if self._chance(0.3):
            return self._box("form", introduction + _render_tag("form", self._fields()))
        return _render_tag(
            "form", introduction + self._fields(), self._names.of_part("form")
        )

    def _fields(self) -> str:
        template = self._rng.choice(("{}", "<p>{}</p>", "<div>{}</div>"))
        control = "<input>" * self._chance(0.9)
        return self._repeat(
            1,
            3,
            lambda: template.format(_render_tag("label", self._words(1, 4) + control)),
        )

    def _comments(self) -> str:
        tag = self._rng.choice(("div", "div", "li", "article"))
        names = self._rng.choice(("", self._names.of_part("comments")))
        text_names = self._rng.choice(("", "", self._names.of_part("content")))
        has_author = self._chance(0.75)

        def render_comment() -> str:
            author = _render_tag(
                "div", _render_tag(self._rng.choice(("a", "b")), self._words(1, 4))
            )
            body = _render_tag("p", self._prose(3, 90, 0.8), text_names)
            return _render_tag(tag, author * has_author + body, names)

        thread = self._some(self._label) + self._repeat(1, 5, render_comment)
        return self._box("comments", thread + self._some(self._form, chance=0.2))

    def _links(self, max_words: int) -> str:
        if self._chance(0.5):
            return _render_tag("ul", self._link_items(max_words))
        return self._repeat(2, 5, lambda: f"{self._link(max_words)} | ")

    def _link_items(self, max_words: int) -> str:
        return self._repeat(2, 5, lambda: _render_tag("li", self._link(max_words)))

    def _link(self, max_words: int) -> str:
        return _render_tag("a", self._words(1, max_words))

    def _label(self) -> str:
        return _render_tag(self._rng.choice(("h2", "h3", "h4")), self._words(1, 3))

    def _remark(self) -> str:
        text = self._prose(1, self._rng.choice((10, 20, 70)))
        return _render_tag("p", text) if self._chance(0.5) else text

    def _box(self, section: str, inner_html: str, extra_names: str = "") -> str:
        tags = ("div", "div", "section")
        names = self._names.of_part(section)
        if section in SEMANTIC_TAGS and self._chance(self._semantic):
            tags = SEMANTIC_TAGS[section]
            names = names if self._chance(0.3) else ""
        return _render_tag(self._rng.choice(tags), inner_html, f"{names} {extra_names}")

    def _prose(
        self, min_words: int, max_words: int, punctuation_prob: float = 0.6
    ) -> str:
        return self._words(min_words, max_words) + "." * self._chance(punctuation_prob)

    def _words(self, min_words: int, max_words: int) -> str:
        word = "".join(
            self._rng.choices(string.ascii_lowercase, k=self._rng.randint(4, 7))
        )
        return " ".join([word] * self._rng.randint(min_words, max_words))

    def _some(self, *renderers: Callable[[], str], chance: float = 0.5) -> str:
        return "".join(render() for render in renderers if self._chance(chance))

    def _repeat(self, min_count: int, max_count: int, render: Callable[[], str]) -> str:
        return "".join(render() for _ in range(self._rng.randint(min_count, max_count)))

    def _chance(self, probability: float) -> bool:
        return self._rng.random() < probability


class _PageGenerator(_BoilerplateGenerator):
    """Generates one page, recording main text blocks as they are created (in document order)."""

    def __init__(self, rng: random.Random) -> None:
        super().__init__(rng)
        self._paragraph_tag = rng.choice(("p", "p", "p", "p", "p", "div"))
        self._paragraph_words = rng.choice((4, 30, 30, 60, 120, 300))
        self._punctuated = rng.choice((0.2, 0.95, 0.95, 0.95))
        self._main_blocks: list[str] = []

    def page(self) -> tuple[str, str]:
        if self._chance(0.08):
            html = self._rng.choice(
                (self._body_text, self._main_prose, self._article)
            )()
        else:
            boilerplate_prob = self._rng.choice((0.15, 0.5, 0.5))
            top = self._some(
                self._notice,
                self._header,
                self._menu,
                self._advert,
                chance=boilerplate_prob,
            )
            main_column = (
                self._article() if self._chance(0.91) else self._some(self._sign_in)
            )
            main_column += self._some(
                self._advert, self._comments, self._sidebar, chance=boilerplate_prob / 2
            )
            columns = [
                self._wrapped(main_column),
                self._some(self._sidebar, chance=boilerplate_prob),
            ]
            self._rng.shuffle(columns)
            if self._chance(0.08):
                columns = [
                    self._as_table([self._some(lambda: self._links(2)), *columns])
                ]
            bottom = self._some(
                self._form, self._footer, self._notice, chance=boilerplate_prob
            )
            html = self._wrapped(top + self._wrapped("".join(columns)) + bottom)
            # Some web frameworks wrap the entire page in a single form.
            if self._chance(0.06):
                html = _render_tag("form", html, self._rng.choice(("", "#form")))
        return f"<html><body>{html}</body></html>", "\n\n".join(self._main_blocks)

    def _as_table(self, columns: list[str]) -> str:
        header, footer = ([self._words(1, 6)] * self._chance(0.5) for _ in range(2))
        rows = (
            "".join(_render_tag("td", cell) for cell in row)
            for row in (header, columns, footer)
            if row
        )
        return _render_tag("table", "".join(_render_tag("tr", row) for row in rows))

    def _sign_in(self) -> str:
        title = _render_tag(self._rng.choice(("h1", "h2")), self._words(1, 4))
        inner_html = (
            title + self._some(self._remark) + self._fields() + self._some(self._remark)
        )
        return _render_tag("form", inner_html + "<input>", self._names.of_part("form"))

    def _article(self) -> str:
        topics = self._names.of_topics()
        if self._chance(0.05):
            return self._box(
                "content", _render_tag("p", self._main(self._prose(1, 4))), topics
            )
        title = self._some(self._title, chance=0.9)
        if title and self._chance(0.15):
            return _render_tag(
                "div", title + self._box("content", self._body_text()), topics
            )
        if title and self._chance(0.2):
            title = self._box("header", title)
        body = self._sections() if self._chance(0.15) else self._body_text()
        if self._chance(0.2):
            body = self._box("content", body)
        elif self._chance(0.25):
            body = _render_tag("div", body, self._names.of_any_box())
        boilerplate = self._some(
            self._form, self._footer, self._sidebar, self._comments, chance=0.1
        )
        return self._box("content", title + body + boilerplate, topics)

    def _title(self) -> str:
        title = _render_tag(
            self._rng.choice(("h1", "h1", "h1", "h2")), self._main(self._words(1, 12))
        )
        return title + self._some(self._byline, chance=0.15)

    def _byline(self) -> str:
        return _render_tag(
            self._rng.choice(("p", "div")), self._main(self._prose(2, 20, 0.3))
        )

    def _body_text(self) -> str:
        content_renderers = (
            self._subheading,
            self._list,
            self._quote,
            self._listing,
            self._table,
        )
        boilerplate_renderers = (
            self._advert,
            self._advert,
            self._sidebar,
            self._form,
            self._notice,
            self._menu,
        )
        return "".join(
            self._some(self._paragraph, chance=0.9)
            + self._some(*content_renderers, chance=0.06)
            + self._some(self._section, chance=0.15)
            + self._some(
                *boilerplate_renderers, chance=0.02 * max(self._names.telling, 0.2)
            )
            for _ in range(self._rng.choice((1, 1, 2, 3, 5, 9)))
        )

    def _paragraph(self) -> str:
        return _render_tag(
            self._paragraph_tag, self._main_prose(), self._names.of_style()
        )

    def _main_prose(self) -> str:
        words = self._main(
            self._prose(1, self._paragraph_words, self._punctuated)
        ).split()
        idx = self._rng.randrange(len(words))
        if self._chance(0.35):
            tag = self._rng.choice(("a", "a", "span"))
            words[idx : idx + 3] = [
                _render_tag(tag, " ".join(words[idx : idx + 3]), self._names.of_style())
            ]
        elif self._chance(0.1 * self._names.telling):
            section = self._rng.choice(
                ("advert", "advert", "notice", "form", "comments", "menu")
            )
            words.insert(
                idx + 1,
                _render_tag("span", self._prose(1, 15), self._names.revealing(section)),
            )
        return " ".join(words)

    def _subheading(self) -> str:
        tag = self._rng.choice(("h2", "h3"))
        names = self._some(self._names.of_heading, chance=0.3)
        return _render_tag(tag, self._main(self._words(1, 5)), names)

    def _sections(self) -> str:
        return self._repeat(2, 5, lambda: self._section(headed=0.95))

    def _section(self, headed: float = 0.8) -> str:
        inner_html = self._some(self._subheading, chance=headed) + self._repeat(
            1, 2, self._paragraph
        )
        inner_html += self._some(self._list, self._table, chance=0.08)
        return _render_tag(
            self._rng.choice(("section", "div")), inner_html, self._names.of_section()
        )

    def _list(self) -> str:
        template = self._rng.choice(
            ("<li>{}</li>", "<li>{}</li>", "<li><a>{}</a></li>")
        )
        items = self._repeat(
            2, 4, lambda: template.format(self._main(self._prose(1, 9, 0.3)))
        )
        return _render_tag("ul", items)

    def _quote(self) -> str:
        template = self._rng.choice(
            (
                "<blockquote>{}</blockquote>",
                "<blockquote><p>{}</p></blockquote>",
                "<figure><img><figcaption>{}</figcaption></figure>",
            )
        )
        return template.format(self._main(self._prose(2, 40)))

    def _listing(self) -> str:
        code = self._words(1, 20)
        comment = self._words(1, 12)
        self._main(f"{code} {comment}")
        return _render_tag(
            "pre",
            f"{code} {_render_tag('span', comment, self._rng.choice(('', 'comment')))}",
        )

    def _table(self) -> str:
        def render_row() -> str:
            return _render_tag(
                "tr",
                self._repeat(
                    2, 2, lambda: _render_tag("td", self._main(self._words(1, 4)))
                ),
            )

        return _render_tag("table", self._repeat(1, 3, render_row))

    def _wrapped(self, html: str) -> str:
        if self._chance(0.1 * self._semantic):
            html = _render_tag("main", html)
        while self._chance(0.3):
            html = _render_tag("div", html, self._names.of_wrapper())
        return html

    def _main(self, text: str) -> str:
        self._main_blocks.append(text)
        return text


def _render_tag(tag: str, inner_html: str, names: str = "") -> str:
    classes = " ".join(name for name in names.split() if not name.startswith("#"))
    ids = "".join(f' id="{name[1:]}"' for name in names.split() if name.startswith("#"))
    attributes = f' class="{classes}"{ids}' if classes else ids
    return f"<{tag}{attributes}>{inner_html}</{tag}>"
