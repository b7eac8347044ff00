"""Labelled training pages for the starter model: synthetic text in common web layouts.

Each page marks up its sections with semantic tags, with class names, or with neither.
"""

from __future__ import annotations

import random
import string

# Maps each page section to its semantic tag and common class names.
_PAGE_SECTIONS = {
    "article": (
        "article",
        ["post", "entry-content", "story", "article-body", "content"],
    ),
    "main": ("main", ["main", "page-content", "container"]),
    "menu": ("nav", ["menu", "navbar", "breadcrumbs", "pagination"]),
    "header": ("header", ["header", "masthead", "site-header"]),
    "footer": ("footer", ["footer", "site-footer", "legal"]),
    "sidebar": ("aside", ["sidebar", "related-posts", "widget", "seitenleiste"]),
    "comments": ("section", ["comments", "discussion", "comment-list", "commentaires"]),
    "advert": ("div", ["ad", "advert", "sponsored", "promo", "publicidad"]),
    "notice": ("div", ["cookie-notice", "alert", "consent"]),
    "form": ("form", ["newsletter", "search", "subscribe"]),
    "extra": ("div", ["share", "tags", "post-meta"]),
}


def generate_labelled_pages(
    n_pages: int = 1200, seed: int = 0
) -> list[tuple[str, list[str]]]:
    """Generate ``(html, main_blocks)`` pairs, where ``main_blocks`` holds the text of each article block."""
    rng = random.Random(seed)
    builders = [_PageBuilder(rng) for _ in range(n_pages)]
    return [(builder.html(), builder.main_blocks) for builder in builders]


class _PageBuilder:
    def __init__(self, rng: random.Random):
        self.main_blocks: list[str] = []
        self._chance = rng
        self._naming = rng.choice(
            ["tags", "tags", "classes", "classes", "nothing", "nothing"]
        )
        self._idle_names = {
            section: f' class="c{index}"'
            for index, section in enumerate(_PAGE_SECTIONS)
            if self._maybe(0.6)
        }

    def html(self) -> str:
        """Render a complete HTML page with a randomly chosen layout."""
        layout_weights = {
            self._nested: 68,
            self._tabular: 12,
            self._flat: 9,
            self._without_article: 4,
            self._article: 3,
            self._fragment: 6,
        }
        (render_layout,) = self._chance.choices(
            list(layout_weights), list(layout_weights.values())
        )
        return f"<html><head><title>{self._words(5)}</title></head><body>{render_layout()}</body></html>"

    def _nested(self) -> str:
        content = self._any_article() + self._some(
            0.35, self._teasers, self._comments, self._advert, self._form
        )
        if self._maybe(0.5):
            content = self._part(
                "main", self._some(0.25, self._menu, self._advert) + content
            )
        columns = "".join(
            self._chance.sample([content, self._some(0.6, self._sidebar)], 2)
        )
        top = self._some(0.55, self._notice, self._header, self._menu, self._advert)
        bottom = self._some(0.9, self._footer) + self._some(0.2, self._notice)
        wrappers = [
            "{}",
            "{}",
            "<div>{}</div>",
            '<div class="sidebar-layout">{}</div>',
            "<form>{}</form>",
        ]
        return self._chance.choice(wrappers).format(
            top + self._chance.choice(wrappers[:4]).format(columns) + bottom
        )

    def _tabular(self) -> str:
        article = (
            self._plain_article()
            if self._maybe(0.6)
            else self._title() + self._passage("<p>{}</p>")
        )
        side_note, footnote = (
            f"<td>{self._sentence(15)}" if self._maybe(0.6) else "" for _ in range(2)
        )
        rows = [
            f"<td>{self._links(2)}" if self._maybe(0.5) else "",
            f"<td>{self._links(2)}<td>{article}{side_note}",
            footnote,
        ]
        return f"<table><tr>{'<tr>'.join(rows)}</table>{self._some(0.4, self._footer)}"

    def _flat(self) -> str:
        trailing_link = self._chance.choice(
            ["<p>{}</p>", "<p>{}</p>", "<div>{}</div>"]
        ).format(self._link(self._words(6)))
        return f"{self._menu()}{self._title()}{self._passage('<p>{}</p>')}{trailing_link}{self._footer()}"

    def _without_article(self) -> str:
        if self._naming == "nothing":
            return self._menu()
        top = self._some(0.6, self._notice, self._header, self._menu, self._advert)
        return (
            top
            + self._some(0.3, self._comments, self._form)
            + self._some(0.6, self._sidebar, self._footer)
        )

    def _any_article(self) -> str:
        return (
            self._part("article", self._plain_article())
            if self._maybe(0.2)
            else self._article()
        )

    def _title(self) -> str:
        tag = self._chance.choice([*["h1"] * 8, "h2", "h2", None])
        return (
            f"<{tag}>{self._main(self._words(10) + self._chance.choice(['', '.']))}</{tag}>"
            if tag
            else ""
        )

    def _article(self) -> str:
        div_templates = ["<div>{}</div>", "<div><p>{}</p></div>"]
        paragraph_template = self._chance.choice(
            [*["<p>{}</p>"] * 5, "<p>{}", *div_templates]
        )
        title = self._title()
        if self._naming != "nothing" and self._maybe(0.35):
            lead_template = self._chance.choice(
                ["<p>{}</p>", '<p class="lead">{}</p>', '<div class="intro">{}</div>']
            )
            title += (
                lead_template.format(self._prose()) if self._maybe(0.6) else ""
            ) + self._some(0.4, self._extra)
            title = self._chance.choice(
                ["<header>{}</header>", '<div class="entry-header">{}</div>']
            ).format(title)
        wrapper = self._chance.choice(
            [
                "{}",
                "{}",
                "<div>{}</div>",
                '<div class="text">{}</div>',
                "<section>{}</section>",
            ]
        )
        passages = [
            wrapper.format(self._passage(paragraph_template))
            for _ in range(self._chance.choice([1, 1, 2, 3]))
        ]
        separator = (
            f"<div>{self._link(self._words(9))}</div>"
            if self._naming == "nothing"
            else self._advert()
        )
        body = self._chance.choice(["", separator]).join(passages)
        if self._naming != "nothing":
            body += self._some(0.12, self._section, self._section)
        boilerplate = self._some(0.15, self._extra)
        if self._naming != "nothing":
            boilerplate += self._some(0.12, self._footer, self._comments, self._menu)
        if self._maybe(0.2):
            return title + self._part("article", body + boilerplate)
        return self._part("article", title + body + boilerplate)

    def _section(self) -> str:
        templates = [
            *["<section><h2>{}</h2>{}</section>"] * 3,
            "<details><summary>{}</summary>{}</details>",
        ]
        if self._maybe(0.3):
            return f'<section id="{self._words(2).replace(" ", "-")}"><p>{self._prose()}</p></section>'
        heading = self._main(self._words(6))
        return self._chance.choice(templates).format(
            heading, self._passage("<p>{}</p>") + self._some(0.4, self._section)
        )

    def _plain_article(self) -> str:
        text = self._main(self._sentence(self._chance.choice([60, 250])))
        return self._some(0.4, self._title) + self._chance.choice(
            ["{}", "{}", "<p>{}</p>"]
        ).format(text)

    def _fragment(self) -> str:
        wrapper = self._chance.choice(
            ["{}", "{}", "<p>{}</p>", "<div>{}</div>", "<div><div>{}</div></div>"]
        )
        return wrapper.format(self._main(self._sentence(self._chance.choice([1, 30]))))

    def _passage(self, paragraph_template: str) -> str:
        fragments = [paragraph_template.format(self._prose())]
        for _ in range(self._chance.choice([0, 1, 2, 4, 8])):
            wrapper, block_template, n_blocks, max_words = self._chance.choice(
                [
                    ("{}", "<h2>{}</h2>", 1, 6),
                    ("{}", "<h3>{}</h3>", 1, 6),
                    ("{}", "<pre>{}</pre>", 1, 20),
                    ("{}", "<blockquote>{}</blockquote>", 1, 30),
                    ("<blockquote>{}</blockquote>", "<p>{}</p>", 2, 30),
                    ("<ul>{}</ul>", "<li>{}</li>", 3, 12),
                    ("<ol>{}</ol>", "<li>{}", 3, 12),
                    ("<dl>{}</dl>", "<dd>{}</dd>", 2, 12),
                    ("<table><tr>{}</tr></table>", "<td>{}</td>", 3, 3),
                    ("<table><tbody><tr>{}</tr></tbody></table>", "<th>{}</th>", 2, 3),
                    ("<figure><img>{}</figure>", "<figcaption>{}</figcaption>", 1, 10),
                ]
            )
            if self._maybe(0.35):
                fragments.append(
                    wrapper.format(
                        "".join(
                            block_template.format(self._main(self._words(max_words)))
                            for _ in range(n_blocks)
                        )
                    )
                )
            if self._naming != "nothing":
                fragments.append(
                    self._some(
                        0.04, self._advert, self._sidebar, self._form, self._notice
                    )
                )
                fragments.append(
                    self._some(0.15, self._intruder) + self._some(0.04, self._section)
                )
            fragments.append(paragraph_template.format(self._prose()))
        return "".join(fragments)

    def _prose(self) -> str:
        words = self._main(
            self._sentence(self._chance.choice([2, 20, 60, 120]))
        ).split()
        if self._maybe(0.3):
            start = self._chance.randrange(len(words))
            words[start : start + 3] = [self._link(" ".join(words[start : start + 3]))]
        return " ".join(words)

    def _menu(self) -> str:
        return self._part("menu", self._links(2))

    def _header(self) -> str:
        site_name_template = self._chance.choice(
            ['<h1><a href="/">{}</a></h1>', "<div>{}</div>", "<h2>{}</h2>"]
        )
        if self._maybe(0.5):
            site_name_template = "<h1>{}</h1>"
        tagline = f"<p>{self._sentence(10)}</p>" if self._maybe(0.4) else ""
        return self._part(
            "header",
            site_name_template.format(self._words(3))
            + tagline
            + self._some(0.7, self._menu),
        )

    def _footer(self) -> str:
        line = self._chance.choice(
            ["{}", "© {}", "<p>© {}</p>", "<p>{}</p>", "<address>© {}</address>"]
        )
        line = line.format(self._sentence(25))
        return self._part(
            "footer",
            (self._links(3) if self._maybe(0.5) else "") + f"<div></div>{line}",
        )

    def _sidebar(self) -> str:
        about = f"<p>{self._sentence(40)}</p>" if self._maybe(0.5) else ""
        links = self._links(8) if self._maybe(0.8) else ""
        return self._part("sidebar", f"<h3>{self._words(3)}</h3>{about}{links}")

    def _intruder(self) -> str:
        """Render in-article boilerplate that differs from the main content only by its tag or class name."""
        section = self._chance.choice(
            ["sidebar", "sidebar", "comments", "advert", "notice", "footer", "menu"]
        )
        heading = f"<h3>{self._words(4)}</h3>" if self._maybe(0.25) else ""
        lengths = self._chance.choices([10, 40, 120], k=self._chance.randint(1, 2))
        tag = self._chance.choice(
            [*["p"] * 6, "blockquote", "li", "figcaption", "pre", "div"]
        )
        return self._part(
            section,
            heading
            + "".join(f"<{tag}>{self._sentence(length)}</{tag}>" for length in lengths),
        )

    def _teasers(self) -> str:
        tag = "article" if self._naming != "nothing" and self._maybe(0.6) else "div"
        template = f"<{tag}><h3>{self._link('{}')}</h3><p>{{}}</p></{tag}>"
        return f"<div>{''.join(template.format(self._words(8), self._sentence(30)) for _ in range(3))}</div>"

    def _comments(self) -> str:
        template = self._chance.choice(
            [
                "<div><div>{}</div><p>{}</p></div>",
                "<div><b>{}</b><p>{}</p></div>",
                "<ul><li>{}<p>{}</p></li></ul>",
            ]
        )
        if self._naming != "nothing" and self._maybe(0.4):
            template = self._chance.choice(
                ["<article><h4>{}</h4><p>{}</p></article>", "<p>{}: {}</p>"]
            )
        comments = [
            template.format(self._words(3), self._sentence(60))
            for _ in range(self._chance.randint(1, 5))
        ]
        return self._part(
            "comments",
            (f"<h2>{self._words(2)}</h2>" if self._maybe(0.6) else "")
            + "".join(comments),
        )

    def _advert(self) -> str:
        return self._part(
            "advert",
            self._chance.choice(["{}", "<p>{}</p>", self._link("{}")]).format(
                self._sentence(20)
            ),
        )

    def _notice(self) -> str:
        message = self._chance.choice(["{}", "<p>{}</p>"]).format(
            f"{self._sentence(35)} {self._link(self._words(2))}"
        )
        return self._part("notice", message)

    def _form(self) -> str:
        return self._part(
            "form", f"<p>{self._sentence(15)}</p><label>{self._words(2)}</label><input>"
        )

    def _extra(self) -> str:
        return self._part(
            "extra",
            (
                self._links(2)
                if self._naming == "nothing" or self._maybe(0.6)
                else self._words(6)
            ),
        )

    def _part(self, section: str, inner_html: str) -> str:
        tag, class_names = _PAGE_SECTIONS[section]
        if self._naming == "nothing" or (
            section in ("article", "main") and self._maybe(0.25)
        ):
            return (
                f"<form>{inner_html}</form>"
                if tag == "form"
                else f"<div{self._idle_names.get(section, '')}>{inner_html}</div>"
            )
        if self._naming == "tags" and tag not in ("div", "section"):
            return f"<{tag}>{inner_html}</{tag}>"
        tag = tag if self._naming == "tags" else "div"
        return f'<{tag} class="{self._chance.choice(class_names)}">{inner_html}</{tag}>'

    def _links(self, max_words: int) -> str:
        links = [
            self._link(self._words(max_words))
            for _ in range(self._chance.randint(2, 6))
        ]
        return (
            f"<ul><li>{'<li>'.join(links)}</ul>"
            if self._maybe(0.7)
            else " | ".join(links)
        )

    def _link(self, text: str) -> str:
        return f'<a href="#">{text}</a>'

    def _main(self, text: str) -> str:
        self.main_blocks.append(text)
        return text

    def _sentence(self, max_words: int) -> str:
        return self._words(max_words) + ("." if self._maybe(0.85) else "")

    def _words(self, max_words: int) -> str:
        lengths = self._chance.choices(
            range(1, 11), k=self._chance.randint((max_words + 3) // 4, max_words)
        )
        return " ".join(
            "".join(self._chance.choices(string.ascii_lowercase, k=length))
            for length in lengths
        )

    def _some(self, probability: float, *renderers) -> str:
        return "".join(render() for render in renderers if self._maybe(probability))

    def _maybe(self, probability: float) -> bool:
        return self._chance.random() < probability
