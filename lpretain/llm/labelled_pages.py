"""Labelled web pages to train the page text model on, and the query that applies it to `pages`.

No given table tells the main text of a page, so these pages are made up:
filler sentences in the layouts, tags and class names that sites commonly use.
"""

from __future__ import annotations

import html
import random
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from lpretain.llm.page_text import PageModel, extract_main_text, train
from lpretain.sources.landed import table_path

N_PAGES = 1000

SYLLABLES = "an be con da el fi gra ho in ja ko lu mer no or pa qui re sta tu un ver wi xo ye za é ü ñ ção".split()
LAYOUT = {
    "nav": ["nav", "menu", "navbar", "main-menu", "navigation", "breadcrumbs", "topnav", "toc", "pagination"],
    "header": ["header", "site-header", "masthead", "top", "branding", "logo", "page-header"],
    "footer": ["footer", "site-footer", "copyright", "colophon", "bottom", "legal"],
    "aside": ["sidebar", "widget", "related", "related-posts", "rail", "recommended", "popular", "tags", "author-box"],
    "ad": ["ad", "ads", "advert", "sponsored", "promo", "banner", "ad-slot", "advertisement"],
    "notice": ["cookie-notice", "cookie-banner", "alert", "notice", "consent", "gdpr", "popup", "modal", "newsletter"],
    "form": ["search", "login", "subscribe", "signup", "contact-form", "newsletter-form"],
    "comments": ["comments", "comment-list", "comment", "discussion", "responses", "disqus", "replies"],
    "share": ["share", "social", "share-buttons", "follow-us"],
}
CONTENT = ["content", "article", "post", "entry-content", "article-body", "story", "main-content", "post-body", "text", "page-content", ""]


class _Page:
    def __init__(self, seed: int):
        self.r = random.Random(seed)

    def words(self, low: int, high: int) -> str:
        return " ".join("".join(self.r.choices(SYLLABLES, k=self.r.randint(1, 4))) for _ in range(self.r.randint(low, high)))

    def sentences(self, low: int, high: int) -> str:
        return " ".join(self.words(1, 18).capitalize() + self.r.choice("....!?") for _ in range(self.r.randint(low, high)))

    def element(self, tags: list[str], names: list[str], inner: str) -> str:
        tag, name = self.r.choice(tags), self.r.choice(names)
        how = f' {self.r.choice(["class", "class", "id"])}="{name}"' if name and (tag in ("div", "section", "ul") or self.r.random() < 0.4) else ""
        return f"<{tag}{how}>{inner}</{tag}>"

    def links(self) -> str:
        items = [f'<a href="/{i}">{self.words(1, 4)}</a>' for i in range(self.r.randint(2, 8))]
        return "<ul>" + "".join(f"<li>{x}</li>" for x in items) + "</ul>" if self.r.random() < 0.7 else " | ".join(items)

    def paragraph(self) -> str:
        return f"<p>{self.sentences(1, 4)}</p>"

    def rest(self, kind: str) -> str:
        tags = {"nav": ["nav", "div", "ul"], "header": ["header", "div"], "footer": ["footer", "div"], "aside": ["aside", "div", "section"],
                "form": ["form", "div"], "comments": ["section", "div"]}.get(kind, ["div", "div", "section"])
        text = self.r.choice([self.sentences(1, 3), self.paragraph(), self.words(1, 6)])
        inner = {
            "nav": self.links, "header": lambda: self.r.choice([f"<h1>{self.words(1, 4)}</h1>", self.words(1, 5), self.links()]),
            "footer": lambda: "&copy; 2024 " + text if self.r.random() < 0.6 else self.links() + text,
            "aside": lambda: f"<h3>{self.words(1, 3)}</h3>" + self.r.choice([self.links(), text]),
            "form": lambda: f'<label>{self.words(1, 3)}</label><input name="q"><button>{self.words(1, 2)}</button>',
            "comments": lambda: f"<h3>{self.words(1, 3)}</h3>" + "".join(
                f'<div class="{self.r.choice(["comment", "comment-body", "reply"])}"><b>{self.words(1, 2)}</b>{self.paragraph()}</div>'
                for _ in range(self.r.randint(1, 4))),
        }.get(kind, lambda: text)()
        return self.element(tags, LAYOUT[kind], inner)

    def body_part(self) -> tuple[str, str]:
        """Markup of one part of an article, and its text."""
        kind = self.r.choices(["p", "h2", "ul", "quote", "pre", "table"], [12, 3, 1, 1, 0.5, 0.5])[0]
        if kind == "ul":
            items = [self.words(1, 12) for _ in range(self.r.randint(1, 5))]
            return "<ul>" + "".join(f"<li>{x}</li>" for x in items) + "</ul>", " ".join(items)
        if kind == "table":
            cells = [self.words(1, 3) for _ in range(4)]
            return "<table><tr><td>{}</td><td>{}</td></tr><tr><td>{}</td><td>{}</td></tr></table>".format(*cells), " ".join(cells)
        text = self.words(1, 8) if kind in ("h2", "pre") else self.sentences(1, 7)
        tag = {"quote": "blockquote", "h2": self.r.choice(["h2", "h3"])}.get(kind, kind)
        words = text.split(" ")
        if kind == "p" and len(words) > 6 and self.r.random() < 0.3:
            words[2] = self.r.choice(["<b>{}</b>", '<a href="/x">{}</a>', "<em>{}</em>"]).format(words[2])
        return f"<{tag}>{' '.join(words)}</{tag}>", text

    def build(self) -> tuple[str, str]:
        r, title = self.r, self.words(2, 9)
        parts, text = [], []
        if r.random() < 0.8:
            parts.append(f"<h1>{title}</h1>")
            text.append(title)
        for _ in range(r.randint(1, 12)):
            markup, part = self.body_part()
            parts.append(markup)
            text.append(part)
            if r.random() < 0.06:
                parts.append(self.rest(r.choice(["ad", "share", "aside", "form", "notice"])))
        if r.random() < 0.15:
            parts.append(self.rest(r.choice(["comments", "share", "aside"])))
        main = self.element(["article", "article", "main", "div", "div", "section"], CONTENT, "".join(parts))
        if r.random() < 0.3:
            main = self.element(["main", "div"], ["container", "wrapper", "page", "content", ""], main)
        before = [self.rest(k) for k in ("notice", "header", "nav", "form", "ad", "aside") if r.random() < 0.5]
        after = [self.rest(k) for k in ("share", "comments", "aside", "ad", "form", "footer", "notice") if r.random() < 0.45]
        page = f"<!DOCTYPE html><html><head><title>{title}</title><style>p{{}}</style></head><body>{''.join([*before, main, *after])}</body></html>"
        return page, html.unescape(" ".join(text))


@cache
def trained_model() -> PageModel:
    return train([_Page(seed).build() for seed in range(N_PAGES)])


def main_text_of_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of all `pages`."""
    return extract_main_text(spark.read.parquet(table_path(folder, "pages")), trained_model())
