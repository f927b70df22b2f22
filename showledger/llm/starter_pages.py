"""Synthetic labelled pages for training the extractor until annotated data is available.

The generated pages mix common article layouts: semantic HTML elements, containers with descriptive
class or id names, containers with uninformative names, and tables.
"""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from showledger.llm.dom_features import CONTENT_NAMES, BOILERPLATE_NAMES

_CONTENT = ' data-label="content"'
_BOILERPLATE = ' data-label="boilerplate"'


def generate_synthetic_pages(
    spark: SparkSession, count: int = 500, seed: int = 0
) -> DataFrame:
    """Generate pages whose `html` contains the labels expected by `train_extractor`."""
    generator = _PageGenerator(seed)
    return spark.createDataFrame(
        pa.table({"html": [generator.page() for _ in range(count)]})
    )


class _PageGenerator(random.Random):
    def __init__(self, seed: int):
        super().__init__(seed)
        char_lists = (
            self.choices("aeioubdgklmnprstvz", k=self.randint(2, 9))
            for _ in range(3000)
        )
        self.vocabulary = list(map("".join, char_lists))
        self.semantic = self.named = True

    def page(self) -> str:
        self.semantic = self.random() < 0.5
        self.named = self.random() < 0.75
        top_html = self.some(self.header, self.menu, self.notice, self.notice)
        secondary_html = self.some(
            self.comments, self.teasers, self.sidebar, self.form, self.notice
        )
        main_html = self.article() if self.random() < 0.96 else ""
        main_html = self.choice(
            [
                main_html + secondary_html,
                main_html + secondary_html,
                self.some(self.sidebar) + main_html,
            ]
        )
        if self.random() < 0.5:
            main_html = self.box(
                "main", self.choice(["main", "content with-sidebar", "row"]), main_html
            )
        body = top_html + main_html + self.some(self.footer, self.notice)
        if self.random() < 0.08:
            body = self.layout_table()
        if self.random() < 0.3:
            body = self.choice(
                [self.box("div", "page", body)] * 4 + [f"<form>{body}</form>"]
            )
        return f"<html><head><title>{self.words(5)}</title></head><body>{body}</body></html>"

    def layout_table(self) -> str:
        blocks = [self.block() for _ in range(self.randrange(6))]
        article = f"<h1>{self.words(8)}</h1><p>{self.sentences(8)}</p>{''.join(blocks)}"
        header = self.links()
        sidebar = self.links()
        footer = self.sentences(1) + self.some(self.link)
        return f"<table><tr><td>{header}<tr><td>{sidebar}<td{_CONTENT}>{article}<tr><td>{footer}</table>"

    def some(self, *builders) -> str:
        return "".join(build() for build in builders if self.random() < 0.5)

    def box(self, tag: str, name: str, inner_html: str, label: str = "") -> str:
        """Build a container whose role may be indicated by its tag, its class or id, or neither."""
        tag = tag if self.semantic else "div"
        if (
            not self.named
            or tag not in ("div", "section", "p", "span")
            and self.random() < 0.7
        ):
            name = self.choice(["", self.words(1)])
        attribute = f' {self.choice(["class", "id"])}="{name}"' if name else ""
        return f"<{tag}{attribute}{label}>{inner_html}</{tag}>"

    def furniture(self, tag: str, inner_html: str) -> str:
        name = self.choice(sorted(BOILERPLATE_NAMES))
        name = self.choice([name, name, f"{self.words(1)}-{name}", f"post-{name}"])
        return self.box(tag, name, inner_html, _BOILERPLATE)

    def words(self, max_words: int) -> str:
        return " ".join(self.choices(self.vocabulary, k=self.randint(1, max_words)))

    def sentences(self, max_sentences: int) -> str:
        terminator = self.choice([". ", ". ", ". ", " "])
        return "".join(
            self.words(16) + terminator for _ in range(self.randint(1, max_sentences))
        )

    def link(self, max_words: int = 2) -> str:
        return f'<a href="/">{self.words(max_words)}</a>'

    def links(self, max_words: int = 2) -> str:
        links = [self.link(max_words) for _ in range(self.randint(1, 7))]
        return self.choice(
            [f"<ul><li>{'</li><li>'.join(links)}</li></ul>", " | ".join(links)]
        )

    def header(self) -> str:
        title = self.choice(
            [self.link(), f"<h1>{self.link()}</h1>", f"<b>{self.words(3)}</b>"]
        )
        if self.semantic or self.named:
            title = self.choice(
                [title, f"<h1>{self.words(3)}</h1><p>{self.sentences(1)}</p>"]
            )
        return self.furniture("header", title + self.some(self.menu))

    def menu(self) -> str:
        return self.furniture("nav", self.links())

    def notice(self) -> str:
        text = self.sentences(4 if self.semantic or self.named else 1) + self.some(
            self.link
        )
        return self.furniture("div", self.choice([text, text, f"<p>{text}</p>"]))

    def sidebar(self) -> str:
        about = (
            f"<p>{self.sentences(4)}</p>"
            if self.semantic or self.named
            else self.links()
        )
        inner_html = self.choice([about, self.links(8), about + self.links(8)])
        return self.furniture(
            "aside", f"<h3>{self.words(3)}</h3>" * self.randrange(2) + inner_html
        )

    def form(self) -> str:
        inner_html = (
            f"<p>{self.sentences(1)}</p><label>{self.words(2)}</label><input name=q>"
        )
        return f"<form{_BOILERPLATE}>{inner_html}</form>"

    def footer(self) -> str:
        text = self.sentences(3 if self.semantic or self.named else 1)
        inner_html = self.some(self.links) + self.choice([text, f"<p>{text}</p>"])
        return self.furniture("footer", inner_html)

    def comments(self) -> str:
        tag = self.choice(["div", "article"])
        name = self.choice(["comment", "comment-body", "item"])
        thread = [
            self.box(
                tag if self.named else "div",
                name,
                f"{self.link()}<p>{self.sentences(5)}</p>",
            )
            for _ in range(self.choice([1, 2, 3, 10]))
        ]
        return self.furniture("section", f"<h3>{self.words(2)}</h3>{''.join(thread)}")

    def teasers(self) -> str:
        cards = [
            self.box(
                "article", "card", f"<h3>{self.link(8)}</h3><p>{self.sentences(1)}</p>"
            )
            for _ in range(self.randint(1, 4))
        ]
        return self.box("section", "more", "".join(cards), _BOILERPLATE)

    def paragraph(self) -> str:
        tag = self.choice(["b", "em", "span", "code", "i", "strong"])
        inline_html = self.choice(
            [self.link(4), f"<{tag}>{self.words(12)}</{tag}>", "<br>"]
        )
        mixed_html = (
            self.sentences(2) + inline_html + self.some(lambda: self.sentences(2))
        )
        plain_texts = [self.sentences(8), self.sentences(2), self.words(3)]
        return self.choice([*plain_texts, mixed_html, mixed_html, inline_html])

    def block(self) -> str:
        if self.random() < 0.7:
            return f"<p>{self.paragraph()}</p>"
        items = [self.words(8) for _ in range(self.randint(2, 4))]
        heading = self.choice(["h2", "h3", "h4"])
        blocks = [
            f"<{heading}>{self.words(6)}</{heading}>",
            "<{0}><li>{1}</{0}>".format(self.choice(["ul", "ol"]), "<li>".join(items)),
            f"<table><tr><th>{items[0]}<tr><td>{'<td>'.join(items)}</table>",
            f"<blockquote><p>{self.sentences(2)}</p></blockquote>",
            f"<pre>{self.words(20)}</pre>",
            f"<div>{self.sentences(4)}</div>",
            f"<section><{heading}>{items[0]}</{heading}><p>{self.paragraph()}</p></section>",
            f"<figure><img src=a><figcaption>{items[0]}</figcaption></figure>",
        ]
        return self.choice(blocks)

    def article(self) -> str:
        blocks = [self.block() for _ in range(self.choice([1, 1, 2, 4, 8, 14]))]
        if not self.semantic:
            blocks.insert(0, f"<p>{self.sentences(3)}{self.sentences(6)}</p>")
        boilerplate_builders = [self.form] + [self.notice, self.comments] * self.named
        boilerplate_builders += [self.sidebar, self.menu, self.footer] * (
            self.semantic or self.named
        )
        for _ in range(self.choice([0, 0, 1, 2])):
            blocks.insert(
                self.randint(1, len(blocks)), self.choice(boilerplate_builders)()
            )
        name = self.choice(sorted(CONTENT_NAMES))
        body = "".join(blocks)
        if self.random() < 0.3:
            body = self.box("div", f"{name}-body", body)
        headline = f"<h1>{self.words(10)}{self.choice(['', '.'])}</h1>" * (
            self.random() < 0.85
        )
        if headline and self.random() < 0.25:
            headline = self.box("header", f"{name}-header", headline)
        if self.random() < 0.1:
            second_section = f"<h2>{self.words(6)}</h2><p>{self.paragraph()}</p><p>{self.sentences(8)}</p>"
            sections = headline + body, second_section
            return "".join(
                f"<section{_CONTENT}>{section}</section>" for section in sections
            )
        return self.box(
            self.choice(["article"] * 4 + ["main"]), name, headline + body, _CONTENT
        )
