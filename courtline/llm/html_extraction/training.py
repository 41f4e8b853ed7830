"""Generate labelled training pages for the block classifier without manual annotation.

Sampled pages that mark their article with a landmark are labelled from that markup. Training on
them alone would overfit to their templates, so their words also fill synthetic layouts whose labels
are known by construction. Many of those layouts use non-semantic names, which forces the classifier
to rely on links, text length, nesting and neighbouring blocks.
"""

from __future__ import annotations

import random
from collections.abc import Iterator, Sequence
from html import escape

from courtline.llm.html_extraction.blocks import (
    ANY_CUE_MASK,
    FLAG_MASKS,
    Block,
    BlockParser,
)
from courtline.llm.html_extraction.vocabulary import CONTENT, CUES, HEADER

LabelledPage = tuple[list[Block], list[bool]]

# Private-use character that marks content in a generated page. It is stripped once the blocks are labelled.
_CONTENT_TAG = "\ue000"
_MIN_WORDS = 1000
_LANDMARKS = {
    CONTENT: ["article", "main"],
    HEADER: ["header"],
    "menu": ["nav"],
    "footer": ["footer"],
    "sidebar": ["aside"],
    "form": ["form"],
}
_PLAIN_NAMES = "area block body box col container grid inner item layout list page row section site text wrap".split()
_BOILERPLATE_PHRASES = (
    "We use cookies to improve your experience on this site.",
    "All rights reserved.",
    "Subscribe to our newsletter",
    "Advertisement",
    "Share this page",
    "Read more",
    "Sign in or register to leave a reply.",
    "Privacy policy and terms of use",
)


def label_by_landmarks(blocks: Sequence[Block]) -> list[bool]:
    """Label a block as content if its path has only the content cue, or if it is an h1 in a content header."""
    content_mask = FLAG_MASKS[f"cue:{CONTENT}"]
    content_header_mask = FLAG_MASKS[f"cue:{CONTENT}"] | FLAG_MASKS[f"cue:{HEADER}"]
    return [
        block.path & ANY_CUE_MASK == content_mask
        or (
            block.path & ANY_CUE_MASK == content_header_mask
            and block.leaf & FLAG_MASKS["h1"] != 0
        )
        for block in blocks
    ]


class _LayoutGenerator:
    """Generates one random page. ``candor`` is the probability that a region gets a semantic tag or class name."""

    def __init__(self, words: Sequence[str], draw: random.Random):
        self.words, self.draw = words, draw
        self.candor = draw.choice([1.0, 1.0, 0.7, 0.0])

    def maybe(self, probability: float, markup: str) -> str:
        return markup if self.draw.random() < probability else ""

    def phrase(self, min_words: int, max_words: int) -> str:
        count = round(min_words * (max_words / min_words) ** self.draw.random())
        start = self.draw.randrange(len(self.words) - count)
        return escape(" ".join(self.words[start : start + count]))

    def filler(self, max_words: int = 25) -> str:
        return self.maybe(0.2, self.draw.choice(_BOILERPLATE_PHRASES)) or self.phrase(
            2, max_words
        ) + self.maybe(0.4, ".")

    def heading(self) -> str:
        level = self.draw.choice([2, 2, 3, 3, 4, 5])
        return self.maybe(0.6, f"<h{level}>{self.phrase(1, 5)}</h{level}>")

    def link(self, max_words: int = 3) -> str:
        return f'<a href="/">{self.phrase(1, max_words)}</a>'

    def links(self, max_words: int) -> str:
        items = [self.link(max_words) for _ in range(self.draw.randint(1, 7))]
        return self.maybe(
            0.7, "<ul><li>" + "</li><li>".join(items) + "</li></ul>"
        ) or " | ".join(items)

    def box(self, inner_html: str, class_name: str | None = None) -> str:
        tag = self.draw.choice(["div", "div", "div", "section"])
        generic_class = self.draw.choice(
            [*_PLAIN_NAMES, *["".join(self.draw.choices("bcdfgkqxz", k=3)), ""] * 8]
        )
        return f'<{tag} class="{generic_class if class_name is None else class_name + self.maybe(0.4, " " + generic_class)}">{inner_html}</{tag}>'

    def part(self, cue: str, inner_html: str, min_semantic_prob: float = 0.0) -> str:
        if self.draw.random() >= max(min_semantic_prob, self.candor):
            return self.box(inner_html)
        if cue in _LANDMARKS and self.draw.random() < 0.5:
            tag = self.draw.choice(_LANDMARKS[cue])
            return f"<{tag}>{inner_html}</{tag}>"
        return self.box(
            inner_html, self.maybe(0.1, "post-") + self.draw.choice(CUES[cue])
        )

    def snippet(self, cue: str, min_semantic_prob: float = 0.0) -> str:
        """Generate a boilerplate snippet, kept short unless it is guaranteed to have semantic markup."""
        is_semantic = max(min_semantic_prob, self.candor) == 1
        text = self.filler(90 if is_semantic else 20) + self.maybe(
            0.4, " " + self.link()
        )
        if is_semantic and self.draw.random() < 0.2:
            return f'<p class="{self.draw.choice(CUES[cue])}">{text}</p>'
        inner_html = (self.maybe(0.5, f"<p>{text}</p>") or text) + self.maybe(
            0.3, f"<button>{self.phrase(1, 2)}</button>"
        )
        inner_html = self.maybe(0.3 * is_semantic, self.heading()) + inner_html
        return self.part(
            cue,
            self.maybe(0.1 * is_semantic, self.box(inner_html, CONTENT)) or inner_html,
            min_semantic_prob,
        )

    def sidebar(self) -> str:
        teaser = f"<h4>{self.link(8)}</h4><p>{self.filler()}</p>"
        teaser = self.maybe(
            0.5 * (self.candor == 1), f"<article>{teaser}</article>"
        ) or self.box(teaser)
        return self.part(
            "sidebar", self.heading() + self.links(9) + self.maybe(0.4, teaser)
        )

    def comments(self) -> str:
        comment_template = self.draw.choice(
            [
                "<div>{}</div>",
                "<li>{}</li>",
                "<article>{}</article>" if self.candor == 1 else "<div>{}</div>",
            ]
        )
        byline_template = self.draw.choice(
            [
                "<div>{}</div>",
                "<h4>{}</h4>",
                "<p>{}</p>",
                "" if self.candor == 1 else "{}",
            ]
        )
        reply_link = self.maybe(0.4, self.link(1))
        comment_items = (
            comment_template.format(
                f"{byline_template.format(self.phrase(1, 4))}<p>{self.phrase(4, 120)}.</p>{reply_link}"
            )
            for _ in range(self.draw.randint(1, 7))
        )
        return self.part("comments", self.heading() + "".join(comment_items), 0.5)

    def passage(self, paragraph_tag: str) -> str:
        def make_content(min_words: int, max_words: int) -> str:
            return _CONTENT_TAG + self.phrase(min_words, max_words)

        def make_items(template: str, max_words: int) -> str:
            return "".join(
                template.format(make_content(1, max_words))
                for _ in range(self.draw.randint(2, 4))
            )

        if self.draw.random() < 0.8:
            text = make_content(
                *self.draw.choice([(1, 20), (15, 200), (15, 200)])
            ) + self.maybe(0.2, " " + self.link(5))
            return f"<{paragraph_tag}>{text}{self.maybe(0.85, '.')}</{paragraph_tag}>"
        heading_tag = self.draw.choice(["h2", "h2", "h3", "h4"])
        list_tag = self.draw.choice(["ul", "ol"])
        return self.draw.choice(
            [
                *[
                    f"<{heading_tag}>{make_content(1, 9)}</{heading_tag}><{paragraph_tag}>{make_content(15, 100)}.</{paragraph_tag}>"
                ]
                * 3,
                f"<{list_tag}>{make_items('<li>{}</li>', 30)}</{list_tag}>",
                f"<table><tr>{make_items('<th>{}</th>', 3)}</tr><tbody><tr>{make_items('<td>{}</td>', 8)}</table>",
                f"<blockquote>{self.maybe(0.5, '<p>')}{make_content(5, 60)}</blockquote>",
                f"<dl><dt>{make_content(1, 3)}</dt><dd>{make_content(4, 30)}</dd></dl>",
                f"<figure><figcaption>{make_content(3, 20)}</figcaption></figure>",
                f"<pre>{make_content(3, 60)}</pre>",
            ]
        )

    def passages(self, max_passages: int) -> str:
        return "".join(
            self.passage("p") for _ in range(self.draw.randint(1, max_passages))
        )

    def headline(self) -> str:
        level = self.draw.choice([1, 1, 1, 2])
        return f"<h{level}>{_CONTENT_TAG}{self.phrase(1, 16)}{self.maybe(0.2, '.')}</h{level}>"

    def article(self) -> str:
        paragraph_tag = self.draw.choice(["p"] * 7 + ["div"])
        headline = self.headline()
        if self.candor == 1:
            headline = (
                self.maybe(0.2, f"<header>{headline}{self.snippet('sharing')}</header>")
                or headline
            )
        boilerplate_cues = [
            "advert",
            "advert",
            "sidebar",
            "form",
            "sharing",
            "notice",
            "menu",
        ]
        body = "".join(
            self.passage(paragraph_tag)
            + (
                self.snippet(self.draw.choice(boilerplate_cues), 1.0)
                if self.draw.random() < 0.1
                else ""
            )
            for _ in range(round(30 ** self.draw.random()))
        )
        trailing_html = self.maybe(0.15, self.snippet("footer", 1.0)) + self.maybe(
            0.15, self.comments()
        )
        return self.part(
            CONTENT,
            self.maybe(0.85, headline)
            + (self.maybe(0.3, self.box(body)) or body)
            + trailing_html,
        )

    def imprint(self) -> str:
        copyright_notice = f"© {self.draw.randint(1995, 2030)} "
        line = (
            self.maybe(0.5, copyright_notice)
            + self.filler()
            + self.maybe(0.3, " " + self.link())
        )
        return self.maybe(0.4, self.links(3)) + (
            self.maybe(0.5, f"<p>{line}</p>") or line
        )

    def page(self) -> str:
        menu = self.part("menu", self.links(3))
        site_name = self.maybe(0.5, self.link()) or self.phrase(1, 3)
        brand = self.draw.choice([f"<h1>{site_name}</h1>", f"<div>{site_name}</div>"])
        header = self.part(
            HEADER,
            brand
            + self.maybe(0.3, f"<p>{self.filler(10)}</p>")
            + self.maybe(0.7, menu),
        )
        snippets = [
            self.maybe(0.3, self.snippet(cue))
            for cue in ("notice", "advert", "advert", "form", "notice")
        ]
        main_html = (
            self.article()
            + self.maybe(0.4, self.comments())
            + self.maybe(0.4, self.sidebar())
        )
        main_html = (
            self.maybe(0.2, self.sidebar()) + snippets[1] + main_html + snippets[2]
        )
        body = (
            snippets[0]
            + self.draw.choice([header, header + menu, menu, menu, ""])
            + self.draw.choice(
                [main_html, self.box(main_html), self.part(CONTENT, main_html)]
            )
            + snippets[3]
            + self.maybe(0.85, self.part("footer", self.imprint()))
            + snippets[4]
        )
        return self.draw.choices(
            [body, self.box(body), f"<form>{body}</form>"], [13, 6, 1]
        )[0]

    def table_page(self) -> str:
        """Generate a page with a table-based layout and no semantic markup."""
        content = self.maybe(0.8, self.headline()) + self.passages(8)
        sidebar_cell = self.maybe(0.4, f"<td>{self.heading()}{self.links(9)}")
        nav_row = self.maybe(0.5, f"<tr><td>{self.links(3)}")
        return f"<table>{nav_row}<tr><td>{self.links(3)}<td>{content}{sidebar_cell}<tr><td>{self.imprint()}"

    def fragment(self) -> str:
        """Generate a content-only HTML fragment."""
        text = _CONTENT_TAG + self.phrase(1, 100)
        inner_html = self.draw.choice(
            [
                self.maybe(0.5, self.headline()) + self.passages(4),
                text,
                f"<p>{text}</p>",
            ]
        )
        return self.maybe(0.6, self.part(CONTENT, inner_html)) or inner_html


def generate_synthetic_pages(
    words: Sequence[str], num_pages: int, seed: int
) -> Iterator[LabelledPage]:
    """Yield random labelled pages filled with spans of ``words``, or with boilerplate phrases if there are none."""
    words = [word for word in words if _CONTENT_TAG not in word] or " ".join(
        _BOILERPLATE_PHRASES
    ).split()
    words *= _MIN_WORDS // len(words) + 1
    draw, parser = random.Random(seed), BlockParser()
    for _ in range(num_pages):
        layout = _LayoutGenerator(words, draw)
        (generate_html,) = draw.choices(
            [layout.page, layout.table_page, layout.fragment], [14, 1, 5]
        )
        blocks = parser.blocks(layout.maybe(0.8, "<body>") + generate_html())
        labels = [block.text.startswith(_CONTENT_TAG) for block in blocks]
        yield [
            block._replace(text=block.text.lstrip(_CONTENT_TAG)) for block in blocks
        ], labels
