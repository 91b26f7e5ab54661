"""Synthetic training pages for when no labels are available: random layouts with known main text.

Words are random, and articles and boilerplate use the same sentence generators. A model trained
on these pages has to rely on structure, so it generalizes to any language.
"""

import random
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from flowwarden.llm.page_blocks import CUES

# Semantic HTML tag for each page region.
_LANDMARK_TAGS = {
    "menu": "nav",
    "header": "header",
    "footer": "footer",
    "sidebar": "aside",
    "form": "form",
}


def generate_synthetic_pages(spark: SparkSession, n_pages: int) -> DataFrame:
    """Generate ``n_pages`` deterministic rows of ``html`` and ``main_text``."""

    def generate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pylist(
                [_PageGenerator(seed).page() for seed in batch["id"].to_pylist()]
            )

    return spark.range(n_pages).mapInArrow(
        generate_batches, "html string, main_text string"
    )


class _PageGenerator:
    """Generates one page in a random style, with or without landmark tags and descriptive class names."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.main_text = []
        self.uses_landmarks, self.naming = self.chance(0.5), self.random.choice(
            [1, 1, 0.7, 0]
        )
        self.busyness = self.random.choices([1, 0.4, 0], [14, 3, 2])[0]
        self.title, self.site = self.phrase(1, 12) + self.random.choice(
            ["", "."]
        ), self.phrase(1, 3)

    def page(self) -> dict[str, str]:
        top = self.some(self.notice, self.header, self.menu, self.advert, share=0.6)
        main_column = self.some(self.menu, self.advert, share=0.15) + self.article()
        main_column += self.some(
            self.related, self.advert, self.comments, self.form, share=0.35
        )
        if self.chance(0.5):
            main_column = (
                f"<main>{main_column}</main>"
                if self.uses_landmarks
                else self.part("content", main_column)
            )
        sidebar = self.some(self.sidebar, share=0.5)
        middle = sidebar + main_column if self.chance(0.4) else main_column + sidebar
        middle = self.random.choices(
            [
                "{}",
                "<div>{}</div>",
                '<div class="with-sidebar">{}</div>',
                "<table><tr><td>{}</td></tr></table>",
            ],
            [6, 3, 1, 1],
        )[0].format(middle)
        body = (
            top
            + middle
            + self.some(self.footer, share=0.9)
            + self.some(self.notice, share=0.2)
        )
        body = self.random.choices(
            ["{}", "<div>{}</div>", "<form>{}</form>"], [12, 6, 1]
        )[0].format(body)
        title = self.random.choice(
            [self.title, self.title, f"{self.title} | {self.site}", ""]
        )
        return {
            "html": f"<title>{title}</title><body>{body}</body>",
            "main_text": "\n".join(self.main_text),
        }

    def article(self) -> str:
        heading_tag = self.random.choices(["h1", "h2", None], [7, 1, 2])[0]
        header = (
            f"<{heading_tag}>{self.keep(self.title)}</{heading_tag}>"
            if heading_tag
            else ""
        )
        header += self.some(self.byline, share=0.25 * (self.naming > 0))
        if self.chance(0.2):
            header = (
                f"<header>{header}</header>"
                if self.uses_landmarks
                else f"<div>{header}</div>"
            )
        templates = {
            "<p>{}</p>": 9,
            "<div>{}</div>": 2,
            "<div><p>{}</p></div>": 1,
            "{}<br><br>": 1,
        }
        paragraph_template = self.random.choices(list(templates), templates.values())
        sections = [
            self.section(*paragraph_template)
            for _ in range(self.random.choice([1, 1, 1, 2, 3]))
        ]
        wrapper = self.random.choices(
            ["{}", "<section>{}</section>", self.part("content", "{}")], [4, 1, 2]
        )[0]
        inner_html = header + "".join(map(wrapper.format, sections))
        inner_html += self.some(
            self.related,
            self.comments,
            self.footer,
            self.form,
            share=0.15 * (self.naming == 1),
        )
        if self.busyness < 1 and self.chance(0.4):
            return inner_html
        tag = self.random.choice(["article", "article", "article", "main"])
        return (
            f"<{tag}>{inner_html}</{tag}>"
            if self.uses_landmarks
            else self.part("content", inner_html)
        )

    def section(self, paragraph_template: str) -> str:
        templates = {
            (paragraph_template, 1): 40,
            ("<h2>{}</h2>", 1): 2,
            ("<h3>{}</h3>", 1): 1,
            ("<h4>{}</h4>", 1): 0.5,
            ("<blockquote><p>{}</p></blockquote>", 1): 1,
            ("<pre>{}</pre>", 1): 1,
            ("<figure><img><figcaption>{}</figcaption></figure>", 1): 0.5,
            ("<ul><li>{}<li>{}<li>{}</ul>", 3): 1.5,
            ("<ol><li>{}<li>{}</ol>", 2): 0.5,
            ("<dl><dt>{}<dd>{}</dl>", 2): 0.5,
            ("<table><tr><th>{}<th>{}<tr><td>{}<td>{}</table>", 4): 1,
        }
        markup = ""
        for template, n_blocks in self.random.choices(
            list(templates), templates.values(), k=self.count(1, 14)
        ):
            generate = (
                self.prose
                if template == paragraph_template or self.chance(0.3)
                else lambda: self.phrase(1, 8)
            )
            markup += template.format(*(self.keep(generate()) for _ in range(n_blocks)))
            markup += self.some(
                self.advert,
                self.related,
                self.sidebar,
                self.notice,
                share=0.03 * (self.naming == 1),
            )
        return markup

    def keep(self, text: str) -> str:
        """Record a block as main text and return it, occasionally with an inline link."""
        self.main_text.append(text)
        return (
            self.with_link(text) if text != self.title and self.chance(0.15) else text
        )

    def header(self) -> str:
        site_name = (
            self.link(self.site) if self.chance(0.6) or not self.naming else self.site
        )
        logo = self.random.choice(["<h1>{}</h1>", "<div>{}</div>", "{}"]).format(
            site_name
        )
        return self.part(
            "header",
            logo + self.some(self.paragraphs, self.menu, self.form, share=0.35),
        )

    def menu(self) -> str:
        return self.part("menu", self.links(2))

    def notice(self) -> str:
        return self.part(
            "notice",
            self.paragraphs() + self.random.choice(["", " cookies", self.link("ok")]),
        )

    def advert(self) -> str:
        return self.part(
            "advert", self.link(self.prose()) if self.chance(0.3) else self.paragraphs()
        )

    def byline(self) -> str:
        return f'<p class="{self.random.choice(CUES["byline"])}">{self.with_link(self.phrase(2, 8))}</p>'

    def sidebar(self) -> str:
        inner_html = (
            self.heading()
            + self.paragraphs() * self.chance(0.6)
            + self.links(8) * self.chance(0.6)
        )
        return self.part("sidebar", inner_html)

    def related(self) -> str:
        return self.part(
            "related",
            self.heading() + self.links(10) + self.some(self.paragraphs, share=0.2),
        )

    def form(self) -> str:
        return self.part(
            "form",
            f"{self.heading()}{self.paragraphs()}<label>{self.phrase(1, 3)}</label><input>",
        )

    def footer(self) -> str:
        legal_notice = self.random.choice(
            ["&copy; {}", "<p>&copy; {}</p>", "<p>{}</p>"]
        ).format(self.prose())
        return self.part("footer", self.links(2) * self.chance(0.4) + legal_notice)

    def comments(self) -> str:
        wrapper = self.random.choice(
            ["<div>{}</div>", "<li>{}</li>", self.part("comments", "{}")]
        )
        wrapper = (
            "<article>{}</article>"
            if self.uses_landmarks and self.naming == 1 and self.chance(0.3)
            else wrapper
        )
        has_author = self.chance(0.6)
        replies = (
            f"<div>{self.phrase(1, 5)}</div>" * has_author + self.paragraphs()
            for _ in range(self.count(1, 8))
        )
        return self.part(
            "comments", self.heading() + "".join(map(wrapper.format, replies))
        )

    def part(self, cue: str, inner_html: str) -> str:
        """Wrap a page region in a landmark tag or an element with a CSS class, depending on the page style."""
        if self.uses_landmarks and cue in _LANDMARK_TAGS and self.chance(0.85):
            return f"<{_LANDMARK_TAGS[cue]}>{inner_html}</{_LANDMARK_TAGS[cue]}>"
        tag = "section" if self.uses_landmarks and self.chance(0.3) else "div"
        return f'<{tag} class="{self.random.choice(CUES[cue]) if self.chance(self.naming) else "x"}">{inner_html}</{tag}>'

    def heading(self) -> str:
        return "<h{0}>{1}</h{0}>".format(
            self.random.randint(2, 4), self.phrase(1, 4)
        ) * self.chance(0.6)

    def paragraphs(self) -> str:
        return (
            self.prose()
            if self.chance(0.4)
            else "".join(f"<p>{self.prose()}</p>" for _ in range(self.count(1, 3)))
        )

    def links(self, max_words: int) -> str:
        links = [self.link(self.phrase(1, max_words)) for _ in range(self.count(2, 8))]
        list_html = f"<ul><li>{'<li>'.join(links)}</ul>"
        inline_html = f"<p>{' | '.join(links)}</p>"
        return self.random.choice([list_html, inline_html, " ".join(links)])

    def link(self, text: str) -> str:
        return f'<a href="/">{text}</a>'

    def with_link(self, text: str) -> str:
        first, space, rest = text.partition(" ")
        return self.link(first) + space + rest if len(rest) > len(first) else text

    def prose(self) -> str:
        return (
            self.phrase(1, 120) + self.random.choices([".", "", " ©."], [80, 18, 2])[0]
        )

    def phrase(self, min_words: int, max_words: int) -> str:
        return " ".join(
            f"{self.random.getrandbits(20):x}"
            for _ in range(self.count(min_words, max_words))
        )

    def some(self, *generators, share: float) -> str:
        return "".join(
            generate() for generate in generators if self.chance(share * self.busyness)
        )

    def count(self, low: int, high: int) -> int:
        """Sample a count from a log-uniform distribution, so that small counts are common."""
        return round(low * (high / low) ** self.random.random())

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability
