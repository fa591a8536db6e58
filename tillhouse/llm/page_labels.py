"""Training data for the main-text extractor when no hand-labelled pages are available.

Pages with an ``article`` element are weakly labelled from their markup. They capture a crawl's own conventions,
but do not cover pages without such markup. They are therefore supplemented with synthetic pages: placeholder
text in a variety of layouts, labelled by construction.
"""

from collections.abc import Callable
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.html_blocks import ELEMENT_FLAGS, Page
from tillhouse.llm.html_extraction import BOILERPLATE_MASK
from tillhouse.llm.tasks import map_text_batches
from tillhouse.llm.training import uniform_sample
from tillhouse.sources.scratch import materialize

# Common CSS class names for each page section. Synthetic pages also use non-descriptive class names.
_PART_NAMES = {
    "frame": (
        "wrapper",
        "container",
        "page has-sidebar",
        "row",
        "site-content",
        "layout",
    ),
    "main": ("main", "content", "primary", "main-column"),
    "article": ("post", "article", "entry", "story", "content", "post comments-open"),
    "body": ("entry-content", "article-body", "text", "inner"),
    "title": ("entry-header", "headline", "title"),
    "nav": ("menu", "navbar", "main-nav", "breadcrumbs", "links"),
    "header": ("header", "masthead", "site-header", "top"),
    "footer": ("footer", "site-footer", "legal", "bottom"),
    "aside": ("sidebar", "widget", "related-posts", "share", "extra"),
    "notice": ("cookie-notice", "consent", "alert", "banner"),
    "advert": ("ad", "advert", "sponsored-content", "promo"),
    "comments": ("comments", "discussion", "replies"),
    "comment": ("comment", "comment-body", "item"),
}
_SEMANTIC_TAGS = {
    name: name for name in ("main", "article", "nav", "header", "footer", "aside")
}
_SEMANTIC_TAGS |= {"title": "header", "comments": "section"}
# Placeholder text uses only the first letter for article content, and only the second for everything else.
_MAIN, _OTHER = "m", "o"


def build_training_pages(
    pages: DataFrame,
    *,
    html: str = "html",
    max_weakly_labelled: int = 300,
    n_synthetic: int = 900,
) -> DataFrame:
    """Return ``html`` and ``content`` for up to ``max_weakly_labelled`` input pages plus ``n_synthetic`` generated ones."""
    weakly_labelled = sample_weakly_labelled_pages(
        pages.select(F.col(html).alias("html")), max_weakly_labelled
    )
    return materialize(
        weakly_labelled.unionByName(
            generate_synthetic_pages(pages.sparkSession, n_synthetic)
        )
    )


def sample_weakly_labelled_pages(pages: DataFrame, limit: int) -> DataFrame:
    """Sample pages with exactly one ``article`` element and label its blocks as content, unless marked up as boilerplate."""
    sample = uniform_sample(
        pages.filter(F.regexp_count("html", F.lit(r"<article[\s>]")) == 1), limit
    )
    return sample.withColumn(
        "content",
        map_text_batches(
            pages.sparkSession, _labels_from_markup, "array<boolean>", "html"
        ),
    )


def generate_synthetic_pages(spark: SparkSession, n_pages: int) -> DataFrame:
    def generate_batch(seeds: pa.Array) -> pa.Array:
        return pa.array(
            [
                dict(zip(("html", "content"), generate_page(seed), strict=True))
                for seed in seeds.to_pylist()
            ]
        )

    page_col = map_text_batches(
        spark,
        generate_batch,
        "struct<html: string, content: array<boolean>>",
        F.col("id").cast("string"),
    )
    return spark.range(n_pages).select(page_col.alias("page")).select("page.*")


def generate_page(seed: str) -> tuple[str, list[bool]]:
    """Return the HTML of a page with a random layout, and a label per block that is true for article content."""
    html = _PageGenerator(seed).page()
    return html, [_MAIN in block.text for block in Page(html).blocks]


def _labels_from_markup(htmls: pa.Array) -> pa.Array:
    labels = []
    for page in map(Page, htmls.to_pylist()):
        is_content = {None: False}
        for element in page.elements:
            is_content[element] = bool(element.traits & ELEMENT_FLAGS["article"]) or (
                is_content[element.parent] and not element.traits & BOILERPLATE_MASK
            )
        labels.append([is_content[block.element] for block in page.blocks])
    return pa.array(labels, pa.list_(pa.bool_()))


class _PageGenerator:
    """A generator for one synthetic page.

    The probabilities of semantic tags and descriptive class names are sampled once, to mimic a site's conventions.
    """

    def __init__(self, seed: str):
        self._random = Random(seed)
        self._semantic = self._random.choice((0, 0, 0.5, 1))
        self._named = self._random.choice((0, 0.7, 1))
        self._clutter = self._random.choice((0, 1, 5)) if self._named else 0.3
        self._paragraph_tag = self._random.choice(("p", "p", "p", "p", "div"))

    def page(self) -> str:
        if self._chance(0.04):
            return (
                self._article()
                if self._chance(0.5)
                else self._text(_MAIN, 1, self._random.choice((5, 80)), 0.5)
            )
        top = self._some(
            (self._header, 0.7),
            (self._menu, 0.8),
            (self._notice, 0.3),
            (self._advert, 0.3),
        )
        below_article = self._some(
            (self._comments, 0.4),
            (self._sidebar, 0.2),
            (self._form, 0.2),
            (self._advert, 0.2),
        )
        # Omit the article only when class names are descriptive, since nothing else can signal that it is missing.
        article = self._some((self._article, 0.88 if self._named == 1 else 1))
        main_column = (
            self._some((self._menu, 0.15), (self._advert, 0.15))
            + article
            + below_article
        )
        main_column = (
            self._part("main", main_column) if self._chance(0.5) else main_column
        )
        left_sidebar = self._some((self._sidebar, 0.25))
        right_sidebar = self._some((self._sidebar, 0.4))
        if self._chance(0.1):
            middle = f"<table><tr><td>{left_sidebar or self._links()}<td>{main_column}<td>{right_sidebar}</table>"
        else:
            middle = self._framed(left_sidebar + main_column + right_sidebar)
        body = self._framed(
            top
            + middle
            + self._some((self._footer, 0.9), (self._notice, 0.2), (self._form, 0.1))
        )
        return f"<html><body>{f'<form>{body}</form>' if self._chance(0.03) else body}</body></html>"

    def _article(self) -> str:
        title = self._tagged(
            self._random.choice(("h1", "h1", "h1", "h2")), self._text(_MAIN, 2, 12, 0.3)
        )
        title = self._some(
            (lambda: self._part("title", title) if self._chance(0.25) else title, 0.85)
        )
        body = self._paragraph(_MAIN) + self._several(
            self._passage, 0, self._random.choice((1, 5, 14))
        )
        body = self._text(_MAIN, 20, 300, 0.9) if self._chance(0.05) else body
        body = self._part("body", body) if self._chance(0.35) else body
        boilerplate = self._some(
            (self._comments, 0.12),
            (self._menu, 0.15),
            (self._footer, 0.1),
            (self._form, 0.08),
        )
        return (
            self._part("article", title + body + boilerplate)
            if self._chance(0.95)
            else title + body
        )

    def _passage(self) -> str:
        def render_items(tag: str, max_words: int) -> str:
            return self._several(
                lambda: self._tagged(tag, self._text(_MAIN, 1, max_words, 0.3)), 2, 4
            )

        subheading = self._tagged(
            self._random.choice(("h2", "h3")), self._text(_MAIN, 1, 8, 0.1)
        )
        extras = self._some(
            (lambda: subheading, 0.1),
            (lambda: self._tagged("ul", render_items("li", 20)), 0.06),
            (
                lambda: f"<table><tr>{render_items('th', 2)}<tr>{render_items('td', 6)}</table>",
                0.03,
            ),
            (lambda: self._tagged("blockquote", self._paragraph(_MAIN)), 0.03),
            (
                lambda: self._tagged(
                    self._random.choice(("pre", "blockquote")),
                    self._text(_MAIN, 3, 40, 0.4),
                ),
                0.04,
            ),
            (
                lambda: self._tagged(
                    "section",
                    subheading + self._several(lambda: self._paragraph(_MAIN), 1, 3),
                ),
                0.05,
            ),
            (self._advert, 0.04 * self._clutter),
            (self._sidebar, 0.02 * self._clutter),
            (self._notice, 0.01 * self._clutter),
        )
        return extras + self._paragraph(_MAIN)

    def _header(self) -> str:
        site_name = self._link() if self._chance(0.6) else self._text(_OTHER, 1, 4, 0)
        site_name = self._tagged(
            self._random.choice(("div", "div", "h1", "h2")), site_name
        )
        return self._part(
            "header",
            site_name
            + self._some((self._remark, 0.4), (self._menu, 0.4), (self._form, 0.1)),
        )

    def _menu(self) -> str:
        return self._part("nav", self._links())

    def _sidebar(self) -> str:
        def render_teaser() -> str:
            return f"<div><h4>{self._link()}</h4>{self._remark()}</div>"

        widgets = self._some(
            (self._links, 0.7),
            (self._remark, 0.4),
            (lambda: self._several(render_teaser, 1, 3), 0.25),
        )
        return self._part(
            "aside", self._some((self._caption, 0.6)) + (widgets or self._links())
        )

    def _comments(self) -> str:
        def render_comment() -> str:
            author = (
                self._tagged(
                    "div",
                    self._link() if author_is_link else self._text(_OTHER, 1, 4, 0),
                )
                if has_author
                else ""
            )
            content = author + self._several(lambda: self._paragraph(_OTHER, 70), 1, 2)
            return (
                self._part("comment", content)
                if tag == "div"
                else self._tagged(tag, content)
            )

        if self._chance(0.15):
            return self._part(
                "comments",
                self._some((self._caption, 0.7)) + self._several(self._remark, 1, 5),
            )
        has_author = self._chance(0.7)
        author_is_link = self._chance(0.5)
        tag = self._random.choice(
            ("div", "div", "li", "article" if self._semantic else "div")
        )
        comments = self._several(render_comment, 1, 6)
        comments = self._tagged("ol", comments) if tag == "li" else comments
        return self._part("comments", self._some((self._caption, 0.7)) + comments)

    def _footer(self) -> str:
        line = self._some((lambda: "&copy; ", 0.6)) + self._text(_OTHER, 2, 25, 0.6)
        line = self._tagged("p", line) if self._chance(0.5) else line
        return self._part(
            "footer", self._some((self._links, 0.4), (self._remark, 0.2)) + line
        )

    def _notice(self) -> str:
        return self._part("notice", self._blurb() + self._some((self._link, 0.4)))

    def _advert(self) -> str:
        return self._part(
            "advert", self._link() if self._chance(0.3) else self._blurb()
        )

    def _form(self) -> str:
        label = self._tagged("label", self._text(_OTHER, 1, 5, 0))
        return f"<form>{self._some((self._caption, 0.3), (self._blurb, 0.6))}{label}<input></form>"

    def _links(self) -> str:
        if self._chance(0.6):
            return self._tagged(
                "ul", self._several(lambda: self._tagged("li", self._link()), 2, 7)
            )
        return self._tagged(
            self._random.choice(("div", "p")),
            self._several(lambda: f"{self._link()} | ", 2, 7),
        )

    def _link(self) -> str:
        return self._tagged(
            "a", self._text(_OTHER, 1, self._random.choice((2, 2, 9)), 0.1)
        )

    def _caption(self) -> str:
        return self._tagged(
            self._random.choice(("h2", "h3", "h4")), self._text(_OTHER, 1, 4, 0)
        )

    def _remark(self) -> str:
        return self._paragraph(_OTHER, 35)

    def _blurb(self) -> str:
        return self._remark() if self._chance(0.5) else self._text(_OTHER, 3, 35, 0.7)

    def _paragraph(self, letter: str, max_words: int = 160) -> str:
        text = self._text(letter, 1, max_words if self._chance(0.8) else 8, 0.85)
        if self._chance(0.2):
            text = f"{self._text(letter, 1, 9, 0)} <a>{self._text(letter, 1, 6, 0)}</a> {text}"
        return self._tagged(self._paragraph_tag, text)

    def _text(
        self,
        letter: str,
        min_words: int,
        max_words: int,
        punctuation_probability: float,
    ) -> str:
        word_lengths = self._random.choices(
            range(1, 10), k=self._random.randint(min_words, max_words)
        )
        return " ".join(
            letter * length for length in word_lengths
        ) + "." * self._chance(punctuation_probability)

    def _part(self, kind: str, content: str) -> str:
        tag = _SEMANTIC_TAGS.get(kind, "div") if self._chance(self._semantic) else "div"
        use_descriptive_class = self._chance(self._named) or (
            kind in ("advert", "notice") and self._chance(0.6)
        )
        return f'<{tag} class="{self._random.choice(_PART_NAMES[kind]) if use_descriptive_class else "x"}">{content}</{tag}>'

    def _framed(self, content: str) -> str:
        return self._part("frame", content) if self._chance(0.4) else content

    def _some(self, *choices: tuple[Callable[[], str], float]) -> str:
        """Render each fragment with its given probability and concatenate the results in random order."""
        return "".join(
            render()
            for render, probability in self._random.sample(choices, len(choices))
            if self._chance(probability)
        )

    def _several(
        self, render: Callable[[], str], min_count: int, max_count: int
    ) -> str:
        return "".join(
            render() for _ in range(self._random.randint(min_count, max_count))
        )

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability

    @staticmethod
    def _tagged(tag: str, content: str) -> str:
        return f"<{tag}>{content}</{tag}>"
