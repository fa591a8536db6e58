"""Tests for HTML main text extraction. The hand-written pages, including comments and adverts, are fictional."""

import html
import re

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    stored_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows
from tillhouse.llm.html_blocks import Page
from tillhouse.llm.html_extraction import (
    extract_block_features,
    extract_main_text,
    main_texts,
    train_extractor,
)
from tillhouse.llm.page_labels import generate_page, build_training_pages
from tillhouse.llm.queries import read_table
from tillhouse.sources.literals import literal_dataframe

FIRST_PARAGRAPH = "The river rose overnight, and by morning the lower meadows were under water for the first time in years."
SECOND_PARAGRAPH = "Farmers moved their herds to the ridge while the council opened the old school as a shelter for the village."
ARTICLE_HTML = (
    f"<h1>Flood</h1><p>{FIRST_PARAGRAPH}</p><p>No.</p><p>{SECOND_PARAGRAPH}</p>"
)
ARTICLE_TEXT = f"Flood {FIRST_PARAGRAPH} No. {SECOND_PARAGRAPH}"
NAV_LINKS = "<ul><li><a href='/'>Home</a><li><a href='/w'>World news</a><li><a href='/s'>Sport</a></ul>"
READER_COMMENT = (
    "I have lived here for forty years and I must say that nobody ever listened to us about the dikes. "
    * 4
)
LAYOUTS = {
    "semantic": (
        f"<header><h1><a href='/'>Gazette</a></h1><nav>{NAV_LINKS}</nav></header><main><article>{ARTICLE_HTML}</article>"
        f"<section id='comments'><h2>Comments</h2><article><p>{READER_COMMENT}</p></article></section></main>"
        f"<aside><p>{READER_COMMENT}</p></aside><footer><p>All of this is ours.</p></footer>"
    ),
    "named": (
        f"<div class='cookieBar'>We use cookies to make this site work for you.</div><div id='menu'>{NAV_LINKS}</div>"
        f"<div class='page with-sidebar'><div class='post'>{ARTICLE_HTML}</div><div class='sidebar'><p>{READER_COMMENT}</p></div>"
        f"</div><div class='comment'><p>{READER_COMMENT}</p></div><div id='foot'>Imprint and contact details.</div>"
    ),
    "unnamed": (
        f"<div class='c1'>{NAV_LINKS}</div><div class='c2'><div class='c3'>{ARTICLE_HTML}</div>"
        f"<div class='c4'><h3>More</h3>{NAV_LINKS}</div></div><div><h3>2 replies</h3><div><b>Ann</b><p>{SECOND_PARAGRAPH}</p></div>"
        f"<div><b>Bo</b><p>{FIRST_PARAGRAPH}</p></div></div><div>&copy; 2025 Gazette</div>"
    ),
    "table": f"<form><table><tr><td>{NAV_LINKS}<td>{ARTICLE_HTML}<tr><td colspan=2>&copy; Gazette</table></form>",
    "interrupted": (
        f"<article><header><h1>Flood</h1></header><p>{FIRST_PARAGRAPH}<div class='ad'>Buy boats today, at half the price.</div>"
        f"<p>No.<aside>{NAV_LINKS}</aside><p>{SECOND_PARAGRAPH}<form><p>Get our letter every week.</p><input></form>"
        f"<div class='comments'><p>{READER_COMMENT}</p></div></article>"
    ),
    "bare": ARTICLE_HTML,
}


@pytest.fixture(scope="module")
def model(spark, corpus_dir):
    return train_extractor(
        build_training_pages(
            read_table(spark, "pages", corpus_dir).filter("page_id % 2 = 0")
        )
    )


@pytest.mark.parametrize(
    ("markup", "blocks"),
    [
        ("<P>a<b>b</b> \n c<br>d<p>e</p>f", ["ab c d", "e", "f"]),
        (
            "&amp;lt; &#x41;&#66;&nbsp;&copy &nope; 1 < 2 &#0;",
            ["&lt; AB © &nope; 1 < 2 �"],
        ),
        (
            "<title>t</title>a<script>'</p><p>x'</SCRIPT >b<style>p{}</style><!-- <p>c -->",
            ["ab"],
        ),
        ("<p title='a>b' x=\"c>d\">e</i></div>f", ["e", "f"]),
        (
            "<p>a <svg><text>x</text></svg>b<button>y</button><div hidden><p>z</div>c",
            ["a b", "c"],
        ),
        (
            "<p>a<span style='display: none'>x<span>y</span>z</span> <span>b</span>",
            ["a b"],
        ),
        ("a<!-- open", ["a"]),
        ("a<p class='open", ["a"]),
        ("a<script>open", ["a"]),
        ("&#" + "1" * 5000 + ";", ["�"]),
    ],
    ids=range(10),
)
def test_parses_leaf_blocks(markup, blocks):
    assert [block.text for block in Page(markup).blocks] == blocks


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_hand_written_layout(model, layout):
    assert main_texts(pa.array([LAYOUTS[layout]]), model).to_pylist() == [ARTICLE_TEXT]


def test_block_label_accuracy_on_held_out_layouts(model):
    markups, labels = zip(
        *(generate_page(f"held out {n}") for n in range(200)), strict=True
    )
    predictions = model.decode(
        extract_block_features([Page(markup) for markup in markups]),
        np.array([*map(len, labels)]),
    )
    assert np.mean(predictions == np.concatenate(labels)) > 0.97


def test_extracts_exact_article_text_from_corpus_pages(spark, corpus_dir, model):
    def extract_article_text(markup: str) -> str:
        inner_html = re.search("<article>(.*)</article>", markup, re.DOTALL)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    extracted_df = extract_main_text(
        read_table(spark, "pages", corpus_dir), model
    ).select("page_id", "text")
    assert_same_rows(
        extracted_df,
        [
            (page_id, extract_article_text(row["html"]))
            for page_id, row in stored_rows(corpus_dir, "pages").items()
        ],
    )


def test_handles_edge_case_pages(spark, model):
    cases = [
        *[
            (markup, "")
            for markup in (
                None,
                None,
                "",
                "<html></html>",
                f"<nav>{NAV_LINKS}</nav>",
                "<a " * 50_000,
            )
        ],
        (FIRST_PARAGRAPH, FIRST_PARAGRAPH),
        ("<p>Hi</p>", "Hi"),
        ("<div>" * 20_000 + ARTICLE_HTML, ARTICLE_TEXT),
        (
            "<article>" + f"<p>{FIRST_PARAGRAPH}" * 12_000,
            " ".join([FIRST_PARAGRAPH] * 12_000),
        ),
    ]
    pages_df = with_conflicting_columns(
        literal_dataframe(spark, [case[:1] for case in cases], "html string"),
        "text",
        "content",
    )
    rows = extract_main_text(pages_df, model).collect()
    assert [row.text for row in rows] == [text for _, text in cases]
    assert_conflicting_columns_preserved(rows, "content")
    assert extract_main_text(pages_df.limit(0), model).collect() == []


def test_keeps_all_text_without_valid_labels(spark):
    labelled_df = literal_dataframe(
        spark,
        [(None, None), ("<p>a", [True, False])],
        "html string, content array<boolean>",
    )
    assert main_texts(
        pa.array(["<nav>a</nav>b"]), train_extractor(labelled_df)
    ).to_pylist() == ["a b"]
