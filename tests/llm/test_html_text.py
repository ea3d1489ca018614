"""Tests for main text extraction from HTML. All pages are synthetic."""

import html
import re

import pytest
from pyspark.sql import functions as F

from seismolake.llm import queries
from seismolake.llm.html_text import extract_main_text, with_main_text
from tests.llm.corpus import collect_sorted_rows

LONG_PARAGRAPH = " ".join(
    ["The river rose in the night and it was at the door of the mill by dawn."] * 4
)
MEDIUM_PARAGRAPH = (
    "It is not the first time that the water has come as far as this, said the miller."
)
KEYWORDS = " ".join(["cheap boots buckets pumps sandbags"] * 4)
LINKS_HTML = '<ul><li><a href="/a">Home</a><li><a href="/b">Weather</a></ul>'


def test_classifies_blocks_by_text_and_context_without_semantic_markup():
    page = f"""
        {LINKS_HTML}<div>Log in</div>{LINKS_HTML}
        <h2>Flood</h2><div>{LONG_PARAGRAPH}</div><div>He left.</div><div>{MEDIUM_PARAGRAPH}</div><p>The end.</p>
        <h3>More</h3>{LINKS_HTML}<div>{MEDIUM_PARAGRAPH}</div><div>{KEYWORDS}</div><div>Imprint</div>
    """
    assert (
        extract_main_text(page)
        == f"Flood {LONG_PARAGRAPH} He left. {MEDIUM_PARAGRAPH} The end."
    )


@pytest.mark.parametrize(
    "furniture",
    [
        *(
            f"<{tag}>{{}}</{tag}>"
            for tag in ("nav", "aside", "footer", "form", "script", "style")
        ),
        *(
            f'<div class="x {name}"><p>{{}}</div>'
            for name in ("ad", "cookie-notice", "comments")
        ),
        '<section id="comments"><article><p>{}</p></article></section>',
        '<span class="advert">{}</span>',
        "<p hidden>{}",
        '<div style="display: none">{}</div>',
        "<!-- <p>{}</p> -->",
    ],
)
def test_removes_boilerplate_even_when_it_contains_prose(furniture):
    body = f"<p>{LONG_PARAGRAPH}</p>{furniture.format(LONG_PARAGRAPH.upper())}<p>{MEDIUM_PARAGRAPH}</p>"
    assert (
        extract_main_text(body)
        == extract_main_text(f"<article>{body}</article>")
        == f"{LONG_PARAGRAPH} {MEDIUM_PARAGRAPH}"
    )


def test_extracts_entire_article_element_except_link_lists():
    page = f"""<body class="has-sidebar"><form><header>{LONG_PARAGRAPH}</header><main><article>
        <header><h1><a href="/">Flood</a></h1></header><p>{KEYWORDS}<p>Yes.
        <h3>Related</h3>{LINKS_HTML}</article><div>{LONG_PARAGRAPH}</div></main></form>"""
    assert extract_main_text(page) == f"Flood {KEYWORDS} Yes."


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        ("<p>a&amp;lt;b &#233;&#xE9;&eacute;&nbsp; c", "a&lt;b ééé c"),
        ("<p> one\n\t<b>t</b>wo<br>three </p><p>1 < 2", "one two three 1 < 2"),
        ('<title>No</title><p title="a>b">Yes<script>x="</p>"', "Yes"),
        ("<p>Cut<a hre", "Cut"),
        ("plain words", "plain words"),
        (
            '<div class="page-with-sidebar"><article>Yes</article><p class="sidebar">No</div>',
            "Yes",
        ),
        (f"<nav>Menu</nav>{LINKS_HTML}", ""),
    ],
)
def test_parses_markup_leniently(page, expected):
    assert extract_main_text(page) == expected


def test_extracts_text_for_each_edge_case_row(spark):
    large_page = "<div>" * 20_000 + f"<p>{LONG_PARAGRAPH}</i>" * 5000
    rows = [(1, None), (1, None), (2, ""), (None, "<p>Hi"), (3, large_page)]
    pages_df = spark.createDataFrame(rows, "page_id bigint, html string").withColumn(
        "text", F.lit(0)
    )
    expected = [
        (None, "Hi"),
        (1, ""),
        (1, ""),
        (2, ""),
        (3, " ".join([LONG_PARAGRAPH] * 5000)),
    ]
    assert collect_sorted_rows(with_main_text(pages_df).drop("html")) == expected
    assert with_main_text(pages_df.limit(0)).isEmpty()


def test_query_returns_article_text_for_each_sample_page(spark, data_dir):
    expected = []
    for page in queries.read_corpus_table(spark, data_dir, "pages").collect():
        article_html = re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        article_text = " ".join(
            html.unescape(re.sub("<[^>]*>", " ", article_html)).split()
        )
        expected.append((page.page_id, page.url, article_text, len(article_text)))
    assert collect_sorted_rows(queries.page_texts(spark, data_dir)) == sorted(expected)
