"""Tests for HTML main text extraction. All pages are synthetic and absent from the decision tree's training set."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from orderloom.llm.html_blocks import text_blocks
from orderloom.llm.html_extraction import (
    BlockTree,
    extract_main_text,
    load_labelled_blocks,
)
from tests.llm.corpus import create_texts_df
from tests.support.checks import get_query_plan

LONG_PARAGRAPH = " ".join(
    ["The tide came in across the flats faster than anyone had expected."] * 3
)
MENU = '<div><a href="/">Home</a> | <a href="/a">About us</a></div>'
PAGES = {
    f"""<title>Site</title><script>var a = "</p>";</script><style>p {{}}</style><header>Coast News</header>
        <nav><ul><li>Tides</ul></nav><!-- <p>note</p> --><div class="ad">{LONG_PARAGRAPH}</div>
        <article><h1>High water</h1><p><b>{LONG_PARAGRAPH}<br><p>Oh.</p><aside>{LONG_PARAGRAPH}</aside><p hidden>Draft</p>
        <p>Fish &amp; chips&nbsp; cost\n &#8364;5 at <a href="/k">the kiosk</a> now.<form>Search</form></article>
        <div id="readerComments"><p>{LONG_PARAGRAPH} {LONG_PARAGRAPH}</p></div><footer>&copy; Coast""": [
        "High water",
        LONG_PARAGRAPH,
        "Oh.",
        "Fish & chips cost €5 at the kiosk now.",
    ],
    f"{MENU}<div><p>{LONG_PARAGRAPH}<p>We ran.<p>{LONG_PARAGRAPH}</div>{MENU}<div>All rights reserved</div>": [
        LONG_PARAGRAPH,
        "We ran.",
        LONG_PARAGRAPH,
    ],
    "<article><p>Just <i>one</i> line</p></article>": ["Just one line"],
    f"<form>{MENU}<article><p>{LONG_PARAGRAPH}</article><footer>{LONG_PARAGRAPH}</footer></form>": [
        LONG_PARAGRAPH
    ],
    MENU: [],
    None: [],
}


def test_extracts_full_article_without_boilerplate(spark):
    extracted_df = extract_main_text(
        create_texts_df(spark, list(PAGES), "page_id html")
    )
    assert "Exchange" not in get_query_plan(extracted_df)
    assert [row.text for row in sorted(extracted_df.collect())] == [
        "\n".join(blocks) for blocks in PAGES.values()
    ]


def test_blocks_include_neighbour_features():
    _, middle, _ = text_blocks(
        '<p><a href="/">one two</a><p>a <a href="/">link</a> here<div>x<br>y z<br><br>'
    )
    assert middle[:7] == ("a link here", 3, pytest.approx(4 / 11), 2, 1.0, 3, 0.0)


def test_tree_learns_from_custom_labels(spark):
    tree = BlockTree.fit(
        load_labelled_blocks(spark).withColumn(
            "main", F.col("previous_link_density") > 0.5
        )
    )
    pages = create_texts_df(
        spark, [f"<p>Before</p>{MENU}<p>After</p><p>{LONG_PARAGRAPH}"], "page_id html"
    )
    assert extract_main_text(pages, tree).first().text == "After"


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from(
            [
                *"<>/&\"' x",
                "<p>",
                "</p>",
                "<a href>",
                "<br>",
                "<![",
                "<!--",
                "<script>",
                "&#0;",
            ]
        )
    )
)
def test_malformed_html_yields_normalised_non_empty_blocks(fragments):
    assert all(
        block.text == " ".join(block.text.split()) != ""
        for block in text_blocks("".join(fragments))
    )


def test_deep_nesting_does_not_hit_recursion_limit():
    assert [
        block.text
        for block in text_blocks("<div>" * 20_000 + "deep" + "</span>" * 20_000)
    ] == ["deep"]
