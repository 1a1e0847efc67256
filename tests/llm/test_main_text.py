import re
from html import unescape
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tabulark.llm import jobs
from tabulark.llm.html_blocks import FlatPage
from tabulark.llm.main_text import (
    BlockTree,
    block_features,
    example_pages,
    extract_main_text,
    labelled_blocks,
)
from tests.llm.conftest import LONG_TEXT, generate_text

PAGE_SCHEMA = "page_id long, url string, html string"
LINKS = (
    "<ul>"
    + "".join(
        f"<li><a href='/{seed}'>{generate_text(seed, 1 + seed % 3)}</a></li>"
        for seed in range(5)
    )
    + "</ul>"
)
# Synthetic layouts that do not appear in the labelled training examples.
LAYOUTS = [
    "<header>{links}<p>{short}</header><main><article>{main}</article><aside>{long}</aside></main><footer>{long}",
    "<div id=topMenu>{links}</div><div class='story-body'>{main}<p class=sponsored>{long}</div><div>{short}</div>",
    "<form><div class=wrap>{links}<div id=main>{main}</div><div class='user-comments'><p>{long}</div></div></form>",
    "<div class='x with-sidebar'><article>{main}<section class=comments><p>{long}</section></article>{links}</div>",
    "<DIV>{links}</DIV><DIV>{main}</DIV><DIV>{short}</DIV><DIV>{links}</DIV>",
    "<table><tr><td>{links}<td>{main}<tr><td>{short}</table>",
    "<nav>{links}</nav>{main}<form><label>{long}</label></form><div style='display: none'>{long}</div>",
]


@pytest.fixture(scope="module")
def tree(spark):
    return BlockTree.fit(labelled_blocks(example_pages(spark)))


@pytest.mark.parametrize(
    "html, texts",
    [
        ("<p>in<b>line</b> <i>tags<p>a<br>b", ["inline tags", "a b"]),
        (
            "&lt;p&gt; &amp;amp; &eacute;&#233;&#xE9; \n\t x&nbsp;y 1 < 2",
            ["<p> &amp; ééé x y 1 < 2"],
        ),
        (
            "<script>a='</p>'</SCRIPT>a<!-- <p>b -->c<style>p{}</style><title>t</title>",
            ["ac"],
        ),
        (
            "<p title='a>b' x=\">\">kept<span hidden>no<span>no</span>no</span> too</p></div></p>",
            ["kept too"],
        ),
        (
            "<svg/>a<svg><text>no</text></svg><select><option>no</select>b<script>never closed",
            ["ab"],
        ),
        (
            "<div>" * 20_000 + "deep" + "</span>" * 20_000 + "&#" + "9" * 5_000,
            ["deep\ufffd"],
        ),
    ],
    ids=["inline", "references", "unparsed", "attributes", "invisible", "extreme"],
)
def test_flattens_html_into_visible_text_blocks(html, texts):
    assert [block.text for block in FlatPage(html).blocks] == texts


@given(
    st.lists(
        st.sampled_from(
            "< > </ <!-- --> = ' \" p a div td script x & href class=ad".split() + [" "]
        )
    )
)
@settings(max_examples=300, deadline=None, database=None)
def test_arbitrary_markup_yields_trimmed_non_empty_blocks(parts):
    page = FlatPage("".join(parts))
    assert all(
        block.text == " ".join(block.text.split()) != "" for block in page.blocks
    )
    assert all(0 <= features[1] <= 1 for features in block_features(page))


def test_features_include_word_count_and_link_density_of_adjacent_blocks():
    page = FlatPage("<p><a href=x>ab</a><p>cd <a href=x>ef</a><p>g h i")
    expected = [(1, 1, 0, 0, 2, 0.5), (2, 0.5, 1, 1, 3, 0), (3, 0, 2, 0.5, 0, 0)]
    assert [row[:6] for row in block_features(page)] == expected


def test_extracts_articles_from_unseen_layouts(corpus, tree):
    rows, expected = [], []
    for page_id, (layout, sizes) in enumerate(
        product(LAYOUTS, [(30, 1, 60), (2, 25, 2), (300,)])
    ):
        title, *paragraphs = [
            generate_text(page_id + size, size) for size in (4, *sizes)
        ]
        main = f"<h1>{title}</h1>" + "".join(f"<p>{text}</p>" for text in paragraphs)
        rows.append(
            (
                page_id,
                "u",
                layout.format(
                    main=main,
                    links=LINKS,
                    short=generate_text(1, 6),
                    long=generate_text(2, 70),
                ),
            )
        )
        expected.append(" ".join([title, *paragraphs]))
    assert [
        row.text
        for row in sorted(extract_main_text(corpus(rows, PAGE_SCHEMA), tree).collect())
    ] == expected


def test_extracts_full_article_split_across_divs(corpus, tree):
    parts = [generate_text(size, size) for size in (40, 3, 55, 20)]
    divs = "".join(
        f"<div class=q>{text}</div><div class=r{n}>{generate_text(n, 7)}</div>"
        for n, text in enumerate(parts)
    )
    pages = corpus(
        [(1, "u", f"{LINKS}{divs}<div class=z>{generate_text(9, 60)}</div>")],
        PAGE_SCHEMA,
    )
    assert extract_main_text(pages, tree).first().text == " ".join(parts)


def test_training_labels_determine_extracted_blocks(corpus, table):
    training_pages = table(
        [("<p>plain words<p><a href=x>¶link</a>",), (None,)], "html string"
    )
    pages = corpus([(1, "u", "<p><a href=y>this</a><p>but never that")], PAGE_SCHEMA)
    assert (
        extract_main_text(pages, BlockTree.fit(labelled_blocks(training_pages)))
        .first()
        .text
        == "this"
    )
    assert BlockTree.fit(labelled_blocks(training_pages.limit(0))) == BlockTree(
        is_main=True
    )


def test_handles_edge_case_rows(corpus, tree):
    rows = [
        (1, None, None),
        (2, "u", ""),
        (3, "u", LINKS),
        (None, "u", "<p>🙂é"),
        (None, "u", "<p>🙂é"),
    ]
    actual = extract_main_text(
        corpus([*rows, (4, "u", LONG_TEXT)], PAGE_SCHEMA), tree
    ).collect()
    expected = [
        (1, None, "", 0),
        (2, "u", "", 0),
        (3, "u", "", 0),
        (4, "u", LONG_TEXT, len(LONG_TEXT)),
    ]
    assert sorted(map(tuple, actual), key=str) == expected + [(None, "u", "🙂é", 2)] * 2
    assert extract_main_text(corpus([], PAGE_SCHEMA), tree).isEmpty()


def test_job_extracts_text_of_each_article_element(spark, medium_dir):
    def extract_article_text(html):
        inner_html = re.search("<article>(.*)</article>", html, re.DOTALL)[1]
        return " ".join(unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    pages = spark.read.parquet(f"{medium_dir}/pages.parquet").collect()
    actual = {
        row.page_id: row.text for row in jobs.page_texts(spark, medium_dir).collect()
    }
    assert actual == {row.page_id: extract_article_text(row.html) for row in pages}
