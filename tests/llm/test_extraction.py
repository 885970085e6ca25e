"""Tests for main text extraction on synthetic pages, and for the minimum cut against a brute-force search."""

import html
import random
import re
from dataclasses import replace
from itertools import product

import pytest

from tapemart.llm import queries
from tapemart.llm.extraction import (
    BlockCosts,
    extract_main_text,
    fit_block_costs,
    extract_page_text,
    minimum_cut,
)
from tests.compare import assert_same_rows
from tests.feeds import frame
from tests.llm.samples import get_query_plan, with_conflicting_columns

ONE = "The river rose for three days, and by the fourth the lower town had moved its boats into the market square."
SECOND_PARAGRAPH = "Nobody could remember a wetter spring, although the miller claimed that his grandmother had told him of one."
READER_COMMENT = "I liked this piece a great deal, and I have sent it on to all of my friends and to most of my relatives."
NAV_LINKS = (
    "<ul>"
    + "".join(
        f"<li><a href='/{name}'>{name} and more</a>"
        for name in ("Home", "News", "Sport")
    )
    + "</ul>"
)
ARTICLE_HTML = f"<h1>High water</h1><p>{ONE}</p><p>{SECOND_PARAGRAPH}</p>"
TEASER_HTML = f"<article><h3><a href='/other'>Another story</a></h3><p>{READER_COMMENT}</p></article>"

LAYOUTS = {
    "semantic": f"<header><h1>Site</h1></header><nav>{NAV_LINKS}</nav><article>{ARTICLE_HTML}</article><aside><p>{READER_COMMENT}</aside>",
    "plain": f"<div>{NAV_LINKS}</div><div><div>{ARTICLE_HTML}</div></div><div>Written in Aldwick.</div>",
    "table": f"<table><tr><td>{NAV_LINKS}<td>{ARTICLE_HTML}<td>Buy boats<tr><td>© Aldwick Post</table>",
    "named": f"<div id=topNav>{READER_COMMENT}</div><div class='post-body'>{ARTICLE_HTML}</div><div class='cookie_bar'>{READER_COMMENT}</div>",
    "form around all": f"<body class='sidebar'><form><div class='has-sidebar'><article>{ARTICLE_HTML}</article></div></form>",
    "title in header": f"<article><header><h1>High water</h1><p>By Jo</header><p>{ONE}<p>{SECOND_PARAGRAPH}<footer>Tags</footer>",
    "title beside body": f"<div><h1>High water</h1><div><p>{ONE}</p><p>{SECOND_PARAGRAPH}</p></div></div><div>{NAV_LINKS}</div>",
    "long comments": f"<main>{ARTICLE_HTML}<section id=comments>{f'<article><p class=content>{READER_COMMENT}</article>' * 9}</section>",
    "inserts": f"<article><h1>High water</h1><p>{ONE}<div class=ad>{READER_COMMENT}</div><form><p>{READER_COMMENT}</form><p>{SECOND_PARAGRAPH}{NAV_LINKS}",
    "unnamed comments": f"<div class=a>{ARTICLE_HTML}</div><div class=b>{f'<div class=c><b>Jo</b><p>{READER_COMMENT} {READER_COMMENT}</div>' * 2}",
    "unnamed advert": f"<div class=a><h1>High water</h1><p>{ONE}</p><div class=b>{READER_COMMENT}</div><p>{SECOND_PARAGRAPH}</p></div>",
    "in sections": f"<h1>High water</h1><div class=a><p>{ONE}</div>{NAV_LINKS}<div class=a><p>{SECOND_PARAGRAPH}</div><div>Top</div>",
    "in lines": f"<div class=a>{NAV_LINKS}</div><div class=b>High water<br><br>{ONE}<br>{SECOND_PARAGRAPH}</div><div class=c>{READER_COMMENT}",
    "in divs": f"<div class=a><h1>High water</h1><div class=b>{ONE}</div><div class=b>{SECOND_PARAGRAPH}</div></div>{NAV_LINKS}",
    "title above": f"{NAV_LINKS}<h1>High water</h1><div class=entry-content><p>{ONE}<p>{SECOND_PARAGRAPH}</div><div><p>{READER_COMMENT}</div>",
    "wrapper": f"<div class=content-sidebar><article>{ARTICLE_HTML}</article><div class=sidebar><p>{READER_COMMENT}</div></div>",
    "named lead": f"<article><h1>High water</h1><div class=lead>{ONE}</div><p>{SECOND_PARAGRAPH}</p></article>",
    "advert in a line": f"<article><h1>High water</h1><p>{ONE} <span class=ad>Buy boats</span> {SECOND_PARAGRAPH}</p></article>",
    "site name in h1": f"<div class=a><h1>Aldwick Post</h1></div><div class=b>{ARTICLE_HTML}</div>",
    "teaser in main": f"<main><article>{ARTICLE_HTML}</article><section>{TEASER_HTML}</section></main>",
    "column in content": f"<div id=content><article>{ARTICLE_HTML}</article><div class=right><p>{READER_COMMENT}</p></div></div>",
    "named column": f"<div id=main><div class=text>{ARTICLE_HTML}</div><div class=side><p>{READER_COMMENT}</p></div></div>",
    "headed comments": f"<div class=a>{ARTICLE_HTML}</div><div class=b><h3>6 Comments</h3>{f'<p>{READER_COMMENT}</p>' * 6}</div>",
    "post comments": f"<div class=post>{ARTICLE_HTML}</div><div class=post-comments><article><p>{READER_COMMENT}</article></div>",
    "state in class": f"<div class='page sidebar-left'><article class='post comments-open'>{ARTICLE_HTML}</article></div>",
    "marked title only": f"<article><h1>High water</h1></article><div class=a><p>{ONE}</p><p>{SECOND_PARAGRAPH}</p></div>",
    "legal line": f"<div class=a>{ARTICLE_HTML}<p>© 2020 The Aldwick Post and its writers. All rights reserved.</p></div>",
    "named appeal": f"<article>{ARTICLE_HTML}<section id=share-this><h2>Share this</h2><p>{READER_COMMENT}</p></section></article>",
    "outweighed": f"<div class=a>{f'<p>{READER_COMMENT}</p>' * 40}</div><article>{ARTICLE_HTML}<label>Your name</label></article>",
    "unseen": f"<title>T</title><script>'<p>x</p>'</script>{ARTICLE_HTML}<p hidden>{READER_COMMENT}</p><p style='display: none'>{READER_COMMENT}",
}


@pytest.fixture(scope="module")
def fitted(corpus):
    return fit_block_costs(corpus.pages)


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text_from_unseen_layouts(layout, fitted):
    assert (
        extract_page_text(LAYOUTS[layout])
        == extract_page_text(LAYOUTS[layout], fitted)
        == f"High water {ONE} {SECOND_PARAGRAPH}"
    )


def test_id_matching_its_heading_is_treated_as_anchor_not_boilerplate_hint():
    section = f"<section id=market-share><h2>Market share</h2><p>{SECOND_PARAGRAPH}</p><div class=ad>{READER_COMMENT}</div></section>"
    assert (
        extract_page_text(f"<article><p>{ONE}</p>{section}</article>")
        == f"{ONE} Market share {SECOND_PARAGRAPH}"
    )
    assert (
        extract_page_text(f"<article><p>{ONE}</p></article><aside>{section}</aside>")
        == ONE
    )


def test_costs_fitted_on_semantic_markup_generalise_to_plain_pages(spark):
    linked_paragraphs = (
        f"<p><a href='/1'>{ONE}</a><p><a href='/2'>{SECOND_PARAGRAPH}</a>"
    )
    rows = [
        (i, f"<nav><div>Start</div></nav><article>{linked_paragraphs}</article>")
        for i in range(5)
    ] + [(5, None), (None, ONE)]
    pages = with_conflicting_columns(frame(spark, rows, "page_id long, html string"))
    assert extract_page_text(f"<div>{linked_paragraphs}</div>") == ""
    assert (
        extract_page_text(f"<div>{linked_paragraphs}</div>", fit_block_costs(pages))
        == f"{ONE} {SECOND_PARAGRAPH}"
    )
    assert fit_block_costs(pages.limit(0)) == BlockCosts()


def test_decodes_html_entities_and_splits_words_only_at_block_and_br_tags():
    page = "<article><p> R&amp;D\n\t<b>bo</b>ld<br>caf&eacute; &#x1F600; &lt;p&gt; 1 < 2<!-- <p>no --><![odd]><p>next"
    assert extract_page_text(page) == "R&D bold café 😀 <p> 1 < 2 next"
    assert (
        extract_page_text(f"<article><p>a&#{'1' * 5000};b")
        == "a\N{REPLACEMENT CHARACTER}b"
    )


def test_smoothing_keeps_block_rejected_by_classifier():
    page = f"<article><p>{ONE}<p><a href='/map'>See the map</a><p>{SECOND_PARAGRAPH}</article>"
    assert (
        extract_page_text(page, replace(BlockCosts(), smoothness=0))
        == f"{ONE} {SECOND_PARAGRAPH}"
    )
    assert extract_page_text(page) == f"{ONE} See the map {SECOND_PARAGRAPH}"


def test_minimum_cut_matches_brute_force():
    rng = random.Random(1)
    for _ in range(300):
        terminals = [rng.randint(-9, 9) for _ in range(rng.randint(2, 8))]
        edges = [
            (*rng.sample(range(len(terminals)), 2), rng.randint(0, 6))
            for _ in range(rng.randrange(14))
        ]

        def compute_cost(labels):
            unary_cost = sum(
                abs(t) for t, selected in zip(terminals, labels) if selected != (t > 0)
            )
            return unary_cost + sum(
                capacity for a, b, capacity in edges if labels[a] != labels[b]
            ), sum(labels)

        best_labels = min(
            product((False, True), repeat=len(terminals)), key=compute_cost
        )
        assert minimum_cut(terminals, edges) == {
            vertex for vertex, selected in enumerate(best_labels) if selected
        }


def test_extracts_article_text_from_sample_pages_without_shuffle(spark, corpus):
    expected = []
    for page in corpus.pages.collect():
        article = re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page.page_id, page.url, text, len(text)))
    result = queries.main_texts(spark, corpus.folder)
    assert (
        "Exchange" not in get_query_plan(result)
        and get_query_plan(result).count("ArrowEvalPython") == 1
    )
    assert_same_rows(result, expected)


def test_edge_case_pages(spark):
    nested_html = "<div>" * 50_000 + ONE + "</span>" * 50_000
    long_html = f"<p>{ONE}" * 20_000
    rows = [
        (1, None),
        (2, ""),
        (3, f"<nav>{NAV_LINKS}"),
        (4, nested_html),
        (5, long_html),
        (None, "😀."),
        (None, "😀."),
    ]
    pages = with_conflicting_columns(
        frame(spark, rows, "page_id long, html string")
    ).selectExpr("*", "1 AS text")
    expected_texts = ["", "", "", ONE, " ".join([ONE] * 20_000), "😀.", "😀."]
    result = extract_main_text(pages).select("page_id", "text", "n_chars", "label")
    assert_same_rows(
        result,
        [
            (page_id, text, len(text), "extra")
            for (page_id, _), text in zip(rows, expected_texts)
        ],
    )
    assert extract_main_text(pages.limit(0)).collect() == []
