"""Tests for main-text extraction on synthetic HTML pages with known article text."""

import re

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tablemill.llm.html_text import (
    find_max_subarray,
    extract_main_text,
    learn_weights,
    extract_page_text,
    score_tokens,
)
from tablemill.llm.html_tokens import Page
from tests.llm.corpus import generate_text
from tests.support import assert_rows

MENU_HTML = (
    "<ul>"
    + "".join(f'<li><a href="/{i}">item {i}</a></li>' for i in range(6))
    + "</ul>"
)


def story(seed):
    return [
        " ".join(generate_text((seed, block_index), n_words).split())
        for block_index, n_words in enumerate([6, 40, 2, 30 + seed])
    ]


def make_html_body(blocks):
    return f"<h1>{blocks[0]}</h1>\n" + "\n".join(
        f"<p>{block}</p>" for block in blocks[1:]
    )


def marked_page(body):
    return (
        f'<!DOCTYPE html><html><head><title>no</title><script>var p = "</p>";</script></head><body><nav>{MENU_HTML}</nav>'
        f'<div class="ad">{generate_text("advert", 60)}</div><article>{body}</article><div id="userComments"><article>'
        f"<p>{generate_text('comment', 400)}</p></article></div><footer>&copy; somebody</footer></body></html>"
    )


def unmarked_page(body):
    return f"<div>{MENU_HTML}<div>buy this now</div>{MENU_HTML}</div><div>{body}</div><div>{MENU_HTML}<div>small print</div></div>"


@pytest.fixture(scope="module")
def weights(frame):
    return learn_weights(
        frame(
            "html string",
            [(marked_page(make_html_body(story(seed))),) for seed in range(30)],
        )
    )


@given(st.lists(st.integers(-5, 5), max_size=12))
def test_max_subarray_matches_brute_force(scores):
    spans = [
        range(start, end)
        for end in range(len(scores) + 1)
        for start in range(end, -1, -1)
    ]
    assert find_max_subarray(scores) == max(
        spans, key=lambda span: sum(scores[i] for i in span)
    )


def test_words_score_positive_and_tags_negative(weights):
    page = Page(marked_page(make_html_body(story(0))))
    for token, score in zip(page.tokens, score_tokens(page, weights), strict=True):
        assert score > 0 if token.n_words else score < 0 or token.text.isspace()


def test_extracted_text_depends_on_weights(weights):
    page = marked_page(make_html_body(story(0)))
    expected_text = "\n\n".join(story(0))
    assert (
        extract_page_text(page, weights) == expected_text != extract_page_text(page, {})
    )


def test_weights_from_stored_pages_generalize_to_pages_without_semantic_markup(
    spark, sf_dir
):
    pages_df = spark.read.parquet(f"{sf_dir}/pages.parquet")
    learned_weights = learn_weights(pages_df.where("page_id % 2 = 0"))
    for (html,) in pages_df.where("page_id % 2 = 1").select("html").collect():
        unmarked_html = re.sub(
            r"<(/?)(article|nav|footer|div)\b[^>]*>", r"<\1div>", html
        )
        assert (
            extract_page_text(unmarked_html, learned_weights)
            == extract_page_text(html, learned_weights)
            != extract_page_text(unmarked_html, {})
        )


@pytest.mark.parametrize("layout", [marked_page, unmarked_page])
def test_weights_from_semantic_markup_generalize_to_held_out_pages(weights, layout):
    for blocks in map(story, range(100, 120)):
        assert extract_page_text(
            layout(make_html_body(blocks)), weights
        ) == "\n\n".join(blocks)


def test_learns_from_ground_truth_when_pages_have_no_landmarks(frame):
    rows = [
        (unmarked_page(make_html_body(blocks)), "\n".join(blocks))
        for blocks in map(story, range(30))
    ]
    learned_weights = learn_weights(
        frame("html string, truth string", [*rows, (None, None)]), F.col("truth")
    )
    assert learned_weights["<li>"] < learned_weights["<p>"]
    assert extract_page_text(
        unmarked_page(make_html_body(story(99))), learned_weights
    ) == "\n\n".join(story(99))


@pytest.mark.parametrize(
    "body, text",
    [
        ("<p> a&amp;b &lt;p&gt;\n\t&#233;&#x41; &am </p>", "a&b <p> éA &am"),
        (
            "<p><b>one<br><p>t<i>w</i>o <a href='x>y'>three</a> <b>four</b><br>five",
            "one\n\ntwo three four five",
        ),
        (
            "<p>a b c</p><aside><p>no</aside><form><p>no</p></form><p class=ad-slot>no<p>d e f",
            "a b c\n\nd e f",
        ),
        (
            "<p>1 < 2 <!-- <p>no --> and<STYLE>p{}</STYLE> 3 > 2<span hidden>no</span>",
            "1 < 2 and 3 > 2",
        ),
        (
            "<ul><li>one<li>two</ul><table><tr><td>three<td>four</table>",
            "one\n\ntwo\n\nthree\n\nfour",
        ),
        ("<p>a &#" + "9" * 5000 + "; b", "a \ufffd b"),
        (
            '<p>a</p><section id="related-work"><h2 id="user-comments">b</h2><p>c</section>',
            "a\n\nb\n\nc",
        ),
        ("<header><h1>the title</h1></header><p>a b c</p>", "the title\n\na b c"),
    ],
    ids=[
        "references",
        "unclosed",
        "furniture",
        "invisible",
        "lists",
        "huge reference",
        "sections",
        "title",
    ],
)
def test_converts_article_markup_to_text(weights, body, text):
    assert extract_page_text(marked_page(body), weights) == text


@pytest.mark.parametrize(
    "page",
    [
        '<form><div class="sidebar-layout"><main>{}</main><div class="sidebar">no</div></div></form>',
        '<main><article class="post has-comments tag-social">{}</article><p class="comment">'
        + "no " * 500,
        "<article>read this one too</article><main>{}</main>",
    ],
    ids=["wrapper", "descriptive class", "teaser"],
)
def test_content_is_not_misclassified_as_boilerplate(frame, page):
    weights = learn_weights(
        frame(
            "html string",
            [(page.format(make_html_body(story(seed))),) for seed in range(2, 30)],
        )
    )
    assert extract_page_text(
        page.format(make_html_body(story(1))), weights
    ) == "\n\n".join(story(1))


def test_extracts_text_from_edge_case_pages(frame):
    blocks = [f"block {i}" for i in range(30_000)]
    cases = [
        (1, None, ""),
        (None, "", ""),
        (2, "<nav>menu", ""),
        (3, "no tags", "no tags"),
        (4, "<a " * 50_000, ""),
    ]
    cases += [(5, marked_page(make_html_body(blocks)), "\n\n".join(blocks))] * 2
    rows = [(page_id, page, "old", "own") for page_id, page, _ in cases]
    pages_df = frame("page_id bigint, html string, text string, known string", rows)
    extracted_df = extract_main_text(pages_df, learn_weights(pages_df))
    assert_rows(
        extracted_df.select("page_id", "known", "text"),
        [(page_id, "own", text) for page_id, _, text in cases],
    )


def test_empty_input_returns_no_rows(frame):
    pages_df = frame("html string", [])
    assert extract_main_text(pages_df, learn_weights(pages_df)).collect() == []
