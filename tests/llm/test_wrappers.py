"""Tests for separating article text from per-host boilerplate. All pages are synthetic."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ipcensus import settings as limits
from ipcensus.llm import queries
from ipcensus.llm.html_tree import Page, match_trees, iter_slot_names
from ipcensus.llm.wrappers import apply_wrappers, extract_main_text, induce_wrappers
from tests.comparison import sort_rows, collect_sorted
from tests.llm.corpus import generate_prose, read_stored_columns, table

DISCLAIMER = generate_prose(0, 300)


def article(seed):
    return [
        generate_prose(seed, 5),
        *(generate_prose(1000 * seed + i, 40) for i in range(1 + seed % 4)),
    ]


def make_article_html(seed):
    headline, *paragraphs = article(seed)
    return f"<h1>{headline}</h1>" + "".join(f"<p>{text}</p>" for text in paragraphs)


def unmarked_page(seed):
    """Build a page with no semantic markup, whose longest text block is boilerplate."""
    optional_banner = "<section><p>Sale today</p></section>" * (seed % 3 == 0)
    comments = "".join(
        f"<div class=r><p>{generate_prose(-seed * 50 - i, 25)}</p></div>"
        for i in range(6)
    )
    return (
        f"{optional_banner}<div><a href=/>Home</a></div><div class=c3ad91 id=post-{seed}>{make_article_html(seed)}"
        f"<div class=b2>Buy product {seed % 2}</div><p>Thanks for reading.</p>"
        f"<ul><li><a href=x>{generate_prose(seed + 77, 6)}</a></ul></div>"
        f"<div class=c3>{comments}</div><div><p>{DISCLAIMER}</p></div>"
    )


def marked_page(seed):
    noise = generate_prose(-seed, 200)
    return (
        f"<title>{noise}</title><header><h1>{noise}</h1></header><nav>{noise}</nav>"
        f"<div class='page has-sidebar'><article>{make_article_html(seed)}<div class=ad-slot>{noise}</div>"
        f"<form>{noise}</form><p hidden>{noise}</p><article>{noise}</article></article>"
        f"<aside>{noise}</aside></div><div><article><p>{generate_prose(seed + 50, 9)}</p></article></div>"
        f"<section id=comments><article><p>{noise}</p></article></section><footer>{noise}</footer>"
    )


def table_page(seed):
    text = "<br><br>".join(article(seed))
    return f"<table><tr><td>Welcome<td>{text}<td>{DISCLAIMER}</table>"


@pytest.mark.parametrize("broadcast_bytes", [64 << 20, 0])
def test_induces_one_wrapper_per_host(spark, configure, broadcast_bytes):
    configure(limits.BROADCAST_BYTES, broadcast_bytes)
    configure(limits.GROUP_ROWS, 5)
    rows = [
        (seed, f"https://{layout.__name__}.example/{seed}", layout(seed))
        for layout in (unmarked_page, marked_page, table_page)
        for seed in range(1, 13)
    ]
    assert collect_sorted(extract_main_text(table(spark, "pages", rows))) == sort_rows(
        (seed, url, " ".join(article(seed))) for seed, url, _ in rows
    )


def test_wrapper_generalizes_to_unseen_pages(spark):
    training_pages = [
        (seed, "http://a.example/", unmarked_page(seed)) for seed in range(1, 9)
    ]
    unseen_pages = [
        (21, "HTTP://A.example:80/new", unmarked_page(21)),
        (22, "//b.example", marked_page(22)),
    ]
    wrappers = induce_wrappers(table(spark, "pages", training_pages))
    texts_df = apply_wrappers(table(spark, "pages", unseen_pages), wrappers)
    assert collect_sorted(texts_df.drop("url")) == [
        (seed, " ".join(article(seed))) for seed in (21, 22)
    ]


def test_handles_edge_case_and_duplicate_pages(spark):
    long_text = generate_prose(5, 100_000)
    shared_text = " ".join(article(2))
    cases = [
        (1, None, None, ""),
        (None, "no host", "", ""),
        (3, "http://a.example", "plain &amp; simple", "plain & simple"),
        (4, "http://b.example", "<div>" * 5000 + long_text, long_text),
        (
            4,
            "http://e.example",
            f"<div>{long_text.replace(' ', '</div><div>')}</div>",
            long_text,
        ),
        *[(5, "http://c.example", make_article_html(1), " ".join(article(1)))] * 6,
        *[
            (
                6,
                "//d.example",
                f"<article>{make_article_html(2)}<p>{i}",
                f"{shared_text} {i}",
            )
            for i in range(8)
        ],
    ]
    texts_df = extract_main_text(table(spark, "pages", [case[:3] for case in cases]))
    assert collect_sorted(texts_df) == sort_rows(
        (page_id, url, text) for page_id, url, _, text in cases
    )


@pytest.mark.parametrize(
    "markup, blocks",
    [
        ("<p>a<b>b</b>\n c<br>d<p>e", ["ab c d", "e"]),
        ("<p>1 &lt; 2 < 3 &amp;lt; &#x1F642;&nbsp;!", ["1 < 2 < 3 &lt; 🙂 !"]),
        ('<script>"</p>"</SCRIPT>a<!-- <p>b --><img alt="x>y">c<style>p{}', ["ac"]),
        ("<div>a<p>b</p>c</div></span>d<a href='", ["a", "b", "c", "d"]),
        ("<header>a</header><main><header><h1>b</h1></header>c</main>", ["b", "c"]),
        pytest.param(
            f"&#{'0' * 5000}65;&#{'9' * 5000};", ["A\ufffd"], id="endless numbers"
        ),
        ("<form><h1>A</h1><p>framed text</p></form>", ["A", "framed text"]),
    ],
)
def test_html_parsing_matches_browser_behavior(markup, blocks):
    assert [block.text for block in Page(markup).blocks] == blocks


@pytest.mark.parametrize("opening", ["<div>", "<font>", "<span><section>"])
@pytest.mark.parametrize("depth", [98, 99, 5000])
def test_semantic_markup_applies_at_any_nesting_depth(opening, depth):
    page = Page(
        f"{opening * depth}<nav>menu</nav><article><p>story</p>"
        "<div class=comments><div>first</div>second</div>end</article><footer>legal</footer>rest"
    )
    blocks = [(block.text, block.article is not None) for block in page.blocks]
    assert blocks == [("story", True), ("end", True), ("rest", False)]
    assert match_trees(page.root.shape(), page.root.shape())[0] == len(
        list(page.root.walk())
    )


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from("<p> </p> <div> </div> <b> </b> <li> <td> <tr> <br> x".split())
    )
)
def test_arbitrary_nesting_preserves_text(tokens):
    assert sum(
        block.text.count("x") for block in Page("".join(tokens)).blocks
    ) == tokens.count("x")


def test_tree_matching_preserves_order_and_prefers_larger_subtree():
    template = ("body", ("div",), ("div", ("h1",), ("p",)), ("ul",))
    shape = ("body", ("ul",), ("div", ("h1",), ("h2",), ("p",)))
    match_size, alignment = match_trees(template, shape)
    assert match_size == 4
    assert list(iter_slot_names(shape, alignment)) == [
        "/",
        "/ul/",
        "/1/",
        "/1/0/",
        "/1/h2/",
        "/1/1/",
    ]


def test_empty_input_returns_no_rows(spark):
    assert extract_main_text(table(spark, "pages", [])).count() == 0


def test_main_text_of_stored_pages_matches_article_element(spark, data_dir):
    expected = []
    for page_id, url, markup in read_stored_columns(
        data_dir, "pages", "page_id", "url", "html"
    ):
        inner_html = re.search("<article>(.*)</article>", markup, re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())
        expected.append((page_id, url, text, len(text)))
    assert collect_sorted(queries.main_texts(spark, data_dir)) == expected
