"""Tests for HTML main text extraction. All pages are synthetic."""

import html
import re

import pytest

from tallyspark.llm import queries
from tallyspark.llm.html_extraction import extract_main_text, induce_wrappers
from tallyspark.llm.kernels.dom import Page, align
from tallyspark.session import session_settings
from tests.compare import sort_rows, collect_rows
from tests.llm.made_up import create_df, generate_text


def pages(spark, rows):
    return create_df(spark, rows, "page_id bigint, url string, html string")


def make_unlabelled_page(page_id):
    """Return (HTML, main text) for a page with no markup identifying its main content."""
    paragraphs = [generate_text((page_id, n), 12) for n in range(1 + page_id % 3)] + [
        "Often said."
    ]
    banner = "<table><tr><td>Sale ends soon</table>" if page_id % 4 == 0 else ""
    source = (
        f"<div>Daily Syllable</div>{banner}<div>Slogan {page_id % 3}</div>"
        f"<div><h2>Title {page_id}</h2><p>{'<p>'.join(paragraphs)}<div>Tell a friend</div></div>"
        "<div>All rights reserved</div>"
    )
    return source, " ".join([f"Title {page_id}", *paragraphs])


def test_tree_alignment_preserves_order_and_prefers_larger_subtree():
    page = Page("<div><p>a</div><h1>b</h1><div><h2>c</h2><p>d</div>").layout()
    wrapper = Page("<h1>b</h1><div><h2>c</h2><ul><li>e</ul><p>d</div>").layout()
    assert align(page, wrapper) == {0: 0, 3: 1, 4: 2, 5: 3, 6: 6}


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_wrapper_removes_boilerplate_without_semantic_markup(spark, broadcast_limit):
    page_ids = [*range(12), *[5] * 30]
    rows = [
        (n, f"https://News.example/{n}", make_unlabelled_page(n)[0]) for n in page_ids
    ]
    rows += [
        (20 + n, "http://copies.example/", "<div>One story</div>") for n in range(3)
    ]
    expected = [(n, make_unlabelled_page(n)[1]) for n in page_ids]
    expected += [(n, "One story") for n in (20, 21, 22)]
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}
    ):
        actual = collect_rows(extract_main_text(pages(spark, rows)), "page_id", "text")
    assert actual == sort_rows(expected)


def test_removes_boilerplate_from_small_section_of_large_host(spark):
    stories = {n: generate_text(n, 12) for n in range(3)}
    notice = "<div>Printed in the archive</div>"
    rows = [
        (n, "//news.example/archive", f"<article><p>{story}</p>{notice}</article>")
        for n, story in stories.items()
    ]
    rows += [(3, "//news.example/", "<article><p>A popular story</article>")] * 4000
    actual = collect_rows(extract_main_text(pages(spark, rows)), "page_id", "text")
    assert actual == [*stories.items(), *[(3, "A popular story")] * 4000]


def test_wrapper_generalizes_to_unseen_pages_of_same_host(spark):
    train_pages = pages(
        spark, [(n, "//news.example/", make_unlabelled_page(n)[0]) for n in range(9)]
    )
    source, text = make_unlabelled_page(101)
    new_pages = pages(
        spark,
        [(1, "http://user@news.example?q", source), (2, "//other.example", source)],
    )
    same_host, other_host = collect_rows(
        extract_main_text(new_pages, induce_wrappers(train_pages)), "page_id", "text"
    )
    assert same_host[1] == text and other_host[1].startswith("Daily Syllable")


def test_pages_without_host_fall_back_to_markup_heuristics(spark):
    expected_by_html = {
        None: "",
        "": "",
        "1 < 2 &amp;&nbsp;caf&eacute; &#x1F600;": "1 < 2 & café 😀",
        "<title>t</title><style>p{}</style><SCRIPT>'</p>'</SCRIPT><!-- <p>c -->a": "a",
        "a<b>b</b><br>c": "ab c",
        "<header>h</header><nav>n</nav><p title='a>b'>one<p>two<form>f</form><footer>f": "one two",
        "<ul><li><a href=/>Home</a><li><a>Shop</a></ul><p>See <a>it</a> today": "See it today",
        '<p>teaser<article><header><h1>T</h1></header><p>x<span class="ad">buy</span>y'
        '<div id="comments"><article>rude</article></div><p hidden>no</article>': "T x y",
        '<form><div class="has-sidebar"><article>in a form</article></div></form>': "in a form",
        "&#" + "9" * 5000 + ";": "\N{REPLACEMENT CHARACTER}",
        "<p>hi<div><h1>T</h1><div><p>the story</div><p>ends</div><p>reply": "T the story ends",
        "<article><p>cut off</p><di": "cut off",
        "<div>" * 5000 + "deep": "deep",
        "<div>w</div>" * 50_000: " ".join("w" * 50_000),
    }
    rows = [
        (n, None if n % 2 else "no url", source)
        for n, source in enumerate(expected_by_html)
    ]
    rows += [(None, "http://deep.example", "<div>" * 5000 + "deep")] * 2
    actual = collect_rows(extract_main_text(pages(spark, rows)), "page_id", "text")
    assert actual == [(None, "deep")] * 2 + list(enumerate(expected_by_html.values()))
    assert extract_main_text(pages(spark, [])).isEmpty()


def test_extracts_article_text_from_sample_pages(spark, sample):
    def extract_article(source):
        inner_html = re.search("<article>(.*?)(</article>|$)", source, re.DOTALL)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>?", " ", inner_html)).split())

    sources = collect_rows(
        queries.read_table(spark, sample.folder, "pages"), "page_id", "html"
    )
    actual = collect_rows(
        queries.page_texts(spark, sample.folder), "page_id", "text", "n_chars"
    )
    assert actual == [
        (page_id, extract_article(source), len(extract_article(source)))
        for page_id, source in sources
    ]
