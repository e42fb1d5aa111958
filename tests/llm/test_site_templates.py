"""Tests for main text extraction and site template removal. All pages are synthetic."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from dockroutes.llm import queries
from dockroutes.llm.html_tree import Page
from dockroutes.llm.site_templates import extract_main_text
from dockroutes.schemas import LONG, TEXT, build_schema
from tests.llm.support import load_sample_rows, with_conflicting_columns
from tests.support import assert_same_rows, data_dir, create_df

PAGES_SCHEMA = build_schema(page_id=LONG, url=TEXT, html=TEXT)
EXPECTED_TEXT_BY_HTML = {
    "<p>un<b>bro</b>ken<br>line<p>a &amp;amp; &#233;\n\t&lt;p&gt;": "unbroken line a &amp; é <p>",
    "<title>T</title><script>s='</p>x'</script><style>p{}</style><!-- c -->text": "text",
    "<nav>menu</nav><div class='ad top'>buy</div>one<form>f</form><aside>s</aside>two": "one two",
    "<p>teaser<article><h1>Head</h1><p>body<div id=cookieNotice>ok</div></article>": "Head body",
    "<article>story</article><section id=comments><article>first!</article></section>": "story",
    "<form><div class='sidebar-layout'><main>inside</main></div></form>outside": "inside",
    "<div class='has-sidebar shadow'>kept</div><p hidden>gone": "kept",
    "<ul><li><a>Home</a><li><a>About</a></ul><p>see <a>this</a> page": "see this page",
    "<ul><li class=promo>offer<li>item</ul><table><tr><td>a<td>b<tr><td>c": "item a b c",
    "<b><div class=ad>x</b>y</div>z</div></span><![if x]>!": "z!",
    "<div>" * 50_000 + "deep": "deep",
}


@pytest.mark.parametrize(
    "page, wanted", EXPECTED_TEXT_BY_HTML.items(), ids=EXPECTED_TEXT_BY_HTML.values()
)
def test_removes_boilerplate_using_markup_only(page, wanted):
    assert Page(page).main_text() == (wanted, 0)


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.lists(
        st.sampled_from([*"<>/!&#;[]-='\" x1", "<p>", "</p>", "<b ", "<svg>", "<li>"])
    )
)
def test_handles_malformed_html(fragments):
    text, _ = Page("".join(fragments)).main_text()
    assert text == " ".join(text.split())


def test_template_removal_is_scoped_to_each_host(spark):
    slogan = "<div><span>Fresh daily</span></div>"
    donation_banner = "<p>Support our work</p>"
    rows, expected = [], []

    def add_page(url, page_html, expected_text, num_removed_subtrees=0):
        rows.append((len(rows), url, page_html))
        expected.append((len(expected), url, expected_text, num_removed_subtrees))

    for n in range(10):
        add_page(
            f"https://A.test:80/{n}",
            f"<div id=p{n}>{slogan}<p>story {n}</div>",
            f"story {n}",
            1,
        )
        quote = "Often quoted" * (n < 5)
        page_html = f"<article><p>news {n}</p><p>{quote}</p>{donation_banner}</article>"
        add_page(f"http://b.test/{n}", page_html, f"news {n} {quote}".strip(), 1)
        add_page(f"http://mirror.test/?{n}", "<p>one story</p>", "one story")
    add_page(
        "http://c.test/", f"{slogan}{donation_banner}", "Fresh daily Support our work"
    )
    add_page(None, slogan, "Fresh daily")
    add_page("no host", "<p>" + "word " * 200_000, " ".join(["word"] * 200_000))
    add_page("http://a.test/", None, "")
    add_page("http://a.test/", "", "")
    pages_df = with_conflicting_columns(
        create_df(spark, PAGES_SCHEMA, [*rows, rows[0], (None, None, None)])
    )
    assert_same_rows(
        extract_main_text(pages_df), [*expected, expected[0], (None, None, "", 0)]
    )


def test_page_main_text_query_extracts_articles_from_sample_pages(spark):
    def extract_article(page_html):
        inner_html = re.search("<article>(.*)</article>", page_html, re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())
        return text, len(text)

    expected = [
        (r["page_id"], r["url"], *extract_article(r["html"]))
        for r in load_sample_rows("pages", "sf0.1")
    ]
    actual_df = queries.page_main_text(spark, data_dir("sf0.1"))
    assert_same_rows(actual_df.drop("n_template_subtrees"), expected)
