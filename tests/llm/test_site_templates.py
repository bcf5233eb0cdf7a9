"""Tests for main text extraction on synthetic pages, including malformed HTML."""

import html
import re

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from martwright.llm import plans
from martwright.llm.html_outline import parse_outline
from martwright.llm.site_templates import extract_main_text
from tests.llm.support import table, with_clashing_columns
from tests.support import values

SCHEMA = "page_id BIGINT, url STRING, html STRING"
TAGS = "p div li td tr a b nav article main h1 form svg script button br".split()
HTML_FRAGMENTS = [
    *(f"<{tag}>" for tag in TAGS),
    *(f"</{tag}>" for tag in TAGS),
    "<",
    ">",
    "<!--",
    "<![",
    "&#",
    "&",
    "x",
    " ",
]


@pytest.mark.parametrize(
    ("markup", "blocks"),
    [
        (
            "<p>Fish &amp;\n chips&#33; <b>Ho</b>t<p>Next<br>line",
            ["Fish & chips! Hot", "Next line"],
        ),
        (
            '<title>T</title><script>var t="</p>";</script><style>p{}</style><!-- c -->Bare',
            ["Bare"],
        ),
        (
            "<header>Site</header><article><header><h1>A</h1></header>B<footer>C</footer></article>",
            ["A", "B"],
        ),
        ("<div>Teaser</div><main><p>A</p><aside>B</aside><form>C</form></main>", ["A"]),
        (
            '<p>A <span class="ad">buy <span>it</span> now</span>B</p><div id="cookieNotice">C</div>',
            ["A B"],
        ),
        (
            '<article>A</article><section class="comments"><article>First!</article></section>',
            ["A"],
        ),
        (
            '<form><div class="sidebar-layout"><main>A</main><div class="sidebar">B</div></div></form>',
            ["A"],
        ),
        (
            '<div class="has-sidebar loaded">A<p hidden>B<p style="display: none">C</div>',
            ["A"],
        ),
        (
            '<div><a href="/">Home</a> <a href="/x">News</a></div><p>See <a href="/y">this</a> too',
            ["See this too"],
        ),
        (
            "<ul><li>a<li>b<ul><li>c</ul></ul><table><tr><td>d<td>e<tr><td>f</table>",
            list("abcdef"),
        ),
        ("<b><p>bold</b> plain</p></i></div>", ["bold plain"]),
    ],
)
def test_parse_outline_extracts_text_blocks(markup, blocks):
    assert parse_outline(markup)["blocks"] == blocks


@pytest.mark.parametrize(
    "wrapper", ["<form>{}</form>", '<div class="content-sidebar-wrap">{}</div>']
)
def test_keeps_unmarked_content_inside_boilerplate_like_wrapper(wrapper):
    story = " ".join(["Once more."] * 60)
    boilerplate = f'<div id="masthead"><h1>Site</h1></div><header><h1>Site</h1>{story}</header><form>Search</form>'
    page = f'{boilerplate}<div><h1>Title</h1><p>{story}</p></div><div class="comments"><p>{story}</p></div>'
    assert parse_outline(wrapper.format(page))["blocks"] == ["Title", story]


@pytest.mark.parametrize("wrapper", ["<main>{}</main>", "<div>{}</div>"])
def test_keeps_content_surrounding_embedded_article(wrapper):
    story = " ".join(["Once more."] * 60)
    page = parse_outline(
        wrapper.format(
            f"<h1>Title</h1><p>{story}</p><article>A quoted post</article><p>The end</p>"
        )
    )
    assert (page["blocks"], page["in_article"]) == (
        ["Title", story, "A quoted post", "The end"],
        False,
    )


def test_extracts_only_article_when_it_has_headline_or_most_text():
    filler = " ".join(["About us."] * 60)
    boilerplate = f"<h1>Site</h1><p>{filler}</p>"
    assert parse_outline(f"{boilerplate}<article><h1>Title</h1>Short</article>")[
        "blocks"
    ] == ["Title", "Short"]
    assert parse_outline(f"{boilerplate}<article><p>{filler}<p>{filler}</article>")[
        "blocks"
    ] == [filler, filler]


def test_removes_teaser_article_repeated_across_host(spark):
    stories = {n: " ".join([f"Story {n}."] * 70) for n in range(4)}
    teaser = "<article><h2>Book of the month</h2></article>"
    rows = [
        (n, "https://a.example/", f"<h1>Title {n}</h1><p>{story}</p>{teaser}")
        for n, story in stories.items()
    ]
    expected = [(n, f"Title {n}\n{story}") for n, story in stories.items()]
    assert (
        values(extract_main_text(table(spark, SCHEMA, rows)), "page_id", "text")
        == expected
    )


@settings(deadline=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=30).map("".join))
def test_subtree_ranges_stay_in_bounds_for_malformed_html(markup):
    page = parse_outline(markup)
    assert all(
        0 <= start < stop <= len(page["blocks"]) for _, start, stop in page["subtrees"]
    )


def test_removes_unmarked_subtrees_repeated_across_host(spark, as_if_large):
    banner = "<div><p>Welcome to the shop</p><p>Since 1901</p></div>"
    quote = "<p>A popular quote</p>"
    rows = [
        (
            n,
            f"https://Shop.example:{n}/",
            f"{banner}<div><p>Story {n}</p>{quote * (n < 3)}</div>",
        )
        for n in range(9)
    ]
    rows += [
        (20, "https://other.example/", banner),
        (21, None, banner),
        (22, "no host", banner),
    ]
    rows += [(30 + n, "https://mirror.example/", "<p>One story</p>") for n in range(4)]
    rows += [
        (
            40 + n,
            "//blog.example",
            f"<article>Post {n}{quote * (n < 4)}<p>Follow me</article>",
        )
        for n in range(6)
    ]
    expected = {n: f"Story {n}" + "\nA popular quote" * (n < 3) for n in range(9)}
    expected |= dict.fromkeys((20, 21, 22), "Welcome to the shop\nSince 1901")
    expected |= dict.fromkeys(range(30, 34), "One story")
    expected |= {40 + n: f"Post {n}" + "\nA popular quote" * (n < 4) for n in range(6)}
    assert (
        dict(
            values(
                extract_main_text(with_clashing_columns(table(spark, SCHEMA, rows))),
                "page_id",
                "text",
            )
        )
        == expected
    )


def test_removes_each_template_on_host_with_multiple_layouts(spark):
    rows = [
        (n, "//mixed.example", f"<article><p>Story {n}<p>Follow me</article>")
        for n in range(12)
    ]
    rows += [
        (n, "//mixed.example", f"<p>Welcome</p><p>Story {n}</p>") for n in range(12, 20)
    ]
    rows += [
        (n, "//large.example", f"<p>Section {n % 3}</p><p>Story {n}</p>")
        for n in range(20, 170)
    ]
    assert values(extract_main_text(table(spark, SCHEMA, rows)), "page_id", "text") == [
        (n, f"Story {n}") for n in range(170)
    ]


def test_returns_one_row_per_page_for_edge_cases(spark):
    url = "http://a.example/"
    rows = [
        (None, url, None),
        (1, url, ""),
        (2, url, "x"),
        (2, url, "x"),
        (3, url, "<div>" * 20_000 + "deep"),
    ]
    rows += [(4, url, "<p>long" * 50_000), (5, url, "&#" + "9" * 5000 + ";")]
    expected = [
        (None, ""),
        (1, ""),
        (2, "x"),
        (2, "x"),
        (3, "deep"),
        (4, "\n".join(["long"] * 50_000)),
    ]
    assert values(extract_main_text(table(spark, SCHEMA, rows)), "page_id", "text") == [
        *expected,
        (5, chr(0xFFFD)),
    ]
    assert extract_main_text(table(spark, SCHEMA, [])).collect() == []


def test_page_texts_plan_extracts_articles_from_sample_data(spark, data_dir):
    expected = []
    for row in pq.read_table(data_dir / "sf0.1" / "pages.parquet").to_pylist():
        parts = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", row["html"], re.DOTALL)[1]
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(part).split()) for part in parts))
        )
        expected.append((row["page_id"], text, len(text)))
    assert values(
        plans.page_texts(spark, str(data_dir / "sf0.1")), "page_id", "text", "n_chars"
    ) == sorted(expected)
