"""Tests for HTML main-text extraction. All pages defined here are synthetic."""

from __future__ import annotations

import html
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from shareshift.llm import queries
from shareshift.llm.html_extraction import extract_main_text, extract_page_text
from tests.comparing import get_query_plan, collect_sorted_rows
from tests.llm.corpus import make_df, sort_rows, generate_text, read_table_rows

BLOCKS = [
    "A title",
    generate_text(1, 60),
    "Short.",
    "Also.",
    "Brief.",
    generate_text(2, 80),
    "The end.",
]
ARTICLE_HTML = f"<h1>{BLOCKS[0]}</h1>" + "".join(
    f"<p>{block}</p>" for block in BLOCKS[1:]
)
LINKS_HTML = (
    "<ul>"
    + "".join(f"<li><a href='/{n}'>{generate_text(n, 8)}</a>" for n in range(10, 25))
    + "</ul>"
)
BOILERPLATE_HTML = f"<p>{generate_text(3, 300)}</p>"
TITLE, BODY, ENDING = re.fullmatch("(<h1>.*</h1>)(.*)(<p>.*)", ARTICLE_HTML).groups()

LAYOUTS = {
    "semantic": f"<header>{BOILERPLATE_HTML}</header><main><article>{ARTICLE_HTML}</article>{BOILERPLATE_HTML}</main><aside>{BOILERPLATE_HTML}</aside>",
    "named boxes": f"<div class='cookieBar'>{BOILERPLATE_HTML}</div><div>{ARTICLE_HTML}</div><div id=comments>{BOILERPLATE_HTML}</div>",
    "nameless boxes": f"<div>{LINKS_HTML}</div><div>Hello</div><div>{ARTICLE_HTML}</div><div><p>{generate_text(4, 25)}</div><div>Bye</div>",
    "short neighbours": f"<div>Log in</div><div>{ARTICLE_HTML}</div><div>All ours</div>",
    "table": f"<table><tr><td>{LINKS_HTML}<td>{ARTICLE_HTML}<td><p>Buy this<tr><td>Imprint</table>",
    "boxed paragraphs": f"<main>{''.join(f'<div>{block}</div>' for block in BLOCKS)}</main>",
    "inner furniture": f"<article>{ARTICLE_HTML.replace('<p>Also', f'<div class=ad-slot>{BOILERPLATE_HTML}</div><p>Also')}"
    "<form><label>Name<input></form><footer>Tags</footer>"
    f"<section class=comments><article>{BOILERPLATE_HTML}</article></section>",
    "own header": f"<article>{ARTICLE_HTML.replace('<h1>', '<header><h1>').replace('</h1>', '</h1></header>')}</article>",
    "wrappers": f"<body class='sidebar'><form><div class='has-sidebar'><article>{ARTICLE_HTML}</article></div></form>",
    "misleading name": f"<div class=content-sidebar><article>{ARTICLE_HTML}</article><div>{BOILERPLATE_HTML}</div></div>{LINKS_HTML}",
    "teaser cards": f"<div>{ARTICLE_HTML}</div><div><article><p>{generate_text(5, 12)}</article></div>",
    "boxed title": f"<div>{LINKS_HTML}</div><div><div>{TITLE}</div><div>{BODY}{ENDING}</div></div><div>Bye</div>",
    "boxed ending": f"<main>{TITLE}<div>{BODY}</div><div class=ad>{BOILERPLATE_HTML}</div><div>{ENDING}</div></main>",
    "blog post": f"<div class=post><header>{TITLE}</header>{BODY}{ENDING}</div><div>{BOILERPLATE_HTML}</div>",
    "nested comments": f"<article>{ARTICLE_HTML}<section><article>{BOILERPLATE_HTML}</article></section><ol><li><article>Me too",
    "article in article": f"{BOILERPLATE_HTML}<article><section><article>{ARTICLE_HTML}</article></section></article>",
    "embedded comments": f"<div>{ARTICLE_HTML}</div><div id=disqus_thread>{BOILERPLATE_HTML}</div>",
    "hidden": f"<div hidden>{BOILERPLATE_HTML}</div><div style='display: none'>{BOILERPLATE_HTML}</div>{ARTICLE_HTML}",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    assert extract_page_text(
        f"<!DOCTYPE html><html><head><title>Site</title></head>{LAYOUTS[layout]}"
    ) == "\n".join(BLOCKS)


@pytest.mark.parametrize(
    "title", ["<h1>A title</h1>", "<h2>A title</h2>", "<div><h3>A title</h3></div>"]
)
@pytest.mark.parametrize(
    "section", ["<div><p>{}</p></div>", "<div><div><p>{}</p></div></div>"]
)
@pytest.mark.parametrize(
    "page",
    [
        "<body>{}",
        f"<div>{LINKS_HTML}</div>{{}}<div>{LINKS_HTML}</div>",
        f"<div>{{}}</div><div><p>{generate_text(4, 25)}</div>",
    ],
    ids=["bare", "between menus", "beside a teaser"],
)
def test_keeps_smaller_siblings_of_largest_section(title, section, page):
    sections = [generate_text(1, 60), generate_text(2, 290), generate_text(3, 130)]
    assert extract_page_text(
        page.format(title + "".join(map(section.format, sections)))
    ) == "\n".join(["A title", *sections])


def test_excludes_menu_between_sections():
    page = f"<div>{BOILERPLATE_HTML}</div><div>{LINKS_HTML}</div><div><h2>More</h2><p>{generate_text(4, 25)}</div>"
    assert (
        extract_page_text(page)
        == f"{generate_text(3, 300)}\nMore\n{generate_text(4, 25)}"
    )


def test_site_name_heading_does_not_pull_in_boilerplate():
    page = f"<div><h1>Our site</h1><div>{LINKS_HTML}</div><div>{BODY}{ENDING}</div><div><p>Imprint</div></div>"
    assert extract_page_text(page) == "\n".join(BLOCKS[1:])


@pytest.mark.parametrize(
    "page, text",
    [
        ("<p>a &amp;amp; b &lt;i&gt; &#233;&#x4E2D;&copy", "a &amp; b <i> é中©"),
        pytest.param(
            f"&#{'0' * 5000}65;&#{'9' * 5000};", "A\ufffd", id="endless references"
        ),
        ("<p> one\n\t<b>tw</b>o <p>three<br>four", "one two\nthree\nfour"),
        (
            '<script>if (a<b) x="</p>"</script><!-- <p>no --><P title="a>b">1 < 2',
            "1 < 2",
        ),
        ("<p>kept <span class=ad>not <span>this</span> one</span>too", "kept too"),
        ("<p class=advert>no<p>yes", "yes"),
        ("<h2 id=ad-hoc-tests>Ad hoc tests</h2>", "Ad hoc tests"),
        ("</div></p>plain text<a href='x", "plain text"),
        ("<nav>menu</nav><footer>imprint</footer>", ""),
    ],
)
def test_parses_markup_like_a_browser(page, text):
    assert extract_page_text(page) == text


@given(
    st.lists(
        st.sampled_from(
            [*'<>" xp', "</", "div", "td", "article", "nav", "<a href=", "<!--"]
        )
    )
)
def test_malformed_markup_yields_normalized_lines(fragments):
    text = extract_page_text("".join(fragments))
    assert not text or all(
        line and line == " ".join(line.split()) for line in text.split("\n")
    )


@pytest.mark.parametrize(
    "unit", ["<a ", "<div>", "<!--", "<script>", '<a b="', "</b>", "<div>x"]
)
def test_parses_pathological_markup_in_one_pass(unit):
    assert set(extract_page_text(unit * 50_000)) <= set("x\n")


def test_extracts_articles_from_sample_pages(spark, medium_data):
    def extract_article_text(page):
        inner_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        blocks = re.split(r"</?(?:h1|p|br)>", inner_html.replace("<b>", ""))
        return "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )

    pages = read_table_rows(medium_data, "pages", "page_id", "url", "html")
    expected = [
        (page_id, url, text := extract_article_text(page), len(text))
        for page_id, url, page in pages
    ]
    assert collect_sorted_rows(queries.page_texts(spark, medium_data)) == sort_rows(
        expected
    )


def test_preserves_edge_case_rows_without_shuffle(spark):
    long_page = (5, "u", f"<p>{generate_text(1, 9)}</p>" * 30_000)
    rows = [
        (1, None, None),
        (2, "u", ""),
        (None, "u", "<p>a"),
        (4, "u", "<p>b"),
        (4, "u", "<p>b"),
        long_page,
    ]
    result_df = extract_main_text(
        make_df(spark, rows, "page_id long, url string, html string")
    )
    expected_texts = ["", "", "a", "b", "b", "\n".join([generate_text(1, 9)] * 30_000)]
    assert collect_sorted_rows(result_df) == sort_rows(
        (*row[:2], text) for row, text in zip(rows, expected_texts)
    )
    assert "Exchange" not in get_query_plan(result_df)
