"""Tests that extraction returns the full article text of synthetic pages, without boilerplate."""

import html
import re
from functools import reduce

import pytest
from hypothesis import given
from hypothesis import strategies as st

from lakegauge.llm import queries
from lakegauge.llm.extraction import extract_main_text, induce_templates
from lakegauge.llm.templates import (
    MAX_SLOTS,
    align_trees,
    main_text,
    merge,
    build_slot_tree,
)
from tests.by_hand import read_rows
from tests.compare import assert_same_rows
from tests.llm.corpus import generate_text, with_conflicting_columns
from tests.tables import create_df

PAGES_SCHEMA = "page_id long, url string, html string"

# Each site wraps {title} and {body} in static boilerplate and per-page {noise}.
SITE_TEMPLATES = {
    "semantic": """<header><h1>Site</h1></header><nav>{noise}</nav><main><article><header>
        <h1>{title}</h1></header>{body}<div class="x">Tell your friends</div>
        <footer>{noise}</footer></article>
        <section id=comments><article><p>{noise} {noise} {noise}</article></section></main>""",
    "nameless": """<div class=a><a href=/>{noise}</a> | <a href=/x>More</a></div><div class=b>
        <div class=c><h2>{title}</h2><div class=d>Our long constant notice about all things</div>
        <div class=e>{body}</div></div><div class=f><p>{noise}</p></div></div>(c) Site""",
    "bare": """<div><a href=/>Home</a></div><div>We bake cookies</div>
        <div><div><h1>{title}</h1>{body}</div>
        <div><div><p>{noise} {noise} {noise}</p></div><div><p>{noise} {noise}</p></div></div>
        </div><div>{noise}</div>""",
    "flat": """<div class=k1>{noise}</div><h1>{title}</h1><div class=k2>{body}</div>
        <div class=k3><p>{noise} {noise}</p></div>Last changed {noise}""",
    "tables": """<table><tr><td><a href=/>Home</a><br><a href=/a>{noise}</a>
        <td><h1>{title}</h1>{body}<td>{noise}<tr><td colspan=3>All rights reserved</table>""",
    "form": """<body class=has-sidebar><form><div class="layout with-sidebar"><div class=text>
        <h1>{title}</h1>{body}<div class=adSlot>{noise}</div></div>
        <div class=sidebar>{noise}</div></div>""",
}


def make_site_page(site, n):
    title = generate_text(("title", n), 4)
    paragraphs = [generate_text((n, k), 25) for k in range(1 + n % 4)]
    body = "".join(f"<p>{paragraph}</p>" for paragraph in paragraphs)
    page = SITE_TEMPLATES[site].format(
        title=title, body=body, noise=generate_text(("noise", n), 8 if n else 60)
    )
    return page, " ".join([title, *paragraphs])


def run_extraction(pages):
    return extract_main_text(pages, induce_templates(pages))


@pytest.mark.usefixtures("large_plans")
def test_induces_site_templates_across_partitions(spark):
    cases = [
        (f"https://{site}.invalid/{n}", *make_site_page(site, n))
        for site in SITE_TEMPLATES
        for n in range(20)
    ]
    pages = create_df(
        spark, PAGES_SCHEMA, [(n, url, page) for n, (url, page, _) in enumerate(cases)]
    ).repartition(7)
    assert_same_rows(
        run_extraction(pages).select("url", "text"),
        [(url, text) for url, _, text in cases],
    )


def test_removing_in_article_boilerplate_requires_template():
    page, text = make_site_page("semantic", 3)
    assert "Tell your friends" in main_text(page, None)
    template = reduce(
        merge, (build_slot_tree(make_site_page("semantic", n)[0]) for n in range(3))
    )
    assert main_text(page, template) == text


def test_keeps_article_when_all_site_pages_are_duplicates(spark):
    page, text = make_site_page("form", 1)
    pages = create_df(spark, PAGES_SCHEMA, [(1, "http://copies.invalid", page)] * 5)
    assert_same_rows(run_extraction(pages).select("text"), [(text,)] * 5)


@pytest.mark.parametrize(
    "page, text",
    [
        ("<P>a<b>b</b>c<br>d<p>e\n\t f", "abc d e f"),
        (
            "<p>&lt;i&gt; &amp;amp; &#233;&#xE9;&eacute; 1 < 2 &unknown;",
            "<i> &amp; ééé 1 < 2 &unknown;",
        ),
        (
            "<title>t</title><script>x='</p><p>'</script><p title='a>b'>c<!-- <p>d -->e<style>f",
            "ce",
        ),
        (
            "<p>a<span hidden>b</span><button>c</button><svg/>d"
            "<i style='display: none'>e</i></p></div>",
            "ad",
        ),
        (
            "<article><ul><li>a<li>b<ul><li>c</ul></ul>d<table><tr><td>e<td>f</table>",
            "a b c d e f",
        ),
        (
            "<article><p><a href=x>all of it a link</a></p><p>more</p></article>",
            "all of it a link more",
        ),
        (f"&#{'0' * 5000}65; &#{'9' * 5000};", "A \ufffd"),
        ("<div>" * 5000 + "deep", "deep"),
        ("plain <a href='never closed", "plain"),
    ],
    ids=range(9),
)
def test_extracted_text_matches_browser_rendering(page, text):
    assert main_text(page, None) == main_text(page, build_slot_tree(page)) == text


def test_tree_alignment_preserves_order_and_depth():
    left = build_slot_tree("<h2>a</h2><div><p>b</p><pre>c</pre></div><h3>d</h3>")
    right = build_slot_tree(
        "<h3>d</h3><div><pre>c</pre></div><div class=x>e</div><div><p>b</p><pre>c</pre></div>"
    )
    assert align_trees(left, right) == (4, [(1, 3, [(0, 0, []), (1, 1, [])])])


def test_large_page_is_fully_extracted_with_bounded_template_size():
    page = "<article>" + "<h2>a</h2><p>b</p>" * 20_000
    template = merge(build_slot_tree(page), build_slot_tree(page))
    assert len(list(template.walk())) <= MAX_SLOTS
    assert main_text(page, template) == " ".join(["a b"] * 20_000)


@pytest.mark.usefixtures("large_plans")
def test_removes_boilerplate_preceded_by_many_slots(spark):
    rows, expected = [], []
    # Most pages duplicate one article, whose text must not be mistaken for boilerplate.
    for n, article in enumerate([0, 0, 0, 1, 2]):
        sections = [
            (f"title {article} {k}", f"text {article} {k}")
            for k in range(520 + article)
        ]
        body = "".join(f"<h2>{title}</h2><p>{text}</p>" for title, text in sections)
        page = f"<article>{body}<div class=x>Tell your friends</div></article>"
        rows.append((n, "http://long.invalid", page))
        expected.append((n, " ".join(map(" ".join, sections))))
    assert_same_rows(
        run_extraction(create_df(spark, PAGES_SCHEMA, rows)).select("page_id", "text"),
        expected,
    )


@given(
    st.lists(
        st.sampled_from(
            '< > / <p> </p> <td> <li> </div> <nav> <a href <!-- & " = x'.split()
        )
    )
)
def test_extraction_tolerates_malformed_html(fragments):
    page = "".join(fragments)
    assert "  " not in main_text(page, build_slot_tree(page))


def test_handles_edge_case_rows(spark):
    rows = [
        (None, None, None),
        (1, "not a url", ""),
        (1, None, "<p>a"),
        (2, "http://x.invalid", None),
    ] * 2
    pages = with_conflicting_columns(
        create_df(spark, PAGES_SCHEMA, rows), "text host template row"
    )
    expected = [(*row, *["kept"] * 5, "a" if row[2] else "") for row in rows]
    assert_same_rows(run_extraction(pages), expected)


def test_sample_page_texts_match_article_elements(spark, sample_dir):
    expected = []
    for page in read_rows(sample_dir, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_same_rows(queries.page_texts(spark, sample_dir), expected)
