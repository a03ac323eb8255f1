"""Tests for HTML outline parsing and the site style tree. All pages built here are synthetic."""

import re
import time
from html import unescape
from itertools import product

import pytest

from tests.llm.support import prose, table, with_conflicting_columns
from tests.support import assert_same_rows
from tripyard.llm import queries
from tripyard.llm.page_outline import OutlineParser
from tripyard.llm.style_tree import extract_main_text, style_tree
from tripyard.operators.frames import create_literal_df


def pages(spark, rows):
    return create_literal_df(spark, rows, "url string, html string")


def article(seed):
    return [prose(seed, 4), prose(-seed, 10), "Thanks for reading."]


def unlabelled_page(seed):
    """Build a page with no semantic markup to distinguish the article from boilerplate."""
    title, *paragraphs = article(seed)
    return (
        f"<div><ul><li>Home<li>News</ul><div>Offer {'ABC'[seed % 3]}</div></div>"
        f"<div id=x{seed}><h1>{title}</h1><p>{'<p>'.join(paragraphs)}<div>Like us</div></div>"
        "<div><p>All rights reserved</p></div>"
    )


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        (
            "<P>a\n &amp;lt;&#233;&nbsp;<b>b</b>c<br>d<p>e<hr>f",
            ["a &lt;é bc d", "e", "f"],
        ),
        (
            "<title>t</title><script>'</p>'</script><!-- <p>x --><style>p{}</STYLE>a",
            ["a"],
        ),
        ("<p title='>'>1 < 2 <3</div></p></p>b<img alt=\"x>y\"", ["1 < 2 <3", "b"]),
        (
            "<nav><p>x</nav>a<div class='b ad'><div>x</div>x</div><form>x</form>b",
            ["a", "b"],
        ),
        (
            "<header>x</header><article><header>a</header>b<footer>x</footer></article>",
            ["a", "b"],
        ),
        (
            "<div class='has-sidebar shadow'>a</div><ol id=comments><li>x</ol><aside>x",
            ["a"],
        ),
        ("<ul><li class=promo>x<li>a</ul><p role=navigation>x<div>b</div>", ["a", "b"]),
        ("<svg/>a<script>never closed", ["a"]),
    ],
)
def test_parser_extracts_content_blocks_from_malformed_html(html, blocks):
    outline = OutlineParser().read("host", html)
    assert [
        text for element, text in outline.blocks if not element.is_furniture
    ] == blocks


@pytest.mark.parametrize(
    "piece", ["<div>", "</div>", "<a b='", "<!--", "<script ", "<", "<p a= "]
)
def test_parses_pathological_html_in_linear_time(piece):
    start_time = time.monotonic()
    OutlineParser().read("host", piece * 100_000)
    assert time.monotonic() - start_time < 10


def test_detects_per_host_template_from_entropy_alone(spark, small_blocks, table_size):
    rows = [(f"http://Site.example/{n}", unlabelled_page(n)) for n in range(1, 41)]
    other_host_row = ("http://other.example/", unlabelled_page(1))
    actual = extract_main_text(
        pages(spark, [*rows, other_host_row]), trust_markup=False
    )
    all_blocks = [
        "Home",
        "News",
        "Offer B",
        *article(1),
        "Like us",
        "All rights reserved",
    ]
    expected = [("\n".join(article(n)), 5) for n in range(1, 41)] + [
        ("\n".join(all_blocks), 0)
    ]
    assert_same_rows(actual.select("text", "template_blocks"), expected)


def test_removes_small_section_menu_on_large_host(spark):
    stories = [prose(n, 10) for n in range(1200)]
    menus = ["<ul><li>Chess<li>Go</ul>"] * 10 + [""] * 1190
    rows = [
        ("x://h", f"{menu}<div>{story}</div>") for menu, story in zip(menus, stories)
    ]
    actual = extract_main_text(pages(spark, rows), trust_markup=False)
    assert_same_rows(actual.select("text"), zip(stories))


def test_keeps_rare_content_inside_template(spark):
    rows, expected = [], []
    for num_leads, n in product((1, 5), range(600)):
        story = prose(n, 10)
        lead = prose((num_leads, n), 6) if n < num_leads else ""
        header = f"<div><ul><li>Home<li>News</ul><section>{lead}</section></div>"
        rows.append((f"x://site{num_leads}", f"{header}<div>{story}</div>"))
        expected.append((f"{lead}\n{story}".strip(), 2))
    actual = extract_main_text(pages(spark, rows), trust_markup=False)
    assert_same_rows(actual.select("text", "template_blocks"), expected)


def test_large_template_uses_per_page_lookup(spark, monkeypatch, table_size):
    monkeypatch.setattr("tripyard.llm.style_tree.LISTED_NODES", 2)
    seeds = [1, *range(1, 41)]
    rows = [("x://large", unlabelled_page(n)) for n in seeds] + [("x://large", None)]
    rows += [("x://small", f"<ul>Home</ul>{word}") for word in "ab"] + [(None, "c")]
    expected = [("\n".join(article(n)), 5) for n in seeds]
    expected += [("", 0), ("a", 1), ("b", 1), ("c", 0)]
    actual = extract_main_text(pages(spark, rows), trust_markup=False)
    assert_same_rows(actual.select("text", "template_blocks"), expected)


def test_removes_ads_repeated_only_across_hosts(spark, table_size):
    def make_page(host, n):
        story = prose((host, n), 10)
        html = f"<div>Offer {n}</div><div>{story}</div><div>{host} notice {n}</div>"
        return f"http://{host}/{n}", html, story

    rows = [make_page(f"site{site}.example", n) for site in range(12) for n in range(3)]
    actual = extract_main_text(
        pages(spark, [row[:2] for row in rows]), trust_markup=False
    )
    assert_same_rows(
        actual.select("text", "template_blocks"), [(row[2], 2) for row in rows]
    )


@pytest.mark.parametrize(
    "layout", ["<div><h1>{}</h1>{}</div>", "<article><header>{}</header>{}</article>"]
)
def test_keeps_articles_syndicated_across_hosts(spark, layout):
    rows, expected = [], []
    for site, n in product(range(12), range(1, 4)):
        story = article(n)[:2]
        byline = prose((site, n), 2)
        rows.append(
            (
                f"http://site{site}.example/",
                f"{layout.format(*story)}<div>{byline}</div>",
            )
        )
        expected.append("\n".join([*story, byline]))
    assert_same_rows(
        extract_main_text(pages(spark, rows)).select("text"), zip(expected)
    )


def test_style_tree_detects_nearly_all_boilerplate_with_dozens_of_pages_per_host(
    spark, large_dir
):
    actual = queries.page_main_texts(spark, large_dir)
    by_tree, by_markup = actual.selectExpr(
        "sum(template_blocks)", "sum(marked_blocks)"
    ).first()
    assert by_tree > 0.99 * (by_tree + by_markup)


def test_importance_combines_presentation_and_content(spark):
    bodies = ["<ul>a</ul>", "<ul>b</ul>", "<ol>c</ol>", "<ol>c</ol>"]
    tree = style_tree(pages(spark, [("x://h", body) for body in bodies]))
    actual = tree.filter("label != '#text'").selectExpr(
        "trim(label)", "importance", "is_template"
    )
    root_importance = (1 - 0.9**2) * 0.5 + 0.9**2 * 0.45
    assert_same_rows(
        actual, [("ul", 0.9, False), ("ol", 0.0, True), ("", root_importance, False)]
    )


def test_importance_propagates_to_root_of_deep_tree(spark):
    tree = style_tree(pages(spark, [("x://h", "<div>" * 20 + word) for word in "ab"]))
    actual = sorted(tree.select("importance", "is_template").collect(), reverse=True)
    assert [row.importance for row in actual] == pytest.approx(
        [0.9**n for n in range(22)]
    )
    assert not any(row.is_template for row in actual)


def test_page_main_texts_query_extracts_each_article(spark, medium_dir):
    expected = []
    for page_id, url, html in (row.values() for row in table(medium_dir, "pages")):
        article_html = re.search("<article>(.*)</article>", html, re.DOTALL)[1]
        blocks = (
            " ".join(unescape(part).split())
            for part in re.split("<[^>]*>", article_html)
        )
        text = "\n".join(filter(None, blocks))
        expected.append((page_id, url, text, len(text)))
    actual = queries.page_main_texts(spark, medium_dir)
    assert_same_rows(actual.select("page_id", "url", "text", "n_chars"), expected)


def test_extract_main_text_handles_edge_cases(spark):
    long_text = prose(0, 200_000)
    rows = [("x://copies", "<nav>Home</nav><p>Only story")] * 5 + [
        (None, None),
        ("x://a", ""),
    ]
    rows += [(None, "<div>No host</div>one"), (None, "<div>No host</div>two")]
    rows += [("x://b", "<div>" * 3000 + long_text.replace("\n", "<p>"))] * 2
    df = with_conflicting_columns(pages(spark, rows)).selectExpr("*", "1 AS text")
    texts = ["Only story"] * 5 + [
        "",
        "",
        "No host\none",
        "No host\ntwo",
        long_text,
        long_text,
    ]
    assert_same_rows(
        extract_main_text(df).select("text", "host"), [(t, "mine") for t in texts]
    )
    assert extract_main_text(df.limit(0)).collect() == []
