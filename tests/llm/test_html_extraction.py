"""Tests for article extraction from HTML. All pages defined here are synthetic."""

import html
import re

from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    create_df,
    prose,
    collect_sorted,
    with_conflicting_columns,
)
from tilth.llm.html_extraction import extract_articles
from tilth.llm.queries import page_articles
from tilth.llm.tables import load

A, B, C = (prose(seed, 60) for seed in range(3))
AD_TEXT = "Buy seeds today, and save."
LINKS = "".join(f'<li><a href="/{n}">{prose(n, 6)}</a>' for n in range(12))
COMMENTS_HTML = "".join(
    f"<article><h4>Reader</h4><p>{prose(n, 150)}</p></article>" for n in range(10, 20)
)

LAYOUTS = {
    "semantic tags": (
        f"<head><title>T</title><script>a='</p>'</script></head><header><h1>Site</h1></header><nav>{LINKS}</nav>"
        f"<main><article><header><h1>Title</h1><p>By Jo</p></header><p>{A}<h2>More</h2><ul><li>one<li>two</ul>"
        f'<div class="adSlot">{C}</div><p>{B}</p><form><p>{AD_TEXT}</form><ul class="x">{LINKS}</ul></article>'
        f'<section id="comments">{COMMENTS_HTML}</section></main><aside><p>{C}</p></aside><footer>{C}',
        ["Title", A, "More", "one", "two", B],
    ),
    "meaningless classes": (
        f'<div class="q1"><ul>{LINKS}</ul></div><div class="q2">{AD_TEXT}</div><div class="q3"><h1>Title</h1>'
        f'<div class="q4"><p>{A}</p><p>Short.</p><p>{B}</p></div></div><div class="q5"><p>{AD_TEXT}</p></div>',
        ["Title", A, "Short.", B],
    ),
    "replies in the main region": (
        f'<div class="site-header">{C}</div><div id="main"><div><h1>Title</h1><p>{A}</p></div>'
        f"<div><p>{B}</p><p>{C}</p></div></div>",
        ["Title", A],
    ),
    "bare boxes": (
        f"<div><p>{AD_TEXT}</p></div><div><p>{A}</p><p>{B}</p></div><div><p>{AD_TEXT}</p></div>",
        [A, B],
    ),
    "div paragraphs": (
        f"<div>{AD_TEXT}</div><div><div>{A}</div><div>Yes.</div><div>{B}</div></div>",
        [A, "Yes.", B],
    ),
    "table layout": (
        f"<table><tr><td><ul>{LINKS}</ul><td><p>{A}<p>{B}<tr><td>{AD_TEXT}</table>",
        [A, B],
    ),
    "short article": (
        f'<div class="z">{A}</div><article><h1>Hi</h1><p><b>Yes<br></article>',
        ["Hi", "Yes"],
    ),
    "sections of unequal length": (
        f'<article><h1>Title</h1><section id="history">{f"<p>{A}</p>" * 20}</section><div class="share">{C}</div>'
        f'<section id="conclusion"><h2>End</h2><p>{B}</p><div class="note"><p>Short.</p></div></section>'
        f'<div class="more"><h2>See also</h2><ul>{LINKS}</ul></div></article><article><p>{AD_TEXT}</p></article>',
        ["Title", *[A] * 20, "End", B, "Short."],
    ),
    "sections of a box named like an article": (
        f'<div class="post"><div class="intro"><p>Short.</p></div><div class="post-body">{f"<p>{A}</p>" * 20}</div>'
        f"</div><div><p>{B}</p></div>",
        ["Short.", *[A] * 20],
    ),
    "page in a form": (
        f'<form><div class="has-sidebar"><article><p>{A}</p></article></div></form>',
        [A],
    ),
    "wrappers named like furniture": (
        f'<header><h1>Site</h1></header><div class="content-sidebar-wrap"><article class="comments-open"><h1>Title</h1>'
        f'<p>{A}<div class="share">{B}</div></article><div class="sidebar">{C}</div></div><div>{AD_TEXT}</div>',
        ["Title", A],
    ),
    "teaser with the only headline": (
        f'<div class="sidebar"><article><h1>Next</h1><p>{AD_TEXT}</article></div><div><p>{A}<p>{B}</div>',
        [A, B],
    ),
    "article in an aside": (
        f"<aside><article><h1>Next</h1><p>{A}<p>{B}</article></aside><div><p>{C}</div>",
        [C],
    ),
    "inline markup": (
        "<p>un<b>bro</b>ken &amp;amp; &lt;p&gt;\n\t caf&eacute;&nbsp;&#x1F331;<!-- no --><br>next<span hidden>no</span>"
        '<p style="display: none">no<p>end<style>p{}</style>',
        ["unbroken &amp; <p> café 🌱 next", "end"],
    ),
    "only furniture": (f"<nav>{LINKS}</nav><footer>{A}</footer>", []),
    "no markup": (A, [A]),
    "deeply nested": ("<div>" * 20_000 + A, [A]),
    "stray end tags": (f"{A}<svg>" + "<g>" * 30_000 + "</x>" * 30_000, [A]),
    "endless references": ("&#" + "0" * 9000 + "65;&#" + "9" * 9000 + ";", ["A\ufffd"]),
    "unclosed markup": (
        f'<![x]><p title="a>b">1 < 2<svg/> {A}' + "<!--" * 100_000,
        [f"1 < 2 {A}"],
    ),
    "cut off in a tag": (A + "<a b='" * 100_001, [A]),
    "very long": ("<article>" + f"<p>{A}</p>" * 5000, [A] * 5000),
    "empty": ("", []),
    "null": (None, []),
}


def test_extracts_article_from_each_layout(spark):
    pages = create_df(
        spark,
        [(name, page) for name, (page, _) in LAYOUTS.items()],
        "url string, html string",
    )
    actual = {row.url: row.text for row in extract_articles(pages).collect()}
    for name, (_, blocks) in LAYOUTS.items():
        assert actual[name] == "\n".join(blocks), name


def test_preserves_extra_columns_and_duplicate_rows(spark):
    pages = with_conflicting_columns(
        create_df(
            spark,
            [(None, "<p>é🌱", "old")] * 2,
            "page_id long, html string, text string",
        )
    )
    assert (
        collect_sorted(extract_articles(pages))
        == [(None, "é🌱", *CONFLICTING_COLUMNS, 2)] * 2
    )
    assert extract_articles(pages.limit(0)).collect() == []


def test_extracts_articles_from_sample_dataset(spark, medium_dir):
    expected = {}
    for page in load(spark, medium_dir, "pages").collect():
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        )
        expected[page.page_id] = "\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )
    assert (
        dict(page_articles(spark, medium_dir).select("page_id", "text").collect())
        == expected
    )
