"""Tests for HTML text extraction. All pages defined here are synthetic."""

import html
import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from knotwork.llm.html_lines import Page
from knotwork.llm.html_text import (
    cluster_threshold,
    extract_main_text,
    main_text,
    smooth,
)
from knotwork.llm.jobs import page_texts
from knotwork.session import create_literal_table
from tests.compare import assert_rows
from tests.llm.samples import collect_by_id, random_text

BLOCKS = [
    "A title",
    random_text(1, 70),
    "Short.",
    "A subheading",
    random_text(2, 50),
    "one",
    "two",
    random_text(3, 60),
    "The end.",
]
TITLE = f"<h1>{BLOCKS[0]}</h1>"
_MARKUP = "<p>{1}</p><p>{2}<h2>{3}</h2><p>{4}</p><ul><li>{5}<li>{6}</ul><blockquote><p>{7}</blockquote><p>{8}</p>"
BODY = _MARKUP.format(*BLOCKS)
LINKS = (
    "<ul>"
    + "".join(f'<li><a href="/{i}">{random_text(i, 2)}</a></li>' for i in range(7))
    + "</ul>"
)
NOTE = random_text("note", 25)
REMARK = random_text("remark", 45)
COMMENTS_HTML = f'<div><div><a href="/u">someone</a></div><p>{REMARK}</p></div>' * 8

LAYOUTS = {
    "semantic": f"<header><h1>Site</h1><nav>{LINKS}</nav></header><main><article><header>{TITLE}</header>{BODY}"
    f"<aside>{NOTE}</aside><footer>{NOTE}</footer></article><section id=comments>{COMMENTS_HTML}</section></main>",
    "named": f'<body class="has-sidebar"><div class="cookieNotice">{NOTE}</div><div id="menu">{LINKS}</div>'
    f'<div class="post">{TITLE}<div class="ad-slot">{NOTE}</div>{BODY}<form><p>{NOTE}</p><input></form></div>'
    f'<div class="sidebar"><p>{NOTE * 20}</p></div><div class="user_comments">{COMMENTS_HTML}</div>',
    "nameless": f"<div>{LINKS}</div><div><p>{NOTE}</p></div><div><div>{TITLE}{BODY}</div>"
    f"<div>{LINKS}<p>{NOTE}</p></div></div><div><h3>Readers</h3>{COMMENTS_HTML}</div><div>{NOTE}</div>",
    "title above the body": f'<div class="a">{LINKS}</div><div class="b">{TITLE}<div class="c">{BODY}</div></div>'
    f'<div class="d">{NOTE}</div>',
    "flat": f"<body><div>{NOTE}</div>{LINKS}{TITLE}{BODY}<div><a href=#>up</a></div><div>{NOTE}</div></body>",
    "long remarks": f"<div>{TITLE}{BODY}</div><div><h3>Readers</h3>{f'<p>{REMARK}' * 8}</div>",
    "remarks under a heading": f"<div>{TITLE}{BODY}<h3>3 Comments</h3>{f'<p>{REMARK}' * 3}</div>",
    "remarks in the main element": f"<main>{TITLE}{BODY}<div>{COMMENTS_HTML}</div></main>",
    "site name as h1": f"<title>{BLOCKS[0]} - Site</title><div><h1>Site</h1><p>{NOTE}</div>"
    f'<div class="post"><header><h2>{BLOCKS[0]}</h2></header><div>{BODY}</div></div>',
    "sections": f"<div>{TITLE}<p>{BLOCKS[1]}<section>{'<p>'.join(['', *BLOCKS[2:5]])}</section>"
    f"<section>{'<p>'.join(['', *BLOCKS[5:]])}</section></div><div>{NOTE}</div>",
    "line breaks only": f"<div>{LINKS}</div><div>{TITLE}{'<br><br>'.join(BLOCKS[1:])}</div><div>{NOTE}</div>",
    "divisions as paragraphs": f"<div>{''.join(map('<div>{}</div>'.format, BLOCKS))}</div><div>{LINKS}{NOTE}</div>",
    "table": f"<table><tr><td colspan=2>{NOTE}<tr><td>{LINKS}<td>{TITLE}{BODY}<tr><td>{NOTE}</table>",
    "all in a form": f"<form><div>{LINKS}</div><div>{TITLE}{BODY}</div><footer>{NOTE}</footer></form>",
    "comments as articles": f"<article>{TITLE}{BODY}<section>{f'<article><p>{REMARK}</article>' * 3}</section>",
    "hidden parts": f"<title>T</title><style>p {{}}</style><article>{TITLE}<script>a = '</p>' < b</script><!-- x -->"
    f'<div hidden><p>{NOTE}</p></div><p style="display: none">x<p aria-hidden=true>y</p>'
    f"<noscript><p>z</noscript>{BODY}",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article(layout):
    assert main_text(Page(LAYOUTS[layout])).split("\n") == BLOCKS


def test_handles_html_entities_whitespace_and_inline_markup():
    page = "<article><p> Caf&eacute;\n\t&amp; <b>t</b>e<a href=x>a</a>&#33; &lt;p&gt; </p><p>one<br>two</p><p> </p>"
    assert main_text(Page(page)) == "Café & tea! <p>\none\ntwo"


def test_smoothing_and_cluster_threshold():
    assert smooth(np.full(2, 5.0), 1.0) == pytest.approx([5, 5])
    assert smooth(np.pad([9.0], 6), 1.0)[5:8] == pytest.approx([2.18, 3.59, 2.18], 0.01)
    assert cluster_threshold(np.array([1.0, 90, 3, 2, 70, 4])) == 70


_TAGS = "p div a li td tr article main nav script svg h1 br form table html body span".split()
_HTML_FRAGMENTS = [
    "<",
    ">",
    "<![x[",
    "<!--",
    "&#x",
    "&",
    " hidden>",
    " class=ad>",
    "text ",
    "\x00",
    "<a href=x>",
    "<p",
    "<b",
]


@given(
    st.lists(
        st.sampled_from(
            [
                *map("<{}>".format, _TAGS),
                *map("</{}>".format, _TAGS),
                *_HTML_FRAGMENTS * 3,
            ]
        ),
        max_size=60,
    )
)
def test_arbitrary_markup_yields_trimmed_lines(fragments):
    text = main_text(Page("".join(fragments)))
    assert not text or all(
        line == " ".join(line.split()) != "" for line in text.split("\n")
    )


def test_handles_edge_case_rows(spark):
    long_text = random_text("long", 200_000)
    cases = [
        (1, None, ""),
        (2, "", ""),
        (None, "plain", "plain"),
        (3, LINKS, ""),
        (4, f"<p>{long_text}", long_text),
    ]
    cases += [(5, "<div>" * 20_000 + "deep", "deep")] * 2
    pages = create_literal_table(
        spark,
        [(page_id, None, page) for page_id, page, _ in cases],
        "page_id long, url string, html string",
    )
    extracted = extract_main_text(
        pages.selectExpr("*", "'x' AS text", "'x' AS declared_language")
    )
    assert_rows(extracted, [(page_id, None, text, None) for page_id, _, text in cases])
    assert extract_main_text(pages.limit(0)).count() == 0


def test_job_extracts_articles_from_corpus_pages(spark, corpus_dir):
    def extract_article(page):
        blocks = re.split(
            "</?(?:h1|p|br)>",
            re.search("(?s)<article>(.*)</article>", page)[1].replace("<b>", ""),
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )

    pages = collect_by_id(
        spark.read.parquet(f"{corpus_dir}/pages.parquet"), "url", "html"
    )
    expected = {
        page_id: (url, extract_article(page), len(extract_article(page)))
        for page_id, (url, page) in pages.items()
    }
    assert (
        collect_by_id(page_texts(spark, corpus_dir), "url", "text", "n_chars")
        == expected
    )
