"""Test main text extraction across several HTML layouts. All pages are synthetic."""

import random

import pytest

from tests.comparing import assert_rows
from tests.llm.corpus import prose, with_conflicting_columns
from tests.making import make_df
from tillflow.llm.main_text import extract_main_text, html_to_main_text

_RNG = random.Random(15)
FIRST, SECOND, NOTICE, REMARK = (
    " ".join(prose(_RNG, n).split()) for n in (90, 60, 25, 70)
)
MENU_HTML = (
    "<ul>" + "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(9)) + "</ul>"
)
BODY_HTML = f"<p>{FIRST}<h2>Part</h2><ul><li>one<li>two</ul><blockquote><p>So.</blockquote><p>{SECOND}"
ARTICLE_TEXT = f"Title {FIRST} Part one two So. {SECOND}"

LAYOUTS = {
    "semantic": f"""
        <head><title>Site</title><script>var end = "</p>";</script></head>
        <header><h1>Site</h1><nav>{MENU_HTML}</nav></header><div class="cookieNotice">{NOTICE}</div>
        <main><article><header><h1>Title</h1></header>{BODY_HTML}<div class="ad-2">{NOTICE}</div>
        <footer>{NOTICE}</footer></article>
        <section id="comments">{f"<article><p>{REMARK}</article>" * 9}</section></main>
        <aside><p>{REMARK}</aside><form><p>{NOTICE}<button>Send</button></form>""",
    "opaque classes": f"""
        <div class="a">{MENU_HTML}</div><div class="b"><p>{NOTICE}</div>
        <div class="c"><div class="d"><h1>Title</h1><div class="e">{BODY_HTML}</div></div>
        <div class="f">{f'<div class="g"><div class="h">Ann</div><p>{REMARK}</div>' * 4}</div>
        <div class="i"><p>{REMARK}</p>{MENU_HTML}</div></div><div class="j">{NOTICE}</div>""",
    "table": f"""
        <table><tr><td class="l">{MENU_HTML}<td class="m"><h1>Title</h1>{BODY_HTML}<td class="r">{NOTICE}
        </table>""",
    "no labels": f"""
        <div><div>{MENU_HTML}</div><div><h1>Title</h1>{BODY_HTML}</div><div><p>{REMARK}<p>{REMARK}</div>
        <div><p>{NOTICE}</div></div>""",
    "divisions as paragraphs": f"""
        <div class="a"><h1>Title</h1><div class="b">{FIRST}</div><div class="c">{NOTICE}</div>
        <h2>Part</h2><ol><li>one<li>two</ol><div class="b">So.</div><div class="c">{NOTICE}</div>
        <div class="b">{SECOND}</div><div class="d"><h3>Readers</h3><p>{REMARK}</div></div>""",
    "bare": f"<div>{MENU_HTML}</div><h1>Title</h1>{BODY_HTML}<div>{NOTICE}</div>",
    "wrapped in a form": f"""
        <form><div class="has-sidebar"><div id="story"><h1><a href="#">Title</a></h1>{BODY_HTML}
        <p hidden>{NOTICE}</p><div style="display: none">{NOTICE}</div></div>
        <div id="sidebar">{NOTICE}</div></div></form>""",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    assert html_to_main_text(LAYOUTS[layout]) == ARTICLE_TEXT


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (
            "<p>a&amp;b &#233;&nbsp;&lt;i&gt;\n\t<b>bo</b>ld<br>end ",
            "a&b é <i> bold end",
        ),
        (
            f"<div>{NOTICE}</div><article><h1>Hi</h1><p><b>Hi.<br><p>x</article>",
            "Hi Hi. x",
        ),
        ("plain <!-- no --> text <![bogus]> here", "plain text here"),
        ("<article><table><tr><td>1<td>2</table></div>3</article>", "1 2 3"),
        ("<div>" * 20_000 + "deep.", "deep."),
        (f"<nav>{MENU_HTML}</nav><style>p {{}}</style>", ""),
        ('<P title="a > b">1 < 2<SCRIPT>"<p>"</Script >&#' + "9" * 5000, "1 < 2\ufffd"),
        *(
            ("so" + unclosed_tag * 100_000, "so")
            for unclosed_tag in ("<a ", "<!--", '<a b="')
        ),
    ],
    ids=range(10),
)
def test_handles_malformed_and_unusual_html(html, text):
    assert html_to_main_text(html) == text


def test_extracts_text_for_every_row(spark):
    long_html = f"<p>{FIRST}" * 3000
    rows = [(1, LAYOUTS["bare"])] * 2 + [
        (None, "\U0001f600"),
        (2, None),
        (3, ""),
        (4, long_html),
    ]
    pages_df = make_df(spark, "page_id int, html string", *rows).selectExpr(
        "*", "1 AS TEXT"
    )
    texts = [ARTICLE_TEXT, ARTICLE_TEXT, "\U0001f600", "", "", " ".join([FIRST] * 3000)]
    extracted_df = extract_main_text(with_conflicting_columns(pages_df)).select(
        "page_id", "text", "n_chars"
    )
    expected = (
        (page_id, text, len(text))
        for (page_id, _), text in zip(rows, texts, strict=True)
    )
    assert_rows(extracted_df, *expected)
