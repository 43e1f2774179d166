"""Test main-text extraction on synthetic HTML pages."""

import pytest

from tests.samples import make_df
from tests.support import collect_sorted
from tillhouse.llm.html_text import extract_main_text

FIRST_PARAGRAPH = "The river rose overnight, and by morning the lower town was under water. Nobody was hurt, officials said."
SECOND_PARAGRAPH = "Volunteers filled sandbags, moved furniture, and served soup. The water should fall again by Friday."
BODY_HTML = f"<p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p>"
BODY_TEXT = f"{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}"
LINKS_HTML = "".join(
    f"<li><a href='/{n}'>Another story, number {n}.</a>" for n in range(9)
)
COMMENTS_HTML = (
    "<p>Well, I say: this is wrong, all of it! Truly, madly, deeply wrong. Who writes this, and why?</p>"
    * 4
)

PAGES = {
    "null": (None, ""),
    "empty": ("", ""),
    "only furniture": (
        f"<nav><ul>{LINKS_HTML}</ul></nav><footer>{FIRST_PARAGRAPH}</footer>",
        "",
    ),
    "only links": (f"<ul>{LINKS_HTML}</ul>", ""),
    "plain text": ("a < b &amp; c\n\t> d&nbsp;&#x41;&eacute;", "a < b & c > d Aé"),
    "declared parts": (
        f"""<!DOCTYPE html><html><head><title>Site</title><style>p {{margin: 0}}</style>
        <script>var t = "</p><p>code";</script></head><body class="has-sidebar"><header><h1>Site</h1></header>
        <div id="cookieNotice">{SECOND_PARAGRAPH}</div><!-- <p>old</p> --><main><article><header><h1>Flood</h1></header>
        <p>{FIRST_PARAGRAPH}<div class="inline-ad">Buy, buy, buy.</div><p hidden>Draft.</p><p>{SECOND_PARAGRAPH}</p>
        <form><label>Your mail, please.</label><input></form></article>
        <section id="comments"><article>{COMMENTS_HTML}</article></section></main>
        <aside>{COMMENTS_HTML}</aside><footer>&copy; Site</footer>""",
        f"Flood\n{BODY_TEXT}",
    ),
    "meaningless names": (
        f"""<div class="a"><ul>{LINKS_HTML}</ul></div><div class="b">We store data. Accept?</div>
        <div class="c"><h1>Flood</h1><div class="d">{BODY_HTML}<h2>Next</h2><ul><li>Sand<li>Soup</ul><p>End</p>
        <ol>{LINKS_HTML}</ol></div></div><div class="e"><p>All rights reserved.</p></div>""",
        f"Flood\n{BODY_TEXT}\nNext\nSand\nSoup\nEnd",
    ),
    "table layout": (
        f"<table><tr><td class=l>Home | News<td class=m>{BODY_HTML}<tr><td class=f>Imprint</table>",
        BODY_TEXT,
    ),
    "a short article": (
        f"<div>{FIRST_PARAGRAPH}</div><article><h1>Yes.</h1><p><b>Yes.<br></article>",
        "Yes.\nYes.",
    ),
    "sections": (
        f"<article><p>Lead</p><section><div>{BODY_HTML}</div></section></article>",
        f"Lead\n{BODY_TEXT}",
    ),
    "inline markup": (
        '<P title="a > b">One <b>bo<i>ld</b> <a href="x">link</a>,<br/>two.<span class=share>Share</span>'
        "<p>Same.<p>Same.",
        "One bold link,\ntwo.\nSame.\nSame.",
    ),
    "tied paths": (
        f"<div class=x><p>{FIRST_PARAGRAPH}</div><div class=y><p>{FIRST_PARAGRAPH}</div>",
        f"{FIRST_PARAGRAPH}\n{FIRST_PARAGRAPH}",
    ),
    "a page in a form": (
        f"<form><p>Search here.</p><main>{BODY_HTML}</main></form>",
        BODY_TEXT,
    ),
    "a page in a form without main": (
        f"<form><nav>Home</nav><div><h1>Flood</h1>{BODY_HTML}</div><div class=comments>{COMMENTS_HTML}</div></form>",
        f"Flood\n{BODY_TEXT}",
    ),
    "misleading wrappers": (
        f"""<p>Skip to the text.</p><div class="page sidebar-left"><div class=sidebar>{COMMENTS_HTML}</div>
        <article class="post comments-open"><h1>Flood</h1>{BODY_HTML}<div class=share>Tell a friend.</div></article>""",
        f"Flood\n{BODY_TEXT}",
    ),
    "a title in a banner": (
        f"<div class=banner><h1>Site</h1><p>News, daily.</p></div><div>{BODY_HTML}</div>",
        BODY_TEXT,
    ),
    "a title in a notice": (
        f"<div class=cookie-notice><h1>Privacy</h1>{COMMENTS_HTML}</div><p>Short.</p>",
        "Short.",
    ),
    "only a banner": ("<div class=banner><h1>Site</h1></div>", ""),
    "cut off": (f"</div></b>{BODY_HTML}<a href='x", BODY_TEXT),
    "deep": ("<div><b>" * 20_000 + BODY_HTML, BODY_TEXT),
    "very long": (BODY_HTML * 5000, "\n".join([BODY_TEXT] * 5000)),
}
SCHEMA = "name string, html string, text int, n_chars string"


@pytest.fixture(scope="module")
def extracted(spark):
    pages_df = make_df(
        spark, [(name, html, 0, "own") for name, (html, _) in PAGES.items()] * 2, SCHEMA
    )
    return collect_sorted(extract_main_text(pages_df), "name", "text", "n_chars")


@pytest.mark.parametrize("name", PAGES)
def test_extracts_main_text(extracted, name):
    _, expected = PAGES[name]
    assert [row[1:] for row in extracted if row[0] == name] == [
        (expected, len(expected))
    ] * 2


def test_empty_input_returns_no_rows(spark):
    assert extract_main_text(make_df(spark, [], SCHEMA)).isEmpty()
