"""Page texts. All pages are made up for the test."""

from __future__ import annotations

import pytest

from wardflow.llm.web_pages import extract_text, main_text

LONG = "The ferry did not come on that grey morning, and nobody in the harbour knew why it was so late this time."
MENU = "<ul>" + "".join(f'<li><a href="/{i}">Item {i}</a></li>' for i in range(8)) + "</ul>"
PAGES = {
    f"<title>T</title><nav>{MENU}</nav><article><h1>A</h1><p><b>{LONG}<br><p>No.</p></article><footer>{LONG}</footer>": f"A {LONG} No.",
    f'<body class="has-sidebar"><div class="top-menu">{MENU}</div><div class="content"><h1>A</h1><div><p>{LONG}<p>Short.<p>{LONG}</div></div>'
    f'<div class="sidebar"><p>{LONG}</p></div><div id="comments"><p>{LONG}</p><p>{LONG}</p></div>': f"A {LONG} Short. {LONG}",
    f'<main><article><p>{LONG}</p><div class="ad">Buy!</div><p>e<b>n</b>d</p><section class="comments"><article>{LONG}{LONG}</article>'
    f"</section><form><label>Name</label><input></form></article><aside>{LONG}</aside></main>": f"{LONG} end",
    f"<form id=page><div><p>{LONG}</p><p>{LONG}</p></div><div>{MENU}</div></form>": f"{LONG} {LONG}",
    "<article>&copy;&nbsp;&#233;t&eacute; \n &lt;b&gt; 5 < 6</article>": "© été <b> 5 < 6",
    '<script>var t="<p>no</p>";</script><style>p{}</style>': "",
    "<p>Hi</p>": "Hi",
    "": "",
    f"<article>{'<p>ab</p>' * 20_000}</article>": " ".join(["ab"] * 20_000),
}


@pytest.mark.parametrize("number", range(len(PAGES)))
def test_article_without_the_rest(number):
    html, text = list(PAGES.items())[number]
    assert main_text(html) == text


def test_every_row_gives_one(spark):
    rows = [(1, "a", "<p>Hi</p>", 0), (1, "a", "<p>Hi</p>", 0), (None, None, None, 0)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text int")
    assert sorted(map(tuple, extract_text(pages).collect()), key=str) == sorted([(1, "a", "Hi")] * 2 + [(None, None, "")], key=str)
    assert extract_text(pages.limit(0)).count() == 0
