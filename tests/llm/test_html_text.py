"""Main text of made-up and generated pages."""

from __future__ import annotations

import html
import re
import time

import pytest

from tablewise.llm.html_text import extract_text, page_texts, read_page
from tablewise.sources.tables import read_table

# A made-up page with everything that is no article text around it.
PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body class="has-sidebar">
<header><h1>Site</h1></header><nav><ul><li><a href="/">Home</a></ul></nav>
<div class="cookie-notice">We use cookies and many other things on this site of ours.</div>
<div id="main"><div class="post-{n}"><h1>Head &amp; line</h1><p>First   para<br>graph <b>bold</b>,
 <a href="x>y">link</a>.<p>Second &lt;one&gt;&nbsp;here<!-- no --><ul><li>item one<li>item two</ul>
<div class="ad">Buy now, buy a lot of things, buy more than you can carry today.</div>
<script>if (a < b) document.write("<p>no</p>")</script></div>
<div class="comments"><p>I am a reader and I have a very long opinion about this text.</p></div></div>
<aside>Side</aside><form>Name <input></form><footer>&copy; me</footer></body></html>"""
TEXT = "Head & line\nFirst para graph bold, link.\nSecond <one> here\nitem one\nitem two"


def test_made_up_pages(spark):
    thin = '<body><div class="post-9"><p>Hi</p></div><div class="more"><p>Longer than that text</p></div>'
    rows = [(i, f"http://a.example/{i}", PAGE.replace("{n}", str(i)), 1) for i in range(5)]
    rows += [(5, "http://a.example/5", PAGE.split("<body")[0] + thin.replace("<div", '<div id="main"><div', 1), 1)]
    rows += [(6, None, None, 1), (7, "http://b.example", "", 1), (8, "x", "plain & text", 1), (9, "x", "<p 'a", 1)]
    rows += [(10, "http://c.example", "<div>" * 3000 + "deep", 1), (10, "http://c.example", "<div>" * 3000 + "deep", 1)]
    pages = spark.createDataFrame(rows, "page_id INT, url STRING, html STRING, path INT")
    out = extract_text(pages)
    assert out.columns == ["page_id", "url", "html", "path", "text", "n_chars"]
    got = {r.page_id: r.text for r in out.collect()}
    assert [got[i] for i in range(5)] == [TEXT] * 5
    # The host's path wins over the page's own longest container.
    assert got[5] == "Hi"
    assert (got[6], got[7], got[8], got[10]) == ("", "", "plain & text", "deep")
    assert all(r.n_chars == len(r.text) for r in out.collect())
    assert extract_text(pages.limit(0)).count() == 0


ARTICLE = "<h1>Title</h1><p>A made-up article that goes on for a while.</p>"
ARTICLE_TEXT = "Title\nA made-up article that goes on for a while."


def own_text(source):
    page = read_page(source)
    return page.text(page.best_path())


@pytest.mark.parametrize(
    "around",
    [
        '<body style="overflow:hidden"><article>{}</article>',
        '<body><div data-hidden="false" title="role=menu">{}</div>',
        '<body><div class="has-sidebar"><div>{}</div><div class="sidebar">Side</div></div><div>Bye</div><footer>Me</footer>',
        '<body><form><nav><a href="/">Home</a></nav><div>{}</div><div class="comments">' + "I agree. " * 20 + "</div></form>",
        '<body aria-hidden="true"><form><div class="widget">{}</div></form>',
        '<body><p>Loading</p><div class="sidebar-right"><main>{}</main><div class="sidebar">Side</div></div>',
    ],
)
def test_wrappers_of_the_whole_page_are_no_junk(around):
    assert own_text(around.replace("{}", ARTICLE)) == ARTICLE_TEXT


def test_junk_stays_out_of_pages_without_text():
    assert own_text('<body><div class="menu"><a href="/">Home</a> | <a href="/b">B</a></div><footer>Me</footer>') == ""
    assert own_text(f"<body><div CLASS=x HIDDEN>{ARTICLE}</div><p>Seen</p>") == "Seen"


@pytest.mark.parametrize(
    "article",
    [
        '<article><h1>Title</h1><p>Intro</p><div class="body">{}</div></article>',
        '<main><h1>Title</h1><article><p>Intro</p><div><div class="body">{}</div></div></article></main>',
        '<main><article><header class="entry-header"><h1>Title</h1></header><p>Intro</p><div>{}</div></article>{links}</main>',
        '<div class="page"><div class="post"><h1>Title</h1><div>Intro</div><div>{}</div></div>{links}</div><div>Motto</div>',
        '<h1>Title</h1><p>Intro</p><div class="body">{}</div>',
    ],
)
def test_title_and_intro_around_the_longest_part(spark, article):
    long = "A made-up text that is far longer than what stands above it. " * 3
    links = "<div>" + '<a href="/x">Another page of this site</a> ' * 9 + "</div>"
    page = f"<body><header>Site</header><nav>Menu</nav>{article}<footer>Me</footer></body>"
    page = page.replace("{}", long).replace("{links}", links)
    pages = spark.createDataFrame([(f"http://a.example/{i}", page) for i in range(3)], "url STRING, html STRING")
    assert {r.text for r in extract_text(pages).collect()} == {f"Title\nIntro\n{long.strip()}"}


def test_generated_pages(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    want = {}
    for r in read_table(spark, folder, "pages").collect():
        article = re.search(r"<article>(.*?)</article>", r.html or "", re.S)
        blocks = re.split(r"</?(?:p|h1)>", article[1]) if article else []
        texts = [" ".join(html.unescape(re.sub("<[^>]*>", " ", b)).split()) for b in blocks]
        want[r.page_id] = "\n".join(t for t in texts if t)
    got = {r.page_id: r.text for r in page_texts(spark, folder).collect()}
    assert got == want


def test_sections_of_an_article_stay_whatever_they_are_about():
    names = ["related-work", "ad-free", "notice-period", "widget-guide", "cookie-recipe"]
    parts = "".join(f'<section class="{n}" id="{n}"><p>All about {n}.</p></section>' for n in names)
    junk = '<div class="related-reading"><a href="/a">Another page</a> <a href="/b">One more</a></div>'
    junk += '<div class="cookie-banner">We use them.</div><div class="share-buttons">Share</div>'
    for around in ("<article>{}</article>", '<div class="text">{}</div>'):
        page = "<body>" + around.replace("{}", ARTICLE + parts + junk)
        assert own_text(page) == "\n".join([ARTICLE_TEXT, *(f"All about {n}." for n in names)])


def test_deep_pages_keep_what_stands_beside_the_article_out(spark):
    links = '<div class="more">' + '<a href="/x">Another page</a> ' * 9 + "</div>"
    page = "<body>" + '<div class="level">' * 12 + f'<div class="text">{ARTICLE}</div>{links}' + "</div>" * 12
    pages = spark.createDataFrame([(f"http://a.example/{i}", page) for i in range(3)], "url STRING, html STRING")
    assert {r.text for r in extract_text(pages).collect()} == {ARTICLE_TEXT}


@pytest.mark.parametrize(
    "piece", ['<a href="x', '<a b="x>"', "<ul><li>item ", "<div>text<li>x</li>", "<div class='a", "<!-- ", "<td>x", "<p>x</i>"]
)
def test_time_grows_with_the_page_alone(piece):
    began = time.process_time()
    own_text(piece * ((1 << 20) // len(piece)) + ">")
    assert time.process_time() - began < 20


def test_unclosed_comments_hide_the_rest():
    assert own_text(f"<body><div>{ARTICLE}</div><!-- <p>no</p> no") == ARTICLE_TEXT
    assert own_text(f"<body><div>{ARTICLE}</div>") == ARTICLE_TEXT
    assert own_text("plain <!-- no") == "plain"


def test_a_tied_vote_has_one_winner(spark):
    pages = [("http://a.example/1", "<body><div class=a>First text</div>"), ("http://a.example/2", "<body><div class=b>Second text</div>")]
    out = extract_text(spark.createDataFrame(pages, "url STRING, html STRING"))
    assert {r.text for r in out.collect()} == {"First text", "Second text"}
