"""Main-text extraction on small pages written for these tests."""

import html
import os
import re

import pytest

from clicklens.llm.pages import extract_text, main_text, page_texts

FRAME = """<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style><script>var t="</p>";</script></head><body>
<nav><ul><li><a href="/">Home</a></li></ul></nav><div class="ad">Buy this, now.</div>{}
<section id="comments"><p>First! I disagree, entirely.</p></section><footer>&copy; site. All rights, reserved.</footer></body></html>"""


@pytest.mark.parametrize(
    "body, text",
    [
        ("<article><h1>A title</h1><p><b>One, two&amp;three.<br><p>Four \n five&nbsp;six.</p></article>",
         "A title\nOne, two&three.\nFour five six."),
        ("<article><p>Short.</p></article>", "Short."),
        ("<div><p>A long paragraph, with some text.</p><p>in<i>line</i> tags</p></div>",
         "A long paragraph, with some text.\ninline tags"),
        ("<article><!-- <p>no</p> --><p>x < y</p><form><p>Your name</p></form></article>", "x < y"),
        ("<article></article>", ""),
    ],
)
def test_articles(body, text):
    assert main_text(FRAME.format(body)) == text


@pytest.mark.parametrize(
    "wrapper",
    ["div class='content has-sidebar'", "div class=no-sidebar", "div class='page with-nav'", "form id=aspnetForm", "div class=sidebar-right"],
)
def test_wrapped_pages(wrapper):
    tag = wrapper.split()[0]
    inner = "article" if "right" not in wrapper else "main"
    body = f"<{wrapper}><{inner}><p>The text, at last, of this page.</p></{inner}><div class=site-footer>Imprint.</div></{tag}>"
    assert main_text(FRAME.format(body)) == "The text, at last, of this page."


@pytest.mark.parametrize(
    "part, text",
    [
        ("<header class=entry-header><h2>A title</h2></header>", "A title"),
        ("<section id=related-work><h2>Related work</h2><p>Others did it.</p></section>", "Related work\nOthers did it."),
        ("<section id=hotel-menu><h2>Hotel menu</h2><p>Soup.</p></section>", "Hotel menu\nSoup."),
        ("<h2 id=banner>Banner</h2>", "Banner"),
        ("<p class=share-price>Shares cost 7.</p>", "Shares cost 7."),
        ("<table><tr class=header><th>Year</th></tr></table>", "Year"),
        ("<p>so <math><mi>x</mi><mo>=</mo><mn>2</mn></math></p>", "so x=2"),
        ("<pre><code>f() <span class=comment># call</span></code></pre>", "f() # call"),
        ("<p>see <a href=/it's>this</a> and <a href='/a>b' title=>that</a></p>", "see this and that"),
        ("<p data-id=nav>Kept.</p>", "Kept."),
        ("<div class=alert>Our terms changed.</div>", None),
        ("<ol class=commentlist><li><p>I disagree.</p></li></ol>", None),
        ("<section id=reader-comments><h2>Reader comments</h2><p>I disagree.</p></section>", None),
        ("<div class='box ad-300x250'>Buy this.</div>", None),
        ("<div class=related-articles><h3>Related articles</h3><p>More of this.</p></div>", None),
        ("<div class=acme-newsletter>Sign up.</div>", None),
        ("<footer>Filed under news.</footer>", None),
    ],
)
def test_parts_of_an_article(part, text):
    first, last = "The first paragraph, with some words.", "The last paragraph, at the end."
    for tag in ("article", "main"):
        page = FRAME.format(f"<{tag}><p>{first}</p>{part}<p>{last}</p></{tag}>")
        assert main_text(page) == "\n".join(t for t in (first, text, last) if t)


PARAGRAPHS = ["A first paragraph, with enough words to be read.", "A second one, which says more, and ends here."]


@pytest.mark.parametrize(
    "layout",
    [
        "<header class=site-header><a href=/>Site</a></header><main><article>{}</article></main><aside>More, to read.</aside>",
        "<div id=header>Site name</div><div id=content><div class=post>{}</div></div><div id=sidebar><p>About, us.</p></div>",
        "<table><tr><td class=menu><a href=/a>A</a></td><td>{}</td></tr></table>",
        "<div class=content-sidebar><div class=entry-content>{}</div><div class=widget-area><p>Tags, dates.</p></div></div>",
        "<form id=page><div role=navigation><a href=/a>A</a></div><section>{}</section><div role=contentinfo>Imprint.</div></form>",
        "<div class=cookie-banner>We use cookies, sorry.</div><div class=article-body>{}</div><div class=share-buttons>Share, now!</div>",
    ],
)
def test_layouts(layout):
    assert main_text(FRAME.format(layout.format("".join(f"<p>{p}</p>" for p in PARAGRAPHS)))) == "\n".join(PARAGRAPHS)


@pytest.mark.parametrize("tag", ["article", "div"])
def test_short_blocks_stay(tag):
    long = "<p>" + "A sentence, with some words. " * 14 + "</p>"
    short = "<table><tr><td>7</td><td>12</td></tr></table><ul><li>x</li><li>y</li></ul><ol><li><a href=/a>linked</a></li></ol>"
    lines = main_text(FRAME.format(f"<{tag}>{long}{long}{short}{long}</{tag}>")).split("\n")
    assert len(lines) == 8 and lines[2:7] == ["7", "12", "x", "y", "linked"]


def test_long_comments_stay_out():
    comments = "<div class='comments-area'><article><p>I disagree, entirely, with all of this.</p></article></div>" * 9
    assert main_text(FRAME.format(f"<div><p>A short text, in full.</p></div>{comments}")) == "A short text, in full."


def test_odd_pages():
    assert main_text(None) == main_text("") == main_text("<p>") == main_text("<script>x") == ""
    assert main_text("plain text only") == "plain text only"
    long = "word, " * 50_000
    assert main_text(f"<article><p>{long}") == long.strip()
    for piece in ("<div ", '<a b="', "<a b=", f"<p class={'ad-' * 30}x>", "<p class=" + "navbar" * 16 + "x>"):
        assert main_text(piece * 20_000) is not None


def test_stored_pages(spark, data_dir):
    found = page_texts(spark, os.path.join(data_dir, "sf0.01")).collect()
    pages = {r.page_id: r.html for r in spark.read.parquet(os.path.join(data_dir, "sf0.01", "pages.parquet")).collect()}
    assert len(found) == len(pages)
    for row in found:
        article = re.search("<article>(.*?)</article>", pages[row.page_id], re.S)[1]
        blocks = [" ".join(html.unescape(re.sub("<[^>]*>", "", b)).split()) for b in re.split("</?(?:p|h1|h2|ul|li)>", article)]
        assert row.text == "\n".join(b for b in blocks if b)
        assert row.n_chars == len(row.text)


def test_columns(spark):
    pages = spark.createDataFrame([(1, None, "a"), (2, "<p>Hi.</p>", None)], "page_id long, html string, text string")
    rows = extract_text(pages).orderBy("page_id").collect()
    assert [(r.page_id, r.text, r.n_chars) for r in rows] == [(1, "", 0), (2, "Hi.", 3)]
    assert extract_text(pages.limit(0)).count() == 0
