"""Main text of pages and the minimum cut behind it. All pages are made up for the tests."""

from __future__ import annotations

import itertools
import random
import time

import pytest

from termweight.llm.page_text import extract_main_text, main_text, minimum_cut

PAGE = """<html><head><title>T</title><style>p{}</style><script>var a="<p>no</p>";</script></head><body>
<header><a href="/">Home</a></header><nav><ul><li><a href="/a">One</a><li><a href="/b">Two</a></ul></nav>
<div class="cookie notice">We use cookies to make this site better for all of its readers.</div>
<article><h1>A &amp; B</h1><p>First <b>bold</b>&nbsp;words
 here, and some more of them to read.<p>Short.</p><p>Last one has a <a href="/x">link</a> in it &lt;ok&gt;.</p>
<div class="comments"><p>Great article, thanks a lot for writing it, dear author!</p></div></article>
<aside><p>Related stories that nobody asked for, with quite a few words.</p></aside>
<form><p>Subscribe to our letter, it comes every week.</p></form><footer>&copy; Somebody</footer></body></html>"""


def test_the_article_alone_is_kept():
    assert main_text(PAGE) == ("A & B First bold words here, and some more of them to read. Short. "
                               "Last one has a link in it <ok>.")


@pytest.mark.parametrize("opening", [
    '<div class="content has-sidebar"><article>', '<div><article class="post tag-social">', '<div id="no-comments"><article>',
    '<div class="page sidebar"><article>', '<div class="social widget"><article>', '<form><div>'])
def test_a_name_around_the_article_does_not_cost_its_text(opening):
    story = " ".join(f"Word{i} of a story" for i in range(25))
    page = (f'<nav><a href="/">Home</a></nav>{opening}<p>{story}</p><p>{story}</p></article></div>'
            '<div class="comments"><p>Great story, thanks a lot for it!</p></div><footer>Somebody</footer>')
    assert main_text(page) == f"{story} {story}"


def test_long_comments_and_lone_notices_stay_out():
    story, comment = "A short story of a dozen words or so, told once. " * 5, "I have much more to say about it. " * 30
    page = f'<article><p>{story}</p></article><div class="comments"><p>{comment}</p></div>'
    assert main_text(page) == story.strip()
    assert main_text('<div class="cookie">We use cookies to make this site better for all of its readers.</div>') == ""


WORDS = "Plain words of a story that goes on for quite a while. " * 5


@pytest.mark.parametrize("part,text", [
    ('<h2 id="related-work">Related work</h2>', "Related work"), ('<h2 id="social-impact">Social impact</h2>', "Social impact"),
    ('<section id="search-methods"><h2>Methods</h2><p>We look for it.</p></section>', "Methods We look for it."),
    ('<ul><li><a href="/a">First tool</a></li><li><a href="/b">Second tool</a></li></ul>', "First tool Second tool"),
    ('<h2 id="comments">Comments</h2>', ""), ('<section id="related-articles"><p><a href="/a">More news</a></p></section>', "")])
def test_titles_and_link_lists_belong_to_the_article(part, text):
    assert main_text(f"<article><p>{WORDS}</p>{part}<p>{WORDS}</p></article>") == " ".join(f"{WORDS}{text} {WORDS}".split())


def test_a_page_without_an_article_element_has_a_text():
    story = " ".join(["word"] * 48)
    page = (f'<body><nav><a href="/">Home</a></nav><h1>A plain title</h1><p>{story}</p><p>Short one at the end.</p>'
            '<footer>Some body</footer></body>')
    assert main_text(page) == f"A plain title {story} Short one at the end."


@pytest.mark.parametrize("markup", ["<div", "<div>x", "<nav>x ", "</", "<script", '<a "', "<b>x", "<ul><li><a>x</a>"])
def test_a_megabyte_of_broken_or_nested_markup_takes_seconds(markup):
    started = time.perf_counter()
    main_text(markup * (1_000_000 // len(markup)))
    assert time.perf_counter() - started < 30


def test_cut_is_the_cheapest_labelling():
    rng = random.Random(4)
    for _ in range(200):
        n = rng.randint(1, 7)
        scores = [rng.uniform(-3, 3) for _ in range(n)]
        edges = [(a, b, rng.uniform(0, 2)) for a in range(n) for b in range(a + 1, n) if rng.random() < 0.5]

        def cost(labels):
            return (sum(abs(s) for s, kept in zip(scores, labels) if kept != (s > 0))
                    + sum(w for a, b, w in edges if labels[a] != labels[b]))

        best = min(cost(labels) for labels in itertools.product([False, True], repeat=n))
        assert abs(cost(minimum_cut(scores, edges)) - best) < 1e-9


def test_odd_pages_have_a_text(spark):
    pages = [(1, "u", None), (2, None, ""), (3, "u", "plain words without any markup at all, but enough of them"),
             (4, "u", "<div" * 3000), (5, "u", "<p>" * 5000 + "deep"), (None, "u", PAGE), (6, "u", "<script>never closed")]
    result = extract_main_text(spark.createDataFrame([(*p, 1) for p in pages], "page_id long, url string, html string, text int"))
    rows = {r.page_id: r for r in result.collect()}
    assert len(rows) == len(pages)
    assert rows[1].text == rows[2].text == rows[6].text == ""
    assert rows[3].text == pages[2][2] and rows[3].n_chars == len(pages[2][2])
    assert rows[None].text.startswith("A & B First")


def test_empty_table(spark):
    assert extract_main_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0
