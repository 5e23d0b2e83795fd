"""Test that exactly the article text is extracted from semantic, generic and malformed HTML."""

import re
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import random_text
from tests.tables import rows
from tillbook.llm import queries
from tillbook.llm.main_text import LineBlockSettings, extract_articles, main_text

# All pages in this module are synthetic.
RNG = Random(1)
ONE, TWO, OTHER, LONG = (random_text(RNG, n_words) for n_words in (40, 30, 25, 90))
BODY = f"<h1>Title</h1><p>{ONE}</p><p>Short.</p><p>{TWO}</p><p>End.</p>"
H2_BODY = BODY.replace("h1>", "h2>")
COMMENTS_HTML = (
    f"<div><b>Kim</b><p>{OTHER}</p></div><div><h4>Lee</h4><p>{LONG}</p></div>"
)
ARTICLE_TEXT = f"Title {ONE} Short. {TWO} End."
LINKS = "".join(f'<li><a href="/{n}">Section number {n}</a></li>' for n in range(9))
NAV_ROW = '<a href="/">Home</a> | <a href="/a">About us</a> | <a href="/c">Contact</a>'

TAGS = "html body main article header section div form nav p h1 h2 a b li td br script".split()
HTML_FRAGMENTS = [
    *(
        template.format(tag)
        for tag in TAGS
        for template in ("<{}>", "</{}>", '<{} class="ad" href=x>')
    ),
    *[
        "<",
        ">",
        '"',
        "<!--",
        "&#0;",
        "&#xD800;",
        "\n",
        "word ",
        "word ",
        "<h3>Comments</h3>",
        ONE,
    ],
]

PAGES = {
    "semantic": f"""<!DOCTYPE html><html><head><title>Site</title><style>p {{}}</style>
        <script>var end = "</p></article>";</script></head><body><header><h1>Site</h1></header>
        <nav><ul>{LINKS}</ul></nav><main><article>{BODY}</article>
        <section id="comments"><article><p>{LONG}</p></article></section></main>
        <aside><p>{LONG}</p></aside><form><p>{OTHER}</p></form><footer>{OTHER}</footer>""",
    "named": f"""<div class="cookie-notice"><p>{LONG}</p></div><div id="mainNav">{NAV_ROW}</div>
        <div class="post">{BODY}<div class="share_box">{OTHER}</div></div>
        <div class="sidebar"><p>{LONG}</p></div><div class="comment"><p>{LONG}</p></div>""",
    "unmarked": f"""<div class="a"><div class="b"><ul>{LINKS}</ul></div><div class="c">{OTHER}</div>
        <div class="d">{BODY}</div><div class="e"><h3>Readers say</h3>
        <div class="f"><b>Kim</b><p>{LONG}</p></div><div class="f"><b>Lee</b><p>{OTHER}</p></div>
        </div><div class="g">{OTHER}</div></div>""",
    "bare": f"<div><div>{NAV_ROW}</div><div>{BODY}</div><div><p>{OTHER}</p><p>{OTHER}</p></div></div>",
    "flat": f'<body><div>{NAV_ROW}</div><div class="k">{OTHER}</div>{BODY}<div>{OTHER}</div></body>',
    "one column": f"""<div id="w"><div class="a"><ul>{LINKS}</ul></div><div class="b">{OTHER}</div>
        {BODY}<div class="c"><p>{OTHER}</p><p>{OTHER}</p></div>
        <div class="d">{OTHER}</div></div>""",
    "soup": f"""<div class="a">{OTHER}</div><div class="b"><h1>Title</h1><div class="c">{ONE}</div>
        <div class="d"><p>Short.</p></div><div class="e">{TWO}</div><div class="f">End.</div></div>
        <div class="g">{LONG}</div>""",
    "table": f"""<table><tr><td>{NAV_ROW}<tr><td><ul>{LINKS}</ul><td>{BODY}<td><p>{OTHER}</p>
        <tr><td>{OTHER}</table>""",
    "breaks": f"""<div>{NAV_ROW}</div><div>Title<br>{ONE}<br><br>Short.<br>{TWO}<br>End.</div>
        <div>{OTHER}</div>""",
    "paragraphs as divs": f"""<div>{OTHER}</div><div><div>Title</div><div>{ONE}</div>
        <div>Short.</div><div>{TWO}</div><div>End.</div></div><div>{OTHER}</div>""",
    "interrupted": f"""<div class="head"><h1>Title</h1></div>
        <div class="part"><p>{ONE}<p>Short.</div><div class="ad"><p>{OTHER}</p></div>
        <div class="part"><p>{TWO}<p>End.</div>""",
    "in unlike parts": f"""<div class="a">{NAV_ROW}</div><div class="b"><h1>Title</h1>
        <div class="c"><p>{ONE}<p>Short.</div><div class="d"><p>{TWO}<p>End.</div>
        <div class="e"><div class="f"><b>Kim</b><p>{LONG}</p></div></div></div>
        <div class="g"><p>{OTHER}</p><p>{OTHER}</p></div>""",
    "a short last part": f"""<section><h1>Title</h1><p>{ONE}</p></section>
        <section><p>Short.</p><p>{TWO}</p></section><section><p>End.</p></section>
        <div class="a">{OTHER}</div>""",
    "in a form": f'<form><div class="with-sidebar"><main>{BODY}</main></div><button>Go</button>',
    "in a wrapper": f'<div class="page has-sidebar"><div>{BODY}</div><aside>{LONG}</aside></div>',
    "article with a header": f"""<article><header><h1>Title</h1><p>By Kim</p></header>
        <section><p>{ONE}</p></section><section><p>Short.</p></section><aside>{OTHER}</aside>
        <div><p>{TWO}</p><p hidden>{OTHER}</p></div><p>End.</p><footer>Tags</footer></article>""",
    "with topics": f"""<article class="post category-social tag-site-search">{H2_BODY}</article>
        <div>{OTHER}</div>""",
    "with link bars": f"""<article><div>{NAV_ROW}</div><h1>Title</h1><p>{ONE}</p>
        <div><a href="/x">{OTHER}</a></div><p>Short.<p>{TWO}<p>End.<div>{NAV_ROW}</div></article>""",
    "with an inline advert": f'<article>{BODY}<span class="ad">{OTHER}</span></article>',
    "with comments inside": f"<article>{BODY}<section><h3>2 Comments</h3>{COMMENTS_HTML}</article>",
    "with comments in its column": f"<div>{NAV_ROW}</div><div>{BODY}<h3>Kommentare (2)</h3>{COMMENTS_HTML}",
    "after longer comments": f"""<div><h3>Reader comments</h3><p>{LONG}<p>{LONG}</div>
        <div>{H2_BODY}</div>""",
    "main by its role": f"""<div class="content-sidebar-wrap"><div role="main">{H2_BODY}</div>
        <div class="sidebar">{OTHER}</div></div>""",
    "main beside more text": f"<div><p>{LONG}</p><p>{LONG}</p></div><main>{H2_BODY}</main>",
    "with lower headings": f"""<article><header><h2>Title</h2><p>By Kim</p></header><p>{ONE}</p>
        <h3 id="related-work">Short.</h3><p>{TWO}</p><p>End.</p></article>""",
    "with topics like furniture": f"""<article><h1>Title</h1><section id="related-work">{ONE}
        </section><table><tr class="header"><td>Short.</table><div id="binary-search">{TWO}</div>
        <section class="social-impact">End.</section><div class="share-buttons">{OTHER}</div>""",
    "with a lead and sources": f"""<article><header><h1>Title</h1><p>By Kim</p><p>{ONE}</p></header>
        <p>Short.</p><ul><li><a href="/a">{TWO}</a><li><a href="/b">End.</a></ul></article>""",
    "with inserts": f"""<div>{OTHER}</div><div class="a"><h1>Title</h1><p>{ONE}</p>
        <div class="b"><p>Short.</p></div><p>{TWO}</p><div class="highlight"><pre>End.</pre></div>
        <div class="c">{OTHER}</div></div>""",
    "around an unmarked advert": f"""<div class="a"><h1>Title</h1><p>{ONE}<p>Short.</div>
        <div class="b"><p>{OTHER}</p></div><div class="a"><p>{TWO}<p>End.</div><div>{OTHER}""",
    "in nested sections": f"""<section id="a"><h2>Title</h2><section><section><p>{ONE}<p>Short.
        </section></section></section><section id="binary-search"><p>{TWO}<p>End.</section>
        <div>{OTHER}</div>""",
    "flat with a table": f"<h1>Title</h1><p>{ONE}<table><tr><td>Short.</table><p>{TWO}<p>End.",
    "with its own furniture": f"""<article><div class="post-header"><h1>Title</h1>By Kim<p>{ONE}
        </div><p>Short.<div class="article-ad">{OTHER}</div><p>{TWO}<p>End.
        <div id="post-comments">{OTHER}</div>""",
    "broken": f"""<ARTICLE data-x="a > b"><H1>Title</H1><p><b>{ONE}<br><p>Sh<i>or</b>t.</span>
        <!-- <p>{OTHER} --><p>{TWO}</div><p>End.<script>never closed""",
}


@pytest.mark.parametrize("name", PAGES)
def test_extracts_article_text(name):
    assert main_text(PAGES[name]) == ARTICLE_TEXT


def reference_main_text(html, window_lines, threshold):
    """Extract the main text by brute force from a page of <div> blocks containing paragraphs.

    A candidate block starts at any window that reaches the length threshold and ends at the next
    empty window. The longest candidate is returned.
    """
    spaced = html.replace("</p>", "\n\n").replace("</div>", "\n" * 7)
    lines = re.sub("<.*?>", "", spaced).split("\n")
    window_sums = [
        sum(map(len, lines[start : start + window_lines]))
        for start in range(len(lines))
    ]
    starts = [
        start
        for start, total in enumerate(window_sums)
        if total >= min(threshold, max(window_sums) / 2)
    ]
    blocks = (
        list(filter(None, lines[start : window_sums.index(0, start)]))
        for start in starts
    )
    return " ".join(max(blocks, key=lambda block: sum(map(len, block))))


def test_matches_reference_across_window_and_threshold_settings():
    def make_div():
        sizes = rng.choices([1, 2, 4, 30], k=rng.randint(2, 9))
        return f"<div>{''.join(f'<p>{random_text(rng, size)}</p>' for size in sizes)}</div>"

    rng, results = Random(2), set()
    pages = ["".join(make_div() for _ in range(rng.randint(1, 5))) for _ in range(200)]
    configs = [(5, 80), (1, 80), (3, 80), (50, 80), (5, 1), (5, 20)]
    for window_lines, threshold in configs:
        texts = tuple(
            main_text(page, LineBlockSettings(window_lines, threshold))
            for page in pages
        )
        assert texts == tuple(
            reference_main_text(page, window_lines, threshold) for page in pages
        )
        results.add(texts)
    assert len(results) == len(configs)


@pytest.mark.parametrize("name", PAGES)
def test_single_line_window_does_not_extract_full_article(name):
    assert main_text(PAGES[name], LineBlockSettings(window_lines=1)) != ARTICLE_TEXT


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (
            "<p> a &amp;lt; b&nbsp;&#x1F600;\n\t&eacute; &lt;p&gt; 1 < 2",
            "a &lt; b 😀 é <p> 1 < 2",
        ),
        (f'<p>{ONE} <a href="/x">a link</a>, inside.</p>', f"{ONE} a link, inside."),
        (
            f"<div><p>{OTHER}</p></div><article><h1>Hi</h1><p>Tiny.</p></article>",
            "Hi Tiny.",
        ),
        (
            '<div class="x7ad2f"><p>Kept.</p></div><div class="ad2"><p>Buy now</p></div>',
            "Kept.",
        ),
        (f"&#{'0' * 5000}65;&#{'9' * 5000};", "A\ufffd"),
        (
            "<article><p>A<h2>Comments</h2><p>B<h3>Kim</h3><p>C<h2>More</h2><p>D",
            "A More D",
        ),
        ('<article><h3><a href="#c">2 comments</a></h3><p>Kept.', "2 comments Kept."),
        ('<pre>x = 1 <span class="comment"># one</span></pre>', "x = 1 # one"),
        ("just text", "just text"),
        (f"<ul>{LINKS}</ul>", ""),
        ("", ""),
    ],
    ids=lambda value: value[:20],
)
def test_edge_cases(html, text):
    assert main_text(html) == text


@pytest.mark.parametrize("piece", ["<div><p>ba de ", "<b>ba de ", "</i>ba de <p>"])
def test_long_page_is_not_truncated(piece):
    assert main_text(piece * 20_000) == " ".join(["ba de"] * 20_000)


@settings(database=None, deadline=None, max_examples=300)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=40).map("".join))
def test_normalizes_whitespace_for_arbitrary_html(html):
    text = main_text(html)
    assert text == " ".join(text.split())


def test_returns_one_row_per_page(spark, make_corpus):
    pages = [
        (1, "u", "<p>é😀</p>"),
        (1, "u", "<p>é😀</p>"),
        (2, None, None),
        (None, "v", ""),
    ]
    actual = rows(queries.page_articles(spark, make_corpus(pages=pages)))
    assert actual == [
        (None, "v", "", 0),
        (1, "u", "é😀", 2),
        (1, "u", "é😀", 2),
        (2, None, "", 0),
    ]


def test_overwrites_existing_text_column(make_table):
    pages_df = make_table([(1, "u", "<p>new</p>")], "pages")
    assert rows(
        extract_articles(pages_df.withColumn("text", pages_df.url)), "text"
    ) == [("new",)]
