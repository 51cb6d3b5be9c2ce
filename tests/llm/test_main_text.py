import html
import os
import re
import time

from hexflow.llm.common import read_table
from hexflow.llm.main_text import corpus_main_texts, extract_main_text, main_text


def article_lines(page):
    """For pages whose article element has only paragraphs: its lines, by plain pattern matching."""
    inner = re.search(r"<article>(.*?)(</article>|$)", page or "", re.DOTALL)
    lines = re.split(r"</?(?:p|h1)>", inner[1]) if inner else []
    lines = [" ".join(html.unescape(re.sub(r"<[^>]*(>|$)", " " if "br" in x else "", x)).split()) for x in lines]
    return "\n".join(x for x in lines if x)


def test_articles_of_all_pages(spark, data_root):
    for folder in ("sf0.01", "odd"):
        data_dir = os.path.join(data_root, folder)
        pages = {r.page_id: r.html for r in read_table(spark, data_dir, "pages").collect()}
        got = {r.page_id: r for r in corpus_main_texts(spark, data_dir).collect()}
        assert got.keys() == pages.keys()
        for page_id, page in pages.items():
            assert got[page_id].text == article_lines(page)
            assert got[page_id].n_chars == len(got[page_id].text)


# A made-up page with everything that isn't article text.
PAGE = """<!doctype html><html><head><title>T</title><style>p > a {}</style></head><body class="has-sidebar">
<header><h1>Site</h1></header><div id="cookie-notice"><p>We use cookies, many, many, many of them, for everything.</p></div>
<nav><a href="/">Home</a></nav>
<div class="wrap"><div class="post"><h2>Title &amp; more</h2><p>First, <a href="x>y">a link</a>,
 and&nbsp;text.<p>Second &lt;b&gt;<br>line, with words.<script>var a = "<p>no</p>";</script>
<ul><li>One<li>Two</ul><div class="ad"><p>Buy, buy, buy.</p></div></div>
<div class="links"><a href="1">More, more, more</a><a href="2">And more</a></div>
<section class="comments"><p>Nice, really nice, thanks, thanks, thanks.</p></section></div>
<form><p>Mail, please</p></form><footer>End</footer>"""


def test_boilerplate_and_broken_markup():
    assert main_text(PAGE) == "Title & more\nFirst, a link, and text.\nSecond <b> line, with words.\nOne\nTwo"
    assert main_text("<p>cut off <b>here</b> &am<p") == "cut off here &am"
    assert main_text("plain text") == "plain text"
    assert main_text("<div><p>1 < 2 and 3 > 2</p></div>") == "1 < 2 and 3 > 2"
    assert main_text("<nav>a</nav>") == main_text("") == main_text("<script>x") == ""


# Made-up text of an article.
LONG = "".join(f"<p>Paragraph {i} of the article, with some words, and then some more of them.</p>" for i in range(10))
LINES = re.findall("<p>(.*?)</p>", LONG)


def test_text_around_the_best_container():
    page = f"<body><main>Lead.<h1>Title</h1><div>{LONG}</div><div><p>Short one.</p></div><section>Other tag</section><ul><li><a>Link</a></ul>End.</main>"
    assert main_text(page).split("\n") == ["Lead.", "Title", *LINES, "Short one.", "Other tag", "End."]


def test_unwanted_words_on_the_article():
    comments = f"<div class='comments'>{LONG * 3}</div>"
    for start, end in (("<article class='post has-comments'>", "</article>"), ("<article class='post share'>", "</article>"),
                       ("<div class='elementor-widget-container'>", "</div>"), ("<div class='post with-sidebar'>", "</div>")):
        assert main_text(f"<body>{start}{LONG}{end}{comments}").split("\n") == LINES
    parts = "".join(f"<div class='widget'>{p}</div>" for p in re.findall("<p>.*?</p>", LONG))
    assert main_text(f"<body>{parts}").split("\n") == LINES
    assert main_text(f"<body><article>{LONG}</article><article class='related'>{LONG}</article>").split("\n") == LINES


def test_names_that_say_little():
    # Made-up pages whose markup looks unwanted but holds the article.
    assert main_text(f"<body><form action='/'>{LONG}<input><button>Go</button></form>").split("\n") == LINES
    assert main_text(f"<body><div data-title='The hidden valley' title='x class=ad'>{LONG}</div>").split("\n") == LINES
    assert main_text("<article><p>One.</p><p class='share-price'>Two, 3 %.</p><p class='share'>Tell</p></article>") == "One.\nTwo, 3 %."
    for n in (1, 3, 4, 10):
        assert main_text("<div class='widget'>" + "".join(f"<p>{x}</p>" for x in LINES[:n]) + "</div>").split("\n") == LINES[:n]
    assert main_text("<div class='widget'><p>Short.</p></div><div class='cookie-notice'><p>We use many cookies here.</p></div>") == "Short."


def test_discussions_of_blogs():
    comments = "".join(f"<li class='comment'><div>{LONG}</div>" for _ in range(9))
    assert main_text(f"<body><div>{LONG}</div><ol class='commentlist'>{comments}</ol>").split("\n") == LINES
    assert main_text(f"<body><p>Top</p><div class='comments-enabled'><h1>Title</h1>{LONG}</div>").split("\n")[-10:] == LINES


def test_deep_pages_take_time_in_proportion():
    start = time.process_time()
    assert main_text("<div><b>x" * 20_000 + "</i>" * 20_000).count("x") == 20_000
    assert time.process_time() - start < 10


def test_odd_rows(spark):
    pages = spark.createDataFrame([(1, "u", None, "x"), (None, None, "<p>a</p>", "y"), (1, "u", "<p>a</p>" * 2, None)],
                                  "page_id long, url string, html string, text string")
    assert [tuple(r) for r in extract_main_text(pages).collect()] == [(1, "u", "", 0), (None, None, "a", 1), (1, "u", "a\na", 3)]
    assert extract_main_text(pages.limit(0)).count() == 0
