import itertools
import random
import time

from ordermill.llm.html_text import extract_text, main_blocks
from ordermill.llm.min_cut import best_labels

PAGE = """<!DOCTYPE html><html lang="en"><head><title>No</title><style>p{}</style><script>var t="</p>";</script></head>
<body class="single-comment-page"><header><a href="/">Site name</a></header><nav><ul><li><a href="/a">One</a></li>
<li><a href="/b">Two</a></li></ul></nav><!-- ad 1 --><div class="ad">Buy now and save much money on many things.</div>
<div id="cookie-notice">We use cookies to make this page better for all of us, please accept.</div>
<article><h1>Title &amp; more</h1><p><b>First\n  part<br>goes on.<p>Short.</p>
<ul><li>item one</li><li>item two</li></ul><aside>Read also this long story about another thing altogether.</aside>
<p>Last &eacute;&nbsp;x.</p><div class="comments"><p>A reader writes a long comment about the article above it.</p></div>
</article><div class="sidebar"><p>Some popular texts of this week are listed here for you.</p></div>
<form><label>Your mail</label><input></form><footer>&copy; 2026 Site</footer></body></html>"""


def test_article_without_its_surroundings():
    assert main_blocks(PAGE) == ["Title & more", "First part goes on.", "Short.", "item one", "item two", "Last é x."]


def test_pages_without_an_article_element():
    body = "This paragraph tells a story in many words, as the text of a page does, and ends after a while."
    page = f"<div><a href=x>Home</a> <a href=y>News</a></div><div><h2>Story</h2><p>{body}</p><p>{body}</p></div>"
    assert main_blocks(page) == ["Story", body, body]


def test_short_lines_stay_with_the_text_around_them():
    body = "This paragraph tells a story in many words, as the text of a page does, and ends after a while."
    items = [f"item {i}" for i in range(12)]
    nav = "<nav><a href=x>Home</a></nav><footer>Imprint</footer>"
    for markup in ("<ul>" + "".join(f"<li>{i}</li>" for i in items) + "</ul>",
                   "<table>" + "".join(f"<tr><td>{i}</td></tr>" for i in items) + "</table>",
                   "".join(f"<p>{i}</p>" for i in items)):
        assert main_blocks(f"{nav}<div><p>{body}</p>{markup}<p>{body}</p></div>") == [body, *items, body]
    links = "".join(f'<li><a href="/{i}">{i}</a></li>' for i in items)
    assert main_blocks(f"{nav}<article><p>{body}</p><ul>{links}</ul><p>{body}</p></article>") == [body, *items, body]
    assert main_blocks(f'{nav}<article><a href="x">All of this article is a link.</a></article>') == [
        "All of this article is a link."]
    assert main_blocks(f"{nav}<p>Hello there.</p>") == ["Hello there."]
    assert main_blocks("<article>So <math><mi>x</mi><mo>=</mo><mn>1</mn></math>.</article>") == ["So x=1."]


def test_malformed_tags_take_no_longer_than_others():
    started = time.process_time()
    assert main_blocks("<p>Text.</p>" + "<a " * 350_000) == ["Text."]
    main_blocks("<a " * 350_000 + ">")
    assert time.process_time() - started < 20


def test_names_that_only_mention_boilerplate_keep_the_article():
    body = "This paragraph tells a story in many words, as the text of a page does, and ends after a while."
    text, nav = f"<h1>Story</h1><p>{body}</p><p>{body}</p>", "<nav><a href=x>Home</a></nav>"
    for page in (f'<article class="post category-social">{text}</article>', f'<div class="content has-sidebar">{text}</div>',
                 f'<div class="no-sidebar">{text}</div>', f'<article class="tag-cookies">{text}</article>',
                 f'<form id="aspnetForm">{nav}<div>{text}</div></form>', f"<form>{nav}<main>{text}</main></form>",
                 f'<div class="sidebar">{nav}<article>{text}</article></div>'):
        assert main_blocks(f"<body>{nav}{page}<footer>Imprint</footer></body>") == ["Story", body, body], page


def test_long_comments_are_no_article():
    body = "This paragraph tells a story in many words, as the text of a page does, and ends after a while."
    comment = f'<article class="comment"><div class="comment-content"><p>{body}</p></div></article>'
    comments = f'<div id="comments" class="comments-area">{comment * 9}</div>'
    assert main_blocks(f"<article><p>{body}</p></article>{comments}") == [body]
    assert main_blocks(f"<article><p>{body}</p>{comments}</article>") == [body]


def test_odd_pages(spark):
    word = "word " * 50_000
    rows = [(1, "u", None), (2, None, ""), (3, "u", "plain"), (4, "u", f"<article><p>{word}"), (None, "u", "</p></b><p"),
            (5, "u", "<div>" * 3000 + "<article>deep text" + "</div>" * 9), (5, "u", "<script>never closed")]
    pages = spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, text string")
    found = extract_text(pages).collect()
    texts = {r.page_id: r.text for r in found}
    assert len(found) == len(rows) and all(r.n_chars == len(r.text) for r in found)
    assert (texts[1], texts[2], texts[4]) == ("", "", word.strip())
    assert "deep text" in {r.text for r in found}
    assert extract_text(pages.limit(0)).collect() == []


def test_minimum_cut_beats_every_other_labelling():
    rng = random.Random(2)
    for _ in range(300):
        n = rng.randint(0, 8)
        gains = [rng.uniform(-2, 2) for _ in range(n)]
        edges = [(rng.randrange(n), rng.randrange(n), rng.uniform(0, 2)) for _ in range(2 * n)]

        def value(labels):
            return sum(g for g, kept in zip(gains, labels) if kept) - sum(
                w for i, j, w in edges if labels[i] != labels[j])

        best = max(value(labels) for labels in itertools.product([False, True], repeat=n))
        assert abs(value(best_labels(gains, edges)) - best) < 1e-6
