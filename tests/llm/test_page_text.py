"""Articles come out whole and alone, templates are learned from the pages of a host, matching equals a plain search."""

import html as entities
import re
from functools import cache

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cabflow.llm import page_text as pt
from tests.conftest import data_dir

TREES = st.recursive(st.sampled_from("ab").map(lambda n: (n, ())), lambda inner: st.tuples(st.sampled_from("ab"), st.lists(inner, max_size=3).map(tuple)), max_leaves=7)


def _numbered(tree, numbers):
    number = next(numbers)
    return tree[0], number, tuple(_numbered(c, numbers) for c in tree[1])


@cache
def _largest(a, b):
    """Largest matching by trying to leave out the first child of either side or pair both."""
    if a[0] != b[0]:
        return 0

    def rest(x, y):
        return max(rest(x[1:], y), rest(x, y[1:]), _largest(x[0], y[0]) + rest(x[1:], y[1:])) if x and y else 0

    return 1 + rest(a[1], b[1])


@settings(max_examples=80, deadline=None)
@given(TREES, TREES)
def test_matching_is_the_largest_one(a, b):
    size, pairs = pt.simple_tree_matching(_numbered(a, iter(range(99))), _numbered(b, iter(range(99))))
    assert size == _largest(a, b) == len(pairs) == len({x for x, _ in pairs}) == len({y for _, y in pairs})


def test_markup_around_the_article():
    page = """<!DOCTYPE html><html><head><title>T</title><script>"<p>no</p>"</script></head><body class="has-sidebar"><header>Site</header>
      <nav><a>Home</a></nav><div class="cookie-notice">We use cookies</div><main><header><h1>A &amp; B</h1></header>
      <p>One <b>bold&nbsp; word<br>next<p>Two &lt;3 < 4<ul><li>x<li>y</ul><form>Name <input></form><style>p{}</style><!-- <p>gone -->
      <blockquote>Quote</blockquote><table><tr><td>1<td>2</table><div id="comments"><p>First!</p></div></main>
      <aside>More</aside><div class='ad 300'>Buy</div><footer>&copy;</footer></body></html>"""
    assert pt.main_text(page) == "A & B\nOne bold word next\nTwo <3 < 4\nx\ny\nQuote\n1\n2"
    assert pt.main_text("") == "" and pt.main_text("just text") == "just text" and pt.main_text("<p>a<!-- open") == "a"
    assert pt.main_text("<div>" * 5000 + "deep" + "</div>" * 5000) == "deep"
    assert len(pt.main_text("<p>word<h2>x</h2>" * 40_000)) == 7 * 40_000 - 1


@pytest.mark.parametrize("wrapper", ["elementor-widget-container", "layout sidebar-right", "content-with-ads", "comments-open"])
@pytest.mark.parametrize("tag", ["article", "main", "div"])
def test_wrappers_named_like_parts_around_keep_the_article(wrapper, tag):
    # a page made up for this test
    page = f"""<body><div class="menu"><ul>{"<li><a href='/'>Somewhere else</a>" * 20}</ul></div><div class="{wrapper}"><{tag}><h1>Ferries</h1>
      <p>They cross the bay every hour.<p>Bring a coat.</{tag}><div class="sidebar">Read more</div></div>
      <div id="comments"><article class="comment-body"><p>{"I disagree. " * 20}</article></div></body>"""
    assert pt.main_text(page) == "Ferries\nThey cross the bay every hour.\nBring a coat."


def test_template_slots_are_learned(spark):
    # pages made up for this test: an unmarked line that all pages of a host share, and an article with many copies
    body = lambda article, line: f"<html><body><div><p>{article}</p></div><div class='x'>{line}</div></body></html>"
    rows = [(i, "https://A.example:80/p", body(f"article {min(i, 12)} " * 3, "All about ferries")) for i in range(30)]
    rows += [(100 + i, "https://b.example/", body("the same article", "Short")) for i in range(20)]
    rows += [(200, None, body("no host", "All about ferries")), (201, "https://a.example/q", None), (None, "//", "")]
    pages = spark.createDataFrame([(*r, "z") for r in rows], "page_id long, url string, html string, host string")
    got = {r.page_id: r.text for r in pt.extract_text(pages).collect()}
    assert all(got[i] == " ".join([f"article {min(i, 12)}"] * 3) for i in range(30))
    assert all(got[100 + i] == "the same article\nShort" for i in range(20))
    assert (got[200], got[201], got[None], len(got)) == ("no host\nAll about ferries", "", "", 53)
    assert pt.extract_text(pages.where("false")).count() == 0


def test_every_layout_of_a_host_has_its_template(spark):
    # pages made up for this test: two layouts with unmarked lines, a body class per page, rare layouts and empty pages
    news = lambda i: f"<body class='id-{'abcdefghij'[i % 10]}'><div class='top'>Ferry news</div><div class='text'><p>news {i} {i} {i} {i} {i}</p></div></body>"
    shop = lambda i: f"<body><section><div class='goods'><p>goods {i} {i} {i} {i} {i}</p></div><div class='pay'>Pay by card</div></section></body>"
    rare = lambda i: news(i).replace("</body>", f"<div class='{'abcdefghij'[i % 10]}-box'>box {i}</div></body>")
    rows = [(i, news(i)) for i in range(20)] + [(i, shop(i)) for i in range(20, 40)] + [(i, rare(i)) for i in range(40, 43)] + [(i, "") for i in range(50, 90)]
    pages = spark.createDataFrame([(i, "https://a.example/", h) for i, h in rows], "page_id long, url string, html string")
    got = {r.page_id: r.text for r in pt.extract_text(pages).collect()}
    line = lambda kind, i: " ".join([kind, *[str(i)] * 5])
    assert got == {i: line("news", i) for i in range(20)} | {i: line("goods", i) for i in range(20, 40)} | {
        i: f"{line('news', i)}\nbox {i}" for i in range(40, 43)} | {i: "" for i in range(50, 90)}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_articles_of_the_corpus(spark, scale):
    root = data_dir(scale)
    pages = {r.page_id: r.html for r in spark.read.parquet(f"{root}/pages.parquet").collect()}
    got = pt.page_texts(spark, root).collect()
    assert len(got) == len(pages)
    for r in got:
        article = re.search("<article>(.*)</article>", pages[r.page_id] or "", re.S)
        parts = re.split("</?(?:p|h1)>", re.sub("</?b>", "", article[1])) if article else []
        lines = [" ".join(entities.unescape(re.sub("<[^>]+>", " ", p)).split()) for p in parts]
        assert r.text == "\n".join(x for x in lines if x) and r.n_chars == len(r.text)


def test_left_out_and_unclosed_tags_keep_the_text():
    body = "<article><p>Hello world</p><p>Second</p></article>"  # made-up pages
    for html in (f"<html><head><title>x</title><body>{body}", f"<head><title>x</title><script>'<body>'</script>{body}", f"<title>x</title>{body}",
                 f"<body><div><button>Menu</div>{body}", f"<body><div><select><option>One</div>{body}", f"<body><p>{'<svg class=i />'}</p>{body}",
                 f"<body><div><object data=x>none</div>{body}<svg><path d='M0'/></svg>"):
        assert pt.main_text(html) == "Hello world\nSecond", html
    assert pt.main_text("<p title=don't>One</p><p title='a > b'>Two</p><p title=\"it's\">Three</p>") == "One\nTwo\nThree"
    assert pt.main_text("<p>Press <button><b>OK</b></button> now</p>") == "Press now"
