"""Address rules, page texts and vector search on small rows."""

from __future__ import annotations

import math
import random
import time

from pyspark.sql import functions as F

from plantpulse.llm import bloom, main_text, url_filter, vector_search

RULES = [("org", "/", "allow"), ("bad.org", "/", "block"), ("bad.org", "/ok", "allow"), ("x.com", "", "block")]


def test_longest_rule_wins(spark):
    urls = {
        "http://a.org/x": ("a.org", "/x", "org/", "allow"),
        "http://A.BAD.org/?q": ("a.bad.org", "/", "bad.org/", "block"),
        "s://bad.org/okay#t": ("bad.org", "/okay", "bad.org/ok", "allow"),
        "http://notbad.org": ("notbad.org", "", None, "allow"),
        "http://x.com?z=/": ("x.com", "", "x.com", "block"),
        "http://xx.com/": ("xx.com", "/", None, "allow"),
        "http://spam.net:80/a": ("spam.net:80", "/a", None, "block"),
        "http://spam.net/a?utm=1": ("spam.net", "/a", None, "allow"),
        "http://view.net/?id=1": ("view.net", "/", None, "block"),
        "http://view.net/?id=2": ("view.net", "/", None, "allow"),
        "http://spam.net/a/b": ("spam.net", "/a/b", None, "allow"),
        "no address": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(u, 1) for u in [*urls, "http://a.org/x"]], "url string, rule int")
    blocked = spark.createDataFrame([("https://SPAM.net/a#x",), ("http://view.net/?id=1",), (None,), ("junk",)], "url string")
    judged = url_filter.judge_urls(pages, spark.createDataFrame(RULES, "host string, path string, verdict string"), blocked).collect()
    assert len(judged) == len(urls) + 1
    assert {r.url: (r.host, r.path, r.rule, r.verdict) for r in judged} == urls


def test_long_lists_let_few_misses_through(spark):
    entries = spark.range(1_000_000).select(F.concat(F.lit("host"), F.col("id").cast("string")).alias("entry"))
    listed = bloom.BloomFilter(entries)
    hits = spark.range(100_000).select(*[F.size(listed.possible(F.array(F.concat(F.lit(p), F.col("id").cast("string"))))).alias(p) for p in ("host", "miss")])
    assert tuple(hits.agg(F.sum("host"), F.sum("miss") < 2000).first()) == (100_000, True)


PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body class="home"><header>Site</header><nav><a>Menu</a></nav>
<div class="cookie-notice">We use cookies</div><div class="ad">Buy<article><h1>Head&amp;line %d</h1><p>First <b>bold</b>word &lt;x&gt;
 text %d<br>more<p>Second<script>var t="</p>";</script><form>Mail <input></form><aside>Side</aside></article>
<section id="comments"><article><p>Me too</p></article></section><footer>(c)</footer>"""


def test_article_text():
    blocks = main_text.page_blocks(PAGE % (1, 1))
    assert [t for _, t in blocks] == ["Head&line 1", "First boldword <x> text 1 more", "Second"]
    assert [t for _, t in main_text.page_blocks("<div id=menu>x</div><div>Plain &eacute;</div> tail")] == ["Plain é", "tail"]
    assert main_text.page_blocks(None) == main_text.page_blocks("<p>") == []


def test_teasers_do_not_replace_the_main_text():
    for box in ("<aside>%s</aside>", "<nav>%s</nav>", "<div class=related>%s</div>"):
        page = "<div><p>Main text of the page</p></div>" + box % "<article><h2>Teaser</h2></article>"
        assert [t for _, t in main_text.page_blocks(page)] == ["Main text of the page"]
    page = "<p>Before</p><article><p>Inside</p></article>"
    assert [t for _, t in main_text.page_blocks(page)] == ["Before", "Inside"]


def test_frames_named_after_their_layout_keep_their_text():
    for frame in ("class='content has-sidebar'", "id=main-content class=no-sidebar", "class='sidebar-left page'"):
        page = f"<div {frame}><p>The whole text of this page</p><div class=share>Send</div></div>"
        assert [t for _, t in main_text.page_blocks(page)] == ["The whole text of this page"]
    page = "<article>Short</article><div class=related>A long list of what else there is to read</div>"
    assert [t for _, t in main_text.page_blocks(page)] == ["Short"]


def test_branches_that_repeat_on_a_site_are_cut(spark):
    page = "<div class=k>Same on all pages</div><div class=t>Text %d</div>"
    rows = [(i, "http://a.org/", page % i, "old") for i in range(8)] + [(8, "http://b.org/", page % 1, "old"), (9, None, None, "old")]
    rows += [(10 + i, "http://c.org/", page % 5, "old") for i in range(9)]  # copies of one page say nothing
    found = {r.page_id: r.text for r in main_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string, text string")).collect()}
    assert found[3] == "Text 3" and found[8] == "Same on all pages Text 1" and found[9] == "" and found[12] == "Same on all pages Text 5"


def test_small_sites_lose_their_notices_too(spark):
    page = "<div class=k>Same on all pages</div><div class=t>Text %d</div>"
    rows = spark.createDataFrame([(i, f"http://{n}.org/", page % i) for n in (1, 3, 5) for i in range(n)], "page_id long, url string, html string")
    found = {(r.url, r.page_id): r.text for r in main_text.extract_main_text(rows).collect()}
    assert found["http://1.org/", 0] == "Same on all pages Text 0"
    assert [found[f"http://{n}.org/", 2] for n in (3, 5)] == ["Text 2"] * 2


def test_deep_pages_keep_their_branches_apart(spark):
    deep = "<div>" * 60 + "<div class=k>Same on all pages</div><div class=t>Text %d</div>"
    rows = spark.createDataFrame([(i, "http://a.org/", deep % i) for i in range(6)], "page_id long, url string, html string")
    assert {r.page_id: r.text for r in main_text.extract_main_text(rows).collect()} == {i: f"Text {i}" for i in range(6)}


def test_a_hundred_thousand_nested_elements():
    for start, end in (("<div class=ad>x", ""), ("<div class=k>", "</b>"), ("<span class=k>y", "</i>")):
        began = time.monotonic()
        assert main_text.page_blocks(start * 100_000 + "z" + end * 100_000)
        assert time.monotonic() - began < 60


def test_menus_and_adverts_without_telling_names(spark):
    page = (
        "<div class=a1><ul><li>Home</li><li>About us</li><li>Contact</li></ul></div><div class=b2><p>Buy one of %d</p></div>"
        "<div class=c3><h1>Title %d</h1><p>First %d</p><p>Second %d</p></div><div class=d4>All rights reserved</div>"
    )
    rows = spark.createDataFrame([(i, "http://a.org/", page % (i % 2, i, i, i)) for i in range(12)], "page_id long, url string, html string")
    assert {r.page_id: r.text for r in main_text.extract_main_text(rows).collect()} == {i: f"Title {i} First {i} Second {i}" for i in range(12)}


def test_versions_of_one_article_do_not_condemn_a_site(spark):
    def page(story: str, edit: int) -> str:
        return "".join(f"<p>{story} {k if k != edit else f'edited {edit}'}</p>" for k in range(10)) + "<div>Notice</div>"

    pages = [page("Story", k) for k in range(5)] + [page("Other", 10)]
    rows = spark.createDataFrame([(i, "http://a.org/", p) for i, p in enumerate(pages)], "page_id long, url string, html string")
    found = {r.page_id: r.text for r in main_text.extract_main_text(rows).collect()}
    assert found[5] == " ".join(f"Other {k}" for k in range(10))
    assert found[0] == " ".join(["Story edited 0"] + [f"Story {k}" for k in range(1, 10)])


def test_search_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "CANDIDATES", 30)
    monkeypatch.setattr(vector_search, "QUERIES", 5)
    draw = random.Random(4)
    rows = [(i % 90, [draw.choice([0.0, 0.0, 0.5, -0.3, 1.2]) for _ in range(6)]) for i in range(120)]
    odd = [(None, [1.0] * 6), (200, None), (201, [1.0, None]), (202, [math.nan] * 6), (203, [math.inf] * 6), (205, [2.0])]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>").repartition(3)
    found = sorted(tuple(r) for r in vector_search.nearest(df, F.col("vec_id") % 10 == 0, 7, 64).collect())
    whole = [(i, [math.floor(64 * x) for x in df_row]) for i, df_row in ((r.vec_id, r.embedding) for r in df.collect()) if i in range(90) or i == 205]
    want = []
    for n, (i, q) in enumerate(whole):
        if i % 10 == 0:
            best = sorted((-sum(a * b for a, b in zip(q, x)), j) for m, (j, x) in enumerate(whole) if m != n)[:7]
            want += [(i, k + 1, j, -s) for k, (s, j) in enumerate(best)]
    assert found == sorted(want)
    assert vector_search.nearest(df.limit(0), F.lit(True), 3, 64).count() == 0


def test_large_components(spark):
    values = [2.0**40, -(2.0**45), 3.0, 2.0**62, 1e300, -1e300, 0.5]
    rows = [(i, [values[i % 7], values[i * 3 % 7], 1.0]) for i in range(40)]
    found = vector_search.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") < 7, 5, 64).collect()
    most = 2**63 - 1

    def held(x):
        return max(-most, min(most, x))

    whole = [[held(math.floor(64 * x)) for x in v] for _, v in rows]
    want = []
    for i in range(7):
        best = sorted((-held(sum(a * b for a, b in zip(whole[i], v))), j) for j, v in enumerate(whole) if j != i)[:5]
        want += [(i, k + 1, j, -s) for k, (s, j) in enumerate(best)]
    assert sorted(map(tuple, found)) == want
