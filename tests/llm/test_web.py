"""URL rules, page text and archive derivatives on small hand-made pages."""

from __future__ import annotations

import gzip

from pyspark.sql import functions as F

from shoplens.llm import page_text
from shoplens.llm.markup import plain_text, read_page
from shoplens.llm.page_text import main_text
from shoplens.llm.url_rules import RULES, judge_urls
from shoplens.llm.warc_derivatives import derivative_records, sha1


def _judge(host, path, rules):
    fits = [(len(h + p), h + p, v) for h, p, v in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return max(fits)[1:] if fits else (None, "allow")


def test_url_verdicts_equal_a_walk_over_all_rules(spark):
    hosts = ["example.net", "A.Example.NET", "badexample.net", "net", "x.org", "example.com", "m.example.com", "", "a..net"]
    urls = [f"{s}://{h}{p}" for s in ("http", "x://y") for h in hosts for p in ("", "/", "/en/", "/en", "/fr/x?y", "/de/#z", "?/en/", "/a://net/")]
    urls += [None, "", "no scheme", "http:/one", "http://example.net/en/\nx"]
    rules = [*RULES, ("example.net", "/en/", "allow"), ("com", "/d", "allow"), (None, "/", "block")]
    pages = spark.createDataFrame([(i, u, "old") for i, u in enumerate(urls)], "id int, url string, rule string")
    found = judge_urls(pages, spark.createDataFrame(rules, "host string, path string, verdict string")).collect()
    assert len(found) == len(urls)
    for r in found:
        rest = (r.url or "").partition("://")[2]
        cut = min([rest.find(c) for c in "/?#" if c in rest] or [len(rest)])
        host, path = rest[:cut].lower(), rest[cut:].split("?")[0].split("#")[0]
        assert (r.host, r.path) == (host, path)
        assert (r.rule, r.verdict) == _judge(host, path, [x for x in rules if x[0]])


PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body class="has-sidebar"><nav><ul><li>Menu</ul></nav>
<div class="cookie-notice">We use cookies</div><main><article class="post"><h1>Title &amp; more</h1><header>By me</header>
<p>One   <b>bold</b><br>line&nbsp;here<p>Two<script>var t="</p>";</script><ul><li>a<li>b &lt;i&gt;</ul><aside>Aside</aside>
<form>Name</form><div id="comments"><article><p>Reader says</article></div></article></main><!-- <p>no --><footer>Foot</footer></body>"""


def test_article_text_without_its_surroundings(spark):
    pages = spark.createDataFrame([(1, "http://a.net/1", PAGE), (2, None, None), (3, "x", "just text"), (4, "x", "<p")], "page_id int, url string, html string")
    found = {r.page_id: r.text for r in main_text(pages).collect()}
    assert found == {1: "Title & more\nOne bold line here\nTwo\na\nb <i>", 2: "", 3: "just text", 4: "<p"}


def test_parts_that_recur_on_a_host_go(spark):
    body = "<div><p>Follow our channel</p></div><div><p>Story {0}</p><p>{0} ends</p></div>"
    rows = [(i, f"http://a.net/{i}", body.format(i)) for i in range(5)] + [(9, "http://b.net/", body.format(9))]
    found = {r.page_id: r.text for r in main_text(spark.createDataFrame(rows, "page_id int, url string, html string")).collect()}
    assert found == {i: f"Story {i}\n{i} ends" for i in range(5)} | {9: "Follow our channel\nStory 9\n9 ends"}


def test_a_notice_on_many_pages_of_a_large_host_goes(spark):
    rows = [(i, f"http://a.net/{i}", f"<p>Story {i}</p>" + "<div>Section notice</div>" * (i < 6)) for i in range(60)]
    found = main_text(spark.createDataFrame(rows, "page_id int, url string, html string"), many_pages=5).collect()
    assert {r.page_id: r.text for r in found} == {i: f"Story {i}" for i in range(60)}


def test_recurring_parts_of_marked_articles_go_but_republished_articles_stay(spark):
    body = "<main><div class='x1'><p>Read our guide</p></div><article><p><b>Note</b> on story {0}</p><p>{0} ends</p><p>Follow us</p></article></main>"
    same = "<main><p>The same long story on every page</p></main>"
    rows = [(i, f"http://a.net/{i}", body.format(i)) for i in range(5)] + [(i, f"http://b.net/{i}", same) for i in range(5, 9)]
    found = {r.page_id: r.text for r in main_text(spark.createDataFrame(rows, "page_id int, url string, html string")).collect()}
    assert found == {i: f"Note on story {i}\n{i} ends" for i in range(5)} | {i: "The same long story on every page" for i in range(5, 9)}


def test_results_are_the_same_when_templates_are_too_many_to_broadcast(spark, monkeypatch):
    rows = [(i, f"http://{i % 3}.net/{i}" if i % 4 else None, f"<div><i>Follow us</i></div><p>Story {i}</p>") for i in range(40)]
    pages = spark.createDataFrame(rows + [(None, None, None)], "page_id int, url string, html string")
    sent = main_text(pages)
    monkeypatch.setattr(page_text, "BROADCAST_ELEMENTS", -1)
    shuffled = main_text(pages)
    assert sorted(map(str, sent.collect())) == sorted(map(str, shuffled.collect()))
    assert {r.text for r in sent.collect()} == {f"Story {i}" for i in range(40)} | {""}


def test_elements_around_blocks_equal_a_test_of_every_pair():
    source = "<div>a<p>b<div><ul><li>c<li>d</ul>e</div></div><section></section>f" * 3 + "<div>" * 20 + "g" + "</div>" * 9 + "h"
    page = read_page(source)
    hashed = [(e, n) for n, e in enumerate(page.elements) if e.last > e.first]
    places = range(len(page.pieces))
    for place, found in zip(places, page_text._around(list(places), hashed)):
        assert sorted(found) == sorted(n for e, n in hashed if e.first <= place < e.last)


def test_class_names_do_not_delete_the_article(spark):
    sources = [
        '<div class="layout has-sidebar"><p>Story</p><div class="sidebar">Links</div></div>',
        '<div class="widget"><article class="post comments-open comments"><p>Story</p></article></div>',
        '<form><main class="search"><p>Story</p><div class="cookie-notice">Cookies</div></main></form>',
    ]
    pages = spark.createDataFrame([(i, f"http://{i}.net/", s) for i, s in enumerate(sources)], "page_id int, url string, html string")
    assert {r.page_id: r.text for r in main_text(pages).collect()} == {0: "Story", 1: "Story", 2: "Story"}


def _response(number, body, headers="Content-Type: text/html", kind="response"):
    """A made-up archived response."""
    message = f"HTTP/1.1 200 OK\r\n{headers}\r\n\r\n".encode() + body
    head = f"WARC/1.1\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <urn:x:{number}>\r\nWARC-Target-URI: http://a/{number}\r\nContent-Length: {len(message)}\r\n\r\n"
    return head.encode() + message + b"\r\n\r\n"


def test_derivatives_link_back_and_can_be_read_again(spark):
    zipped = gzip.compress("<p>Ünzip".encode())
    records = [
        _response(1, "<p>Hé &amp; co<p>two".encode()), _response(2, zipped, "Content-Type: text/html\r\nContent-Encoding: gzip"),
        _response(3, b"\x89PNG", "Content-Type: image/png"), _response(4, b"x", kind="request"), _response(5, b"long body")[:-12],
        _response(6, b"5\r\nhello\r\n0\r\n\r\n", "Content-Type: text/plain\r\nTransfer-Encoding: chunked"), _response(7, b"bad", "Content-Type: text/html\r\nContent-Encoding: gzip"), b"junk", None,
    ]
    frame = spark.createDataFrame(list(enumerate(records, 1)), "n int, record binary")
    found = derivative_records(frame, keep=["n"]).collect()
    texts = {r.n: r.content for r in found if r.record_type == "conversion"}
    assert texts == {1: "Hé & co\ntwo", 2: "Ünzip", 6: "hello"}
    assert {r.n for r in found if r.problem} == {4, 5, 7, 8, 9}
    for r in found:
        if r.record_type:
            head, _, block = bytes(r.record).partition(b"\r\n\r\n")
            assert r.refers_to == f"<urn:x:{r.n}>" and f"WARC-Refers-To: {r.refers_to}".encode() in head
            assert block[:-4].decode() == r.content and sha1(block[:-4]) == r.block_digest
    assert {r.n: r.source_digest for r in found if r.n == 3} == {3: sha1(b"\x89PNG")}
    assert derivative_records(frame.where(F.lit(False))).count() == 0


def test_odd_markup_is_read_as_text():
    assert plain_text("a < b &copy; <p class='x>y'>c</P><script>never</scrip") == "a < b ©\nc"
