"""Main text of web pages, without the parts a site repeats on its pages.

Every element is hashed with all it contains, and Spark counts on how many
pages of a host each hash occurs. An element that recurs on many pages of its
host is part of the site's template and goes, whatever its tags are called
and wherever it stands, inside the article too. Elements that say what they
are (menus, headers, footers, sidebars, notices, adverts, forms, comments) go
on any page, also on hosts with too few pages to count, unless they are or
hold the article.

A page that marks its article keeps text from there alone. If next to nothing
of the article were left, the site has published the same article on several
pages, and it stays whole.

Pages are read twice: once for the hashes to count, once for their text.
Texts are neither stored in between nor shuffled, unless the recurring
elements of all hosts are too many to send to every executor.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import accumulate, pairwise

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.storage import materialize
from ..sources.tables import table_path
from .markup import Element, Page, block_texts, read_page
from .url_rules import url_host

MIN_PAGES = 3
MIN_SHARE = 0.2
MANY_PAGES = 1_000
MIN_REST = 0.1
#: Recurring elements (8 bytes each) that may be sent to every executor.
BROADCAST_ELEMENTS = 5_000_000

_NOT_CONTENT = set(
    "nav header footer aside form button select dialog menu svg canvas object audio video map head".split()
)
_NOT_CONTENT_WORDS = (
    r"(?:ads?|advert\w*|banner|sponsor\w*|promo\w*|cookies?|consent|gdpr|notices?|alert|popup|modal|newsletter|subscribe|"
    r"sidebar|menu|nav|navbar|navigation|breadcrumbs?|footer|header|masthead|comments?|disqus|repl(?:y|ies)|respond|share|sharing|"
    r"social|related|recommend\w*|widget|toolbar|pagination|pager|contentinfo|complementary|search|skip)"
)
_PLACES = r"(?:site|page|main|top|bottom|primary|secondary|global|area|list|section|box|bar|links|items?|form|block|text)"
#: Whole names only: "site-footer" and "cookie-notice" say what an element is, "has-sidebar" and "comments-open" do not.
_NOT_CONTENT_MARKS = re.compile(
    rf"(?<!\S)(?:{_PLACES}[_-]+)*{_NOT_CONTENT_WORDS}(?:[_-]+(?:{_NOT_CONTENT_WORDS}|{_PLACES}))*(?!\S)"
)
BLOCKS = "array<struct<text:string,inside:array<bigint>>>"


def _is_main(name: str, marks: str) -> bool:
    return name in ("article", "main") or "main" in marks.split() or "articlebody" in marks


def _articles(page: Page) -> list[Element]:
    """The elements marked as article that hold at least half as much text as the largest; a reader's comment is none."""
    size = [0, *accumulate(len(piece.strip()) for piece in page.pieces)]
    marked = [(size[e.last] - size[e.first], e) for e in page.elements if _is_main(e.name, e.marks)]
    largest = max((n for n, _ in marked), default=0)
    return [e for n, e in marked if n and 2 * n >= largest]


def _around(places: list[int], hashed: list[tuple[Element, int]]) -> list[list[int]]:
    """Hashes of the elements around each of the ``places``, which ascend; elements lie within each other or apart."""
    found, around = [], []
    ahead = sorted(hashed, key=lambda x: (-x[0].first, x[0].last))
    for place in places:
        while ahead and ahead[-1][0].first <= place:
            element = ahead.pop()
            while around and around[-1][0].last <= element[0].first:
                around.pop()
            around.append(element)
        while around and around[-1][0].last <= place:
            around.pop()
        found.append([h for _, h in around])
    return found


def _parse(source: str) -> tuple[bool, list[dict], list[int]]:
    """Whether the page marks its article; the article's blocks, or else the page's; and the hashes of all elements."""
    page: Page = read_page(source)
    keep, main = [True] * len(page.pieces), [False] * len(page.pieces)
    articles = _articles(page)
    for e in page.elements:
        unwanted = e.name in _NOT_CONTENT or (e.marks and e.name not in ("html", "body") and _NOT_CONTENT_MARKS.search(e.marks))
        if unwanted and not any(e.first <= a.first and a.last <= e.last for a in articles):
            keep[e.first : e.last] = [False] * (e.last - e.first)
        elif _is_main(e.name, e.marks):
            main[e.first : e.last] = [True] * (e.last - e.first)
    article = any(k and m and p.strip() for k, m, p in zip(keep, main, page.pieces))
    if article:
        keep = [k and m for k, m in zip(keep, main)]
    edges = [True, *(a != b for a, b in pairwise(page.blocks)), True]
    hashed = [
        (e, xxhash.xxh64_intdigest(f"{e.name} {e.marks}\0{' '.join(''.join(page.pieces[e.first : e.last]).split())}") - (1 << 63))
        for e in page.elements
        if e.last > e.first
        and e.name not in ("html", "body")
        and edges[e.first]
        and edges[e.last]  # a link or a bold word within a block says nothing about the block
        and not any(e.first <= a.first and a.last <= e.last for a in articles)
    ]
    texts = block_texts(page, keep)
    blocks = [{"text": text, "inside": inside} for (_, text), inside in zip(texts, _around([i for i, _ in texts], hashed))]
    return article, blocks, sorted({h for _, h in hashed})


def _blocks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for sources in batches:
        parsed = [_parse(source.as_py() or "") for source in sources]
        blocks = pa.array([p[1] for p in parsed], pa.list_(pa.struct([("text", pa.string()), ("inside", pa.list_(pa.int64()))])))
        yield pa.StructArray.from_arrays([pa.array([p[0] for p in parsed], pa.bool_()), blocks], names=["article", "blocks"])


def _elements(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for sources in batches:
        yield pa.array([_parse(source.as_py() or "")[2] for source in sources], pa.list_(pa.int64()))


def _templates(pages: DataFrame, min_pages: int, min_share: float, many_pages: int) -> DataFrame:
    """The elements that recur on each host: (``host``, ``template``), from pages with ``host`` and ``source``.

    A host has few of them: no more than its pages have elements on average, divided by ``min_share``, or one for every
    ``many_pages`` elements on a large host.
    """
    sizes = pages.groupBy("host").agg(F.count(F.lit(1)).alias("pages"))
    elements = F.arrow_udf(_elements, "array<bigint>").asNondeterministic()
    counts = pages.select("host", F.explode(elements("source")).alias("element")).groupBy("host", "element").count()
    enough = F.least(min_share * F.col("pages"), F.lit(many_pages))
    recurring = counts.where(F.col("count") >= min_pages).join(sizes, "host").where(F.col("count") >= enough)
    return recurring.groupBy("host").agg(F.collect_list("element").alias("template"))


def main_text(
    pages: DataFrame,
    url: str = "url",
    source: str = "html",
    into: str = "text",
    min_pages: int = MIN_PAGES,
    min_share: float = MIN_SHARE,
    many_pages: int = MANY_PAGES,
) -> DataFrame:
    """``pages`` with ``into``, the page's main text, in place of ``source``.

    Blocks are in page order, one per line. An element is template
    if it occurs on ``min_pages`` pages of its host or more, and on
    ``min_share`` of them or on ``many_pages``: a notice of one section of a
    large host is template too. A page counts once for each element. Null, empty and text-less pages have an empty
    text. Pages without a URL count as one host. Other columns stay.
    """
    others = [pages[c] for c in pages.columns if c not in (source, into)]
    hosted = pages.select(F.struct(*others).alias("row"), url_host(pages[url]).alias("host"), pages[source].alias("source"))
    templates = materialize(_templates(hosted.select("host", "source"), min_pages, min_share, many_pages))
    if (templates.agg(F.sum(F.size("template"))).first()[0] or 0) <= BROADCAST_ELEMENTS:
        templates = F.broadcast(templates)
    read = F.arrow_udf(_blocks, f"struct<article:boolean,blocks:{BLOCKS}>").asNondeterministic()
    parsed = hosted.join(templates, "host", "left").select("row", "template", read("source").alias("read"))
    # Few of the host's elements are on the page; only those are looked for around each block.
    here = F.array_intersect(F.flatten("read.blocks.inside"), F.coalesce("template", F.array().cast("array<bigint>")))
    joined = parsed.select("row", "read", here.alias("template"))
    content = F.filter("read.blocks", lambda b: ~F.arrays_overlap(b["inside"], "template"))
    whole, rest = (F.array_join(F.transform(b, lambda x: x["text"]), "\n") for b in (F.col("read.blocks"), content))
    republished = F.col("read.article") & (F.length(rest) < MIN_REST * F.length(whole))
    return joined.select("row.*", F.when(republished, whole).otherwise(rest).alias(into))


def page_main_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of each of ``pages`` and its length in characters."""
    pages = spark.read.parquet(table_path(root, "pages")).select("page_id", "url", "html")
    return main_text(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
