"""The main text of web pages, found with the wrapper of each page's host.

One pass infers a wrapper per host from all its pages: every task aligns the
pages it reads, and the partial wrappers of a host are aligned with each other.
A second pass reads each page again and keeps the blocks of its article. What
surrounds the article is known by its elements and their names and, where those
say nothing, by the wrapper: texts that the host repeats on its pages, and parts
that hold little but links.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from advisorylake.llm import wrappers
from advisorylake.llm.common import map_batches, partitions, read, staged
from advisorylake.llm.page_tree import Element, Text, read_page

# Elements that are never part of the article.
ASIDE_TAGS = frozenset("nav footer aside form menu dialog search".split())
# Words in the class, id or role of elements around an article or its notices.
ASIDE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright disqus footer gdpr login masthead menu menubar modal "
    "nav navbar navigation newsletter notice notices notification pager pagination popup promo promotion recommended "
    "related replies respond share sharing sidebar signup social sponsor sponsored subscribe toolbar topbar widget".split()
)
# Elements that hold an article, the most telling first.
ARTICLE_TAGS = ("article", "main")

# A text is the template's if at least this many pages, and this share of them, have it in the same place.
TEMPLATE_PAGES = 8
TEMPLATE_SHARE = 0.8
# A part is a menu if links make up this share of its text on all pages.
MENU_LINKS = 0.8
MENU_TAGS = frozenset("ul ol div section table p".split())

# Wrappers that a task holds before it hands them on.
HELD_HOSTS = 2000


def _infer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (host, html) as one wrapper per host, or a few where a task reads very many hosts."""
    held: dict[str, wrappers.Part] = {}

    def rows() -> pa.RecordBatch:
        texts = [wrappers.dumps(w) for w in held.values()]
        return pa.RecordBatch.from_arrays([pa.array(list(held), pa.string()), pa.array(texts, pa.string())], ["host", "wrapper"])

    for batch in batches:
        for i in range(batch.num_rows):
            host, page = batch.column(0)[i].as_py(), wrappers.expression(read_page(batch.column(1)[i].as_py()))
            held[host] = wrappers.trimmed(wrappers.merge(held[host], page) if host in held else page)
            if len(held) > HELD_HOSTS:
                yield rows()
                held = {}
    yield rows()


def _combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (host, wrapper) sorted by host as one wrapper per host; only one is held at a time."""
    host, whole = None, None

    def row() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([host]), pa.array([wrappers.dumps(whole)])], ["host", "wrapper"])

    for batch in batches:
        for name, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            part = wrappers.loads(text)
            if name == host:
                whole = wrappers.trimmed(wrappers.merge(whole, part))
                continue
            if whole is not None:
                yield row()
            host, whole = name, part
    if whole is not None:
        yield row()


def host_wrappers(pages: DataFrame) -> DataFrame:
    """host and wrapper (see ``wrappers.loads``) for every host of ``pages`` (host, html)."""
    schema = "host string, wrapper string"
    partial = map_batches(pages.select("host", "html"), _infer, schema)
    together = partial.repartition(partitions(pages.sparkSession), "host").sortWithinPartitions("host", "wrapper")
    return map_batches(together, _combine, schema)


def set_apart(element: Element, in_article: bool) -> bool:
    """Whether an element's tag or names say that it isn't part of the article."""
    if element.hidden or element.tag in ASIDE_TAGS:
        return True
    if element.tag == "header" or "header" in element.words:
        # An article's own header holds its title.
        return not in_article or bool(element.words & ASIDE_WORDS)
    return bool(element.words & ASIDE_WORDS)


def length(element: Element) -> int:
    """Characters of text inside an element."""
    return sum(len(k.text) if isinstance(k, Text) else length(k) for k in element.kids)


def articles(element: Element, tag: str, named_apart: bool = False) -> list[tuple[Element, bool]]:
    """The outermost elements of ``tag``, and whether names around each say that it is something else.

    Such names are often wrong for the frame of a whole page (``with-sidebar``),
    and right for comments or teasers that are articles too.
    """
    found = []
    for kid in element.kids:
        if isinstance(kid, Element) and not kid.hidden and kid.tag not in ASIDE_TAGS:
            apart = named_apart or bool(kid.words & ASIDE_WORDS)
            found += [(kid, apart)] if kid.tag == tag else articles(kid, tag, apart)
    return found


def article_regions(page: Element) -> list[Element]:
    """The elements that the page marks as its article; none if it marks nothing, or only small parts beside it."""
    for tag in ARTICLE_TAGS:
        found = articles(page, tag)
        sure = [element for element, apart in found if not apart]
        if sure or 2 * sum(length(element) for element, _ in found) > length(page):
            return sure or [element for element, _ in found]
    return []


def kept_texts(page: Element, wrapper: wrappers.Part | None) -> list[str]:
    """The blocks of a page's main text in order."""
    chosen = {id(region) for region in article_regions(page)}
    pages = wrapper.pages if wrapper else 0
    blocks: list[tuple[str, bool]] = []

    def visit(element: Element, part: wrappers.Part | None, inside: bool) -> None:
        for kid, place in zip(element.kids, wrappers.places(part, element.kids)):
            if isinstance(kid, Text):
                if inside:
                    shared = place.texts.get(wrappers.text_digest(kid.text), 0) if place and pages >= TEMPLATE_PAGES else 0
                    blocks.append((kid.text, shared >= TEMPLATE_SHARE * pages > 0))
            elif id(kid) in chosen:
                visit(kid, place, True)
            elif not inside:
                visit(kid, place, False)
            elif not set_apart(kid, bool(chosen)) and (chosen or not _is_menu(kid, place)):
                visit(kid, place, True)

    visit(page, wrapper, not chosen)
    repeated = sum(len(text) for text, template in blocks if template)
    if 2 * repeated > sum(len(text) for text, _ in blocks):
        # The host's pages are copies of each other, so what they share is no template.
        return [text for text, _ in blocks]
    return [text for text, template in blocks if not template]


def _is_menu(element: Element, place: wrappers.Part | None) -> bool:
    return element.tag in MENU_TAGS and place is not None and place.linked > MENU_LINKS * place.chars


@lru_cache(maxsize=256)
def _loaded(wrapper: str) -> wrappers.Part:
    return wrappers.loads(wrapper)


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = []
        for i in range(batch.num_rows):
            html, wrapper = batch.column(2)[i].as_py(), batch.column(3)[i].as_py()
            texts.append("\n".join(kept_texts(read_page(html), _loaded(wrapper) if wrapper else None)))
        yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(texts, pa.string())], ["page_id", "url", "text"])


def main_texts(pages: DataFrame) -> DataFrame:
    """The main text of every page: page_id, url, text, n_chars (code points).

    ``pages`` has page_id, url and html; other columns are ignored, and every row
    gives one row. The text is the page's article with references decoded, white
    space inside a block as one space and blocks joined by newlines, headings
    included. It is empty where the html is null, empty or without an article.
    Pages whose url is null or names no host share one wrapper. Repeated pages
    count as pages of their host.
    """
    html = F.coalesce("html", F.lit("")).alias("html")
    host = F.lower(F.coalesce(F.try_parse_url("url", F.lit("HOST")), F.lit(""))).alias("host")
    rows = pages.select(F.col("page_id").cast("long"), "url", html, host)
    found = staged(host_wrappers(rows), "wrappers")
    # Few wrappers are broadcast by their size; for many, a host with very many pages is split while joining.
    joined = rows.join(found, "host", "left").select("page_id", "url", "html", "wrapper")
    return map_batches(joined, _extract, "page_id long, url string, text string").withColumn(
        "n_chars", F.char_length("text").cast("long")
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of all crawled pages, as documents for a corpus."""
    return main_texts(read(spark, data_dir, "pages"))
