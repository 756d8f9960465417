"""Main text of web pages by text density.

Every element gets a density: its characters outside links for each of its
tags.  The element whose children have the largest sum of densities holds the
article.  Elements beside the path from it to the page's body join it when they
are at least as dense as the thinnest element of that path.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from quayline.sources.tables import read_table

# Markup of one page: comments, elements whose content is no text, tags with
# quoted attributes, and what is left of broken tags.
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|title|textarea|noscript|template|svg|iframe|select|button)(?=[\s/>])[^>]*+>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<more>(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>"
    r"|<[a-z/!?][^>]*+(?:>|\Z)", re.IGNORECASE | re.DOTALL)

_INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark q s "
              "samp small span strike strong sub sup time tt u var wbr".split())
_VOID = set("area base br col embed hr img input link meta param source track wbr".split())
_BOILERPLATE = set("nav footer aside form menu dialog head".split())
_NAMES = re.compile(
    r"""(?:class|id|role)\s*=\s*["']?[^"'>]*?(?<![a-z])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent"""
    r"""|notices?|disclaimer|side-?bar|menu|nav(?:bar|igation)?|breadcrumbs?|comments?|comment-?list|repl(?:y|ies)"""
    r"""|disqus|footer|masthead|site-?header|share|sharing|social|related|recommended|newsletter|subscribe|popup|modal"""
    r"""|search|complementary|contentinfo)(?![a-z])|(?:^|\s)hidden(?=[\s=/]|$)|aria-hidden\s*=\s*["']?true"""
    r"""|display\s*:\s*none""", re.IGNORECASE)
# An open element of the first kind ends where one of the second kind begins.
_ENDS = {"p": None, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "tbody"},
         "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "option": {"option"}}


class _Element:
    __slots__ = ("tag", "parent", "skip", "chars", "link_chars", "tags", "densities")

    def __init__(self, tag: str, parent: int, skip: bool):
        self.tag, self.parent, self.skip = tag, parent, skip
        self.chars = self.link_chars = 0
        self.tags = 1
        self.densities = 0.0

    def density(self) -> float:
        return (self.chars - self.link_chars) / self.tags


def _read(html: str) -> tuple[list[_Element], list[tuple[int, str]]]:
    """The block elements of a page and its blocks of text with their elements."""
    elements = [_Element("", -1, False)]
    blocks: list[tuple[int, str]] = []
    now, at, link, held = 0, 0, False, []

    def text(piece: str) -> None:
        if piece and not elements[now].skip:
            held.append(piece)
            size = len(piece) - piece.count(" ")
            elements[now].chars += size
            elements[now].link_chars += size * link

    def flush() -> None:
        if held:
            if block := " ".join(unescape("".join(held)).split()):
                blocks.append((now, block))
                elements[now].densities += len(block)
            held.clear()

    for mark in _MARKUP.finditer(html):
        text(html[at:mark.start()])
        at = mark.end()
        tag = (mark["tag"] or "").lower()
        if not tag:
            continue
        boilerplate = not mark["end"] and (
            tag in _BOILERPLATE or bool(mark["more"].strip()) and bool(_NAMES.search(mark["more"]))
            and tag not in ("html", "body", "article", "main"))
        if tag in _INLINE or tag in _VOID:
            if tag == "a":
                link = not mark["end"]
            elif tag == "br":
                text(" ")
            if not boilerplate or tag in _VOID:
                elements[now].tags += not mark["end"]
                if mark["end"] and elements[now].tag == tag:  # an inline element that was skipped
                    flush()
                    now = elements[now].parent
                if tag == "hr":
                    flush()
                continue
        flush()
        link = link and tag in _INLINE
        if mark["end"]:
            up = now
            while up > 0 and elements[up].tag != tag:
                up = elements[up].parent
            now = elements[up].parent if up > 0 else now
            continue
        while now and (ends := _ENDS.get(elements[now].tag, ())) != () and (ends is None or tag in ends):
            now = elements[now].parent
        if tag == "header":  # the page's header, not an article's
            up = now
            while up and elements[up].tag not in ("article", "main"):
                up = elements[up].parent
            boilerplate |= not up
        elements.append(_Element(tag, now, elements[now].skip or boilerplate))
        now = len(elements) - 1
    text(html[at:])
    flush()
    return elements, blocks


def main_text(html: str | None) -> str:
    """The article of a page: its blocks in page order, parted by empty lines.

    Character references are decoded and white space inside a block becomes one
    space.  Menus, headers, footers, sidebars, notices, adverts, forms, scripts,
    styles and comments are left out.  No html gives an empty text.
    """
    elements, blocks = _read(html or "")
    for i in range(len(elements) - 1, 0, -1):  # children come after their parents
        child, parent = elements[i], elements[elements[i].parent]
        if not child.skip:
            parent.chars += child.chars
            parent.link_chars += child.link_chars
            parent.tags += child.tags
            parent.densities += child.density()
    best = max(range(len(elements)), key=lambda i: (elements[i].densities, i))
    path, article = [best], None
    while path[-1] > 0:
        if elements[path[-1]].tag in ("article", "main"):
            article = path[-1]
        path.append(elements[path[-1]].parent)
    inner = [i for i in path if elements[i].tag not in ("", "html", "body")]
    least = min((elements[i].density() for i in inner), default=0)
    chosen = [False] * len(elements)
    for i, element in enumerate(elements):
        beside = article is None and element.parent in path and i not in path and element.density() >= least
        chosen[i] = not element.skip and (i == (best if article is None else article) or beside
                                          or element.parent >= 0 and chosen[element.parent])
    return "\n\n".join(block for i, block in blocks if chosen[i])


def _page_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(0, len(batch), 256):  # a few pages at a time bound the memory
            part = batch.slice(row, 256)
            texts = [main_text(html.as_py()) for html in part.column(2)]
            yield pa.RecordBatch.from_arrays(
                [part.column(0), part.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                names=["page_id", "url", "text", "n_chars"])


def page_texts(pages: DataFrame) -> DataFrame:
    """Extract the main text of every page.

    ``pages`` needs ``page_id``, ``url`` and ``html``; other columns are
    ignored.  Returns a row per input row: ``page_id``, ``url``, ``text`` (empty
    if there is none; null html counts as empty) and ``n_chars``, its code
    points.  An empty table gives no rows.
    """
    return pages.select("page_id", "url", "html") \
        .mapInArrow(_page_rows, f"page_id {dict(pages.dtypes)['page_id']}, url string, text string, n_chars long")


def article_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of all pages."""
    return page_texts(read_table(spark, tables_dir, "pages"))
