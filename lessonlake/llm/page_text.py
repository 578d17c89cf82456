"""Main text of web pages by line-block distribution.

A page becomes a list of text lines, one per block element, without the parts that markup
names as boilerplate. The text length summed over a sliding window of lines surges where the
article begins and dives where it ends; everything from the first surge to the last dive is the
article, lists and tables of short lines included. Where the page marks its article, the marked
element is the article, so short paragraphs at its edges stay.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from lessonlake.sources import read_table

WINDOW = 3  # lines per window
SURGE = 120  # characters in a window that belongs to an article, on pages that mark none
FULL_LINE = 40  # characters of a line that can open or close such an article

INVISIBLE = {"script", "style", "noscript", "template", "title", "svg", "annotation", "annotation-xml", "iframe", "object", "canvas",
             "audio", "video", "select", "textarea", "button", "datalist"}
BOILERPLATE = {"nav", "header", "footer", "aside", "form", "dialog", "menu"}
ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "dialog", "alert", "menu", "form"}
ARTICLE = {"article", "main"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins",
          "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt",
          "u", "var", "wbr"}
# Formulas are part of their sentence.
INLINE |= {"math", "semantics", "mi", "mn", "mo", "ms", "mtext", "mrow", "mfrac", "msqrt", "mroot", "mstyle", "mspace", "mpadded",
           "msub", "msup", "msubsup", "munder", "mover", "munderover", "mtable", "mtr", "mtd"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
# Elements that only shape text; what lies in one belongs to the box around it.
SHAPES = HEADINGS | {"p", "ul", "ol", "li", "dl", "dt", "dd", "table", "caption", "thead", "tbody", "tfoot", "tr", "td", "th",
                     "blockquote", "pre", "figure", "figcaption", "address", "details", "summary", "section"}
# Elements that end where the next one of their kind starts.
UNCLOSED = {"p", "li", "dt", "dd", "tr", "td", "th"}
# Whole class names and ids of parts of the page other than its article.
NAMED = re.compile(r"(?:ads?|advert\w*|sponsor(?:ed|s)?|promo(?:tion)?s?|banner|side-?bar|comments?|disqus(?:_thread)?|replies|"
                   r"cookies?|consent|notices?|menu|nav(?:bar|igation)?|breadcrumbs?|share|sharing|social|related|footer|header|"
                   r"popup|modal|newsletter|subscribe|login|masthead|"
                   r"(?:site|page|main|top|global|primary|secondary)[_-](?:nav(?:bar|igation)?|menu|header|footer|sidebar|banner)|"
                   r"ads?[_-](?:slot|unit|box|banner|container|wrapper)|comments?[_-](?:section|list|area|form)|"
                   r"cookies?[_-](?:banner|notice|consent|bar)|(?:social|share|sharing)[_-](?:links|buttons|icons|bar)|"
                   r"related[_-](?:posts|articles|links|stories)|newsletter[_-](?:signup|form|box))", re.IGNORECASE)


class Line(NamedTuple):
    text: str
    marked: bool  # inside an element that marks the article
    heading: str  # tag of the heading, or empty
    links: bool  # mostly links
    within: tuple[int, ...]  # numbers of the open elements, outermost first


class _Lines(HTMLParser):
    """Collects a ``Line`` per block element, and the numbers of elements named as boilerplate."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self.parts: list[str] = []
        self.open: list[tuple[str, int]] = []
        self.boilerplate: set[int] = set()
        self.boxes: set[int] = set()
        self.articles: set[int] = set()
        self.count, self.linked, self.in_link, self.skipped, self.depth = 0, 0, False, "", 0

    def end_line(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            tags = [tag for tag, _ in self.open]
            self.lines.append(Line(text, not ARTICLE.isdisjoint(tags), next((t for t in tags if t in HEADINGS), ""),
                                   2 * self.linked > len(text), tuple(n for _, n in self.open)))
        self.parts.clear()
        self.linked = 0

    def is_boilerplate(self, tag: str, attributes: list[tuple[str, str | None]]) -> bool:
        if tag in BOILERPLATE:
            return not (tag == "header" and any(t in ARTICLE for t, _ in self.open))
        if tag in ("html", "head", "body", "main") or tag in HEADINGS:
            return False
        named = dict(attributes)
        return (named.get("role") or "").lower() in ROLES or any(
            NAMED.fullmatch(name) for key in ("class", "id") for name in (named.get(key) or "").split())

    def handle_starttag(self, tag: str, attributes: list[tuple[str, str | None]]) -> None:
        if self.skipped:
            self.depth += tag == self.skipped
            return
        if tag == "br":
            self.parts.append(" ")
        elif tag not in INLINE and tag not in INVISIBLE:
            self.end_line()
        if tag in VOID:
            return
        boilerplate = tag not in INVISIBLE and self.is_boilerplate(tag, attributes)
        if tag in INVISIBLE or boilerplate and tag in INLINE:
            self.skipped, self.depth = tag, 1
        elif tag in INLINE:
            self.in_link |= tag == "a"
        else:
            if self.open and self.open[-1][0] in UNCLOSED and self.open[-1][0] in (tag, "p"):
                self.open.pop()
            if tag in ARTICLE and not boilerplate:  # boilerplate elements around it were never closed
                self.boilerplate -= {n for t, n in self.open if t in BOILERPLATE}
            self.count += 1
            self.open.append((tag, self.count))
            if boilerplate:
                self.boilerplate.add(self.count)
            if tag == "article":
                self.articles.add(self.count)
            if tag not in SHAPES and tag not in ("html", "head", "body"):
                self.boxes.add(self.count)

    def handle_startendtag(self, tag: str, attributes: list[tuple[str, str | None]]) -> None:
        if tag in VOID:
            self.handle_starttag(tag, attributes)

    def handle_endtag(self, tag: str) -> None:
        if self.skipped:
            self.depth -= tag == self.skipped
            if not self.depth:
                self.skipped = ""
            return
        if tag in INLINE:
            self.in_link &= tag != "a"
            return
        self.end_line()
        at = next((i for i in range(len(self.open) - 1, -1, -1) if self.open[i][0] == tag), None)
        if at is not None:
            del self.open[at:]

    def handle_data(self, data: str) -> None:
        if not self.skipped:
            self.parts.append(data)
            self.linked += len(data.strip()) if self.in_link else 0


def without_boilerplate(lines: list[Line], boilerplate: set[int], articles: set[int]) -> list[Line]:
    """``lines`` outside boilerplate elements; an element that holds the article is none, whatever its name.

    It holds all text marked as article. Where none is marked, it holds all full lines, or the
    main heading and half of their text. An article element named as boilerplate, such as a reader's
    comment, is the article only if it holds half of the marked text.
    """
    marked = [line for line in lines if line.marked]
    article = marked or [line for line in lines if len(line.text) >= FULL_LINE and not line.links]
    total = sum(len(line.text) for line in article)
    held = {n: sum(len(line.text) for line in article if n in line.within) for n in boilerplate}
    titled = {n for line in lines if line.heading == "h1" and not marked for n in line.within}
    named = {n for n in boilerplate if not total or held[n] < total and not (n in titled | articles and 2 * held[n] >= total)}
    return [line for line in lines if named.isdisjoint(line.within)]


def article_lines(lines: list[Line], boxes: set[int]) -> list[str]:
    """The lines from the first surge to the last dive point, with the short lines around them that share their box.

    Lines inside an element that marks the article are all of it.
    """
    if any(line.marked for line in lines):
        return [line.text for line in lines if line.marked]
    lengths = [0 if line.links else len(line.text) for line in lines]
    dense = [i for i in range(len(lines)) if sum(lengths[max(0, i - WINDOW + 1):i + WINDOW]) > SURGE]
    full = [i for i in dense if lengths[i] >= FULL_LINE]
    if not full:  # a page too short to surge
        return [line.text for line in lines if not line.links]
    ends = full + [i for i in dense if lines[i].heading]
    first, last = min(ends), max(ends)

    def box(i: int) -> tuple[int, ...]:
        return tuple(n for n in lines[i].within if n in boxes)

    shared = os.path.commonprefix([box(i) for i in full])

    def belongs(i: int, end: int) -> bool:
        return not lines[i].links and any(box(i)[:len(home)] == home if home else not box(i) for home in (shared, box(end)))

    start, stop = first, last
    while start and belongs(start - 1, first):
        start -= 1
    while stop + 1 < len(lines) and belongs(stop + 1, last):
        stop += 1
    return [line.text for line in lines[start:stop + 1]]


def main_text(html: str) -> str:
    """The article of a page: blocks in page order, joined by an empty line; empty if there is none."""
    parser = _Lines()
    parser.feed(html)
    parser.close()
    parser.end_line()
    return "\n\n".join(article_lines(without_boilerplate(parser.lines, parser.boilerplate, parser.articles), parser.boxes))


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = pa.array([main_text(html.as_py() or "") for html in batch.column("html")], pa.string())
        yield pa.RecordBatch.from_arrays(
            [batch.column("page_id"), batch.column("url"), texts, pc.utf8_length(texts).cast(pa.int64())],
            ["page_id", "url", "text", "n_chars"])


def extract_text(pages: DataFrame) -> DataFrame:
    """Per row of ``pages`` (page_id, url, html): page_id, url, text, n_chars.

    NULL or empty html gives an empty text. Repeated rows each give a row; other columns are ignored.
    """
    return pages.select("page_id", "url", "html").mapInArrow(
        _extract, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every page."""
    return extract_text(read_table(spark, root, "pages"))
