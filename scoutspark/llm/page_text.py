"""The main text of web pages, from how text is spread over their lines.

Markup is stripped so that every block of text becomes one line, and elements
that stand apart leave empty lines between them.  The text lengths of
neighbouring lines are summed over a sliding window.  Where the sums surge the
main text begins, where they dive to nothing it ends, and what stands between
is kept.
"""

from __future__ import annotations

import html
import re
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from scoutspark.llm.common import read_table

WINDOW = 2  #: lines whose text lengths are summed
#: A stretch of lines is main text if its largest sum reaches this share of the page's largest.
SURGE = 0.15

#: Elements whose content is no markup and never text; without an end they run to the page's end.
HIDDEN = ("script", "style", "noscript", "iframe")
#: Elements that are no part of the main text.
ASIDE = frozenset((
    "nav", "footer", "aside", "form", "menu", "title", "dialog", "button", "select", "textarea", "label", "template",
    "svg", "math", "object", "canvas",
))
#: First or last parts of class names, ids and roles that tell the same.
ASIDE_NAMES = frozenset((
    "ad", "ads", "advert", "adverts", "advertisement", "advertising", "alert", "banner", "breadcrumb", "breadcrumbs",
    "comment", "comments", "complementary", "consent", "contentinfo", "cookie", "cookies", "disqus", "footer", "form",
    "gdpr", "login", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice", "notices", "pagination",
    "popup", "promo", "promotion", "related", "replies", "respond", "search", "share", "sharing", "sidebar", "social",
    "sponsor", "sponsored", "subscribe", "toolbar", "widget",
))
#: Names of page headers, which an article may have of its own.
HEADER_NAMES = frozenset(("header", "masthead", "site-header"))
#: Parts that turn such a name into a remark about the page, as in ``has-sidebar``.
REMARKS = frozenset(("has", "with", "no", "without"))
#: Elements that hold the main text where a page has them.
MAIN = frozenset(("article", "main"))
#: Elements that flow within a line of text.
INLINE = frozenset((
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "br", "button", "cite", "code", "data", "del", "dfn", "em", "font",
    "i", "img", "input", "ins", "kbd", "label", "mark", "option", "q", "rp", "rt", "ruby", "s", "samp", "select", "small",
    "span", "strike", "strong", "sub", "sup", "svg", "time", "tt", "u", "var", "wbr",
))
#: Elements without an end tag.
EMPTY = frozenset((
    "area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr",
))
#: Elements that hold one block of text each; all other blocks stand apart from what is around them.
TEXT_BLOCKS = frozenset((
    "p", "h1", "h2", "h3", "h4", "h5", "h6", "li", "dt", "dd", "td", "th", "tr", "pre", "figcaption", "caption", "hr",
))

#: Comments, hidden elements with their content, tags and declarations.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    rf"|<(?P<hidden>{'|'.join(HIDDEN)})\b[^<>]*>.*?(?:</(?P=hidden)\s*>|\Z)"
    r"""|<(?P<end>/?)(?P<tag>[a-z][^\s/<>]*+)(?P<rest>(?:[^<>"']++|"[^"<]*+"|'[^'<]*+'|["'])*+)>"""
    r"|<[!?][^<>]*>",
    re.IGNORECASE | re.DOTALL,
)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)


class Line(NamedTuple):
    text: str
    length: int  #: characters that count, which links outside main text don't
    main: bool  #: stands in an element that holds main text


class Element(NamedTuple):
    tag: str = ""
    aside: bool = False
    main: bool = False
    link: bool = False


def set_aside(tag: str, attributes: str, in_main: bool) -> bool:
    """Whether an element is a menu, footer, notice, advert, comment or the like."""
    if tag in ASIDE or (tag == "header" and not in_main):
        return True
    if tag in ("html", "body", "main") or not attributes:
        return False
    for values in NAMES.findall(attributes):
        for name in "".join(values).lower().split():
            if name in HEADER_NAMES and not in_main:
                return True
            parts = re.split("[-_]+", name)
            if not {parts[0], parts[-1]}.isdisjoint(ASIDE_NAMES) and REMARKS.isdisjoint(parts):
                return True
    return False


def page_lines(page: str) -> list[Line]:
    """The page's blocks of text, and an empty line at each edge of an element that stands apart."""
    lines: list[Line] = []
    words: list[str] = []
    linked = 0
    opened = [Element()]

    def add(text: str) -> None:
        nonlocal linked
        if text and not opened[-1].aside:
            words.append(text)
            linked += len(text) * opened[-1].link

    def end_line() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(words)).split())
        if text:
            lines.append(Line(text, len(text) if opened[-1].main else max(len(text) - linked, 0), opened[-1].main))
        words.clear()
        linked = 0

    place = 0
    for mark in MARKUP.finditer(page):
        add(page[place : mark.start()])
        place = mark.end()
        tag = (mark["tag"] or "").lower()
        if tag == "br":
            add("\n")
        if not tag or tag in EMPTY and tag in INLINE:
            continue
        before = opened[-1]
        if tag not in INLINE:
            end_line()
            if tag not in TEXT_BLOCKS and not before.main:
                lines.append(Line("", 0, False))
        if mark["end"]:
            # An end tag also closes what was left open inside its element.
            depth = next((i for i in range(len(opened) - 1, 0, -1) if opened[i].tag == tag), len(opened))
            del opened[depth:]
        elif tag not in EMPTY:
            if tag not in INLINE:
                while opened[-1].tag in INLINE or opened[-1].tag == "p" or (opened[-1].tag == tag and tag in TEXT_BLOCKS):
                    opened.pop()
            around = opened[-1]
            aside = around.aside or set_aside(tag, mark["rest"], around.main)
            main = not aside and (around.main or tag in MAIN)
            opened.append(Element(tag, aside, main, tag == "a" or (around.link and tag in INLINE)))
        if before.main and not opened[-1].main and not opened[-1].aside:
            lines.extend([Line("", 0, False)] * WINDOW)
    add(page[place:])
    end_line()
    return lines


def main_text(page: str) -> str:
    """The blocks of the page's main text, one per line (empty if there is none)."""
    lines = page_lines(page)
    if any(line.main and line.text for line in lines):
        lines = [line if line.main else Line("", 0, False) for line in lines]
    lengths = [line.length for line in lines] + [0] * WINDOW
    sums = [sum(lengths[i : i + WINDOW]) for i in range(len(lines))]
    surge = SURGE * max(sums, default=0)
    if not surge:
        return ""
    stretches, start = [], None
    for place, total in enumerate([*sums, 0]):
        if total and start is None:
            start = place
        elif not total and start is not None:
            if max(sums[start:place]) >= surge:
                stretches.append((start, place))
            start = None
    first, last = stretches[0][0], stretches[-1][1]
    return "\n".join(line.text for line in lines[first:last] if line.text)


@F.pandas_udf(StringType())
def main_texts(pages: pd.Series) -> pd.Series:
    return pages.map(main_text)


def with_main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, main ``text`` and its length ``n_chars`` of every page.

    Character references are decoded, white space inside a block becomes one
    space, and blocks are joined in page order by line feeds.  Null or empty
    pages, and those without any text, have empty text.  Repeated rows stay,
    other columns are left out, and an empty table gives no rows.  A page is
    read whole; its task holds a few copies of it in memory.
    """
    found = pages.select("page_id", "url", main_texts(F.coalesce(F.col("html").cast("string"), F.lit(""))).alias("text"))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of all pages of a folder."""
    return with_main_text(read_table(spark, folder, "pages"))
