"""The main text of web pages, by the distribution of text over their lines.

Markup is stripped to one line per block.  Lines of menus, forms, notices and
the like are blank, and linked text does not count.  Text lengths are summed over
a sliding window of lines: the sum surges where the article begins and dives where
it ends.  What stands between is the article, or a part of it where adverts or
links interrupt it.

Time and memory grow with the length of a page, however it is malformed.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame

ATTRIBUTES = r"""(?:[^<>"']++|"[^"]*+"|'[^']*+')*+"""
#: Comments, elements whose content is no markup, and tags with quoted attributes.  A tag that
#: meets another before it closes is text, so that no page is searched to its end time and again.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    rf"|<(?P<raw>script|style|noscript|template|textarea|iframe|svg|title)\b{ATTRIBUTES}>.*?(?:</(?P=raw)\s*>|\Z)"
    rf"|<(?P<close>/?)(?P<tag>[a-z][^\s/<>]*)(?P<attributes>{ATTRIBUTES})>"
    r"|<[!?][^<>]*>",
    re.DOTALL | re.IGNORECASE,
)
HINTS = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
HIDDEN = re.compile(r"""\bhidden\b(?!\s*=\s*["']?until)|aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.IGNORECASE)
NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+|\d+")

#: Elements that break lines.
BLOCKS = set(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th "
    "thead tr ul".split()
)
#: Elements that never hold article text.
BESIDE = set("aside button datalist dialog footer form head header input menu nav object select".split())
#: Words in a class, id or role that mark what stands beside an article.
BESIDE_NAMES = set(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "disqus footer header login masthead menu modal nav navbar navigation newsletter notice notification pagination pager "
    "popup promo promoted related replies reply respond search share sharing sidebar signup social sponsor sponsored "
    "subscribe toolbar widget".split()
)
#: Elements that group lines; those of the first kind mark an article and weigh more.
ARTICLES = {"article", "main"}
BOXES = ARTICLES | {"div", "section", "td"}
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: A tag that closes an open paragraph, and pairs in which an element ends the one before.
ENDS_ITSELF = set("li dt dd tr td th option p".split())
WINDOW = 3
#: Boxes nested deeper than this count as the one around them.
DEEPEST_BOX = 200


class Lines(NamedTuple):
    """The lines of a page, how much of each counts, and the box that each stands in.

    Boxes are numbered as they open, 0 is the page, and ``parents`` has the one around each.
    ``articles`` has the nearest article element around or at each box, 0 if there is none.
    """

    texts: list[str]
    counts: list[int]
    boxes: list[int]
    parents: list[int]
    articles: list[int]


def lines_of(page: str) -> Lines:
    """The lines of a page.

    Text in an article element counts twice, and its links a little.  A part that stands
    beside the article leaves one blank line, or none inside an article element.
    """
    lines = Lines([], [], [], [0], [0])
    boxes = [0]  # the open boxes
    text: list[str] = []
    plain = 0  # characters of the open line outside links
    open_tags: list[str] = []
    n_open: Counter[str] = Counter()
    beside = 0  # depth at which the part beside the article began; 0: none
    links = articles = 0

    def add_line(line: str, count: int) -> None:
        lines.texts.append(line)
        lines.counts.append(count)
        lines.boxes.append(boxes[-1])

    def end_line() -> None:
        nonlocal plain
        line = " ".join(html.unescape("".join(text)).split())
        if line:
            add_line(line, max(2 * plain, 1) if articles else plain)
        text.clear()
        plain = 0

    def add(part: str) -> None:
        nonlocal plain
        if part and not beside:
            text.append(part)
            if not links:
                plain += len(part.strip())

    def leave() -> str:
        """Close the innermost open element."""
        nonlocal beside, links, articles
        tag = open_tags.pop()
        n_open[tag] -= 1
        if beside:
            if len(open_tags) < beside:
                beside = 0
        else:
            links -= tag == "a"
            articles -= tag in ARTICLES
            if tag in BOXES:
                boxes.pop()
        return tag

    at = 0
    for found in MARKUP.finditer(page):
        add(page[at : found.start()])
        at = found.end()
        tag = (found["tag"] or "").lower()
        if not tag:
            continue
        if tag == "br":
            add(" ")
        if tag in BLOCKS and not beside:
            end_line()
        if found["close"]:
            while n_open[tag] and leave() != tag:
                pass
            continue
        if tag in ENDS_ITSELF and open_tags and open_tags[-1] == tag:
            leave()
        if tag in VOID or found["attributes"].endswith("/"):
            continue
        open_tags.append(tag)
        n_open[tag] += 1
        if beside:
            continue
        if _stands_beside(tag, found["attributes"], articles > 0):
            end_line()
            beside = len(open_tags)
            if not articles:
                add_line("", 0)
        else:
            links += tag == "a"
            articles += tag in ARTICLES
            if tag in BOXES:
                if len(boxes) < DEEPEST_BOX:
                    lines.parents.append(boxes[-1])
                    lines.articles.append(len(lines.articles) if tag in ARTICLES else lines.articles[boxes[-1]])
                    boxes.append(len(lines.parents) - 1)
                else:
                    boxes.append(boxes[-1])
    add(page[at:])
    end_line()
    return lines


def main_text(page: str | None, window: int = WINDOW) -> str:
    """The article of a page: its blocks in order, joined by line ends; empty if there is none.

    Character references are decoded and white space within a block becomes one
    space.  The span of lines with most text is the article; others are kept if
    they continue it.
    """
    lines = lines_of(page or "")
    spans = surges(lines.counts, [lines.articles[box] for box in lines.boxes], window)
    if len(spans) > 1:
        spans = _continued(spans, lines)
    return "\n".join(line for start, end in spans for line in lines.texts[start:end] if line)


def surges(counts: list[int], articles: list[int], window: int) -> list[tuple[int, int]]:
    """Spans of lines between a surge and the next dive.

    The text of each line and the ``window`` before it is summed.  The sum surges at a line
    that lifts it from nothing, and dives at the last line before it is nothing again.
    It also starts anew where an article element begins or ends.
    """
    spans = []
    start = last = None
    held = 0
    for i, count in enumerate(counts):
        held += count - (counts[i - window - 1] if i > window else 0)
        if not count:
            continue
        if start is not None and (held == count or articles[i] != articles[last]):
            spans.append((start, last + 1))
            start = None
        start, last = (i if start is None else start), i
    if start is not None:
        spans.append((start, last + 1))
    return spans


def _continued(spans: list[tuple[int, int]], lines: Lines) -> list[tuple[int, int]]:
    """The largest span and those that belong to the same text.

    These stand in the same box, or in an article element around it, or hold
    the text of two of its lines in lines half as long at least.  On a page
    without boxes, lines half as long are enough.
    """
    parents, counts = lines.parents, lines.counts
    n_lines = [0] * len(parents)
    for count, box in zip(counts, lines.boxes):
        n_lines[box] += count > 0
    for box in range(len(parents) - 1, 0, -1):
        n_lines[parents[box]] += n_lines[box]

    def held(span: tuple[int, int]) -> tuple[int, float, set[int]]:
        """The text of a span, that of its average line, and the boxes that hold most of it."""
        sizes: Counter[int] = Counter()
        for i in range(*span):
            sizes[lines.boxes[i]] += counts[i]
        # Boxes pass their text on to the one around them, the innermost first.
        waiting = [-box for box in sizes]
        heapify(waiting)
        while waiting[0]:
            box = -heappop(waiting)
            if parents[box] not in sizes:
                heappush(waiting, -parents[box])
            sizes[parents[box]] += sizes[box]
        most = {
            box for box, size in sizes.items()
            if 2 * size > sizes[0] and (n_lines[box] > 1 or not box or lines.articles[box] == box)
        }
        return sizes[0], sizes[0] / sum(1 for count in counts[slice(*span)] if count), most

    found = [held(span) for span in spans]
    best = max(found, key=lambda f: f[0])
    best_line, best_boxes = best[1:]
    kept = []
    for span, of_span in zip(spans, found):
        size, line, boxes = of_span
        box = max(boxes)
        same = box == max(best_boxes)
        around = box in best_boxes and lines.articles[box] == box
        dense = 2 * line >= best_line
        if of_span is best or (box and (same or around)) or (dense and (same or size >= 2 * best_line)):
            kept.append(span)
    return kept


def _stands_beside(tag: str, attributes: str, in_article: bool) -> bool:
    if tag in BESIDE and not (tag == "header" and in_article):
        return True
    if tag in ("html", "body", "main") or not attributes:
        return False
    if HIDDEN.search(attributes):
        return True
    names = " ".join(filter(None, (n for found in HINTS.findall(attributes) for n in found)))
    return any(part.lower() in BESIDE_NAMES for part in NAME_PARTS.findall(names))


def extract_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """``pages`` without ``html_col``, with the main text in ``text``.

    A null page has an empty text.  Every row of ``pages`` is returned; a column
    of it that is called ``text`` already is replaced.
    """
    kept = [c for c in pages.columns if c not in (html_col, "text")]
    rows = pages.select(*(pages[c] for c in kept), pages[html_col].alias("text"))

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(text=[main_text(page) for page in batch["text"]])

    return rows.mapInPandas(extract, rows.schema)
