"""Visible text of web pages, laid out roughly as a browser would."""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logvista.llm.common import per_batch, table

#: Elements without content.
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements that are never shown.
UNSEEN = frozenset("audio canvas datalist head iframe noscript object script style template title video".split())
#: Elements that start and end on a line of their own; those in SPACED have an empty line around them.
BLOCKS = frozenset("""address article aside body blockquote center dd details dialog div dl dt fieldset figcaption
    figure footer form h1 h2 h3 h4 h5 h6 header hgroup html legend li main menu nav ol optgroup option p pre search
    section summary table tbody tfoot thead tr ul""".split())
SPACED = frozenset("blockquote dl fieldset figure h1 h2 h3 h4 h5 h6 ol p pre table ul".split())
#: A start tag ends open elements of these names, up to the nearest of the boundaries.
IMPLIED_ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "option": ({"option"}, {"select"}), "optgroup": ({"option", "optgroup"}, {"select"}),
    "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
    "tr": ({"tr"}, {"table"}),
    **{t: ({"thead", "tbody", "tfoot", "caption", "colgroup"}, {"table"}) for t in ("thead", "tbody", "tfoot")},
    "body": ({"head"}, {"html"}),
}
#: Blocks end an open paragraph, unless it lies outside one of these.
PARAGRAPH_SCOPE = frozenset("td th caption button table html".split())
#: End tags don't reach past the cell or table they stand in.
CELL_SCOPE = frozenset("td th table".split())
NOT_DISPLAYED = re.compile(r"display\s*:\s*none", re.I)
VISIBILITY = re.compile(r"visibility\s*:\s*(hidden|collapse|visible)", re.I)
SPACE = re.compile(r"[ \t\n\f\r]+")


@dataclass(slots=True)
class Element:
    tag: str
    shown: bool = True
    visible: bool = True
    number: int = 1
    span: int = 1
    children: list[Element | str] = field(default_factory=list)


def _number(value: str | None, default: int, most: int) -> int:
    return min(int(value), most) if value and value.isascii() and value.isdigit() and len(value) < 10 else default


class TreeBuilder(HTMLParser):
    """Builds elements from tags, adding the end tags that authors may leave out."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Element("html")
        self.open = [self.root]
        self.count = {"html": 1}

    def _close_to(self, depth: int) -> None:
        for element in self.open[depth:]:
            self.count[element.tag] -= 1
        del self.open[depth:]

    def _end(self, tags: set[str] | frozenset[str], scope: set[str] | frozenset[str]) -> None:
        """Close the outermost of the given elements that is open within the scope."""
        if not any(self.count.get(t) for t in tags):
            return
        found = None
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth].tag in tags:
                found = depth
            if self.open[depth].tag in scope:
                break
        if found:
            self._close_to(found)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        given = dict(reversed(attrs))
        if tag in ("html", "body") and self.count.get(tag):
            return
        if tag in IMPLIED_ENDS:
            self._end(*IMPLIED_ENDS[tag])
        if tag in BLOCKS:
            self._end({"p"}, PARAGRAPH_SCOPE)
            if self.count.get("head") and tag != "html":
                self._end({"head"}, {"html"})
        style = given.get("style") or ""
        shown = not (tag in UNSEEN or "hidden" in given or NOT_DISPLAYED.search(style)
                     or tag == "dialog" and "open" not in given)
        parent = self.open[-1]
        if parent.tag == "details" and tag != "summary" and parent.number == 0:
            shown = False
        said = VISIBILITY.search(style)
        element = Element(tag, shown, said[1].lower() == "visible" if said else parent.visible,
                          _number(given.get("start"), 1, 10**9), max(1, _number(given.get("colspan"), 1, 1000)))
        if tag == "details":
            element.number = int("open" in given)
        parent.children.append(element)
        if tag not in VOID:
            self.open.append(element)
            self.count[tag] = self.count.get(tag, 0) + 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag in VOID or tag in ("html", "body") or not self.count.get(tag):
            return
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth].tag == tag:
                return self._close_to(depth)
            if self.open[depth].tag in CELL_SCOPE and tag not in ("table", "tr", "tbody", "thead", "tfoot"):
                return None

    def handle_data(self, data: str) -> None:
        parent = self.open[-1]
        if not (parent.tag == "details" and parent.number == 0):
            parent.children.append(data)


class Page:
    """Lines of text, with white space collapsed and empty lines between blocks."""

    def __init__(self):
        self.lines: list[str] = []
        self.now: list[str] = []
        self.mark, self.indent, self.gap, self.space = "", "", False, False

    def write(self, text: str) -> None:
        for i, part in enumerate(SPACE.split(text)):
            self.space |= i > 0
            if part:
                if not self.now and self.gap and self.lines:
                    self.lines.append("")
                self.now.append(" " + part if self.space and self.now else part)
                self.space = self.gap = False

    def verbatim(self, text: str) -> None:
        for i, line in enumerate(text.split("\n")):
            if i:
                self.end_line(keep=True)
            if line:
                if not self.now and self.gap and self.lines:
                    self.lines.append("")
                self.now.append(line)
                self.gap = False

    def end_line(self, gap: bool = False, keep: bool = False) -> None:
        """End the line if it has text (with ``keep``, also if it has none)."""
        if self.now or keep:
            line = "".join(self.now)
            self.lines.append(self.indent + self.mark + line if line else "")
            self.mark = " " * len(self.mark)
            self.now = []
        self.gap |= gap
        self.space = False

    def text(self) -> str:
        self.end_line()
        return "\n".join(self.lines).strip("\n")


def aligned(rows: list[list[tuple[str, int]]]) -> list[str]:
    """Rows of cells (text, columns spanned) as lines whose columns start at the same places."""
    widths: dict[int, int] = {}
    for row in rows:
        at = 0
        for text, span in row:
            if span == 1:
                widths[at] = max(widths.get(at, 0), *(len(x) for x in text.split("\n")))
            at += span
    lines = []
    for row in rows:
        cells, at = [], 0
        for text, span in row:
            cells.append((text.split("\n"), sum(widths.get(i, 0) for i in range(at, at + span)) + 2 * (span - 1)))
            at += span
        for i in range(max((len(c) for c, _ in cells), default=0)):
            lines.append("  ".join((c[i] if i < len(c) else "").ljust(w) for c, w in cells).rstrip())
    return lines


def page_text(html: str | None) -> str | None:
    """All visible text of a page.

    Blocks stand on lines of their own and paragraphs, headings, lists and tables
    have empty lines around them. List items carry a dash or their number, nested
    lists are indented, and the cells of a table column start at the same place.
    Scripts, styles, the head and whatever is styled or marked as hidden are left
    out. Null stays null; a page without visible text gives an empty string.
    """
    if html is None:
        return None
    builder = TreeBuilder()
    builder.feed(html)
    builder.close()
    pages, rows, lists = [Page()], [], []
    todo: list[tuple[Element | str, Element, bool]] = [(builder.root, builder.root, False)]
    pre = 0
    while todo:
        node, parent, leaving = todo.pop()
        page = pages[-1]
        if isinstance(node, str):
            if parent.visible:
                page.verbatim(node) if pre else page.write(node)
            continue
        tag = node.tag
        if not node.shown:
            continue
        if not leaving:
            todo.append((node, parent, True))
            todo.extend((child, node, False) for child in reversed(node.children))
            if tag == "br":
                page.end_line(keep=True)
            elif tag == "table":
                page.end_line(gap=True)
                rows.append([])
            elif tag in ("td", "th") and rows:
                if not rows[-1]:
                    rows[-1].append([])
                pages.append(Page())
            elif tag == "tr" and rows:
                rows[-1].append([])
            elif tag in BLOCKS:
                page.end_line(gap=tag in SPACED and not (lists and tag in ("ul", "ol")))
                if tag in ("ul", "ol", "menu"):
                    lists.append((tag, node.number, page.indent))
                    page.indent = "  " * (len(lists) - 1)
                    page.mark = ""
                elif tag == "li":
                    kind, number, outer = lists[-1] if lists else ("ul", 1, "")
                    page.mark = f"{number}. " if kind == "ol" else "- "
                    if lists:
                        lists[-1] = (kind, number + 1, outer)
                elif tag == "pre":
                    pre += 1
            continue
        if tag in ("td", "th") and rows:
            pages.pop()
            rows[-1][-1].append((page.text(), node.span))
        elif tag == "table":
            for line in aligned(rows.pop()):
                page.verbatim(line)
                page.end_line()
            page.end_line(gap=True)
        elif tag in BLOCKS and tag != "tr":
            page.end_line(gap=tag in SPACED and not (len(lists) > 1 and tag in ("ul", "ol")))
            if tag in ("ul", "ol", "menu"):
                page.indent = lists.pop()[2]
            if tag in ("li", "ul", "ol", "menu"):
                page.mark = ""
            elif tag == "pre":
                pre -= 1
    return pages[0].text()


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and ``text`` (see ``page_text``) of every page, one row for each input row."""
    def step(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = [page_text(h) for h in batch.column("html").to_pylist()]
        return pa.record_batch([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())],
                               ["page_id", "url", "text"])

    return (pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"))
            .mapInArrow(per_batch(step), "page_id long, url string, text string"))


def extract_text_job(spark: SparkSession, folder: str) -> DataFrame:
    """Visible text of all ``pages``."""
    return extract_text(table(spark, folder, "pages"))
