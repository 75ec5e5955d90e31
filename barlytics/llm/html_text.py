"""Visible text of web pages, laid out as a reader sees it.

A page's tags are put into a tree of open elements, closing what HTML leaves
implied (``<li>`` ends the item before it, a block ends an open paragraph).
Blocks stand on lines of their own, paragraphs apart by an empty line, list
items get a bullet or number, and table cells line up in columns. Scripts,
the head and elements hidden by attribute or inline style give no text.
"""

from __future__ import annotations

import html
import re
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# A quote opens a value only where a value begins; elsewhere in a tag it is a character like others.
ATTRIBUTE = r"""(?:=[^\s/>=]*+|[^\s/>=]++)(?:\s*+=\s*+(?:"[^"]*+(?:"|\Z)|'[^']*+(?:'|\Z)|[^\s>"'][^\s>]*+)?+)?+"""
TAG = re.compile(rf"<!--.*?(?:-->|\Z)|<[!?][^>]*+(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[\s/]++|{ATTRIBUTE})*+)(?:>|\Z)", re.DOTALL)
HIDING = re.compile(r"""(?:^|[\s"'])hidden(?=[\s=/]|$)(?!\s*=\s*["']?until-found)|style\s*=\s*(["'])[^"']*?(?:display\s*:\s*none|visibility\s*:\s*hidden)""", re.IGNORECASE)
OPEN = re.compile(r"""(?:^|[\s"'/])open(?=[\s=/]|$)""", re.IGNORECASE)
SPAN = re.compile(r"""colspan\s*=\s*["']?(\d{1,4})""", re.IGNORECASE)
# Table lines up to this length widen their column.
WIDEST_ALIGNED = 40
# What a cell can span in HTML.
MOST_COLUMNS = 1000
START_NUMBER = re.compile(r"""start\s*=\s*["']?(-?\d{1,9})""", re.IGNORECASE)
SPACES = re.compile(r"[ \t\r\n\f]+")

VOID = set("area base br col embed hr img input link meta source track wbr".split())
# Elements whose content is never shown, and among them those without markup inside.
UNSEEN = set("head title script style template noscript iframe object audio video canvas datalist".split())
RAW = set("script style title iframe textarea".split())
# What may stand in the head; anything else ends it.
HEAD_CONTENT = set("head base basefont bgsound link meta title noscript noframes style script template".split())
PARAGRAPHS = set("p h1 h2 h3 h4 h5 h6 blockquote pre table ul ol dl figure".split())
BLOCKS = PARAGRAPHS | set("address article aside body details dialog dd div dt fieldset figcaption footer form header hr html legend li main nav option search section summary tr caption center".split())
# What a start tag ends if it is still open, looking no further out than the second set.
ROWS, CELLS, GROUPS = {"tr"}, {"td", "th"}, {"thead", "tbody", "tfoot", "caption"}
ENDS = {
    "li": ({"li"}, {"ul", "ol", "table"}),
    "dt": ({"dt", "dd"}, {"dl", "table"}),
    "dd": ({"dt", "dd"}, {"dl", "table"}),
    "option": ({"option"}, {"select", "table"}),
    "td": (CELLS, {"table"}),
    "th": (CELLS, {"table"}),
    "tr": (ROWS | CELLS | {"caption"}, {"table"}),
    "thead": (ROWS | CELLS | GROUPS, {"table"}),
    "tbody": (ROWS | CELLS | GROUPS, {"table"}),
    "tfoot": (ROWS | CELLS | GROUPS, {"table"}),
    "body": ({"head"}, {"table"}),
} | {tag: ({"p"}, {"td", "th", "table", "caption", "button"}) for tag in BLOCKS - {"li", "dt", "dd", "option", "tr", "caption", "body", "html"}}


FOLDED = "folded"


class Flow:
    """Text being laid out: pieces, and the line breaks and spaces due before the next one."""

    def __init__(self):
        self.pieces, self.breaks, self.space, self.indent, self.marker = [], 0, False, 0, ""

    def end_line(self, breaks: int = 1) -> None:
        self.breaks, self.space = max(self.breaks, breaks), False

    def add(self, text: str, kept: bool = False) -> None:
        """Add text with its white space collapsed, or kept as it is."""
        shown = text if kept else SPACES.sub(" ", text)
        if not kept:
            self.space |= shown[:1] == " "
            shown, trailing = shown.strip(" "), shown[-1:] == " "
        if not shown:
            return
        if self.breaks or not self.pieces:
            self.pieces.append("\n" * self.breaks * bool(self.pieces) + " " * (self.indent - len(self.marker)) + self.marker)
            self.breaks, self.marker = 0, ""
        elif self.space:
            self.pieces.append(" ")
        self.pieces.append(shown)
        self.space = not kept and trailing

    def text(self) -> str:
        return "".join(self.pieces).strip("\n")


def lay_out_table(rows: list[list[tuple[str, int]]]) -> str:
    """Cells, each with the number of columns that it spans, in columns two spaces apart.

    Lines over WIDEST_ALIGNED characters don't widen their column. The cell after
    one that is too wide for its columns goes on the next line, in its own column.
    """
    widths: dict[int, int] = {}
    placed = []
    for row in rows:
        at, cells = 0, []
        for cell, span in row:
            cells.append((at, at + span, cell.split("\n")))
            at += span
        placed.append(cells)
    # Narrow cells first, so that wide ones know what room they have.
    for a, b, lines in sorted((cell for cells in placed for cell in cells), key=lambda c: c[1] - c[0]):
        room = sum(widths.get(k, 0) + 2 for k in range(a, b - 1))
        widths[b - 1] = max([widths.get(b - 1, 0), *(len(line) - room for line in lines if len(line) <= WIDEST_ALIGNED)])
    begins = list(accumulate((widths.get(k, 0) + 2 for k in range(max(widths, default=0) + 1)), initial=0))
    out = []
    for cells in placed:
        for i in range(max((len(lines) for _, _, lines in cells), default=0)):
            line = ""
            for a, _, lines in cells:
                if i < len(lines) and lines[i]:
                    if line and len(line) + 2 > begins[a]:
                        out.append(line)
                        line = ""
                    line = line.ljust(begins[a]) + lines[i]
            out.append(line.rstrip())
    return "\n".join(line for line in out if line)


class Page:
    """One pass over a page: the open elements, and the text they have given so far."""

    def __init__(self):
        # Open elements as (tag, hidden), the flows of open cells, the rows of open tables, the counters of open lists.
        self.open, self.flows, self.tables, self.lists = [("", False)], [Flow()], [], []
        self.spans: list[int] = []
        self.count: dict[str, int] = {}

    def close(self, tags: set[str], within: set[str]) -> None:
        """Close the innermost open element among ``tags``, and all inside it."""
        if not any(self.count.get(t) for t in tags):
            return
        for k in range(len(self.open) - 1, 0, -1):
            if self.open[k][0] in tags:
                while len(self.open) > k:
                    self.end(*self.open.pop())
                if tags & CELLS and len(tags) > 2:
                    self.close(tags, within)
                return
            if self.open[k][0] in within:
                return

    def end_head(self) -> None:
        """Close the head if it is the innermost open element."""
        if self.open[-1][0] == "head":
            self.close({"head"}, set())

    def start(self, tag: str, attributes: str) -> None:
        if tag not in HEAD_CONTENT:
            self.end_head()
        if tag in ENDS:
            self.close(*ENDS[tag])
        # Of details that are not open, only the summary shows.
        hidden = self.open[-1][1] and not (self.open[-1][1] == FOLDED and tag == "summary")
        hidden = hidden or tag in UNSEEN or tag == "dialog" and not OPEN.search(attributes) or ("hidden" in attributes.lower() or "none" in attributes.lower()) and bool(HIDING.search(attributes))
        if tag == "details" and not hidden and not OPEN.search(attributes):
            hidden = FOLDED
        flow = self.flows[-1]
        if not hidden:
            if tag == "br":
                flow.breaks, flow.space = flow.breaks + 1 if flow.breaks < 2 else 2, False
            elif tag in BLOCKS:
                flow.end_line(2 if tag in PARAGRAPHS and not (self.lists and tag in ("ul", "ol")) else 1)
        if tag in VOID:
            return
        self.open.append((tag, hidden))
        self.count[tag] = self.count.get(tag, 0) + 1
        if hidden:
            return
        if tag in ("ul", "ol"):
            first = START_NUMBER.search(attributes)
            self.lists.append((int(first[1]) if first else 1) if tag == "ol" else None)
            flow.indent += 2 if tag == "ul" else 3
        elif tag == "li":
            number = self.lists[-1] if self.lists else None
            flow.marker = "- " if number is None else f"{number}. "
            if number is not None:
                self.lists[-1] += 1
        elif tag == "table":
            self.tables.append([])
        elif self.tables and tag == "tr":
            self.tables[-1].append([])
        elif self.tables and tag in CELLS:
            self.flows.append(Flow())
            span = SPAN.search(attributes)
            self.spans.append(min(max(int(span[1]), 1), MOST_COLUMNS) if span else 1)

    def end(self, tag: str, hidden: bool) -> None:
        self.count[tag] -= 1
        if hidden:
            return
        if tag in CELLS and self.tables:
            cell = self.flows.pop().text()
            if not self.tables[-1]:
                self.tables[-1].append([])
            self.tables[-1][-1].append((cell, self.spans.pop()))
        elif tag == "table":
            flow, shown = self.flows[-1], lay_out_table(self.tables.pop())
            flow.end_line(2)
            flow.add(shown, kept=True)
        elif tag in ("ul", "ol"):
            self.lists.pop()
            self.flows[-1].indent -= 2 if tag == "ul" else 3
        if tag in BLOCKS:
            self.flows[-1].end_line(2 if tag in PARAGRAPHS and not self.lists else 1)

    def text(self, raw: str) -> None:
        if raw.strip(" \t\r\n\f"):
            self.end_head()
        if raw and not self.open[-1][1]:
            self.flows[-1].add(html.unescape(raw) if "&" in raw else raw, kept=bool(self.count.get("pre")))


def visible_text(source: str) -> str:
    """The text that a reader of the page sees."""
    page, at = Page(), 0
    while found := TAG.search(source, at):
        page.text(source[at : found.start()])
        at, tag = found.end(), (found[2] or "").lower()
        if found[1]:
            if tag == "br":
                page.start("br", "")
            elif page.count.get(tag):
                page.close({tag}, set() if tag in ENDS or tag == "table" else CELLS | {"table"})
        elif tag:
            page.start(tag, found[3])
            if tag in RAW:
                stop = re.compile(f"</{tag}(?=[\\s/>])", re.IGNORECASE).search(source, at)
                page.text(source[at : stop.start() if stop else len(source)])
                at = stop.start() if stop else len(source)
    page.text(source[at:])
    while len(page.open) > 1:
        page.end(*page.open.pop())
    return page.flows[0].text()


def extract_text(source: Column) -> Column:
    """Visible text of each page; null and empty pages give an empty text."""

    def texts(pages: pa.Array) -> pa.Array:
        return pa.array([visible_text(page.as_py() or "") for page in pages], type=pa.string())

    return F.arrow_udf(texts, "string")(source)
