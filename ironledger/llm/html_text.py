"""Visible text of web pages, laid out as a reader sees it.

A tree builder closes elements whose end tag is implied and leaves out what is
never shown. The tree is then written as text: blocks on lines of their own,
paragraphs and headings apart, lists with marks and indents, tables with aligned
columns, preformatted text as it stands.
"""

from __future__ import annotations

import html
import re
import unicodedata
from collections.abc import Iterable
from itertools import accumulate, pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ironledger.session import ship_functions

_NAMES = str.split

VOID = frozenset(_NAMES("area base br col embed hr img input link meta param source track wbr"))
RAW = frozenset(_NAMES("script style textarea title xmp iframe noembed noframes"))
HIDDEN = frozenset(_NAMES(
    "head title script style template noscript iframe noembed noframes object canvas audio video datalist"))
# What drawings and formulas hold besides what they show.
UNDRAWN = frozenset(_NAMES("desc metadata defs symbol annotation annotation-xml"))
PREFORMATTED = frozenset(_NAMES("pre textarea"))
# Blocks with an empty line around them, and blocks that only start a new line.
SPACED = frozenset(_NAMES("p h1 h2 h3 h4 h5 h6 blockquote pre ul ol dl table figure hr"))
BLOCKS = SPACED | frozenset(_NAMES(
    "address article aside body dd details dialog div dt fieldset figcaption footer form header html legend li main nav "
    "section summary caption tr center menu"))
# What a start tag closes when it is open, and the elements that stop the search for it.
_ROW_GROUPS = frozenset(_NAMES("thead tbody tfoot"))
TABLE_PARTS = _ROW_GROUPS | frozenset(_NAMES("table tr"))
CELLS = frozenset(_NAMES("table td th"))
CLOSES = {
    "li": (frozenset(["li"]), frozenset(_NAMES("ul ol menu"))),
    **dict.fromkeys(("dt", "dd"), (frozenset(["dt", "dd"]), frozenset(["dl"]))),
    **dict.fromkeys(("td", "th"), (frozenset(["td", "th"]), frozenset(_NAMES("tr table")))),
    "tr": (frozenset(["tr"]), frozenset(["table"])),
    **dict.fromkeys(_ROW_GROUPS, (_ROW_GROUPS, frozenset(["table"]))),
    **dict.fromkeys(("option", "optgroup"), (frozenset(["option"]), frozenset(_NAMES("select datalist optgroup")))),
    "body": (frozenset(["head"]), frozenset(["body"])),
    **dict.fromkeys(BLOCKS - frozenset(_NAMES("li dt dd tr body html")),
                    (frozenset(["p"]), frozenset(_NAMES("td th table button body article section div li blockquote")))),
}

# A comment, a declaration, a tag with its attributes, or text. Only after "=" do quotes hold a ">".
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>?"
    r"|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]|=\s*+(?:\"[^\"]*+\"|'[^']*+'|(?=[^\"'\s])))*+)>"
    r"|([^<]+|<(?!/?[a-zA-Z]))", re.DOTALL)
ATTRIBUTE = re.compile(r"([^\s/=][^\s/=]*+)(?:\s*+=\s*+(?:\"([^\"]*)\"|'([^']*)'|(\S+)))?")
UNSEEN = re.compile(r"(?:^|;)\s*(?:display\s*:\s*none|visibility\s*:\s*hidden)", re.IGNORECASE)


class Element:
    """An element with its children, which are elements and strings."""

    __slots__ = ("name", "attributes", "children", "drawn")

    def __init__(self, name: str, attributes: str = "", parent: Element | None = None):
        self.name, self.children = name, []
        self.attributes: dict[str, str] = {}
        for key, *values in ATTRIBUTE.findall(attributes) if attributes else ():
            self.attributes.setdefault(key.lower(), html.unescape("".join(values)))
        # Whether it belongs to a drawing or a formula.
        self.drawn = name in ("svg", "math") or parent is not None and parent.drawn and parent.name != "foreignobject"

    def unseen(self) -> bool:
        """Whether the element is never shown."""
        return (self.name in HIDDEN or self.drawn and self.name in UNDRAWN
                or "hidden" in self.attributes or UNSEEN.search(self.attributes.get("style", "")) is not None)

    def own_line(self) -> bool:
        """Whether the element starts a new line."""
        return self.name in BLOCKS or self.name == "option" or self.drawn and self.name == "text"


class OpenElements:
    """The path of open elements, with the places of each name in it."""

    def __init__(self, root: Element):
        self.path = [root]
        self.places: dict[str, list[int]] = {}

    def open(self, element: Element) -> None:
        self.places.setdefault(element.name, []).append(len(self.path))
        self.path.append(element)

    def last(self, names: Iterable[str]) -> int:
        """The innermost place of any of the names; 0 if none is open."""
        return max((places[-1] for name in names if (places := self.places.get(name))), default=0)

    def close(self, place: int) -> None:
        """Close the element at a place and all inside it."""
        while len(self.path) > place:
            self.places[self.path.pop().name].pop()


def parsed(page: str) -> Element:
    """The tree of a page's elements.

    Unknown end tags are ignored and open elements end with the page. A tag that
    never closes ends the page, as in browsers.
    """
    root = Element("html")
    opened = OpenElements(root)
    at = 0
    while token := TOKEN.match(page, at):
        at = token.end()
        end, name, attributes, text = token.groups()
        inner = opened.path[-1]
        if text:
            inner.children.append(text)
        elif name:
            name = name.lower()
            if end:
                place = opened.last([name])
                # Only the tags of a table reach out of its cells.
                if place and (name in TABLE_PARTS or place >= opened.last(CELLS)):
                    opened.close(place)
                continue
            closed, limits = CLOSES.get(name, (frozenset(), frozenset()))
            place = opened.last(closed)
            if place > opened.last(limits):
                opened.close(place)
            inner = opened.path[-1]
            element = Element(name, attributes, inner)
            inner.children.append(element)
            if element.drawn and attributes.endswith("/"):
                continue
            if name in RAW:
                close = re.compile(rf"</{re.escape(name)}[^>]*+(?:>|\Z)|\Z", re.IGNORECASE).search(page, at)
                element.children.append(page[at : close.start()])
                at = close.end()
            elif name not in VOID:
                opened.open(element)
    return root


def _width(text: str) -> int:
    """Columns that a text takes in a fixed-width font."""
    if text.isascii():
        return len(text)
    return sum(0 if unicodedata.combining(c) else 2 if unicodedata.east_asian_width(c) in "WF" else 1 for c in text)


class Page:
    """Text with lines: pending spaces and line ends are written once something follows."""

    def __init__(self):
        self.parts: list[str] = []
        self.breaks = 0
        self.space = False
        self.indent: list[str] = []
        self.mark = ""

    def end_line(self, breaks: int) -> None:
        self.breaks = max(self.breaks, breaks)
        self.space = False

    def write(self, text: str) -> None:
        if self.breaks or not self.parts:
            if self.parts:
                self.parts.append("\n" * self.breaks)
            indent = "".join(self.indent)
            if self.mark:
                indent = indent[: len(indent) - len(self.mark)] + self.mark
            self.parts.append(indent)
            self.breaks, self.mark = 0, ""
        elif self.space:
            self.parts.append(" ")
        self.space = False
        self.parts.append(text)

    def flow(self, text: str) -> None:
        """Text whose white space collapses."""
        words = text.split()
        if text[:1].isspace():
            self.space = True
        if words:
            self.write(" ".join(words))
            self.space = text[-1].isspace()

    def text(self) -> str:
        return "".join(self.parts)


def _span(cell: Element) -> int:
    """The number of columns that a cell takes; 1,000 is the most that pages can ask for."""
    asked = re.match(r"\s*\+?0*(\d+)", cell.attributes.get("colspan", ""))
    return max(1, int(asked[1]) if asked and len(asked[1]) < 4 else 1000 if asked else 1)


def _aligned(rows: list[list[tuple[str, int]]]) -> list[str]:
    """Lines of a table with its columns aligned.

    Rows hold the text and span of each cell; a cell with several lines is joined to one.
    """
    placed = []
    for row in rows:
        starts = list(accumulate((span for _, span in row), initial=0))
        placed.append([(" ".join(text.split()), *ends) for (text, _), ends in zip(row, pairwise(starts), strict=True)])
    # Columns that no cell tells apart count as one.
    edges = {edge: k for k, edge in enumerate(sorted({e for row in placed for _, *ends in row for e in ends}))}
    cells = [[(text, _width(text), edges[start], edges[end]) for text, start, end in row] for row in placed]
    widths = [0] * len(edges)
    for _, width, start, end in sorted((c for row in cells for c in row), key=lambda c: c[3] - c[2]):
        # What a wide cell needs beyond its columns and the gaps between them goes to the last one.
        widths[end - 1] += max(0, width - sum(widths[start:end]) - 2 * (end - start - 1))
    return ["  ".join(text + " " * (sum(widths[start:end]) + 2 * (end - start - 1) - width)
                      for text, width, start, end in row).rstrip() for row in cells]


def visible_text(page: str | None) -> str:
    """The text that a reader of the page sees; empty for null or an empty page."""
    out = Page()
    outer: list[tuple[Page, list[list[tuple[str, int]]]]] = []
    rows: list[list[tuple[str, int]]] = []
    lists: list[int | None] = []
    preformatted = 0
    steps: list[tuple[str, Element | str]] = [("open", parsed(page or ""))]
    while steps:
        step, node = steps.pop()
        if isinstance(node, str):
            if preformatted:
                node = node.replace("\r\n", "\n").replace("\r", "\n")
            text = html.unescape(node).replace("\0", "")
            if preformatted:
                for k, line in enumerate(text.split("\n")):
                    if k:
                        out.breaks += 1
                    if line:
                        out.write(line)
            else:
                out.flow(text)
            continue
        name = node.name
        if step == "open":
            if node.unseen():
                continue
            if name == "br":
                out.end_line(min(2, out.breaks + 1))
                continue
            if name == "input":
                continue
            if name == "table":
                out.end_line(2)
                outer.append((out, rows))
                rows = []
            elif name == "tr" and outer:
                rows.append([])
            elif name in ("td", "th") and outer:
                outer.append((out, rows))
                out, rows = Page(), []
            elif node.own_line():
                out.end_line(2 if name in SPACED and not (lists and name in ("ul", "ol")) else 1)
            if name in ("ul", "ol", "menu"):
                start = re.match(r"\s*(\d{1,9})", node.attributes.get("start", ""))
                lists.append(int(start[1]) if start else 1) if name == "ol" else lists.append(None)
            elif name == "li":
                mark = "- "
                if lists and lists[-1] is not None:
                    mark = f"{lists[-1]}. "
                    lists[-1] += 1
                out.indent.append(" " * len(mark))
                out.mark = mark
            elif name in ("dd", "blockquote"):
                out.indent.append("  ")
            if name in PREFORMATTED:
                preformatted += 1
                if node.children and isinstance(node.children[0], str):
                    node.children[0] = re.sub(r"\A\r?\n", "", node.children[0])
            steps.append(("close", node))
            steps += [("open", child) for child in reversed(node.children)]
            continue
        if name in ("td", "th") and outer:
            cell = out.text()
            out, rows = outer.pop()
            if not rows:
                rows.append([])
            rows[-1].append((cell, _span(node)))
        elif name == "table":
            lines = _aligned([row for row in rows if any(cell.strip() for cell, _ in row)])
            out, rows = outer.pop()
            for line in lines:
                out.write(line)
                out.end_line(1)
            out.end_line(2)
        elif node.own_line():
            out.end_line(2 if name in SPACED and not (len(lists) > 1 and name in ("ul", "ol")) else 1)
        if name in ("ul", "ol", "menu"):
            lists.pop()
        elif name in ("li", "dd", "blockquote"):
            out.indent.pop()
            out.mark = ""
        preformatted -= name in PREFORMATTED
    return out.text()


def _extracted(batches):
    for batch in batches:
        for start in range(0, batch.num_rows, 256):
            part = batch.slice(start, 256)
            texts = [visible_text(page) for page in part.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays([part.column("page_id"), pa.array(texts, pa.string())], names=["page_id", "text"])


def page_texts(pages: DataFrame) -> DataFrame:
    """The visible text of each page.

    ``pages`` has page_id and html; other columns are ignored. Returns one row
    per row: page_id and text, which is empty for a null or empty page.
    """
    ship_functions()
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("html").cast("string").alias("html"))
    return rows.mapInArrow(_extracted, "page_id long, text string")


def extracted_pages(spark, data_dir: str) -> DataFrame:
    """The visible text of all pages."""
    return page_texts(spark.read.parquet(f"{data_dir.rstrip('/')}/pages.parquet"))
