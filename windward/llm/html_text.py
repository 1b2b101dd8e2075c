"""Visible text of web pages, laid out as a reader would see it.

A page's markup is read once into a stack of open elements with the implied tags
that browsers add (a new list item closes the one before, a block closes an open
paragraph, a row closes its cells).  Invisible parts are skipped; everything else
comes out as text: blocks on lines of their own, paragraphs apart by a blank line,
list items with markers and indents, table cells padded into aligned columns.
"""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame

from windward.llm.words import slices

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>?|<(/?)([A-Za-z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>", re.DOTALL
)
#: A tag with a quote that never closes ends at the next sign.
_LOOSE_TAG = re.compile(r"<(/?)([A-Za-z][^\s/>]*)([^>]*)>")
_NO_DISPLAY = re.compile(r"display\s*:\s*none", re.IGNORECASE)
_VISIBILITY = re.compile(r"visibility\s*:\s*(visible|hidden|collapse)", re.IGNORECASE)
_ATTRIBUTE = re.compile(r"([^\s=\"'/]+)(?:\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s\"']+))?")
_SPACES = re.compile(r"[ \t\n\r\f]+")

#: Elements whose content is not markup; the text runs to their end tag.
_RAW = {"script", "style", "textarea", "title", "xmp", "iframe", "noembed", "noframes"}
#: Elements that never show their content.
_UNSEEN = {"head", "script", "style", "template", "noscript", "title", "iframe", "noembed", "noframes", "datalist",
           "object", "audio", "video", "canvas", "desc", "metadata", "defs", "symbol", "annotation", "annotation-xml"}
#: Elements without content or end tag.
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
#: Elements set apart by a blank line, and those that only start a new line.
_APART = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "ul", "ol", "dl", "table", "pre", "blockquote", "figure"}
_LINES = {"address", "article", "aside", "body", "dd", "details", "dialog", "div", "dt", "fieldset", "figcaption",
          "footer", "form", "header", "hgroup", "hr", "html", "legend", "li", "main", "menu", "nav", "optgroup",
          "option", "section", "summary", "caption", "center", "search"}
_BLOCKS = _APART | _LINES
#: What a start tag closes, and the elements beyond which it does not look.
_CLOSES = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "option": ({"option"}, {"select", "datalist"}),
    "optgroup": ({"option", "optgroup"}, {"select"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "tr": ({"tr", "td", "th", "caption", "colgroup"}, {"table"}),
    "tbody": ({"thead", "tbody", "tfoot", "tr", "td", "th", "caption", "colgroup"}, {"table"}),
    "thead": ({"thead", "tbody", "tfoot", "tr", "td", "th", "caption", "colgroup"}, {"table"}),
    "tfoot": ({"thead", "tbody", "tfoot", "tr", "td", "th", "caption", "colgroup"}, {"table"}),
    "body": ({"head"}, {"html"}),
}


def _collapsed(text: str) -> str:
    """Each run of white space as one space."""
    odd = "  " in text or "\n" in text or "\t" in text or "\r" in text or "\f" in text
    return _SPACES.sub(" ", text) if odd else text


def _width(text: str) -> int:
    """Columns that a text takes on a fixed-width screen."""
    if text.isascii():
        return len(text)
    return sum(0 if unicodedata.combining(c) else 2 if unicodedata.east_asian_width(c) in "WF" else 1 for c in text)


def _shown(name: str, attributes: str, visible: bool) -> tuple[bool, bool]:
    """Whether an element takes part in the layout, and whether its own text is visible; that is inherited."""
    if name in _UNSEEN:
        return False, False
    shown = name != "dialog"  # a dialog shows once it is open
    if not attributes or attributes == "/":
        return shown, visible
    for key, value in _ATTRIBUTE.findall(attributes):
        key = key.lower()
        if key == "hidden":
            return False, False
        if key == "open":
            shown = True
        elif key == "style":
            style = unescape(value)
            if _NO_DISPLAY.search(style):
                return False, False
            if found := _VISIBILITY.search(style):
                visible = found[1].lower() == "visible"
    return shown, visible


def _columns(attributes: str) -> int:
    """Table columns that a cell spans; browsers allow 1000."""
    for key, value in _ATTRIBUTE.findall(attributes) if attributes else ():
        if key.lower() == "colspan" and (digits := value.strip("\"' ")).isdecimal():
            return min(max(int(digits[:9]), 1), 1000)
    return 1


class _Flow:
    """Lines of running text with the blank lines between blocks."""

    def __init__(self):
        self.lines: list[str] = []
        self.words: list[str] = []
        self.gap = False
        self.prefix = ""

    def text(self, text: str, kept: bool) -> None:
        if kept:
            first, *more = text.replace("\r\n", "\n").split("\n")
            self.words.append(first)
            for line in more:
                self.line(kept=True)
                self.words.append(line)
        else:
            self.words.append(_collapsed(text))

    def line(self, kept: bool = False) -> None:
        """End the current line; ``kept`` keeps its spaces and empty lines."""
        line = "".join(self.words)
        self.words = []
        if not kept:
            line = _collapsed(line).strip(" ")
        if line or kept:
            self.put([self.prefix + line])
            self.prefix = " " * len(self.prefix)

    def put(self, lines: list[str]) -> None:
        if self.gap and self.lines:
            self.lines.append("")
        self.gap = False
        self.lines += lines


class _Page:
    """Builds one page's text from its tags in order."""

    def __init__(self):
        self.open: list[tuple[str, bool, bool]] = []  # name, whether it is laid out, whether its text is visible
        self.places: dict[str, list[int]] = {}  # where in ``open`` the elements of each name are
        self.flows = [_Flow()]
        self.lists: list[int | None] = []  # next number, or None for bullets
        self.tables: list[list[list[tuple[int, str]]]] = []  # rows of cells: columns and text
        self.spans: list[int] = []  # columns of the open cells
        self.kept = 0

    def start(self, name: str, attributes: str) -> None:
        if name in _CLOSES:
            closes, within = _CLOSES[name]
            self._close_until(closes, within, every=name[0] == "t" and name not in ("td", "th"))
        elif name in _BLOCKS:
            self._close_until({"p"}, {"td", "th", "li", "div", "table", "button"}, every=False)
        _, seen, visible = self.open[-1] if self.open else ("", True, True)
        flow = self.flows[-1]
        if seen:
            seen, visible = _shown(name, attributes, visible)
        if name in _VOID:
            if seen and visible and name == "br":
                flow.line(kept=bool(self.kept) or not "".join(flow.words).strip())
            elif seen and name in _BLOCKS:
                flow.line()
            return
        self.places.setdefault(name, []).append(len(self.open))
        self.open.append((name, seen, visible))
        if not seen:
            return
        if name in _BLOCKS:
            flow.line()
            flow.gap |= name in _APART and not (name in ("ul", "ol") and self.lists)
        if name in ("ul", "ol", "menu"):
            self.lists.append(1 if name == "ol" else None)
        elif name == "li":
            number = self.lists[-1] if self.lists else None
            if number is not None:
                self.lists[-1] = number + 1
            flow.prefix = "  " * max(len(self.lists) - 1, 0) + ("- " if number is None else f"{number}. ")
        elif name == "pre":
            self.kept += 1
        elif name == "table":
            self.tables.append([])
        elif name == "tr" and self.tables:
            self.tables[-1].append([])
        elif name in ("td", "th") and self.tables:
            if not self.tables[-1]:
                self.tables[-1].append([])
            self.flows.append(_Flow())
            self.spans.append(_columns(attributes))

    def end(self, name: str) -> None:
        if name == "p" and not self.places.get("p"):
            self.start("p", "")
        within = {"table"} if name not in ("table", "body", "html") else set()
        self._close_until({name}, within, every=False)

    def _close_until(self, names: set[str], within: set[str], every: bool) -> None:
        """Close the nearest open element of ``names`` (the outermost, if ``every``) and all inside it."""
        beyond = max((self.places[n][-1] for n in within if self.places.get(n)), default=-1)
        found = [at for n in names if (at := self.places.get(n)) and at[-1] > beyond]
        if found:
            first = min(at[bisect(at, beyond)] for at in found) if every else max(at[-1] for at in found)
            while len(self.open) > first:
                self._close_last()

    def _close_last(self) -> None:
        name, seen, _ = self.open.pop()
        self.places[name].pop()
        self._close(name, seen)

    def _close(self, name: str, seen: bool) -> None:
        if not seen:
            return
        flow = self.flows[-1]
        if name in ("td", "th") and len(self.flows) > 1:
            flow.line()
            self.flows.pop()
            if self.tables:
                self.tables[-1][-1].append((self.spans.pop(), "\n".join(flow.lines)))
            return
        if name in _BLOCKS:
            flow.line(kept=bool(self.kept and "".join(flow.words)))
            flow.gap |= name in _APART and not (name in ("ul", "ol") and len(self.lists) > 1)
        if name in ("ul", "ol", "menu") and self.lists:
            self.lists.pop()
        elif name == "li":
            flow.prefix = ""
        elif name == "pre":
            self.kept -= 1
        elif name == "table" and self.tables:
            flow.gap = True
            flow.put(_aligned(self.tables.pop()))
            flow.gap = True

    def text(self, text: str) -> None:
        if text and (not self.open or self.open[-1][1] and self.open[-1][2]):
            self.flows[-1].text(unescape(text) if "&" in text else text, bool(self.kept))

    def finish(self) -> str:
        while self.open:
            self._close_last()
        self.flows[0].line()
        return "\n".join(line.rstrip(" ") for line in self.flows[0].lines).strip("\n")


def _aligned(rows: list[list[tuple[int, str]]]) -> list[str]:
    """Table rows as lines whose cells start in the same columns; a cell may span lines and columns."""
    cells, widths = [], {}
    for row in rows:
        if not any(text for _, text in row):
            continue
        column, placed = 0, []
        for span, text in row:
            placed.append((column, text.split("\n")))
            widths[column] = max(widths.get(column, 0), *map(_width, placed[-1][1]))
            column += span
        cells.append(placed)
    starts, end = {}, 0
    for column in sorted(widths):
        starts[column] = end
        end += widths[column] + 2
    lines = []
    for row in cells:
        for k in range(max(len(cell) for _, cell in row)):
            parts, end = [], 0
            for column, cell in row:
                if k < len(cell) and cell[k]:
                    parts += [" " * (starts[column] - end), cell[k]]
                    end = starts[column] + _width(cell[k])
            lines.append("".join(parts).rstrip(" "))
    return lines


def visible_text(html: str | None) -> str | None:
    """All visible text of a page; null stays null, markup without text gives an empty string."""
    if html is None:
        return None
    page, at, sign = _Page(), 0, html.find("<")
    while sign >= 0:
        found = _MARKUP.match(html, sign) or _LOOSE_TAG.match(html, sign)
        if not found:  # a lone sign is text
            sign = html.find("<", sign + 1)
            continue
        page.text(html[at:sign])
        at = found.end()
        if name := (found[2] or "").lower():
            if found[1]:
                page.end(name)
            else:
                page.start(name, found[3])
            if name in _RAW and not found[1]:
                end = re.compile(f"</{name}[\\s/>]", re.IGNORECASE).search(html, at)
                stop = end.start() if end else len(html)
                page.text(html[at:stop])
                at = stop
        sign = html.find("<", at)
    page.text(html[at:])
    return page.finish()


def extract_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """Add ``text``, the visible text of column ``html``, to every page.

    Rows are independent: nothing is shuffled, repeated rows give repeated results, and
    an empty table gives an empty one.  A null page has a null text, an empty page an
    empty text, and very long pages are read whole, in time that grows with their length.
    A column already called ``text`` is replaced.
    """
    others = [c for c in pages.columns if c.lower() not in (html.lower(), "text")]
    rows = pages.select(*[f"`{c}`" for c in others], f"`{html}`")
    out = rows.withColumnRenamed(html, "text").schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, html):
            texts = pa.array([visible_text(h) for h in batch.column(html).to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], texts], names=[*others, "text"])

    return rows.mapInArrow(run, out)
