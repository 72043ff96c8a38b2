"""Renders web pages as text: what a reader would see, in its layout.

A small tree builder follows the open elements, closes those whose end tags HTML lets authors omit, and
drops what browsers do not show. Closing an element lays out its text: paragraphs stand apart, list items
get markers and an indent, and the cells of a table are padded to its columns.
"""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_UNSEEN = frozenset("head script style template noscript title iframe object datalist audio video canvas annotation annotation-xml".split())
#: Parts of drawings that are described or kept for use elsewhere, not drawn.
_UNDRAWN = frozenset("desc metadata defs symbol clippath mask pattern marker".split())
_BLOCKS = frozenset("address article aside body center dd details dialog dir div dl dt fieldset figcaption figure footer form header hgroup html legend li main menu nav ol optgroup option section summary table tbody td tfoot th thead tr ul caption".split())
_SPACED = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre".split())
#: start tag: (open elements that it closes, elements at which the search for them stops)
_IMPLIED = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th", "caption"}, {"table"}), "th": ({"td", "th", "caption"}, {"table"}), "tr": ({"tr", "caption"}, {"table"}),
    "option": ({"option"}, {"select", "datalist"}), "optgroup": ({"option"}, {"select", "datalist"}),
    **{tag: ({"thead", "tbody", "tfoot", "caption"}, {"table"}) for tag in ("thead", "tbody", "tfoot")},
}
_STYLE = re.compile(r"(?:^|;)\s*(display|visibility)\s*:\s*([a-z-]+)", re.I)
_NUMBER = re.compile(r"\s*([+-]?[0-9]{1,9})")
_SPACES = re.compile(r"[ \t\n\r\f]+")


def _number(value: str | None, other: int) -> int:
    found = _NUMBER.match(value or "")
    return int(found[1]) if found else other


class _Lines:
    """Laid-out lines, and the space owed before the next one."""

    def __init__(self) -> None:
        self.done: list[str] = []
        self.now: list[str] = []
        self.gap = False

    def text(self, text: str, kept: bool) -> None:
        if kept:
            first, *rest = text.split("\n")
            self.now.append(first)
            for line in rest:
                self.line(True)
                self.now.append(line)
            return
        text = _SPACES.sub(" ", text)
        if text.startswith(" ") and (not self.now or self.now[-1].endswith(" ")):
            text = text[1:]
        if text:
            self.now.append(text)

    def line(self, always: bool = False) -> None:
        line = "".join(self.now).rstrip()
        self.now = []
        if line or always:
            self.lines([line])

    def lines(self, lines: list[str]) -> None:
        if self.gap and self.done and self.done[-1]:
            self.done.append("")
        self.gap = False
        self.done.extend(lines)

    def block(self, spaced: bool) -> None:
        self.line()
        self.gap |= spaced

    def close(self) -> list[str]:
        self.line()
        while self.done and not self.done[-1]:
            self.done.pop()
        return self.done


class _Open:
    __slots__ = ("tag", "gone", "hidden", "kept", "lines", "rows", "count", "given", "options")

    def __init__(self, tag: str, gone: bool, hidden: bool, kept: bool, lines: _Lines, given: dict[str, str | None] | None = None) -> None:
        self.tag, self.kept, self.lines, self.given = tag, kept, lines, given or {}
        self.gone, self.hidden = gone, gone or hidden  # takes no place; has no text, but maybe a place
        self.options: list[tuple[dict[str, str | None], str]] = []
        self.rows: list[list[tuple[list[str], int, int]]] = []
        self.count = _number(self.given.get("start"), 1) - 1 if tag == "ol" else 0


def _shown(select: _Open) -> list[str]:
    """A list box shows all its options, a menu the last one selected, or else the first that can be."""
    size = select.given.get("size") or ""
    if "multiple" in select.given or size.isdecimal() and int(size[:9]) > 1:
        return [text for _, text in select.options]
    chosen = [text for given, text in select.options if "selected" in given]
    return chosen[-1:] or [text for given, text in select.options if "disabled" not in given][:1]


def _aligned(rows: list[list[tuple[list[str], int, int]]]) -> list[str]:
    """Lines of a table from the (lines, columns, rows) of its cells; each starts where its first column does."""
    placed: list[list[tuple[int, int, list[str]]]] = []
    taken: dict[int, int] = {}  # columns that a cell from above still covers, and for how many rows
    for row in rows:
        at, cells, covered = 0, [], dict(taken)
        for lines, columns, high in row:
            while at in taken:
                at += 1
            cells.append((at, columns, lines))
            covered.update(dict.fromkeys(range(at, at + columns), high))
            at += columns
        taken = {i: n - 1 for i, n in covered.items() if n > 1}
        placed.append(cells)
    widths = [0] * max((at + columns for cells in placed for at, columns, _ in cells), default=0)
    for at, columns, lines in sorted((cell for cells in placed for cell in cells[:-1]), key=lambda x: x[1]):
        room = sum(widths[at : at + columns - 1]) + 2 * (columns - 1)
        widths[at + columns - 1] = max(widths[at + columns - 1], max(map(len, lines), default=0) - room)
    starts = [0]
    for width in widths:
        starts.append(starts[-1] + width + 2)
    out = []
    for cells in placed:
        for n in range(max((len(lines) for _, _, lines in cells), default=0)):
            line = ""
            for at, _, lines in cells:
                if n < len(lines) and lines[n]:
                    line = line.ljust(starts[at]) + lines[n]
            out.append(line.rstrip())
    return out


class PageText(HTMLParser):
    """Feeds on one page; ``result()`` is its visible text."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open = [_Open("", False, False, False, _Lines())]
        self.names: Counter[str] = Counter()  # of the open elements

    def _nearest(self, tags: set[str], stops: set[str]) -> int:
        if not any(self.names[x] for x in tags):
            return 0
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag in tags:
                return i
            if self.open[i].tag in stops:
                return 0
        return 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        drawn = self.names["svg"] > 0 and (tag == "text" or tag in _UNDRAWN)
        block, spaced = tag in _BLOCKS or drawn and tag == "text", tag in _SPACED or tag == "hr"
        if (block or spaced) and (at := self._nearest({"p"}, {"td", "th", "table", "li", "button", "caption", "select", "svg", "math"})):
            self._close(at)
        if tag in _IMPLIED and (at := self._nearest(*_IMPLIED[tag])):
            self._close(at)
        top = self.open[-1]
        if tag == "body" and top.tag == "head":
            self._close(len(self.open) - 1)
            top = self.open[-1]
        given = dict(attrs)
        style = {name.lower(): value.lower() for name, value in _STYLE.findall(given.get("style") or "")}
        shut = "hidden" in given and "display" not in style or tag == "dialog" and "open" not in given
        gone = top.gone or tag in _UNSEEN or drawn and tag in _UNDRAWN or shut or style.get("display") == "none"
        hidden = style["visibility"] in ("hidden", "collapse") if style.get("visibility", "inherit") != "inherit" else top.hidden
        if tag == "br" and not top.hidden:
            top.lines.line(True)
        elif (block or spaced) and not gone:
            top.lines.block(spaced)
        if tag in _VOID:
            return
        own = tag in ("li", "td", "th", "table", "select") or tag == "option" and self._nearest({"select"}, set()) > 0  # laid out apart, then placed in what encloses it
        self.names[tag] += 1
        self.open.append(_Open(tag, gone, hidden, top.kept or tag in ("pre", "textarea"), _Lines() if own else top.lines, given))

    def handle_endtag(self, tag: str) -> None:
        if tag in ("br", "p") and not self._nearest({tag}, set()):
            self.handle_starttag(tag, [])
        if at := self._nearest({tag}, set() if tag in ("table", "body", "html") else {"td", "th", "table"} - {tag}):
            self._close(at)

    def _close(self, at: int) -> None:
        while len(self.open) > at:
            self._close_last()

    def _close_last(self) -> None:
        done, top = self.open.pop(), self.open[-1]
        self.names[done.tag] -= 1
        if done.tag == "li":
            listing = next((x for x in reversed(self.open) if x.tag in ("ol", "ul", "menu")), top)
            if not done.gone:
                listing.count = _number(done.given.get("value"), listing.count + 1)
            if lines := done.lines.close():
                mark = f"{listing.count}. " if listing.tag == "ol" else "- "
                top.lines.lines([(mark if not i else " " * len(mark)) + x if x else x for i, x in enumerate(lines)])
        elif done.tag == "option" and done.lines is not top.lines:
            if not done.hidden:
                next(x for x in reversed(self.open) if x.tag == "select").options.append((done.given, " ".join(done.lines.close())))
        elif done.tag == "select":
            if not done.hidden:
                top.lines.text(" ".join(_shown(done)), False)
        elif done.tag in ("td", "th"):
            table = next((x for x in reversed(self.open) if x.tag == "table"), None)
            if table is None:
                top.lines.lines(done.lines.close())
            elif not done.gone:
                if not table.count:
                    table.rows.append([])
                table.count = 1
                columns = min(max(_number(done.given.get("colspan"), 1), 1), 1000)
                rows = _number(done.given.get("rowspan"), 1)
                table.rows[-1].append((done.lines.close(), columns, rows if rows > 0 else 1 if rows else 65534))  # 0: all rows below
        elif done.tag == "tr":
            for table in reversed(self.open):
                if table.tag == "table":
                    table.count = 0
                    break
        elif done.tag == "table":
            loose = done.lines.close()  # captions and text outside the cells come first, as browsers show them
            if rows := loose + _aligned(done.rows):
                top.lines.gap = True
                top.lines.lines(rows)
                top.lines.gap = True
        elif (done.tag in _BLOCKS or done.tag in _SPACED) and not done.gone:
            top.lines.block(done.tag in _SPACED)

    def handle_data(self, data: str) -> None:
        top = self.open[-1]
        if top.tag == "head" and data.strip():  # text ends an unclosed head
            self._close(len(self.open) - 1)
            top = self.open[-1]
        if not top.hidden:
            top.lines.text(data, top.kept)

    def result(self) -> str:
        self.close()
        self._close(1)
        return "\n".join(self.open[0].lines.close())


def page_text(html: str | None) -> str:
    """Visible text of a page; empty for a null or empty page."""
    page = PageText()
    page.feed(html or "")
    return page.result()


def _page_texts(html: pd.Series) -> pd.Series:
    return html.map(page_text)


def extract_text(pages: DataFrame, html_col: str = "html", text_col: str = "text") -> DataFrame:
    """``pages`` with the visible text of each page in ``text_col``, which replaces a column of that name.

    A null or empty page has an empty text. Formulas, labels in drawings, text areas and the chosen options of
    menus are text too. Cells that span columns or rows keep their place in the table, list items their number,
    and closed dialogs are left out, while closed details are kept. Unclosed, crossed and unknown tags are read as browsers
    read them or passed over, and their text is kept. Rows are independent: none is lost or merged.
    """
    return pages.withColumn(text_col, F.pandas_udf(_page_texts, "string")(html_col))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The visible text of every page."""
    return extract_text(spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url", "html")).select("page_id", "url", "text")
