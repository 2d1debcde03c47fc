"""Visible text of web pages with the layout a reader sees.

A tree builder closes the tags that HTML lets authors leave out, drops what is never shown, and
renders the rest: blocks on lines of their own, list items with marks and indents, table cells in
aligned columns, preformatted text as written.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
HIDDEN = set("audio canvas datalist head iframe noframes object script style svg template title video".split())
BLOCK = set("address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer "
            "form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre search section summary table "
            "ul".split())
#: What may stand in a head; anything else ends one that is still open.
IN_HEAD = set("base basefont bgsound head link meta noframes noscript script style template title".split())
SPACED = set("blockquote dl figure h1 h2 h3 h4 h5 h6 menu ol p pre table ul".split())
LISTS = {"menu", "ol", "ul"}
#: Tags that an opening tag closes when they are open, and the tags beyond which it does not look.
CLOSES = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr", "td", "th", "caption", "colgroup"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
    "thead": ({"caption", "colgroup"}, {"table"}),
    "tbody": ({"thead", "tbody", "tfoot", "tr", "td", "th", "caption", "colgroup"}, {"table"}),
    "tfoot": ({"thead", "tbody", "tr", "td", "th", "caption", "colgroup"}, {"table"}),
    "option": ({"option"}, {"select", "datalist"}), "optgroup": ({"option", "optgroup"}, {"select"}),
    "body": ({"head"}, set()),
}
_UNSEEN = re.compile(r"display\s*:\s*none|visibility\s*:\s*(hidden|collapse)", re.I)
_MARK = re.compile(r" *(-|\d+\.) ")
_SPACES = re.compile(r"[ \t\n\r\f]+")


class Node:
    __slots__ = ("tag", "attributes", "children", "lines")

    def __init__(self, tag: str, attributes: dict[str, str | None]):
        self.tag, self.attributes, self.children = tag, attributes, []

    @property
    def hidden(self) -> bool:
        a = self.attributes
        return (self.tag in HIDDEN or "hidden" in a or bool(_UNSEEN.search(a.get("style") or ""))
                or self.tag == "input" or self.tag == "dialog" and "open" not in a)


class TreeBuilder(HTMLParser):
    """Builds the tree of a page; unclosed and misplaced tags never lose text."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("html", {})
        self.open = [self.root]

    def _close(self, tags: set[str], until: set[str]) -> None:
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag in until:
                break
            if self.open[i].tag in tags:
                del self.open[i:]
                if not tags & {n.tag for n in self.open[1:]}:
                    break

    def _end_head(self) -> None:
        if self.open[-1].tag in ("head", "noscript"):
            self._close({"head"}, set())

    def handle_starttag(self, tag, attrs):
        if tag == "html":
            return
        if tag not in IN_HEAD:
            self._end_head()
        if tag in CLOSES:
            self._close(*CLOSES[tag])
        elif tag in BLOCK:
            self._close({"p"}, {"td", "th", "li", "dd", "table", "button"})
            self._close({"head"}, set())
        node = Node(tag, dict(attrs))
        self.open[-1].children.append(node)
        if tag not in VOID:
            self.open.append(node)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        until = {"td", "th", "table"} if tag not in {"td", "th", "tr", "table", "thead", "tbody", "tfoot"} else {"table"} - {tag}
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag == tag:
                del self.open[i:]
                return
            if self.open[i].tag in until:
                return

    def parse_marked_section(self, i, report=1):
        return self.parse_bogus_comment(i)

    def handle_data(self, data):
        if data.strip(" \t\n\r\f"):
            self._end_head()
        self.open[-1].children.append(data)


class Page:
    """Lines of rendered text; spaces and blank lines are added only between visible text."""

    def __init__(self):
        self.lines: list[str] = []
        self.line, self.space, self.blank = "", False, False

    def text(self, data: str) -> None:
        folded = _SPACES.sub(" ", data)
        body = folded.strip(" ")
        if folded[:1] == " ":
            self.space = True
        if body:
            self.line += (" " if self.space and self.line and not self.line.endswith(" ") else "") + body
            self.space = folded[-1] == " "

    def end_line(self, blank: bool = False) -> None:
        if _MARK.fullmatch(self.line):  # the text of the item is still to come
            return
        if self.line.strip():
            if self.blank and self.lines:
                self.lines.append("")
            self.lines.append(self.line.rstrip())
            self.blank = False
        self.line, self.space = "", False
        self.blank |= blank

    def block(self, lines: list[str], first: str = "", rest: str = "") -> None:
        """Add finished lines, the first of them behind a mark and the others behind an indent."""
        self.end_line()
        for i, line in enumerate(lines):
            self.line = (first if i == 0 else rest) + line if line else ""
            if line:
                self.end_line()
            else:
                self.blank = True


def width(text: str) -> int:
    """Columns that a text takes; wide letters take two, accents none."""
    return len(text) if text.isascii() else sum(
        0 if unicodedata.combining(c) else 2 if unicodedata.east_asian_width(c) in "WF" else 1 for c in text)


def _span(cell: Node, name: str, most: int) -> int:
    value = cell.attributes.get(name) or "1"
    return max(1, min(int(value[:9]), most)) if value.isascii() and value.isdecimal() else 1


def _table(node: Node) -> list[str]:
    """Captions and aligned rows of a table whose inner tables have their lines already."""
    captions, rows = [], []
    held: dict[int, int] = {}  # columns that cells from rows above still fill, with the rows left
    stack = list(reversed(node.children))
    while stack:
        child = stack.pop()
        if isinstance(child, str):
            if child.strip():
                captions.append(_SPACES.sub(" ", child).strip())
        elif child.hidden:
            continue
        elif child.tag == "tr":
            cells, stray, above, held = [], [], held, {c: n - 1 for c, n in held.items() if n > 1}
            for cell in child.children:
                if isinstance(cell, Node) and cell.tag in ("td", "th"):
                    if not cell.hidden:
                        while len(cells) in above:
                            cells.append("")
                        columns = range(len(cells), len(cells) + _span(cell, "colspan", 1000))
                        down = _span(cell, "rowspan", 65534) - 1
                        held |= {c: down for c in columns if down}
                        cells += [" ".join(x.strip() for x in render(cell) if x)] + [""] * (len(columns) - 1)
                else:
                    stray.append(cell)
            extra = Node("div", {})
            extra.children = stray
            captions.extend(x for x in render(extra) if x)
            rows.append(cells)
        elif child.tag in ("thead", "tbody", "tfoot"):
            stack.extend(reversed(child.children))
        else:
            captions.extend(x for x in render(child) if x)
    columns = [max((width(r[i]) for r in rows if i < len(r)), default=0) for i in range(max(map(len, rows), default=0))]
    lines = ["  ".join(c + " " * (columns[i] - width(c)) for i, c in enumerate(r)).rstrip() for r in rows]
    return captions + [x for x in lines if x]


def _lay_out_tables(root: Node) -> None:
    """Give every table its lines, inner tables first, however deep they are nested."""
    tables, stack = [], [root]
    while stack:
        node = stack.pop()
        if node.tag == "table":
            tables.append(node)
        stack.extend(c for c in node.children if isinstance(c, Node) and not c.hidden)
    for table in reversed(tables):
        table.lines = _table(table)


def render(root: Node) -> list[str]:
    """Lines of the visible text below a node, without recursion into plain nesting."""
    page = Page()
    lists: list[list] = []  # numbering of the open lists; None for bullets
    stack: list[tuple] = [("in", root)]
    while stack:
        step, node = stack.pop()
        if step == "out":
            if node.tag == "li" and _MARK.fullmatch(page.line):
                page.line = ""
            if node.tag in LISTS:
                lists.pop()
            page.end_line(node.tag in SPACED and not (node.tag in LISTS and lists))
        elif isinstance(node, str):
            page.text(node)
        elif node.hidden:
            continue
        elif node.tag == "br":
            page.end_line()
        elif node.tag == "img":
            page.text(node.attributes.get("alt") or "")
        elif node.tag == "table" and node is not root:
            page.end_line(True)
            page.block(node.lines)
            page.end_line(True)
        elif node.tag == "pre":
            page.end_line(True)
            page.block(_plain(node).strip("\n").split("\n"))
            page.end_line(True)
        else:
            block = node.tag in BLOCK and node is not root
            if block:
                page.end_line(node.tag in SPACED and not (node.tag in LISTS and lists))
                stack.append(("out", node))
                if node.tag in LISTS:
                    lists.append([1 if node.tag == "ol" else None])
            if node.tag == "li":
                number = lists[-1][0] if lists else None
                page.line = "  " * (len(lists) - 1) + ("- " if number is None else f"{number}. ")
                if number is not None:
                    lists[-1][0] += 1
            stack.extend(("in", c) for c in reversed(node.children))
    page.end_line()
    return page.lines


def _plain(node: Node) -> str:
    parts, stack = [], [node]
    while stack:
        top = stack.pop()
        if isinstance(top, str):
            parts.append(top)
        elif top.tag == "br":
            parts.append("\n")
        elif not top.hidden:
            stack.extend(reversed(top.children))
    return "".join(parts)


def visible_text(html: str | None) -> str:
    """All visible text of a page; empty for null and for pages that show none."""
    if not isinstance(html, str):
        return ""
    builder = TreeBuilder()
    builder.feed(html)
    builder.close()
    _lay_out_tables(builder.root)
    return "\n".join(render(builder.root))


def extract_text(html: Column) -> Column:
    """Visible text of a column of pages."""

    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield batch.map(visible_text, na_action=None).astype(object)

    return extract(html)
