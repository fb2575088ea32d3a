"""Render web pages as text that keeps the visible layout.

A tree builder follows the open elements, closes those whose end tags HTML lets authors leave
out, and hides what a browser doesn't show. Blocks start new lines, paragraphs and headings are
set apart by an empty one, list items get their bullet or number, and table cells are aligned.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose content a browser doesn't show.
HIDDEN = frozenset("audio canvas datalist head iframe noscript object script select style svg template title video".split())
# Elements that start and end a line, and those that an empty line sets apart.
BLOCK = frozenset("address article aside body center dd details dialog div dt fieldset figcaption figure footer form header hgroup hr html legend li main nav ol section summary table tr ul".split())
APART = frozenset("blockquote dl h1 h2 h3 h4 h5 h6 p pre table ul ol".split())
# What an opening tag closes first, and the elements beyond which it doesn't look.
IMPLIED_END = {
    "li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "option": ({"option"}, {"select"}),
    "tr": ({"tr", "td", "th"}, {"table"}), "td": ({"td", "th"}, {"table"}), "th": ({"td", "th"}, {"table"}),
    "tbody": ({"tr", "td", "th", "thead", "tbody"}, {"table"}), "tfoot": ({"tr", "td", "th", "thead", "tbody"}, {"table"}), "body": ({"head"}, set()),
}
# What may stand in a head; anything else closes it, as authors may leave out </head> and <body>.
IN_HEAD = frozenset("base basefont bgsound head html link meta noframes noscript script style template title".split())
_SCOPE = frozenset({"table", "td", "th", "button", "object"})
_UNSEEN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)
_SPACE = re.compile(r"[ \t\n\f\r]+")


class _Renderer(HTMLParser):
    """Text goes to the innermost open cell, or to the page."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, bool]] = []  # name, and whether it hides its content
        self.places: defaultdict[str, list[int]] = defaultdict(list)  # depths of the open elements of each name
        self.hidden = 0
        self.outputs: list[list[str]] = [[]]
        self.tables: list[list[list[str]]] = []
        self.lists: list[int | None] = []
        self.pre = 0

    def line(self, apart: bool = False) -> None:
        if not self.hidden:
            self.outputs[-1].append("\x1e" if apart else "\n")

    def innermost(self, names: Iterable[str]) -> int:
        """The depth of the innermost open element with one of the names, or -1."""
        return max([self.places[x][-1] for x in names if self.places.get(x)], default=-1)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "head" and self.open and self.open[-1][0] != "html":
            return
        if tag not in IN_HEAD:
            self.leave_head()
        close, within = IMPLIED_END.get(tag, (set(), set()))
        if tag in BLOCK or tag in APART:
            close, within = close | {"p"}, within | _SCOPE if tag not in IMPLIED_END else within
        while close and (at := self.innermost(close)) >= 0 and at > self.innermost(within):
            self.leave(at)
        if tag in VOID:
            if tag == "br" and not self.hidden:
                self.outputs[-1].append("\r")
            elif tag == "hr":
                self.line()
            return
        about = dict(attrs) if attrs else {}
        unseen = tag in HIDDEN or "hidden" in about or bool(_UNSEEN.search(about.get("style") or ""))
        self.places[tag].append(len(self.open))
        self.open.append((tag, unseen))
        self.hidden += unseen
        if self.hidden:
            return
        if tag in BLOCK or tag in APART:
            self.line(tag in APART and not (tag in ("ul", "ol") and self.lists))
        if tag in ("ul", "ol"):
            start = about.get("start") or "1"
            self.lists.append(int(start) if tag == "ol" and re.fullmatch(r"\d{1,9}", start) else 1 if tag == "ol" else None)
        elif tag == "li":
            number = self.lists[-1] if self.lists else None
            self.outputs[-1].append("\v" * max(0, len(self.lists) - 1) + ("-\v" if number is None else f"{number}.\v"))
            if number is not None:
                self.lists[-1] = number + 1
        elif tag == "pre":
            self.pre += 1
        elif tag == "table":
            self.tables.append([])
        elif tag == "tr" and self.tables:
            self.tables[-1].append([])
        elif tag in ("td", "th") and self.tables:
            self.outputs.append([])

    def leave(self, at: int) -> None:
        """Close the open element at this depth and all inside it."""
        while len(self.open) > at:
            tag, unseen = self.open.pop()
            self.places[tag].pop()
            if self.hidden:
                self.hidden -= unseen
                continue
            if tag in ("ul", "ol") and self.lists:
                self.lists.pop()
            elif tag == "pre":
                self.pre -= 1
            elif tag in ("td", "th") and self.tables:
                cell = _SPACE.sub(" ", finish(self.outputs.pop()))
                self.tables[-1] = self.tables[-1] or [[]]
                self.tables[-1][-1].append(cell)
            elif tag == "table":
                self.outputs[-1].append(aligned(self.tables.pop()))
            if tag in BLOCK or tag in APART:
                self.line(tag in APART and not (tag in ("ul", "ol") and self.lists))

    def leave_head(self) -> None:
        if self.open and self.open[-1][0] == "head":
            self.leave(len(self.open) - 1)

    def handle_endtag(self, tag: str) -> None:
        at = self.innermost((tag,))
        if at >= 0 and (at == len(self.open) - 1 or tag in ("table", "tr", "tbody", "thead", "tfoot") or self.innermost(_SCOPE) <= at):
            self.leave(at)

    def handle_data(self, data: str) -> None:
        if self.hidden and data.strip(" \t\n\f\r"):
            self.leave_head()
        if not self.hidden:
            self.outputs[-1].append(data.replace("\n", "\r").replace(" ", "\v") if self.pre else _SPACE.sub(" ", data))


def aligned(rows: list[list[str]]) -> str:
    """Table rows as lines, each column as wide as its widest cell."""
    rows = [r for r in rows if any(r)]
    widths = [max(len(r[i]) for r in rows if i < len(r)) for i in range(max(map(len, rows), default=0))]
    return "\r".join("\v\v".join(c.ljust(w, "\v") for c, w in zip(r, widths)).rstrip("\v").replace(" ", "\v") for r in rows)


def finish(parts: list[str]) -> str:
    """Fold white space: breaks (carriage returns) and fixed spaces (vertical tabs) stay, line
    ends become one, and any with a record separator among them an empty line."""
    text = re.sub(r" ?([\n\r\x1e]) ?", r"\1", re.sub(r" +", " ", "".join(parts)))
    text = re.sub(r"[\n\r\x1e]+", lambda m: "\n\n" if "\x1e" in m[0] else "\n" if "\n" in m[0] else m[0], text)
    return text.replace("\r", "\n").replace("\v", " ").strip(" \n")


def render(html: str | None) -> str:
    """The visible text of a page; empty for null. Broken markup never fails."""
    page = _Renderer()
    page.feed(html or "")
    page.close()
    page.leave(0)
    return finish(page.outputs[0])


def extract_text(pages: DataFrame) -> DataFrame:
    """``pages`` with the visible text of ``html`` in its place, named ``text`` (replaced if
    there)."""
    kept = pages.drop("text")

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index("html")
            others = [i for i in range(batch.num_columns) if i != at]
            text = pa.array([render(x.as_py()) for x in batch.column(at)], pa.string())
            yield pa.RecordBatch.from_arrays([*(batch.column(i) for i in others), text], names=[*(batch.schema.names[i] for i in others), "text"])

    kinds = [f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema.fields if f.name != "html"]
    return kept.mapInArrow(each, ", ".join([*kinds, "text string"]))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The visible text of every page."""
    return extract_text(spark.read.parquet(f"{tables_dir}/pages.parquet").select("page_id", "html"))
