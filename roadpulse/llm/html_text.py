"""Extract visible text from HTML pages with a browser-like layout."""

import re
import unicodedata
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame

from roadpulse.llm.batches import map_texts
from roadpulse.llm.kernels.html_tree import (
    BLOCKS,
    CELLS,
    HEADINGS,
    LISTS,
    ROW_GROUPS,
    Element,
    parse,
)

# Browser stylesheet defaults: tags that are hidden, have margins, or preserve whitespace.
_INVISIBLE_TAGS = frozenset(
    "audio canvas datalist desc iframe metadata noembed noframes noscript rp script style "
    "template title video".split()
)
_BLANK_LINE_TAGS = (
    HEADINGS | LISTS | frozenset("blockquote dl figure hr p pre table".split())
)
_PREFORMATTED_TAGS = frozenset({"listing", "pre", "textarea", "xmp"})
_LINE_BREAK_TAGS = BLOCKS | CELLS | {"caption", "option", "tr"}
_INDENTED_TAGS = frozenset({"blockquote", "dd"})

_WHITE_SPACE = re.compile(r"[ \t\n\f]+")
_COLUMN_GAP = 2
# Wider cells overflow their column, so one long cell doesn't add padding to every other row.
_MAX_COLUMN_WIDTH = 60
_MAX_CELL_SPAN = 100


def visible_text(html: Column | str) -> Column:
    """Apply ``render`` to each full page in an HTML column. Nulls become empty strings."""
    return map_texts(
        html, lambda pages: pa.array(map(render, pages), pa.string()), "string"
    )


def extract_text(pages: DataFrame) -> DataFrame:
    """Add or replace the ``text`` column with the visible text of the ``html`` column.

    Rows are rendered independently without a shuffle, regardless of ids or duplicates.
    """
    return pages.withColumn("text", visible_text("html"))


def render(html: str) -> str:
    """Render a page's visible content as plain text, tolerating malformed markup.

    Block elements start a new line; blank lines surround paragraphs, headings, lists and tables.
    List items get bullets or numbers and hanging indents, and table cells are padded into columns.
    Visibility depends on the tag, the ``hidden`` attribute, inline styles and embedded stylesheets,
    cascaded for a desktop screen. Scripts are not executed and external resources are not loaded.
    A page that hides its entire body is still rendered, assuming a script would reveal it.
    """
    return "\n".join(_render_lines(parse(html).children, _Style()))


class _Style(NamedTuple):
    """Style properties inherited by child elements."""

    shown: bool = True
    preformatted: bool = False


class _Cell(NamedTuple):
    column: int
    span: int
    lines: list[str]


class _LineBuilder:
    """Accumulates output lines, deferring line breaks and spaces until more text is written."""

    def __init__(self):
        self.lines: list[list[str]] = []
        self._breaks, self._space = 1, False
        # One indent per enclosing list item or quote; list markers appear on the first line only.
        self._margins: list[str] = []
        # The next item number for each enclosing list, or ``None`` for unordered lists.
        self._numbers: list[int | None] = []

    def add(self, nodes: Iterable[Element | str], style: _Style) -> None:
        for node in nodes:
            if isinstance(node, Element):
                self._add_element(node, style)
            elif style.shown:
                self._add_text(node, style)

    def _add_text(self, text: str, style: _Style) -> None:
        if style.preformatted:
            for line_idx, line in enumerate(text.split("\n")):
                self._breaks += line_idx > 0
                self._write(line)
            return
        if "  " in text or "\n" in text or "\t" in text or "\f" in text:
            text = _WHITE_SPACE.sub(" ", text)
        self._space |= text.startswith(" ")
        self._write(text.strip(" "))
        self._space |= text.endswith(" ")

    def _add_element(self, element: Element, parent_style: _Style) -> None:
        breaks, style = _compute_style(element, parent_style)
        if style is None:
            return
        tag = element.tag
        children = _visible_children(element)
        if tag in LISTS and self._numbers:
            breaks = min(breaks, 1)
        self._breaks = max(self._breaks, breaks) + (tag == "br")
        if tag == "table":
            self._add_table(element, style)
        elif tag in LISTS:
            self._numbers.append(
                _parse_int_attribute(element, "start", 1) if tag == "ol" else None
            )
            self.add(children, style)
            self._numbers.pop()
        elif breaks and (tag == "li" or tag in _INDENTED_TAGS):
            self._margins.append(self._marker(element) if tag == "li" else "  ")
            self.add(children, style)
            self._margins.pop()
        else:
            self.add(children, style)
        self._breaks = max(self._breaks, breaks)

    def _add_table(self, table: Element, style: _Style) -> None:
        extra_nodes = []
        rows = [
            list(_iter_table_parts(*row, CELLS, extra_nodes))
            for row in _iter_table_parts(table, style, {"tr"}, extra_nodes)
        ]
        # Render captions and any misplaced content outside the cells above the table.
        for node, parent_style in extra_nodes:
            self.add([node], parent_style)
        for line in _align_rows(list(_assign_columns(rows))):
            self._breaks = max(self._breaks, 1 if line else 2)
            self._write(line)

    def _marker(self, item: Element) -> str:
        if not self._numbers or self._numbers[-1] is None:
            return "* "
        number = _parse_int_attribute(item, "value", self._numbers[-1])
        self._numbers[-1] = number + 1
        return f"{number}. "

    def _write(self, text: str) -> None:
        if not text:
            return
        if self._breaks:
            self.lines += [[] for _ in range(self._breaks - 1 if self.lines else 0)]
            self.lines.append(self._margins)
            self._margins = [" " * len(margin) for margin in self._margins]
        elif self._space:
            self.lines[-1].append(" ")
        self.lines[-1].append(text)
        self._breaks, self._space = 0, False


def _render_lines(nodes: Iterable[Element | str], style: _Style) -> list[str]:
    builder = _LineBuilder()
    builder.add(nodes, style)
    return ["".join(parts).replace("\xa0", " ").rstrip(" ") for parts in builder.lines]


def _compute_style(element: Element, parent_style: _Style) -> tuple[int, _Style | None]:
    """Return the line break count around an element and its style (``None`` if not displayed)."""
    tag = element.tag
    attributes = element.attributes
    css = element.style
    is_hidden = "hidden" in attributes or (tag == "dialog" and "open" not in attributes)
    if tag in _INVISIBLE_TAGS or (is_hidden and "display" not in css):
        return 0, None
    breaks = 2 if tag in _BLANK_LINE_TAGS else int(tag in _LINE_BREAK_TAGS)
    style = (
        parent_style._replace(preformatted=True)
        if tag in _PREFORMATTED_TAGS
        else parent_style
    )
    if css.get("visibility", "inherit") not in ("inherit", "unset"):
        style = style._replace(shown=css["visibility"] not in ("hidden", "collapse"))
    if css.get("white-space", "inherit") not in ("inherit", "unset"):
        style = style._replace(preformatted=css["white-space"].startswith("pre"))
    if display := css.get("display"):
        breaks = 0 if display.startswith("inline") else max(breaks, 1)
    return breaks, None if display == "none" else style


def _visible_children(element: Element) -> list[Element | str]:
    children = element.children
    if element.tag == "details" and "open" not in element.attributes:
        elements = (node for node in children if isinstance(node, Element))
        return [node for node in elements if node.tag == "summary"][:1]
    if element.tag in _PREFORMATTED_TAGS and children and isinstance(children[0], str):
        return [children[0].removeprefix("\n"), *children[1:]]
    return children


def _parse_int_attribute(element: Element, attribute: str, default: int) -> int:
    digits = re.match(r"\s*(-?[0-9]{1,9})", element.attributes.get(attribute, ""))
    return int(digits[1]) if digits else default


def _iter_table_parts(
    parent: Element, style: _Style, tags, extra_nodes: list
) -> Iterator[tuple[Element, _Style]]:
    """Yield the visible rows or cells of ``parent``, appending other content to ``extra_nodes``."""
    for node in parent.children:
        if isinstance(node, str) or not (node.tag in tags or node.tag in ROW_GROUPS):
            extra_nodes.append((node, style))
        elif (node_style := _compute_style(node, style)[1]) is not None:
            yield from (
                [(node, node_style)]
                if node.tag in tags
                else _iter_table_parts(node, node_style, tags, extra_nodes)
            )


def _assign_columns(rows: list[list[tuple[Element, _Style]]]) -> Iterator[list[_Cell]]:
    """Assign each row's cells to columns, skipping columns occupied by an earlier rowspan."""
    occupied_until = defaultdict(int)
    for row_idx, row in enumerate(rows):
        column, cells = 0, []
        for element, style in row:
            while occupied_until[column] > row_idx:
                column += 1
            colspan, rowspan = (
                min(max(_parse_int_attribute(element, name, 1), 1), _MAX_CELL_SPAN)
                for name in ("colspan", "rowspan")
            )
            occupied_until.update(
                dict.fromkeys(range(column, column + colspan), row_idx + rowspan)
            )
            cells.append(_Cell(column, colspan, _render_lines(element.children, style)))
            column += colspan
        yield [cell for cell in cells if cell.lines]


def _align_rows(rows: list[list[_Cell]]) -> Iterator[str]:
    cells = sorted((cell for row in rows for cell in row), key=lambda cell: cell.span)
    widths = [0] * max((cell.column + cell.span for cell in cells), default=0)
    for column, span, lines in cells:
        required_width = (
            min(max(map(_display_width, lines)), _MAX_COLUMN_WIDTH) + _COLUMN_GAP
        )
        widths[column + span - 1] += max(
            required_width - sum(widths[column : column + span]), 0
        )
    offsets = [0, *accumulate(widths)]
    for row in rows:
        line_parts, line_widths = defaultdict(list), defaultdict(int)
        for cell in row:
            for i, line in enumerate(cell.lines):
                gap = max(
                    offsets[cell.column] - line_widths[i],
                    _COLUMN_GAP if line_widths[i] else 0,
                )
                line_parts[i].append(" " * gap + line)
                line_widths[i] += gap + _display_width(line)
        yield from ("".join(line).rstrip(" ") for line in line_parts.values())


def _display_width(text: str) -> int:
    """Return the width of ``text`` in monospace columns."""
    if text.isascii():
        return len(text)
    base_chars = (char for char in text if not unicodedata.combining(char))
    return sum(1 + (unicodedata.east_asian_width(char) in "WF") for char in base_chars)
