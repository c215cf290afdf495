"""Render HTML as plain text, preserving the layout of paragraphs, lists, preformatted text and tables."""

from __future__ import annotations

import re
import unicodedata
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from backshelf.llm.batches import with_text_columns
from backshelf.llm.html_tree import (
    BLOCK_TAGS,
    CELL_TAGS,
    HEADING_TAGS,
    LIST_TAGS,
    TABLE_STRUCTURE_TAGS,
    Element,
    build_tree,
)

# Elements whose content browsers do not render, and block elements rendered with a vertical margin.
INVISIBLE_TAGS = frozenset(
    """audio canvas datalist defs desc iframe metadata noembed noframes noscript rp script style template title
    video""".split()
)
PARAGRAPH_TAGS = (
    HEADING_TAGS
    | LIST_TAGS
    | {"blockquote", "dl", "figure", "hr", "p", "pre", "table", "xmp"}
)
LINE_BREAK_TAGS = BLOCK_TAGS | {"caption", "optgroup", "option"}
PREFORMATTED_TAGS = frozenset(["pre", "textarea", "xmp"])
COLLAPSIBLE_WHITESPACE_PATTERN = re.compile(r"[\t\n\f][ \t\n\f]*| [ \t\n\f]+")
CSS_DECLARATION_PATTERN = re.compile(r"(?<![\w-])([\w-]+)\s*:\s*([\w-]+)")

COLUMN_GAP = 2
# Limit padding so pathological pages cannot inflate the output. Longer content overflows and is never truncated.
MAX_COLUMN_WIDTH = 80
MAX_PADDING = 240
MAX_SPAN = 100
# Each table copies the text of its nested tables, so tables beyond this depth are rendered as plain blocks.
MAX_TABLE_DEPTH = 12


def render_pages(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """Add each page's ``title`` and full visible ``text`` as columns.

    Paragraphs and headings are separated by a blank line, other blocks by a line break. List items get bullets or
    numbers and hanging indents, and table cells are padded into columns. Scripts, styles, comments, closed dialogs
    and content hidden by the ``hidden`` attribute or an inline style are omitted; style sheets are not evaluated.
    Boilerplate is not removed.

    Malformed or truncated markup is repaired, and pages are rendered in full regardless of length or nesting depth.
    A null or empty page produces empty text and a null title. No rows are dropped, and identical pages produce
    identical text.
    """

    def render_batch(html_batch: pa.Array) -> tuple:
        rendered = [render(html) for html in html_batch.to_pylist()]
        return [title for title, _ in rendered], [text for _, text in rendered]

    return with_text_columns(
        pages, render_batch, "title string, text string", source=html_col
    )


def render(html: str) -> tuple[str | None, str]:
    """Return the title and rendered text of a single page."""
    body, title = build_tree(html)
    flow = _TextFlow()
    # Use an explicit stack of generators so nesting depth is not bounded by Python's recursion limit.
    render_stack = [_render_element(body, _LayoutContext(flow))]
    while render_stack:
        if (child := next(render_stack[-1], None)) is None:
            render_stack.pop()
        else:
            render_stack.append(child)
    return title, "\n".join(flow.finish())


class _TextFlow:
    """Line buffer that accumulates the rendered text of a page or table cell."""

    def __init__(self) -> None:
        self.indent = 0
        self.marker = ""
        self._lines: list[str] = []
        self._pieces: list[str] = []
        self._wants_blank_line = False

    def write(self, text: str, is_preformatted: bool) -> None:
        if is_preformatted:
            *complete_lines, text = text.split("\n")
            for line in complete_lines:
                self._pieces.append(line)
                self.break_line()
        else:
            text = COLLAPSIBLE_WHITESPACE_PATTERN.sub(" ", text)
            if not self._pieces or self._pieces[-1].endswith(" "):
                text = text.removeprefix(" ")
        if text:
            self._pieces.append(text)

    def break_line(self) -> None:
        line, self._pieces = "".join(self._pieces).rstrip(" "), []
        if line:
            if self._wants_blank_line and self._lines and self._lines[-1]:
                self._lines.append("")
            self._lines.append(self.marker.rjust(min(self.indent, MAX_PADDING)) + line)
            self.marker, self._wants_blank_line = "", False
        elif self._lines:
            self._lines.append("")

    def end_block(self, blank_line: bool = False) -> None:
        if self._pieces:
            self.break_line()
        self._wants_blank_line |= blank_line and not self.marker

    def finish(self) -> list[str]:
        self.end_block()
        while self._lines and not self._lines[-1]:
            self._lines.pop()
        return self._lines


class _Cell(NamedTuple):
    lines: list[str]
    n_columns: int
    n_rows: int
    align: str


class _ListNumbering:
    """Generate bullet or number markers for the items of a list."""

    def __init__(self, element: Element):
        self._is_ordered = element.tag == "ol"
        self._step = -1 if "reversed" in element.attributes else 1
        n_items = sum(
            isinstance(child, Element) and child.tag == "li"
            for child in element.children
        )
        self._number = _parse_int_attribute(
            element, "start", 1 if self._step > 0 else n_items
        )

    def marker_for(self, item: Element) -> str:
        number = _parse_int_attribute(item, "value", self._number)
        self._number = number + self._step
        return f"{number}. " if self._is_ordered else "- "


class _LayoutContext(NamedTuple):
    """Layout state that an element inherits from its ancestors."""

    flow: _TextFlow
    is_visible: bool = True
    is_preformatted: bool = False
    numbering: _ListNumbering | None = None
    table: list[list[_Cell]] | None = None
    table_depth: int = 0


def _render_element(
    element: Element, parent_context: _LayoutContext
) -> Iterator[Iterator]:
    """Write an element to its text flow, yielding a generator for each child element in document order."""
    tag = element.tag
    attributes = element.attributes
    flow = parent_context.flow
    if parent_context.table_depth == MAX_TABLE_DEPTH and (
        tag in TABLE_STRUCTURE_TAGS or tag in CELL_TAGS
    ):
        tag = "div"
    style = (
        dict(CSS_DECLARATION_PATTERN.findall(attributes["style"].lower()))
        if "style" in attributes
        else {}
    )
    is_hidden = "hidden" in attributes or (tag == "dialog" and "open" not in attributes)
    display = style.get(
        "display",
        "none" if is_hidden else "block" if tag in LINE_BREAK_TAGS else "inline",
    )
    if tag in INVISIBLE_TAGS or display == "none":
        return
    child_context = _build_child_context(element, tag, style, parent_context)
    is_block = not display.startswith(("inline", "contents"))
    has_margin = tag in PARAGRAPH_TAGS and not (
        tag in LIST_TAGS and parent_context.numbering
    )
    indent, marker = flow.indent, flow.marker
    if is_block:
        flow.end_block(has_margin)
        marker = flow.marker
        if tag == "li":
            item_marker = (
                parent_context.numbering.marker_for(element)
                if parent_context.numbering
                else "- "
            )
            flow.indent, flow.marker = (
                indent + len(item_marker),
                (marker + item_marker)[-MAX_PADDING:],
            )
        elif tag in ("blockquote", "dd"):
            flow.indent += 2
    elif tag == "br":
        flow.break_line()
    if tag == "tr":
        parent_context.table.append([])

    for child_index, child in enumerate(_get_visible_children(element)):
        if isinstance(child, Element):
            yield _render_element(child, child_context)
        elif child_context.is_visible:
            text = (
                child.removeprefix("\n")
                if child_index == 0 and tag in PREFORMATTED_TAGS
                else child
            )
            child_context.flow.write(text, child_context.is_preformatted)

    if tag in CELL_TAGS:
        spans = (
            min(max(_parse_int_attribute(element, name, 1), 1), MAX_SPAN)
            for name in ("colspan", "rowspan")
        )
        align = style.get("text-align", attributes.get("align", "")).lower()
        parent_context.table[-1].append(
            _Cell(child_context.flow.finish(), *spans, align)
        )
    elif tag == "table":
        flow.write(
            "".join(f"{line}\n" for line in _render_table_lines(child_context.table)),
            is_preformatted=True,
        )
    if is_block:
        flow.end_block(has_margin)
        flow.indent, flow.marker = indent, flow.marker and marker


def _build_child_context(
    element: Element, tag: str, style: dict[str, str], context: _LayoutContext
) -> _LayoutContext:
    if "visibility" in style:
        context = context._replace(
            is_visible=style["visibility"] not in ("hidden", "collapse")
        )
    if tag in PREFORMATTED_TAGS or "white-space" in style:
        context = context._replace(
            is_preformatted=style.get("white-space", "pre").startswith(("pre", "break"))
        )
    if tag in LIST_TAGS:
        return context._replace(numbering=_ListNumbering(element))
    if tag in CELL_TAGS:
        return context._replace(
            flow=_TextFlow(), numbering=None, table_depth=context.table_depth + 1
        )
    return context._replace(table=[]) if tag == "table" else context


def _get_visible_children(element: Element) -> list[Element | str]:
    if element.tag == "details" and "open" not in element.attributes:
        return [
            child
            for child in element.children
            if isinstance(child, Element) and child.tag == "summary"
        ][:1]
    return element.children


def _render_table_lines(rows: list[list[_Cell]]) -> Iterator[str]:
    """Lay out cells on a grid, accounting for row spans, and yield lines padded to the column widths."""
    grid: list[list[tuple[int, _Cell]]] = []
    next_free_row: Counter[int] = Counter()
    for row_index, cells in enumerate(rows):
        grid.append([])
        column = 0
        for cell in cells:
            while next_free_row[column] > row_index:
                column += 1
            grid[-1].append((column, cell))
            for _ in range(cell.n_columns):
                next_free_row[column] = row_index + cell.n_rows
                column += 1

    column_widths = [0] * len(next_free_row)
    for column, cell in sorted(
        (entry for row in grid for entry in row), key=lambda entry: entry[1].n_columns
    ):
        if cell.lines:
            required_width = (
                min(max(map(_display_width, cell.lines)), MAX_COLUMN_WIDTH) + COLUMN_GAP
            )
            column_widths[column + cell.n_columns - 1] += max(
                required_width - sum(column_widths[column : column + cell.n_columns]), 0
            )
    column_offsets = [0, *accumulate(column_widths)]

    for row in grid:
        height = max((len(cell.lines) for _, cell in row), default=0)
        line_parts = [[] for _ in range(height)]
        line_widths = [0] * height
        for column, cell in row:
            for line_index, text in enumerate(cell.lines):
                text_width = _display_width(text)
                free_space = max(
                    column_offsets[column + cell.n_columns]
                    - column_offsets[column]
                    - COLUMN_GAP
                    - text_width,
                    0,
                )
                start = column_offsets[column] + {
                    "right": free_space,
                    "center": free_space // 2,
                }.get(cell.align, 0)
                padding = min(
                    max(
                        start - line_widths[line_index],
                        COLUMN_GAP if line_widths[line_index] else 0,
                    ),
                    MAX_PADDING,
                )
                line_parts[line_index].append(" " * padding + text)
                line_widths[line_index] += padding + text_width
        yield from map("".join, line_parts)


def _display_width(text: str) -> int:
    """Return the number of columns the text occupies in a monospace font."""
    if text.isascii():
        return len(text)
    return sum(
        1 + (unicodedata.east_asian_width(char) in "WF")
        for char in text
        if not unicodedata.combining(char)
    )


def _parse_int_attribute(element: Element, attribute: str, default: int) -> int:
    match = attribute in element.attributes and re.match(
        r"\s*(-?[0-9]{1,9})", element.attributes[attribute]
    )
    return int(match[1]) if match else default
