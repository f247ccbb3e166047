"""Render an element tree as lines of plain text."""

import re
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass, replace

from corvane.llm.html.tree import (
    BLOCKS,
    CELLS,
    LISTS,
    PREFORMATTED,
    ROW_GROUPS,
    SPACED_BLOCKS,
    Element,
)

_WHITESPACE_PATTERN = re.compile(r"[ \t\n\f]{2,}|[\t\n\f]")
_INTEGER_PATTERN = re.compile(r"\s*(-?[0-9]{1,9})")
_BLOCK_DISPLAYS = ("block", "flex", "grid", "list-item", "table", "table-row")
_LINE_BREAKING_TAGS = BLOCKS | {"caption", "option", "td", "th", "tr"}
_INDENTS = {"blockquote": "  ", "dd": "  "}
_CELL_SEPARATOR = " | "
# Cap padding so that one huge cell or span cannot inflate every row. Text is never truncated.
_MAX_COLUMN_WIDTH = 60
_MAX_CELL_SPAN = 64


@dataclass
class _ListCounter:
    """The number of a list's next item, or None for an unordered list."""

    upcoming: int | None


@dataclass(frozen=True, slots=True)
class _RenderContext:
    """Rendering state that an element inherits from its ancestors."""

    is_visible: bool = True
    keeps_spaces: bool = False
    numbering: _ListCounter | None = None


def render(body: Element) -> str:
    """Return the visible text of a tree, without leading or trailing blank lines."""
    return "\n".join(_render_lines(body, _RenderContext()))


class _LineBuffer:
    """Accumulates output lines. Block margins collapse and are emitted only if more text follows."""

    def __init__(self) -> None:
        self._lines: list[str] = []
        self._parts: list[str] = []
        self._wants_blank = False

    def write(self, text: str, keeps_spaces: bool) -> None:
        if keeps_spaces:
            *complete_lines, text = text.split("\n")
            for line in complete_lines:
                self._parts.append(line)
                self.break_line()
        else:
            text = _WHITESPACE_PATTERN.sub(" ", text)
            if not self._parts or self._parts[-1].endswith(" "):
                text = text.lstrip(" ")
        if text:
            self._parts.append(text)

    def break_line(self) -> None:
        self.place(["".join(self._parts)])
        self._parts = []

    def end_block(self, blank_line: bool = False) -> None:
        if self._parts:
            self.break_line()
        self._wants_blank |= blank_line

    def place(self, lines: list[str]) -> None:
        if lines:
            if self._wants_blank and self._lines and self._lines[-1]:
                self._lines.append("")
            self._lines += [line.rstrip(" ") for line in lines]
            self._wants_blank = False

    def finish(self) -> list[str]:
        self.end_block()
        non_blank = [i for i, line in enumerate(self._lines) if line]
        return self._lines[non_blank[0] : non_blank[-1] + 1] if non_blank else []


def _render_lines(element: Element, context: _RenderContext) -> list[str]:
    buffer = _LineBuffer()
    _render_children(buffer, element, context)
    return buffer.finish()


def _render_children(
    buffer: _LineBuffer, element: Element, context: _RenderContext
) -> None:
    children = element.children
    if element.tag == "details" and "open" not in element.attributes:
        children = [
            c for c in children if isinstance(c, Element) and c.tag == "summary"
        ][:1]
    elif element.tag in PREFORMATTED and children and isinstance(children[0], str):
        children = [children[0].removeprefix("\n"), *children[1:]]
    for child in children:
        _render_node(buffer, child, context)


def _render_node(
    buffer: _LineBuffer, node: Element | str, parent_context: _RenderContext
) -> None:
    if isinstance(node, str):
        buffer.write(
            node if parent_context.is_visible else " ", parent_context.keeps_spaces
        )
        return
    if not node.is_displayed:
        return
    tag = node.tag
    context = _inherit_context(parent_context, node)
    display = node.style("display")
    if tag == "br":
        buffer.break_line()
    elif (
        display in _BLOCK_DISPLAYS
        or tag in _LINE_BREAKING_TAGS
        and not display.startswith("inline")
    ):
        has_margin = tag in SPACED_BLOCKS and not (
            tag in LISTS and parent_context.numbering
        )
        buffer.end_block(has_margin)
        if tag == "table":
            rows = list(_iter_table_rows(buffer, node, context))
            buffer.end_block()
            buffer.place(_format_table(rows))
        elif prefix := (
            _next_list_marker(node, context.numbering)
            if tag == "li"
            else _INDENTS.get(tag)
        ):
            lines = _render_lines(node, context)
            buffer.place(
                [
                    (" " * len(prefix) if i else prefix) + line
                    for i, line in enumerate(lines)
                ]
            )
        else:
            _render_children(buffer, node, context)
        buffer.end_block(has_margin)
    else:
        _render_children(buffer, node, context)


def _inherit_context(context: _RenderContext, element: Element) -> _RenderContext:
    if element.tag in LISTS:
        start = (
            _parse_int_attribute(element, "start", 1) if element.tag == "ol" else None
        )
        context = replace(context, numbering=_ListCounter(start))
    elif element.tag in PREFORMATTED:
        context = replace(context, keeps_spaces=True)
    if "style" in element.attributes:
        if (visibility := element.style("visibility")) in (
            "visible",
            "hidden",
            "collapse",
        ):
            context = replace(context, is_visible=visibility == "visible")
        if white_space := element.style("white-space"):
            context = replace(
                context, keeps_spaces=white_space.startswith(("pre", "break-spaces"))
            )
    return context


def _parse_int_attribute(element: Element, name: str, default: int) -> int:
    match = _INTEGER_PATTERN.match(element.attributes.get(name, ""))
    return int(match[1]) if match else default


def _next_list_marker(item: Element, counter: _ListCounter | None) -> str:
    if counter is None or counter.upcoming is None:
        return "- "
    number = _parse_int_attribute(item, "value", counter.upcoming)
    counter.upcoming = number + 1
    return f"{number}. "


@dataclass
class _TableCell:
    lines: list[str]
    n_columns: int = 1
    n_rows: int = 1


def _iter_table_rows(
    buffer: _LineBuffer, element: Element, context: _RenderContext
) -> Iterator[list[_TableCell]]:
    """Yield a table's rows. The caption and any content outside cells render above the table."""
    cells = []
    for child in element.children:
        if isinstance(child, str) or child.tag not in CELLS | ROW_GROUPS | {
            "form",
            "tr",
        }:
            _render_node(buffer, child, context)
        elif child.is_displayed and child.tag in CELLS:
            colspan = min(
                max(_parse_int_attribute(child, "colspan", 1), 1), _MAX_CELL_SPAN
            )
            lines = _render_lines(child, _inherit_context(context, child))
            cells.append(
                _TableCell(lines, colspan, _parse_int_attribute(child, "rowspan", 1))
            )
        elif child.is_displayed:
            yield from _iter_table_rows(buffer, child, _inherit_context(context, child))
    if cells:
        yield cells


def _format_table(rows: list[list[_TableCell]]) -> list[str]:
    """Format a table as lines of text, sizing each column to its widest cell."""
    grid, widths = _grid(rows), {}

    def get_span_width(first_col: int, cell: _TableCell) -> int:
        spanned = range(first_col, first_col + cell.n_columns)
        return sum(
            widths.get(column, 0) + len(_CELL_SEPARATOR) for column in spanned
        ) - len(_CELL_SEPARATOR)

    for first_col, cell in sorted(
        (slot for row in grid for slot in row), key=lambda s: s[1].n_columns
    ):
        required_width = min(
            max(map(_display_width, cell.lines), default=0), _MAX_COLUMN_WIDTH
        )
        last_col = first_col + cell.n_columns - 1
        widths[last_col] = widths.get(last_col, 0) + max(
            required_width - get_span_width(first_col, cell), 0
        )

    lines = []
    for row in grid:
        slots = [
            (cell.lines, get_span_width(first_col, cell)) for first_col, cell in row
        ]
        for i in range(max(len(cell_lines) for cell_lines, _ in slots)):
            while len(slots[-1][0]) <= i:
                slots.pop()
            texts = [
                ("".join(cell_lines[i : i + 1]), width) for cell_lines, width in slots
            ]
            padded = (
                text + " " * (width - _display_width(text)) for text, width in texts
            )
            lines.append(_CELL_SEPARATOR.join(padded))
    return lines


def _grid(rows: list[list[_TableCell]]) -> list[list[tuple[int, _TableCell]]]:
    """Return each row as (first column, cell) pairs, with empty placeholders under rowspans."""
    grid, occupied_until = [], [0] * _MAX_CELL_SPAN
    for row_index, cells in enumerate(rows):
        slots, column = [], 0
        for cell in cells:
            while column < _MAX_CELL_SPAN and occupied_until[column] > row_index:
                slots.append((column, _TableCell([])))
                column += 1
            slots.append((column, cell))
            for spanned_col in range(
                column, min(column + cell.n_columns, _MAX_CELL_SPAN)
            ):
                occupied_until[spanned_col] = row_index + cell.n_rows
            column += cell.n_columns
        grid.append(slots)
    return grid


def _display_width(text: str) -> int:
    """Return the width in terminal columns: two per wide character, zero per combining one."""
    if text.isascii():
        return len(text)
    base_chars = (c for c in text if not unicodedata.combining(c))
    return sum(1 + (unicodedata.east_asian_width(c) in ("F", "W")) for c in base_chars)
