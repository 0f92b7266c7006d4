"""Extract the visible text of HTML pages, laid out as in a text-mode browser."""

import re
import unicodedata
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from kerbline.llm import html_tree
from kerbline.llm.batches import prepare_tasks
from kerbline.llm.html_tree import (
    BLOCK_TAGS,
    CELLS,
    HEADING_TAGS,
    LIST_TAGS,
    PREFORMATTED_TAGS,
    SECTIONS,
    Element,
)

# Layout is capped at the width of a very wide screen to keep padding bounded relative to the text.
# If a cell's line exceeds this width, the next cell starts below it, in its own column.
MAX_COLUMN_WIDTH = 200
# Columns that would start beyond this offset wrap to the start of a new line.
MAX_LINE_WIDTH = 2000
# Maximum indentation of nested lists and blockquotes.
MAX_INDENT = 80
# Maximum colspan allowed by the HTML standard.
MAX_COLSPAN = 1000

_PARAGRAPH_BREAK_TAGS = HEADING_TAGS | {
    "blockquote",
    "dl",
    "figure",
    "hr",
    "p",
    "pre",
    "table",
}
_LINE_BREAK_TAGS = BLOCK_TAGS | {"caption", "optgroup", "option", "textarea", "tr"}
_INDENTED_TAGS = {"blockquote", "dd"}
_WHITESPACE_PATTERN = re.compile(r"[\t\n\f][ \t\n\f]*| [ \t\n\f]+")
_INTEGER_PATTERN = re.compile(r"\s*(-?[0-9]{1,9})")

# A render task is a generator that yields subtasks, each of which must finish before it resumes.
_RenderTask = Iterator["_Drawing"]


def extract_text(pages: DataFrame) -> DataFrame:
    """Add a `text` column with all visible text of each page's `html`, including boilerplate.

    Scripts, styles, the head, comments and elements hidden by attribute or inline style are
    omitted. Block elements start a new line, and paragraphs and headings are surrounded by blank
    lines. List items are bulleted or numbered and indented, table cells are aligned in columns, and
    `pre` preserves whitespace. Text is never truncated or wrapped: cells that do not fit side by
    side continue in their columns on the next line, and indentation is capped at `MAX_INDENT`.

    Null HTML produces null, and empty HTML produces an empty string. Pages of any length or nesting
    depth are rendered in full, even with malformed markup. Rows are rendered independently and are
    not deduplicated. Other columns pass through, but an existing `text` column is overwritten.
    Empty input produces an empty result.
    """

    @arrow_udf("string")
    def render_pages(html_batch: pa.Array) -> pa.Array:
        texts = [
            None if page is None else render(page)
            for page in (s.as_py() for s in html_batch)
        ]
        return pa.array(texts, pa.string())

    prepare_tasks(pages.sparkSession)
    return pages.withColumn("text", render_pages(make_valid_utf8("html")))


def render(page: str) -> str:
    """Render one HTML page as plain text."""
    page = (
        page.removeprefix("\ufeff")
        .replace("\r\n", "\n")
        .replace("\r", "\n")
        .replace("\0", "")
    )
    buffer = _TextBuffer()
    _run_render_task(buffer.draw_whole(html_tree.parse(page)))
    return "\n".join(buffer.lines)


def _run_render_task(task: _RenderTask) -> None:
    """Run nested tasks on an explicit stack, as page depth can exceed Python's recursion limit."""
    stack = [task]
    while stack:
        if subtask := next(stack[-1], None):
            stack.append(subtask)
        else:
            stack.pop()


class _TextBuffer:
    """Accumulates rendered lines. Breaks are deferred until text follows, so margins collapse."""

    def __init__(self):
        self.lines: list[str] = []
        self._parts: list[str] = []
        self._n_blank = 0
        self._indent = self._first_indent = ""
        # Next item number for each open list, or None for an unordered list.
        self._numbers: list[int | None] = []

    def draw_whole(self, element: Element) -> _RenderTask:
        yield from self.draw_children(element, False)
        self.set_apart(1)

    def draw_children(self, element: Element, preformatted: bool) -> _RenderTask:
        for child in element.children:
            if isinstance(child, Element):
                yield self._draw(child, preformatted)
            elif preformatted:
                self._write_lines(child.split("\n"))
            else:
                text = _WHITESPACE_PATTERN.sub(" ", child)
                after_space = not self._parts or self._parts[-1].endswith(" ")
                self._write(text.lstrip(" ") if after_space else text)

    def set_apart(self, n_breaks: int) -> None:
        """End the current line if `n_breaks` is nonzero, and queue a blank line if it is 2."""
        if n_breaks and self._parts:
            self._break_line()
        self._n_blank = max(self._n_blank, n_breaks - 1)

    def _draw(self, element: Element, preformatted: bool) -> _RenderTask:
        tag = element.tag
        if tag == "br":
            self._break_line()
            return
        n_breaks = self._margin(element)
        self.set_apart(n_breaks)
        if (
            tag in PREFORMATTED_TAGS
            and element.children
            and isinstance(element.children[0], str)
        ):
            element.children[0] = element.children[0].removeprefix("\n")
        preformatted |= tag in PREFORMATTED_TAGS or element.style.get(
            "white-space", ""
        ).startswith("pre")
        if tag == "table":
            yield from self._draw_table(element)
        elif tag in LIST_TAGS:
            self._numbers.append(
                _get_int_attribute(element, "start", 1) if tag == "ol" else None
            )
            yield from self.draw_children(element, preformatted)
            self._numbers.pop()
        elif n_breaks and (tag == "li" or tag in _INDENTED_TAGS):
            marker = self._marker(element) if tag == "li" else "  "
            yield from self._draw_indented(element, marker, preformatted)
        else:
            yield from self.draw_children(element, preformatted)
        self.set_apart(n_breaks)

    def _margin(self, element: Element) -> int:
        display = element.style.get("display", "")
        if display.startswith("inline"):
            return 0
        if element.tag in _PARAGRAPH_BREAK_TAGS or (
            element.tag in LIST_TAGS and not self._numbers
        ):
            return 2
        return int(
            element.tag in _LINE_BREAK_TAGS or display in ("block", "flex", "grid")
        )

    def _marker(self, item: Element) -> str:
        if not self._numbers or self._numbers[-1] is None:
            return "* "
        number = _get_int_attribute(item, "value", self._numbers[-1])
        self._numbers[-1] = number + 1
        return f"{number}. "

    def _draw_indented(
        self, element: Element, marker: str, preformatted: bool
    ) -> _RenderTask:
        depth = len(self._indent)
        self._indent = " " * min(depth + len(marker), MAX_INDENT)
        self._first_indent = self._first_indent[:MAX_INDENT] + marker
        yield from self.draw_children(element, preformatted)
        self._indent, self._first_indent = (
            self._indent[:depth],
            self._first_indent[:depth],
        )

    def _draw_table(self, table: Element) -> _RenderTask:
        """Render a table, placing the caption and any other non-cell content above it."""
        rows, non_cell_content = [], Element("div")
        stack = table.children[::-1]
        while stack:
            child = stack.pop()
            tag = child.tag if isinstance(child, Element) else None
            if tag == "tr":
                rows.append([])
            if tag == "tr" or tag in SECTIONS:
                stack += reversed(child.children)
            elif tag in CELLS and rows:
                cell_buffer = _TextBuffer()
                yield cell_buffer.draw_whole(child)
                rows[-1].append((child, cell_buffer.lines))
            else:
                non_cell_content.children.append(child)
        yield from self.draw_children(non_cell_content, False)
        self.set_apart(1)
        self._write_lines(_format_table_grid(_build_table_grid(rows)))

    def _write_lines(self, lines: list[str]) -> None:
        for line_idx, line in enumerate(lines):
            if line_idx:
                self._break_line()
            self._write(line)

    def _write(self, text: str) -> None:
        if not text:
            return
        if not self._parts:
            self.lines += [""] * (self._n_blank if self.lines else 0)
            self._parts.append(self._first_indent)
            self._n_blank, self._first_indent = 0, self._indent
        self._parts.append(text)

    def _break_line(self) -> None:
        if self._parts:
            self.lines.append("".join(self._parts).replace("\xa0", " ").rstrip(" "))
            self._parts = []
        else:
            self._n_blank += 1


def _get_int_attribute(element: Element, attribute: str, default: int) -> int:
    match = _INTEGER_PATTERN.match(element.attributes.get(attribute, ""))
    return int(match[1]) if match else default


def _build_table_grid(
    rows: list[list[tuple[Element, list[str]]]],
) -> list[list[tuple[int, int, list[str]]]]:
    """Resolve row and column spans into (start column, exclusive end column, lines) per cell."""
    # `rowspans` maps the start column of a multi-row cell to its exclusive end row and end column.
    grid, rowspans = [], {}
    for row_idx, cells in enumerate(rows):
        grid.append([])
        column = 0
        for cell, lines in cells:
            while column in rowspans and rowspans[column][0] > row_idx:
                column = rowspans[column][1]
            end = column + min(
                max(1, _get_int_attribute(cell, "colspan", 1)), MAX_COLSPAN
            )
            if (n_rows := _get_int_attribute(cell, "rowspan", 1)) > 1:
                rowspans[column] = row_idx + n_rows, end
            grid[-1].append((column, end, lines))
            column = end
    return grid


def _compute_column_offsets(
    grid: list[list[tuple[int, int, list[str]]]],
) -> dict[int, tuple[int, int]]:
    """Map each column to its (wrap index, character offset).

    A column starts two spaces after the widest cell that ends before it. The wrap index increases
    each time the offset would exceed `MAX_LINE_WIDTH`.
    """
    cells_by_end = defaultdict(set)
    for row in grid:
        for column, end, lines in row:
            widths = [
                width
                for width in map(_display_width, lines)
                if width <= MAX_COLUMN_WIDTH
            ]
            cells_by_end.setdefault(column, set())
            cells_by_end[end].add((column, max(widths, default=0) + 2 * bool(lines)))
    starts, start = {}, (0, 0)
    for column, cells in sorted(cells_by_end.items()):
        start = max(
            [
                start,
                *(
                    (starts[first_col][0], starts[first_col][1] + width)
                    for first_col, width in cells
                ),
            ]
        )
        starts[column] = start = (
            start if start[1] <= MAX_LINE_WIDTH else (start[0] + 1, 0)
        )
    return starts


def _format_table_grid(grid: list[list[tuple[int, int, list[str]]]]) -> list[str]:
    if all(column == 0 for row in grid for column, _, _ in row):
        return [line for row in grid for _, _, lines in row for line in lines]
    starts, output_lines = _compute_column_offsets(grid), []
    for row in grid:
        # Side-by-side cells start at line `top`; `line_widths` is the width used on each line.
        top, line_widths, prev_wrap_idx = len(output_lines), [], 0
        for column, _, lines in row:
            wrap_idx, offset = starts[column]
            if wrap_idx != prev_wrap_idx or any(
                n and n + 2 > offset for n in line_widths[: len(lines)]
            ):
                top, line_widths, prev_wrap_idx = len(output_lines), [], wrap_idx
            line_widths += [0] * (len(lines) - len(line_widths))
            output_lines += (
                [] for _ in range(top + len(line_widths) - len(output_lines))
            )
            for line_idx, line in enumerate(lines):
                output_lines[top + line_idx] += (
                    " " * (offset - line_widths[line_idx]),
                    line,
                )
                line_widths[line_idx] = offset + _display_width(line)
    return list(map("".join, output_lines))


def _display_width(line: str) -> int:
    """Return the display width of a line in a monospace font."""
    if line.isascii():
        return len(line)
    base_chars = (
        character for character in line if not unicodedata.combining(character)
    )
    return sum(
        1 + (unicodedata.east_asian_width(character) in ("W", "F"))
        for character in base_chars
    )
