"""Extract visible text from HTML, preserving the layout a text browser would produce.

Block elements start a new line; paragraphs, headings, lists and tables are separated by a blank
line. List items get a marker and a hanging indent, and table cells are aligned in columns.
Boilerplate such as menus and footers is not removed; that is left to the quality filters.
"""

from __future__ import annotations

import re
import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from itertools import count
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from roamlens.llm.batches import map_texts
from roamlens.llm.columns import sanitize_text, expand_struct
from roamlens.llm.html_tree import (
    BLOCK_TAGS,
    CELL_TAGS,
    HEADING_TAGS,
    LIST_TAGS,
    ROW_GROUP_TAGS,
    Element,
    HtmlTree,
)

# Wider cells overflow their column, since padding to their width could multiply the output size.
MAX_PADDED_WIDTH = 80
MAX_SPANNED_COLUMNS = 64
COLUMN_GAP = 2

# Tags grouped by rendering: hidden, whitespace-preserving, with margins, and line-breaking.
_HIDDEN_TAGS = frozenset(
    """audio canvas datalist defs desc iframe metadata noembed noframes noscript rp script style
    template title video""".split()
)
_PREFORMATTED_TAGS = frozenset({"pre", "textarea", "xmp"})
_BLANK_LINE_TAGS = (
    HEADING_TAGS
    | LIST_TAGS
    | {"blockquote", "dl", "figure", "hr", "p", "pre", "table", "xmp"}
)
_LINE_BREAK_TAGS = BLOCK_TAGS | CELL_TAGS | {"caption", "option", "textarea", "tr"}

_COLLAPSIBLE_WHITESPACE = re.compile(r"[ \t\n\r\f]+")
_CSS_DECLARATION = re.compile(
    r"(?<![\w-])(display|visibility|white-space)\s*:\s*([a-z-]+)"
)
_CSS_COMMENT = re.compile(r"/\*.*?(?:\*/|\Z)", re.DOTALL)
_INTEGER_PATTERN = re.compile(r"\s*(-?[0-9]{1,9})")


def extract_text(pages: DataFrame) -> DataFrame:
    """Add `title` and visible `text` columns, extracted from each page's full `html`.

    Rows are rendered independently, so duplicates and null IDs are preserved. Null or empty HTML
    yields empty text, and a missing title yields null. Malformed HTML never raises an error.
    Existing `title` and `text` columns are overwritten.
    """

    def render_batch(html_batch: pa.Array) -> pa.Array:
        struct_type = pa.struct({"title": html_batch.type, "text": html_batch.type})
        return pa.array([render(html) for html in html_batch.to_pylist()], struct_type)

    return expand_struct(
        pages,
        map_texts(sanitize_text("html"), render_batch, "title string, text string"),
    )


def render(html: str) -> tuple[str | None, str]:
    """Return the title and visible text of a single page."""
    tree = HtmlTree(html)
    flow = _TextFlow(_parse_css_rules(tree.style_sheets))
    flow.add_children(tree.body, _RenderContext())
    return tree.title, "\n".join(flow.finish()).replace("\xa0", " ")


class _RenderContext(NamedTuple):
    """Rendering state inherited from the parent. `next_number` is shared by a list's items."""

    visible: bool = True
    preformatted: bool = False
    in_item: bool = False
    next_number: list[int] | None = None


class _Cell(NamedTuple):
    column: int
    span: int
    lines: list[str]


class _TextFlow:
    """Accumulates the rendered lines of a page, list item or table cell."""

    def __init__(self, rules: dict[str, dict[str, str]]):
        self._rules = rules
        self._lines: list[str] = []
        self._pieces: list[str] = []
        self._set_off = False

    def finish(self) -> list[str]:
        self._end_block()
        non_empty = [i for i, line in enumerate(self._lines) if line]
        return self._lines[non_empty[0] : non_empty[-1] + 1] if non_empty else []

    def add_children(self, element: Element, ctx: _RenderContext) -> None:
        for child in element.children:
            self._add(child, ctx)

    def _add(self, node: Element | str, ctx: _RenderContext) -> None:
        if isinstance(node, str):
            self._write(node if ctx.visible else " ", ctx.preformatted)
            return
        display, ctx = self._style(node, ctx)
        if display == "none":
            return
        if node.name == "br":
            self._end_line()
        elif display.startswith("inline") and node.name != "table":
            self.add_children(node, ctx)
        else:
            has_margin = node.name in _BLANK_LINE_TAGS and not (
                ctx.in_item and node.name in LIST_TAGS
            )
            self._end_block(has_margin)
            self._add_block(node, ctx)
            self._end_block(has_margin)

    def _add_block(self, block: Element, ctx: _RenderContext) -> None:
        if block.name == "table":
            self._put(_align_table(list(self._grid(block, ctx))))
        elif block.name in LIST_TAGS:
            counter = (
                [_parse_int_attribute(block, "start", 1)]
                if block.name == "ol"
                else None
            )
            self.add_children(block, ctx._replace(next_number=counter))
        elif block.name == "li":
            marker = "- "
            if ctx.next_number:
                number = _parse_int_attribute(block, "value", ctx.next_number[0])
                marker, ctx.next_number[0] = f"{number}. ", number + 1
            lines = self._inner_lines(block, ctx._replace(in_item=True))
            indented = (" " * len(marker) + line for line in lines[1:])
            self._put([marker + lines[0], *indented] if lines else [])
        elif block.name == "details" and "open" not in block.attributes:
            for child in block.children:
                if isinstance(child, Element) and child.name == "summary":
                    self._add(child, ctx)
        else:
            self.add_children(block, ctx)

    def _style(
        self, element: Element, ctx: _RenderContext
    ) -> tuple[str, _RenderContext]:
        """Resolve the element's `display` value and the context its children inherit."""
        tag, attributes = element.name, element.attributes
        is_closed_dialog = tag == "dialog" and "open" not in attributes
        if tag in _HIDDEN_TAGS or "hidden" in attributes or is_closed_dialog:
            return "none", ctx
        style = {"white-space": "pre"} if tag in _PREFORMATTED_TAGS else {}
        if self._rules:
            class_selectors = (
                f".{name}" for name in attributes.get("class", "").split()
            )
            for selector in (tag, *class_selectors, f"#{attributes.get('id', '')}"):
                style |= self._rules.get(selector, {}) | self._rules.get(
                    tag + selector, {}
                )
        if "style" in attributes:
            style.update(_CSS_DECLARATION.findall(attributes["style"].lower()))
        if style.get("visibility") in ("visible", "hidden", "collapse"):
            ctx = ctx._replace(visible=style["visibility"] == "visible")
        if "white-space" in style:
            ctx = ctx._replace(preformatted=style["white-space"].startswith("pre"))
        return (
            style.get("display", "block" if tag in _LINE_BREAK_TAGS else "inline"),
            ctx,
        )

    def _parts(
        self, parent: Element, tags: set[str], ctx: _RenderContext
    ) -> Iterator[tuple[Element, _RenderContext]]:
        """Yield the displayed rows or cells. Any other content is rendered above the table."""
        for child in parent.children:
            if isinstance(child, str) or child.name not in tags | ROW_GROUP_TAGS | {
                "form"
            }:
                self._add(child, ctx)
            elif (resolved := self._style(child, ctx))[0] != "none":
                if child.name in tags:
                    yield child, resolved[1]
                else:
                    yield from self._parts(child, tags, resolved[1])

    def _grid(self, table: Element, ctx: _RenderContext) -> Iterator[list[_Cell]]:
        next_free_row: dict[int, int] = {}
        for row_index, (row, row_ctx) in enumerate(self._parts(table, {"tr"}, ctx)):
            cells, column = [], 0
            for cell, cell_ctx in self._parts(row, CELL_TAGS, row_ctx):
                column = next(
                    i for i in count(column) if next_free_row.get(i, 0) <= row_index
                )
                colspan = min(
                    max(_parse_int_attribute(cell, "colspan", 1), 1),
                    MAX_SPANNED_COLUMNS,
                )
                cells.append(_Cell(column, colspan, self._inner_lines(cell, cell_ctx)))
                for spanned in range(
                    column, min(column + colspan, MAX_SPANNED_COLUMNS)
                ):
                    next_free_row[spanned] = row_index + _parse_int_attribute(
                        cell, "rowspan", 1
                    )
                column += colspan
            yield cells

    def _inner_lines(self, element: Element, ctx: _RenderContext) -> list[str]:
        inner_flow = _TextFlow(self._rules)
        inner_flow.add_children(element, ctx)
        return inner_flow.finish()

    def _write(self, text: str, preformatted: bool) -> None:
        if preformatted:
            *complete_lines, text = text.split("\n")
            for line in complete_lines:
                self._pieces.append(line)
                self._end_line()
        else:
            if "  " in text or not text.isprintable():
                text = _COLLAPSIBLE_WHITESPACE.sub(" ", text)
            if not self._pieces or self._pieces[-1].endswith(" "):
                text = text.lstrip(" ")
        if text:
            self._pieces.append(text)

    def _put(self, lines: list[str]) -> None:
        self._end_block()
        for line in lines:
            self._pieces.append(line)
            self._end_line()

    def _end_line(self) -> None:
        line, self._pieces = "".join(self._pieces).rstrip(" \t\xa0"), []
        if self._set_off and line and self._lines and self._lines[-1]:
            self._lines.append("")
        self._lines.append(line)
        self._set_off = False

    def _end_block(self, has_margin: bool = False) -> None:
        if self._pieces:
            self._end_line()
        self._set_off |= has_margin


def _parse_int_attribute(element: Element, attribute: str, default: int) -> int:
    match = _INTEGER_PATTERN.match(element.attributes.get(attribute, ""))
    return int(match[1]) if match else default


def _display_width(text: str) -> int:
    """Return the display width, counting wide East Asian characters as 2, combining marks as 0."""
    if text.isascii():
        return len(text)
    base_chars = (char for char in text if not unicodedata.combining(char))
    return sum(1 + (unicodedata.east_asian_width(char) in "WF") for char in base_chars)


def _align_table(grid: list[list[_Cell]]) -> list[str]:
    """Render a table as aligned lines. Each column starts after the widest preceding cell."""
    cells_by_end_column = defaultdict(list)
    for cell in (cell for row in grid for cell in row if cell.lines):
        cells_by_end_column[cell.column + cell.span].append(cell)
        cells_by_end_column.setdefault(cell.column, [])
    offsets, offset = {}, 0
    for column in sorted(cells_by_end_column):
        for cell in cells_by_end_column[column]:
            width = min(max(map(_display_width, cell.lines)), MAX_PADDED_WIDTH)
            offset = max(offset, offsets[cell.column] + width + COLUMN_GAP)
        offsets[column] = offset
    lines = []
    for row in grid:
        fragments, line_widths = defaultdict(list), defaultdict(int)
        for cell in row:
            for i, text in enumerate(cell.lines):
                padding = max(
                    offsets[cell.column] - line_widths[i], COLUMN_GAP * (i in fragments)
                )
                padding = min(padding, 4 * MAX_PADDED_WIDTH)
                fragments[i] += [" " * padding, text]
                line_widths[i] += padding + _display_width(text)
        lines += ["".join(line) for line in fragments.values()]
    return lines


def _parse_css_rules(style_sheets: list[str]) -> dict[str, dict[str, str]]:
    """Return CSS declarations keyed by selector, skipping conditional rules such as `@media`."""
    rules: dict[str, dict[str, str]] = {}
    for sheet in style_sheets:
        tokens = re.split("([{}])", _CSS_COMMENT.sub("", sheet))
        depth = 0
        selectors = ""
        for text, brace in zip(tokens[::2], tokens[1::2]):
            if brace == "{" and depth == 0:
                selectors = text.rpartition(";")[2]
            elif (
                brace == "}"
                and depth == 1
                and (style := _CSS_DECLARATION.findall(text.lower()))
            ):
                for selector in selectors.split(","):
                    rules.setdefault(selector.strip(), {}).update(style)
            depth = max(0, depth + (1 if brace == "{" else -1))
    return rules
