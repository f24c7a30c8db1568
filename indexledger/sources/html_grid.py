"""Parse the first table of an HTML page into a grid of cell text.

Spark's XML functions reject typical HTML, and spanning cells require state across rows, so this
step runs in Python. It only extracts text; labels, footers and numbers are handled in Spark.
"""

import re
from collections.abc import Iterable, Iterator
from decimal import Decimal
from html import unescape
from typing import NamedTuple

import pyarrow as pa

# Closing slash, tag name, attributes, and the text up to the next piece of markup.
_Token = tuple[str, str, str, str]
# Attributes and text fragments.
_Cell = tuple[str, list[str]]
# Start column (inclusive), end column (exclusive) and text.
_PlacedCell = tuple[int, int, str | None]

_TOKEN = re.compile(
    r"""
    <(?: !--.*?(?:-->|\Z)
       | script(?=[\s/>]).*?(?:</script\s*>|\Z)
       | style(?=[\s/>]).*?(?:</style\s*>|\Z)
       | (/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>?
       | [!?/][^>]*>?
    )
    ((?:[^<]+|<(?![a-z!?/]))*+)
    """,
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_DISPLAY_NONE = re.compile(r"display\s*:\s*none", re.IGNORECASE)
_SPAN = re.compile(r"\s*0*([1-9][0-9]*)")

# Nesting depth of table elements. A start tag implicitly closes those of equal or greater depth.
_DEPTH = {"table": 0, "thead": 1, "tbody": 1, "tfoot": 1, "tr": 2, "td": 3, "th": 3}
# Void elements from the HTML standard, which cannot have content.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
# Keep batches small: as Python objects, cells use several times the memory of their markup.
_CELLS_PER_BATCH = 20_000


class Grid(NamedTuple):
    """A table compressed into runs of adjacent columns with no cell boundary between them.

    Run `n` covers the column range `[edges[n], edges[n + 1])`, and each row has one value per run.
    Memory use is therefore independent of how many columns a cell spans.
    """

    edges: list[int]
    rows: list[list[str | None]]


def _get_attribute(attributes: str, target_name: str) -> str:
    for name, *value_groups in _ATTRIBUTE.findall(attributes):
        if name.lower() == target_name:
            return "".join(value_groups)
    return ""


def _parse_span(attributes: str, name: str) -> int:
    match = _SPAN.match(_get_attribute(attributes, name))
    # Unlike `int`, `Decimal` has no limit on the number of digits it parses.
    return int(Decimal(match[1])) if match else 1


def _filter_visible_tokens(tokens: Iterable[_Token]) -> Iterator[_Token]:
    """Leave out the elements styled `display:none`, whether or not their end tag is written."""
    hidden_tag = None
    table_depth = hidden_table_depth = open_count = 0
    for closing, tag, attributes, text in tokens:
        tag = tag.lower()
        depth_delta = -1 if closing else 1
        closes_hidden = False
        if hidden_tag:
            in_same_table = 0 < table_depth == hidden_table_depth and (
                closing or tag != "table"
            )
            if in_same_table and _DEPTH.get(tag, 4) <= _DEPTH.get(hidden_tag, 3):
                hidden_tag = None
            elif tag == hidden_tag and (
                table_depth == hidden_table_depth or tag == "table"
            ):
                open_count += depth_delta
                closes_hidden = open_count == 0
        if not (hidden_tag or closing or tag in _VOID_TAGS) and attributes:
            if _DISPLAY_NONE.search(_get_attribute(attributes, "style")):
                hidden_tag = tag
                open_count = 1
                hidden_table_depth = table_depth
                closes_hidden = attributes.endswith("/") and tag not in _DEPTH
        if tag == "table":
            table_depth = max(table_depth + depth_delta, 0)
        if closes_hidden:
            hidden_tag = None
            yield "", "", "", text
        elif not hidden_tag:
            yield closing, tag, attributes, text


def _parse_table_rows(tokens: Iterable[_Token]) -> list[list[_Cell]]:
    """Parse the first table's rows in thead, tbody, tfoot order. Nested tables become cell text."""
    sections = {"thead": [], "tbody": [], "tfoot": []}
    section, row, fragments = sections["tbody"], None, None
    table_depth = 0
    for closing, tag, attributes, text in tokens:
        tag = tag.lower()
        if tag == "table":
            if closing and table_depth == 1:
                break
            table_depth = max(table_depth - 1, 0) if closing else table_depth + 1
        elif table_depth == 1 and tag in _DEPTH:
            fragments = None
            if tag in sections:
                section, row = sections["tbody" if closing else tag], None
            elif closing:
                row = None if tag == "tr" else row
            else:
                if tag == "tr" or row is None:
                    section.append(row := [])
                if tag != "tr":
                    row.append((attributes, fragments := []))
        if text and fragments is not None:
            fragments.append(unescape(text))
    return [row for rows in sections.values() for row in rows]


def _place_cells(rows: list[list[_Cell]]) -> list[list[_PlacedCell]]:
    """Resolve spans into the cells covering each row, placing each in the first free column."""
    placed_rows: list[list[_PlacedCell]] = [[] for _ in rows]
    for row_no, (cells, placed_row) in enumerate(zip(rows, placed_rows)):
        rowspan_ranges = sorted((cell[:2] for cell in placed_row), reverse=True)
        column = 0
        for attributes, fragments in cells:
            while rowspan_ranges and rowspan_ranges[-1][0] <= column:
                column = max(column, rowspan_ranges.pop()[1])
            text = " ".join("".join(fragments).split()) or None
            cell = column, column + 1, text
            if "span" in attributes.lower():
                cell = column, column + _parse_span(attributes, "colspan"), text
                for spanned_row in placed_rows[
                    row_no + 1 : row_no + _parse_span(attributes, "rowspan")
                ]:
                    spanned_row.append(cell)
            placed_row.append(cell)
            column = cell[1]
    return placed_rows


def table_grid(html: str | None) -> Grid:
    """Return the page's first table as rows of equal width, or no rows if it has no table.

    A spanning cell is repeated in every run it covers; if cells overlap, the earlier one takes
    precedence. Tags are stripped, entities decoded and whitespace collapsed. Empty and missing
    cells are `None`.
    """
    html = html or ""
    # A `</td>` directly before `<td` is redundant, and dropping it saves about a third of the tags.
    tokens = _TOKEN.findall(html.replace("</td><td", "<td"))
    placed_rows = _place_cells(
        _parse_table_rows(
            _filter_visible_tokens(tokens) if _DISPLAY_NONE.search(html) else tokens
        )
    )
    edges = sorted({0, *(end for cells in placed_rows for _, end, _ in cells)})
    run_by_edge = {edge: run for run, edge in enumerate(edges)}
    rows = [[None] * (len(edges) - 1) for _ in placed_rows]
    for row, cells in zip(rows, placed_rows):
        for start, end, text in reversed(cells):
            for run in range(run_by_edge[start], run_by_edge[end]):
                row[run] = text
    return Grid(edges, rows)


def replace_html_with_grid(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Parse and drop each batch's `html` column, appending `edges` and `grid` columns.

    Edges that overflow int32 become null. Each batch is yielded in small slices, so the number of
    parsed pages held in memory does not grow with the batch size.
    """
    for batch in batches:
        passthrough = batch.drop_columns("html")
        grids, cell_count = [], 0
        for end, page in enumerate(batch.column("html"), 1):
            grids.append(grid := table_grid(page.as_py()))
            cell_count += (len(grid.rows) + 1) * len(grid.edges)
            if cell_count >= _CELLS_PER_BATCH or end == batch.num_rows:
                yield _with_grids(passthrough[end - len(grids) : end], grids)
                grids, cell_count = [], 0


def _with_grids(pages: pa.RecordBatch, grids: list[Grid]) -> pa.RecordBatch:
    edges = [[edge if edge < 2**31 else None for edge in grid.edges] for grid in grids]
    rows = [grid.rows for grid in grids]
    pages = pages.append_column("edges", pa.array(edges, pa.list_(pa.int32())))
    return pages.append_column("grid", pa.array(rows, pa.list_(pa.list_(pa.string()))))
