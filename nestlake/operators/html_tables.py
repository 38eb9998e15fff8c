"""Parsing of the tables in stored HTML pages into DataFrame rows."""

import html
import re
from collections.abc import Sequence
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame

from nestlake.operators.row_expansion import expand_text

# Matches the rest of a tag after its name; a quoted attribute value may contain '>'.
_TAG_END = r"""(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+>"""

_TABLE_TAG_NAME = r"/?t(?:able|r|d|h)[\s/>]"

# Matches comments, scripts, styles, declarations, and all tags other than table, tr, td and th.
_OTHER_MARKUP = re.compile(
    rf"<(?!{_TABLE_TAG_NAME})"
    rf"(?:!--.*?(?:-->|\Z)|(script|style)(?=[\s/>]).*?(?:</\1\s*>|\Z)|[!?][^>]*>|/?[a-z]{_TAG_END})",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)

# Captures a table tag and the text up to the next one. A cell's closing tag only terminates that text.
_TAG_AND_TEXT = re.compile(
    rf"<(t[dh]|/?t(?:able|r))(?=[\s/>]){_TAG_END}((?:[^<]+|<(?!{_TABLE_TAG_NAME}))*+)",
    re.IGNORECASE | re.ASCII,
)

_ROW_SCHEMA = pa.schema(
    {
        "table_no": pa.int32(),
        "row_no": pa.int32(),
        "cells": pa.list_(pa.string()),
        "is_header": pa.list_(pa.bool_()),
        "first_row_cells": pa.list_(pa.string()),
        "first_row_is_header": pa.list_(pa.bool_()),
    }
)


def parse_table_rows(
    pages: DataFrame, page: str, passthrough_cols: Sequence[str]
) -> DataFrame:
    """Parse every table in the HTML column ``page`` into one row per ``tr``, with ``passthrough_cols`` first.

    ``table_no`` indexes a page's tables in opening-tag order and ``row_no`` indexes a table's rows; both
    are 0-based. ``cells`` holds the cell text with tags stripped, entities decoded and whitespace
    normalized; ``is_header`` flags the ``th`` cells. The ``first_row_`` columns hold the same for row 0
    of the table, so that cells can be mapped to headers without a join. Closing tags may be missing.
    The content of a nested table belongs to the inner table only.
    """
    return expand_text(pages, page, passthrough_cols, _parse_page_rows, _ROW_SCHEMA)


@dataclass
class _TableState:
    """Parser state for one table: the raw cell text of each row, and whether a row or cell is open."""

    cells: list[list[str]] = field(default_factory=list)
    is_header: list[list[bool]] = field(default_factory=list)
    in_row: bool = False
    in_cell: bool = False

    def take_tag(self, tag: str) -> None:
        self.in_cell = tag in ("td", "th")
        if tag == "tr" or (self.in_cell and not self.in_row):
            self.cells.append([])
            self.is_header.append([])
            self.in_row = True
        if self.in_cell:
            self.cells[-1].append("")
            self.is_header[-1].append(tag == "th")
        elif tag == "/tr":
            self.in_row = False


def _parse_page_rows(page: str) -> list[tuple]:
    tables: list[_TableState] = []
    open_tables: list[_TableState] = []
    for raw_tag, text_after in _TAG_AND_TEXT.findall(_OTHER_MARKUP.sub("", page)):
        tag = raw_tag.lower()
        if tag == "table":
            tables.append(_TableState())
            open_tables.append(tables[-1])
        elif open_tables and tag == "/table":
            open_tables.pop()
        elif open_tables:
            open_tables[-1].take_tag(tag)
        if text_after and open_tables and open_tables[-1].in_cell:
            open_tables[-1].cells[-1][-1] += text_after

    rows = []
    for table_no, table in enumerate(tables):
        cleaned_rows = [
            [" ".join(html.unescape(cell).split()) for cell in row]
            for row in table.cells
        ]
        for row_no, (cells, is_header) in enumerate(zip(cleaned_rows, table.is_header)):
            rows.append(
                (
                    table_no,
                    row_no,
                    cells,
                    is_header,
                    cleaned_rows[0],
                    table.is_header[0],
                )
            )
    return rows
