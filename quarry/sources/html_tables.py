"""Rows of the first table of stored HTML pages.

Pages are rows of a DataFrame (an id and the page text), so a folder of millions of pages is
parsed in parallel, one partition per task, with the standard-library HTML parser.  Only the
first top-level ``<table>`` of a page is read: its ``th`` row is the header and every ``tr``
with ``td`` cells is a data row.  A cell's text is all the text inside it, nested tags
included, with character references decoded and white space kept as it is.
"""

from __future__ import annotations

from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROWS_SCHEMA = "page_id bigint, row_pos int, header array<string>, cells array<string>"


class _FirstTable(HTMLParser):
    def __init__(self, first_row_header: bool = False) -> None:
        super().__init__(convert_charrefs=True)
        self.first_row_header = first_row_header
        self.depth = 0          # nesting depth of <table> elements
        self.done = False       # the first table has closed
        self.header: list[str] | None = None
        self.rows: list[list[str]] = []
        self._row: list[str] | None = None
        self._row_is_header = False
        self._cell: list[str] | None = None

    def handle_starttag(self, tag, attrs):
        if self.done:
            return
        if tag == "table":
            self.depth += 1
        elif self.depth == 1 and tag == "tr":
            self._row, self._row_is_header = [], False
        elif self.depth == 1 and tag in ("td", "th") and self._row is not None:
            self._close_cell()
            self._cell = []
            self._row_is_header = self._row_is_header or tag == "th"

    def handle_endtag(self, tag):
        if self.done:
            return
        if tag == "table":
            if self.depth == 1:
                self._close_row()
                self.done = True
            self.depth = max(0, self.depth - 1)
        elif self.depth == 1 and tag in ("td", "th"):
            self._close_cell()
        elif self.depth == 1 and tag == "tr":
            self._close_row()

    def handle_data(self, data):
        if self._cell is not None and not self.done:
            self._cell.append(data)

    def _close_cell(self):
        if self._cell is not None and self._row is not None:
            self._row.append("".join(self._cell))
        self._cell = None

    def _close_row(self):
        self._close_cell()
        if self._row is None:
            return
        if self.first_row_header and self.header is None and self._row:
            self.header = self._row
        elif self._row_is_header and self.header is None:
            self.header = self._row
        elif not self._row_is_header and self._row:
            self.rows.append(self._row)
        self._row = None


def parse_first_table(html: str | None, first_row_header: bool = False) -> tuple[list[str] | None, list[list[str]]]:
    """(header cells or None, data rows) of the first table of one page.  The header is the
    first ``th`` row, or with ``first_row_header`` the first row whatever its cell tags."""
    parser = _FirstTable(first_row_header)
    if html:
        parser.feed(html)
        parser.close()
        parser._close_row()
    return parser.header, parser.rows


def html_table_rows(pages: DataFrame, id_col: str = "page_id", html_col: str = "html",
                    first_row_header: bool = False) -> DataFrame:
    """One row per data row of each page's first table: (page_id, row_pos, header, cells),
    ``row_pos`` counting data rows from 0 in page order.  Pages without a table give none."""
    def run(batches):
        for pdf in batches:
            out = {"page_id": [], "row_pos": [], "header": [], "cells": []}
            for pid, html in zip(pdf["page_id"], pdf["html"]):
                header, rows = parse_first_table(html, first_row_header)
                for pos, cells in enumerate(rows):
                    out["page_id"].append(int(pid))
                    out["row_pos"].append(pos)
                    out["header"].append(header)
                    out["cells"].append(cells)
            yield pd.DataFrame(out)

    src = pages.select(F.col(id_col).cast("bigint").alias("page_id"), F.col(html_col).cast("string").alias("html"))
    return src.mapInPandas(run, ROWS_SCHEMA)


def table_columns(rows: DataFrame, names: dict[str, str]) -> DataFrame:
    """Pick cells by header text: ``names`` maps a header label to an output column.  A
    header cell matches after trailing white space is removed; a missing cell is NULL."""
    def cell(label: str):
        pos = F.array_position(F.transform("header", lambda h: F.regexp_replace(h, "\\s+$", "")), label)
        return F.when(pos > 0, F.element_at("cells", pos.cast("int")))

    return rows.select("page_id", "row_pos", *[cell(label).alias(col) for label, col in names.items()])


def html_statement_cells(pages: DataFrame, id_col: str = "page_id", html_col: str = "html") -> DataFrame:
    """Statement grids (first row: a label column, then one period per column; then one row
    per line item) to cells: (page_id, item_pos, item, period, amount_text).

    A column whose period header is blank is skipped; a page without rows gives none."""
    rows = html_table_rows(pages, id_col, html_col, first_row_header=True)

    def rest(column: str):
        return F.slice(F.col(column), F.lit(2), F.greatest(F.size(column), F.lit(0)))

    cols = F.arrays_zip(rest("header").alias("period"), rest("cells").alias("amount_text"))
    cells = rows.select("page_id", F.col("row_pos").alias("item_pos"), F.get("cells", 0).alias("item"),
                        F.inline(cols))
    return cells.filter(F.col("period").isNotNull() & (F.trim(F.col("period")) != ""))
