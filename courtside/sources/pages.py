"""Saved ranking pages: extract the rows of each page's ranking table.

Pages are parsed on the executors, one Arrow batch of pages at a time, with the
standard library's HTML parser (``mapInPandas``); only cell texts leave Python.
Whitespace stripping and number parsing happen afterwards in the JVM.
"""

from __future__ import annotations

from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame, functions as F

from courtside.functions import strip_unicode_space

TABLE_CLASS = "Table"
ROWS_SCHEMA = "page_id bigint, row_no int, cells array<string>"


class _RankingTableParser(HTMLParser):
    """Collects the rows of the first ``<table>`` whose class has the token
    ``table_class``.  Every ``tr`` inside it is a row, also those of tables within a
    cell.  A row holds all cells inside it, and a cell all text inside it, so an
    inner table's text counts for the outer cell too.  Script and style contents
    are never text or markup."""

    def __init__(self, table_class: str):
        super().__init__(convert_charrefs=True)
        self.table_class = table_class
        self.done = self.in_script = False
        self.rows: list[list[list[str]]] = []
        # The open row and open cell of each open table, outermost first.
        self.open: list[dict[str, list | None]] = []

    def handle_starttag(self, tag, attrs):
        if self.done:
            return
        if tag in ("script", "style"):
            self.in_script = True
        elif tag == "table":
            if self.open or self.table_class in (dict(attrs).get("class") or "").split():
                self.open.append({"row": None, "cell": None})
        elif self.open and tag == "tr":
            self.rows.append([])
            self.open[-1] = {"row": self.rows[-1], "cell": None}
        elif self.open and tag == "th":
            self.open[-1]["cell"] = None
        elif self.open and tag == "td":
            cell: list[str] = []
            self.open[-1]["cell"] = cell
            for table in self.open:
                if table["row"] is not None:
                    table["row"].append(cell)

    def handle_endtag(self, tag):
        if tag in ("script", "style"):
            self.in_script = False
        elif self.done or not self.open:
            return
        elif tag == "table":
            self.open.pop()
            self.done = not self.open
        elif tag in ("td", "th"):
            self.open[-1]["cell"] = None
        elif tag == "tr":
            self.open[-1] = {"row": None, "cell": None}

    def handle_data(self, data):
        if self.in_script:
            return
        for table in self.open:
            if table["cell"] is not None:
                table["cell"].append(data)


def table_rows(html: str | None, table_class: str = TABLE_CLASS) -> list[list[str]]:
    """Cell texts (unstripped) of every row of the page's ranking table."""
    if not html:
        return []
    parser = _RankingTableParser(table_class)
    parser.feed(html)
    parser.close()
    return [["".join(cell) for cell in row] for row in parser.rows]


def _extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pages in batches:
        out_ids, out_nos, out_cells = [], [], []
        for page_id, html in zip(pages["page_id"], pages["html"]):
            rows = table_rows(html)
            for row_no, cells in enumerate(rows[1:], start=1):
                out_ids.append(page_id)
                out_nos.append(row_no)
                out_cells.append(cells)
        yield pd.DataFrame({"page_id": pd.Series(out_ids, dtype="int64"),
                            "row_no": pd.Series(out_nos, dtype="int32"),
                            "cells": pd.Series(out_cells, dtype="object")})


def extract_table_rows(pages: DataFrame) -> DataFrame:
    """``(page_id, row_no, cells)`` for every row after the header row of each
    page's ranking table; cells are stripped of Unicode white space."""
    raw = pages.select("page_id", "html").mapInPandas(_extract, ROWS_SCHEMA)
    return raw.withColumn("cells", F.transform("cells", strip_unicode_space))
