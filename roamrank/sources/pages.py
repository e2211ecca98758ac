"""Spark jobs that turn page bodies into rows, one Arrow batch at a time.

Only (attempt_id, html) crosses into Python; everything around it stays in the
JVM.  Pages are parsed where they are read, with no shuffle of page bodies.
Pages that come with stored contents in place of their html are not parsed again.
"""

from __future__ import annotations

import sys

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roamrank.sources import html as H

# Executors receive the parser and these batch functions by value, so a
# cluster needs no copy of this package on its Python path to parse pages.
cloudpickle.register_pickle_by_value(H)
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LABEL_ROWS_SCHEMA = "attempt_id bigint, row_pos int, label string, value_text string"
TABLE_ROWS_SCHEMA = (
    "attempt_id bigint, n_tables int, table_pos int, row_pos int, headers array<string>, cells array<string>"
)
TABLE_COUNT_SCHEMA = "attempt_id bigint, n_tables int"
VISA_SECTIONS_SCHEMA = "attempt_id bigint, category string, section_pos int, countries array<string>"


def _label_batches(batches):
    for batch in batches:
        ids, htmls = batch.column("attempt_id").to_pylist(), batch.column("html").to_pylist()
        a, p, lab, val = [], [], [], []
        for attempt_id, page in zip(ids, htmls):
            for row_pos, label, value in H.label_rows(page):
                a.append(attempt_id)
                p.append(row_pos)
                lab.append(label)
                val.append(value)
        yield pa.RecordBatch.from_arrays(
            [pa.array(a, pa.int64()), pa.array(p, pa.int32()), pa.array(lab, pa.string()), pa.array(val, pa.string())],
            names=["attempt_id", "row_pos", "label", "value_text"],
        )


def label_rows(pages: DataFrame) -> DataFrame:
    """(attempt_id, row_pos, label, value_text) for each table row with two or more td cells."""
    if "labels" in pages.columns:
        return pages.select("attempt_id", F.inline("labels"))
    return pages.select("attempt_id", "html").mapInArrow(_label_batches, LABEL_ROWS_SCHEMA)


def _table_batches_factory(keep):
    keep_set = frozenset(keep) if keep is not None else None

    def run(batches):
        for batch in batches:
            ids, htmls = batch.column("attempt_id").to_pylist(), batch.column("html").to_pylist()
            a, n, t, r, h, c = [], [], [], [], [], []
            for attempt_id, page in zip(ids, htmls):
                n_tables, rows = H.tables(page, keep_set)
                for table_pos, row_pos, headers, cells in rows:
                    a.append(attempt_id)
                    n.append(n_tables)
                    t.append(table_pos)
                    r.append(row_pos)
                    h.append(headers)
                    c.append(cells)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(a, pa.int64()),
                    pa.array(n, pa.int32()),
                    pa.array(t, pa.int32()),
                    pa.array(r, pa.int32()),
                    pa.array(h, pa.list_(pa.string())),
                    pa.array(c, pa.list_(pa.string())),
                ],
                names=["attempt_id", "n_tables", "table_pos", "row_pos", "headers", "cells"],
            )

    return run


def table_rows(pages: DataFrame, keep_tables=None) -> DataFrame:
    """Body rows of every table: (attempt_id, n_tables, table_pos, row_pos, headers, cells)."""
    if "tables" in pages.columns:
        rows = pages.select("attempt_id", "n_tables", F.inline("tables"))
        return rows if keep_tables is None else rows.where(F.col("table_pos").isin(*keep_tables))
    return pages.select("attempt_id", "html").mapInArrow(_table_batches_factory(keep_tables), TABLE_ROWS_SCHEMA)


def _count_batches(batches):
    for batch in batches:
        ids, htmls = batch.column("attempt_id").to_pylist(), batch.column("html").to_pylist()
        counts = [len(list(H.parse(p).iter("table"))) for p in htmls]
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids, pa.int64()), pa.array(counts, pa.int32())], names=["attempt_id", "n_tables"]
        )


def table_counts(pages: DataFrame) -> DataFrame:
    """(attempt_id, n_tables) for every page, including pages without tables."""
    if "tables" in pages.columns:
        return pages.select("attempt_id", "n_tables")
    return pages.select("attempt_id", "html").mapInArrow(_count_batches, TABLE_COUNT_SCHEMA)


def _visa_batches(batches):
    for batch in batches:
        ids, htmls = batch.column("attempt_id").to_pylist(), batch.column("html").to_pylist()
        a, cat, pos, cs = [], [], [], []
        for attempt_id, page in zip(ids, htmls):
            for category, section_pos, countries in H.visa_sections(page):
                a.append(attempt_id)
                cat.append(category)
                pos.append(section_pos)
                cs.append(countries)
        yield pa.RecordBatch.from_arrays(
            [pa.array(a, pa.int64()), pa.array(cat, pa.string()), pa.array(pos, pa.int32()),
             pa.array(cs, pa.list_(pa.string()))],
            names=["attempt_id", "category", "section_pos", "countries"],
        )


def visa_sections(pages: DataFrame) -> DataFrame:
    """(attempt_id, category, section_pos, countries) of each passport page."""
    if "sections" in pages.columns:
        return pages.select("attempt_id", F.inline("sections"))
    return pages.select("attempt_id", "html").mapInArrow(_visa_batches, VISA_SECTIONS_SCHEMA)


def once_per_attempt(rows: DataFrame, key_cols: list[str]) -> DataFrame:
    """Drop rows repeated because a page was stored twice (copies share attempt_id)."""
    return rows.dropDuplicates(["attempt_id", *key_cols])





#: What is read from a page, by kind; the other columns stay empty.  `has_body` is false for a page without html.
EXTRACT_COLUMNS = {
    "cost": "labels array<struct<row_pos: int, label: string, value_text: string>>",
    "speed": "tables array<struct<table_pos: int, row_pos: int, headers: array<string>, cells: array<string>>>",
    "visa": "sections array<struct<category: string, section_pos: int, countries: array<string>>>",
}
EXTRACTS_SCHEMA = "attempt_id bigint, has_body boolean, n_tables int, " + ", ".join(EXTRACT_COLUMNS.values())


def _extract_batches(batches):
    text, number = pa.string(), pa.int32()
    kinds = [
        pa.list_(pa.struct([("row_pos", number), ("label", text), ("value_text", text)])),
        pa.list_(pa.struct([("table_pos", number), ("row_pos", number), ("headers", pa.list_(text)), ("cells", pa.list_(text))])),
        pa.list_(pa.struct([("category", text), ("section_pos", number), ("countries", pa.list_(text))])),
    ]
    for batch in batches:
        rows = []
        for attempt_id, kind, page in zip(*(batch.column(c).to_pylist() for c in ("attempt_id", "kind", "html"))):
            n_tables, found = None, [None, None, None]
            if page is not None and kind == "cost":
                found[0] = H.label_rows(page)
            elif page is not None and kind == "speed":
                n_tables, found[1] = H.tables(page, None)
            elif page is not None and kind == "visa":
                found[2] = H.visa_sections(page)
            rows.append((attempt_id, page is not None, n_tables, *found))
        columns = list(zip(*rows)) or [()] * 6
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, k) for c, k in zip(columns, [pa.int64(), pa.bool_(), number, *kinds])],
            names=["attempt_id", "has_body", "n_tables", "labels", "tables", "sections"],
        )


def extracts(pages: DataFrame) -> DataFrame:
    """One row per page with everything that any job reads from a page of its kind."""
    return pages.select("attempt_id", "kind", "html").mapInArrow(_extract_batches, EXTRACTS_SCHEMA)
