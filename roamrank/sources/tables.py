"""Readers for the input tables, always with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roamrank import schemas
from roamrank.sources.pages import EXTRACT_COLUMNS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table from ``data_dir`` with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(data_dir, name))


class Tables:
    """Lazy access to the input tables of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in schemas.TABLES:
            return read_table(self.spark, self.data_dir, name)
        raise AttributeError(name)


def fetch_rows(fetch_log: DataFrame, kind: str, with_html: bool = False) -> DataFrame:
    """Fetch rows of one page kind, exact repeats kept (callers aggregate them away).

    The html column is left out unless asked for, so the narrow bookkeeping
    never moves page bodies through a shuffle.
    """
    cols = ["attempt_id", "run_id", "kind", "entity", "url", "attempt", "status", "error", "fetched_at"]
    if with_html:
        cols.append("html")
    return fetch_log.where(F.col("kind") == kind).select(*cols)


def distinct_fetch_rows(fetch_log: DataFrame, kind: str) -> DataFrame:
    """Fetch rows of one kind with exact repeats removed (rows equal in attempt_id are copies)."""
    return fetch_rows(fetch_log, kind).dropDuplicates(["attempt_id"])


def good_pages(fetch_log: DataFrame, kind: str, attempt_ids: DataFrame | None = None) -> DataFrame:
    """Status-200 pages with a body: (attempt_id, run_id, entity, fetched_at, html), repeats kept.

    With ``attempt_ids`` only these pages are taken, before any page is moved.

    Pages are dealt evenly by attempt_id: parsing a page costs far more than moving it, a table may come in
    few large row groups, and joins that pick pages by attempt_id need no further shuffle.  A log of parsed pages
    (see jobs/page_store.py) has their contents in place of html, and these stay where they are.
    """
    if attempt_ids is not None:
        fetch_log = fetch_log.join(attempt_ids.select("attempt_id"), "attempt_id", "left_semi")
    if "html" not in fetch_log.columns:
        own = [EXTRACT_COLUMNS[kind].split()[0], *(["n_tables"] if kind == "speed" else [])]
        parsed = fetch_log.where((F.col("kind") == kind) & (F.col("status") == 200) & F.col("has_body"))
        return parsed.select("attempt_id", "run_id", "entity", "fetched_at", *own)
    parts = int(fetch_log.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pages = fetch_log.where(
        (F.col("kind") == kind) & (F.col("status") == 200) & F.col("html").isNotNull()
    ).select("attempt_id", "run_id", "entity", "fetched_at", "html")
    return pages.repartition(parts, "attempt_id")
