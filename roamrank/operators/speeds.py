"""Speed pages to per-country mobile and fixed speeds."""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from roamrank.functions.numbers import strict_double
from roamrank.functions.sql_text import WS_RE2
from roamrank.sources import pages
from roamrank.sources.tables import good_pages

# Which 0-based table of a speed page holds which network, and how many tables a usable page has.
NETWORK_TABLES = {"mobile": 2, "fixed": 4}
MIN_TABLES = 5
REQUIRED_HEADERS = ["#.1", "Country", "Mbps"]


def html_tables(speed_pages: DataFrame, keep_tables=None) -> DataFrame:
    """Body rows of every table of good speed pages, repeated pages once.

    Columns: attempt_id, n_tables, table_pos, row_pos, headers, cells.
    """
    return pages.table_rows(speed_pages.dropDuplicates(["attempt_id"]), keep_tables)


def speed_clean(table_rows: DataFrame) -> DataFrame:
    """Mobile and fixed country rows of pages with enough tables; rows with a missing cell are dropped."""
    network = F.lit(None).cast("string")
    for name, pos in NETWORK_TABLES.items():
        network = F.when(F.col("table_pos") == pos, F.lit(name)).otherwise(network)
    # The three cells are looked up as one array: as three columns, every test below would look them up again.
    found = F.transform(
        F.array(*map(F.lit, REQUIRED_HEADERS)),
        lambda header: F.try_element_at("cells", F.nullif(F.array_position("headers", header), F.lit(0)).cast("int")),
    )
    rows = table_rows.where((F.col("n_tables") >= MIN_TABLES) & F.col("table_pos").isin(*NETWORK_TABLES.values()))
    rows = rows.select("attempt_id", network.alias("network"), "row_pos", found.alias("found")).where(F.forall("found", lambda text: text != ""))
    rank_change, country, mbps = (F.col("found")[i] for i in range(3))
    return rows.select(
        "attempt_id", "network", "row_pos", country.alias("country"), strict_double(mbps).alias("mbps"), rank_change.alias("rank_change")
    ).where(F.col("mbps").isNotNull())


def network_rows(fetch_log: DataFrame, attempt_ids: DataFrame | None = None) -> DataFrame:
    """speed_clean rows of good speed pages (only the tables that carry speeds are materialised)."""
    speed_pages = good_pages(fetch_log, "speed", attempt_ids)
    keep = set(NETWORK_TABLES.values())
    return speed_clean(html_tables(speed_pages, keep))


def usable_speed_pages(fetch_log: DataFrame) -> DataFrame:
    """(attempt_id, run_id, fetched_at) of good speed pages with enough tables."""
    speed_pages = good_pages(fetch_log, "speed")
    counts = pages.table_counts(speed_pages).where(F.col("n_tables") >= MIN_TABLES).select("attempt_id").distinct()
    return speed_pages.select("attempt_id", "run_id", "fetched_at").dropDuplicates(["attempt_id"]).join(
        counts, "attempt_id", "left_semi"
    )


def newest_usable_page(fetch_log: DataFrame, read: Callable[[DataFrame], DataFrame] = lambda log: log) -> Row | None:
    """The usable speed page with the greatest fetched_at (ties: greater attempt_id), as (attempt_id, fetched_at).

    Whether a page is usable shows only in its contents.  Pages are therefore looked through from the newest day back,
    eight times as many days each time, and the rest are never parsed.  ``read`` may parse a part of the log beforehand.
    """

    def newest(part: DataFrame) -> Row | None:
        return usable_speed_pages(read(part)).select("attempt_id", "fetched_at").orderBy(F.desc("fetched_at"), F.desc("attempt_id")).first()

    day, left, days = F.to_date("fetched_at"), fetch_log.where("kind = 'speed' and status = 200"), 1
    while last := left.agg(F.max(day)).first()[0]:
        first = F.lit(last - timedelta(days=days - 1))
        page = newest(left.where(day >= first))
        if page:
            return page
        left, days = left.where(day < first), days * 8
    return newest(fetch_log.where("kind = 'speed' and fetched_at is null"))


def speed_history(fetch_log: DataFrame) -> DataFrame:
    """Every extracted country speed of every usable speed page, with the page's fetch time."""
    rows = network_rows(fetch_log)
    times = good_pages(fetch_log, "speed").select("attempt_id", "fetched_at").dropDuplicates(["attempt_id"])
    return rows.join(times, "attempt_id", "inner").select(
        "attempt_id", "network", "row_pos", "fetched_at", "country", "mbps", "rank_change"
    )


def run_speed_pages(fetch_log: DataFrame) -> DataFrame:
    """(run_id, attempt_id) of each run's speed page: its status-200 speed row with the smallest attempt_id."""
    rows = fetch_log.where((F.col("kind") == "speed") & (F.col("status") == 200)).select("run_id", "attempt_id")
    return rows.groupBy("run_id").agg(F.min("attempt_id").alias("attempt_id"))


def speed_ingest(fetch_log: DataFrame) -> DataFrame:
    """Mobile and fixed speed rows per run from the run's speed page; runs without a usable page give none."""
    chosen = run_speed_pages(fetch_log)
    rows = network_rows(fetch_log)
    return chosen.join(rows, "attempt_id", "inner").select(
        "run_id", "network", "row_pos", "country", "mbps", "rank_change"
    )


def latest_speed_page(fetch_log: DataFrame) -> DataFrame:
    """(attempt_id) of the usable speed page with the greatest fetched_at (ties: greater attempt_id), if there is one."""
    return usable_speed_pages(fetch_log).orderBy(F.desc("fetched_at"), F.desc("attempt_id")).limit(1).select("attempt_id")


def catalog_speeds(fetch_log: DataFrame) -> DataFrame:
    """(network, country, mbps) of the latest usable speed page."""
    return network_rows(fetch_log, latest_speed_page(fetch_log)).select("network", "row_pos", "country", "mbps")


# DuckDB statement of the same rows over fetch_log, used as an independent check.  It reads the
# speed tables with regular expressions (tables, header cells, body rows, cells) instead of a tree.

def _collapse_sql(expr: str) -> str:
    text = f"replace(replace(regexp_replace({expr}, '<[^>]*>', '', 'g'), '&nbsp;', ' '), '&amp;', '&')"
    return f"trim(regexp_replace({text}, '{WS_RE2}+', ' ', 'g'))"


SPEED_CLEAN_SQL = f"""
WITH p AS (SELECT DISTINCT attempt_id, html FROM fetch_log WHERE kind = 'speed' AND status = 200 AND html IS NOT NULL),
t AS (SELECT attempt_id, regexp_extract_all(html, '(?s)<table[^>]*>(.*?)</table>', 1) AS tables FROM p),
x AS (
  SELECT attempt_id, 'mobile' AS network, tables[3] AS tb FROM t WHERE len(tables) >= 5
  UNION ALL SELECT attempt_id, 'fixed', tables[5] FROM t WHERE len(tables) >= 5),
h AS (
  SELECT *, list_transform(regexp_extract_all(tb, '(?s)<th[^>]*>(.*?)</th>', 1), lambda c: {_collapse_sql('c')}) AS hdr0
  FROM x),
h2 AS (
  SELECT *, list_transform(hdr0, lambda c, i: CASE WHEN list_position(hdr0, c) < i THEN c || '.1' ELSE c END) AS hdr FROM h),
r AS (
  SELECT attempt_id, network, hdr,
    unnest(list_transform(list_filter(regexp_extract_all(tb, '(?s)<tr[^>]*>(.*?)</tr>', 1), lambda r: contains(r, '<td')),
                          lambda x, i: {{'i': i, 'tr': x}})) AS row
  FROM h2),
c AS (
  SELECT attempt_id, network, row.i AS row_pos, hdr,
    list_transform(regexp_extract_all(row.tr, '(?s)<td[^>]*>(.*?)</td>', 1), lambda c: {_collapse_sql('c')}) AS cells
  FROM r),
v AS (
  SELECT attempt_id, network, row_pos, cells[list_position(hdr, 'Country')] AS country,
    cells[list_position(hdr, 'Mbps')] AS mbps_text, cells[list_position(hdr, '#.1')] AS rank_change
  FROM c)
SELECT attempt_id, network, CAST(row_pos AS INTEGER) AS row_pos, country,
  CAST(mbps_text AS DOUBLE) AS mbps, rank_change
FROM v
WHERE coalesce(country, '') <> '' AND coalesce(rank_change, '') <> ''
  AND regexp_full_match(coalesce(mbps_text, ''), '[-+]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][-+]?[0-9]+)?')
"""
