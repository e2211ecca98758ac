"""The store of parsed pages: each fetched page is parsed once ever, whatever jobs read it later.

Every run that finds pages which are not stored yet writes what it reads from them as a new version; a version
counts once it is complete, so a stop neither loses nor repeats a page.  Jobs then take the fetch log with the
stored contents in place of the page bodies, and never touch those bodies again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roamrank.operators import catalog, costs, speeds, visa
from roamrank.operators.common import materialize
from roamrank.operators.speeds import SPEED_CLEAN_SQL
from roamrank.sources import pages
from roamrank.sources.tables import good_pages
from roamrank.streaming.common import versions, write_version

#: An attempt with another address or time is another page, even if a rebuilt log gives it a known id.
PAGE = ["attempt_id", "url", "fetched_at"]
STORE = f"{pages.EXTRACTS_SCHEMA}, url string, fetched_at timestamp_ntz"


def stored_pages(spark: SparkSession, path: str) -> DataFrame:
    """The contents of all pages parsed so far."""
    complete = [f"{path}/v={n}" for n in versions(spark, path)]
    return spark.read.schema(STORE).parquet(*complete) if complete else spark.createDataFrame([], STORE)


def parse_new_pages(
    spark: SparkSession, fetch_log: DataFrame, path: str, kinds: tuple[str, ...] = tuple(pages.EXTRACT_COLUMNS), wanted: DataFrame | None = None
) -> None:
    """Parse the status-200 pages of these kinds that are not stored yet, and store what they hold.

    Which pages are new is decided without reading any page body.  With ``wanted`` (attempt_id), the others wait.
    """
    fetched = fetch_log.where(F.col("kind").isin(*kinds) & (F.col("status") == 200))
    if wanted is not None:
        fetched = fetched.join(wanted, "attempt_id", "left_semi")
    new = fetched.join(stored_pages(spark, path).select(*PAGE), PAGE, "left_anti")
    if new.select("attempt_id").isEmpty():
        return
    # Parsing costs far more than moving a page, so pages are dealt evenly.
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    one_each = new.repartition(parts, "attempt_id").dropDuplicates(["attempt_id"])
    found = pages.extracts(one_each).join(one_each.select(*PAGE), "attempt_id")
    write_version(found, path, max(versions(spark, path), default=0) + 1)


def parsed_log(spark: SparkSession, fetch_log: DataFrame, path: str, kinds: tuple[str, ...] = tuple(pages.EXTRACT_COLUMNS)) -> DataFrame:
    """The fetch log with the contents of its pages in place of html; pages not seen before are parsed first.

    A job that reads only some kinds of page names them, and the others then wait for a job that reads them.
    """
    parse_new_pages(spark, fetch_log, path, kinds)
    return fetch_log.drop("html").join(stored_pages(spark, path), PAGE, "left")


def catalog_log(spark: SparkSession, fetch_log: DataFrame, path: str) -> DataFrame:
    """``parsed_log`` for the destination catalog, which reads one cost page per city, one speed page and one visa page.

    Pages that the catalog passes over are not parsed for it.
    """
    chosen = catalog.latest_outcomes(fetch_log).where("ok").select(F.col("chosen_attempt_id").alias("attempt_id"))
    parse_new_pages(spark, fetch_log, path, ("cost", "visa"), materialize(chosen.unionByName(visa.home_passport_page(fetch_log))))
    speeds.newest_usable_page(fetch_log, lambda part: parsed_log(spark, part, path, ("speed",)))
    return fetch_log.drop("html").join(stored_pages(spark, path), PAGE, "left")


def page_yields(log: DataFrame, metric_rules: DataFrame) -> DataFrame:
    """How much each page of a parsed log held (found) and how much of that later jobs take (used).

    Cost pages: rows with a label, and metrics matched by the current rules.  Speed pages: table rows, and usable
    country speeds.  Visa pages: sections, and countries listed in them.  Pages that yield nothing have 0.
    """
    label_rows = costs.html_label_rows(good_pages(log, "cost"))
    table_rows = speeds.html_tables(good_pages(log, "speed"))
    sections = visa.visa_sections(good_pages(log, "visa"))
    counted = [
        (label_rows, F.lit(1), F.lit(0)),
        (costs.metric_match(costs.price_rows(label_rows), metric_rules), F.lit(0), F.lit(1)),
        (table_rows, F.lit(1), F.lit(0)),
        (speeds.speed_clean(table_rows), F.lit(0), F.lit(1)),
        (sections, F.lit(1), F.size("countries")),
    ]
    each = None
    for rows, found, used in counted:
        part = rows.select("attempt_id", found.alias("found"), used.alias("used"))
        each = part if each is None else each.unionByName(part)
    sums = each.groupBy("attempt_id").agg(F.sum("found").alias("found"), F.sum("used").alias("used"))
    fetched = log.where(F.col("kind").isin(*pages.EXTRACT_COLUMNS) & (F.col("status") == 200) & F.col("has_body"))
    return fetched.select("attempt_id", "run_id", "kind", "entity", "fetched_at").dropDuplicates(["attempt_id"]).join(sums, "attempt_id", "left").fillna(0, ["found", "used"])


# DuckDB statement of the same counts over the page bodies, used as an independent check.
PAGE_EXTRACTS_SQL = f"""
WITH p AS (
  SELECT DISTINCT attempt_id, run_id, kind, entity, fetched_at, html FROM fetch_log
  WHERE status = 200 AND html IS NOT NULL AND kind IN ('cost', 'speed', 'visa')),
c AS (
  SELECT attempt_id, 1 AS found, 0 AS used FROM ({costs.HTML_LABEL_ROWS_SQL})
  UNION ALL SELECT attempt_id, 0, 1 FROM ({costs.METRIC_MATCH_SQL})
  UNION ALL SELECT attempt_id, len(list_filter(regexp_extract_all(html, '(?s)<tr[^>]*>(.*?)</tr>', 1), lambda r: contains(r, '<td'))), 0
    FROM p WHERE kind = 'speed'
  UNION ALL SELECT attempt_id, 0, 1 FROM ({SPEED_CLEAN_SQL})
  UNION ALL SELECT attempt_id, 1, len(countries) FROM ({visa.VISA_SECTIONS_SQL})),
s AS (SELECT attempt_id, sum(found) AS found, sum(used) AS used FROM c GROUP BY attempt_id)
SELECT p.attempt_id, run_id, kind, entity, fetched_at, CAST(coalesce(found, 0) AS BIGINT) AS found, CAST(coalesce(used, 0) AS BIGINT) AS used
FROM p LEFT JOIN s USING (attempt_id)
"""
