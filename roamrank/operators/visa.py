"""Passport pages to visa sections, access flags, display labels and visa-free sets."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roamrank.functions.labels import visa_flag_columns, visa_note
from roamrank.functions.sql_text import strip_sql
from roamrank.operators.common import latest_by, materialize
from roamrank.sources import pages
from roamrank.sources.tables import good_pages

HOME_PASSPORT = "United States"


def _status_200(fetch_log: DataFrame) -> DataFrame:
    return fetch_log.where((F.col("kind") == "visa") & (F.col("status") == 200))


def visa_sections(visa_pages: DataFrame) -> DataFrame:
    """(attempt_id, category, section_pos, countries) of good passport pages, repeated pages once."""
    return pages.once_per_attempt(pages.visa_sections(visa_pages), ["category"])


def sections_of(fetch_log: DataFrame, chosen: DataFrame) -> DataFrame:
    """Sections of the chosen pages only: the chosen ids (one per run or passport) pick pages before parsing."""
    return visa_sections(good_pages(fetch_log, "visa", chosen))


def run_visa_pages(fetch_log: DataFrame) -> DataFrame:
    """(run_id, attempt_id, passport) of each run's passport page: its status-200 row with the smallest attempt_id."""
    rows = _status_200(fetch_log).select("run_id", "attempt_id", "entity")
    best = rows.groupBy("run_id").agg(F.min(F.struct("attempt_id", "entity")).alias("p"))
    return best.select("run_id", F.col("p.attempt_id").alias("attempt_id"), F.col("p.entity").alias("passport"))


def visa_ingest(fetch_log: DataFrame) -> DataFrame:
    """Visa sections of each run's passport page, flagged when the category is a visa-free list."""
    chosen = run_visa_pages(fetch_log)
    sections = sections_of(fetch_log, chosen)
    return chosen.join(sections, "attempt_id", "inner").select(
        "run_id",
        "passport",
        "category",
        "section_pos",
        "countries",
        F.lower("category").contains("visa-free").alias("visa_free_section"),
    )


def visa_free_set(ingested: DataFrame) -> DataFrame:
    """Distinct (run_id, country) over the visa-free sections of each run."""
    return (
        ingested.where("visa_free_section")
        .select("run_id", F.explode("countries").alias("country"))
        .distinct()
    )


def visa_flags(ingested: DataFrame) -> DataFrame:
    """One row per listed country of each section, with the five independent access flags."""
    exploded = ingested.select("run_id", "category", F.posexplode("countries").alias("p", "country"))
    flags = visa_flag_columns("category")
    return exploded.select(
        "run_id", "category", (F.col("p") + 1).cast("int").alias("pos"), "country", *[c.alias(n) for n, c in flags.items()]
    )


def visa_notes(ingested: DataFrame) -> DataFrame:
    """One display label per distinct category."""
    return ingested.select("category").distinct().select("category", visa_note("category").alias("note"))


def latest_passport_pages(fetch_log: DataFrame) -> DataFrame:
    """(passport, attempt_id) of each passport's status-200 page with the greatest fetched_at (ties: attempt_id)."""
    rows = _status_200(fetch_log).select(F.col("entity").alias("passport"), "fetched_at", "attempt_id")
    return latest_by(rows, ["passport"], ["fetched_at", "attempt_id"], ["attempt_id"])


def home_passport_page(fetch_log: DataFrame, passport: str = HOME_PASSPORT) -> DataFrame:
    """The latest status-200 page of one passport, as (attempt_id)."""
    rows = _status_200(fetch_log).where(F.col("entity") == passport).select("fetched_at", "attempt_id")
    rows = rows.withColumn("_all", F.lit(1))
    return latest_by(rows, ["_all"], ["fetched_at", "attempt_id"], ["attempt_id"]).select("attempt_id")


def home_visa_sections(fetch_log: DataFrame, passport: str = HOME_PASSPORT) -> DataFrame:
    """Sections of the home passport's latest page, shaped like visa_ingest rows (run_id is null).

    The page id (one row) is looked up first and the page is then read by id,
    a filter the Parquet scan can use to skip row groups.
    """
    found = home_passport_page(fetch_log, passport).collect()
    page_id = found[0]["attempt_id"] if found else None
    rows = fetch_log.where(F.col("attempt_id") == F.lit(page_id)) if page_id is not None else fetch_log.limit(0)
    sections = visa_sections(good_pages(rows, "visa"))
    return sections.select(
        F.lit(None).cast("bigint").alias("run_id"),
        F.lit(passport).alias("passport"),
        "category",
        "section_pos",
        "countries",
        F.lower("category").contains("visa-free").alias("visa_free_section"),
    )


def visa_access_by_passport(fetch_log: DataFrame) -> DataFrame:
    """Per passport and listed country: the first section (by position) that lists it, and its label."""
    chosen = latest_passport_pages(fetch_log)
    sections = sections_of(fetch_log, chosen)
    exploded = chosen.join(sections, "attempt_id", "inner").select(
        "passport", "section_pos", "category", F.explode("countries").alias("country")
    )
    best = exploded.groupBy("passport", "country").agg(F.min(F.struct("section_pos", "category")).alias("s"))
    return best.select("passport", "country", F.col("s.category").alias("category"), visa_note(F.col("s.category")).alias("note"))


def visa_access_changes(fetch_log: DataFrame) -> DataFrame:
    """Countries whose access label differs from the one on the passport's page before; null where a page lists them not.

    Pages without sections are passed over, and a passport's first page changes nothing.
    """
    sections = materialize(visa_sections(good_pages(fetch_log, "visa")).select("attempt_id", "section_pos", "category", "countries"))
    pages_seen = _status_200(fetch_log).select(F.col("entity").alias("passport"), "fetched_at", "attempt_id").distinct()
    pages_seen = pages_seen.join(sections.select("attempt_id"), "attempt_id", "left_semi")
    # The page after each one, found within its month or as the first page of a later month, so that a passport with
    # most pages is spread over tasks.
    page = F.struct("fetched_at", "attempt_id")
    pages_seen = pages_seen.withColumn("month", F.date_format("fetched_at", "yyyy-MM")).withColumn("page", page)
    months = pages_seen.groupBy("passport", "month").agg(F.min("page").alias("first"))
    months = months.withColumn("later", F.lead("first").over(Window.partitionBy("passport").orderBy("month"))).drop("first")
    following = F.coalesce(F.lead("page").over(Window.partitionBy("passport", "month").orderBy("page")), F.col("later"))
    steps = pages_seen.join(months, ["passport", "month"]).select("passport", "attempt_id", following.alias("next")).where("next is not null")
    sides = F.inline(F.array(F.struct(F.col("attempt_id").alias("shown"), F.lit(True).alias("earlier")), F.struct(F.col("next.attempt_id").alias("shown"), F.lit(False).alias("earlier"))))
    steps = steps.select("passport", "next", sides)

    listed = sections.select(F.col("attempt_id").alias("shown"), "section_pos", "category", F.explode("countries").alias("country"))
    first = listed.groupBy("shown", "country").agg(F.min(F.struct("section_pos", "category")).alias("s"))
    notes = first.select("shown", "country", visa_note(F.col("s.category")).alias("note"))
    changes = steps.join(notes, "shown").groupBy(F.col("next.attempt_id").alias("attempt_id"), "country", "passport", F.col("next.fetched_at").alias("fetched_at")).agg(
        F.max(F.when(F.col("earlier"), F.col("note"))).alias("note_before"), F.max(F.when(~F.col("earlier"), F.col("note"))).alias("note_after")
    )
    return changes.where(~F.col("note_before").eqNullSafe(F.col("note_after")))


# DuckDB statement of the same sections over fetch_log, used as an independent check.  Each
# pb-4 heading takes the first countriesList block that follows it in the page text.

VISA_SECTIONS_SQL = f"""
WITH p AS (SELECT DISTINCT attempt_id, html FROM fetch_log WHERE kind = 'visa' AND status = 200 AND html IS NOT NULL),
s AS (SELECT attempt_id, string_split_regex(html, '<h2 class="pb-4">') AS parts FROM p),
k AS (
  SELECT attempt_id, parts, unnest(range(2, len(parts) + 1)) AS n FROM s WHERE len(parts) >= 2),
h AS (
  SELECT attempt_id, n, {strip_sql("regexp_replace(regexp_extract(parts[n], '(?s)^(.*?)</h2>', 1), '<[^>]*>', '', 'g')")} AS category,
    regexp_extract(array_to_string(parts[n:], ''), '(?s)<div class="countriesList">(.*?)</div>', 1) AS box,
    regexp_matches(array_to_string(parts[n:], ''), '<div class="countriesList">') AS has_box
  FROM k),
kept AS (SELECT *, row_number() OVER (PARTITION BY attempt_id ORDER BY n) AS pos FROM h WHERE has_box),
lists AS (
  SELECT attempt_id, category, pos,
    list_transform(regexp_extract_all(box, '(?s)<span class="country-name">(.*?)</span>', 1), lambda c: {strip_sql('c')}) AS countries
  FROM kept)
SELECT attempt_id, category, CAST(min(pos) AS INTEGER) AS section_pos, arg_max(countries, pos) AS countries
FROM lists GROUP BY attempt_id, category
"""


def _note_sql(c: str) -> str:
    from roamrank.functions.labels import VISA_NOTE_RULES

    t = f"lower({c})"
    whens = " ".join(
        "WHEN " + " OR ".join(f"contains({t}, '{n}')" for n in needles) + f" THEN '{label}'" for needles, label in VISA_NOTE_RULES
    )
    return f"CASE {whens} ELSE '-' END"


_RUN_VISA_PAGE = "SELECT run_id, arg_min(entity, attempt_id) AS passport, min(attempt_id) AS attempt_id FROM fetch_log " \
    "WHERE kind = 'visa' AND status = 200 GROUP BY run_id"

VISA_INGEST_SQL = f"""
SELECT p.run_id, p.passport, v.category, v.section_pos, v.countries, contains(lower(v.category), 'visa-free') AS visa_free_section
FROM ({VISA_SECTIONS_SQL}) v JOIN ({_RUN_VISA_PAGE}) p USING (attempt_id)
"""

VISA_FLAGS_SQL = f"""
WITH i AS ({VISA_INGEST_SQL}),
e AS (SELECT run_id, category, unnest(list_transform(countries, lambda c, k: {{'pos': k, 'country': c}})) AS x FROM i)
SELECT run_id, category, CAST(x.pos AS INTEGER) AS pos, x.country,
  contains(lower(category), 'visa-free') AS visa_free, contains(lower(category), 'visa on arrival') AS visa_on_arrival,
  contains(lower(category), 'eta') OR contains(lower(category), 'electronic') AS eta_required,
  contains(lower(category), 'e-visa') AS evisa_required, contains(lower(category), 'requiring visas') AS visa_required
FROM e
"""

VISA_NOTE_SQL = f"SELECT DISTINCT category, {_note_sql('category')} AS note FROM ({VISA_INGEST_SQL})"

_HOME_PAGE = ("SELECT attempt_id FROM fetch_log WHERE kind = 'visa' AND status = 200 AND entity = 'United States' "
              "ORDER BY fetched_at DESC, attempt_id DESC LIMIT 1")

HOME_FLAT_SQL = f"""
SELECT category, CAST(x.pos AS INTEGER) AS pos, x.country AS raw_country FROM (
  SELECT category, unnest(list_transform(countries, lambda c, k: {{'pos': k, 'country': c}})) AS x
  FROM ({VISA_SECTIONS_SQL}) WHERE attempt_id IN ({_HOME_PAGE}))
"""

EXPLORE_VISA_SQL = f"""
SELECT category, pos, CASE WHEN raw_country = '' THEN '-' ELSE raw_country END AS country, {_note_sql('category')} AS note
FROM ({HOME_FLAT_SQL})
"""

VISA_ACCESS_BY_PASSPORT_SQL = f"""
WITH latest AS (
  SELECT entity AS passport, attempt_id FROM fetch_log WHERE kind = 'visa' AND status = 200
  QUALIFY row_number() OVER (PARTITION BY entity ORDER BY fetched_at DESC, attempt_id DESC) = 1),
e AS (
  SELECT l.passport, v.section_pos, v.category, unnest(v.countries) AS country
  FROM ({VISA_SECTIONS_SQL}) v JOIN latest l USING (attempt_id))
SELECT passport, country, arg_min(category, section_pos) AS category, {_note_sql('arg_min(category, section_pos)')} AS note
FROM e GROUP BY passport, country
"""

VISA_ACCESS_CHANGES_SQL = f"""
WITH v AS MATERIALIZED ({VISA_SECTIONS_SQL}),
p AS (
  SELECT *, lag(attempt_id) OVER (PARTITION BY entity ORDER BY fetched_at, attempt_id) AS earlier
  FROM (SELECT DISTINCT entity, fetched_at, attempt_id FROM fetch_log WHERE kind = 'visa' AND status = 200)
  WHERE attempt_id IN (SELECT attempt_id FROM v)),
e AS (SELECT attempt_id, section_pos, category, unnest(countries) AS country FROM v),
n AS (SELECT attempt_id, country, {_note_sql('arg_min(category, section_pos)')} AS note FROM e GROUP BY attempt_id, country),
b AS (SELECT p.attempt_id, n.country, n.note FROM p JOIN n ON n.attempt_id = p.earlier),
a AS (SELECT n.* FROM n JOIN p USING (attempt_id) WHERE p.earlier IS NOT NULL),
c AS (SELECT attempt_id, country, b.note AS note_before, a.note AS note_after FROM a FULL JOIN b USING (attempt_id, country))
SELECT attempt_id, country, p.entity AS passport, p.fetched_at, note_before, note_after
FROM c JOIN p USING (attempt_id) WHERE note_before IS DISTINCT FROM note_after
"""
