"""Scored destination datasets: one per refresh run, and the latest-of-everything catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roamrank.functions.sql_text import strip_sql
from roamrank.operators import costs, enrich, scoring, speeds, visa
from roamrank.operators.common import latest_by, materialize
from roamrank.operators.fetch import fetch_outcome_narrow
from roamrank.schemas import PRICE_COLUMNS

COMBINED_COLUMNS = [
    "src_order",
    "city",
    *PRICE_COLUMNS,
    "source",
    "monthly_cost",
    "country",
    "visa_free",
    "mobile_mbps",
    "fixed_mbps",
    "avg_internet_mbps",
    "region",
    "visa_score",
    "cost_score",
    "speed_score",
    "nomad_score",
]


def merge_and_score(
    cost_rows: DataFrame,
    free_set: DataFrame,
    speed_rows: DataFrame,
    places: DataFrame,
    countries: DataFrame,
    keys: list[str],
    weights=scoring.DEFAULT_WEIGHTS,
    home_country: str = enrich.HOME_COUNTRY,
) -> DataFrame:
    """The whole merge, in order: cost total, country, visa set, home rule, speeds, scores, region.

    ``cost_rows`` carry the keys, city, the five prices, source and src_order;
    every cost row survives (speed rows may multiply it).
    """
    # Both steps below join a whole-dataset statistic back to the rows they read,
    # so their inputs are materialised once instead of being recomputed per use.
    rows = scoring.monthly_cost(materialize(cost_rows), keys)
    rows = enrich.join_city_country(rows, places)
    rows = enrich.join_visa_free(rows, free_set, keys)
    rows = enrich.home_visa_override(rows, home_country)
    rows = enrich.join_speeds(rows, speed_rows, keys)
    rows = scoring.destination_scores(materialize(rows), keys, weights)
    rows = enrich.region_fill(rows, countries)
    return rows.select(*keys, *COMBINED_COLUMNS)


def run_dates(fetch_log: DataFrame) -> DataFrame:
    """(run_id, snapshot_date): the date of each run's earliest fetch."""
    return fetch_log.groupBy("run_id").agg(F.to_date(F.min("fetched_at")).alias("snapshot_date"))


def combined_scored(fetch_log: DataFrame, metric_rules: DataFrame, places: DataFrame, countries: DataFrame) -> DataFrame:
    """One merged, scored dataset per refresh run, each scored over its own rows only."""
    cost_rows = costs.cost_table(fetch_log, metric_rules)
    ingested = visa.visa_ingest(fetch_log)
    free_set = visa.visa_free_set(ingested)
    speed_rows = speeds.speed_ingest(fetch_log)
    merged = merge_and_score(cost_rows, free_set, speed_rows, places, countries, ["run_id"])
    dated = merged.join(run_dates(fetch_log), "run_id", "left")
    return dated.select("run_id", "snapshot_date", *COMBINED_COLUMNS)


def latest_outcomes(fetch_log: DataFrame) -> DataFrame:
    """Per city, its latest ok outcome, else its latest failed one."""
    return latest_by(
        fetch_outcome_narrow(fetch_log),
        ["city"],
        ["ok", "fetched_at", "src_order"],
        ["ok", "chosen_attempt_id", "source", "src_order", "fetched_at", "run_id"],
    )


def catalog_cost_rows(fetch_log: DataFrame, metric_rules: DataFrame) -> DataFrame:
    """Per city, the cost row of its latest ok outcome, else of its latest failed outcome.

    Only the chosen pages (one per city) are parsed: their ids pick the page
    bodies before the parser runs.
    """
    latest = latest_outcomes(fetch_log)
    prices = costs.parsed_prices(fetch_log, metric_rules, latest.where("ok").select(F.col("chosen_attempt_id").alias("attempt_id")))
    prices = prices.withColumnRenamed("attempt_id", "chosen_attempt_id")
    joined = latest.join(prices, (latest["chosen_attempt_id"] == prices["chosen_attempt_id"]) & latest["ok"], "left")
    return joined.select(
        "city", *[c for _, c in costs.COST_METRIC_COLUMNS], "food_estimate_usd", "source", "src_order",
        latest["run_id"].alias("run_id"), latest["fetched_at"].alias("fetched_at"), latest["ok"].alias("ok"),
    )


def destination_catalog(
    fetch_log: DataFrame,
    metric_rules: DataFrame,
    places: DataFrame,
    countries: DataFrame,
    weights=scoring.DEFAULT_WEIGHTS,
    home_passport: str = visa.HOME_PASSPORT,
) -> DataFrame:
    """One scored row per city from its latest good cost page, the latest speed page and home passport page."""
    cost_rows = catalog_cost_rows(fetch_log, metric_rules).select("city", *PRICE_COLUMNS, "source", "src_order")
    home = visa.home_visa_sections(fetch_log, home_passport)
    free_set = visa.visa_free_set(home).select("country")
    speed_rows = speeds.catalog_speeds(fetch_log)
    return merge_and_score(cost_rows, free_set, speed_rows, places, countries, [], weights)


# DuckDB statement of the catalog over the input tables, used as an independent check.  It reuses
# the regex readings of the pages and restates every merge and scoring rule in SQL.

def _d(x) -> str:
    return f"CAST({x} AS DOUBLE)"


def _canon_sql(s: str) -> str:
    from roamrank.functions.labels import REGION_RULES

    t = f"lower({s})"
    whens = " ".join(f"WHEN contains({t}, '{needle}') THEN '{name}'" for needle, name in REGION_RULES)
    return f"CASE {whens} WHEN {s} = '' THEN 'Other' ELSE {s} END"


DESTINATION_CATALOG_SQL = f"""
WITH o AS ({costs.OUTCOME_WITH_ID_SQL}),
latest AS (
  SELECT * FROM o QUALIFY row_number() OVER (PARTITION BY city ORDER BY ok DESC, fetched_at DESC, src_order DESC) = 1),
prices AS ({costs.WIDE_PRICES_SQL}),
cost_rows AS (
  SELECT l.src_order, l.city, p.rent_1br_city_center_usd, p.utilities_basic_usd, p.internet_60mbps_usd,
    p.transport_monthly_pass_usd, p.food_estimate_usd, l.source
  FROM latest l LEFT JOIN prices p ON l.ok AND p.attempt_id = l.chosen_attempt_id),
n AS (
  SELECT count(rent_1br_city_center_usd) AS n1, count(utilities_basic_usd) AS n2, count(internet_60mbps_usd) AS n3,
    count(transport_monthly_pass_usd) AS n4, count(food_estimate_usd) AS n5 FROM cost_rows),
costed AS (
  SELECT c.*,
    CASE WHEN n1 = 0 THEN {_d(0)} ELSE rent_1br_city_center_usd END + CASE WHEN n2 = 0 THEN {_d(0)} ELSE utilities_basic_usd END
    + CASE WHEN n3 = 0 THEN {_d(0)} ELSE internet_60mbps_usd END + CASE WHEN n4 = 0 THEN {_d(0)} ELSE transport_monthly_pass_usd END
    + CASE WHEN n5 = 0 THEN {_d(0)} ELSE food_estimate_usd END AS monthly_cost
  FROM cost_rows c, n),
pc AS (SELECT city, arg_min(country, place_id) AS country FROM places GROUP BY city),
usable AS (
  SELECT attempt_id, fetched_at FROM (SELECT DISTINCT attempt_id, fetched_at, html FROM fetch_log
    WHERE kind = 'speed' AND status = 200 AND html IS NOT NULL)
  WHERE len(regexp_extract_all(html, '(?s)<table[^>]*>(.*?)</table>', 1)) >= 5),
speed_page AS (SELECT attempt_id FROM usable ORDER BY fetched_at DESC, attempt_id DESC LIMIT 1),
sp AS (SELECT network, country, mbps FROM ({speeds.SPEED_CLEAN_SQL}) WHERE attempt_id IN (SELECT attempt_id FROM speed_page)),
home_page AS (
  SELECT attempt_id FROM fetch_log WHERE kind = 'visa' AND status = 200 AND entity = 'United States'
  ORDER BY fetched_at DESC, attempt_id DESC LIMIT 1),
vf AS (
  SELECT DISTINCT unnest(countries) AS country FROM ({visa.VISA_SECTIONS_SQL})
  WHERE attempt_id IN (SELECT attempt_id FROM home_page) AND contains(lower(category), 'visa-free')),
merged AS (
  SELECT c.*, pc.country,
    CASE WHEN {strip_sql('pc.country')} IN ('United States', 'United States of America', 'USA', 'US') THEN true
         ELSE vf.country IS NOT NULL END AS visa_free,
    m.mbps AS mobile_mbps, f.mbps AS fixed_mbps
  FROM costed c LEFT JOIN pc ON pc.city = c.city
  LEFT JOIN vf ON vf.country = pc.country
  LEFT JOIN (SELECT country, mbps FROM sp WHERE network = 'mobile') m ON m.country = pc.country
  LEFT JOIN (SELECT country, mbps FROM sp WHERE network = 'fixed') f ON f.country = pc.country),
avg AS (SELECT *, coalesce((mobile_mbps + fixed_mbps) / {_d(2)}, mobile_mbps, fixed_mbps) AS avg_internet_mbps FROM merged),
st AS (SELECT min(monthly_cost) AS lo, max(monthly_cost) AS hi, max(avg_internet_mbps) AS top FROM avg),
scored AS (
  SELECT a.*, CAST(CASE WHEN visa_free THEN 100 ELSE 50 END AS INTEGER) AS visa_score,
    (hi - monthly_cost) / CASE WHEN hi = lo THEN {_d(1)} ELSE hi - lo END * {_d(100)} AS cost_score,
    avg_internet_mbps / CASE WHEN top = 0 THEN {_d(1)} ELSE top END * {_d(100)} AS speed_score
  FROM avg a, st),
cr AS (SELECT country, arg_min(region, country_id) AS region_raw FROM countries GROUP BY country)
SELECT s.src_order, s.city, s.rent_1br_city_center_usd, s.utilities_basic_usd, s.internet_60mbps_usd,
  s.transport_monthly_pass_usd, s.food_estimate_usd, s.source, s.monthly_cost, s.country, s.visa_free,
  s.mobile_mbps, s.fixed_mbps, s.avg_internet_mbps,
  {_canon_sql("coalesce(nullif(" + strip_sql("cr.region_raw") + ", ''), 'Other')")} AS region,
  s.visa_score, s.cost_score, s.speed_score,
  s.visa_score * {_d(0.25)} + s.cost_score * {_d(0.4)} + s.speed_score * {_d(0.35)} AS nomad_score
FROM scored s LEFT JOIN cr ON cr.country = s.country
"""


_COMBINED_CTES = f"""
cost_rows AS ({costs.COST_TABLE_SQL}),
n AS (
  SELECT run_id, count(rent_1br_city_center_usd) AS n1, count(utilities_basic_usd) AS n2, count(internet_60mbps_usd) AS n3,
    count(transport_monthly_pass_usd) AS n4, count(food_estimate_usd) AS n5 FROM cost_rows GROUP BY run_id),
costed AS (
  SELECT c.*,
    CASE WHEN n1 = 0 THEN {_d(0)} ELSE rent_1br_city_center_usd END + CASE WHEN n2 = 0 THEN {_d(0)} ELSE utilities_basic_usd END
    + CASE WHEN n3 = 0 THEN {_d(0)} ELSE internet_60mbps_usd END + CASE WHEN n4 = 0 THEN {_d(0)} ELSE transport_monthly_pass_usd END
    + CASE WHEN n5 = 0 THEN {_d(0)} ELSE food_estimate_usd END AS monthly_cost
  FROM cost_rows c JOIN n USING (run_id)),
pc AS (SELECT city, arg_min(country, place_id) AS country FROM places GROUP BY city),
speed_page AS (SELECT run_id, min(attempt_id) AS attempt_id FROM fetch_log WHERE kind = 'speed' AND status = 200 GROUP BY run_id),
sp AS (SELECT p.run_id, s.network, s.country, s.mbps FROM ({speeds.SPEED_CLEAN_SQL}) s JOIN speed_page p USING (attempt_id)),
visa_page AS (SELECT run_id, min(attempt_id) AS attempt_id FROM fetch_log WHERE kind = 'visa' AND status = 200 GROUP BY run_id),
vf AS (
  SELECT DISTINCT p.run_id, unnest(v.countries) AS country FROM ({visa.VISA_SECTIONS_SQL}) v JOIN visa_page p USING (attempt_id)
  WHERE contains(lower(v.category), 'visa-free')),
merged AS (
  SELECT c.*, pc.country,
    CASE WHEN {strip_sql('pc.country')} IN ('United States', 'United States of America', 'USA', 'US') THEN true
         ELSE vf.country IS NOT NULL END AS visa_free,
    m.mbps AS mobile_mbps, f.mbps AS fixed_mbps
  FROM costed c LEFT JOIN pc ON pc.city = c.city
  LEFT JOIN vf ON vf.run_id = c.run_id AND vf.country = pc.country
  LEFT JOIN (SELECT run_id, country, mbps FROM sp WHERE network = 'mobile') m ON m.run_id = c.run_id AND m.country = pc.country
  LEFT JOIN (SELECT run_id, country, mbps FROM sp WHERE network = 'fixed') f ON f.run_id = c.run_id AND f.country = pc.country),
avg AS (SELECT *, coalesce((mobile_mbps + fixed_mbps) / {_d(2)}, mobile_mbps, fixed_mbps) AS avg_internet_mbps FROM merged),
st AS (SELECT run_id, min(monthly_cost) AS lo, max(monthly_cost) AS hi, max(avg_internet_mbps) AS top FROM avg GROUP BY run_id),
scored AS (
  SELECT a.*, CAST(CASE WHEN visa_free THEN 100 ELSE 50 END AS INTEGER) AS visa_score,
    (hi - monthly_cost) / CASE WHEN hi = lo THEN {_d(1)} ELSE hi - lo END * {_d(100)} AS cost_score,
    avg_internet_mbps / CASE WHEN top = 0 THEN {_d(1)} ELSE top END * {_d(100)} AS speed_score
  FROM avg a JOIN st USING (run_id)),
cr AS (SELECT country, arg_min(region, country_id) AS region_raw FROM countries GROUP BY country),
dates AS (SELECT run_id, CAST(min(fetched_at) AS DATE) AS snapshot_date FROM fetch_log GROUP BY run_id)
"""

COMBINED_SCORED_SQL = f"""
WITH {_COMBINED_CTES}
SELECT s.run_id, d.snapshot_date, s.src_order, s.city, s.rent_1br_city_center_usd, s.utilities_basic_usd,
  s.internet_60mbps_usd, s.transport_monthly_pass_usd, s.food_estimate_usd, s.source, s.monthly_cost, s.country,
  s.visa_free, s.mobile_mbps, s.fixed_mbps, s.avg_internet_mbps,
  {_canon_sql("coalesce(nullif(" + strip_sql("cr.region_raw") + ", ''), 'Other')")} AS region,
  s.visa_score, s.cost_score, s.speed_score,
  s.visa_score * {_d(0.25)} + s.cost_score * {_d(0.4)} + s.speed_score * {_d(0.35)} AS nomad_score
FROM scored s LEFT JOIN cr ON cr.country = s.country LEFT JOIN dates d ON d.run_id = s.run_id
"""



# The merge steps of one run, each stated from the same pieces.
MONTHLY_COST_SQL = f"WITH {_COMBINED_CTES} SELECT run_id, city, monthly_cost FROM costed"
JOIN_CITY_COUNTRY_SQL = f"WITH {_COMBINED_CTES} SELECT c.run_id, c.city, pc.country FROM costed c LEFT JOIN pc ON pc.city = c.city"
JOIN_VISA_FREE_SQL = f"""WITH {_COMBINED_CTES}
SELECT c.run_id, c.city, pc.country, vf.country IS NOT NULL AS visa_free
FROM costed c LEFT JOIN pc ON pc.city = c.city LEFT JOIN vf ON vf.run_id = c.run_id AND vf.country = pc.country"""
HOME_VISA_OVERRIDE_SQL = f"""WITH {_COMBINED_CTES}
SELECT c.run_id, c.city, pc.country,
  CASE WHEN {strip_sql('pc.country')} IN ('United States', 'United States of America', 'USA', 'US') THEN true
       ELSE vf.country IS NOT NULL END AS visa_free
FROM costed c LEFT JOIN pc ON pc.city = c.city LEFT JOIN vf ON vf.run_id = c.run_id AND vf.country = pc.country"""
JOIN_SPEEDS_SQL = f"WITH {_COMBINED_CTES} SELECT run_id, city, country, mobile_mbps, fixed_mbps FROM merged"
REGION_FILL_SQL = f"""WITH {_COMBINED_CTES}
SELECT c.run_id, c.city, pc.country, {_canon_sql("coalesce(nullif(" + strip_sql("cr.region_raw") + ", ''), 'Other')")} AS region
FROM costed c LEFT JOIN pc ON pc.city = c.city LEFT JOIN cr ON cr.country = pc.country"""
DESTINATION_SCORES_SQL = (
    f"SELECT run_id, city, avg_internet_mbps, visa_score, cost_score, speed_score, nomad_score FROM ({COMBINED_SCORED_SQL})"
)
SPEED_INGEST_SQL = f"WITH {_COMBINED_CTES} SELECT p.run_id, s.network, s.row_pos, s.country, s.mbps, s.rank_change " \
    f"FROM ({speeds.SPEED_CLEAN_SQL}) s JOIN speed_page p USING (attempt_id)"
VISA_FREE_SET_SQL = f"WITH {_COMBINED_CTES} SELECT run_id, country FROM vf"
