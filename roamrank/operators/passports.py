"""The ranking for holders of other passports, and countries that the sources name differently."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roamrank.functions.text import strip
from roamrank.operators import enrich, ranking, scoring, speeds, visa
from roamrank.operators.catalog import DESTINATION_CATALOG_SQL
from roamrank.operators.speeds import SPEED_CLEAN_SQL
from roamrank.functions.sql_text import strip_sql


def passport_free_names(fetch_log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Country names that each passport enters without a visa: (passport, country) exactly as on its latest page, and
    (passport, name) for the home country and the names of the United States, which match without outer white space."""
    latest = visa.latest_passport_pages(fetch_log)
    sections = visa.sections_of(fetch_log, latest).where(F.lower("category").contains("visa-free"))
    listed = latest.join(sections, "attempt_id").select("passport", F.explode("countries").alias("country")).distinct()
    names = F.array_distinct(F.array("passport", *map(F.lit, enrich.US_ALIASES)))
    return listed, latest.select("passport", F.explode(names).alias("name"))


def recommend_for_passports(
    scored: DataFrame, fetch_log: DataFrame, max_budget: float = 2000.0, min_speed: float = 25.0, top_n: int = ranking.DEFAULT_TOP_N
) -> DataFrame:
    """The best visa-free destinations for every passport with a visa page.

    All destinations in a result are visa-free, so a destination has one score for every passport that may
    enter, and only the best ``top_n`` of each country can take part.  Passports meet these through the countries
    open to them, never the whole catalog.
    """
    rows = ranking.filter_speed(ranking.filter_budget(scored, max_budget), min_speed)
    rows = scoring.rescore(rows.withColumn("visa_score", F.lit(100)))
    order = [F.desc_nulls_last("nomad_score"), F.asc_nulls_last("src_order")]
    best = rows.withColumn("_place", F.row_number().over(Window.partitionBy("country").orderBy(*order))).where(F.col("_place") <= top_n)
    listed, named = passport_free_names(fetch_log)
    countries = scored.select("country").where("country is not null").distinct().withColumn("name", strip("country"))
    open_to = listed.join(countries.select("country"), "country").select("passport", "country")
    open_to = open_to.unionByName(named.join(countries, "name").select("passport", "country")).distinct()
    ranked = open_to.join(best, "country").withColumn("rank", F.row_number().over(Window.partitionBy("passport").orderBy(*order)).cast("int"))
    rounded = [ranking.round2(c).alias(c) for c in ("nomad_score", "monthly_cost", "avg_internet_mbps")]
    return ranked.where(F.col("rank") <= top_n).select("passport", "rank", "city", "country", *rounded)


def country_name_gaps(scored: DataFrame, fetch_log: DataFrame, countries: DataFrame) -> DataFrame:
    """Catalog countries that a source does not name exactly so, with the source's name that differs only in case or outer white space."""
    network = speeds.catalog_speeds(fetch_log).select(F.col("network").alias("source"), F.col("country").alias("name"))
    listed = visa.home_visa_sections(fetch_log).select(F.lit("visa").alias("source"), F.explode("countries").alias("name"))
    regions = countries.select(F.lit("region").alias("source"), F.col("country").alias("name"))
    names = network.unionByName(listed).unionByName(regions).where("name is not null").distinct()
    used = scored.where("country is not null").groupBy("country").agg(F.countDistinct("city").alias("cities"))
    asked = used.withColumn("source", F.explode(F.array(*map(F.lit, ("mobile", "fixed", "visa", "region")))))
    gaps = asked.join(names.withColumnRenamed("name", "country"), ["country", "source"], "left_anti")

    def folded(c: str):
        return F.lower(strip(c)).alias("folded")

    similar = names.groupBy("source", folded("name")).agg(F.min("name").alias("suggestion"))
    return gaps.withColumn("folded", folded("country")).join(similar, ["source", "folded"], "left").select("country", "source", "cities", "suggestion")


# DuckDB statements of the same results over the input tables, used as independent checks.

_PASSPORT_PAGES = """SELECT entity AS passport, attempt_id FROM fetch_log WHERE kind = 'visa' AND status = 200
  QUALIFY row_number() OVER (PARTITION BY entity ORDER BY fetched_at DESC, attempt_id DESC) = 1"""

RECOMMEND_FOR_PASSPORTS_SQL = f"""
WITH c AS ({DESTINATION_CATALOG_SQL}), p AS ({_PASSPORT_PAGES}),
f AS (
  SELECT DISTINCT p.passport, unnest(v.countries) AS country FROM ({visa.VISA_SECTIONS_SQL}) v JOIN p USING (attempt_id)
  WHERE contains(lower(v.category), 'visa-free')),
j AS (
  SELECT DISTINCT p.passport, c.*, 100 * CAST(0.25 AS DOUBLE) + c.cost_score * CAST(0.4 AS DOUBLE) + c.speed_score * CAST(0.35 AS DOUBLE) AS score
  FROM p, c LEFT JOIN f ON f.passport = p.passport AND f.country = c.country
  WHERE (f.country IS NOT NULL OR {strip_sql('c.country')} IN (p.passport, 'United States of America', 'USA', 'US'))
    AND c.monthly_cost <= 2000 AND c.avg_internet_mbps >= 25),
r AS (SELECT *, row_number() OVER (PARTITION BY passport ORDER BY score DESC NULLS LAST, src_order) AS rank FROM j)
SELECT passport, CAST(rank AS INTEGER) AS rank, city, country, {ranking.round2_sql('score')} AS nomad_score,
  {ranking.round2_sql('monthly_cost')} AS monthly_cost, {ranking.round2_sql('avg_internet_mbps')} AS avg_internet_mbps
FROM r WHERE rank <= 100
"""

COUNTRY_NAME_GAPS_SQL = f"""
WITH c AS (SELECT country, count(DISTINCT city) AS cities FROM ({DESTINATION_CATALOG_SQL}) WHERE country IS NOT NULL GROUP BY country),
usable AS (
  SELECT attempt_id FROM fetch_log WHERE kind = 'speed' AND status = 200
    AND len(regexp_extract_all(html, '(?s)<table[^>]*>(.*?)</table>', 1)) >= 5 ORDER BY fetched_at DESC, attempt_id DESC LIMIT 1),
home AS ({_PASSPORT_PAGES}),
n AS (
  SELECT network AS source, country AS name FROM ({SPEED_CLEAN_SQL}) WHERE attempt_id IN (SELECT attempt_id FROM usable)
  UNION SELECT 'visa', unnest(countries) FROM ({visa.VISA_SECTIONS_SQL})
    WHERE attempt_id IN (SELECT attempt_id FROM home WHERE passport = 'United States')
  UNION SELECT 'region', country FROM countries)
SELECT c.country, s.source, c.cities,
  (SELECT min(name) FROM n WHERE n.source = s.source AND lower({strip_sql('n.name')}) = lower({strip_sql('c.country')})) AS suggestion
FROM c, (VALUES ('mobile'), ('fixed'), ('visa'), ('region')) s(source)
WHERE NOT EXISTS (SELECT 1 FROM n WHERE n.source = s.source AND n.name = c.country)
"""
