"""A monthly cost-of-living index per country that compares each city's prices with its own earlier ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roamrank.operators.costs import METRIC_MATCH_SQL, OUTCOME_WITH_ID_SQL
from roamrank.operators.enrich import join_city_country
from roamrank.operators.suspects import PRICE_SUSPECTS_SQL


def cost_index_monthly(history: DataFrame, suspects: DataFrame, places: DataFrame) -> DataFrame:
    """(country, month, pairs, ratio, cost_index) for each month that shares a priced city and metric with the one before.

    ``ratio`` is the geometric mean of new to old median prices over these pairs, so cities that come or go change
    nothing.  ``cost_index`` chains the ratios from 100 and starts anew after a month without pairs.  Food estimates,
    prices of 0 or less and those in ``suspects`` are left out.
    """
    rows = history.where("metric != 'food' and price > 0").join(suspects.select("run_id", "city", "metric").distinct(), ["run_id", "city", "metric"], "left_anti")
    # The median's buffer counts distinct prices of one city, metric and month, and is combined before the shuffle.
    monthly = rows.groupBy("city", "metric", F.trunc("fetched_at", "month").alias("month")).agg(F.median("price").alias("price"))
    # Each price is the new one of its month and the old one of the next.
    sides = F.inline(F.array(
        F.struct(F.col("month"), F.col("price").alias("new"), F.lit(None).cast("double").alias("old")),
        F.struct(F.add_months("month", 1).alias("month"), F.lit(None).cast("double").alias("new"), F.col("price").alias("old")),
    ))
    pairs = monthly.select("city", "metric", sides).groupBy("city", "metric", "month").agg(F.max("new").alias("new"), F.max("old").alias("old"))
    located = join_city_country(pairs.where("new is not null and old is not null"), places).where("country is not null")
    changes = located.groupBy("country", "month").agg(F.count("*").alias("pairs"), F.avg(F.ln("new") - F.ln("old")).alias("change"))
    # One row per country and calendar month from here on.  Months of an unbroken series share month minus place.
    place = F.row_number().over(Window.partitionBy("country").orderBy("month"))
    series = changes.withColumn("series", F.year("month") * 12 + F.month("month") - place)
    chained = F.sum("change").over(Window.partitionBy("country", "series").orderBy("month").rowsBetween(Window.unboundedPreceding, 0))
    return series.select("country", "month", "pairs", F.exp("change").alias("ratio"), (F.exp(chained) * 100).alias("cost_index"))


# DuckDB statement of the same index over the input tables, used as an independent check.
COST_INDEX_MONTHLY_SQL = f"""
WITH RECURSIVE h AS (
  SELECT o.run_id, o.city, m.metric, m.price, CAST(date_trunc('month', o.fetched_at) AS DATE) AS month
  FROM ({OUTCOME_WITH_ID_SQL}) o JOIN ({METRIC_MATCH_SQL}) m ON m.attempt_id = o.chosen_attempt_id
  WHERE o.ok AND m.metric <> 'food' AND m.price > 0),
k AS (SELECT city, metric, month, median(price) AS price FROM h ANTI JOIN ({PRICE_SUSPECTS_SQL}) s USING (run_id, city, metric) GROUP BY ALL),
pc AS (SELECT city, arg_min(country, place_id) AS country FROM places WHERE country IS NOT NULL GROUP BY city),
r AS MATERIALIZED (
  SELECT pc.country, a.month, count(*) AS pairs, exp(avg(ln(a.price / b.price))) AS ratio
  FROM k a JOIN k b ON b.city = a.city AND b.metric = a.metric AND a.month = b.month + INTERVAL 1 MONTH JOIN pc ON pc.city = a.city
  GROUP BY ALL),
i AS (
  SELECT r.*, 100 * ratio AS cost_index FROM r
  WHERE NOT EXISTS (SELECT 1 FROM r e WHERE e.country = r.country AND r.month = e.month + INTERVAL 1 MONTH)
  UNION ALL
  SELECT r.*, i.cost_index * r.ratio FROM i JOIN r ON r.country = i.country AND r.month = i.month + INTERVAL 1 MONTH)
SELECT * FROM i
"""
