"""Sketch-based summaries: quantiles, distinct counts and frequent queries.

Each is a mergeable aggregate (quantile sketch, HyperLogLog++, partial
counts), so a region or tab holding a third of all rows is combined on the
map side and no group is ever gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roamrank.functions.text import norm_query

# Quantile sketch accuracy: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01
TOP_QUERIES = 10


def monthly_cost_quantiles(scored: DataFrame) -> DataFrame:
    """Per region: exact row count and approximate median and 90th percentile of monthly cost."""
    rows = scored.where(F.col("monthly_cost").isNotNull())
    agg = rows.groupBy("region").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("monthly_cost", [0.5, 0.9], QUANTILE_ACCURACY).alias("q"),
    )
    return agg.select("region", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


def normalized_searches(searches: DataFrame) -> DataFrame:
    return searches.withColumn("query_norm", norm_query("query")).withColumn("day", F.to_date("asked_at"))


def distinct_queries(searches: DataFrame) -> DataFrame:
    """Approximate distinct non-empty normalised queries per (tab, day)."""
    rows = normalized_searches(searches).where(F.col("query_norm") != "")
    agg = rows.groupBy("tab", "day").agg(F.approx_count_distinct("query_norm", DISTINCT_RSD).alias("n"))
    return agg.select("tab", "day", F.col("n").cast("double").alias("distinct_queries"))


def top_searches(searches: DataFrame, k: int = TOP_QUERIES) -> DataFrame:
    """The ``k`` most frequent non-empty normalised queries per tab.

    Counts are exact partial aggregates; the per-tab top-k is a row_number
    limit that Spark applies on each map task before the final shuffle.
    """
    rows = normalized_searches(searches).where(F.col("query_norm") != "")
    counts = rows.groupBy("tab", "query_norm").agg(F.count(F.lit(1)).alias("est_count"))
    w = Window.partitionBy("tab").orderBy(F.desc("est_count"), F.asc("query_norm"))
    top = counts.withColumn("pos", F.row_number().over(w)).where(F.col("pos") <= k)
    return top.select("tab", F.col("pos").cast("int").alias("pos"), "query_norm", "est_count")


# DuckDB statement of the exact top queries (the counts here are exact, so they must agree).
TOP_SEARCHES_SQL = """
WITH n AS (
  SELECT tab, lower(coalesce(regexp_replace(query, '^[\\t\\n\\x0B\\f\\r\\x1C-\\x1F \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]+|[\\t\\n\\x0B\\f\\r\\x1C-\\x1F \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]+$', '', 'g'), '')) AS query_norm
  FROM searches),
c AS (SELECT tab, query_norm, count(*) AS est_count FROM n WHERE query_norm <> '' GROUP BY ALL)
SELECT tab, CAST(row_number() OVER (PARTITION BY tab ORDER BY est_count DESC, query_norm) AS INTEGER) AS pos,
  query_norm, est_count
FROM c QUALIFY pos <= 10
"""
