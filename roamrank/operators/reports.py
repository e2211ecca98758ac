"""Summaries of plan results: best city, cheapest and fastest countries, visa share, map markers.

All of them read the rounded top-N result of each plan, so every group is
bounded by N rows; per-plan windows are therefore small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roamrank.functions.text import strip
from roamrank.operators.common import first_by, materialize

TOP_COUNTRIES = 5


def exact_mean(c: str):
    """Mean with the sum taken exactly in decimal, so the result does not depend on row order."""
    return F.sum(F.col(c).cast("decimal(38,10)")).cast("double") / F.count(c).cast("double")


def best_destination(results: DataFrame, key: str = "plan_pos") -> DataFrame:
    """City, country and score of each result's rank-1 row."""
    return results.where(F.col("rank") == 1).select(key, "city", "country", "nomad_score")


def _top_countries(results: DataFrame, value: str, out: str, descending: bool, key: str) -> DataFrame:
    means = (
        results.where(F.col("country").isNotNull() & F.col(value).isNotNull())
        .groupBy(key, "country")
        .agg(exact_mean(value).alias(out))
    )
    order = [F.desc(out) if descending else F.asc(out), F.asc("country")]
    w = Window.partitionBy(key).orderBy(*order)
    ranked = means.withColumn("pos", F.row_number().over(w)).where(F.col("pos") <= TOP_COUNTRIES)
    return ranked.select(key, F.col("pos").cast("int").alias("pos"), "country", out)


def cheapest_countries(results: DataFrame, key: str = "plan_pos") -> DataFrame:
    """Per result, the five countries with the lowest mean monthly cost (ties by country name)."""
    return _top_countries(results, "monthly_cost", "mean_monthly_cost", False, key)


def fastest_countries(results: DataFrame, key: str = "plan_pos") -> DataFrame:
    """Per result, the five countries with the highest mean internet speed (ties by country name)."""
    return _top_countries(results, "avg_internet_mbps", "mean_mbps", True, key)


def visa_share(results: DataFrame, key: str = "plan_pos") -> DataFrame:
    """Visa-free and visa-needed counts per result with whole percentages (half to even)."""
    agg = results.groupBy(key).agg(
        F.count_if(F.coalesce(F.col("visa_free"), F.lit(False))).alias("visa_free_count"),
        F.count(F.lit(1)).alias("_total"),
    )
    total = F.col("_total").cast("double")
    return agg.select(
        key,
        "visa_free_count",
        (F.col("_total") - F.col("visa_free_count")).alias("visa_count"),
        F.rint(F.lit(100.0) * F.col("visa_free_count") / total).cast("int").alias("visa_free_pct"),
        F.rint(F.lit(100.0) * (F.col("_total") - F.col("visa_free_count")) / total).cast("int").alias("visa_pct"),
    )


def plan_dashboard(results: DataFrame, key: str = "plan_pos") -> DataFrame:
    """One row per result: best destination, cheapest and fastest countries in order, visa share."""

    def ordered_list(df: DataFrame, name: str) -> DataFrame:
        # At most five rows per result are gathered, so the list is bounded.
        agg = df.groupBy(key).agg(F.sort_array(F.collect_list(F.struct("pos", "country"))).alias("_l"))
        return agg.select(key, F.transform("_l", lambda s: s["country"]).alias(name))

    results = materialize(results)
    best = best_destination(results, key).select(key, F.col("city").alias("best_city"), F.col("country").alias("best_country"))
    keys = results.select(key).distinct()
    out = (
        keys.join(best, key, "left")
        .join(ordered_list(cheapest_countries(results, key), "cheapest"), key, "left")
        .join(ordered_list(fastest_countries(results, key), "fastest"), key, "left")
        .join(visa_share(results, key), key, "left")
    )
    empty = F.array().cast("array<string>")
    return out.select(
        key,
        "best_city",
        "best_country",
        F.coalesce("cheapest", empty).alias("cheapest"),
        F.coalesce("fastest", empty).alias("fastest"),
        "visa_free_count",
        "visa_count",
        "visa_free_pct",
    )


def map_markers(results: DataFrame, places: DataFrame, key: str = "plan_pos") -> DataFrame:
    """Marker per result row that has coordinates: size and intensity from the score, top-city flag.

    The score range is taken over all rows of the result before rows without
    coordinates are dropped.
    """
    results = materialize(results)
    stats = results.groupBy(key).agg(F.min("nomad_score").alias("_lo"), F.max("nomad_score").alias("_hi"))
    d = F.when(F.col("_hi") == F.col("_lo"), F.lit(1.0)).otherwise(F.col("_hi") - F.col("_lo"))
    coords = first_by(places.select("city", "place_id", "lat", "lon"), ["city"], ["place_id"], ["lat", "lon"])
    coords = coords.where(F.col("lat").isNotNull() & F.col("lon").isNotNull()).withColumnRenamed("city", "_place_city")
    rows = results.join(stats, key, "left").withColumn("_t", (F.col("nomad_score") - F.col("_lo")) / d)
    rows = rows.join(coords, strip(rows["city"]) == coords["_place_city"], "inner")
    return rows.select(
        key,
        "rank",
        "city",
        "lat",
        "lon",
        (F.lit(50.0) + F.lit(300.0) * F.col("_t")).alias("size"),
        (F.lit(0.25) + F.lit(0.75) * F.col("_t")).alias("intensity"),
        (F.col("rank") == 1).alias("is_top"),
    )


def country_speeds(scored: DataFrame) -> DataFrame:
    """Mean mobile and mean fixed speed per non-null country; all-null countries stay with nulls."""
    return (
        scored.where(F.col("country").isNotNull())
        .groupBy("country")
        .agg(exact_mean("mobile_mbps").alias("mobile_mbps"), exact_mean("fixed_mbps").alias("fixed_mbps"))
    )




# DuckDB statements over a per-plan result statement, used as independent checks.

def _mean_sql(c: str) -> str:
    return f"CAST(sum(CAST({c} AS DECIMAL(38,10))) AS DOUBLE) / count({c})"


def country_speeds_sql(catalog_sql: str) -> str:
    return (f"SELECT country, {_mean_sql('mobile_mbps')} AS mobile_mbps, {_mean_sql('fixed_mbps')} AS fixed_mbps "
            f"FROM ({catalog_sql}) WHERE country IS NOT NULL GROUP BY country")


def best_destination_sql(results_sql: str) -> str:
    return f"SELECT plan_pos, city, country, nomad_score FROM ({results_sql}) WHERE rank = 1"


def _top_sql(results_sql: str, value: str, out: str, descending: bool) -> str:
    order = f"{out} DESC" if descending else f"{out} ASC"
    return f"""
WITH m AS (
  SELECT plan_pos, country, {_mean_sql(value)} AS {out} FROM ({results_sql})
  WHERE country IS NOT NULL AND {value} IS NOT NULL GROUP BY plan_pos, country)
SELECT plan_pos, CAST(row_number() OVER (PARTITION BY plan_pos ORDER BY {order}, country) AS INTEGER) AS pos, country, {out}
FROM m QUALIFY pos <= 5
"""


def cheapest_countries_sql(results_sql: str) -> str:
    return _top_sql(results_sql, "monthly_cost", "mean_monthly_cost", False)


def fastest_countries_sql(results_sql: str) -> str:
    return _top_sql(results_sql, "avg_internet_mbps", "mean_mbps", True)


def visa_share_sql(results_sql: str) -> str:
    return f"""
WITH a AS (SELECT plan_pos, count(*) FILTER (WHERE visa_free) AS f, count(*) AS n FROM ({results_sql}) GROUP BY plan_pos)
SELECT plan_pos, f AS visa_free_count, n - f AS visa_count,
  CAST(round_even(CAST(100 AS DOUBLE) * f / n, 0) AS INTEGER) AS visa_free_pct,
  CAST(round_even(CAST(100 AS DOUBLE) * (n - f) / n, 0) AS INTEGER) AS visa_pct
FROM a
"""
