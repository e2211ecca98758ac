"""Destinations that no other beats, and the smallest change that lets a saved plan find one.

Both ask for the best value among all rows up to some cost or speed.  `best_below` answers that for every row at once
by sorting, so rows are never compared in pairs and no region is gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roamrank.operators.common import materialize
from roamrank.operators.ranking import destination_pools, plan_filter_sets

#: Parts into which a factor of e in `along` is cut: the rows of one part are sorted by one task.
PARTS = 256


def best_below(rows: DataFrame, keys: list[str], along: str, values: list[str]) -> DataFrame:
    """Per key and distinct ``along``: the greatest of each value there, and as ``<value>_below`` at all lower places.

    Rows that agree in ``along`` are combined first.  A key's places are cut into parts by magnitude; each part starts
    from the best of the parts below it, of which a key has some thousand, however many rows it has.
    """
    part = F.floor(F.signum(along) * F.log1p(F.abs(along)) * PARTS)
    places = rows.where(F.col(along).isNotNull()).groupBy(*keys, along).agg(*[F.max(v).alias(v) for v in values]).withColumn("_part", part)
    parts = places.groupBy(*keys, "_part").agg(*[F.max(v).alias(v) for v in values])
    earlier = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(*keys, "_part", *[F.max(v).over(earlier).alias(f"_start_{v}") for v in values])
    lower = Window.partitionBy(*keys, "_part").orderBy(along).rowsBetween(Window.unboundedPreceding, -1)
    below = [F.greatest(F.max(v).over(lower), F.col(f"_start_{v}")).alias(f"{v}_below") for v in values]
    return places.join(parts, [*keys, "_part"]).select(*keys, along, *values, *below)


def best_tradeoffs(scored: DataFrame) -> DataFrame:
    """Rows that no row of their region beats: none is as cheap, as fast and as open, and better in one of these.

    Whatever weights a traveller gives to cost, speed and visa access, the best choice is among them.  Rows without a
    cost or a speed take no part; rows equal in all three don't beat each other.
    """
    rows = scored.where("monthly_cost is not null and avg_internet_mbps is not null").select(
        "region", "src_order", "city", "country", "monthly_cost", "avg_internet_mbps", "visa_free"
    )
    speeds = rows.select("region", "monthly_cost", F.col("avg_internet_mbps").alias("any"), F.when(F.col("visa_free"), F.col("avg_internet_mbps")).alias("free"))
    best = best_below(speeds, ["region"], "monthly_cost", ["any", "free"])
    speed = F.col("avg_internet_mbps")
    by_open = (F.col("free_below") >= speed) | (F.col("free") > speed)
    by_any = (F.col("any_below") >= speed) | (F.col("any") > speed) | (F.col("free") >= speed)
    beaten = F.when(F.col("visa_free"), F.coalesce(by_open, F.lit(False))).otherwise(F.coalesce(by_any, F.lit(False)))
    return rows.join(best, ["region", "monthly_cost"]).where(~beaten).select(*rows.columns)


def plan_relaxations(params: DataFrame, scored: DataFrame) -> DataFrame:
    """For each valid plan that finds nothing: what changing one of its four filters would find.

    ``min_budget`` and ``max_speed`` are the lowest budget and the highest minimum speed that find a row;
    ``cities_with_visa`` and ``cities_anywhere`` count the cities found without the visa or the region filter.
    """
    plans = materialize(plan_filter_sets(params))
    # A minimum speed of 0 switches the test off, so rows without a speed count as 0.
    dest = destination_pools(scored).where("monthly_cost is not null").select(
        F.col("p_visa").alias("f_visa"), F.col("p_region").alias("f_region"), "city",
        F.col("monthly_cost").alias("cost"), F.greatest(F.coalesce("avg_internet_mbps", F.lit(0.0)), F.lit(0.0)).alias("speed"),
    )
    dest = materialize(dest)
    pool, setting = ["f_visa", "f_region"], ["f_visa", "f_region", "f_budget", "f_speed"]
    settings = plans.select(*setting).distinct()

    # Settings are put among the destinations as places without a value.
    none = F.lit(None).cast("double")
    by_cost = dest.select(*pool, F.col("cost").alias("f_budget"), "speed").unionByName(settings.select(*pool, "f_budget", none.alias("speed")))
    fastest = best_below(by_cost, pool, "f_budget", ["speed"]).select(*pool, "f_budget", F.greatest("speed", "speed_below").alias("max_speed"))
    by_speed = dest.select(*pool, (-F.col("speed")).alias("slowness"), (-F.col("cost")).alias("thrift")).unionByName(
        settings.select(*pool, (-F.col("f_speed")).alias("slowness"), none.alias("thrift"))
    )
    cheapest = best_below(by_speed, pool, "slowness", ["thrift"]).select(
        *pool, (-F.col("slowness")).alias("f_speed"), (-F.greatest("thrift", "thrift_below")).alias("min_budget")
    )
    stuck = settings.join(fastest, [*pool, "f_budget"]).where("max_speed is null or max_speed < f_speed").join(cheapest, [*pool, "f_speed"])
    stuck = materialize(stuck)

    def cities(name: str, **changed) -> DataFrame:
        """Distinct cities that each stuck setting finds with one of its pool's columns changed."""
        asked = stuck.select(*setting, *[changed.get(c, F.col(c)).alias(f"_{c}") for c in pool])
        near = dest.withColumnsRenamed({c: f"_{c}" for c in pool})
        found = asked.join(near, [f"_{c}" for c in pool]).where("cost <= f_budget and speed >= f_speed")
        return found.groupBy(*setting).agg(F.countDistinct("city").alias(name))

    out = plans.join(stuck, setting)
    for counted in (cities("cities_with_visa", f_visa=F.lit(False)), cities("cities_anywhere", f_region=F.lit(""))):
        out = out.join(counted, setting, "left")
    return out.select("plan_pos", "min_budget", "max_speed", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("cities_with_visa", "cities_anywhere")])


def best_tradeoffs_sql(catalog_sql: str) -> str:
    """DuckDB statement that compares all rows of a region with each other."""
    return f"""
WITH c AS (SELECT * FROM ({catalog_sql}) WHERE monthly_cost IS NOT NULL AND avg_internet_mbps IS NOT NULL)
SELECT region, src_order, city, country, monthly_cost, avg_internet_mbps, visa_free FROM c a
WHERE NOT EXISTS (
  SELECT 1 FROM c b WHERE b.region = a.region AND b.monthly_cost <= a.monthly_cost AND b.avg_internet_mbps >= a.avg_internet_mbps
    AND b.visa_free >= a.visa_free
    AND (b.monthly_cost < a.monthly_cost OR b.avg_internet_mbps > a.avg_internet_mbps OR b.visa_free > a.visa_free))
"""


def plan_relaxations_sql(catalog_sql: str, params_sql: str) -> str:
    """DuckDB statement that tests every plan against every catalog row."""
    return f"""
WITH c AS (SELECT * FROM ({catalog_sql})),
p AS (SELECT *, lower(trim(coalesce(region, ''))) AS r FROM ({params_sql}) WHERE valid),
t AS (
  SELECT p.plan_pos, c.city, c.monthly_cost AS cost, coalesce(c.avg_internet_mbps, 0) AS speed,
    coalesce(c.monthly_cost <= p.budget, false) AS in_budget,
    coalesce(p.min_speed, 0) <= 0 OR coalesce(c.avg_internet_mbps >= p.min_speed, false) AS fast,
    NOT p.visa_free_only OR coalesce(c.visa_free, false) AS open,
    p.r IN ('', 'global') OR coalesce(lower(c.region) = p.r, false) AS near
  FROM p LEFT JOIN c ON true)
SELECT plan_pos, min(cost) FILTER (WHERE fast AND open AND near) AS min_budget,
  greatest(max(speed) FILTER (WHERE in_budget AND open AND near), CASE WHEN bool_or(in_budget AND open AND near) THEN 0 END) AS max_speed,
  count(DISTINCT city) FILTER (WHERE in_budget AND fast AND near) AS cities_with_visa,
  count(DISTINCT city) FILTER (WHERE in_budget AND fast AND open) AS cities_anywhere
FROM t GROUP BY plan_pos HAVING NOT bool_or(in_budget AND fast AND open AND near)
"""
