"""The nearest cheaper destinations of every destination, exactly and without comparing all pairs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roamrank.functions.sql_text import strip_sql
from roamrank.functions.text import strip
from roamrank.operators.common import first_by, materialize

EARTH_KM = 6371.0
#: Each level halves the cubes' sides; on the last one they are some 200 m wide.
LEVELS = 16


def located_costs(scored: DataFrame, places: DataFrame) -> DataFrame:
    """(city, monthly_cost, lat, lon) of the distinct cities that have a cost and a place with coordinates."""
    spots = first_by(places.where("city is not null"), ["city"], ["place_id"], ["lat", "lon"]).withColumnRenamed("city", "name")
    cities = scored.groupBy("city").agg(F.min("monthly_cost").alias("monthly_cost")).where("monthly_cost is not null")
    return cities.join(spots, strip("city") == F.col("name")).where("lat is not null and lon is not null").drop("name")


def _distance_km(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Great-circle distance; the same for both directions."""
    up, across = F.sin(F.radians(F.abs(lat_a - lat_b)) / 2), F.sin(F.radians(F.abs(lon_a - lon_b)) / 2)
    return F.asin(F.sqrt(F.least(up * up + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * across * across, F.lit(1.0)))) * (2 * EARTH_KM)


def nearby_cheaper(cities: DataFrame, count: int = 5) -> DataFrame:
    """For each city the ``count`` nearest ones with a lower cost: city, pos, cheaper_city, distance_km, saving_usd.

    Cities are points on a sphere cut into cubes of halving sides, so neither poles nor the date line matter.  A city
    takes the smallest cube around it that holds ``count`` cheaper cities.  None of these is further than the cube's
    diagonal, which is less than two sides, so the nearest ones lie in the next larger cubes around the city.  Only cities
    cheaper than the dearest one asking there are compared, and only pairs within that diagonal are ranked.  The few cities with fewer cheaper ones than ``count``
    anywhere meet the cheapest cities of all.
    """
    lat, lon = F.radians("lat"), F.radians("lon")
    axes = {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}
    points = materialize(cities.select("city", "monthly_cost", "lat", "lon", *[((v + 1) / 2).alias(a) for a, v in axes.items()]))

    def cell(level: Column) -> list[Column]:
        return [F.least(F.floor(F.col(a) * F.pow(F.lit(2.0), level)), F.pow(F.lit(2.0), level) - 1).cast("int").alias(f"c{a}") for a in axes]

    cube = ["level", "cx", "cy", "cz"]
    placed = points.withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(LEVELS)))).select("*", *cell(F.col("level")))
    # Of each cube only the cheapest cities are kept, on each map task before the shuffle.
    by_cost = Window.partitionBy(*cube).orderBy("monthly_cost", "city")
    cheapest = materialize(placed.withColumn("_n", F.row_number().over(by_cost)).where(F.col("_n") <= count))
    full = cheapest.where(F.col("_n") == count).select(*cube, F.col("monthly_cost").alias("limit"))
    smallest = placed.join(full, cube).where("limit < monthly_cost").groupBy("city").agg(F.max("level").alias("found"))
    asking = materialize(points.join(smallest, "city", "left"))

    # In a cube's own measure a diagonal squared is 3; the rest allows for rounding.
    reach = (F.pow(F.lit(4.0), -F.col("found")) * 3.001).alias("reach")
    asks = asking.where("found > 0").withColumn("level", F.col("found") - 1).select("*", reach, *cell(F.col("level")))
    for axis in ("cx", "cy", "cz"):
        asks = asks.withColumn(axis, F.explode(F.array(F.col(axis) - 1, F.col(axis), F.col(axis) + 1)))
    own = ["city", "monthly_cost", "lat", "lon"]
    # Small tables make very many pairs here, so these are spread by number and not by size.
    parts = int(points.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    asks = asks.select(*cube, *own, *axes, "reach").repartition(parts, *cube)
    dearest = asks.groupBy(*cube).agg(F.max("monthly_cost").alias("dearest"))
    near = placed.select(*cube, *[F.col(c).alias(f"_{c}") for c in [*own, *axes]]).join(dearest, cube).where("_monthly_cost < dearest")
    apart = sum(((F.col(a) - F.col(f"_{a}")) * (F.col(a) - F.col(f"_{a}")) for a in axes), F.lit(0.0))
    # The others have fewer than `count` cheaper cities in each eighth of the sphere, so these are 8 x (count - 1) at most.
    rest = asking.where("found is null or found = 0").select(F.lit(0).alias("level"), *own)
    highest = F.lit(rest.agg(F.max("monthly_cost")).first()[0]).cast("double")
    low = F.broadcast(points.where(F.col("monthly_cost") < highest).select(F.lit(0).alias("level"), *[F.col(c).alias(f"_{c}") for c in own]))
    pairs = asks.join(near.repartition(parts, *cube), cube).where((apart <= F.col("reach")) & (F.col("_monthly_cost") < F.col("monthly_cost"))).select(*own, *[f"_{c}" for c in own]).unionByName(rest.join(low, "level").drop("level"))
    pairs = pairs.where("_monthly_cost < monthly_cost").withColumn("distance_km", _distance_km(F.col("lat"), F.col("lon"), F.col("_lat"), F.col("_lon")))
    nearest = F.row_number().over(Window.partitionBy("city").orderBy("distance_km", "_city"))
    return pairs.withColumn("pos", nearest).where(F.col("pos") <= count).select(
        "city", "pos", F.col("_city").alias("cheaper_city"), "distance_km", (F.col("monthly_cost") - F.col("_monthly_cost")).alias("saving_usd")
    )


def nearby_cheaper_sql(catalog_sql: str) -> str:
    """DuckDB statement that compares all pairs of cities."""
    return f"""
WITH s AS (SELECT city, arg_min({{'lat': lat, 'lon': lon}}, place_id) AS at FROM places GROUP BY city),
c AS (
  SELECT c.city, c.monthly_cost AS cost, radians(s.at.lat) AS lat, radians(s.at.lon) AS lon
  FROM (SELECT DISTINCT city, monthly_cost FROM ({catalog_sql})) c JOIN s ON s.city = {strip_sql('c.city')}
  WHERE c.monthly_cost IS NOT NULL AND s.at.lat IS NOT NULL AND s.at.lon IS NOT NULL),
d AS (
  SELECT a.city, b.city AS cheaper_city, a.cost - b.cost AS saving_usd,
    2 * {EARTH_KM} * asin(sqrt(least(1, pow(sin(abs(a.lat - b.lat) / 2), 2) + cos(a.lat) * cos(b.lat) * pow(sin(abs(a.lon - b.lon) / 2), 2)))) AS distance_km
  FROM c a JOIN c b ON b.cost < a.cost)
SELECT city, CAST(row_number() OVER (PARTITION BY city ORDER BY distance_km, cheaper_city) AS INTEGER) AS pos, cheaper_city, distance_km, saving_usd
FROM d QUALIFY pos <= 5
"""
