"""The merge steps of a destination dataset: country, visa, speeds and region.

Every step takes a ``keys`` list naming the dataset a row belongs to (for
example ``["run_id"]``), so one job enriches many datasets at once; an empty
list means the whole input is one dataset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roamrank.functions.labels import region_canonical
from roamrank.functions.text import strip
from roamrank.operators.common import first_by, materialize

HOME_COUNTRY = "United States"
# Names that always count as the United States for the home visa rule ('U.S.' is deliberately absent).
US_ALIASES = ("United States of America", "USA", "US")


def place_countries(places: DataFrame) -> DataFrame:
    """(city, country) with one row per exact city name: the place with the smallest place_id wins."""
    return first_by(places.select("city", "place_id", "country"), ["city"], ["place_id"], ["country"])


def join_city_country(rows: DataFrame, places: DataFrame) -> DataFrame:
    """Attach the country of each row's exact city name; unknown cities get null."""
    return rows.join(place_countries(places), "city", "left")


def join_visa_free(rows: DataFrame, free_set: DataFrame, keys: list[str]) -> DataFrame:
    """visa_free = the row's country is in its dataset's visa-free set; never null, never multiplies rows."""
    marks = free_set.select(*keys, "country").distinct().withColumn("_free", F.lit(True))
    joined = rows.join(marks, [*keys, "country"], "left")
    return joined.withColumn("visa_free", F.coalesce(F.col("_free"), F.lit(False))).drop("_free")


def home_visa_override(rows: DataFrame, home_country: str = HOME_COUNTRY, aliases=US_ALIASES) -> DataFrame:
    """Force visa_free for the home country and the United States aliases (stripped, case-sensitive)."""
    names = [home_country, *aliases]
    return rows.withColumn("visa_free", F.when(strip("country").isin(*names), F.lit(True)).otherwise(F.col("visa_free")))


def join_speeds(rows: DataFrame, speeds: DataFrame, keys: list[str]) -> DataFrame:
    """Left-join mobile then fixed speeds on exact country; repeated countries multiply rows."""
    out = rows
    # A speed page lists every country and a dataset has few, so both joins read only the speeds that it needs.
    needed = materialize(speeds.join(rows.select(*keys, "country").distinct(), [*keys, "country"], "left_semi"))
    for network in ("mobile", "fixed"):
        side = needed.where(F.col("network") == network).select(*keys, "country", F.col("mbps").alias(f"{network}_mbps"))
        out = out.join(side, [*keys, "country"], "left")
    return out


def country_regions(countries: DataFrame) -> DataFrame:
    """(country, region_raw) with one row per exact country text: smallest country_id wins."""
    return first_by(
        countries.select("country", "country_id", F.col("region").alias("region_raw")),
        ["country"],
        ["country_id"],
        ["region_raw"],
    )


def region_fill(rows: DataFrame, countries: DataFrame) -> DataFrame:
    """Canonical region of each row: an existing non-blank region wins, else the country's, else 'Other'."""
    had = "region" in rows.columns
    joined = rows.join(country_regions(countries), "country", "left")
    mapped = F.when(strip("region_raw") != "", strip("region_raw"))
    existing = F.when(strip("region") != "", F.col("region")) if had else F.lit(None).cast("string")
    filled = F.coalesce(existing, mapped, F.lit("Other"))
    out = joined.withColumn("_region", region_canonical(filled)).drop("region_raw")
    return (out.drop("region") if had else out).withColumnRenamed("_region", "region")
