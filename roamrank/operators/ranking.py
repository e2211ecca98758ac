"""Recommendations: filter a scored dataset and keep the top N by nomad score."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roamrank.functions.numbers import round2
from roamrank.functions.text import strip
from roamrank.operators.common import materialize

RESULT_COLUMNS = [
    "city",
    "country",
    "nomad_score",
    "monthly_cost",
    "avg_internet_mbps",
    "visa_free",
    "rent_1br_city_center_usd",
    "internet_60mbps_usd",
    "transport_monthly_pass_usd",
]
ROUNDED = ["nomad_score", "monthly_cost", "avg_internet_mbps", "rent_1br_city_center_usd", "internet_60mbps_usd",
           "transport_monthly_pass_usd"]

DEFAULT_TOP_N = 100


def _order():
    return [F.desc_nulls_last("nomad_score"), F.asc_nulls_last("src_order")]


def _project(rows: DataFrame, lead: list[str]) -> DataFrame:
    cols = []
    for c in RESULT_COLUMNS:
        cols.append(round2(c).alias(c) if c in ROUNDED else F.col(c))
    return rows.select(*lead, *cols)


def region_filter_value(region: str | None) -> str | None:
    """The lower-cased region a query filters on, or None for no region filter."""
    r = (region or "").strip()
    return None if r == "" or r.lower() == "global" else r.lower()


def filter_budget(rows: DataFrame, max_budget: float) -> DataFrame:
    """Rows whose unrounded monthly cost is within the budget (null cost is dropped)."""
    return rows.where(F.col("monthly_cost") <= F.lit(float(max_budget)))


def filter_region(rows: DataFrame, region: str | None) -> DataFrame:
    """Rows of one region, compared case-insensitively; blank or 'global' keeps every row."""
    target = region_filter_value(region)
    if target is None or "region" not in rows.columns:
        return rows
    return rows.where(F.lower("region") == F.lit(target))


def filter_speed(rows: DataFrame, min_speed: float | None) -> DataFrame:
    """Rows at or above the minimum speed; at 0 (or below) the test is off and null speeds stay."""
    if not min_speed or float(min_speed) <= 0:
        return rows
    return rows.where(F.col("avg_internet_mbps") >= F.lit(float(min_speed)))


def filter_visa(rows: DataFrame, visa_free_only: bool) -> DataFrame:
    """Visa-free rows only, when asked."""
    return rows.where(F.col("visa_free")) if visa_free_only else rows


def recommend(
    scored: DataFrame,
    max_budget: float = 2000.0,
    min_speed: float = 25.0,
    visa_free_only: bool = True,
    region: str | None = "Global",
    top_n: int = DEFAULT_TOP_N,
    keys: list[str] | None = None,
) -> DataFrame:
    """Top ``top_n`` rows under a budget, speed, visa and region filter, ranked from 1.

    Scores are used unrounded for filtering and ordering (ties by src_order)
    and rounded to two places afterwards.  With ``keys`` the ranking is done
    per dataset (for example per snapshot key).
    """
    keys = keys or []
    rows = filter_budget(scored, max_budget)
    rows = filter_region(rows, region)
    rows = filter_speed(rows, min_speed)
    rows = filter_visa(rows, visa_free_only)
    if keys:
        w = Window.partitionBy(*keys).orderBy(*_order())
        ranked = rows.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top_n)
    else:
        top = rows.orderBy(*_order()).limit(top_n)
        ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*_order())))
    return _project(ranked, [*keys, F.col("rank").cast("int").alias("rank")])


def plan_filter_sets(params: DataFrame) -> DataFrame:
    """Distinct filter settings of the valid plans, so plans that ask the same question are ranked once."""
    region_norm = F.when(
        (F.coalesce(strip("region"), F.lit("")) == "") | (F.lower(strip("region")) == "global"), F.lit("")
    ).otherwise(F.lower(strip("region")))
    speed = F.when(F.col("min_speed") > 0, F.col("min_speed")).otherwise(F.lit(0.0))
    return params.where("valid").select(
        "plan_pos",
        F.col("budget").alias("f_budget"),
        speed.alias("f_speed"),
        F.col("visa_free_only").alias("f_visa"),
        region_norm.alias("f_region"),
    )


def destination_pools(scored: DataFrame) -> DataFrame:
    """Each destination once per pool it can serve: (any visa, global), (any visa, its region),
    and the same two for visa-free-only settings when it is visa-free.  At most four rows each."""
    region_l = F.coalesce(F.lower("region"), F.lit(""))
    pools = F.array(
        F.struct(F.lit(False).alias("p_visa"), F.lit("").alias("p_region")),
        F.struct(F.lit(False).alias("p_visa"), region_l.alias("p_region")),
        F.when(F.col("visa_free"), F.struct(F.lit(True).alias("p_visa"), F.lit("").alias("p_region"))),
        F.when(F.col("visa_free"), F.struct(F.lit(True).alias("p_visa"), region_l.alias("p_region"))),
    )
    rows = scored.select("src_order", *RESULT_COLUMNS, F.explode(F.array_distinct(F.filter(pools, lambda x: x.isNotNull()))).alias("p"))
    return rows.select("*", F.col("p.p_visa").alias("p_visa"), F.col("p.p_region").alias("p_region")).drop("p")


def score_cuts(scored: DataFrame, first: int) -> list[float]:
    """Falling scores that part the rows into bands of about ``first``, then four times as many each."""
    total, shares = scored.count(), []
    while first < total:
        shares.append(1 - first / total)
        first *= 4
    cuts = scored.approxQuantile("nomad_score", shares, 0.001) if shares else []
    return sorted(set(cuts), reverse=True)


def recommend_for_plans(params: DataFrame, scored: DataFrame, top_n: int = DEFAULT_TOP_N) -> DataFrame:
    """Top ``top_n`` destinations for every valid plan in one job, tagged with plan_pos.

    Plans are reduced to their distinct filter settings.  Visa and region are
    turned into a pool key, so settings meet only the destinations of their
    pool through an equi-join.  Destinations are taken in bands of falling
    score, and a setting leaves once it has ``top_n`` rows, so a wide setting
    never meets the whole catalog; only settings with few matches see every band.
    """
    per_plan = plan_filter_sets(params)
    setting_keys = ["f_budget", "f_speed", "f_visa", "f_region"]
    scored = materialize(scored)
    dest = destination_pools(scored)
    w = Window.partitionBy(*setting_keys).orderBy(*_order())
    waiting, found, upper = materialize(per_plan.select(*setting_keys).distinct()), None, None
    for lower in [*score_cuts(scored, 4 * top_n), None]:
        band = dest
        if upper is not None:
            band = band.where(F.col("nomad_score").isNull() | (F.col("nomad_score") <= upper))
        if lower is not None:
            band = band.where(F.col("nomad_score") > lower)
        cond = (
            (F.col("p_visa") == F.col("f_visa"))
            & (F.col("p_region") == F.col("f_region"))
            & (F.col("monthly_cost") <= F.col("f_budget"))
            & ((F.col("f_speed") <= 0) | (F.col("avg_internet_mbps") >= F.col("f_speed")))
        )
        best = band.join(waiting, cond).withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top_n)
        best = materialize(best.drop("rank"))
        found = best if found is None else found.unionByName(best)
        if lower is not None:
            served = found.groupBy(*setting_keys).count().where(F.col("count") >= top_n)
            waiting = waiting.join(served, setting_keys, "left_anti")
            upper = lower
    top = found.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top_n)
    tagged = per_plan.join(top, setting_keys, "inner")
    return _project(tagged, ["plan_pos", F.col("rank").cast("int").alias("rank")])


# Column names of the six-column results report.
REPORT_COLUMNS = [
    ("city", "City"),
    ("country", "Country"),
    ("visa_free", "Visa-Free"),
    ("monthly_cost", "Monthly Cost (USD)"),
    ("avg_internet_mbps", "Avg Internet (Mbps)"),
    ("nomad_score", "Score"),
]


def results_report(results: DataFrame) -> DataFrame:
    """The six report columns of a ranked result, in rank order."""
    return results.orderBy("rank").select(*[F.col(c).alias(name) for c, name in REPORT_COLUMNS])


def round2_sql(c: str) -> str:
    return f"round_even({c} * CAST(100 AS DOUBLE), 0) / CAST(100 AS DOUBLE)"


def recommend_sql(catalog_sql: str, max_budget: float = 2000.0, min_speed: float = 25.0, visa_free_only: bool = True,
                  top_n: int = DEFAULT_TOP_N) -> str:
    """DuckDB statement of the flagship over a catalog statement (any region), used as an independent check."""
    speed = f"AND avg_internet_mbps >= CAST({float(min_speed)} AS DOUBLE)" if min_speed and min_speed > 0 else ""
    visa = "AND visa_free" if visa_free_only else ""
    cols = ", ".join(round2_sql(c) + f" AS {c}" if c in ROUNDED else c for c in RESULT_COLUMNS)
    return f"""
WITH c AS ({catalog_sql}),
k AS (
  SELECT * FROM c WHERE monthly_cost <= CAST({float(max_budget)} AS DOUBLE) {speed} {visa}
  ORDER BY nomad_score DESC NULLS LAST, src_order ASC LIMIT {int(top_n)})
SELECT CAST(row_number() OVER (ORDER BY nomad_score DESC NULLS LAST, src_order ASC) AS INTEGER) AS rank, {cols}
FROM k
"""


def recommend_for_plans_sql(catalog_sql: str, params_sql: str, top_n: int = DEFAULT_TOP_N) -> str:
    """DuckDB statement of every valid plan's top N over a catalog statement, used as an independent check."""
    cols = ", ".join(round2_sql(f"c.{c}") + f" AS {c}" if c in ROUNDED else f"c.{c}" for c in RESULT_COLUMNS)
    return f"""
WITH c AS ({catalog_sql}),
p AS (
  SELECT plan_pos, budget, min_speed, visa_free_only,
    CASE WHEN coalesce(region, '') = '' OR lower(region) = 'global' THEN NULL ELSE lower(region) END AS region
  FROM ({params_sql}) WHERE valid),
j AS (
  SELECT p.plan_pos, c.*,
    row_number() OVER (PARTITION BY p.plan_pos ORDER BY c.nomad_score DESC NULLS LAST, c.src_order ASC) AS rn
  FROM p JOIN c ON c.monthly_cost <= p.budget
    AND (p.region IS NULL OR lower(c.region) = p.region)
    AND (p.min_speed <= 0 OR c.avg_internet_mbps >= p.min_speed)
    AND (NOT p.visa_free_only OR c.visa_free))
SELECT c.plan_pos, CAST(c.rn AS INTEGER) AS rank, {cols} FROM j c WHERE c.rn <= {int(top_n)}
"""
