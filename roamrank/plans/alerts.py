"""What new data changes for saved plans, and two plans' results side by side."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roamrank.functions.text import strip
from roamrank.operators import catalog
from roamrank.operators.common import materialize


def before_newest_day(fetch_log: DataFrame) -> DataFrame:
    """The log without the runs of its newest day."""
    runs = materialize(catalog.run_dates(fetch_log))
    newest = runs.agg(F.max("snapshot_date")).first()[0]
    return fetch_log.join(runs.where(F.col("snapshot_date") < F.lit(newest)).select("run_id"), "run_id", "left_semi")


def plan_alerts(before: DataFrame, after: DataFrame) -> DataFrame:
    """Plans whose best city or set of cities differs between two results of ``recommend_for_plans``.

    Returns plan_pos, best_before, best_after (null for a result without rows), and how many distinct cities entered
    and dropped.  Scores and other ranks may move without an alert.
    """

    def summary(results: DataFrame, name: str) -> DataFrame:
        # A plan's result has no more rows than the ranking's top N.
        best = F.min_by("city", "rank").alias(f"best_{name}")
        return results.groupBy("plan_pos").agg(best, F.collect_set("city").alias(f"cities_{name}"))

    both = summary(before, "before").join(summary(after, "after"), "plan_pos", "full")
    none = F.array().cast("array<string>")
    old, new = F.coalesce("cities_before", none), F.coalesce("cities_after", none)
    rows = both.select(
        "plan_pos", "best_before", "best_after",
        F.size(F.array_except(new, old)).cast("bigint").alias("entered"), F.size(F.array_except(old, new)).cast("bigint").alias("dropped"),
    )
    return rows.where("not (best_before <=> best_after) or entered > 0 or dropped > 0")


def plan_compare_results(pairs: DataFrame, results: DataFrame) -> DataFrame:
    """The recommended cities of both plans of each request: (request_id, city, country, nomad_score, rank_a, rank_b).

    ``pairs`` has request_id, a_pos and b_pos.  A city stands with its best rank in each plan, null where it is absent,
    and with the country and score of its best-ranked row.
    """
    best = materialize(results.groupBy("plan_pos", "city").agg(F.min(F.struct("rank", "country", "nomad_score")).alias("row")))
    sides = [
        pairs.join(best, pairs[f"{side}_pos"] == best["plan_pos"]).select("request_id", "city", F.lit(side).alias("side"), "row")
        for side in ("a", "b")
    ]
    ranks = [F.min(F.when(F.col("side") == side, F.col("row.rank"))).alias(f"rank_{side}") for side in ("a", "b")]
    rows = sides[0].unionByName(sides[1]).groupBy("request_id", "city").agg(F.min("row").alias("row"), *ranks)
    return rows.select("request_id", "city", "row.country", "row.nomad_score", "rank_a", "rank_b")


def budget_bands(params: DataFrame, results: DataFrame, band_width: float = 500.0) -> DataFrame:
    """Valid plans per band of budgets: plans, distinct settings, plans with a result, and the mean of their best scores."""
    region = F.lower(F.coalesce(strip("region"), F.lit("")))
    setting = F.struct("budget", "min_speed", "visa_free_only", F.when(region == "global", F.lit("")).otherwise(region))
    best = results.where("rank = 1").select("plan_pos", F.col("nomad_score").alias("best"), F.lit(1).alias("has_rows"))
    band = (F.floor(F.col("budget") / F.lit(float(band_width))) * F.lit(float(band_width))).alias("band_from")
    return params.where("valid").join(best, "plan_pos", "left").groupBy(band).agg(
        F.count("*").alias("plans"), F.countDistinct(setting).alias("settings"), F.count("has_rows").alias("plans_with_rows"), F.avg("best").alias("mean_best_score")
    )
