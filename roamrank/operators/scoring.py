"""Dataset-wide scores: monthly cost, visa, cost and speed scores, and the weighted nomad score.

Whole-dataset statistics (component counts, cost range, top speed) are one
partial aggregate per dataset joined back by key, never an unpartitioned window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roamrank.schemas import PRICE_COLUMNS

DEFAULT_WEIGHTS = (0.25, 0.40, 0.35)


def _with_dataset_key(rows: DataFrame, keys: list[str]) -> tuple[DataFrame, list[str]]:
    if keys:
        return rows, keys
    return rows.withColumn("_dataset", F.lit(0)), ["_dataset"]


def _join_stats(rows: DataFrame, stats: DataFrame, keys: list[str]) -> DataFrame:
    """Attach per-dataset statistics to every row of the dataset.

    With real keys this is an equi-join (one stats row per dataset).  For a
    single dataset the one stats row is read on the driver and applied as
    literals, so the plan has no join against a constant key.
    """
    if keys != ["_dataset"]:
        return rows.join(stats, keys, "left")
    row = stats.drop("_dataset").first()
    values = row.asDict() if row is not None else {c: None for c in stats.columns if c != "_dataset"}
    types = dict(stats.dtypes)
    return rows.withColumns({c: F.lit(v).cast(types[c]) for c, v in values.items()})


def monthly_cost(rows: DataFrame, keys: list[str], missing: str = "dataset") -> DataFrame:
    """Add monthly_cost: rent + utilities + internet + transport + food, left to right.

    With ``missing="dataset"`` a component that is null on every row of the
    dataset counts as 0, and otherwise a null component makes the total null.
    ``missing="zero"`` counts every null as 0.
    """
    rows, k = _with_dataset_key(rows, keys)
    if missing == "zero":
        parts = [F.coalesce(F.col(c), F.lit(0.0)) for c in PRICE_COLUMNS]
        total = parts[0]
        for p in parts[1:]:
            total = total + p
        out = rows.withColumn("monthly_cost", total)
    else:
        stats = rows.groupBy(*k).agg(*[F.count(c).alias(f"_n_{c}") for c in PRICE_COLUMNS])
        joined = _join_stats(rows, stats, k)
        parts = [F.when(F.col(f"_n_{c}") == 0, F.lit(0.0)).otherwise(F.col(c)) for c in PRICE_COLUMNS]
        total = parts[0]
        for p in parts[1:]:
            total = total + p
        out = joined.withColumn("monthly_cost", total).drop(*[f"_n_{c}" for c in PRICE_COLUMNS])
    return out.drop("_dataset") if not keys else out


def avg_speed(mobile, fixed):
    """Mean of mobile and fixed speed skipping nulls; null when both are null."""
    m, f = F.col(mobile), F.col(fixed)
    return F.coalesce((m + f) / F.lit(2.0), m, f)


def nomad_score(visa_score, cost_score, speed_score, weights=DEFAULT_WEIGHTS):
    wv, wc, ws = weights
    return (
        F.col(visa_score) * F.lit(float(wv)) + F.col(cost_score) * F.lit(float(wc)) + F.col(speed_score) * F.lit(float(ws))
    )


def destination_scores(rows: DataFrame, keys: list[str], weights=DEFAULT_WEIGHTS) -> DataFrame:
    """Add avg_internet_mbps, visa_score, cost_score, speed_score and nomad_score over each dataset."""
    rows, k = _with_dataset_key(rows, keys)
    rows = rows.withColumn("avg_internet_mbps", avg_speed("mobile_mbps", "fixed_mbps"))
    stats = rows.groupBy(*k).agg(
        F.min("monthly_cost").alias("_lo"), F.max("monthly_cost").alias("_hi"), F.max("avg_internet_mbps").alias("_top")
    )
    joined = _join_stats(rows, stats, k)
    d = F.when(F.col("_hi") == F.col("_lo"), F.lit(1.0)).otherwise(F.col("_hi") - F.col("_lo"))
    t = F.when(F.col("_top") == 0, F.lit(1.0)).otherwise(F.col("_top"))
    out = (
        joined.withColumn("visa_score", F.when(F.col("visa_free"), F.lit(100)).otherwise(F.lit(50)).cast("int"))
        .withColumn("cost_score", (F.col("_hi") - F.col("monthly_cost")) / d * F.lit(100.0))
        .withColumn("speed_score", F.col("avg_internet_mbps") / t * F.lit(100.0))
        .withColumn("nomad_score", nomad_score("visa_score", "cost_score", "speed_score", weights))
        .drop("_lo", "_hi", "_top")
    )
    return out.drop("_dataset") if not keys else out


def rescore(rows: DataFrame, weights=DEFAULT_WEIGHTS) -> DataFrame:
    """Recompute nomad_score from stored part scores with caller weights (not normalised)."""
    return rows.withColumn("nomad_score", nomad_score("visa_score", "cost_score", "speed_score", weights))
