"""Small plan-shaping helpers shared by the operators."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roamrank.session import file_system, state_root


def latest_by(df: DataFrame, keys: list[str], order_cols: list[str], value_cols: list[str]) -> DataFrame:
    """Per key, the row with the greatest ``order_cols`` (compared in order), as a partial aggregate.

    Uses max over a struct instead of a window, so a hot key is pre-aggregated
    on each map task and never gathered into one task.
    """
    pick = F.max(F.struct(*[F.col(c) for c in order_cols], *[F.col(c).alias(f"_v_{c}") for c in value_cols]))
    out = df.groupBy(*keys).agg(pick.alias("_pick"))
    return out.select(*keys, *[F.col("_pick")[f"_v_{c}"].alias(c) for c in value_cols])


def first_by(df: DataFrame, keys: list[str], order_cols: list[str], value_cols: list[str]) -> DataFrame:
    """Per key, the row with the smallest ``order_cols``; see latest_by."""
    pick = F.min(F.struct(*[F.col(c) for c in order_cols], *[F.col(c).alias(f"_v_{c}") for c in value_cols]))
    out = df.groupBy(*keys).agg(pick.alias("_pick"))
    return out.select(*keys, *[F.col("_pick")[f"_v_{c}"].alias(c) for c in value_cols])


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` as a table in the session's shared checkpoint folder and continue from it.

    Used where a result is read more than once (whole-dataset statistics that
    are joined back, several summaries of one result), so the expensive
    upstream work such as page parsing runs once and the plan stays small.
    One write job, no recomputation, and the stored copy survives the loss of
    an executor.  The copy is removed when the application ends.
    """
    spark = df.sparkSession
    path = f"{state_root(spark)}/_materialized/{uuid.uuid4().hex}"
    df.write.parquet(path)
    files, stored = file_system(spark, path)
    files.deleteOnExit(stored)
    return spark.read.parquet(path)
