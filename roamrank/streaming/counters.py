"""Streaming counters: hourly fetch outcomes per page kind and daily search counts.

Both are streaming aggregations in complete mode; each micro-batch writes the
whole (small) result as a new version.  No watermark is set because late rows
must still count, so the aggregation state keeps every group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roamrank.functions.text import norm_query
from roamrank.streaming import common


def _run_complete(spark: SparkSession, agg: DataFrame, state_dir: str) -> DataFrame | None:
    path = f"{state_dir}/result"

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        common.write_version(batch, path, batch_id)

    writer = agg.writeStream.outputMode("complete").foreachBatch(each_batch)
    common.run_available(writer, f"{state_dir}/_checkpoint")
    return common.latest_version(spark, path)


def fetch_health_counts(rows: DataFrame) -> DataFrame:
    """Hourly counts per kind over rows with repeats of an attempt_id removed."""
    once = rows.dropDuplicates(["attempt_id"])
    return once.groupBy("kind", F.date_trunc("hour", "fetched_at").cast("timestamp_ntz").alias("window_start")).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(F.col("status") == 200).alias("ok"),
        F.count_if(F.col("status") == 429).alias("rate_limited"),
        F.count_if(F.col("status").isNotNull() & ~F.col("status").isin(200, 429)).alias("http_errors"),
        F.count_if(F.col("status").isNull()).alias("raised"),
    )


def fetch_health_stream(spark: SparkSession, stream: DataFrame, state_dir: str) -> DataFrame:
    out = _run_complete(spark, fetch_health_counts(stream), state_dir)
    if out is None:
        return spark.createDataFrame([], "kind string, window_start timestamp_ntz, attempts bigint, ok bigint, "
                                         "rate_limited bigint, http_errors bigint, raised bigint")
    return out


def search_counts(rows: DataFrame) -> DataFrame:
    """Searches per (tab, day, normalised query)."""
    return rows.groupBy("tab", F.to_date("asked_at").alias("day"), norm_query("query").alias("query_norm")).agg(
        F.count(F.lit(1)).alias("searches")
    )


def search_counts_stream(spark: SparkSession, stream: DataFrame, state_dir: str) -> DataFrame:
    out = _run_complete(spark, search_counts(stream), state_dir)
    if out is None:
        return spark.createDataFrame([], "tab string, day date, query_norm string, searches bigint")
    return out


# DuckDB statements of the final results over the whole tables, used as independent checks.

FETCH_HEALTH_HOURLY_SQL = """
SELECT kind, date_trunc('hour', fetched_at) AS window_start, count(*) AS attempts,
  count(*) FILTER (WHERE status = 200) AS ok, count(*) FILTER (WHERE status = 429) AS rate_limited,
  count(*) FILTER (WHERE status IS NOT NULL AND status NOT IN (200, 429)) AS http_errors,
  count(*) FILTER (WHERE status IS NULL) AS raised
FROM (SELECT DISTINCT ON (attempt_id) * FROM fetch_log) GROUP BY ALL
"""

_NORM_QUERY = (
    "lower(coalesce(regexp_replace(query, '^[\\t\\n\\x0B\\f\\r\\x1C-\\x1F \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}"
    "\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]+|[\\t\\n\\x0B\\f\\r\\x1C-\\x1F \\x{85}\\x{A0}\\x{1680}"
    "\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]+$', '', 'g'), ''))"
)

SEARCH_COUNTS_SQL = f"""
SELECT tab, CAST(asked_at AS DATE) AS day, {_NORM_QUERY} AS query_norm, count(*) AS searches
FROM searches GROUP BY ALL
"""
