"""Fetch-log bookkeeping: which attempt counts, run health, validation, reliability."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roamrank.sources.tables import fetch_rows

COST_URL_PREFIX = "https://prices.example.org/living-costs/"
COST_URL_SUFFIX = "?currency=USD"

_PICK_FIELDS = ["attempt", "attempt_id", "status", "url", "fetched_at", "error"]


def source_urls(places: DataFrame, prefix: str = COST_URL_PREFIX, suffix: str = COST_URL_SUFFIX) -> DataFrame:
    """The cost-page URL of each place: spaces in the city become '-', nothing else changes."""
    return places.select(
        "place_id", "city", F.concat(F.lit(prefix), F.translate("city", " ", "-"), F.lit(suffix)).alias("url")
    )


def fetch_outcome_narrow(fetch_log: DataFrame) -> DataFrame:
    """Per (run_id, city) of cost fetches: the attempt that counts, without the page body.

    The first status-200 attempt counts; otherwise the last attempt.  All
    aggregates ignore exact repeats, so no separate de-duplication pass is
    needed, and the group-by is partial-aggregated before its shuffle.
    """
    rows = fetch_rows(fetch_log, "cost")
    pick = F.struct(*[F.col(c) for c in _PICK_FIELDS])
    grouped = rows.groupBy("run_id", F.col("entity").alias("city")).agg(
        F.min(F.when(F.col("status") == 200, pick)).alias("ok_pick"),
        F.max(pick).alias("last_pick"),
        F.min("attempt_id").alias("src_order"),
    )
    chosen = F.coalesce(F.col("ok_pick"), F.col("last_pick"))
    ok = F.col("ok_pick").isNotNull()
    reason = F.coalesce(chosen["error"], F.concat(F.lit("HTTP "), chosen["status"].cast("string")))
    return grouped.select(
        "run_id",
        "city",
        chosen["attempt"].alias("chosen_attempt"),
        chosen["attempt_id"].alias("chosen_attempt_id"),
        ok.alias("ok"),
        chosen["status"].alias("status"),
        chosen["url"].alias("url"),
        chosen["fetched_at"].alias("fetched_at"),
        F.when(ok, chosen["url"])
        .otherwise(F.concat(F.lit("ERROR: "), reason, F.lit(" @ "), chosen["url"]))
        .alias("source"),
        "src_order",
    )


def fetch_outcome(fetch_log: DataFrame) -> DataFrame:
    """fetch_outcome_narrow plus the chosen page body for ok cities."""
    narrow = fetch_outcome_narrow(fetch_log)
    bodies = (
        fetch_log.where((F.col("kind") == "cost") & (F.col("status") == 200))
        .select(F.col("attempt_id").alias("chosen_attempt_id"), "html")
        .dropDuplicates(["chosen_attempt_id"])
    )
    joined = narrow.join(bodies, "chosen_attempt_id", "left")
    return joined.select(
        "run_id",
        "city",
        "chosen_attempt",
        "ok",
        "status",
        "url",
        "fetched_at",
        "source",
        F.when(F.col("ok"), F.col("html")).alias("html"),
        "src_order",
    )


def fetch_health(outcome: DataFrame) -> DataFrame:
    """Gate each run on its failed cost fetches: 'rate_limit', else 'fetch_error', else 'pass'."""
    failed = ~F.col("ok")
    agg = outcome.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("cities"),
        F.count_if(failed).alias("failed"),
        F.count_if(failed & F.col("source").contains("HTTP 429")).alias("rate_limited"),
        F.count_if(failed & F.col("source").startswith("ERROR: HTTP")).alias("fetch_errors"),
    )
    status = (
        F.when(F.col("rate_limited") > 0, "rate_limit").when(F.col("fetch_errors") > 0, "fetch_error").otherwise("pass")
    )
    return agg.withColumn("status", status)


def fetch_log_validate(fetch_log: DataFrame) -> DataFrame:
    """One row per attempt_id that breaks a rule, with the first failing reason and its row count."""
    per_id = fetch_log.groupBy("attempt_id").agg(
        F.count(F.lit(1)).alias("count"),
        F.first("kind").alias("kind"),
        F.first("attempt").alias("attempt"),
        F.first("status").alias("status"),
        F.first("error").alias("error"),
        F.first(F.col("html").isNull()).alias("html_null"),
    )
    reason = (
        F.when(F.col("count") > 1, "repeated")
        .when(~F.coalesce(F.col("kind").isin("cost", "speed", "visa"), F.lit(False)), "bad_kind")
        .when(~F.coalesce(F.col("attempt").between(1, 3), F.lit(False)), "bad_attempt")
        .when((F.col("status") == 200) & F.col("html_null"), "no_body")
        .when(
            ~F.coalesce(F.col("status") == 200, F.lit(False)) & F.col("status").isNull() & F.col("error").isNull(),
            "no_reason",
        )
    )
    return per_id.select("attempt_id", reason.alias("reason"), "count").where(F.col("reason").isNotNull())


def fetch_reliability(fetch_log: DataFrame, outcome: DataFrame) -> DataFrame:
    """Per city: runs, ok runs, attempts, rate limits, raised requests, success rate, last success."""
    attempts = (
        fetch_rows(fetch_log, "cost")
        .select("attempt_id", "entity", "status", "fetched_at")
        .dropDuplicates(["attempt_id"])
        .groupBy(F.col("entity").alias("city"))
        .agg(
            F.count(F.lit(1)).alias("attempts"),
            F.count_if(F.col("status") == 429).alias("rate_limited"),
            F.count_if(F.col("status").isNull()).alias("raised"),
            F.max(F.when(F.col("status") == 200, F.col("fetched_at"))).alias("last_ok_at"),
        )
    )
    runs = outcome.groupBy("city").agg(
        F.count(F.lit(1)).alias("runs"), F.count_if(F.col("ok")).alias("ok_runs")
    )
    return runs.join(attempts, "city", "full").select(
        "city",
        F.coalesce("runs", F.lit(0)).alias("runs"),
        F.coalesce("ok_runs", F.lit(0)).alias("ok_runs"),
        F.coalesce("attempts", F.lit(0)).alias("attempts"),
        F.coalesce("rate_limited", F.lit(0)).alias("rate_limited"),
        F.coalesce("raised", F.lit(0)).alias("raised"),
        F.try_divide(F.col("ok_runs").cast("double"), F.col("runs").cast("double")).alias("success_rate"),
        "last_ok_at",
    )


# DuckDB statements of the same results over the input tables, used as independent checks.

FETCH_OUTCOME_SQL = """
WITH c AS (SELECT DISTINCT * FROM fetch_log WHERE kind = 'cost'),
r AS (
  SELECT *, coalesce(bool_or(status = 200) OVER (PARTITION BY run_id, entity), false) AS any_ok,
         min(attempt_id) OVER (PARTITION BY run_id, entity) AS src_order
  FROM c),
ch AS (
  SELECT * FROM r
  QUALIFY row_number() OVER (
    PARTITION BY run_id, entity
    ORDER BY CASE WHEN any_ok AND status = 200 THEN 0 WHEN any_ok THEN 1 ELSE 0 END,
             CASE WHEN any_ok THEN attempt ELSE -attempt END,
             CASE WHEN any_ok THEN attempt_id ELSE -attempt_id END) = 1)
SELECT run_id, entity AS city, attempt AS chosen_attempt, any_ok AS ok, status, url, fetched_at,
  CASE WHEN any_ok THEN url
       ELSE 'ERROR: ' || coalesce(error, 'HTTP ' || CAST(status AS VARCHAR)) || ' @ ' || url END AS source,
  CASE WHEN any_ok THEN html END AS html, src_order
FROM ch
"""

FETCH_HEALTH_SQL = f"""
WITH o AS ({FETCH_OUTCOME_SQL}),
g AS (
  SELECT run_id, count(*) AS cities, count(*) FILTER (WHERE NOT ok) AS failed,
    count(*) FILTER (WHERE NOT ok AND contains(source, 'HTTP 429')) AS rate_limited,
    count(*) FILTER (WHERE NOT ok AND starts_with(source, 'ERROR: HTTP')) AS fetch_errors
  FROM o GROUP BY run_id)
SELECT *, CASE WHEN rate_limited > 0 THEN 'rate_limit' WHEN fetch_errors > 0 THEN 'fetch_error' ELSE 'pass' END AS status
FROM g
"""

FETCH_LOG_VALIDATE_SQL = """
WITH g AS (
  SELECT attempt_id, count(*) AS cnt, any_value(kind) AS kind, any_value(attempt) AS attempt,
         any_value(status) AS status, any_value(error) AS error, bool_or(html IS NULL) AS html_null
  FROM fetch_log GROUP BY attempt_id),
r AS (
  SELECT attempt_id, cnt,
    CASE WHEN cnt > 1 THEN 'repeated'
         WHEN kind IS NULL OR kind NOT IN ('cost', 'speed', 'visa') THEN 'bad_kind'
         WHEN attempt IS NULL OR attempt < 1 OR attempt > 3 THEN 'bad_attempt'
         WHEN status = 200 AND html_null THEN 'no_body'
         WHEN status IS NULL AND error IS NULL THEN 'no_reason' END AS reason
  FROM g)
SELECT attempt_id, reason, cnt AS count FROM r WHERE reason IS NOT NULL
"""

FETCH_RELIABILITY_SQL = f"""
WITH o AS ({FETCH_OUTCOME_SQL}),
runs AS (SELECT city, count(*) AS runs, count(*) FILTER (WHERE ok) AS ok_runs FROM o GROUP BY city),
att AS (
  SELECT entity AS city, count(*) AS attempts, count(*) FILTER (WHERE status = 429) AS rate_limited,
         count(*) FILTER (WHERE status IS NULL) AS raised, max(fetched_at) FILTER (WHERE status = 200) AS last_ok_at
  FROM (SELECT DISTINCT attempt_id, entity, status, fetched_at FROM fetch_log WHERE kind = 'cost') GROUP BY entity)
SELECT coalesce(runs.city, att.city) AS city, coalesce(runs, 0) AS runs, coalesce(ok_runs, 0) AS ok_runs,
  coalesce(attempts, 0) AS attempts, coalesce(rate_limited, 0) AS rate_limited, coalesce(raised, 0) AS raised,
  CAST(ok_runs AS DOUBLE) / runs AS success_rate, last_ok_at
FROM runs FULL JOIN att ON runs.city = att.city
"""

SOURCE_URLS_SQL = """
SELECT place_id, city, 'https://prices.example.org/living-costs/' || replace(city, ' ', '-') || '?currency=USD' AS url
FROM places
"""
