"""Refresh jobs: ingest fetched pages, gate runs on fetch health, score and store snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roamrank.jobs import snapshot_store as store
from roamrank.operators import catalog, costs, fetch, speeds, visa
from roamrank.schemas import SNAPSHOT_COLUMNS
from roamrank.streaming.common import versions

DAILY_COLUMNS = ["run_id", "snapshot_date", "src_order", "city", "monthly_cost", "country", "visa_free",
                 "avg_internet_mbps", "region", "nomad_score"]
BACKFILL_COLUMNS = ["run_id", "snapshot_date", "src_order", "city", "monthly_cost", "country", "visa_free",
                    "avg_internet_mbps", "region", "cost_score", "speed_score", "nomad_score"]


def _no_rows(spark: SparkSession, columns: list[str]) -> DataFrame:
    """An empty snapshot table with the usual column types."""
    kinds = dict(SNAPSHOT_COLUMNS) | {"run_id": "bigint", "snapshot_date": "date", "src_order": "bigint"}
    return spark.createDataFrame([], ", ".join(f"{c} {kinds[c]}" for c in columns))


def _of_current_runs(stored: DataFrame, fetch_log: DataFrame) -> DataFrame:
    """Rows of the runs in the log; the store may hold runs of an earlier, longer one."""
    return stored.join(fetch_log.select("run_id").distinct(), "run_id", "left_semi").select(*stored.columns)


def _read_runs(spark: SparkSession, path: str, table: DataFrame) -> DataFrame:
    """A table stored by run, with the columns and types of ``table``; empty when nothing was ever written."""
    if not store.is_stored(spark, path):
        return spark.createDataFrame([], table.schema)
    return spark.read.schema(table.schema).parquet(path).select(*table.columns)


def cost_ingest(spark: SparkSession, fetch_log: DataFrame, metric_rules: DataFrame, out_dir: str) -> DataFrame:
    """Cost table of every run, written partitioned by run, with each run's fetch_health beside it."""
    outcome = fetch.fetch_outcome_narrow(fetch_log)
    table = costs.cost_table(fetch_log, metric_rules, outcome)
    store.write_partitions(table, f"{out_dir}/cost_table", ["run_id"])
    fetch.fetch_health(outcome).write.mode("overwrite").parquet(f"{out_dir}/fetch_health")
    return _of_current_runs(_read_runs(spark, f"{out_dir}/cost_table", table), fetch_log)


def speed_ingest(spark: SparkSession, fetch_log: DataFrame, out_dir: str) -> DataFrame:
    """Speed rows of every run; runs without a usable speed page are written to a report table."""
    speeds.speed_ingest(fetch_log).write.mode("overwrite").parquet(f"{out_dir}/speeds")
    stored = spark.read.parquet(f"{out_dir}/speeds")
    missing = fetch_log.select("run_id").distinct().join(stored.select("run_id"), "run_id", "left_anti")
    missing.write.mode("overwrite").parquet(f"{out_dir}/runs_without_speeds")
    return stored


def visa_ingest(spark: SparkSession, fetch_log: DataFrame, out_dir: str) -> DataFrame:
    """Visa sections of every run, stored partitioned by run beside the snapshots; runs without a visa page have none."""
    rows = visa.visa_ingest(fetch_log)
    store.write_partitions(rows, f"{out_dir}/visa_lists", ["run_id"])
    return _of_current_runs(_read_runs(spark, f"{out_dir}/visa_lists", rows), fetch_log)


def gated_runs(fetch_log: DataFrame) -> DataFrame:
    """fetch_health of every run that has cost rows."""
    return fetch.fetch_health(fetch.fetch_outcome_narrow(fetch_log))


def daily_refresh(
    spark: SparkSession,
    fetch_log: DataFrame,
    metric_rules: DataFrame,
    places: DataFrame,
    countries: DataFrame,
    store_dir: str,
    as_of,
    cache_only: bool = False,
) -> DataFrame:
    """For day ``as_of``: reuse a valid stored snapshot of each run, else build, gate, score and write it.

    Runs gated 'rate_limit' or 'fetch_error' write nothing and are recorded as
    failed.  The visa lists come first, then the day's snapshot, and only when
    that is stored do all earlier days expire, whatever their key; a day without
    a stored run expires nothing.  A job stopped at any step can be repeated.
    In cache-only mode nothing is built or expired: the newest valid stored day
    of each key is returned, and the job fails when no key has one.
    """
    snap_path = f"{store_dir}/snapshots"
    if cache_only:
        rows = store.cached_latest(spark, snap_path)
        return rows.select(F.col("snapshot_key").cast("bigint").alias("run_id"), *DAILY_COLUMNS[1:])

    day = F.lit(as_of).cast("date")
    runs = catalog.run_dates(fetch_log).where(F.col("snapshot_date") == day)
    health = gated_runs(fetch_log).join(runs, "run_id", "left_semi")
    health.withColumn("as_of", day).write.mode("overwrite").parquet(f"{store_dir}/refresh_status/as_of={as_of}")
    passing = health.where(F.col("status") == "pass").select("run_id")

    def stored_today() -> DataFrame | None:
        stored = store.live_store(spark, snap_path)
        if stored is not None:
            stored = stored.where(F.col("snapshot_date") == day).withColumn("run_id", F.col("snapshot_key").cast("bigint"))
            return stored.join(passing, "run_id", "left_semi")

    to_build, reuse = passing, stored_today()
    if reuse is not None:
        valid = reuse.groupBy("run_id").agg(F.count("city").alias("c"), F.count("country").alias("n")).where("c > 0 and n > 0")
        to_build = passing.join(valid, "run_id", "left_anti")
    if not to_build.isEmpty():
        log = fetch_log.join(to_build, "run_id", "left_semi")
        store.write_partitions(visa.visa_ingest(log), f"{store_dir}/visa_lists", ["run_id"])
        store.store_days(spark, catalog.combined_scored(log, metric_rules, places, countries), snap_path)

    final = stored_today()
    if final is None or final.isEmpty():
        return _no_rows(spark, DAILY_COLUMNS)
    older = store.last_entries(spark, snap_path).where((F.col("event") == "stored") & (F.col("snapshot_date") < day))
    store.expire_days(spark, snap_path, older.withColumn("by", day))
    return final.select(*DAILY_COLUMNS)


def refresh_history(
    spark: SparkSession, fetch_log: DataFrame, metric_rules: DataFrame, places: DataFrame, countries: DataFrame, store_dir: str
) -> DataFrame:
    """Fill an empty store as a daily refresh on each day of the log would have left it; returns the days that expired.

    All passing runs are built in one job.  Each stored day expires with the next later one that stores a run.
    Returns snapshot_key, snapshot_date, rows and expired_by.
    """
    path = f"{store_dir}/snapshots"
    log = fetch_log.join(gated_runs(fetch_log).where("status = 'pass'").select("run_id"), "run_id", "left_semi")
    store.write_partitions(visa.visa_ingest(log), f"{store_dir}/visa_lists", ["run_id"])
    days = store.store_days(spark, catalog.combined_scored(log, metric_rules, places, countries), path)
    # One row per calendar day, so this window holds only a list of dates.
    later = days.select("snapshot_date").distinct().withColumn("by", F.lead("snapshot_date").over(Window.orderBy("snapshot_date")))
    store.expire_days(spark, path, days.join(later.where("by is not null"), "snapshot_date"))
    expired = store.last_entries(spark, path).where("event = 'expired'")
    return expired.select("snapshot_key", "snapshot_date", "rows", F.col("by").alias("expired_by"))


def _backfilled(spark: SparkSession, path: str, done: list[int]) -> DataFrame:
    """The snapshots of every run stored by these complete backfills."""
    reader = spark.read.schema(_no_rows(spark, BACKFILL_COLUMNS).schema).option("basePath", path)
    return reader.parquet(*[f"{path}/v={n}" for n in done]).select(*BACKFILL_COLUMNS)


def snapshot_backfill(
    spark: SparkSession,
    fetch_log: DataFrame,
    metric_rules: DataFrame,
    places: DataFrame,
    countries: DataFrame,
    store_dir: str,
) -> DataFrame:
    """Scored snapshot of every passing run of the whole history, written by (run_id, snapshot_date).

    Each backfill stores its runs as a version that counts once it is complete.  Runs
    already stored are neither rebuilt nor rewritten, so a rerun after a stop writes only
    the missing runs.  Gated runs are listed in a side table as skipped.
    """
    path = f"{store_dir}/backfill"
    health = gated_runs(fetch_log)
    health.where(F.col("status") != "pass").write.mode("overwrite").parquet(f"{store_dir}/backfill_skipped")
    passing = health.where(F.col("status") == "pass").select("run_id")
    done = versions(spark, path)
    todo = passing
    if done:
        todo = passing.join(_backfilled(spark, path, done).select("run_id").distinct(), "run_id", "left_anti")
    if not todo.isEmpty():
        built = catalog.combined_scored(fetch_log.join(todo, "run_id", "left_semi"), metric_rules, places, countries)
        rows, folders = store.in_folders(built, ["run_id", "snapshot_date"])
        done.append(max(done, default=0) + 1)
        rows.hint("rebalance", *folders).write.mode("overwrite").partitionBy(*folders).parquet(f"{path}/v={done[-1]}")
    if not done:
        return _no_rows(spark, BACKFILL_COLUMNS)
    return _backfilled(spark, path, done).join(passing, "run_id", "left_semi").select(*BACKFILL_COLUMNS)


# DuckDB statement of the expired days over the input tables, used as an independent check.
SNAPSHOT_STORE_EXPIRED_SQL = f"""
WITH s AS (
  SELECT run_id, snapshot_date, count(*) AS rows FROM ({catalog.COMBINED_SCORED_SQL})
  WHERE run_id IN (SELECT run_id FROM ({fetch.FETCH_HEALTH_SQL}) WHERE status = 'pass') GROUP BY ALL),
e AS (SELECT *, (SELECT min(n.snapshot_date) FROM s n WHERE n.snapshot_date > s.snapshot_date) AS expired_by FROM s)
SELECT CAST(run_id AS VARCHAR) AS snapshot_key, snapshot_date, rows, expired_by FROM e WHERE expired_by IS NOT NULL
"""
