"""Merge newly arrived refresh runs into the stored destination catalog, then re-score it.

The store keeps three small states beside the scored catalog: each city's
chosen cost row, the newest usable speed page's rows, and the newest home
passport page's visa-free set, each with the fetch time that ranks it; pages
are recorded apart from their rows.  A
batch of new runs is reduced to the same three states, merged by keeping the
newer entry, and the whole catalog is scored again.  Merged run ids are
recorded after the states are written, so a rerun after a stop skips them
(and merging a run twice would change nothing anyway).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roamrank.operators import catalog, speeds, visa
from roamrank.operators.common import latest_by
from roamrank.schemas import PRICE_COLUMNS
from roamrank.streaming import common

OUTPUT_COLUMNS = ["src_order", "city", "monthly_cost", "country", "visa_free", "avg_internet_mbps", "region", "nomad_score"]
_COST_STATE = ["city", *PRICE_COLUMNS, "source", "src_order", "fetched_at", "ok"]


def _merged_runs(spark: SparkSession, path: str) -> DataFrame | None:
    return common.latest_version(spark, path)


def _keep_newest_page(spark: SparkSession, path: str, version: int, page: DataFrame, rows: DataFrame) -> None:
    """Store the newer of the stored and the new page, and the rows of that page.

    The page (page_at, page_id) is kept apart from its rows, so a newest page without rows replaces older rows.
    Only versions before ``version`` are read: a stopped attempt at this version is written anew.
    """
    old_page = common.previous_version(spark, f"{path}_page", version)
    pages = page if old_page is None else old_page.unionByName(page)
    newest = pages.groupBy(F.lit(1).alias("_all")).agg(F.max(F.struct("page_at", "page_id")).alias("p"))
    common.write_version(newest.select("p.page_at", "p.page_id"), f"{path}_page", version)
    old_rows = common.previous_version(spark, path, version)
    rows = rows if old_rows is None else old_rows.unionByName(rows)
    # One row at most, so broadcasting it is bounded.
    newest = F.broadcast(spark.read.parquet(f"{path}_page/v={version}"))
    common.write_version(rows.join(newest, "page_id", "left_semi"), path, version)


def catalog_upsert(
    spark: SparkSession,
    new_log: DataFrame,
    metric_rules: DataFrame,
    places: DataFrame,
    countries: DataFrame,
    state_dir: str,
) -> DataFrame:
    runs_path, cost_path = f"{state_dir}/merged_runs", f"{state_dir}/cost_state"
    speed_path, visa_path, out_path = f"{state_dir}/speed_state", f"{state_dir}/visa_state", f"{state_dir}/catalog"
    done = _merged_runs(spark, runs_path)
    fresh = new_log
    if done is not None:
        fresh = fresh.join(done.select("run_id"), "run_id", "left_anti")
    new_runs = fresh.select("run_id").distinct()
    if new_runs.limit(1).count() == 0:
        current = common.latest_version(spark, out_path)
        if current is not None:
            return current.select(*OUTPUT_COLUMNS)
    version = (common.versions(spark, runs_path) or [0])[-1] + 1

    cost_new = catalog.catalog_cost_rows(fresh, metric_rules).select(*_COST_STATE)
    cost_old = common.previous_version(spark, cost_path, version)
    cost_all = cost_new if cost_old is None else cost_old.select(*_COST_STATE).unionByName(cost_new)
    cost_state = latest_by(cost_all, ["city"], ["ok", "fetched_at", "src_order"], _COST_STATE[1:])
    common.write_version(cost_state, cost_path, version)

    page = speeds.usable_speed_pages(fresh).withColumn("_all", F.lit(1))
    page = latest_by(page, ["_all"], ["fetched_at", "attempt_id"], ["attempt_id", "fetched_at"])
    page = page.select(F.col("fetched_at").alias("page_at"), F.col("attempt_id").alias("page_id"))
    speed_new = (
        speeds.network_rows(fresh, page.select(F.col("page_id").alias("attempt_id")))
        .withColumnRenamed("attempt_id", "page_id")
        .select("network", "row_pos", "country", "mbps", "page_id")
    )
    _keep_newest_page(spark, speed_path, version, page, speed_new)

    home = visa.home_passport_page(fresh)
    visa_pages = fresh.where(F.col("kind") == "visa").dropDuplicates(["attempt_id"]).join(home, "attempt_id", "left_semi")
    page = visa_pages.select(F.col("fetched_at").alias("page_at"), F.col("attempt_id").alias("page_id"))
    # All sections are of the one home page, whose id each visa-free country carries.
    free = visa.visa_free_set(visa.home_visa_sections(fresh)).select("country", F.lit(1).alias("_all"))
    visa_new = free.join(page.select("page_id", F.lit(1).alias("_all")), "_all").select("country", "page_id")
    _keep_newest_page(spark, visa_path, version, page, visa_new)

    cost_rows = spark.read.parquet(f"{cost_path}/v={version}").select("city", *PRICE_COLUMNS, "source", "src_order")
    free_set = spark.read.parquet(f"{visa_path}/v={version}").select("country")
    speed_rows = spark.read.parquet(f"{speed_path}/v={version}").select("network", "row_pos", "country", "mbps")
    scored = catalog.merge_and_score(cost_rows, free_set, speed_rows, places, countries, [])
    common.write_version(scored, out_path, version)
    # The runs count as merged only now: after an earlier stop, a rerun merges them again with the same result.
    merged = new_runs if done is None else done.select("run_id").unionByName(new_runs).distinct()
    common.write_version(merged, runs_path, version)
    return spark.read.parquet(f"{out_path}/v={version}").select(*OUTPUT_COLUMNS)
