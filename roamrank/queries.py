"""Named jobs over one data folder: each takes (spark, data_dir) and returns a DataFrame.

These are the entry points a scheduler or a notebook calls.  Each reads the
input tables it needs from ``data_dir`` with declared schemas and composes the
operators of this package; parameters keep their documented defaults.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roamrank.functions import labels
from roamrank.jobs import page_store, refresh
from roamrank.operators import approx, catalog, costs, enrich, fetch, formatting, nearby, passports, patterns, price_index, ranking, reports, scoring, speeds, tradeoffs, visa
from roamrank.operators.common import materialize
from roamrank.plans import alerts, lookup
from roamrank.plans import params as plan_params_mod
from roamrank.session import new_folder, store_path
from roamrank.sources import snapshots as S
from roamrank.sources.tables import Tables, good_pages
from roamrank.streaming import common as stream_common
from roamrank.streaming import counters


class StoredTables(Tables):
    """The input tables, and the fetch log with stored page contents in place of page bodies."""

    @cached_property
    def parsed_log(self) -> DataFrame:
        return page_store.parsed_log(self.spark, self.fetch_log, store_path(self.spark, self.data_dir, "page_store"))

    def catalog_log(self, fetch_log: DataFrame | None = None) -> DataFrame:
        """The log, or a part of it, for the destination catalog, with the contents of the pages that the catalog reads."""
        log = self.fetch_log if fetch_log is None else fetch_log
        return page_store.catalog_log(self.spark, log, store_path(self.spark, self.data_dir, "page_store"))

    def pages_of(self, kind: str) -> DataFrame:
        """The log for jobs that read pages of one kind only."""
        return page_store.parsed_log(self.spark, self.fetch_log, store_path(self.spark, self.data_dir, "page_store"), (kind,))


def _t(spark: SparkSession, data_dir: str) -> StoredTables:
    return StoredTables(spark, data_dir)


# ---- fetch bookkeeping -------------------------------------------------------------------------


def source_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cost-page URL of every place."""
    return fetch.source_urls(_t(spark, data_dir).places)


def fetch_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which cost fetch attempt counts per (run, city), and the city's source text."""
    return fetch.fetch_outcome(_t(spark, data_dir).fetch_log)


def fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-run gate on cost fetch failures."""
    return fetch.fetch_health(fetch.fetch_outcome_narrow(_t(spark, data_dir).fetch_log))


def fetch_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-city fetch success across runs."""
    log = _t(spark, data_dir).fetch_log
    return fetch.fetch_reliability(log, fetch.fetch_outcome_narrow(log))


# ---- cost pages --------------------------------------------------------------------------------


def html_label_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Table rows of good cost pages as (label, value text)."""
    return costs.html_label_rows(good_pages(_t(spark, data_dir).pages_of("cost"), "cost"))


def price_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed price of every label row."""
    rows = costs.price_rows(costs.html_label_rows(good_pages(_t(spark, data_dir).pages_of("cost"), "cost")))
    return rows.select("attempt_id", "row_pos", "value_text", "price")


def metric_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """First matching priced row per page and metric."""
    t = _t(spark, data_dir)
    rows = costs.price_rows(costs.html_label_rows(good_pages(t.pages_of("cost"), "cost")))
    return costs.metric_match(rows, t.metric_rules)


def food_basket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Food estimate of every good cost page."""
    t = _t(spark, data_dir)
    pages_df = good_pages(t.pages_of("cost"), "cost")
    matches = costs.metric_match(costs.price_rows(costs.html_label_rows(pages_df)), t.metric_rules)
    return costs.food_basket(matches, t.metric_rules, pages_df)


def page_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every fetched page held, and how much of it is used."""
    t = _t(spark, data_dir)
    return page_store.page_yields(t.parsed_log, t.metric_rules)


def cost_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wide cost row per (run, city)."""
    t = _t(spark, data_dir)
    return costs.cost_table(t.pages_of("cost"), t.metric_rules)


def price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every extracted price over the whole history."""
    t = _t(spark, data_dir)
    return costs.price_history(t.pages_of("cost"), t.metric_rules)


# ---- speed pages -------------------------------------------------------------------------------


def html_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every table row of good speed pages."""
    rows = speeds.html_tables(good_pages(_t(spark, data_dir).pages_of("speed"), "speed"))
    return rows.select("attempt_id", "table_pos", "row_pos", "headers", "cells")


def speed_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mobile and fixed country rows of usable speed pages."""
    return speeds.network_rows(_t(spark, data_dir).pages_of("speed"))


def speed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Speed rows of each run's speed page."""
    return speeds.speed_ingest(_t(spark, data_dir).pages_of("speed"))


def speed_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every extracted country speed over the whole history."""
    return speeds.speed_history(_t(spark, data_dir).pages_of("speed"))


# ---- visa pages --------------------------------------------------------------------------------


def visa_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sections of every good passport page."""
    return visa.visa_sections(good_pages(_t(spark, data_dir).pages_of("visa"), "visa"))


def visa_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visa sections of each run's passport page."""
    return visa.visa_ingest(_t(spark, data_dir).pages_of("visa"))


def visa_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flattened visa lists with access flags."""
    return visa.visa_flags(visa.visa_ingest(_t(spark, data_dir).pages_of("visa")))


def visa_note(spark: SparkSession, data_dir: str) -> DataFrame:
    """Display label of each visa category."""
    return visa.visa_notes(visa.visa_ingest(_t(spark, data_dir).pages_of("visa")))


def visa_free_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visa-free countries of each run."""
    return visa.visa_free_set(visa.visa_ingest(_t(spark, data_dir).pages_of("visa")))


def visa_access_by_passport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Access category of every listed country per passport."""
    return visa.visa_access_by_passport(_t(spark, data_dir).pages_of("visa"))


def visa_access_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Countries whose visa access changed from one page of a passport to the next."""
    return visa.visa_access_changes(_t(spark, data_dir).pages_of("visa"))


# ---- datasets ----------------------------------------------------------------------------------


def combined_scored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merged, scored dataset of every run."""
    t = _t(spark, data_dir)
    return catalog.combined_scored(t.parsed_log, t.metric_rules, t.places, t.countries)


def destination_catalog_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalog as a lazy DataFrame (not written)."""
    t = _t(spark, data_dir)
    return catalog.destination_catalog(t.catalog_log(), t.metric_rules, t.places, t.countries)


# ---- recommendations ---------------------------------------------------------------------------


def recommend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagship: best destinations for 2000 USD, 25 Mbps, visa-free only, any region."""
    return ranking.recommend(destination_catalog_rows(spark, data_dir))


def filter_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog rows within a 2000 USD monthly budget."""
    return ranking.filter_budget(destination_catalog_rows(spark, data_dir), 2000.0)


def filter_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog rows in Europe."""
    return ranking.filter_region(destination_catalog_rows(spark, data_dir), "Europe")


def filter_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog rows with at least 25 Mbps."""
    return ranking.filter_speed(destination_catalog_rows(spark, data_dir), 25.0)


def filter_visa(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visa-free catalog rows."""
    return ranking.filter_visa(destination_catalog_rows(spark, data_dir), True)


def results_export_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flagship result as the six-column report, written as CSV with a header and read back."""
    report = ranking.results_report(recommend(spark, data_dir))
    path = store_path(spark, data_dir, "results_report")
    spaces = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
    report.coalesce(1).write.mode("overwrite").options(header="true", **spaces).csv(path)
    return spark.read.option("header", "true").schema(report.schema).csv(path)


def plan_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed parameters of every saved plan."""
    return plan_params_mod.plan_params(_t(spark, data_dir).plans)


def _stored_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """``plan_params``, worked out once for several uses.

    Reading a plan's filters costs far more than moving the plan, so plans are dealt evenly.
    """
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return materialize(plan_params_mod.plan_params(_t(spark, data_dir).plans.repartition(parts, "plan_pos")))


def _plan_results(spark: SparkSession, data_dir: str, params: DataFrame | None = None) -> DataFrame:
    params = _stored_params(spark, data_dir) if params is None else params
    return ranking.recommend_for_plans(params, destination_catalog_rows(spark, data_dir))


def recommend_for_plans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 100 destinations of every valid saved plan; the others are written to a report table."""
    params = _stored_params(spark, data_dir)
    invalid = params.where("not valid").select("plan_pos", "id", "budget")
    invalid.write.mode("overwrite").parquet(store_path(spark, data_dir, "invalid_plans"))
    return _plan_results(spark, data_dir, params)


# ---- merge steps of one run --------------------------------------------------------------------


def _run_costs(t: Tables) -> DataFrame:
    return costs.cost_table(t.pages_of("cost"), t.metric_rules)


def monthly_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total monthly cost per (run, city) with the run-wide missing-component rule."""
    rows = scoring.monthly_cost(_run_costs(_t(spark, data_dir)), ["run_id"])
    return rows.select("run_id", "city", "monthly_cost")


def join_city_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country of every cost row by exact city name."""
    t = _t(spark, data_dir)
    return enrich.join_city_country(_run_costs(t), t.places).select("run_id", "city", "country")


def _visa_step(t: Tables) -> DataFrame:
    rows = enrich.join_city_country(_run_costs(t), t.places)
    return enrich.join_visa_free(rows, visa.visa_free_set(visa.visa_ingest(t.pages_of("visa"))), ["run_id"])


def join_visa_free(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visa-free flag of every cost row from its run's visa-free set."""
    return _visa_step(_t(spark, data_dir)).select("run_id", "city", "country", "visa_free")


def home_visa_override(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visa-free flag after the home-country rule."""
    return enrich.home_visa_override(_visa_step(_t(spark, data_dir))).select("run_id", "city", "country", "visa_free")


def join_speeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mobile and fixed speeds of every cost row from its run's speed page."""
    t = _t(spark, data_dir)
    rows = enrich.home_visa_override(_visa_step(t))
    rows = enrich.join_speeds(rows, speeds.speed_ingest(t.pages_of("speed")), ["run_id"])
    return rows.select("run_id", "city", "country", "mobile_mbps", "fixed_mbps")


def region_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canonical region of every cost row from its country."""
    t = _t(spark, data_dir)
    rows = enrich.region_fill(enrich.join_city_country(_run_costs(t), t.places), t.countries)
    return rows.select("run_id", "city", "country", "region")


def region_canonical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canonical continent of every raw region label of the country table."""
    c = _t(spark, data_dir).countries
    return c.select("country_id", "country", F.col("region").alias("region_raw"), labels.region_canonical("region").alias("region_canonical"))


def destination_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visa, cost, speed and nomad scores of every row of every run."""
    rows = combined_scored(spark, data_dir)
    return rows.select("run_id", "city", "avg_internet_mbps", "visa_score", "cost_score", "speed_score", "nomad_score")


def rescore_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalog re-scored with the weights 0.25, 0.40 and 0.35."""
    rows = scoring.rescore(destination_catalog_rows(spark, data_dir), scoring.DEFAULT_WEIGHTS)
    return rows.select("src_order", "city", "country", "visa_score", "cost_score", "speed_score", "nomad_score")


def destination_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalog, written as a table and read back."""
    path = store_path(spark, data_dir, "destination_catalog")
    destination_catalog_rows(spark, data_dir).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


# ---- catalog reports ---------------------------------------------------------------------------


def best_tradeoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Destinations that no other of their region beats on cost, speed and visa access together."""
    return tradeoffs.best_tradeoffs(materialize(destination_catalog_rows(spark, data_dir)))


def nearby_cheaper(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest cheaper destinations of each destination."""
    return nearby.nearby_cheaper(nearby.located_costs(destination_catalog_rows(spark, data_dir), _t(spark, data_dir).places))


def country_speeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean speeds per country of the catalog."""
    return reports.country_speeds(destination_catalog_rows(spark, data_dir))


def _home_flags(t: Tables) -> DataFrame:
    return visa.visa_flags(visa.home_visa_sections(t.pages_of("visa")))


def explore_regex_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logged cost and speed searches replayed as regular expressions."""
    scored = materialize(destination_catalog_rows(spark, data_dir))
    return patterns.explore_regex_searches(_t(spark, data_dir).searches, scored, reports.country_speeds(scored))


def display_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report text of the flagship result."""
    return formatting.display_format(recommend(spark, data_dir))


def monthly_cost_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of monthly cost per region."""
    return approx.monthly_cost_quantiles(destination_catalog_rows(spark, data_dir))


def distinct_queries_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct searches per tab and day."""
    return approx.distinct_queries(_t(spark, data_dir).searches)


def top_searches_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten most frequent searches per tab."""
    return approx.top_searches(_t(spark, data_dir).searches)


# ---- plans -------------------------------------------------------------------------------------


def plans_read_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved plans with parsed filters, in store order."""
    return plan_params_mod.plans_read_json(_t(spark, data_dir).plans).orderBy("plan_pos")


def budget_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Budget text and number of every saved plan."""
    return plan_params_mod.budget_rows(_t(spark, data_dir).plans)


def plan_validity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan counts by whether they can run."""
    plans = _t(spark, data_dir).plans
    return plan_params_mod.plan_validity_report(plan_params_mod.plan_params(plans), plans)


def plan_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return lookup.plan_lookup(t.compare_requests, t.plans)


def plan_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return lookup.plan_compare(t.compare_requests, t.plans)


def plans_export_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """All plans exported as JSON lines (written) and returned with their plan_pos."""
    out = lookup.plans_export_json(_t(spark, data_dir).plans)
    path = store_path(spark, data_dir, "plans_export")
    out.select("json").write.mode("overwrite").text(path)
    return out


def recommend_for_passports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flagship ranking for holders of every passport with a visa page."""
    return passports.recommend_for_passports(destination_catalog_rows(spark, data_dir), _t(spark, data_dir).parsed_log)


def country_name_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog countries that a source does not name exactly so."""
    t = _t(spark, data_dir)
    return passports.country_name_gaps(destination_catalog_rows(spark, data_dir), t.parsed_log, t.countries)


def plan_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plans whose result the newest day changed, written as a table and read back."""
    t = _t(spark, data_dir)
    params = _stored_params(spark, data_dir)
    before, after = (
        ranking.recommend_for_plans(params, catalog.destination_catalog(log, t.metric_rules, t.places, t.countries))
        for log in (t.catalog_log(alerts.before_newest_day(t.fetch_log)), t.catalog_log())
    )
    path = store_path(spark, data_dir, "plan_alerts")
    alerts.plan_alerts(before, after).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def plan_compare_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommended cities of both plans of each compare request, written as a table and read back."""
    t = _t(spark, data_dir)
    pairs = lookup.compared_plans(t.compare_requests, t.plans)
    if pairs is None:
        pairs = spark.createDataFrame([], "request_id bigint, a_pos bigint, b_pos bigint")
    path = store_path(spark, data_dir, "plan_compare_results")
    alerts.plan_compare_results(pairs, _plan_results(spark, data_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def recommend_for_plans_budget_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid plans and their mean best score per 500 USD of budget."""
    params = _stored_params(spark, data_dir)
    return alerts.budget_bands(params, _plan_results(spark, data_dir, params))


def plan_relaxations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which single change of a filter helps each plan that finds nothing."""
    return tradeoffs.plan_relaxations(_stored_params(spark, data_dir), destination_catalog_rows(spark, data_dir))


def best_destination(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.best_destination(_plan_results(spark, data_dir))


def cheapest_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.cheapest_countries(_plan_results(spark, data_dir))


def fastest_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.fastest_countries(_plan_results(spark, data_dir))


def visa_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.visa_share(_plan_results(spark, data_dir))


def plan_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """One dashboard row per plan, written as a table and read back."""
    path = store_path(spark, data_dir, "plan_dashboard")
    reports.plan_dashboard(_plan_results(spark, data_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def map_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.map_markers(_plan_results(spark, data_dir), _t(spark, data_dir).places)


# ---- fetch-log checks and ingest jobs ----------------------------------------------------------


def fetch_log_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch rows breaking a rule; the quarantined attempt ids are written to a side table."""
    bad = fetch.fetch_log_validate(_t(spark, data_dir).fetch_log)
    path = store_path(spark, data_dir, "fetch_quarantine")
    bad.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def cost_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return refresh.cost_ingest(spark, t.pages_of("cost"), t.metric_rules, store_path(spark, data_dir, "ingest"))


def speed_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return refresh.speed_ingest(spark, _t(spark, data_dir).pages_of("speed"), store_path(spark, data_dir, "ingest"))


def visa_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return refresh.visa_ingest(spark, _t(spark, data_dir).pages_of("visa"), store_path(spark, data_dir, "ingest"))


def latest_run_date(fetch_log: DataFrame):
    """The newest run date of the log: the day a daily refresh would run for."""
    return catalog.run_dates(fetch_log).agg(F.max("snapshot_date")).first()[0]


def daily_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily job for the newest run date of the log."""
    t = _t(spark, data_dir)
    as_of = latest_run_date(t.fetch_log)
    return refresh.daily_refresh(
        spark, t.parsed_log, t.metric_rules, t.places, t.countries, store_path(spark, data_dir, "daily"), str(as_of)
    )


def snapshot_store_expired(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days that daily refreshes over the whole log stored and later expired."""
    t = _t(spark, data_dir)
    folder = new_folder(spark, "refresh_history")
    return refresh.refresh_history(spark, t.parsed_log, t.metric_rules, t.places, t.countries, folder)


def snapshot_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return refresh.snapshot_backfill(spark, t.parsed_log, t.metric_rules, t.places, t.countries, store_path(spark, data_dir, "daily"))


def snapshot_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every run's scored dataset stored as that day's snapshot."""
    from roamrank.jobs import snapshot_store

    scored = combined_scored(spark, data_dir)
    stored = snapshot_store.snapshot_write(spark, scored, store_path(spark, data_dir, "snapshots") + "/store")
    return stored.select("snapshot_key", "snapshot_date", "src_order", "city", "monthly_cost", "country", "visa_free", "nomad_score")


# ---- stored snapshot files ---------------------------------------------------------------------


def snapshot_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.snapshot_catalog(_t(spark, data_dir).snapshot_lines)


def snapshot_read_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed snapshot rows; lines with a wrong field count are written to a quarantine table."""
    lines = _t(spark, data_dir).snapshot_lines
    checked = materialize(S.checked_lines(lines, S.snapshot_catalog(lines)))
    S.bad_lines(checked).write.mode("overwrite").parquet(store_path(spark, data_dir, "snapshot_quarantine"))
    return S.good_rows(checked).drop("file_name")


def snapshot_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = _t(spark, data_dir).snapshot_lines
    return S.snapshot_validate(lines, S.snapshot_catalog(lines))


def snapshot_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    from roamrank.jobs import snapshot_store

    t = _t(spark, data_dir)
    rows = snapshot_store.snapshot_latest(t.snapshot_lines, t.countries)
    return rows.select("snapshot_key", "snapshot_date", "src_order", "city", "monthly_cost", "country", "visa_free",
                       "avg_internet_mbps", "region", "visa_score", "nomad_score")


def snapshot_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = _t(spark, data_dir).snapshot_lines
    return S.snapshot_retention(S.snapshot_validate(lines, S.snapshot_catalog(lines)))


def snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = _t(spark, data_dir).snapshot_lines
    cat = S.snapshot_catalog(lines)
    return S.snapshot_changes(S.snapshot_read_csv(lines, cat), S.snapshot_validate(lines, cat))


def snapshot_recommend(spark: SparkSession, data_dir: str) -> DataFrame:
    from roamrank.jobs import snapshot_store

    t = _t(spark, data_dir)
    return snapshot_store.snapshot_recommend(snapshot_store.snapshot_latest(t.snapshot_lines, t.countries))


def snapshot_visa_blank(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = _t(spark, data_dir).snapshot_lines
    return S.snapshot_visa_blank(lines, S.snapshot_catalog(lines))


# ---- streams -----------------------------------------------------------------------------------


def _stream_state(spark: SparkSession, data_dir: str, name: str) -> str:
    """The folder of a stream's progress and results; a later run goes on from there and reads only new files."""
    return store_path(spark, data_dir, f"streams/{name}")


def fetch_health_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    stream = stream_common.stream_table(spark, data_dir, "fetch_log", "fetch_log.parquet")
    return counters.fetch_health_stream(spark, stream, _stream_state(spark, data_dir, "fetch_health"))


def search_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    stream = stream_common.stream_table(spark, data_dir, "searches", "searches.parquet")
    return counters.search_counts_stream(spark, stream, _stream_state(spark, data_dir, "search_counts"))
