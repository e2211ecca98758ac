"""DuckDB SQL that states the result of some jobs directly over the input tables.

Each statement lives beside the code of its job; this module only names
them.  Page-reading jobs are stated with regular expressions over the stored
pages, an independent reading of the same HTML.  The tests run every statement over the same Parquet tables
(registered as views under their table names) and compare it with the Spark
job.  Jobs whose result SQL cannot state (sketches, stateful streams,
stored versions) are checked against hand-built inputs instead.
"""

from __future__ import annotations

from roamrank.functions.labels import REGION_CANONICAL_SQL
from roamrank.jobs.page_store import PAGE_EXTRACTS_SQL
from roamrank.jobs.refresh import SNAPSHOT_STORE_EXPIRED_SQL
from roamrank.jobs.snapshot_store import SNAPSHOT_LATEST_SQL, SNAPSHOT_RECOMMEND_SQL
from roamrank.operators.approx import TOP_SEARCHES_SQL
from roamrank.operators import catalog as _catalog
from roamrank.operators import reports as _reports
from roamrank.operators import visa as _visa
from roamrank.operators.catalog import COMBINED_SCORED_SQL, DESTINATION_CATALOG_SQL
from roamrank.operators.passports import COUNTRY_NAME_GAPS_SQL, RECOMMEND_FOR_PASSPORTS_SQL
from roamrank.operators.nearby import nearby_cheaper_sql
from roamrank.operators.tradeoffs import best_tradeoffs_sql, plan_relaxations_sql
from roamrank.operators.ranking import recommend_for_plans_sql, recommend_sql
from roamrank.operators.costs import COST_TABLE_SQL, HTML_LABEL_ROWS_SQL, METRIC_MATCH_SQL, PRICE_PARSE_SQL
from roamrank.operators.fetch import (
    FETCH_HEALTH_SQL,
    FETCH_LOG_VALIDATE_SQL,
    FETCH_OUTCOME_SQL,
    FETCH_RELIABILITY_SQL,
    SOURCE_URLS_SQL,
)
from roamrank.operators.speeds import SPEED_CLEAN_SQL
from roamrank.operators.visa import VISA_SECTIONS_SQL
from roamrank.plans.lookup import PLAN_LOOKUP_SQL
from roamrank.plans.params import BUDGET_PARSE_SQL, PLAN_PARAMS_SQL, PLAN_VALIDITY_SQL
from roamrank.sources.snapshots import (
    SNAPSHOT_CATALOG_SQL,
    SNAPSHOT_READ_CSV_SQL,
    SNAPSHOT_RETENTION_SQL,
    SNAPSHOT_VALIDATE_SQL,
    SNAPSHOT_VISA_BLANK_SQL,
)
from roamrank.streaming.counters import FETCH_HEALTH_HOURLY_SQL, SEARCH_COUNTS_SQL

BY_QUERY: dict[str, str] = {
    "recommend_for_passports": RECOMMEND_FOR_PASSPORTS_SQL,
    "country_name_gaps": COUNTRY_NAME_GAPS_SQL,
    "page_extracts": PAGE_EXTRACTS_SQL,
    "snapshot_store_expired": SNAPSHOT_STORE_EXPIRED_SQL,
    "destination_catalog": DESTINATION_CATALOG_SQL,
    "combined_scored": COMBINED_SCORED_SQL,
    "recommend": recommend_sql(DESTINATION_CATALOG_SQL),
    "html_label_rows": HTML_LABEL_ROWS_SQL,
    "price_parse": PRICE_PARSE_SQL,
    "metric_match": METRIC_MATCH_SQL,
    "cost_table": COST_TABLE_SQL,
    "speed_clean": SPEED_CLEAN_SQL,
    "visa_sections": VISA_SECTIONS_SQL,
    "fetch_outcome": FETCH_OUTCOME_SQL,
    "fetch_health": FETCH_HEALTH_SQL,
    "fetch_log_validate": FETCH_LOG_VALIDATE_SQL,
    "fetch_reliability": FETCH_RELIABILITY_SQL,
    "source_urls": SOURCE_URLS_SQL,
    "fetch_health_stream": FETCH_HEALTH_HOURLY_SQL,
    "search_counts_stream": SEARCH_COUNTS_SQL,
    "top_searches_approx": TOP_SEARCHES_SQL,
    "region_canonical": REGION_CANONICAL_SQL,
    "budget_parse": BUDGET_PARSE_SQL,
    "plan_params": PLAN_PARAMS_SQL,
    "plan_validity_report": PLAN_VALIDITY_SQL,
    "plan_lookup": PLAN_LOOKUP_SQL,
    "snapshot_catalog": SNAPSHOT_CATALOG_SQL,
    "snapshot_read_csv": SNAPSHOT_READ_CSV_SQL,
    "snapshot_validate": SNAPSHOT_VALIDATE_SQL,
    "snapshot_retention": SNAPSHOT_RETENTION_SQL,
    "snapshot_visa_blank": SNAPSHOT_VISA_BLANK_SQL,
}

_PLANS = recommend_for_plans_sql(DESTINATION_CATALOG_SQL, PLAN_PARAMS_SQL)
_SPEEDS = _reports.country_speeds_sql(DESTINATION_CATALOG_SQL)

BY_QUERY.update(
    {
        "best_tradeoffs": best_tradeoffs_sql(DESTINATION_CATALOG_SQL),
        "plan_relaxations": plan_relaxations_sql(DESTINATION_CATALOG_SQL, PLAN_PARAMS_SQL),
        "nearby_cheaper": nearby_cheaper_sql(DESTINATION_CATALOG_SQL),
        "visa_access_changes": _visa.VISA_ACCESS_CHANGES_SQL,
        "monthly_cost": _catalog.MONTHLY_COST_SQL,
        "join_city_country": _catalog.JOIN_CITY_COUNTRY_SQL,
        "join_visa_free": _catalog.JOIN_VISA_FREE_SQL,
        "home_visa_override": _catalog.HOME_VISA_OVERRIDE_SQL,
        "join_speeds": _catalog.JOIN_SPEEDS_SQL,
        "region_fill": _catalog.REGION_FILL_SQL,
        "destination_scores": _catalog.DESTINATION_SCORES_SQL,
        "speed_ingest": _catalog.SPEED_INGEST_SQL,
        "visa_free_set": _catalog.VISA_FREE_SET_SQL,
        "visa_ingest": _visa.VISA_INGEST_SQL,
        "visa_flags": _visa.VISA_FLAGS_SQL,
        "visa_note": _visa.VISA_NOTE_SQL,
        "visa_access_by_passport": _visa.VISA_ACCESS_BY_PASSPORT_SQL,
        "country_speeds": _SPEEDS,
        "recommend_for_plans": _PLANS,
        "best_destination": _reports.best_destination_sql(_PLANS),
        "cheapest_countries": _reports.cheapest_countries_sql(_PLANS),
        "fastest_countries": _reports.fastest_countries_sql(_PLANS),
        "visa_share": _reports.visa_share_sql(_PLANS),
        "snapshot_latest": SNAPSHOT_LATEST_SQL,
        "snapshot_recommend": SNAPSHOT_RECOMMEND_SQL,
    }
)

