"""Declared schemas of the input tables and of the snapshot file format.

Inputs are always read with these schemas, never inferred, so a file with a
missing or retyped column fails on read instead of deep inside a job.
"""

from __future__ import annotations

from pyspark.sql import types as T

FETCH_LOG = T.StructType(
    [
        T.StructField("attempt_id", T.LongType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("kind", T.StringType()),
        T.StructField("entity", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("error", T.StringType()),
        T.StructField("html", T.StringType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
    ]
)

PLACES = T.StructType(
    [
        T.StructField("place_id", T.LongType()),
        T.StructField("city", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
    ]
)

COUNTRIES = T.StructType(
    [
        T.StructField("country_id", T.IntegerType()),
        T.StructField("country", T.StringType()),
        T.StructField("region", T.StringType()),
    ]
)

METRIC_RULES = T.StructType(
    [
        T.StructField("metric", T.StringType()),
        T.StructField("keywords", T.ArrayType(T.StringType())),
        T.StructField("quantity", T.IntegerType()),
    ]
)

PLANS = T.StructType(
    [
        T.StructField("plan_pos", T.LongType()),
        T.StructField("id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("created_at", T.TimestampNTZType()),
        T.StructField("filters_json", T.StringType()),
    ]
)

PLAN_CHANGES = T.StructType(
    [
        T.StructField("change_id", T.LongType()),
        T.StructField("plan_id", T.StringType()),
        T.StructField("action", T.StringType()),
        T.StructField("new_name", T.StringType()),
        T.StructField("filters_json", T.StringType()),
        T.StructField("changed_at", T.TimestampNTZType()),
    ]
)

COMPARE_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("plan_a", T.StringType()),
        T.StructField("plan_b", T.StringType()),
    ]
)

SEARCHES = T.StructType(
    [
        T.StructField("search_id", T.LongType()),
        T.StructField("tab", T.StringType()),
        T.StructField("query", T.StringType()),
        T.StructField("asked_at", T.TimestampNTZType()),
    ]
)

SNAPSHOT_LINES = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("text", T.StringType()),
    ]
)

TABLES = {
    "fetch_log": FETCH_LOG,
    "places": PLACES,
    "countries": COUNTRIES,
    "metric_rules": METRIC_RULES,
    "plans": PLANS,
    "plan_changes": PLAN_CHANGES,
    "compare_requests": COMPARE_REQUESTS,
    "searches": SEARCHES,
    "snapshot_lines": SNAPSHOT_LINES,
}

# The 18 columns of a daily snapshot file, in file order, with their types.
SNAPSHOT_COLUMNS = [
    ("city", "string"),
    ("rent_1br_city_center_usd", "double"),
    ("utilities_basic_usd", "double"),
    ("internet_60mbps_usd", "double"),
    ("transport_monthly_pass_usd", "double"),
    ("food_estimate_usd", "double"),
    ("source", "string"),
    ("monthly_cost", "double"),
    ("country", "string"),
    ("visa_free", "boolean"),
    ("mobile_mbps", "double"),
    ("fixed_mbps", "double"),
    ("avg_internet_mbps", "double"),
    ("region", "string"),
    ("visa_score", "int"),
    ("cost_score", "double"),
    ("speed_score", "double"),
    ("nomad_score", "double"),
]

SNAPSHOT_COLUMN_NAMES = [c for c, _ in SNAPSHOT_COLUMNS]

# Columns a snapshot must carry to be usable.
SNAPSHOT_REQUIRED = ["city", "country", "visa_free", "monthly_cost", "avg_internet_mbps", "nomad_score"]

PRICE_COLUMNS = [
    "rent_1br_city_center_usd",
    "utilities_basic_usd",
    "internet_60mbps_usd",
    "transport_monthly_pass_usd",
    "food_estimate_usd",
]
