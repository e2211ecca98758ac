"""Finding saved plans by reference, comparing two plans, and exporting plans as JSON."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roamrank.functions.text import strip
from roamrank.operators.common import first_by
from roamrank.plans.params import parse_filters

# Keys a comparison lists first, in this order; other keys follow in text order.
COMPARE_KEY_ORDER = ["budget", "min_downlink", "visa_free_only", "region", "depart_month", "duration_weeks"]


def _first_by_text(plans: DataFrame, col: str) -> DataFrame:
    return first_by(plans.select(col, "plan_pos"), [col], ["plan_pos"], ["plan_pos"]).withColumnRenamed("plan_pos", f"_{col}_pos")


def plan_lookup(requests: DataFrame, plans: DataFrame) -> DataFrame:
    """Per (request_id, side): the first plan whose id equals the reference, else whose name does."""
    sides = requests.select(
        "request_id", F.explode(F.array(F.struct(F.lit("a").alias("side"), F.col("plan_a").alias("ref")),
                                        F.struct(F.lit("b").alias("side"), F.col("plan_b").alias("ref")))).alias("s")
    ).select("request_id", "s.side", "s.ref")
    by_id = _first_by_text(plans, "id")
    by_name = _first_by_text(plans, "name")
    joined = sides.join(by_id, sides["ref"] == by_id["id"], "left").join(by_name, sides["ref"] == by_name["name"], "left")
    return joined.select("request_id", "side", "ref", F.coalesce("_id_pos", "_name_pos").alias("plan_pos"))


def compared_plans(requests: DataFrame, plans: DataFrame) -> DataFrame | None:
    """(request_id, a_pos, b_pos): the stored plans that each compare request means; None when no plan is stored.

    A blank side defaults to the first plan (A) or the second plan (B, the
    first when only one exists); names resolve to the first plan with that
    exact name.  Unknown A falls back to the first plan, unknown B to A, and
    requests with both unknown are absent.
    """
    # The first two plans in store order (at most two rows) give the defaults.
    firsts = plans.orderBy("plan_pos").limit(2).select("plan_pos", "name").collect()
    if not firsts:
        return None
    first_pos, first_name = firsts[0]["plan_pos"], firsts[0]["name"]
    second_name = firsts[1]["name"] if len(firsts) > 1 else first_name

    a_text = F.when(F.coalesce(strip("plan_a"), F.lit("")) == "", F.lit(first_name)).otherwise(strip("plan_a"))
    b_text = F.when(F.coalesce(strip("plan_b"), F.lit("")) == "", F.lit(second_name)).otherwise(strip("plan_b"))
    req = requests.select(
        "request_id", a_text.alias("a_name"), b_text.alias("b_name"), F.lit(first_pos).cast("bigint").alias("first_pos")
    )

    by_name = _first_by_text(plans, "name")
    req = req.join(by_name.select(F.col("name").alias("a_name"), F.col("_name_pos").alias("a_found")), "a_name", "left")
    req = req.join(by_name.select(F.col("name").alias("b_name"), F.col("_name_pos").alias("b_found")), "b_name", "left")
    req = req.where(F.col("a_found").isNotNull() | F.col("b_found").isNotNull())
    return req.select(
        "request_id",
        F.coalesce("a_found", "first_pos").alias("a_pos"),
        F.coalesce("b_found", "a_found", "first_pos").alias("b_pos"),
    )


def plan_compare(requests: DataFrame, plans: DataFrame) -> DataFrame:
    """Two plans' filters side by side, one row per key in display order; ``compared_plans`` says which two."""
    req = compared_plans(requests, plans)
    if req is None:
        return requests.sparkSession.createDataFrame(
            [], "request_id bigint, pos int, filter_key string, value_a string, value_b string"
        )
    kv = plans.select("plan_pos", F.posexplode(parse_filters()).alias("kpos", "filter_key", "value"))
    side_a = req.join(kv.withColumnRenamed("plan_pos", "a_pos"), "a_pos").select(
        "request_id", "filter_key", F.col("value").alias("value_a"), F.col("kpos").alias("a_kpos")
    )
    side_b = req.join(kv.withColumnRenamed("plan_pos", "b_pos"), "b_pos").select(
        "request_id", "filter_key", F.col("value").alias("value_b"), F.col("kpos").alias("b_kpos")
    )
    rows = side_a.join(side_b, ["request_id", "filter_key"], "full")
    fixed = F.array_position(F.array(*[F.lit(k) for k in COMPARE_KEY_ORDER]), F.col("filter_key"))
    order = F.struct(
        F.when(fixed > 0, fixed).otherwise(F.lit(len(COMPARE_KEY_ORDER) + 1)).alias("o1"),
        F.when(F.col("a_kpos").isNotNull(), F.lit(0)).otherwise(F.lit(1)).alias("o2"),
        F.coalesce("a_kpos", "b_kpos").alias("o3"),
    )
    from pyspark.sql import Window

    # Each request has at most the keys of two plans, so this window's groups are small.
    w = Window.partitionBy("request_id").orderBy(order)
    return rows.select(
        "request_id",
        F.row_number().over(w).cast("int").alias("pos"),
        "filter_key",
        "value_a",
        "value_b",
    )


def plans_export_json(plans: DataFrame, ids: list[str] | None = None) -> DataFrame:
    """(plan_pos, json): one JSON object per selected plan with keys id, name, created_at, filters.

    ``filters`` is the stored JSON object as written (so it reads back equal),
    or null when it is not a valid object; created_at is 'YYYY-MM-DD HH:MM:SS'.
    """
    rows = plans if ids is None else plans.where(F.col("id").isin(*ids))
    head = F.to_json(
        F.struct(
            F.col("id"), F.col("name"), F.date_format("created_at", "yyyy-MM-dd HH:mm:ss").alias("created_at")
        ),
        {"ignoreNullFields": "false"},
    )
    filters = F.when(parse_filters().isNotNull(), F.regexp_replace(strip("filters_json"), r"[\r\n]+", " ")).otherwise(F.lit("null"))
    body = F.concat(F.expr("substring(_head, 1, length(_head) - 1)"), F.lit(',"filters":'), filters, F.lit("}"))
    return rows.withColumn("_head", head).select("plan_pos", body.alias("json")).orderBy("plan_pos")


# DuckDB statements of the same results over the input tables, used as independent checks.

PLAN_LOOKUP_SQL = """
WITH s AS (
  SELECT request_id, 'a' AS side, plan_a AS ref FROM compare_requests
  UNION ALL SELECT request_id, 'b', plan_b FROM compare_requests),
by_id AS (SELECT id, min(plan_pos) AS pos FROM plans GROUP BY id),
by_name AS (SELECT name, min(plan_pos) AS pos FROM plans GROUP BY name)
SELECT s.request_id, s.side, s.ref, coalesce(by_id.pos, by_name.pos) AS plan_pos
FROM s LEFT JOIN by_id ON s.ref = by_id.id LEFT JOIN by_name ON s.ref = by_name.name
"""

PLAN_SEARCH_SQL = """
SELECT plan_pos, name, created_at,
  coalesce(CASE WHEN json_type(CASE WHEN json_valid(filters_json) THEN filters_json ELSE 'null' END) = 'OBJECT' THEN json_extract_string(CASE WHEN json_valid(filters_json) THEN filters_json ELSE 'null' END, '$.region') END, '') AS region,
  coalesce(CASE WHEN json_type(CASE WHEN json_valid(filters_json) THEN filters_json ELSE 'null' END) = 'OBJECT' THEN json_extract_string(CASE WHEN json_valid(filters_json) THEN filters_json ELSE 'null' END, '$.budget') END, '') AS budget,
  coalesce(CASE WHEN json_type(CASE WHEN json_valid(filters_json) THEN filters_json ELSE 'null' END) = 'OBJECT' THEN json_extract_string(CASE WHEN json_valid(filters_json) THEN filters_json ELSE 'null' END, '$.duration_weeks') END, '') AS duration_weeks
FROM plans
"""
