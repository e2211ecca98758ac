"""Saved plans: filters parsed into a map, typed query parameters and validity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roamrank.functions.numbers import budget_parse, strict_double
from roamrank.functions.sql_text import strip_sql
from roamrank.functions.text import strip

DEFAULT_MIN_SPEED = 25.0
FILTERS_TYPE = "map<string,string>"


def read_plans_file(spark: SparkSession, path: str) -> DataFrame:
    """The plans of a JSON file, as a table of plans: a list of objects, or a saved state with such a list in `saved_plans`.

    `plan_pos` is the place in the list, from 0; filters keep their JSON text.  An unreadable file has no plans;
    `plans/files.py` reads whole folders and tells which files those are.
    """
    columns = ["id", "name", "created_at", "filters"]
    schema = ", ".join(f"{c} string" for c in columns) + ", saved_plans array<struct<" + ", ".join(f"{c}: string" for c in columns) + ">>"
    rows = spark.read.schema(schema).option("multiLine", True).json(path)
    rows = rows.select(F.inline(F.coalesce("saved_plans", F.array(F.struct(*columns))))).where(F.coalesce(*columns).isNotNull())
    return rows.select(
        F.monotonically_increasing_id().alias("plan_pos"), "id", "name",
        F.expr("try_cast(created_at as timestamp_ntz)").alias("created_at"), F.col("filters").alias("filters_json"),
    )


#: Stands after the text that is tested, to show that the text ended where its JSON did.
_END = "end of filters"

_STRING = r'"((?:[^"\\]|\\.)*+)"'
_PLAIN = r'[^{}\[\]"]|"(?:[^"\\]|\\.)*+"'


def _member_pattern(depth: int = 6) -> str:
    """One top-level member of a JSON object (key, value as written), right behind the one before it."""
    nested = rf"[{{\[](?:{_PLAIN})*+[}}\]]"
    for _ in range(depth):
        nested = rf"[{{\[](?:{_PLAIN}|{nested})*+[}}\]]"
    value = rf'"(?:[^"\\]|\\.)*+"|[^\s,{{}}\[\]"]++|{nested}'
    return rf"(?:^\s*\{{|\G\s*,)\s*{_STRING}\s*:\s*({value})"


def parse_filters(c="filters_json"):
    """The top-level keys of a JSON object with their values as text; null when not a JSON object.

    Strings come back unchanged and booleans as 'true'/'false'.  The JSON
    reader rewrites numbers ('1.50' becomes '1.5') and stops reading where an
    object ends, so numbers are replaced by their text in the same member, and
    text behind the object makes it invalid.
    """
    col = F.col(c) if isinstance(c, str) else c
    strict = {"allowSingleQuotes": "false"}
    parts = F.from_json(F.concat(F.lit("["), col, F.lit(f',"{_END}"]')), "array<string>", strict)
    whole = col.rlike(r"^\s*\{") & (F.size(parts) == 2) & (F.try_element_at(parts, F.lit(2)) == _END)
    parsed = F.when(whole, F.from_json(col, FILTERS_TYPE, strict))
    members = F.lit(_member_pattern())
    keys, values = (F.regexp_extract_all(col, members, F.lit(group)) for group in (1, 2))

    def as_written(k, v):
        token = F.try_element_at(values, F.array_position(keys, k).cast("int"))
        number = F.array_contains(keys, k) & token.rlike("^-?[0-9]") & (token.try_cast("double") == v.try_cast("double"))
        return F.when(number, token).otherwise(v)

    return F.transform_values(parsed, as_written)


def filter_value(filters, key: str):
    return F.try_element_at(filters, F.lit(key))


def plans_read_json(plans: DataFrame) -> DataFrame:
    """Plans with filters as a key/value map and a parse_ok flag, in store order."""
    parsed = plans.withColumn("filters", parse_filters())
    return parsed.select(
        "plan_pos", "id", "name", "created_at", "filters", F.col("filters").isNotNull().alias("parse_ok")
    )


def budget_rows(plans: DataFrame) -> DataFrame:
    """(plan_pos, id, budget_text, budget) for every plan."""
    filters = parse_filters()
    text = filter_value(filters, "budget")
    return plans.select("plan_pos", "id", text.alias("budget_text"), budget_parse(text).alias("budget"))


def plan_params(plans: DataFrame) -> DataFrame:
    """Typed query parameters of every plan, with a validity flag."""
    p = plans.withColumn("_f", parse_filters())
    budget = budget_parse(filter_value(F.col("_f"), "budget"))
    speed = F.coalesce(strict_double(filter_value(F.col("_f"), "min_downlink")), F.lit(DEFAULT_MIN_SPEED))
    visa_text = F.lower(strip(filter_value(F.col("_f"), "visa_free_only")))
    visa = F.coalesce(visa_text != "false", F.lit(True))
    return p.select(
        "plan_pos",
        "id",
        (F.col("_f").isNotNull() & (budget > 0)).alias("valid"),
        budget.alias("budget"),
        speed.alias("min_speed"),
        visa.alias("visa_free_only"),
        strip(filter_value(F.col("_f"), "region")).alias("region"),
        filter_value(F.col("_f"), "depart_month").alias("depart_month"),
        filter_value(F.col("_f"), "duration_weeks").alias("duration_weeks"),
    )


def plan_validity_report(params: DataFrame, plans: DataFrame) -> DataFrame:
    """Plan counts by reason: 'invalid_json', 'no_budget' or 'ok'."""
    parsed = plans.select("plan_pos", parse_filters().isNotNull().alias("json_ok"))
    joined = params.select("plan_pos", "valid").join(parsed, "plan_pos")
    reason = F.when(~F.col("json_ok"), "invalid_json").when(~F.col("valid"), "no_budget").otherwise("ok")
    return joined.groupBy(reason.alias("reason")).agg(F.count(F.lit(1)).alias("plans"))


# DuckDB statements of the same results over the input tables, used as independent checks.

_SAFE = "(CASE WHEN json_valid(filters_json) THEN filters_json ELSE 'null' END)"
_OBJ = f"(json_type({_SAFE}) = 'OBJECT')"


def _val(key: str) -> str:
    return f"CASE WHEN {_OBJ} THEN json_extract_string({_SAFE}, '$.{key}') END"


def _budget(expr: str) -> str:
    kept = f"regexp_replace({expr}, '[^0-9.\\-]', '', 'g')"
    return f"coalesce(CASE WHEN regexp_full_match({kept}, '-?([0-9]+\\.?[0-9]*|\\.[0-9]+)') THEN CAST({kept} AS DOUBLE) END, 0.0)"


def _speed(expr: str) -> str:
    s = strip_sql(expr)
    return (f"coalesce(CASE WHEN regexp_full_match({s}, '[-+]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][-+]?[0-9]+)?') "
            f"THEN CAST({s} AS DOUBLE) END, 25.0)")


BUDGET_PARSE_SQL = f"""
SELECT plan_pos, id, {_val('budget')} AS budget_text, {_budget(_val('budget'))} AS budget FROM plans
"""

PLAN_PARAMS_SQL = f"""
SELECT plan_pos, id, {_OBJ} AND {_budget(_val('budget'))} > 0 AS valid, {_budget(_val('budget'))} AS budget,
  {_speed(_val('min_downlink'))} AS min_speed,
  coalesce(lower({strip_sql(_val('visa_free_only'))}) <> 'false', true) AS visa_free_only,
  {strip_sql(_val('region'))} AS region, {_val('depart_month')} AS depart_month, {_val('duration_weeks')} AS duration_weeks
FROM plans
"""

PLAN_VALIDITY_SQL = f"""
SELECT CASE WHEN NOT {_OBJ} THEN 'invalid_json' WHEN {_budget(_val('budget'))} <= 0 THEN 'no_budget' ELSE 'ok' END AS reason,
  count(*) AS plans
FROM plans GROUP BY 1
"""
