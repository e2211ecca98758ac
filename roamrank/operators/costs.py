"""Cost pages to prices: label rows, price parsing, metric matching, food basket, cost table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roamrank.functions.numbers import cents_exact, price_parse
from roamrank.functions.sql_text import WS_RE2, strip_sql
from roamrank.operators.fetch import FETCH_OUTCOME_SQL, fetch_outcome_narrow
from roamrank.sources import pages
from roamrank.sources.tables import good_pages

# Output column of each monthly cost metric.
COST_METRIC_COLUMNS = [
    ("rent", "rent_1br_city_center_usd"),
    ("utilities", "utilities_basic_usd"),
    ("internet", "internet_60mbps_usd"),
    ("transport", "transport_monthly_pass_usd"),
]

# Order in which basket items are added up.
FOOD_ORDER = ["milk", "bread", "rice", "eggs", "chicken", "apples"]

# Items a basket needs before it is scaled up to the full basket, and the full basket size.
FOOD_MIN_ITEMS = 3
FOOD_BASKET_SIZE = 6


def html_label_rows(cost_pages: DataFrame) -> DataFrame:
    """(attempt_id, row_pos, label, value_text) of good cost pages; repeated pages count once."""
    return pages.label_rows(cost_pages.dropDuplicates(["attempt_id"]))


def price_rows(label_rows: DataFrame) -> DataFrame:
    """Each label row with its parsed price."""
    return label_rows.select("attempt_id", "row_pos", "label", "value_text", price_parse("value_text").alias("price"))


def metric_match(price_rows_df: DataFrame, metric_rules: DataFrame) -> DataFrame:
    """Per (attempt_id, metric): the first row whose label holds all keywords and whose price parses.

    Every label is held against every rule; only the matches are shuffled.
    """
    rules = metric_rules.select("metric", "keywords", F.try_element_at("keywords", F.lit(1)).alias("first_keyword"))
    # Few labels hold a rule's first keyword, and testing that one alone is far cheaper than going through the array.
    cond = F.coalesce(F.col("label").contains(F.col("first_keyword")), F.lit(True)) & F.forall("keywords", lambda k: F.col("label").contains(k))
    matched = price_rows_df.where(F.col("price").isNotNull()).join(rules, cond, "inner")
    best = matched.groupBy("attempt_id", "metric").agg(F.min(F.struct("row_pos", "price")).alias("m"))
    return best.select("attempt_id", "metric", F.col("m.row_pos").alias("row_pos"), F.col("m.price").alias("price"))


def prices_by_attempt(matches: DataFrame, metric_rules: DataFrame) -> DataFrame:
    """One wide row per attempt_id: the four monthly prices, basket size used and food estimate."""
    quantities = metric_rules.where(F.col("quantity").isNotNull()).select("metric", "quantity")
    # Items are added up in a fixed order, so that rounding never depends on how rows arrive.
    place = F.array_position(F.array(*map(F.lit, FOOD_ORDER)), F.col("metric"))
    item = F.struct(
        F.when(place > 0, place).otherwise(len(FOOD_ORDER) + 1).alias("place"), "metric", (F.col("price") * F.col("quantity").cast("double")).alias("cost")
    )
    aggs = [F.max(F.when(F.col("metric") == m, F.col("price"))).alias(col) for m, col in COST_METRIC_COLUMNS]
    items = F.sort_array(F.collect_list(F.when(F.col("quantity").isNotNull(), item))).alias("_items")
    wide = matches.join(quantities, "metric", "left").groupBy("attempt_id").agg(*aggs, items)
    used = F.size("_items")
    subtotal = F.aggregate("_items", F.lit(0.0), lambda total, i: total + i["cost"])
    scale = F.lit(float(FOOD_BASKET_SIZE)) / used.cast("double")
    food = F.when(used >= FOOD_MIN_ITEMS, cents_exact(subtotal * scale))
    return wide.select(
        "attempt_id", *[c for _, c in COST_METRIC_COLUMNS], used.alias("used"), food.alias("food_estimate_usd")
    )


def food_basket(matches: DataFrame, metric_rules: DataFrame, page_ids: DataFrame) -> DataFrame:
    """(attempt_id, used, food_estimate_usd) for every page in ``page_ids``; pages without items use 0."""
    basket = prices_by_attempt(matches, metric_rules).select("attempt_id", "used", "food_estimate_usd")
    return page_ids.select("attempt_id").distinct().join(basket, "attempt_id", "left").select(
        "attempt_id", F.coalesce("used", F.lit(0)).alias("used"), "food_estimate_usd"
    )


def parsed_prices(fetch_log: DataFrame, metric_rules: DataFrame, attempt_ids: DataFrame | None = None) -> DataFrame:
    """Wide prices per good cost page, optionally only for the pages in ``attempt_ids``.

    The wanted pages are picked before they are parsed.
    """
    cost_pages = good_pages(fetch_log, "cost", attempt_ids)
    matches = metric_match(price_rows(html_label_rows(cost_pages)), metric_rules)
    return prices_by_attempt(matches, metric_rules)


def cost_table(fetch_log: DataFrame, metric_rules: DataFrame, outcome: DataFrame | None = None) -> DataFrame:
    """One wide cost row per (run_id, city); failed cities keep null prices and an ERROR source."""
    outcome = outcome if outcome is not None else fetch_outcome_narrow(fetch_log)
    prices = parsed_prices(fetch_log, metric_rules).withColumnRenamed("attempt_id", "chosen_attempt_id")
    joined = outcome.join(prices, (outcome["chosen_attempt_id"] == prices["chosen_attempt_id"]) & outcome["ok"], "left")
    return joined.select(
        "run_id",
        "city",
        *[c for _, c in COST_METRIC_COLUMNS],
        "food_estimate_usd",
        "source",
        "src_order",
    )


def price_history(fetch_log: DataFrame, metric_rules: DataFrame) -> DataFrame:
    """Every matched price per (run_id, city, metric) of ok outcomes, plus the food estimate as 'food'."""
    outcome = fetch_outcome_narrow(fetch_log).where("ok").select(
        "run_id", "city", F.col("chosen_attempt_id").alias("attempt_id"), "fetched_at"
    )
    cost_pages = good_pages(fetch_log, "cost")
    matches = metric_match(price_rows(html_label_rows(cost_pages)), metric_rules)
    food = prices_by_attempt(matches, metric_rules).where(F.col("food_estimate_usd").isNotNull()).select(
        "attempt_id", F.lit("food").alias("metric"), F.col("food_estimate_usd").alias("price")
    )
    per_attempt = matches.select("attempt_id", "metric", "price").unionByName(food)
    return outcome.join(per_attempt, "attempt_id", "inner").select("run_id", "city", "metric", "fetched_at", "price")


# DuckDB statements of the same results over fetch_log and metric_rules, used as independent checks.
# They read the cost pages with regular expressions (rows, cells, tags, the entities the pages use)
# instead of a tree builder, so they also check the parser on the stored pages.

_ENTITIES = [("&nbsp;", " "), ("&euro;", "€"), ("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#39;", "'"), ("&amp;", "&")]


def _cell_text_sql(expr: str) -> str:
    ws = WS_RE2
    out = f"regexp_replace({expr}, '{ws}*<[^>]*>{ws}*', '', 'g')"
    for ent, ch in _ENTITIES:
        out = f"replace({out}, '{ent}', '{ch.replace(chr(39), chr(39) * 2)}')"
    return strip_sql(out)


HTML_LABEL_ROWS_SQL = f"""
WITH p AS (SELECT DISTINCT attempt_id, html FROM fetch_log WHERE kind = 'cost' AND status = 200 AND html IS NOT NULL),
r AS (
  SELECT attempt_id, unnest(list_transform(regexp_extract_all(html, '(?s)<tr[^>]*>(.*?)</tr>', 1),
                                           lambda x, i: {{'i': i, 'tr': x}})) AS t
  FROM p),
c AS (SELECT attempt_id, t.i AS i, regexp_extract_all(t.tr, '(?s)<td[^>]*>(.*?)</td>', 1) AS tds FROM r),
k AS (SELECT *, row_number() OVER (PARTITION BY attempt_id ORDER BY i) AS row_pos FROM c WHERE len(tds) >= 2)
SELECT attempt_id, CAST(row_pos AS INTEGER) AS row_pos, lower({_cell_text_sql('tds[1]')}) AS label,
  {_cell_text_sql('tds[2]')} AS value_text
FROM k
"""

_PRICED_SQL = f"""
WITH l AS ({HTML_LABEL_ROWS_SQL}),
e AS (SELECT *, regexp_extract(replace(value_text, ',', ''), '[-+]?[0-9]*\\.?[0-9]+', 0) AS found FROM l)
SELECT attempt_id, row_pos, label, value_text, CASE WHEN found <> '' THEN CAST(found AS DOUBLE) END AS price FROM e
"""

PRICE_PARSE_SQL = f"SELECT attempt_id, row_pos, value_text, price FROM ({_PRICED_SQL})"

METRIC_MATCH_SQL = f"""
WITH pr AS ({_PRICED_SQL})
SELECT attempt_id, metric, CAST(min(row_pos) AS INTEGER) AS row_pos, arg_min(price, row_pos) AS price
FROM pr JOIN metric_rules ON list_bool_and(list_transform(keywords, lambda k: contains(label, k)))
WHERE price IS NOT NULL
GROUP BY attempt_id, metric
"""

# Wide prices per good cost page (four monthly prices and the food estimate), and the
# cost outcome with the chosen attempt's id.
WIDE_PRICES_SQL = f"""
WITH m AS ({METRIC_MATCH_SQL}),
w AS (
  SELECT attempt_id,
    max(price) FILTER (WHERE metric = 'rent') AS rent, max(price) FILTER (WHERE metric = 'utilities') AS utilities,
    max(price) FILTER (WHERE metric = 'internet') AS internet, max(price) FILTER (WHERE metric = 'transport') AS transport,
    max(price) FILTER (WHERE metric = 'milk') AS milk, max(price) FILTER (WHERE metric = 'bread') AS bread,
    max(price) FILTER (WHERE metric = 'rice') AS rice, max(price) FILTER (WHERE metric = 'eggs') AS eggs,
    max(price) FILTER (WHERE metric = 'chicken') AS chicken, max(price) FILTER (WHERE metric = 'apples') AS apples
  FROM m GROUP BY attempt_id),
f AS (
  SELECT *, (milk IS NOT NULL)::INT + (bread IS NOT NULL)::INT + (rice IS NOT NULL)::INT + (eggs IS NOT NULL)::INT
            + (chicken IS NOT NULL)::INT + (apples IS NOT NULL)::INT AS used,
    CAST(0 AS DOUBLE) + coalesce(milk * CAST(8 AS DOUBLE), 0) + coalesce(bread * CAST(8 AS DOUBLE), 0)
        + coalesce(rice * CAST(3 AS DOUBLE), 0) + coalesce(eggs * CAST(2 AS DOUBLE), 0)
        + coalesce(chicken * CAST(3 AS DOUBLE), 0) + coalesce(apples * CAST(4 AS DOUBLE), 0) AS subtotal
  FROM w)
SELECT attempt_id, rent AS rent_1br_city_center_usd, utilities AS utilities_basic_usd, internet AS internet_60mbps_usd,
  transport AS transport_monthly_pass_usd,
  CASE WHEN used >= 3 THEN CAST(printf('%.2f', subtotal * (CAST(6 AS DOUBLE) / used)) AS DOUBLE) END AS food_estimate_usd
FROM f
"""

OUTCOME_WITH_ID_SQL = (
    "SELECT *, CASE WHEN ok THEN chosen_id END AS chosen_attempt_id FROM ("
    + FETCH_OUTCOME_SQL.replace("SELECT run_id, entity AS city,", "SELECT attempt_id AS chosen_id, run_id, entity AS city,")
    + ")"
)

COST_TABLE_SQL = f"""
WITH o AS ({OUTCOME_WITH_ID_SQL}), f AS ({WIDE_PRICES_SQL})
SELECT o.run_id, o.city, f.rent_1br_city_center_usd, f.utilities_basic_usd, f.internet_60mbps_usd,
  f.transport_monthly_pass_usd, f.food_estimate_usd, o.source, o.src_order
FROM o LEFT JOIN f ON o.ok AND f.attempt_id = o.chosen_attempt_id
"""
