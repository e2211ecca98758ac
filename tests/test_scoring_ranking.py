"""Monthly cost rule, scores, and recommendations (single and per plan)."""

from pyspark.sql import functions as F

from roamrank import queries as q
from roamrank.operators import ranking, scoring
from roamrank.plans import params

COST_SCHEMA = ("run_id bigint, city string, rent_1br_city_center_usd double, utilities_basic_usd double, "
               "internet_60mbps_usd double, transport_monthly_pass_usd double, food_estimate_usd double")


def test_monthly_cost_run_wide_missing_rule(spark):
    rows = [
        (1, "a", 100.0, 10.0, 1.0, 2.0, None),
        (1, "b", 200.0, None, 1.0, 2.0, None),
        (2, "c", 50.0, 5.0, 1.0, 2.0, 3.0),
        (2, "d", 50.0, 5.0, 1.0, 2.0, None),
    ]
    df = spark.createDataFrame(rows, COST_SCHEMA)
    got = {r["city"]: r["monthly_cost"] for r in scoring.monthly_cost(df, ["run_id"]).collect()}
    assert got == {"a": 113.0, "b": None, "c": 61.0, "d": None}


def test_scores_equal_costs_and_zero_speed(spark):
    rows = [(1, "a", 100.0, True, 0.0, 0.0), (1, "b", 100.0, False, None, 0.0), (1, "c", 100.0, True, None, None)]
    df = spark.createDataFrame(rows, "run_id bigint, city string, monthly_cost double, visa_free boolean, "
                                     "mobile_mbps double, fixed_mbps double")
    got = {r["city"]: r for r in scoring.destination_scores(df, ["run_id"]).collect()}
    assert got["a"]["cost_score"] == 0.0 and got["a"]["speed_score"] == 0.0
    assert got["a"]["nomad_score"] == 25.0 and got["b"]["visa_score"] == 50
    assert got["c"]["avg_internet_mbps"] is None and got["c"]["nomad_score"] is None


def _scored(spark):
    rows = [
        (1, "a", "X", 900.0, 50.0, True, "Europe", 80.0),
        (2, "b", "X", 1900.0, 30.0, True, "Asia", 90.0),
        (3, "c", "Y", 2100.0, 99.0, True, "Europe", 99.0),
        (4, "d", "Y", 500.0, None, True, "Europe", None),
        (5, "e", "Z", 700.0, 20.0, False, "Europe", 95.0),
        (6, "f", "Z", 800.0, 40.0, True, "Europe", 80.0),
        (7, "g", "Z", None, 40.0, True, "Europe", 70.0),
    ]
    df = spark.createDataFrame(rows, "src_order bigint, city string, country string, monthly_cost double, "
                                     "avg_internet_mbps double, visa_free boolean, region string, nomad_score double")
    return df.withColumns({c: F.lit(1.0) for c in ["rent_1br_city_center_usd", "internet_60mbps_usd", "transport_monthly_pass_usd"]})


def test_recommend_filters_and_order(spark):
    got = [(r["rank"], r["city"]) for r in ranking.recommend(_scored(spark)).collect()]
    assert got == [(1, "b"), (2, "a"), (3, "f")]
    europe = [r["city"] for r in ranking.recommend(_scored(spark), region=" europe ", min_speed=0).collect()]
    assert europe == ["a", "f", "d"]
    top2 = ranking.recommend(_scored(spark), max_budget=5000, min_speed=0, visa_free_only=False, top_n=2)
    assert [r["city"] for r in top2.collect()] == ["c", "e"]


def test_recommend_for_plans_equals_single_recommend(spark, sf001):
    plans = q._t(spark, sf001).plans
    per_plan = q.recommend_for_plans(spark, sf001).collect()
    catalog = q.destination_catalog_rows(spark, sf001).cache()
    p = params.plan_params(plans).where("valid").orderBy("plan_pos").collect()
    by_plan = {}
    for r in per_plan:
        by_plan.setdefault(r["plan_pos"], []).append(r)
    for plan in p[:12]:
        single = ranking.recommend(catalog, plan["budget"], plan["min_speed"], plan["visa_free_only"], plan["region"]).collect()
        mine = sorted(by_plan.get(plan["plan_pos"], []), key=lambda r: r["rank"])
        assert [(r["rank"], r["city"], r["nomad_score"]) for r in mine] == [(r["rank"], r["city"], r["nomad_score"]) for r in single]
    assert set(by_plan) <= {r["plan_pos"] for r in p}
