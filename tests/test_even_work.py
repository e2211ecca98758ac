"""Costly steps run once and are spread over tasks, however small their input is.  All rows are made up."""

import tempfile
import time

from pyspark.sql import functions as F

from roamrank import queries as q
from roamrank.functions import strip
from roamrank.jobs import snapshot_store
from roamrank.operators import costs, enrich, nearby
from roamrank.schemas import PLANS
from roamrank.sources import snapshots


def _plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_filters_of_plans_are_read_once(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = [(n, f"Plan {n}", "", None, '{"budget": "%d"}' % (n * 1000)) for n in range(3)]
    spark.createDataFrame(rows, PLANS).coalesce(1).write.parquet(folder + "/plans.parquet")
    params = q._stored_params(spark, folder)
    assert "from_json" not in _plan(params) and "from_json" in _plan(q.plan_params(spark, folder))
    assert sorted((r["plan_pos"], r["valid"], r["budget"]) for r in params.collect()) == [(0, False, 0.0), (1, True, 1000.0), (2, True, 2000.0)]


def test_pairs_of_near_cities_are_spread_and_complete(spark):
    cities = [(f"c{n:03}", float(n * 37 % 101), (n % 10) * 0.5, (n // 10) * 0.5) for n in range(100)]
    table = spark.createDataFrame(cities, "city string, monthly_cost double, lat double, lon double")
    found = nearby.nearby_cheaper(table)
    assert "RepartitionByExpression" in _plan(found)
    far = spark.createDataFrame([(a[0], b[0], *a[2:], *b[2:]) for a in cities for b in cities if b[1] < a[1]], "a string, b string, x double, y double, u double, v double")
    every = {}
    for a, b, km in far.select("a", "b", nearby._distance_km(*(far[c] for c in "xyuv"))).collect():
        every.setdefault(a, []).append((km, b))
    got = {}
    for r in found.orderBy("city", "pos").collect():
        got.setdefault(r["city"], []).append((r["distance_km"], r["cheaper_city"]))
    assert got == {a: sorted(others)[:5] for a, others in every.items()}


def test_only_speeds_that_a_dataset_needs_are_joined(spark):
    rows = spark.createDataFrame([(1, "A"), (1, "B"), (2, None)], "run_id long, country string")
    speeds = spark.createDataFrame([(1, "mobile", "A", 5.0), (1, "mobile", "A", 6.0), (1, "fixed", "A", 7.0), (1, "fixed", "C", 8.0)], "run_id long, network string, country string, mbps double")
    out = enrich.join_speeds(rows, speeds, ["run_id"])
    assert out.inputFiles()
    assert sorted(map(str, map(tuple, out.select("run_id", "country", "mobile_mbps", "fixed_mbps").collect()))) == [
        "(1, 'A', 5.0, 7.0)", "(1, 'A', 6.0, 7.0)", "(1, 'B', None, None)", "(2, None, None, None)"]


def test_a_rule_tests_its_first_keyword_before_all_of_them(spark):
    prices = spark.createDataFrame([(1, 1, "milk, fresh", 2.0), (1, 2, "fresh bread", 3.0)], "attempt_id long, row_pos int, label string, price double")
    rules = spark.createDataFrame([("milk", ["milk", "fresh"]), ("bread", ["bread", "old"]), ("any", [])], "metric string, keywords array<string>")
    found = costs.metric_match(prices, rules)
    assert "first_keyword" in _plan(found)
    assert sorted(map(tuple, found.select("metric", "price").collect())) == [("any", 2.0), ("milk", 2.0)]


def test_white_space_within_a_text_costs_nothing(spark):
    start = time.monotonic()
    text = spark.range(1).select(strip(F.concat(F.lit("\u2003\n a"), F.repeat(F.lit(" "), 400_000), F.lit("b\u00a0\t"))).alias("text")).first()[0]
    assert text == "a" + " " * 400_000 + "b"
    assert time.monotonic() - start < 15


def test_lines_of_snapshot_files_are_split_once(spark, monkeypatch):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    with open(f"{folder}/combined_home_20250102.csv", "w") as file:
        file.write('city,country,visa_free,monthly_cost,nomad_score,avg_internet_mbps\n"A, b",X,true, 12.5 ,,\nC,X,,1,2,3\nshort,X\n')
    split, split_lines = [], snapshots.parsed_lines
    monkeypatch.setattr(snapshots, "parsed_lines", lambda *args: split.append(1) or split_lines(*args))
    rows = snapshot_store.load_snapshot_files(spark, folder, tempfile.mkdtemp(prefix="run-", dir="/tmp")).orderBy("src_order")
    assert [(r["src_order"], r["city"], r["visa_free"], r["monthly_cost"], r["nomad_score"], r["source"]) for r in rows.collect()] == [
        (2, "A, b", True, 12.5, None, None), (3, "C", False, 1.0, 2.0, None)
    ]
    assert len(split) == 1
