"""Pattern searches, exact medians and comparisons of plan results, on small made-up rows and the small tables."""

import collections
import random
import re
import statistics

from pyspark.sql import functions as F

from roamrank import queries as q
from roamrank.operators import patterns
from roamrank.plans import alerts
from roamrank.session import store_path


def test_pattern_searches_equal_testing_every_row(spark, monkeypatch):
    monkeypatch.setattr(patterns, "BLOCK", 3)
    cities = ["Oslo", "Rome (old)", "São Paulo", "new york", "York", "York", None, "a.b"]
    countries = ["Norway", "Côte d'Ivoire"]
    texts = ["york", " YORK ", "^new", "o.*o", "(ab", "[a-", "a.b", "rome \\(", "yorks?", "s(ã|a)o", "", None, "\\d", "*", "xyz", "o+", "new york", "wayx*"]
    searches = [(k, ("cost", "speed")[k % 2], text, "x") for k, text in enumerate(texts * 2 + texts[1:])] + [(999, "visa", "york", "x")]
    got = patterns.explore_regex_searches(
        spark.createDataFrame(searches, "search_id long, tab string, query string, valid string"),
        spark.createDataFrame([(c,) for c in cities], "city string"), spark.createDataFrame([(c,) for c in countries], "country string"),
    )
    want = {}
    for k, tab, text, _ in searches[:-1]:
        needle = (text or "").strip().lower()
        try:
            found = sum(bool(re.search(needle, (name or "").lower())) for name in (cities if tab == "cost" else countries))
        except re.error:
            found = None
        want[k] = (tab, found is not None, found)
    assert {r[0]: tuple(r)[1:] for r in got.collect()} == want


RESULTS = "plan_pos long, rank int, city string, country string, nomad_score double"


def test_alerts_tell_changed_cities(spark):
    before = spark.createDataFrame([(1, 1, "a", "x", 9.0), (1, 2, "b", "x", 8.0), (2, 1, "a", "x", 9.0), (2, 2, "b", "x", 8.0), (3, 1, "a", "x", 9.0), (5, 1, "a", "x", 1.0)], RESULTS)
    after = spark.createDataFrame([(1, 1, "a", "x", 7.0), (1, 2, "b", "x", 6.0), (2, 1, "b", "x", 9.0), (2, 2, "a", "x", 8.0), (4, 1, "c", "x", 9.0), (5, 1, "a", "x", 1.0), (5, 2, "c", "x", 1.0)], RESULTS)
    got = {tuple(r) for r in alerts.plan_alerts(before, after).collect()}
    assert got == {(2, "a", "b", 0, 0), (3, "a", None, 0, 1), (4, None, "c", 1, 0), (5, "a", "a", 1, 0)}
    results = before.withColumn("rank", F.col("rank").cast("int"))
    pairs = spark.createDataFrame([(10, 1, 3), (11, 3, 1), (12, 7, 8), (13, 1, 1)], "request_id long, a_pos long, b_pos long")
    got = {tuple(r) for r in alerts.plan_compare_results(pairs, results).collect()}
    assert got == {(10, "a", "x", 9.0, 1, 1), (10, "b", "x", 8.0, 2, None), (11, "a", "x", 9.0, 1, 1), (11, "b", "x", 8.0, None, 2), (13, "a", "x", 9.0, 1, 1), (13, "b", "x", 8.0, 2, 2)}


def test_plan_alerts_on_the_small_tables(spark, sf0001):
    t = q._t(spark, sf0001)
    earlier = alerts.before_newest_day(t.fetch_log)
    newest = max(r["fetched_at"] for r in t.fetch_log.select("fetched_at").collect()).date()
    assert 0 < earlier.select("run_id").distinct().count() < t.fetch_log.select("run_id").distinct().count()
    assert all(r[0].date() < newest for r in earlier.groupBy("run_id").agg(F.min("fetched_at").alias("at")).select("at").collect())
    positions = collections.Counter(r["plan_pos"] for r in q.plan_alerts(spark, sf0001).collect())
    valid = {r["plan_pos"] for r in q.plan_params(spark, sf0001).where("valid").collect()}
    assert set(positions) <= valid and set(positions.values()) <= {1}
    bands = q.recommend_for_plans_budget_bands(spark, sf0001).collect()
    assert sum(r["plans"] for r in bands) == len(valid)


def test_invalid_plans_are_reported(spark, sf0001):
    ranked = {r["plan_pos"] for r in q.recommend_for_plans(spark, sf0001).select("plan_pos").collect()}
    reported = {r["plan_pos"] for r in spark.read.parquet(store_path(spark, sf0001, "invalid_plans")).collect()}
    assert reported == {r["plan_pos"] for r in q.plan_params(spark, sf0001).where("not valid").collect()} and not reported & ranked
