"""Inputs that once lost data or failed: quotes in CSV fields, odd JSON filters, deep or broken pages.  All are made up."""

import datetime

from pyspark.sql import functions as F

from roamrank.operators.costs import metric_match
from roamrank.plans.lookup import plans_export_json
from roamrank.plans.params import parse_filters, plans_read_json
from roamrank.sources import html
from roamrank.sources.snapshots import fields_of, snapshot_catalog, snapshot_read_csv


def test_csv_fields_keep_their_text(spark):
    long = "x" * 20_000
    lines = ['ab"c,1', '"a,b",2', f'"{long}",3', '"say ""hi""",4', '"ab"c,5', ",", '"open,6']
    got = [r[0] for r in spark.createDataFrame([(t,) for t in lines], "text string").select(fields_of("text")).collect()]
    assert got == [['ab"c', "1"], ["a,b", "2"], [long, "3"], ['say "hi"', "4"], ["abc", "5"], ["", ""], ['"open', "6"]]


def test_snapshot_values_that_cannot_be_read_are_null(spark):
    name = "combined_a_20250601.csv"
    rows = [(name, 1, "city,visa_score,visa_free"), (name, 2, "Oslo,99999999999, true "), (name, 3, "Rome,1,True")]
    lines = spark.createDataFrame(rows, "file_name string, line_no bigint, text string")
    got = snapshot_read_csv(lines, snapshot_catalog(lines)).select("city", "visa_score", "visa_free").collect()
    assert sorted(map(tuple, got)) == [("Oslo", None, False), ("Rome", 1, True)]


def test_filters_are_read_strictly(spark):
    texts = ['{"budget": 1.50}', "{'budget': '2000'}", '{"budget": "2000"} trailing', '{"x":{"budget":5},"budget":"100"}', '{"budget":\n"7"}']
    at = datetime.datetime(2025, 6, 1)
    plans = spark.createDataFrame([(k, str(k), "p", at, t) for k, t in enumerate(texts)], "plan_pos bigint, id string, name string, created_at timestamp, filters_json string")
    got = plans_read_json(plans).orderBy("plan_pos").select(F.col("filters")["budget"], "parse_ok").collect()
    assert list(map(tuple, got)) == [("1.50", True), (None, False), (None, False), ("100", True), ("7", True)]
    exported = [r["json"] for r in plans_export_json(plans).collect()]
    assert not any("\n" in line for line in exported)
    assert exported[1].endswith('"filters":null}')
    assert plans.select(parse_filters()).count() == len(texts)


def test_pages_with_many_open_tags_and_comments():
    page = "<td>" + "<p>" * 10_000 + "deep</td><td>a <!-- x --> b</td>"
    assert [cell.stripped_text() for cell in html.parse(page).iter("td")] == ["deep", "ab"]


def test_any_number_of_metric_rules(spark):
    rules = spark.createDataFrame([(f"m{k}", [f"word{k}"], None) for k in range(1001)], "metric string, keywords array<string>, quantity int")
    prices = spark.createDataFrame([(1, 0, "word1000 x", 2.5)], "attempt_id bigint, row_pos int, label string, price double")
    assert [tuple(r) for r in metric_match(prices, rules).where("metric = 'm1000'").collect()] == [(1, "m1000", 0, 2.5)]
