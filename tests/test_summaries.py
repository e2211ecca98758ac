"""Report text, sketches, snapshot changes and price histories against literal rows.  All inputs are made up."""

import datetime

from roamrank.operators import approx, costs, formatting, ranking, scoring, speeds
from roamrank.sources.snapshots import snapshot_changes
from tests.pages import FULL_COST_ROWS, T0, cost_page, fetch_log, fetch_row, speed_page
from tests.test_pages import rules_df

D1, D2, D3 = (datetime.date(2025, 6, day) for day in (1, 2, 5))


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_report_text(spark):
    results = spark.createDataFrame(
        [(1, " Oslo ", "NaN", 0.5, 1234.5, None), (2, None, "Italy", None, 0.0, 10.0)],
        "rank int, city string, country string, nomad_score double, monthly_cost double, avg_internet_mbps double",
    )
    assert rows(formatting.display_format(results)) == [(1, "Oslo", "-", "0.50", "1234.50", "-"), (2, "-", "Italy", "-", "0.00", "10.00")]
    report = ranking.results_report(results.selectExpr("*", "true as visa_free"))
    assert report.columns == ["City", "Country", "Visa-Free", "Monthly Cost (USD)", "Avg Internet (Mbps)", "Score"]
    assert [r["City"] for r in report.collect()] == [" Oslo ", None]


def test_other_weights_change_the_score_only(spark):
    scored = spark.createDataFrame([("a", 1, 0.5, 0.25, 9.0), ("b", 0, None, 1.0, 9.0)], "city string, visa_score int, cost_score double, speed_score double, nomad_score double")
    assert rows(scoring.rescore(scored, (1, 2, 4))) == [("a", 1, 0.5, 0.25, 3.0), ("b", 0, None, 1.0, None)]


def test_search_summaries(spark):
    asked = [("cost", " Oslo ", D1), ("cost", "oslo", D1), ("cost", "rome", D1), ("cost", "  ", D2), ("visa", None, D1), ("visa", "x", D2)]
    searches = spark.createDataFrame(asked, "tab string, query string, asked_at date")
    assert rows(approx.distinct_queries(searches)) == [("cost", D1, 2.0), ("visa", D2, 1.0)]
    assert rows(approx.top_searches(searches, 1)) == [("cost", 1, "oslo", 2), ("visa", 1, "x", 1)]


def test_cost_quantiles(spark):
    scored = spark.createDataFrame([("Asia", float(k)) for k in range(1, 11)] + [(None, 5.0), ("Europe", None)], "region string, monthly_cost double")
    assert rows(approx.monthly_cost_quantiles(scored)) == [("Asia", 10, 5.0, 9.0), (None, 1, 5.0, 5.0)]


def test_snapshot_changes_skip_invalid_days(spark):
    files = [("f1", "a", D1, True), ("f2", "a", D2, False), ("f3", "a", D3, True)]
    validity = spark.createDataFrame(files, "file_name string, snapshot_key string, snapshot_date date, valid boolean")
    stored = [("f1", D1, 1, "Oslo", 10.0, 1.0), ("f1", D1, 2, "Rome", 5.0, 1.0), ("f1", D1, 3, "Oslo", 99.0, 9.0), ("f2", D2, 1, "Lima", 1.0, 1.0), ("f3", D3, 1, "Oslo", 12.5, None), ("f3", D3, 2, "Bonn", 1.0, 1.0)]
    read = spark.createDataFrame([(f, "a", *rest) for f, *rest in stored], "file_name string, snapshot_key string, snapshot_date date, src_order int, city string, monthly_cost double, nomad_score double")
    assert rows(snapshot_changes(read, validity)) == sorted([("a", D3, "Bonn", "added", None, None), ("a", D3, "Oslo", "kept", 2.5, None), ("a", D3, "Rome", "removed", None, None)], key=repr)


def test_histories_hold_every_run(spark):
    speed = speed_page([["1", "+2", "Norway", "10.5"]], [["1", "0", "Italy", "20"]])
    log = fetch_log(spark, [
        fetch_row(1, 10, "cost", "Oslo", html=cost_page(FULL_COST_ROWS)),
        fetch_row(2, 11, "cost", "Oslo", html=cost_page([("Utilities for 85 m2", "160")]), minutes=5),
        fetch_row(3, 11, "cost", "Rome", status=500),
        fetch_row(4, 10, "speed", "global", html=speed),
        fetch_row(5, 11, "speed", "global", html=speed, minutes=5),
    ])
    prices = costs.price_history(log, rules_df(spark)).where("price in (150, 160)")
    assert [(r["run_id"], r["city"], r["fetched_at"], r["price"]) for r in prices.orderBy("run_id").collect()] == [
        (10, "Oslo", T0, 150.0), (11, "Oslo", T0 + datetime.timedelta(minutes=5), 160.0)]
    got = speeds.speed_history(log).select("attempt_id", "network", "country", "mbps")
    assert rows(got) == [(a, n, c, v) for a in (4, 5) for n, c, v in (("fixed", "Italy", 20.0), ("mobile", "Norway", 10.5))]
