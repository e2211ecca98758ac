"""Pages are parsed once ever, whatever order the log arrives in and wherever a job stops.  All pages are made up."""

import os
import tempfile

from roamrank.jobs import page_store
from roamrank.operators import costs, speeds
from roamrank.sources.pages import EXTRACT_COLUMNS
from roamrank.sources.tables import good_pages
from roamrank.streaming.common import versions
from tests.pages import FULL_COST_ROWS, cost_page, fetch_log, fetch_row, speed_page, visa_page


def test_a_page_is_parsed_once_in_any_split(spark):
    pages = [
        fetch_row(1, 1, "cost", "Oslo", html=cost_page(FULL_COST_ROWS)),
        fetch_row(1, 1, "cost", "Oslo", html=cost_page(FULL_COST_ROWS)),
        fetch_row(2, 1, "cost", "Rome", html="<p>Are you a robot?</p>", minutes=1),
        fetch_row(3, 1, "cost", "Bern", status=500, html="error", minutes=2),
        fetch_row(4, 1, "speed", "global", html=speed_page([("1", "-", "Norway", "80")], [("1", "", "Norway", "90")]), minutes=3),
        fetch_row(5, 1, "visa", "Norway", html=visa_page([("Visa-free access", ["Peru", "Peru"]), ("eTA", [])]), minutes=4),
        fetch_row(6, 1, "visa", "Peru", html=None, minutes=5),
    ]
    log, rules = fetch_log(spark, pages), spark.createDataFrame([("rent", ["apartment", "core"], None)], "metric string, keywords array<string>, quantity int")
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    page_store.parsed_log(spark, log.where("attempt_id in (2, 5)"), folder)
    # A version without its marker was not finished.
    os.makedirs(os.path.join(folder, "v=2"))
    parsed = page_store.parsed_log(spark, log, folder)
    assert versions(spark, folder) == [1, 2]
    stored = page_store.stored_pages(spark, folder).select("attempt_id").collect()
    assert sorted(r[0] for r in stored) == [1, 2, 4, 5, 6]
    yields = {r["attempt_id"]: (r["found"], r["used"]) for r in page_store.page_yields(parsed, rules).collect()}
    assert yields == {1: (12, 1), 2: (0, 0), 4: (6, 1), 5: (2, 2)}
    again = page_store.parsed_log(spark, log, folder)
    assert versions(spark, folder) == [1, 2] and "html" not in again.columns
    rows = [sorted(map(tuple, costs.html_label_rows(good_pages(table, "cost")).collect())) for table in (log, again)]
    assert rows[0] == rows[1]


def test_a_job_parses_only_the_kinds_of_page_that_it_reads(spark):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/pages"
    log = fetch_log(spark, [fetch_row(1, 1, "cost", "A", html=cost_page(FULL_COST_ROWS)), fetch_row(2, 1, "visa", "B", html=visa_page([("Visa-free", ["C"])]))])
    page_store.parsed_log(spark, log, path, ("visa",))
    assert [r["attempt_id"] for r in page_store.stored_pages(spark, path).collect()] == [2]
    assert good_pages(page_store.parsed_log(spark, log, path), "cost").count() == 1
    assert sorted(r["attempt_id"] for r in page_store.stored_pages(spark, path).collect()) == [1, 2]


def test_the_catalog_parses_only_the_pages_that_it_reads(spark):
    path, day = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/pages", 24 * 60
    speed = speed_page([("1", "-", "Norway", "80")], [("1", "", "Norway", "90")])
    log = fetch_log(spark, [
        fetch_row(1, 1, "cost", "Oslo", html=cost_page(FULL_COST_ROWS)),
        fetch_row(2, 2, "cost", "Oslo", html=cost_page(FULL_COST_ROWS), minutes=day),
        fetch_row(3, 1, "visa", "United States", html=visa_page([("Visa-free", ["Norway"])])),
        fetch_row(4, 2, "visa", "United States", html=visa_page([("Visa-free", ["Peru"])]), minutes=day),
        fetch_row(5, 2, "visa", "Peru", html=visa_page([("Visa-free", ["Norway"])]), minutes=2 * day),
        fetch_row(6, 1, "speed", "global", html=speed),
        fetch_row(7, 2, "speed", "global", html=speed, minutes=40 * day),
        fetch_row(8, 3, "speed", "global", html="<p>no tables</p>", minutes=41 * day),
    ])
    parsed = page_store.catalog_log(spark, log, path)
    assert sorted(r["attempt_id"] for r in page_store.stored_pages(spark, path).collect()) == [2, 4, 7, 8]
    assert [r["attempt_id"] for r in speeds.latest_speed_page(parsed).collect()] == [7]
    assert speeds.newest_usable_page(log)["attempt_id"] == 7
    assert speeds.newest_usable_page(log.where("attempt_id = 8")) is None


def test_stored_pages_are_told_apart_before_their_rows_are_made(spark):
    table = (2, 1, ["#.1", "Country", "Mbps"], ["-", "Portugal", "80"])
    stored = spark.createDataFrame([(1, 5, [table])] * 2, f"attempt_id long, n_tables int, {EXTRACT_COLUMNS['speed']}")
    rows = speeds.html_tables(stored)
    plan = rows._jdf.queryExecution().analyzed().toString()
    assert plan.index("Generate") < plan.index("Deduplicate")
    assert [tuple(r) for r in speeds.speed_clean(rows).collect()] == [(1, "mobile", 1, "Portugal", 80.0, "-")]
