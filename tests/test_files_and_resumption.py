"""Files read into tables, streams and merges that go on after a stop, and rankings in bands.  All inputs are made up."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from roamrank.jobs import catalog_upsert as upsert
from roamrank.operators import ranking
from roamrank.operators.common import materialize
from roamrank.plans.files import load_plan_files
from roamrank.plans.params import parse_filters, plan_params, read_plans_file
from roamrank.sources.snapshots import read_snapshot_files, snapshot_catalog, snapshot_read_csv
from roamrank.streaming import common
from tests.compare import rows_of_spark


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_snapshot_files_are_read(spark, scratch):
    with open(os.path.join(scratch, "combined_a_20250601.csv"), "w", newline="") as f:
        f.write('\ufeffcity,country,monthly_cost\r\n"Oslo, East",Norway,10.5\r\n\r\nRome,Italy,\r\n')
    lines = read_snapshot_files(spark, scratch)
    got = snapshot_read_csv(lines, snapshot_catalog(lines)).select("snapshot_key", "src_order", "city", "monthly_cost")
    assert sorted(map(tuple, got.collect())) == [("a", 2, "Oslo, East", 10.5), ("a", 4, "Rome", None)]


def test_plans_file_is_read(spark, scratch):
    path = os.path.join(scratch, "plans.json")
    with open(path, "w") as f:
        f.write('[\n {"id": "b", "name": "B", "created_at": "2025-10-10 16:48:49", "filters": {"budget": 1.50}},\n {"id": "a", "name": "A"}]')
    plans = read_plans_file(spark, path)
    got = [tuple(r) for r in plans.select("plan_pos", "id", F.col("created_at").cast("string"), "filters_json").collect()]
    assert got == [(0, "b", "2025-10-10 16:48:49", '{"budget": 1.50}'), (1, "a", None, None)]
    assert plan_params(plans).count() == 2


def test_rankings_in_bands_equal_single_ones(spark):
    regions = ["Europe", "Asia", None]
    rows = [(k, f"c{k}", "x", None if k % 17 == 0 else float(k * 7 % 90), float(k % 50 * 60), float(k % 23 * 4), k % 3 == 0, 1.0, 1.0, 1.0, regions[k % 3])
            for k in range(400)]
    scored = materialize(spark.createDataFrame(rows, "src_order int, city string, country string, nomad_score double, monthly_cost double, "
                                               "avg_internet_mbps double, visa_free boolean, rent_1br_city_center_usd double, "
                                               "internet_60mbps_usd double, transport_monthly_pass_usd double, region string"))
    asked = [(0, 2000.0, 25.0, True, "Global"), (1, 3000.0, 0.0, False, ""), (2, 70.0, 80.0, False, "asia"), (3, -1.0, 0.0, False, "Europe")]
    params = spark.createDataFrame([(*a, True) for a in asked], "plan_pos long, budget double, min_speed double, visa_free_only boolean, region string, valid boolean")
    assert len(ranking.score_cuts(scored, 20)) == 3
    got = sorted(rows_of_spark(ranking.recommend_for_plans(params, scored, top_n=5)))
    want = [(pos, *row) for pos, *a in asked for row in rows_of_spark(ranking.recommend(scored, *a, top_n=5))]
    assert got == sorted(want) and {r[0] for r in got} == {0, 1, 2}


def test_newest_page_without_rows_replaces_older_rows(spark, scratch):
    at = "timestamp_ntz '2025-07-0{} 00:00:00' as page_at, {}L as page_id"
    path = os.path.join(scratch, "visa")
    rows = spark.createDataFrame([("Norway", 1)], "country string, page_id long")
    upsert._keep_newest_page(spark, path, 1, spark.range(1).selectExpr(*at.format(1, 1).split(", ")), rows)
    assert common.latest_version(spark, path).count() == 1
    for _ in range(2):  # the second time stands for a rerun after a stop
        upsert._keep_newest_page(spark, path, 2, spark.range(1).selectExpr(*at.format(2, 2).split(", ")), rows.limit(0))
        assert common.latest_version(spark, path).count() == 0
    upsert._keep_newest_page(spark, path, 3, spark.range(1).selectExpr(*at.format(1, 1).split(", ")), rows)
    assert common.latest_version(spark, path).count() == 0


def test_lines_are_numbered_over_blocks_and_names_are_kept(spark, scratch):
    name = "combined_a b%+é_20250601.csv"
    texts = ["city,country", *(f"c{k}\r,x" if k % 9 else "" for k in range(5000))]
    with open(os.path.join(scratch, name), "w", newline="") as f:
        f.write("﻿" + "\r\n".join(texts))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        got = {tuple(r) for r in read_snapshot_files(spark, scratch).collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert got == {(name, k, text) for k, text in enumerate(texts, 1) if text}


def test_plan_files_of_both_shapes_load_and_bad_ones_are_listed(spark, scratch):
    plan = '{"id": "a", "name": " A ", "created_at": "2025-10-10 16:48:49", "filters": {"budget": 1.50, "x": {"y": [2.0, "z"]}, "f": true, "n": null}}'
    files = {
        "list.json": f"[\n{plan},\n 5, {{}}]", "state.json": f'{{"theme": "dark", "saved_plans": [{plan}]}}', "none.json": "[]",
        "cut.json": f"[{plan}", "other.json": '{"theme": "dark"}', "nan.json": "[NaN]", "empty.json": "", "name %é.json": f"[{plan}]",
    }
    for name, text in files.items():
        with open(os.path.join(scratch, name), "w") as f:
            f.write(text)
    got = load_plan_files(spark, scratch, f"{scratch}/store").collect()
    filters = {"budget": "1.50", "x": '{"y":[2.0,"z"]}', "f": "true", "n": None}
    assert {(r["file_name"], r["pos"], r["id"], r["name"], str(r["created_at"])) for r in got} == {
        *((name, 1, "a", " A ", "2025-10-10 16:48:49") for name in ("list.json", "state.json", "name %é.json")), ("list.json", 3, None, None, "None")}
    assert all(r["filters"] == (filters if r["id"] else None) for r in got)
    bad = spark.read.parquet(f"{scratch}/store/unreadable_files")
    assert {r["file_name"] for r in bad.collect()} == {"cut.json", "other.json", "nan.json"}


def test_filters_are_parsed_strictly(spark):
    texts = {
        '{"budget":"2000"} junk}': None, '{"budget":5},{"budget":6}': None, '{"a":1}] {}': None, "[1]": None, "": None, '{"a":1': None, "{'a':1}": None,
        '{"x":{"budget":5.0},"budget":5}': {"x": '{"budget":5.0}', "budget": "5"}, ' {"a" : 1.50, "b":true,"c":null}\n': {"a": "1.50", "b": "true", "c": None},
        '{"budget":"}","k":[{"a":"]"}],"n":-2.0e1}': {"budget": "}", "k": '[{"a":"]"}]', "n": "-2.0e1"}, "{}": {},
    }
    rows = spark.createDataFrame([(t,) for t in texts], "filters_json string")
    assert {r[0]: r[1] for r in rows.select("filters_json", parse_filters()).collect()} == texts
